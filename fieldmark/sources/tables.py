"""Schemas and read/write helpers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

SCHEMAS = {
    # The 46 columns of an observation platform export, in file order.
    "observations": """
        id bigint, uuid string, observed_on_string string, observed_on string, time_observed_at timestamp_ntz,
        time_zone string, user_id bigint, user_login string, user_name string, created_at timestamp_ntz,
        updated_at timestamp_ntz, quality_grade string, license string, url string, image_url string,
        sound_url string, tag_list string, description string, num_identification_agreements int,
        num_identification_disagreements int, captive_cultivated boolean, oauth_application_id bigint,
        place_guess string, latitude double, longitude double, positional_accuracy int,
        private_place_guess string, private_latitude double, private_longitude double,
        public_positional_accuracy int, geoprivacy string, taxon_geoprivacy string,
        coordinates_obscured boolean, positioning_method string, positioning_device string,
        place_town_name string, place_county_name string, place_state_name string, place_country_name string,
        place_admin1_name string, place_admin2_name string, species_guess string, scientific_name string,
        common_name string, iconic_taxon_name string, taxon_id bigint
    """,
    "label_sheets": """
        sheet_file string, line_no bigint, observed_on string, latitude string, longitude string,
        place_county_name string, place_state_name string, url string, image_url string, tipo string
    """,
    "url_lists": "list_file string, line_no bigint, url string, label string",
    "csv_files": "path string, modified_at timestamp_ntz, content string",
    "download_ledger": """
        entry_no bigint, url string, source string, original_label string, binary_label string,
        path_source string
    """,
    "fetch_attempts": """
        attempt_id bigint, url string, attempt_no int, fetched_at timestamp_ntz, http_status int,
        failure string, body binary
    """,
    "fetched_originals": "url string, fetched_at timestamp_ntz, body binary",
    "image_files": "path string, modified_at timestamp_ntz, size_bytes bigint, content binary",
    "released_models": """
        model_name string, class_names array<string>, stem_weight array<array<float>>, stem_bias array<float>,
        head_weight array<array<float>>, head_bias array<float>
    """,
    "training_runs": """
        run_id bigint, started_at timestamp_ntz, model string, data_dir string, class_names array<string>,
        pos_class string, epochs int, batch_size int, lr double, weight_decay double, mixup double,
        ema_decay double, aug_preset string, cv_splits int, cv_fold int, fusion_glob string
    """,
    "val_logits": """
        run_id bigint, epoch int, model_variant string, sample_no bigint, basename string, y int,
        logits array<float>
    """,
    "metric_log": "run_id bigint, step int, metric string, raw_value string, logged_at timestamp_ntz",
    "checkpoint_tensors": """
        run_id bigint, epoch int, model_variant string, tensor string, shape array<int>, weights array<float>
    """,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, inferring the schema from its files. The declared schema would fill missing columns with nulls."""
    return spark.read.parquet(get_table_path(data_dir, name))


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema, write it as a new input table and read it back."""
    columns = [
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
    ]
    df.select(*columns).write.parquet(get_table_path(data_dir, name))
    return read_table(df.sparkSession, data_dir, name)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with ``schema`` as a placeholder for a missing optional input."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)]
    )
