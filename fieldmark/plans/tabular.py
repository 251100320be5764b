"""Location and date features for the tabular classifier and for fusion with images."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldmark.functions.geo import COORDINATE_COLUMNS
from fieldmark.functions.labels import encode_label_strict
from fieldmark.operators import features
from fieldmark.operators.ordering import build_category_index
from fieldmark.operators.samples import TRAINING_SPLITS, get_image_samples
from fieldmark.operators.sheets import SHEET_ROW_KEY
from fieldmark.operators.splits import stratified_holdout
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import read_table_with_inferred_schema, read_table

_SCALING_FILE = "_scaling.json"


def _read_label_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_sheets")


def _read_image_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "image_files")
    return get_image_samples(files, TRAINING_SPLITS).select(
        "path", "split", "class_name", "name"
    )


def geo_classifier_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the features of all strictly labelled rows and save the ``encoding`` for reuse on new rows.

    Returns each valid row's target, state index and z-scores of the location, year and seasonal features.
    """
    examples = materialize(features.geo_examples(_read_label_sheets(spark, data_dir)))
    scaling, state_index = run_in_parallel(
        spark,
        lambda: features.Scaling.fit(examples),
        lambda: build_category_index(examples, "state", "state_idx"),
    )
    encoding_table = Outputs(spark, out_dir, "geo_classifier_features").table(
        "encoding"
    )
    state_index = encoding_table.replace(
        state_index, {_SCALING_FILE: json.dumps(asdict(scaling), indent=2)}
    ).read()
    return features.encode_examples(examples, scaling, state_index)


def encode_with_saved_scaling(sheet_rows: DataFrame, outputs: Outputs) -> DataFrame:
    """Encode new sheet rows with the scaling and state index that ``geo_classifier_features`` saved in ``outputs``."""
    encoding_table = outputs.table("encoding")
    scaling = features.Scaling(**json.loads(encoding_table.side_file(_SCALING_FILE)))
    return features.encode_examples(
        features.geo_examples(sheet_rows), scaling, encoding_table.read()
    )


def stratified_test_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2
) -> DataFrame:
    """Hold out a fraction of the strictly labelled rows for testing, stratified by target.

    Returns every row labelled exactly ``H`` or ``N-H`` with its target and split.
    """
    sheet_rows = _read_label_sheets(spark, data_dir).select(
        *SHEET_ROW_KEY, encode_label_strict("tipo").alias("target")
    )
    return stratified_holdout(
        sheet_rows.filter(col("target").isNotNull()), SHEET_ROW_KEY, test_share
    )


def tabular_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a location and date feature vector for each photo file name, and save the ``feature_names``.

    The coordinates, calendar features and one-hot encoded state come from the photo's first sheet row.
    """
    photo_features = features.photo_vectors(
        read_table_with_inferred_schema(spark, data_dir, "label_sheets")
    )
    Outputs(spark, out_dir, "tabular_vectors").table("feature_names").replace(
        photo_features.layout
    )
    return photo_features.vectors


def fusion_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join train and val images to their location and date, and report how many have both.

    Returns the images whose first sheet row has coordinates and a date, and writes their counts to ``kept``.
    """
    joined = features.with_complete_facts(
        _read_image_samples(spark, data_dir), _read_label_sheets(spark, data_dir)
    )
    samples = materialize(
        joined.select(
            "path",
            "split",
            "class_name",
            *COORDINATE_COLUMNS,
            "year",
            "month",
            "dayofyear",
            "state"
        )
    )
    Outputs(spark, out_dir, "fusion_samples").export(
        "kept", samples.groupBy("split", "class_name").count()
    )
    return samples


def fusion_samples_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature vector for every train and val image, so images without a sheet row need not be dropped.

    Unmatched images get a zero vector and ``matched`` set to false; the rest get their ``tabular_vectors`` vector.
    """
    photo_features = features.photo_vectors(_read_label_sheets(spark, data_dir))
    return features.with_vectors_or_zeros(
        _read_image_samples(spark, data_dir), photo_features
    ).select("path", "matched", "features")
