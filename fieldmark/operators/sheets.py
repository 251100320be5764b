"""Clean manually labelled sheets and map their rows to downloaded files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from fieldmark.functions.dates import (
    calendar_parts,
    lenient_date,
    cyclical_date_features,
)
from fieldmark.functions.geo import (
    COORDINATE_COLUMNS,
    is_valid_coordinate,
    parse_coordinates,
)
from fieldmark.functions.labels import HYBRID, PREPARE_RULE
from fieldmark.functions.paths import base_name, hashed_photo_name
from fieldmark.functions.ratios import ratio_or_zero
from fieldmark.functions.text import is_not_blank, trimmed
from fieldmark.operators.clustering import with_clusters
from fieldmark.operators.joins import lookup_join
from fieldmark.operators.totals import with_grand_total_row
from fieldmark.runtime import materialize
from fieldmark.validation import require_columns

SHEET_ROW_KEY = ("sheet_file", "line_no")
SHEET_COLUMNS = (
    "observed_on",
    "latitude",
    "longitude",
    "place_county_name",
    "place_state_name",
    "url",
    "image_url",
    "tipo",
)
REQUIRED_SHEET_COLUMNS = tuple(
    name for name in SHEET_COLUMNS if name != "place_county_name"
)


@dataclass(frozen=True)
class PrepareOptions:
    """Options for building the prepared table.

    ``lookup_by`` is the sheet column used as the join key to the download ledger: ``url`` or ``image_url``.
    ``geo_clusters`` is the number of clusters per sheet; 0 disables clustering.
    """

    lookup_by: str = "url"
    keep_county: bool = False
    cyclic: bool = True
    geo_clusters: int = 0
    drop_unmatched: bool = False


def get_downloaded_urls(ledger: DataFrame) -> DataFrame:
    """Return the URLs of ledger entries that have a file path, without deduplicating."""
    return ledger.filter(is_not_blank("path_source")).select("url")


def get_latest_file_names(ledger: DataFrame) -> DataFrame:
    """Map each ``url`` to the ``basename`` of its latest ledger entry that has a file path."""
    ledger = require_columns(
        ledger, ("entry_no", "url", "path_source"), "download ledger"
    )
    entries = ledger.filter(is_not_blank("path_source") & col("url").isNotNull())
    return entries.groupBy("url").agg(
        max_by(base_name("path_source"), "entry_no").alias("basename")
    )


def clean_sheets(
    sheets: DataFrame, file_names: DataFrame, join_key: str = "url"
) -> DataFrame:
    """Parse coordinates, trim text columns, and add ``observed_date``, ``binary_label`` and ``basename``.

    Rows are flagged rather than dropped so that reports can count them: ``kept`` marks valid coordinates, and
    ``has_file`` marks a match in the download ledger.
    """
    sheets = require_columns(sheets, REQUIRED_SHEET_COLUMNS, "label sheets")
    text_cols = {
        "place_state_name",
        "place_county_name",
        "url",
        "image_url",
    }.intersection(sheets.columns)
    parsed = sheets.withColumns(
        {
            **parse_coordinates(),
            **{name: trimmed(name) for name in text_cols},
            "observed_date": lenient_date("observed_on"),
            "binary_label": PREPARE_RULE.classify("tipo"),
        }
    )
    lookup_df = file_names.select(col("url").alias(join_key), "basename")
    flags = {"kept": is_valid_coordinate(), "has_file": col("basename").isNotNull()}
    return lookup_join(parsed, lookup_df, [join_key]).withColumns(flags)


def build_prepared_table(cleaned: DataFrame, options: PrepareOptions) -> DataFrame:
    """Build the prepared table from the rows that ``clean_sheets`` flagged as ``kept``."""
    df = cleaned.filter("kept")
    features = calendar_parts("observed_date")
    if options.cyclic:
        features |= cyclical_date_features("observed_date")
    if options.geo_clusters > 0:
        df = with_clusters(df, "sheet_file", options.geo_clusters)
        features["geo_cluster"] = col("geo_cluster")
    if options.drop_unmatched:
        df = df.filter("has_file")
    county_cols = (
        ["place_county_name"]
        if options.keep_county and "place_county_name" in df.columns
        else []
    )
    return df.select(
        *SHEET_ROW_KEY,
        date_format("observed_date", "dd/MM/yyyy").alias("observed_on"),
        *COORDINATE_COLUMNS,
        "place_state_name",
        *county_cols,
        "url",
        "image_url",
        "basename",
        "tipo",
        "binary_label",
        *[expr.alias(name) for name, expr in features.items()],
    )


def count_preparation_stages(cleaned: DataFrame) -> DataFrame:
    """Count rows per sheet at each stage: read, matched to the export (if available), kept, and matched to a file."""
    coverage_aggs = (
        [count_if("matched").alias("rows_covered")]
        if "matched" in cleaned.columns
        else []
    )
    return cleaned.groupBy("sheet_file").agg(
        count("*").alias("rows_in"),
        *coverage_aggs,
        count_if("kept").alias("rows_kept"),
        count_if(col("kept") & col("has_file")).alias("rows_matched"),
    )


def with_match_rate(counts: DataFrame) -> DataFrame:
    """Add ``match_rate``, the fraction of ``kept`` rows that matched a file."""
    return counts.withColumn("match_rate", ratio_or_zero("rows_matched", "rows_kept"))


def compute_match_rates_by_key(sheets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute file match rates of ``kept`` rows for the ``url`` and ``image_url`` join keys, per sheet and overall."""
    keys, valid = ("url", "image_url"), col("kept")
    df = sheets.withColumns(parse_coordinates()).withColumn(
        "kept", is_valid_coordinate()
    )
    urls = posexplode(array(*[when(valid, trimmed(key)) for key in keys])).alias(
        "key_no", "url"
    )
    by_url = materialize(
        df.select("sheet_file", valid, urls)
        .groupBy("sheet_file", valid, "key_no", "url")
        .count()
    )
    joined = lookup_join(
        by_url,
        get_downloaded_urls(ledger).distinct().withColumn("known", lit(True)),
        ["url"],
    )

    def count_rows(key_idx: int, condition: Column = lit(True)) -> Column:
        return F.sum(
            when((col("key_no") == key_idx) & condition, col("count")).otherwise(0)
        )

    match_counts = [
        count_rows(key_idx, col("known")).alias(f"matched_by_{key}")
        for key_idx, key in enumerate(keys)
    ]
    agg_exprs = (
        count_rows(0).alias("rows_in"),
        count_rows(0, valid).alias("rows_kept"),
        *match_counts,
    )
    counts = materialize(joined.groupBy("sheet_file").agg(*agg_exprs))
    rates = {
        f"{key}_rate": ratio_or_zero(f"matched_by_{key}", "rows_kept") for key in keys
    }
    return with_grand_total_row(counts, "sheet_file").withColumns(rates)


def extract_url_label_pairs(sheets: DataFrame) -> DataFrame:
    """Drop rows with any null and project to the row key, ``url`` and ``classe``. Also accepts input in that schema."""
    sheets = require_columns(sheets, SHEET_ROW_KEY, "label sheets")
    if [name for name in sheets.columns if name not in SHEET_ROW_KEY] == [
        "url",
        "classe",
    ]:
        return sheets.dropna().select(*SHEET_ROW_KEY, "url", "classe")
    complete_rows = require_columns(
        sheets, ("image_url", "tipo"), "label sheets"
    ).dropna()
    return complete_rows.select(
        *SHEET_ROW_KEY, col("image_url").alias("url"), col("tipo").alias("classe")
    )


def get_first_row_per_photo(sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the first sheet row for each photo, keyed by the photo's file ``name``."""
    first_row = min_by(struct(*columns), struct(*SHEET_ROW_KEY)).alias("first")
    by_photo = sheets.filter(is_not_blank("image_url")).groupBy(
        hashed_photo_name(trimmed("image_url")).alias("name")
    )
    return by_photo.agg(first_row).select("name", "first.*")


def get_first_photo_locations(sheets: DataFrame) -> DataFrame:
    """Return the coordinates and ``observed_on`` date of the first row with valid coordinates per photo ``url``."""
    valid_df = sheets.withColumns(parse_coordinates()).filter(
        is_valid_coordinate() & col("image_url").isNotNull()
    )
    first_row = min_by(
        struct(*COORDINATE_COLUMNS, "observed_on"), struct(*SHEET_ROW_KEY)
    ).alias("first")
    photos = (
        valid_df.groupBy(trimmed("image_url").alias("url"))
        .agg(first_row)
        .select("url", "first.*")
    )
    return photos.withColumn("observed_on", lenient_date("observed_on"))


def compute_hybrid_shares(sheets: DataFrame) -> DataFrame:
    """Compute the share of hybrids by state and year among rows with valid coordinates and dates."""
    valid_df = sheets.withColumns(parse_coordinates()).filter(
        is_valid_coordinate() & is_not_blank("place_state_name")
    )
    year = F.year(lenient_date("observed_on")).alias("year")
    return (
        valid_df.groupBy(trimmed("place_state_name").alias("place_state_name"), year)
        .agg(
            count("*").alias("n_rows"),
            count_if(PREPARE_RULE.classify("tipo") == HYBRID).alias("n_hybrid"),
        )
        .filter(col("year").isNotNull())
        .withColumn("hybrid_share", col("n_hybrid") / col("n_rows"))
    )
