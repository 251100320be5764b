"""Matching of sheet rows to the platform's export, whose coordinates no spreadsheet has mangled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    timestamp_diff,
    when,
)

from fieldmark.functions.geo import COORDINATE_COLUMNS, is_valid_coordinate
from fieldmark.functions.paths import hashed_photo_name
from fieldmark.functions.text import is_not_blank, trimmed
from fieldmark.operators.joins import join_group_stats, lookup_join
from fieldmark.operators.samples import ALL_SPLITS, TRAINING_SPLITS, filter_class_files
from fieldmark.operators.sheets import SHEET_ROW_KEY
from fieldmark.runtime import materialize


def with_export_coordinates(sheets: DataFrame, observations: DataFrame) -> DataFrame:
    """Replace each row's coordinates by those of the latest export record of its URL, and add ``matched``."""
    latest = observations.groupBy("url").agg(
        F.max(struct("updated_at", *COORDINATE_COLUMNS)).alias("record")
    )
    repaired = lookup_join(
        sheets.drop(*COORDINATE_COLUMNS), latest, ["url"]
    ).withColumns({axis: col("record")[axis] for axis in COORDINATE_COLUMNS})
    return repaired.select(*sheets.columns, col("record").isNotNull().alias("matched"))


def coverage(rows: DataFrame) -> DataFrame:
    """Count each sheet's rows and those of them that are ``matched``."""
    return rows.groupBy("sheet_file").agg(
        count("*").alias("file_rows"), count_if("matched").alias("file_covered")
    )


def uncovered(rows: DataFrame) -> DataFrame:
    """List the rows that are not ``matched``, each with its sheet's coverage."""
    lacking = rows.filter(~col("matched")).select(*SHEET_ROW_KEY, "url", "tipo")
    return join_group_stats(lacking, coverage(rows), ["sheet_file"])


def compute_coverage_funnel(
    sheets: DataFrame, observations: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the rows of each sheet that are exported, then located, then with a photo, stored, and split."""
    # Twice the edit time plus the flag is largest for a located record among the latest, and as a plain number
    # it keeps the aggregate over the largest table hash-based.
    recency = (
        timestamp_diff(
            "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), "updated_at"
        )
        * 2
    )
    latest = F.max(recency + when(is_valid_coordinate(), 1).otherwise(0))
    exported = observations.groupBy("url").agg((pmod(latest, 2) == 1).alias("located"))
    stored = (
        filter_class_files(files, ALL_SPLITS)
        .filter(~col("nested"))
        .groupBy("name")
        .agg(bool_or(col("split").isin(*TRAINING_SPLITS)).alias("in_split"))
    )
    name = when(
        is_not_blank("image_url"), hashed_photo_name(trimmed("image_url"))
    ).alias("name")
    keys = materialize(sheets.select("sheet_file", "url", name))
    rows = lookup_join(
        materialize(lookup_join(keys, stored, ["name"])), exported, ["url"]
    )
    located = col("located")
    return rows.groupBy("sheet_file").agg(
        count("*").alias("n_rows"),
        count(located).alias("n_exported"),
        count_if(located).alias("n_located"),
        count_if(located & col("name").isNotNull()).alias("n_with_photo"),
        count_if(located & col("in_split").isNotNull()).alias("n_stored"),
        count_if(located & col("in_split")).alias("n_in_split"),
    )
