"""Reconcile the photos referenced by the label sheets against the stored files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from fieldmark.functions.labels import CLASSES, RECONCILE_RULE
from fieldmark.functions.paths import hashed_photo_name
from fieldmark.functions.text import is_not_blank, trimmed
from fieldmark.operators.samples import ALL_SPLITS, filter_class_files
from fieldmark.operators.totals import fill_missing_keys
from fieldmark.validation import require_columns


def build_inventory(sheets: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per class and file name with presence flags: ``expected``, one per split, and ``on_disk``.

    Uses a union and one aggregation instead of an outer join, so rows are deduplicated before the only shuffle.
    """
    photos = require_columns(sheets, ("image_url", "tipo"), "label sheets").filter(
        is_not_blank("image_url")
    )
    expected = photos.select(
        RECONCILE_RULE.classify("tipo"),
        hashed_photo_name(trimmed("image_url")),
        lit("expected"),
    )
    stored = filter_class_files(files, ALL_SPLITS).filter(
        col("class_name").isin(*CLASSES) & ~col("nested")
    )
    combined = stored.select("class_name", "name", col("split").alias("seen")).union(
        expected
    )
    flags = [
        bool_or(col("seen") == source).alias(source)
        for source in ("expected", *ALL_SPLITS)
    ]
    return (
        combined.groupBy("class_name", "name")
        .agg(*flags)
        .withColumn("on_disk", greatest(*ALL_SPLITS))
    )


def count_by_class(inventory: DataFrame) -> DataFrame:
    """Count the expected, on-disk, matched, missing and extra file names per class in ``inventory``."""
    expected = col("expected")
    on_disk = col("on_disk")
    counts = inventory.groupBy("class_name").agg(
        count_if(expected).alias("expected"),
        count_if(on_disk).alias("on_disk"),
        count_if(expected & on_disk).alias("ok"),
        count_if(~on_disk).alias("missing"),
        count_if(~expected).alias("extra"),
    )
    return fill_missing_keys(counts, {"class_name": CLASSES})


def problems(inventory: DataFrame) -> DataFrame:
    """Return the file names in ``inventory`` that are ``missing`` or ``extra``."""
    mismatch_type = when(col("expected"), "missing").otherwise("extra").alias("problem")
    return inventory.filter(col("expected") != col("on_disk")).select(
        "class_name", "name", mismatch_type
    )


def _get_stored_files(inventory: DataFrame) -> DataFrame:
    unpivoted = inventory.unpivot(
        ["class_name", "name", "expected"], list(ALL_SPLITS), "split", "present"
    )
    return unpivoted.filter("present")


def find_orphan_files(inventory: DataFrame) -> DataFrame:
    """Return the stored files in each split that no sheet references under the same class."""
    return (
        _get_stored_files(inventory)
        .filter(~col("expected"))
        .select("split", "class_name", "name")
    )


def count_by_folder(inventory: DataFrame) -> DataFrame:
    """Count total and orphan files per split and class folder, including folders that do not exist."""
    by_folder = _get_stored_files(inventory).groupBy("split", "class_name")
    counts = by_folder.agg(
        count("*").alias("on_disk"), count_if(~col("expected")).alias("extra")
    )
    return fill_missing_keys(counts, {"split": ALL_SPLITS, "class_name": CLASSES})
