"""Deduplication and upsert logic that resolves each observation's current version from stored and incoming records.

``action`` records where a current row came from: ``kept`` from the stored table, ``updated`` by an incoming
record, or ``inserted`` because the id was not in the stored table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when, xxhash64

from fieldmark.operators.joins import lookup_join

_TIE_BREAKERS = ("latitude", "longitude", "scientific_name", "fingerprint")

# The only columns of the current table needed to determine precedence in an upsert.
PRECEDENCE_COLUMNS = ("updated_at", "action", *_TIE_BREAKERS)


def _precedence(is_stored: Column) -> Column:
    return struct("updated_at", is_stored.alias("is_stored"), *_TIE_BREAKERS)


def _get_latest_per_id(df: DataFrame) -> DataFrame:
    # The row hash is the final tie-breaker, so the result does not depend on input order.
    hashed = df.withColumn("fingerprint", xxhash64(*df.columns))
    values = struct(*[name for name in hashed.columns if name != "id"])
    latest = hashed.groupBy("id").agg(
        max_by(values, _precedence(lit(False))).alias("record")
    )
    return latest.select("id", "record.*")


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate overlapping exports, keeping the most recently updated row per id."""
    return _get_latest_per_id(observations).withColumn("action", lit("kept"))


def filter_newer_versions(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return incoming records that are new or supersede their id's current row, dropping stale and duplicate ones."""
    current_versions = current.select(
        "id",
        _precedence(col("action") == "kept").alias("to_beat"),
        (col("action") != "inserted").alias("known"),
    )
    return (
        lookup_join(_get_latest_per_id(incoming), current_versions, ["id"])
        .filter(col("to_beat").isNull() | (_precedence(lit(False)) > col("to_beat")))
        .withColumn("action", when(col("known"), "updated").otherwise("inserted"))
        .drop("to_beat", "known")
    )
