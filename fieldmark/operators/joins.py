"""Skew-aware joins that minimize shuffling.

A DataFrame is broadcast only after a size check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fieldmark.runtime import materialize

# Approximate row count at which a key is considered hot. Only the most frequent keys are salted: any key beyond
# the cap holds less than 1/MAX_HOT_KEYS of the rows and is joined without salting.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 512
_SAMPLE_FRACTION = 0.01

SALT = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def prefilter_by_keys(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``lookup_df`` to the join keys of ``df`` if they are small enough to broadcast.

    This lets a daily increment join against years of history without shuffling the history.
    """
    keys_df = df.select(*on)
    if fits_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    return lookup_df.join(broadcast(keys_df), list(on), "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is not in ``lookup_df``. Neither side may have hot keys."""
    return df.join(
        prefilter_by_keys(lookup_df.select(*on), df, on), list(on), "left_anti"
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has at most one row per join key.

    A small lookup table is broadcast, and a large one is prefiltered if ``df`` is small. If both are large, hot
    keys are salted. The plan reads each side once, so chained lookups do not multiply the scans.
    """
    on = list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    if fits_broadcast(df):
        return df.join(prefilter_by_keys(lookup_df, df, on), on, how)
    df, lookup_df, join_keys = salt_hot_keys(df, lookup_df, on)
    return df.join(lookup_df, join_keys, how).drop(SALT)


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot join keys of ``df``, including null, and return both sides and the join columns.

    A hot key's rows are spread over as many partitions as they came from, and its lookup rows are replicated to
    each. The salt is the input partition ID, which is stable across task retries.
    """
    on = list(on)
    # Cast to a common type so that equal keys hash equally even if one side uses a narrower type.
    key_schema = df.select(on).union(lookup_df.select(on)).schema
    key_hash = xxhash64(*[col(field.name).cast(field.dataType) for field in key_schema])
    hot_keys = _find_hot_keys(df.select(key_hash.alias("key")))
    if not hot_keys:
        return df, lookup_df, on
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = when(key_hash.isin(hot_keys), n_partitions).otherwise(1)

    def apply_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        # Use the salt directly as the partition ID. Hashing it would put several salts of a hot key in one partition.
        partition_id = (
            (pmod(key_hash, lit(n_partitions)) + col(SALT)) % n_partitions
        ).cast("int")
        return (
            side_df.withColumn(SALT, salt)
            .withColumn(SALT, partition_id)
            .repartitionById(n_partitions, SALT)
        )

    all_salts = explode(sequence(lit(0), n_salts - 1))
    return (
        apply_salt(df, spark_partition_id() % n_salts),
        apply_salt(lookup_df, all_salts),
        [*on, SALT],
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group aggregates back to the rows of each group.

    Spark estimates an aggregate to be about as large as its input. If that rules out a broadcast, ``stats_df``
    is materialized first so that its actual size determines the join strategy, avoiding an unnecessary shuffle.
    """
    return lookup_join(
        df, stats_df if fits_broadcast(stats_df) else materialize(stats_df), on, how
    )


def with_match_flag(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` that marks rows with a match in ``keys_df``, joining on all its columns."""
    lookup_df = keys_df.distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_df, keys_df.columns).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def _find_hot_keys(keys_df: DataFrame) -> list[int]:
    # Sampling only determines which keys are salted. It does not affect the join result.
    counts = keys_df.sample(_SAMPLE_FRACTION, seed=0).groupBy("key").count()
    hot_key_counts = counts.filter(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    return [
        row.key
        for row in hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
