"""Row numbers and running totals within groups of any size.

A window partitioned by class or by run processes each group in a single task. These operators use range partitions
of similar size instead, however few or skewed the groups are. Each partition is processed locally, and only one
summary row per partition and group is needed to combine the results. Grouping columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from fieldmark.functions import ColumnOrName
from fieldmark.operators.joins import join_group_stats
from fieldmark.runtime import materialize

PARTITION_ID = "_slice"


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Repartition by range and add ``PARTITION_ID``, which is non-decreasing in each group's sort order.

    Spark recomputes the range boundaries for each action, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        PARTITION_ID, spark_partition_id()
    )


def sum_preceding(
    value: ColumnOrName, keys: Sequence[str], *order_by: ColumnOrName
) -> Column:
    """Sum ``value`` over the preceding rows of each group. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order_by``, and ``group_size``.

    Rows get sequential IDs within their partition, and per-partition offsets convert these IDs to positions.
    """
    sorted_df = range_partition(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    stats = numbered.groupBy(PARTITION_ID, *keys).agg(
        count("*").alias("n"), F.min("_serial").alias("start")
    )
    with_offsets = (
        _with_group_offsets(numbered, stats, keys)
        if keys
        else _with_global_offsets(numbered, stats)
    )
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def _with_group_offsets(
    numbered: DataFrame, partition_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    offset = (sum_preceding("n", keys, PARTITION_ID) + 1 - col("start")).alias("_shift")
    size = F.sum("n").over(Window.partitionBy(*keys)).alias("group_size")
    return join_group_stats(
        numbered,
        partition_stats.select(PARTITION_ID, *keys, offset, size),
        [PARTITION_ID, *keys],
    )


def _with_global_offsets(numbered: DataFrame, partition_stats: DataFrame) -> DataFrame:
    """Add offsets as literals to avoid a join, since ungrouped data has only one offset per shuffle partition."""
    offsets, total = {}, 0
    for partition_id, n_rows, start in sorted(partition_stats.collect()):
        offsets[partition_id] = total + 1 - start
        total += n_rows
    offset_array = lit(
        [offsets.get(i) for i in range(max(offsets, default=0) + 1)]
    ).cast("array<long>")
    return numbered.withColumns(
        {
            "_shift": get(offset_array, PARTITION_ID),
            "group_size": lit(total).cast("long"),
        }
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add per-group running totals, including the current row. ``totals`` maps output columns to source columns."""
    partitioned = materialize(range_partition(df, keys, order_by))
    sums = partitioned.groupBy(PARTITION_ID, *keys).agg(
        *[F.sum(source).alias(name) for name, source in totals.items()]
    )
    offsets = sums.withColumns(
        {name: sum_preceding(name, keys, PARTITION_ID) for name in totals}
    )
    window = (
        Window.partitionBy(*keys, PARTITION_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(source).over(window) for name, source in totals.items()
    }
    return (
        join_group_stats(partitioned, offsets, [PARTITION_ID, *keys])
        .withColumns(running_totals)
        .drop(PARTITION_ID)
    )


def build_category_index(df: DataFrame, category_col: str, index_col: str) -> DataFrame:
    """Assign each distinct value of ``category_col`` a 0-based ``index_col`` in code-point order."""
    ranked = with_position(df.select(category_col).distinct(), [], [category_col])
    return ranked.select(
        category_col, (col("position") - 1).cast("int").alias(index_col)
    )


def fill_missing_indices(
    counts: DataFrame, keys: Sequence[str], index_col: str, max_index: Column
) -> DataFrame:
    """Add zero-filled rows so that each group has every ``index_col`` value from 0 to ``max_index``.

    ``counts`` has one row per group and index, so no group has more than ``max_index + 1`` rows.
    """
    window = Window.partitionBy(*keys).orderBy(index_col)
    start = when(lag(index_col).over(window).isNull(), 0).otherwise(col(index_col))
    stop = coalesce(lead(index_col).over(window) - 1, max_index)
    exploded = counts.withColumn("_span", sequence(start, stop)).withColumn(
        "_at", explode("_span")
    )
    value_cols = [name for name in counts.columns if name not in (*keys, index_col)]
    filled_cols = [
        when(col("_at") == col(index_col), col(name)).otherwise(0).alias(name)
        for name in value_cols
    ]
    return exploded.select(*keys, col("_at").alias(index_col), *filled_cols)
