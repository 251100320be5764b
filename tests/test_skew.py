"""Lookup and ordering operators match plain joins and window functions while spreading hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from fieldmark.operators import curves, joins, ordering, tracking
from fieldmark.plans import experiments, experiments_sql
from tests.support import (
    as_tuples,
    assert_same_rows,
    pairwise_auroc,
    get_physical_plan,
    run_sql,
)

NUM_ROWS = 90_000


@pytest.fixture
def skewed(like_a_cluster):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 5000)
    return like_a_cluster.range(0, NUM_ROWS, 1, 8).withColumn("key", key)


def have_same_rows(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def max_partition_row_count(df):
    return max(
        row["count"]
        for row in df.groupBy(spark_partition_id().alias("task")).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 5000, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )
    assert have_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    lookup_df = spark.range(5000).selectExpr("id AS key", "id AS value")
    keys_df = skewed.select("key")
    assert (
        max_partition_row_count(keys_df.join(lookup_df, "key", "left")) > NUM_ROWS / 3
    )
    assert (
        max_partition_row_count(joins.lookup_join(keys_df, lookup_df, ["key"]))
        < NUM_ROWS / 6
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_table_before_shuffle(
    spark, configure, frame, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    df = frame("key bigint", [(3,), (3,), (None,), (-1,)])
    lookup_df = (
        spark.range(NUM_ROWS)
        .selectExpr("id % 5000 AS key", "id")
        .groupBy("key")
        .agg(F.max("id").alias("value"))
    )
    assert have_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )
    pre_shuffle_plan = get_physical_plan(
        joins.prefilter_by_keys(lookup_df, df, ["key"])
    ).partition("Exchange hashpartitioning")[2]
    assert "LeftSemi" in pre_shuffle_plan


def test_fits_broadcast_accepts_only_small_tables(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_with_position_matches_row_number(skewed, groups):
    df = skewed.fillna(-1).withColumn("tie", col("id") % 2)
    order_by = [desc("tie"), "id"]
    window = Window.partitionBy(*groups)
    expected = df.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    assert have_same_rows(ordering.with_position(df, groups, order_by), expected)


def test_running_totals_match_window_sum(skewed):
    df = skewed.fillna(-1)
    expected = df.withColumn(
        "sum", F.sum("id").over(Window.partitionBy("key").orderBy(desc("id")))
    )
    actual = ordering.with_running_totals(df, ["key"], [desc("id")], {"sum": "id"})
    assert have_same_rows(actual.select(*expected.columns), expected)


def test_range_partition_splits_large_group_evenly(skewed):
    assert (
        max_partition_row_count(
            ordering.range_partition(skewed.fillna(0), ["key"], ["id"])
        )
        < NUM_ROWS / 5
    )


def test_auroc_is_exact_across_partitions(like_a_cluster):
    df = like_a_cluster.range(4000).selectExpr(
        "0 AS run",
        "id % 3 = 0 AS positive",
        "pmod(xxhash64(id), 300) + IF(id % 3 = 0, 40, 0) AS score",
    )
    _, labels, scores = zip(*df.collect())
    auroc = curves.auroc(curves.count_by_score(df, ["run"]), ["run"]).first().auroc
    assert auroc == pytest.approx(pairwise_auroc(scores, labels), abs=1e-12)


def test_auroc_handles_count_products_exceeding_64_bits(frame):
    counts_df = frame(
        "run int, score double, n_positive bigint, n_negative bigint",
        [(0, 0.5, 10**12, 3 * 10**12)],
    )
    assert curves.auroc(counts_df, ["run"]).first().auroc == 0.5


def test_fills_leading_interior_and_trailing_gaps(frame):
    counts_df = frame("group int, at int, n bigint", [(0, 1, 5), (0, 3, 6)])
    filled_df = ordering.fill_missing_indices(counts_df, ["group"], "at", lit(4))
    assert as_tuples(filled_df, "at", "n") == [(0, 0), (1, 5), (2, 0), (3, 6), (4, 0)]


def test_running_best_carries_across_step_blocks(like_a_cluster, tables):
    steps = range(-5_000, 10 * tracking.STEPS_PER_BLOCK, 7)
    data_dir = tables(
        metric_log=[
            (1, step, tracking.MONITOR_METRIC, str(step * 7919 % 10_007 + step / 5))
            for step in steps
        ]
    )
    flags_df = experiments.new_best_flags(like_a_cluster, data_dir)
    assert_same_rows(flags_df, run_sql(experiments_sql.IMPROVEMENTS, data_dir))
    assert max_partition_row_count(flags_df) < len(steps) / 2
