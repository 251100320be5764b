"""Score-based classification metrics: AUROC, average precision and decision thresholds.

Input rows have a ``score`` and a boolean ``positive``. Equal scores are pre-aggregated before the first
shuffle, and the exact metrics sort within range partitions, so a skewed group is spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    try_divide,
    when,
)

from fieldmark.functions.ratios import ratio_or_zero
from fieldmark.operators.joins import join_group_stats
from fieldmark.operators.ordering import (
    PARTITION_ID,
    range_partition,
    sum_preceding,
    with_running_totals,
)

# Candidate decision thresholds, in percent.
THRESHOLD_PCTS = tuple(range(5, 100, 5))

_F1_TOLERANCE = 1e-12


def _class_count_aggs() -> list[Column]:
    return [
        count_if("positive").alias("n_positive"),
        count_if(~col("positive")).alias("n_negative"),
    ]


def _class_total_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_positive", "n_negative")]


def count_by_score(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count positive and negative rows per group and distinct score."""
    return df.groupBy(*group_cols, "score").agg(*_class_count_aggs())


def _with_tie_credit(counts: DataFrame) -> DataFrame:
    return counts.withColumn("wins", col("n_positive") * 0.5 * col("n_negative"))


def _merge_score_ranges(
    score_ranges: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge adjacent score ranges, adding to ``wins`` each pair of a positive and a negative from a lower range."""
    with_negatives_below = score_ranges.withColumn(
        "below", sum_preceding("n_negative", group_cols, order_col).cast("double")
    )
    concordant_pairs = F.sum(col("wins") + col("n_positive") * col("below")).alias(
        "wins"
    )
    return with_negatives_below.groupBy(*group_cols).agg(
        *_class_total_aggs(), concordant_pairs
    )


def _auroc_from_totals(totals: DataFrame) -> DataFrame:
    """Compute AUROC as the fraction of positive-negative pairs in which the positive ranks higher."""
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    return totals.withColumn("auroc", try_divide("wins", n_pairs)).drop("wins")


def auroc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ``auroc`` from ``count_by_score`` output. Ties count as half; single-class groups get null."""
    partitioned = range_partition(counts, group_cols, ["score"])
    partition_totals = _merge_score_ranges(
        _with_tie_credit(partitioned), [*group_cols, PARTITION_ID], "score"
    )
    return _auroc_from_totals(
        _merge_score_ranges(partition_totals, group_cols, PARTITION_ID)
    )


def compute_binned_auroc(
    df: DataFrame, group_cols: Sequence[str], n_bins: int = 10_000
) -> DataFrame:
    """Approximate ``auroc`` from a histogram of scores in [0, 1]. Only pairs within the same bin can be misordered."""
    binned = df.withColumn(
        "score", least(floor(col("score") * n_bins), lit(n_bins - 1))
    )
    histogram = _with_tie_credit(count_by_score(binned, group_cols))
    return _auroc_from_totals(_merge_score_ranges(histogram, group_cols, "score"))


def compute_auc_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute step-wise ``average_precision`` and ``auroc`` from ``count_by_score`` output with a single sort.

    A group without positives has an average precision of 0.
    """
    curve = with_running_totals(
        counts, group_cols, [desc("score")], {"tp": "n_positive", "fp": "n_negative"}
    )
    positives, tp = col("n_positive"), col("tp")
    precision_sum = F.sum(positives * (tp / (tp + col("fp"))))
    totals = curve.groupBy(*group_cols).agg(
        *_class_total_aggs(),
        ratio_or_zero(precision_sum, F.sum(positives)).alias("average_precision"),
        F.sum(col("n_negative") * (tp - positives / 2)).alias("wins"),
    )
    return _auroc_from_totals(totals)


def with_orientation(auc_metrics: DataFrame) -> DataFrame:
    """Flag scores as ``flipped`` if their AUROC is below 0.5, and set ``auroc`` to that of the better direction."""
    direct_auroc = col("auroc_direct")
    return auc_metrics.withColumnRenamed("auroc", "auroc_direct").withColumns(
        {
            "flipped": coalesce(direct_auroc < 0.5, lit(False)),
            "auroc": greatest(direct_auroc, 1 - direct_auroc),
        }
    )


def to_score_counts(df: DataFrame) -> DataFrame:
    """Add the count columns of ``count_by_score`` to each row without aggregating."""
    positive = col("positive").cast("long")
    return df.withColumns({"n_positive": positive, "n_negative": 1 - positive})


def _counts_per_threshold(count_col: str) -> Column:
    return array(
        *[
            expr(f"sum(IF(score >= {pct / 100}D, {count_col}, 0))")
            for pct in THRESHOLD_PCTS
        ]
    )


def _macro_f1() -> Column:
    """Average F1 over both classes, skipping a class whose F1 is undefined (no actual or predicted rows)."""
    errors = col("fp") + col("fn")
    positive_f1, negative_f1 = (
        try_divide(col(correct_col) * 2, col(correct_col) * 2 + errors)
        for correct_col in ("tp", "tn")
    )
    return coalesce((positive_f1 + negative_f1) / 2, positive_f1, negative_f1)


def sweep_thresholds(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and macro F1 at every threshold in a single aggregation of ``count_by_score`` output."""
    threshold_counts = counts.groupBy(*group_cols).agg(
        *_class_total_aggs(),
        lit(list(THRESHOLD_PCTS)).alias("threshold_pct"),
        _counts_per_threshold("n_positive").alias("tp"),
        _counts_per_threshold("n_negative").alias("fp"),
    )
    return (
        threshold_counts.select(
            *group_cols,
            "n_positive",
            "n_negative",
            inline_outer(arrays_zip("threshold_pct", "tp", "fp")),
        )
        .withColumns(
            {"fn": col("n_positive") - col("tp"), "tn": col("n_negative") - col("fp")}
        )
        .select(
            *group_cols,
            "threshold_pct",
            "tp",
            "fp",
            "fn",
            "tn",
            _macro_f1().alias("macro_f1"),
        )
    )


def find_best_thresholds(
    counts: DataFrame, auc_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Orient each group's ``auroc``, then add the lowest threshold that maximizes macro F1 and the F1 at 0.5.

    Sweeps both score directions and then selects one using ``auc_metrics``, which avoids a join on ``counts``.
    """
    direction_key = [*group_cols, "flipped"]
    both_directions = counts.withColumn(
        "flipped", explode(lit([False, True]))
    ).withColumn(
        "score", when(col("flipped"), 1 - col("score")).otherwise(col("score"))
    )
    f1 = col("macro_f1")
    threshold = col("threshold_pct") / 100
    threshold_metrics = sweep_thresholds(both_directions, direction_key).withColumn(
        "top", F.max(f1).over(Window.partitionBy(*direction_key))
    )
    lowest_optimal_threshold = F.min(when(f1 >= col("top") - _F1_TOLERANCE, threshold))
    best_thresholds = threshold_metrics.groupBy(*direction_key).agg(
        F.max(when(threshold == 0.5, f1)).alias("f1_at_half"),
        F.max(f1).alias("best_f1"),
        when(F.max(f1) > 0, lowest_optimal_threshold)
        .otherwise(0.5)
        .alias("best_threshold"),
    )
    return with_orientation(auc_metrics).join(best_thresholds, direction_key)


def with_minmax_scores(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``scaled_score``: ``raw_score`` min-max scaled to [0, 1] within its group."""
    score_bounds = df.groupBy(*group_cols).agg(
        F.min("raw_score").alias("low"), F.max("raw_score").alias("high")
    )
    scaled = (col("raw_score") - col("low")) / (col("high") - col("low") + 1e-9)
    return join_group_stats(df, score_bounds, group_cols).select(
        *df.columns, scaled.alias("scaled_score")
    )
