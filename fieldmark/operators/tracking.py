"""Experiment tracking: run parameters, logged metrics, best epochs and checkpoints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    first,
    floor,
    format_string,
    greatest,
    lit,
    max_by,
    min_by,
    stack,
    stddev_pop,
    struct,
    when,
)

from fieldmark.functions import prevent_inlining
from fieldmark.functions.paths import last_folder
from fieldmark.functions.text import decimal_number, finite_number, is_finite
from fieldmark.functions.vectors import all_finite, mean_absolute_difference

# The metric used to select the best epoch, and the sentinel for a missing or invalid score.
MONITOR_METRIC = "bal_acc_ema"
NO_SCORE = -1.0

STEPS_PER_BLOCK = 4096

TEXT_PARAMS = (
    "model",
    "data_dir",
    "pos_class",
    "aug_preset",
    "fusion_glob",
    "monitor_metric",
)
NUMERIC_PARAMS = (
    "epochs",
    "batch_size",
    "lr",
    "weight_decay",
    "mixup",
    "ema_decay",
    "cv_splits",
    "cv_fold",
)


def parse_finite_metrics(metric_log: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into a numeric ``value``, dropping rows where it is not a finite number."""
    value = prevent_inlining(decimal_number("raw_value")).alias("value")
    return metric_log.select("run_id", "step", "metric", value, "logged_at").filter(
        is_finite("value")
    )


def filter_monitored_metric(
    metric_log: DataFrame, monitor: str = MONITOR_METRIC
) -> DataFrame:
    """Keep the finite values of the monitored metric."""
    return parse_finite_metrics(metric_log.filter(col("metric") == monitor))


def _get_step_scores(metric_log: DataFrame, monitor: str) -> DataFrame:
    score = coalesce(finite_number("raw_value"), lit(NO_SCORE))
    return (
        metric_log.filter(col("metric") == monitor)
        .groupBy("run_id", "step")
        .agg(F.max(score).alias("value"))
    )


def _first_step_at_maximum() -> Column:
    return min_by("step", struct(-col("value"), "step"))


def find_best_steps(metric_log: DataFrame, monitor: str = MONITOR_METRIC) -> DataFrame:
    """Find the first step at which each run reached its best score, or null if it has no valid score."""
    return (
        _get_step_scores(metric_log, monitor)
        .groupBy("run_id")
        .agg(
            when(F.max("value") > NO_SCORE, _first_step_at_maximum()).alias(
                "best_step"
            ),
            greatest(F.max("value"), lit(NO_SCORE)).alias("best_value"),
            count("*").alias("n_steps"),
        )
    )


def _max_preceding(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    return F.max(value_col).over(
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def flag_improvements(
    metric_log: DataFrame, monitor: str = MONITOR_METRIC
) -> DataFrame:
    """Flag steps that score higher than all earlier steps of the same run.

    To bound window partition size, the running maximum is computed per block and combined with that of prior blocks.
    """
    block_keys = ["run_id", "block"]
    steps = _get_step_scores(metric_log, monitor).withColumn(
        "block", floor(col("step") / STEPS_PER_BLOCK)
    )
    block_max = steps.groupBy(*block_keys).agg(F.max("value").alias("top"))
    prior_blocks_max = block_max.select(
        *block_keys, _max_preceding("top", ["run_id"], "block").alias("carried")
    )
    previous_best = greatest(
        _max_preceding("value", block_keys, "step"), "carried", lit(NO_SCORE)
    )
    return (
        steps.join(prior_blocks_max, block_keys)
        .select("run_id", "step", "value", previous_best.alias("best_before"))
        .withColumn("is_new_best", col("value") > col("best_before"))
    )


def build_leaderboard(
    metric_log: DataFrame, monitor: str = MONITOR_METRIC
) -> DataFrame:
    """Return each run's best and latest value of the monitored metric. Supports streaming DataFrames."""
    latest = F.max(struct("step", "logged_at", "value"))
    return (
        filter_monitored_metric(metric_log, monitor)
        .groupBy("run_id")
        .agg(
            _first_step_at_maximum().alias("best_step"),
            F.max("value").alias("best_value"),
            latest["step"].alias("last_step"),
            latest["value"].alias("last_value"),
        )
    )


def aggregate_cv_scores(
    runs: DataFrame, metric_log: DataFrame, monitor: str = MONITOR_METRIC
) -> DataFrame:
    """Compute the mean and standard deviation of the best fold scores per CV group, using each fold's latest run."""
    scores = (
        filter_monitored_metric(metric_log, monitor)
        .groupBy("run_id")
        .agg(F.max("value").alias("score"))
    )
    n_splits = col("cv_splits")
    cv_group = format_string(
        "%s-%s-cv%d", "model", last_folder("data_dir"), n_splits
    ).alias("cv_group")
    fold_scores = (
        runs.filter(
            (n_splits > 1) & (col("cv_fold") >= 0) & (col("cv_fold") < n_splits)
        )
        .join(scores, "run_id")
        .groupBy(cv_group, "cv_splits", "cv_fold")
        .agg(max_by("score", struct("started_at", "run_id")).alias("score"))
    )
    return fold_scores.groupBy("cv_group").agg(
        count("*").cast("int").alias("n_folds"),
        (count("*") == F.max(n_splits)).alias("complete"),
        F.round(avg("score"), 9).alias("mean_score"),
        F.round(stddev_pop("score"), 9).alias("std_score"),
    )


def unpivot_run_params(runs: DataFrame) -> DataFrame:
    """Unpivot each run's effective parameters into rows of ``name`` and ``text_value`` or ``number_value``.

    Fold parameters apply only to cross-validation runs, and fusion with label sheets disables mixup.
    """
    effective_params = runs.withColumns(
        {
            **{
                name: when(col("cv_splits") > 1, col(name))
                for name in ("cv_splits", "cv_fold")
            },
            "mixup": when(col("fusion_glob") != "", 0.0).otherwise(col("mixup")),
            "monitor_metric": lit(MONITOR_METRIC),
        }
    )
    text_rows = [(lit(name), col(name), lit(None)) for name in TEXT_PARAMS]
    numeric_rows = [
        (lit(name), lit(None), col(name).cast("double")) for name in NUMERIC_PARAMS
    ]
    stack_args = [expr for row in text_rows + numeric_rows for expr in row]
    stacked = stack(lit(len(text_rows + numeric_rows)), *stack_args).alias(
        "name", "text_value", "number_value"
    )
    unpivoted = effective_params.select("run_id", stacked)
    return unpivoted.filter(
        col("text_value").isNotNull() | col("number_value").isNotNull()
    )


def compute_ema_weight_distances(tensors: DataFrame) -> DataFrame:
    """Compute the mean absolute difference between base and EMA weights, averaged over each checkpoint's tensors."""
    variants = [
        first(
            when(
                (col("model_variant") == variant) & all_finite("weights"),
                col("weights"),
            ),
            True,
        )
        for variant in ("base", "ema")
    ]
    pairs = tensors.groupBy("run_id", "epoch", "tensor").agg(
        variants[0].alias("base"), variants[1].alias("ema")
    )
    distance = when(
        array_size("base") == array_size("ema"), mean_absolute_difference("base", "ema")
    )
    return (
        pairs.withColumn("gap", distance)
        .groupBy("run_id", "epoch")
        .agg(
            count("gap").alias("n_tensors"),
            coalesce(avg("gap"), lit(0.0)).alias("mean_gap"),
        )
    )
