"""Metrics logged for each evaluation pass, in long format: run, step, metric and value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    replace,
    struct,
    when,
)

from fieldmark.functions.text import is_finite
from fieldmark.functions.vectors import cross_entropy
from fieldmark.operators import confusion, curves
from fieldmark.operators.epochs import (
    EVAL_PASS_CLASS_KEY,
    EVAL_PASS_KEY,
    count_by_class_and_score,
)
from fieldmark.operators.joins import join_group_stats
from fieldmark.runtime import run_in_parallel, materialize

# Maps each metric column to its logged name. Per-class and confusion matrix names are suffixed with class indices.
SUMMARY_METRICS = {
    "n": "{variant}_val_n",
    "loss": "{variant}_val_loss",
    "accuracy_pct": "{variant}_val_acc",
    "balanced_accuracy": "bal_acc_{variant}",
    "mcc": "mcc_{variant}",
    "pred_pos_rate": "pred_pos_rate_{variant}",
    "auroc": "{variant}_auroc",
}
METRICS = SUMMARY_METRICS | {
    "f1_at_half": "{variant}_f1_macro",
    "best_threshold": "{variant}_best_threshold",
    "flipped": "{variant}_orientation_flipped",
    "macro_average_precision": "pr_auc_{variant}_macro",
    "precision": "prec_{variant}_c",
    "recall": "rec_{variant}_c",
    "f1": "f1_{variant}_c",
    "cell": "cm_{variant}_",
}


def compute_all_metrics(samples: DataFrame) -> DataFrame:
    """Compute all ``METRICS`` per evaluation pass from the output of ``score_samples``, dropping non-finite values.

    The samples are scanned twice: once to count by batch and prediction, and once to count by score.
    """
    classification_metrics, ranking_metrics = run_in_parallel(
        samples.sparkSession,
        lambda: _classification_metrics(samples),
        lambda: _ranking_metrics(samples),
    )
    return classification_metrics.union(ranking_metrics).filter(is_finite("value"))


def filter_unlogged_passes(outputs: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Return the model outputs of evaluation passes that are not yet in ``metric_log``."""
    logged_passes = metric_log.select(
        "run_id", col("step").alias("epoch"), "model_variant"
    ).distinct()
    return join_group_stats(outputs, logged_passes, EVAL_PASS_KEY, "left_anti")


def pivot_summary_metrics(metric_log: DataFrame) -> DataFrame:
    """Pivot the ``SUMMARY_METRICS`` in ``metric_log`` to one row per evaluation pass."""
    agg_exprs = [
        F.max(when(col("metric") == _metric_name(name), col("value"))).alias(name)
        for name in SUMMARY_METRICS
    ]
    pivoted = metric_log.groupBy(
        "run_id", col("step").alias("epoch"), "model_variant"
    ).agg(*agg_exprs)
    return pivoted.withColumn("n", col("n").cast("long"))


def _loss_metrics(batch_stats: DataFrame) -> DataFrame:
    """Average the per-batch mean losses, as trainers do. A partial last batch has the same weight as a full one."""
    batch_losses = batch_stats.groupBy(*EVAL_PASS_KEY, "batch").agg(
        (F.sum("loss") / F.sum("n")).alias("loss")
    )
    return _unpivot_metrics(
        batch_losses.groupBy(*EVAL_PASS_KEY).agg(avg("loss").alias("loss"))
    )


def _classification_metrics(samples: DataFrame) -> DataFrame:
    keys = [*EVAL_PASS_KEY, "pos_idx"]
    cm_keys = [*keys, "n_classes", "y", "pred"]
    batch = floor(col("sample_no") / col("batch_size")).alias("batch")
    agg_exprs = count("*").alias("n"), F.sum(cross_entropy("logits", "y")).alias("loss")
    batch_stats = materialize(samples.groupBy(*cm_keys, batch).agg(*agg_exprs))
    cm_counts = batch_stats.groupBy(*cm_keys).agg(F.sum("n").alias("n"))
    class_metrics = confusion.class_scores(cm_counts, keys)
    predicted_positive = F.sum(
        when(col("class_idx") == col("pos_idx"), col("predicted"))
    )
    overall_metrics = class_metrics.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        (confusion.accuracy() * 100).alias("accuracy_pct"),
        confusion.balanced_accuracy().alias("balanced_accuracy"),
        confusion.matthews_correlation().alias("mcc"),
        (predicted_positive / F.sum("support")).alias("pred_pos_rate"),
    )
    confusion_matrix = confusion.full_matrix(
        cm_counts.filter(col("model_variant") == "ema"), EVAL_PASS_KEY
    )
    return (
        _loss_metrics(batch_stats)
        .union(_unpivot_metrics(overall_metrics.drop("pos_idx")))
        .union(
            _unpivot_metrics(
                class_metrics.select(
                    *EVAL_PASS_KEY, "class_idx", *confusion.CLASS_SCORES
                ),
                "class_idx",
            )
        )
        .union(
            _unpivot_metrics(
                confusion_matrix.withColumnRenamed("n", "cell"), "true_idx", "pred_idx"
            )
        )
    )


def _ranking_metrics(samples: DataFrame) -> DataFrame:
    counts = materialize(count_by_class_and_score(samples))
    is_positive_class = col("class_idx") == col("pos_idx")
    auroc = F.max(when(is_positive_class, col("auroc"))).alias("auroc")
    macro_ap = avg("average_precision").alias("macro_average_precision")
    auc_metrics = (
        curves.compute_auc_metrics(counts, EVAL_PASS_CLASS_KEY)
        .groupBy(*EVAL_PASS_KEY)
        .agg(auroc, macro_ap)
    )
    best_thresholds = curves.find_best_thresholds(
        counts.filter(is_positive_class), auc_metrics, EVAL_PASS_KEY
    )
    return _unpivot_metrics(best_thresholds.drop("auroc_direct", "best_f1"))


def _metric_name(metric_key: str) -> Column:
    name = replace(lit(METRICS[metric_key]), lit("{variant}"), "model_variant")
    # The base variant's loss and accuracy are logged without a prefix, as val_loss and val_acc.
    return replace(name, lit("base_val_"), lit("val_"))


def _unpivot_metrics(metrics: DataFrame, *index_cols: str) -> DataFrame:
    """Unpivot the metric columns to rows, suffixing each metric name with the values of ``index_cols``."""
    suffix = concat_ws("_", *[col(name).cast("string") for name in index_cols])
    metric_cols = [
        name for name in metrics.columns if name not in (*EVAL_PASS_KEY, *index_cols)
    ]
    entries = [
        struct(
            concat(_metric_name(name), suffix).alias("metric"),
            col(name).cast("double").alias("value"),
        )
        for name in metric_cols
    ]
    return metrics.select(
        "run_id", col("epoch").alias("step"), inline(array(*entries)), "model_variant"
    )
