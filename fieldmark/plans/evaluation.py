"""Evaluation metrics computed from the validation logits saved by training runs.

An evaluation pass is identified by run, epoch and model variant (base or EMA). Metrics use only samples with a
finite logit for each of the run's classes and a valid true class. A sample's score is the predicted probability of
the run's positive class.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_size, avg, col, get, lit, nullif

from fieldmark.functions.text import trimmed
from fieldmark.functions.vectors import all_finite
from fieldmark.learning.records import log_epochs
from fieldmark.operators import confusion, curves, epochs, metric_record
from fieldmark.operators.epochs import EVAL_PASS_KEY
from fieldmark.operators.sheets import get_first_row_per_photo
from fieldmark.runtime import materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import read_table


def _read_logits_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "val_logits"), read_table(
        spark, data_dir, "training_runs"
    )


def _load_scored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return epochs.score_samples(*_read_logits_and_runs(spark, data_dir))


def evaluate_epochs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log all metrics for every epoch and return the summary metrics pivoted to wide format.

    Appends only finite values to ``metrics``, skipping evaluation passes that are already logged.
    """
    metrics = log_epochs(
        *_read_logits_and_runs(spark, data_dir),
        Outputs(spark, out_dir, "evaluate_epochs"),
    )
    return metric_record.pivot_summary_metrics(metrics)


def softmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logits to class probabilities, a predicted label and its confidence.

    Returns one row per finite logit vector. The label falls back to the class index if the run has no class names.
    """
    return epochs.predictions(*_read_logits_and_runs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each evaluation pass, including zero-count cells.

    Returns one row per pass, true class and predicted class.
    """
    return confusion.full_matrix(
        confusion.confusion_cells(_load_scored_samples(spark, data_dir), EVAL_PASS_KEY),
        EVAL_PASS_KEY,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each evaluation pass.

    ``entry`` is a class index, ``macro`` for the unweighted mean or ``weighted`` for the support-weighted mean.
    """
    cells = confusion.confusion_cells(
        _load_scored_samples(spark, data_dir), EVAL_PASS_KEY
    )
    return confusion.report(confusion.class_scores(cells, EVAL_PASS_KEY), EVAL_PASS_KEY)


def auroc_with_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUROC of each evaluation pass and flag inverted scores.

    Tied pairs count as 0.5. AUROC is null unless the pass has both positive and negative samples.
    """
    aurocs = curves.auroc(
        curves.count_by_score(_load_scored_samples(spark, data_dir), EVAL_PASS_KEY),
        EVAL_PASS_KEY,
    )
    return curves.with_orientation(aurocs)


def approx_auroc(spark: SparkSession, data_dir: str, bins: int = 10_000) -> DataFrame:
    """Approximate the AUROC of each evaluation pass from a histogram to avoid sorting the scores.

    Scores in the same bin are treated as ties. The result is not corrected for inverted scores.
    """
    aurocs = curves.compute_binned_auroc(
        _load_scored_samples(spark, data_dir), EVAL_PASS_KEY, bins
    )
    return aurocs.select(
        *EVAL_PASS_KEY, (col("n_positive") + col("n_negative")).alias("n"), "auroc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and macro average precision per pass, which is more informative than AUROC for rare classes.

    Classes are evaluated one-vs-rest. Tied scores share a threshold and no interpolation is applied.
    """
    macro_ap = (
        avg("average_precision")
        .over(Window.partitionBy(*EVAL_PASS_KEY))
        .alias("macro_average_precision")
    )
    auc_metrics = curves.compute_auc_metrics(
        epochs.count_by_class_and_score(_load_scored_samples(spark, data_dir)),
        epochs.EVAL_PASS_CLASS_KEY,
    )
    return auc_metrics.select(
        *EVAL_PASS_KEY, "class_idx", "n_positive", "average_precision", macro_ap
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate decision thresholds from 5% to 95% for each evaluation pass.

    Returns the true and false positive and negative counts and the macro F1 per pass and threshold.
    """
    return curves.sweep_thresholds(
        curves.to_score_counts(_load_scored_samples(spark, data_dir)), EVAL_PASS_KEY
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the decision threshold for each evaluation pass after correcting inverted scores.

    Picks the lowest threshold in the sweep that maximizes macro F1.
    """
    score_counts = materialize(
        curves.count_by_score(_load_scored_samples(spark, data_dir), EVAL_PASS_KEY)
    )
    best_thresholds = curves.find_best_thresholds(
        score_counts, curves.auroc(score_counts, EVAL_PASS_KEY), EVAL_PASS_KEY
    )
    return best_thresholds.select(
        *EVAL_PASS_KEY, "flipped", "f1_at_half", "best_f1", "best_threshold"
    )


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale binary decision values to [0, 1] without treating them as probabilities.

    The margin between the two logits is min-max scaled within each evaluation pass.
    """
    logits = col("logits")
    binary_samples = read_table(spark, data_dir, "val_logits").filter(
        (array_size(logits) == 2) & all_finite(logits)
    )
    margin = (get(logits, 1).cast("double") - get(logits, 0)).alias("raw_score")
    return curves.with_minmax_scores(
        binary_samples.select(*EVAL_PASS_KEY, "sample_no", margin), EVAL_PASS_KEY
    )


def validation_accuracy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy by state for each run's best model.

    The best model is the EMA variant at the epoch with the highest balanced accuracy. A photo's state comes from
    its first label sheet row and defaults to ``unknown``.
    """
    first_rows = get_first_row_per_photo(
        read_table(spark, data_dir, "label_sheets"), ["place_state_name"]
    )
    states = first_rows.select(
        "name", nullif(trimmed("place_state_name"), lit("")).alias("state")
    )
    return epochs.compute_accuracy_by_state(
        epochs.filter_best_epoch_samples(_load_scored_samples(spark, data_dir)), states
    )
