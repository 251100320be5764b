"""Jobs that compare training runs by their parameters, logged metrics and checkpoints.

For jobs that read only runs and the metric log, ``data_dir`` may also be the output directory of a fieldmark trainer.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.learning.records import read_tracking_table
from fieldmark.operators import tracking
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import read_table


def clean_metric_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the finite numeric values in the metric log to ``metrics`` and return them.

    Other logged values, such as NaN or lists, are dropped without failing the job.
    """
    finite_metrics = tracking.parse_finite_metrics(
        read_tracking_table(spark, data_dir, "metric_log")
    )
    return (
        Outputs(spark, out_dir, "clean_metric_log")
        .table("metrics")
        .append(finite_metrics)
        .read_last_write()
    )


def run_params(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot run parameters to long format for comparison and append those not yet in ``parameters``.

    Returns one row per run and parameter, with either a ``text_value`` or a ``number_value``.
    """
    params = tracking.unpivot_run_params(
        read_tracking_table(spark, data_dir, "training_runs")
    )
    Outputs(spark, out_dir, "run_params").table("parameters").append_new(
        params, ["run_id", "name"]
    )
    return params


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch that maximizes the monitored metric for each run.

    Ties resolve to the earliest epoch. Unparseable values are treated as -1.
    """
    return tracking.find_best_steps(read_tracking_table(spark, data_dir, "metric_log"))


def new_best_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs at which each run saved a new best model.

    Returns one row per run and epoch with its score and the previous best. Ties do not count as improvements.
    """
    return tracking.flag_improvements(
        read_tracking_table(spark, data_dir, "metric_log")
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-validation scores across folds and flag whether every fold ran.

    Returns the mean and population standard deviation of the folds' best scores per model, dataset and fold count.
    """
    runs, metric_log = (
        read_tracking_table(spark, data_dir, name)
        for name in ("training_runs", "metric_log")
    )
    return tracking.aggregate_cv_scores(runs, metric_log)


def ema_weight_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each checkpoint's EMA and base weights; a large gap means the decay is too slow.

    The gap is the mean absolute difference per tensor, averaged over tensors. Incomplete tensor pairs are excluded.
    """
    return tracking.compute_ema_weight_distances(
        read_table(spark, data_dir, "checkpoint_tensors")
    )
