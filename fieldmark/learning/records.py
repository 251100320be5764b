"""Experiment tracking tables written by trainers, in the schemas that the run comparison jobs expect."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, now
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmark.learning.runs import RunLog
from fieldmark.operators import epochs, metric_record
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import SCHEMAS, read_table


def log_epochs(logits_df: DataFrame, runs_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Append metrics for the validation passes not yet in the ``metrics`` table, and return the full table."""
    table = outputs.table("metrics")
    if table.exists():
        logits_df = metric_record.filter_unlogged_passes(logits_df, table.read())
    return table.append(
        metric_record.compute_all_metrics(epochs.score_samples(logits_df, runs_df))
    ).read()


def publish_runs(
    runs: dict[int, RunLog], metadata: dict, logits_df: DataFrame, outputs: Outputs
) -> None:
    """Write ``training_runs`` (one row per fold, with the columns in ``metadata``) and ``metric_log``.

    The log combines the trainer's own metrics with the remaining ones derived from the validation ``logits_df``.
    """
    spark = outputs.spark
    run_rows = [
        metadata | {"run_id": fold, "cv_fold": fold, "started_at": run.started_at}
        for fold, run in runs.items()
    ]
    runs_df = (
        outputs.table("training_runs")
        .replace(_table(spark, "training_runs", run_rows))
        .read()
    )
    trainer_metrics = [
        {
            "run_id": fold,
            "step": epoch.number,
            "metric": name,
            "raw_value": repr(float(value)),
        }
        for fold, run in runs.items()
        for epoch in run.epochs[1:]
        for name, value in epoch.metrics.items()
    ]
    metrics_df = log_epochs(logits_df, runs_df, outputs).where(
        ~col("metric").isin({row["metric"] for row in trainer_metrics})
    )
    derived_df = metrics_df.select(
        "run_id", "step", "metric", col("value").cast("string").alias("raw_value")
    )
    log_df = (
        _table(spark, "metric_log", trainer_metrics)
        .drop("logged_at")
        .unionByName(derived_df)
    )
    outputs.table("metric_log").replace(
        log_df.withColumn("logged_at", convert_timezone(None, lit("UTC"), now()))
    )


def read_tracking_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``training_runs`` or ``metric_log`` from a trainer's output directory, falling back to the source table."""
    output_table = Outputs(spark, data_dir).table(name)
    return (
        output_table.read()
        if output_table.exists()
        else read_table(spark, data_dir, name)
    )


def _table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
