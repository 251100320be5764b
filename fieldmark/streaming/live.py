"""Helpers for starting streaming queries and writing their output.

Spark may reprocess a micro-batch after a restart, so all writes in this module are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldmark.runtime import materialize, scratch_scope
from fieldmark.sinks.outputs import KeyedTable, Outputs


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def caught_up(self) -> DataFrame:
        """Wait for a query started without an interval to process all available files, then read its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    writer: DataStreamWriter, outputs: Outputs, interval: str | None
) -> StreamingQuery:
    """Start or resume a checkpointed query, triggering every ``interval`` or using ``availableNow`` if it is unset."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", outputs.path("progress")
    ).start()


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows, then clean up its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(outputs.spark):
            write_batch(batch_df, batch_id)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        outputs,
        interval,
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    outputs: Outputs,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingTable:
    """Apply ``transform`` to each micro-batch's updated aggregates and upsert the result into ``table``."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.upsert(transform(df))
    )
    return StreamingTable(start(writer, outputs, interval), table.read)


def compute_running_totals(
    table: KeyedTable, counts: DataFrame, batch_id: int
) -> DataFrame:
    """Add ``counts`` to the stored totals and return the updated rows, or no rows if the batch was already applied."""
    value_columns = [name for name in counts.columns if name not in table.key]
    batch_counts = counts.withColumn("batch_id", lit(batch_id).cast("long"))
    if not table.exists():
        return batch_counts
    batch_counts = materialize(batch_counts)
    return (
        batch_counts.unionByName(table.find(batch_counts, *value_columns, "batch_id"))
        .groupBy(*table.key)
        .agg(
            *[F.sum(name).alias(name) for name in value_columns],
            F.max("batch_id").alias("batch_id"),
            count_if(col("batch_id") == batch_id).alias("times_counted"),
        )
        .filter(col("times_counted") == 1)
        .drop("times_counted")
    )
