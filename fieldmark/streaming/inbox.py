"""Read incoming Parquet files as a stream, or replay a stored table as one."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import SCHEMAS, read_table, get_table_path

MAX_FILES_PER_BATCH = 1_000

# By default Spark ignores files over a week older than the newest, which often skips moved or restored files.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream files from ``folder`` using the declared schema of ``table``, regardless of modification time."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(folder)


def replay_table(
    data_dir: str,
    table: str,
    columns: Sequence[str],
    outputs: Outputs,
    n_batches: int = 3,
) -> DataFrame:
    """Stream ``columns`` of a stored table to backfill a job and pick up files added later.

    Each call copies those columns from unprocessed files into ``inbox``, exactly once and without a shuffle. The copy
    is split so that even a single file yields ``n_batches`` micro-batches and a restart does not lose all progress.
    """
    spark = outputs.spark
    inbox = outputs.path("inbox")
    rows_per_file = math.ceil(read_table(spark, data_dir, table).count() / n_batches)
    # The file stream source only accepts a single file as a glob, so wrap the last character in brackets.
    path = get_table_path(data_dir, table)
    writer = (
        read_file_stream(spark, f"{path[:-1]}[{path[-1]}]", table)
        .select(*columns)
        .writeStream
    )
    writer = writer.options(
        checkpointLocation=outputs.path("inbox_progress"),
        maxRecordsPerFile=rows_per_file,
    )
    writer.trigger(availableNow=True).start(inbox, "parquet").awaitTermination()

    n_files = len(spark.read.schema(SCHEMAS[table]).parquet(inbox).inputFiles())
    return read_file_stream(
        spark, inbox, table, min(max(1, n_files // n_batches), MAX_FILES_PER_BATCH)
    ).select(*columns)
