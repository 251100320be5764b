"""Ingestion of CSV files from the ``csv_files`` table or from a glob pattern."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldmark.functions.dates import parse_iso_date
from fieldmark.operators import versions
from fieldmark.operators.sheets import REQUIRED_SHEET_COLUMNS
from fieldmark.runtime import run_in_parallel
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources import deliveries
from fieldmark.sources.delimited import FileInput
from fieldmark.sources.folders import read_text_files
from fieldmark.sources.tables import read_table

log = logging.getLogger(__name__)

_MAX_LOGGED_WARNINGS = 100


def _read_csv_files(spark: SparkSession, data_dir: str, file_type: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files").filter(
        col("path").startswith(f"{file_type}/")
    )


def _quarantine_rejected(parsed: deliveries.ParseResult, outputs: Outputs) -> DataFrame:
    """Write rejected records and files to ``quarantine``, log the rejected files, and return the valid rows."""
    table = outputs.table("quarantine")
    rejected_files = (
        table.replace(parsed.rejected)
        .read()
        .filter(col("cells").isNull())
        .take(_MAX_LOGGED_WARNINGS)
    )
    if rejected_files:
        reasons = "; ".join(
            f"{file.source_file} ({file.reason})" for file in rejected_files
        )
        log.warning(
            "skipped files, all of which are listed in %s: %s", table.path, reasons
        )
    return parsed.rows


def _write_observations(parsed: deliveries.ParseResult, outputs: Outputs) -> DataFrame:
    records = parsed.rows.drop("record_no").withColumn(
        "observed_on", parse_iso_date("observed_on")
    )
    table, _ = run_in_parallel(
        outputs.spark,
        lambda: outputs.table("observations").replace(records),
        lambda: _quarantine_rejected(parsed, outputs),
    )
    return table.read()


def load_export_files(pattern: str, outputs: Outputs) -> DataFrame:
    """Parse the export files matching a glob pattern into typed records and write them to ``observations``."""
    return _write_observations(
        deliveries.read_exports(read_text_files(outputs.spark, pattern)), outputs
    )


def load_sheets(
    files: FileInput,
    outputs: Outputs,
    required_columns: Sequence[str] = REQUIRED_SHEET_COLUMNS,
) -> DataFrame:
    """Read sheet files, quarantining files that lack a required column and records with too many fields."""
    return _quarantine_rejected(
        deliveries.read_sheets(files, required_columns), outputs
    )


def load_labelled_urls(files: FileInput, outputs: Outputs) -> DataFrame:
    """Read the photo URL and label of each sheet record, quarantining files that have neither."""
    return _quarantine_rejected(deliveries.read_labelled_urls(files), outputs)


def load_url_lists(files: FileInput, outputs: Outputs) -> DataFrame:
    """Read URL list files, quarantining files with no valid records."""
    return _quarantine_rejected(deliveries.read_url_lists(files), outputs)


def load_ledgers(files: FileInput, outputs: Outputs) -> DataFrame:
    """Read ledger files into a lookup from URL to file name, quarantining files that lack required columns."""
    return _quarantine_rejected(deliveries.read_ledgers(files), outputs)


def merge_exports(
    observations: DataFrame, files: FileInput, outputs: Outputs, *columns: str
) -> DataFrame:
    """Upsert export files into ``current_observations`` and return it, limited to ``id`` and ``columns`` if given.

    The first merge initializes the table from ``observations``. Later merges write only changed rows.
    """
    target_table = outputs.keyed("current_observations", ["id"])

    def initialize_target() -> None:
        if not target_table.exists():
            target_table.upsert(versions.deduplicate_observations(observations))

    def parse_exports() -> DataFrame:
        parsed = deliveries.read_exports(files, needed=("id", "updated_at"))
        return _quarantine_rejected(parsed, outputs).select(*observations.columns)

    _, updates = run_in_parallel(outputs.spark, initialize_target, parse_exports)
    target_table.upsert(
        versions.filter_newer_versions(
            updates, target_table.read(*versions.PRECEDENCE_COLUMNS)
        )
    )
    return target_table.read(*columns)


def load_observation_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all export files into one typed table and quarantine invalid records.

    Writes ``observations`` and ``quarantine``. Returns one row per valid record with its ``source_file``, without
    deduplication.
    """
    outputs = Outputs(spark, out_dir, "load_observation_exports")
    return _write_observations(
        deliveries.read_exports(_read_csv_files(spark, data_dir, "exports")), outputs
    )


def merge_new_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert observations from the export files and report the merge action for each one.

    The most recently updated record is kept, so stale and duplicate exports have no effect. Stores all columns in
    ``current_observations`` and returns one row per id, with an ``action`` of inserted, updated or kept.
    """
    return merge_exports(
        read_table(spark, data_dir, "observations"),
        _read_csv_files(spark, data_dir, "exports"),
        Outputs(spark, out_dir, "merge_new_exports"),
        *("updated_at", "latitude", "longitude", "scientific_name", "action"),
    )


def read_sheet_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union all label sheet files, regardless of delimiter and column order.

    Returns the records as strings, numbered within each file. Files that lack a required column and records with
    more fields than their header are written to ``quarantine``.
    """
    return load_sheets(
        _read_csv_files(spark, data_dir, "sheets"),
        Outputs(spark, out_dir, "read_sheet_files"),
    )


def check_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each sheet file against the required columns.

    Returns one row per file with its delimiter, its missing columns and whether it has the optional county column.
    """
    return deliveries.inspect_sheet_headers(_read_csv_files(spark, data_dir, "sheets"))


def read_url_list_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union all lists of photo URLs and labels, with or without a header.

    Returns the trimmed URL and label of each valid record. Files with no valid records are listed in ``quarantine``.
    """
    return load_url_lists(
        _read_csv_files(spark, data_dir, "lists"),
        Outputs(spark, out_dir, "read_url_list_files"),
    )


def read_ledger_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest file name for each URL in the download ledgers.

    Records are ordered by ledger path, then position. Files missing a URL or path column are listed in ``quarantine``.
    """
    return load_ledgers(
        _read_csv_files(spark, data_dir, "ledgers"),
        Outputs(spark, out_dir, "read_ledger_files"),
    )
