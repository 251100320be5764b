"""Jobs that download labelled images and maintain the ledgers. Responses are replayed from ``fetch_attempts``."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from fieldmark.functions.labels import PREPARE_RULE
from fieldmark.functions.paths import DATA_ROOT, base_name, join_path
from fieldmark.operators import downloads
from fieldmark.operators.joins import anti_join, lookup_join
from fieldmark.operators.ordering import with_position
from fieldmark.operators.splits import is_valid_train_ratio, stratified_split
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sinks.outputs import Outputs, OutputTable
from fieldmark.sources.tables import read_table_with_inferred_schema, read_table
from fieldmark.validation import require_rows

TRAIN_RATIO = 0.85
TRIAL_LIMIT = 50

# Regex matching the terms for a crossbreed in Portuguese labels.
CROSSBREED_PATTERN = "mesti[cç]|^cruz| x "

# Takes a DataFrame with a ``url`` column and returns all fetch attempts for those URLs, and possibly for others.
ResponseFetcher = Callable[[DataFrame], DataFrame]

_LINE_KEY = ("list_file", "line_no")
_ERROR_COLUMNS = ("url", "source", "original_label")
_OK_COLUMNS = (*_ERROR_COLUMNS, "binary_label", "path_source")
_INDEX_COLUMNS = (
    "source",
    "original_label",
    "binary_label",
    "path_source",
    "path_consolidated",
)


def _get_image_table(outputs: Outputs) -> OutputTable:
    return outputs.table("pictures", ["outcome"])


def make_replay_fetcher(attempts: DataFrame) -> ResponseFetcher:
    """Return a fetcher that serves every request from a log of recorded attempts."""
    return lambda urls: attempts


def union_downloaded_images(
    files: DataFrame, outputs: Outputs, consolidated: bool = False
) -> DataFrame:
    """Union ``files`` with the images already downloaded to ``outputs``.

    With ``consolidated``, per-source paths are rewritten to per-class paths under ``raw``; no image data is copied.
    """
    image_table = _get_image_table(outputs)
    if not image_table.exists():
        return files
    downloaded = (
        image_table.read().filter(col("outcome") == "downloaded").select(*files.columns)
    )
    if consolidated:
        remapped = downloaded.withColumn(
            "path", regexp_replace("path", "/raw_sources/[^/]*/", "/raw/")
        )
        downloaded = anti_join(remapped, files, ["path"])
    return files.unionByName(downloaded)


def read_output_ledger(outputs: Outputs) -> DataFrame | None:
    """Read ``ok_ledger`` from ``outputs`` in the ``download_ledger`` schema, or return None if nothing was logged."""
    ledger = outputs.table("ok_ledger")
    batches = [
        ledger.read(folder).withColumn("run", lit(run))
        for run, folder in enumerate(ledger.folders())
    ]
    if not batches:
        return None
    entries = with_position(
        reduce(DataFrame.unionByName, batches), [], ["run", *_LINE_KEY]
    )
    return entries.select(col("position").alias("entry_no"), *_OK_COLUMNS)


def _fetch_and_store_images(
    requests: DataFrame, files: DataFrame, fetcher: ResponseFetcher, outputs: Outputs
) -> DataFrame:
    """Fetch and store missing images once per ``url`` and ``path``, and add an ``outcome`` to every request."""
    distinct_requests = requests.select("url", "path").distinct()
    pending = materialize(
        anti_join(distinct_requests, union_downloaded_images(files, outputs), ["path"])
    )
    fetched = (
        _get_image_table(outputs)
        .append(downloads.fetch(pending, fetcher(pending)))
        .read_last_write()
    )
    return lookup_join(requests, fetched.select("path", "outcome"), ["path"]).fillna(
        "existing", ["outcome"]
    )


def download_lists(
    url_entries: DataFrame, files: DataFrame, fetcher: ResponseFetcher, outputs: Outputs
) -> DataFrame:
    """Download ``parse_url_lists`` entries to ``pictures``; append to ``ok_ledger``, ``error_ledger`` and ``index``.

    Images are written before any ledger references them. Ledger rows include their source file and line number,
    so a restart appends only the missing rows.
    """
    requests = materialize(url_entries.withColumn("path", downloads.source_path()))
    require_rows(requests, "the URL lists hold no usable line")
    results = _fetch_and_store_images(
        requests, files, fetcher, outputs
    ).withColumnRenamed("path", "path_source")
    results = materialize(results.select(*_LINE_KEY, *_OK_COLUMNS, "outcome"))
    is_stored = col("outcome").isin("existing", "downloaded")
    stored = results.filter(is_stored).withColumn(
        "path_consolidated", downloads.consolidated_path()
    )

    def append_to_ledger(
        table_name: str, df: DataFrame, columns: tuple[str, ...]
    ) -> None:
        outputs.table(table_name).append_new(
            df.select(*columns, *_LINE_KEY), (*columns, *_LINE_KEY)
        )

    run_in_parallel(
        outputs.spark,
        lambda: append_to_ledger("ok_ledger", stored, _OK_COLUMNS),
        lambda: append_to_ledger(
            "error_ledger", results.filter(~is_stored), _ERROR_COLUMNS
        ),
        lambda: append_to_ledger("index", stored, _INDEX_COLUMNS),
    )
    return results


def download_sheets(
    label_sheets: DataFrame,
    files: DataFrame,
    fetcher: ResponseFetcher,
    outputs: Outputs,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Download the label sheets' images to ``pictures`` and, if ``train_ratio`` is valid, write their ``split``."""
    photos = materialize(downloads.extract_sheet_photos(label_sheets, PREPARE_RULE))
    path = join_path(f"{DATA_ROOT}/raw", "class_name", "name")
    requests = photos.withColumns({"url": col("image_url"), "path": path})
    results = materialize(
        _fetch_and_store_images(requests, files, fetcher, outputs).select(
            *photos.columns, "outcome"
        )
    )
    unsplit_df = results.withColumn("split", lit(None).cast("string"))
    unsplit_df = unsplit_df.replace("invalid", "failed", ["outcome"])
    if not is_valid_train_ratio(train_ratio):
        return unsplit_df
    is_failed = col("outcome") == "failed"
    split_df = stratified_split(
        unsplit_df.filter(~is_failed), ["class_name"], "name", "image_url", train_ratio
    )
    return (
        outputs.table("split", ["split", "class_name"])
        .replace(split_df)
        .read()
        .unionByName(unsplit_df.filter(is_failed))
    )


def consolidate(
    ledger: DataFrame, outputs: Outputs, train_ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Append ledger files to ``index`` and, if ``train_ratio`` is valid, to ``split``, keeping existing assignments."""
    files = downloads.build_consolidated_index(ledger)
    if is_valid_train_ratio(train_ratio):
        strata = ["source", "binary_label"]
        split_df = stratified_split(
            files, strata, base_name("path_source"), "path_source", train_ratio
        )
        result = (
            outputs.table("split", ["split", "binary_label"])
            .append_new(split_df, downloads.SOURCE_FILE_KEY)
            .read()
        )
    else:
        result = files.withColumn("split", lit(None).cast("string"))
    outputs.table("index").append_new(result.drop("split"), downloads.SOURCE_FILE_KEY)
    return result


def download_labelled_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hybrid_pattern: str | None = None,
    limit_per_class: int = 0,
) -> DataFrame:
    """Download the missing images from the URL lists, store the valid responses and return each entry's outcome.

    The outcome is existing, downloaded, invalid or failed. New images are written to ``pictures``, successful entries
    to ``ok_ledger`` and ``index``, and the rest to ``error_ledger``. Reruns skip what is already stored and logged.
    """
    url_entries = downloads.parse_url_lists(
        read_table(spark, data_dir, "url_lists"), hybrid_pattern
    )
    if limit_per_class:
        url_entries = downloads.first_per_class(url_entries, limit_per_class)
    files, attempts = (
        read_table(spark, data_dir, name) for name in ("image_files", "fetch_attempts")
    )
    outputs = Outputs(spark, out_dir, "download_labelled_images")
    return download_lists(url_entries, files, make_replay_fetcher(attempts), outputs)


def download_from_prepared(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Download the label sheets' images by class, deriving file names from the URL alone so fusion can look them up.

    Writes ``pictures`` and ``split``. Returns one row per image and class with its outcome and split assignment.
    """
    label_sheets = read_table_with_inferred_schema(spark, data_dir, "label_sheets")
    files, attempts = (
        read_table(spark, data_dir, name) for name in ("image_files", "fetch_attempts")
    )
    outputs = Outputs(spark, out_dir, "download_from_prepared")
    return download_sheets(
        label_sheets, files, make_replay_fetcher(attempts), outputs, train_ratio
    )


def consolidate_and_split_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Consolidate the downloads from all sources into one dataset by class, splitting each source independently.

    Appends the ledger's files to ``index`` and ``split`` and returns them. Existing assignments are preserved.
    A ``train_ratio`` outside [0.5, 1) disables splitting.
    """
    outputs = Outputs(spark, out_dir, "consolidate_and_split_downloads")
    return consolidate(
        read_table(spark, data_dir, "download_ledger"), outputs, train_ratio
    )


def download_dry_run(
    spark: SparkSession, data_dir: str, hybrid_pattern: str | None = CROSSBREED_PATTERN
) -> DataFrame:
    """Preview the downloads for each URL list and the effect of ``hybrid_pattern``, without writing any output.

    Returns one row per list with its source, image and hybrid counts, and classes.
    """
    url_entries = downloads.parse_url_lists(
        read_table(spark, data_dir, "url_lists"), hybrid_pattern
    )
    return downloads.summarize_url_lists(url_entries)


def per_class_limit(
    spark: SparkSession, data_dir: str, limit: int = TRIAL_LIMIT
) -> DataFrame:
    """Select the first ``limit`` entries per URL list and class for a trial download; 0 means no limit.

    Returns the selected entries with their ``position`` within each list and class.
    """
    url_entries = downloads.parse_url_lists(read_table(spark, data_dir, "url_lists"))
    return downloads.first_per_class(url_entries.drop("source"), limit)


def pending_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a ``work_list`` of the images in the URL lists that are not stored yet.

    Returns one row per URL, source and class, with its target path and the number of entries that request it.
    """
    url_entries = downloads.parse_url_lists(read_table(spark, data_dir, "url_lists"))
    pending = downloads.get_pending_downloads(
        url_entries, read_table(spark, data_dir, "image_files")
    )
    return (
        Outputs(spark, out_dir, "pending_downloads")
        .table("work_list")
        .replace(pending)
        .read()
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each URL's three fetch attempts succeeded, if any.

    An attempt succeeds if it returns HTTP 200 with a body, even a non-image one. Duplicate attempts are counted once.
    """
    return downloads.summarize_retries(read_table(spark, data_dir, "fetch_attempts"))
