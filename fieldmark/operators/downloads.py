"""Build named, labelled and validated images from URL lists and the photo host's HTTP responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from fieldmark.functions.labels import DOWNLOAD_RULE, HYBRID, NON_HYBRID, LabelRule
from fieldmark.functions.paths import (
    DATA_ROOT,
    base_name,
    join_path,
    hashed_photo_name,
    source_tag,
)
from fieldmark.functions.text import is_not_blank, slugify, trimmed
from fieldmark.kernels.decoding import UNSUPPORTED_FORMAT_MESSAGE
from fieldmark.operators.joins import anti_join, prefilter_by_keys
from fieldmark.operators.ordering import with_position
from fieldmark.operators.pictures import OK, decode_images
from fieldmark.validation import InputError, require_columns

MAX_ATTEMPTS = 3

# Unique keys of a download and of a stored source file, respectively.
DOWNLOAD_KEY = ("url", "source", "binary_label")
SOURCE_FILE_KEY = ("source", "binary_label", "path_source")


def is_valid_line(line_no_col: str) -> Column:
    """True for a URL list line that has a ``url`` and a ``label`` and is not the header row."""
    is_header = (
        (col(line_no_col) == 1)
        & lower("url").contains("url")
        & lower("label").contains("class")
    )
    return is_not_blank("url") & col("label").isNotNull() & ~is_header


def source_path() -> Column:
    """Build a download's storage path. The file name hashes URL, source and class, so sources never collide."""
    return join_path(
        f"{DATA_ROOT}/raw_sources",
        "source",
        "binary_label",
        hashed_photo_name(*DOWNLOAD_KEY),
    )


def consolidated_path() -> Column:
    """Build a download's path in the consolidated dataset, which combines all sources by class."""
    return join_path(f"{DATA_ROOT}/raw", "binary_label", base_name("path_source"))


def parse_url_lists(
    url_lists: DataFrame, hybrid_pattern: str | None = None, source: str | None = None
) -> DataFrame:
    """Filter URL lists to valid lines and add each line's source and class.

    The source name is derived from the list's file name unless ``source`` is given.
    """
    return url_lists.filter(is_valid_line("line_no")).select(
        "list_file",
        "line_no",
        trimmed("url").alias("url"),
        (slugify(lit(source)) if source else source_tag("list_file")).alias("source"),
        trimmed("label").alias("original_label"),
        DOWNLOAD_RULE.classify("label", hybrid_pattern).alias("binary_label"),
    )


def first_per_class(lines: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` lines per list and class (all if 0), adding their row number as ``position``."""
    if limit < 0:
        raise InputError(f"the limit per class must not be negative, got {limit}")
    group_cols = ["list_file", "binary_label"]
    # Up to this threshold, Spark applies the limit within each task before the shuffle, so window partitions stay small.
    if (
        0
        < limit
        <= int(
            lines.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
    ):
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy("line_no"))
        first_lines = lines.withColumn("position", rank).filter(
            col("position") <= limit
        )
        return first_lines.withColumn("position", col("position").cast("long"))
    numbered = with_position(lines, group_cols, ["line_no"]).drop("group_size")
    return numbered.filter(col("position") <= limit) if limit else numbered


def summarize_url_lists(lines: DataFrame) -> DataFrame:
    """Count each list's images, hybrids, and hybrids matched only by the user-supplied pattern."""
    is_hybrid = col("binary_label") == HYBRID
    counts = lines.groupBy("list_file", "source").agg(
        count("*").alias("n_images"),
        count_if(is_hybrid).alias("n_hybrid"),
        count_if(
            is_hybrid & (DOWNLOAD_RULE.classify("original_label") != HYBRID)
        ).alias("n_by_pattern"),
    )
    n_hybrid = col("n_hybrid")
    classes = concat_ws(
        ",", when(n_hybrid > 0, HYBRID), when(n_hybrid < col("n_images"), NON_HYBRID)
    )
    return counts.withColumn("classes", classes)


def get_pending_downloads(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the distinct downloads that are not stored yet, with the number of lines requesting each."""
    requested = lines.groupBy(*DOWNLOAD_KEY).agg(count("*").alias("n_lines"))
    stored = files.select(col("path").alias("path_source"))
    pending = anti_join(
        requested.withColumn("path_source", source_path()), stored, ["path_source"]
    )
    return pending.select(*DOWNLOAD_KEY, "path_source", "n_lines")


def extract_sheet_photos(sheets: DataFrame, rule: LabelRule) -> DataFrame:
    """Return the distinct (photo URL, class) pairs in label sheets, with each photo's file name."""
    valid_rows = require_columns(sheets, ("image_url", "tipo"), "label sheets").filter(
        is_not_blank("image_url")
    )
    pairs = valid_rows.select(
        trimmed("image_url").alias("image_url"),
        rule.classify("tipo").alias("class_name"),
    )
    return pairs.distinct().withColumn("name", hashed_photo_name("image_url"))


def is_successful_response() -> Column:
    """True for a fetch attempt within ``MAX_ATTEMPTS`` that returned HTTP 200 and a non-empty body."""
    return (
        (col("attempt_no") <= MAX_ATTEMPTS)
        & (col("http_status") == 200)
        & (length("body") > 0)
    )


def filter_successful_responses(attempts: DataFrame) -> DataFrame:
    """Keep successful attempts, renaming ``body`` to ``content``."""
    responses = attempts.filter(is_successful_response())
    return responses.select(
        "url", "attempt_no", "attempt_id", "fetched_at", col("body").alias("content")
    )


def get_first_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest response per URL. There is no fallback to a later response if its body is corrupt."""
    values = struct(*[name for name in responses.columns if name != "url"])
    earliest = min_by(values, struct("attempt_no", "attempt_id")).alias("reply")
    return responses.groupBy("url").agg(earliest).select("url", "reply.*")


def fetch(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Resolve distinct requests (``url`` and target ``path``) against the recorded responses.

    ``outcome`` is ``downloaded``, with the image in the ``image_files`` columns; ``invalid`` if the response is not
    a complete image; or ``failed`` if there is no successful response. Images with no installed decoder are still stored.
    """
    joined = requests.join(
        get_first_responses(
            prefilter_by_keys(filter_successful_responses(attempts), requests, ["url"])
        ),
        "url",
        "left",
    )
    files = joined.select("path", col("fetched_at").alias("modified_at"), "content")
    is_image = col("verdict").isin(OK, UNSUPPORTED_FORMAT_MESSAGE)
    outcome = (
        when(is_image, "downloaded")
        .when(col("content").isNull(), "failed")
        .otherwise("invalid")
    )
    image_content = when(is_image, col("content"))
    return decode_images(files, keep_content=True).select(
        "path",
        "modified_at",
        length(image_content).cast("long").alias("size_bytes"),
        image_content.alias("content"),
        outcome.alias("outcome"),
    )


def summarize_retries(attempts: DataFrame) -> DataFrame:
    """Summarize each URL's attempts within ``MAX_ATTEMPTS``: attempt count, first success and last HTTP status."""
    success_bytes = when(is_successful_response(), length("body").cast("long")).alias(
        "body_bytes"
    )
    distinct_attempts = (
        attempts.filter(col("attempt_no") <= MAX_ATTEMPTS)
        .select(
            "url",
            "attempt_id",
            "attempt_no",
            "fetched_at",
            "http_status",
            success_bytes,
        )
        .distinct()
    )
    first_success = F.min(
        when(
            col("body_bytes").isNotNull(),
            struct("attempt_no", "attempt_id", "body_bytes"),
        )
    )
    return distinct_attempts.groupBy("url").agg(
        count("*").alias("n_attempts"),
        first_success.isNotNull().alias("succeeded"),
        first_success["attempt_no"].alias("success_attempt_no"),
        first_success["body_bytes"].alias("body_bytes"),
        max_by("http_status", struct("fetched_at", "attempt_id")).alias("last_status"),
    )


def build_consolidated_index(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger to one row per file, with its latest label and its path in the consolidated dataset."""
    valid_entries = ledger.filter(
        is_not_blank("source")
        & is_not_blank("binary_label")
        & is_not_blank("path_source")
    )
    files = valid_entries.groupBy(*SOURCE_FILE_KEY).agg(
        max_by("original_label", "entry_no").alias("original_label")
    )
    return files.withColumn("path_consolidated", consolidated_path())
