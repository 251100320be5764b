"""Resolve not-modified WARC revisit records to their original content.

On a "304 Not Modified" response, a crawler stores a revisit record with no payload. Its content comes from the latest
prior full response for the same canonical URL, provided that the cache validators match (RFC 9111, section 4.3.4).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from fieldmark.functions import ColumnOrName, prevent_inlining
from fieldmark.llm.columns import let
from fieldmark.operators.joins import join_group_stats, salt_hot_keys
from fieldmark.operators.ordering import PARTITION_ID, range_partition
from fieldmark.runtime import materialize

# Headers that a 304 response may update (RFC 9110, section 15.4.5). None of them describes the payload bytes.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

RESOLVED = "resolved"
UNVERIFIED = "unverified"
MISMATCH = "validator_mismatch"
NO_ORIGINAL = "no_original"

_RECORD_COLUMNS = (
    "record_id",
    "record_type",
    "target_uri",
    "warc_date",
    "profile",
    "status",
    "payload",
)
_HEADERS_TYPE = "array<struct<name: string, value: string>>"


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Lowercases the scheme and host; strips angle brackets, credentials, the default port and the fragment; replaces an
    empty path with ``/``; and sorts the query parameters. For non-URL text, only brackets and the fragment are stripped.
    """

    def normalize(stripped: Column) -> Column:
        raw_origin = lower(regexp_extract(stripped, r"^[^:/?]+://[^/?]*", 0))
        origin = regexp_replace(raw_origin, r"(?<=//).*@|\.(?=:\d*\z|\z)", "")
        origin = regexp_replace(origin, r"^(http:.*):80\z|^(https:.*):443\z", "$1$2")
        path = regexp_extract(stripped, r"://[^/?]*/?([^?]*)", 1)
        parameters = sort_array(
            array_remove(split(regexp_extract(stripped, r"(?s)\?(.*)", 1), "&"), "")
        )
        query = regexp_replace(concat_ws("&", parameters), r"(?s)^(?=.)", "?")
        return when(raw_origin == "", stripped).otherwise(
            concat(origin, lit("/"), path, query)
        )

    return let(substring_index(btrim(url, lit("<> \t\r\n")), "#", 1), normalize)


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the columns of ``warc.RECORDS_SCHEMA``.

    Each row has the revisit's ``record_id``, ``target_uri`` and ``warc_date``, the canonical ``url``, the
    ``original_id`` and ``original_date`` of the latest strictly earlier response with status 200 and a payload, and
    one of these ``outcome`` values:

    ``resolved``
        the ETags match or, if either is missing, the Last-Modified headers match;
    ``unverified``
        the two records have no validator in common;
    ``validator_mismatch``
        the revisit validates a version other than the latest archived one;
    ``no_original``
        no such response exists, or the revisit is missing its URL or date.

    The first two outcomes include the original's ``payload`` and ``headers``, with ``updatable_headers`` overwritten
    by the revisit's values. Date ties between responses are broken by the highest ``record_id``. Null headers are
    treated as empty, duplicate revisits are preserved, and extra columns are ignored. Payloads are shuffled once, and
    arbitrary URL skew is supported.
    """
    headers = coalesce("headers", array().cast(_HEADERS_TYPE)).alias("headers")
    projected = records.select(*_RECORD_COLUMNS, headers)
    url = prevent_inlining(canonical_url("target_uri"))
    not_modified = col("profile").contains("server-not-modified") | (
        col("status") == 304
    )
    revisits = projected.filter(
        (col("record_type") == "revisit") & not_modified
    ).withColumn("url", url)
    is_full_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & col("payload").isNotNull()
    )
    responses = (
        projected.filter(is_full_response)
        .dropna(subset=["target_uri", "warc_date"])
        .withColumn("url", url)
    )

    dated_revisits = materialize(_with_original_date(revisits, responses))
    original = struct("record_id", "headers", "payload").alias("original")
    candidates = responses.select(
        "url", col("warc_date").alias("original_date"), original
    )
    dated_revisits, candidates, join_keys = salt_hot_keys(
        dated_revisits, candidates, ["url", "original_date"]
    )
    joined = dated_revisits.join(
        candidates.groupBy(*join_keys).agg(F.max("original").alias("original")),
        join_keys,
        "left",
    )

    original_headers = col("original.headers")
    revisit_headers = col("headers")
    is_usable = col("outcome").isin(RESOLVED, UNVERIFIED)
    return joined.withColumn(
        "outcome", _revisit_outcome(original_headers, revisit_headers)
    ).select(
        "record_id",
        "target_uri",
        "warc_date",
        "url",
        col("original.record_id").alias("original_id"),
        "original_date",
        "outcome",
        when(
            is_usable,
            _merge_headers(original_headers, revisit_headers, updatable_headers),
        ).alias("headers"),
        when(is_usable, col("original.payload")).alias("payload"),
    )


def _with_original_date(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``original_date`` to each revisit using an as-of join against the responses.

    Records are range-partitioned by URL and time into partitions of similar size. A revisit uses the latest prior
    response in its own partition, falling back to the last response across all preceding partitions.
    """
    captures = (
        responses.select("url", "warc_date")
        .distinct()
        .withColumn("is_response", lit(True))
    )
    revisit_rows = revisits.select(
        "url", "warc_date", "record_id", "target_uri", "headers"
    )
    order_cols = ["warc_date", "is_response", "record_id"]
    timeline = materialize(
        revisit_rows.withColumn("is_response", lit(False)).unionByName(
            captures, allowMissingColumns=True
        )
    )
    timeline = materialize(range_partition(timeline, ["url"], order_cols))

    capture = when(col("is_response"), struct("url", "warc_date"))
    preceding_partitions = Window.orderBy(PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = timeline.groupBy(PARTITION_ID).agg(
        F.max(F.max(capture)).over(preceding_partitions).alias("carried")
    )
    running_window = (
        Window.partitionBy(PARTITION_ID, "url")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = coalesce(F.max(capture).over(running_window), "carried")
    forward_filled = join_group_stats(timeline, carryover, [PARTITION_ID]).withColumn(
        "latest", latest
    )
    original_date = when(
        col("latest.url") == col("url"), col("latest.warc_date")
    ).alias("original_date")
    return forward_filled.filter(~col("is_response")).select(
        *revisit_rows.columns, original_date
    )


def _get_header(headers: Column, name: str) -> Column:
    return trim(
        get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)["value"]
    )


def _revisit_outcome(original_headers: Column, revisit_headers: Column) -> Column:
    # A weak ETag validates a strong one with the same value, but a strong ETag does not validate a weak one.
    original_etag = _get_header(original_headers, "etag")
    etags_match = _get_header(revisit_headers, "etag").isin(
        original_etag, concat(lit("W/"), original_etag)
    )
    validators_match = coalesce(
        etags_match,
        _get_header(revisit_headers, "last-modified")
        == _get_header(original_headers, "last-modified"),
    )
    outcome = let(
        validators_match,
        lambda is_match: when(is_match, RESOLVED)
        .when(~is_match, MISMATCH)
        .otherwise(UNVERIFIED),
    )
    return when(original_headers.isNull(), NO_ORIGINAL).otherwise(outcome)


def _merge_headers(
    original_headers: Column, revisit_headers: Column, updatable_headers: Sequence[str]
) -> Column:
    def upsert(updates: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return exists(
                updates,
                lambda update: lower(update["name"]).eqNullSafe(lower(header["name"])),
            )

        return concat(
            F.filter(original_headers, lambda header: ~is_updated(header)), updates
        )

    return let(
        F.filter(
            revisit_headers,
            lambda header: lower(header["name"]).isin(
                *map(str.lower, updatable_headers)
            ),
        ),
        upsert,
    )
