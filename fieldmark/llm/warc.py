"""Read WARC files, plain or gzipped, into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_to_timestamp

from fieldmark.llm.batches import ddl_to_arrow_schema, rows_to_batches, batches_to_rows

RECORDS_SCHEMA = """
    record_id string, record_type string, target_uri string, warc_date timestamp, profile string, status int,
    headers array<struct<name: string, value: string>>, payload binary
"""

# Record type of the placeholder row emitted when the rest of a file cannot be parsed. Its record_id is the file path.
DAMAGED = "damaged"

_WARC_HEADER_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-profile",
)
_HTTP_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n")


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse ``binaryFile`` rows (``path`` and ``content``) into records with ``RECORDS_SCHEMA``.

    For records that contain an HTTP response, ``status`` and ``headers`` come from the response and ``payload`` is its
    raw body. Records truncated by the crawler have a null payload. Null or empty files produce no records.
    """
    raw_ddl = RECORDS_SCHEMA.replace("timestamp", "string")
    arrow_schema = ddl_to_arrow_schema(raw_ddl)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                record
                for row in batches_to_rows(batches)
                for record in _iter_records(*row)
            ),
            arrow_schema,
        )

    records = (
        files.select("path", "content")
        .filter(col("content").isNotNull())
        .mapInArrow(parse_batches, raw_ddl)
    )
    return records.withColumn("warc_date", try_to_timestamp("warc_date"))


def _iter_records(path: str | None, content: bytes) -> Iterator[tuple]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for line in filter(bytes.strip, stream):
            if not line.startswith(b"WARC/"):
                raise ValueError("no record begins here")
            yield _parse_record(stream)
    except (ValueError, OverflowError, EOFError, OSError, zlib.error):
        yield path, DAMAGED, None, None, None, None, None, None


def _parse_record(stream: BinaryIO) -> tuple:
    warc_headers = {name.lower(): value for name, value in _parse_headers(stream)}
    length = int(warc_headers.get("content-length", ""))
    block = stream.read(length)
    if len(block) != length:
        raise EOFError("the record is cut off")
    status = http_headers = None
    if status_match := _HTTP_STATUS_LINE_PATTERN.match(block):
        response = io.BytesIO(block[status_match.end() :])
        status = int(status_match[1])
        http_headers = _parse_headers(response)
        block = response.read()
    return (
        *map(warc_headers.get, _WARC_HEADER_FIELDS),
        status,
        http_headers,
        None if "warc-truncated" in warc_headers else block,
    )


def _parse_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse header name-value pairs up to the next empty line, unfolding indented continuation lines."""
    lines: list[str] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if lines and line[0] in " \t":
            lines[-1] += " " + line.strip()
        else:
            lines.append(line)
    return [
        (name.strip(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
