"""Send HTTP requests to the photo host and record them using the ``fetch_attempts`` schema.

This is the only module that makes network requests. Download jobs read the stored attempts, so retried tasks
see the same responses and put no load on the host.
"""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmark.operators.downloads import MAX_ATTEMPTS
from fieldmark.sources.tables import SCHEMAS

TIMEOUT_SECONDS = 15
REQUEST_TASKS = 8


def http_get(url: str) -> tuple[int, bytes]:
    """Return the status code and body of a GET request. URLs come from input data, so only HTTP(S) is allowed."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not a web address")
    try:
        request = urllib.request.Request(url, headers={"User-Agent": "fieldmark"})
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, b""


def download_photos(
    urls: DataFrame,
    n_tasks: int = REQUEST_TASKS,
    n_threads: int = 8,
    backoff_seconds: float = 0.8,
    fetch: Callable[[str], tuple[int, bytes]] = http_get,
) -> DataFrame:
    """Fetch each distinct ``url``, retrying failed or empty responses with linear backoff. Return one row per attempt.

    At most ``n_tasks * n_threads`` requests run concurrently. Write the result before using it to avoid refetching.
    """
    schema = StructType.fromDDL(SCHEMAS["fetch_attempts"])[1:]
    arrow_schema = to_arrow_schema(schema)

    def fetch_with_retries(url: str) -> list[dict]:
        attempts = []
        for attempt_no in range(1, MAX_ATTEMPTS + 1):
            time.sleep(backoff_seconds * (attempt_no - 1))
            try:
                response = dict(zip(("http_status", "body"), fetch(url)))
            except (OSError, ValueError, HTTPException) as error:
                response = {"failure": repr(error)}
            attempts.append(
                {
                    "url": url,
                    "attempt_no": attempt_no,
                    "fetched_at": datetime.now(timezone.utc),
                    **response,
                }
            )
            if response.get("http_status") == 200 and response["body"]:
                break
        return attempts

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = 8 * n_threads
        with ThreadPoolExecutor(n_threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    results = pool.map(
                        fetch_with_retries,
                        batch["url"].slice(start, chunk_size).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [row for rows in results for row in rows], arrow_schema
                    )

    attempts = (
        urls.select("url")
        .distinct()
        .repartition(n_tasks, "url")
        .mapInArrow(fetch_partition, schema)
    )
    return attempts.select(
        xxhash64("url", "attempt_no", "fetched_at").alias("attempt_id"), "*"
    )
