"""Shared test helpers for comparing results, building small tables and generating images."""

import contextlib
import csv
import io
import math
import os
import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmark.sources.tables import SCHEMAS, get_table_path


def get_dataset_path(name: str) -> str:
    """Return the path of a sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts without Spark."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables of a dataset."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def build_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write a dataset with the given tables populated and all others empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(folder), name),
        )
    return str(folder)


def as_dicts(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as a list of Python dicts."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def as_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in as_dicts(rows.select(*columns or "*"))),
        key=_sort_key,
    )


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that two results have the same rows in any order; two tables must also match in column names and types."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names, (
            actual.schema.names,
            expected.schema.names,
        )
        assert actual.schema.types == expected.schema.types, (
            actual.schema.types,
            expected.schema.types,
        )
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(actual[0]) if actual else []
    actual_rows, expected_rows = (
        sorted(([row[c] for c in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{columns}: {actual_row} instead of {expected_row}"


def read_exported_csv(folder: Path, *subdirs: str) -> list[list[str]]:
    """Read the latest CSV export under ``folder``, returning one header followed by the rows of all part files."""
    latest_dir = max(folder.iterdir()).joinpath(*subdirs)
    parts = []
    for part in sorted(latest_dir.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return [parts[0][0], *[row for part in parts for row in part[1:]]]


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``DataFrame.explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def pairwise_auroc(scores, is_positive) -> float:
    """Compute AUROC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, bool)
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2


def _png_filter_predictor(filter_type: int, left: int, up: int, upper_left: int) -> int:
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def png_bytes(pixels: np.ndarray, filters=(0,), palette: bytes = b"") -> bytes:
    """Encode (row, column, channel) pixels or palette indices as a PNG, cycling through the scanline filters."""
    height, width, channels = pixels.shape
    scanlines = (
        np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
        .reshape(height + 1, -1)
        .astype(int)
        .tolist()
    )
    data = bytearray()
    for y, (prev_line, line) in enumerate(zip(scanlines, scanlines[1:])):
        filter_type = filters[y % len(filters)]
        data.append(filter_type)
        for x in range(channels, len(line)):
            data.append(
                (
                    line[x]
                    - _png_filter_predictor(
                        filter_type,
                        line[x - channels],
                        prev_line[x],
                        prev_line[x - channels],
                    )
                )
                % 256
            )
    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        8,
        3 if palette else {1: 0, 2: 4, 3: 2, 4: 6}[channels],
        0,
        0,
        0,
    )
    compressed = zlib.compress(data)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + compressed[:10],
        b"IDAT" + compressed[10:],
        b"IEND",
    ]
    chunks[1:1] = [b"PLTE" + palette] if palette else []
    encoded_chunks = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def decode_png_pixels(content: bytes | None) -> np.ndarray | None:
    """Decode an RGB PNG byte by byte, or return None if the content is missing, truncated or not a PNG."""
    if not content or not content.startswith(b"\x89PNG"):
        return None
    compressed, offset = b"", 8
    while offset + 8 <= len(content):
        length, type_code = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + length] if type_code == b"IDAT" else b""
        )
        offset += 12 + length
    try:
        data = iter(zlib.decompress(compressed))
    except zlib.error:
        return None
    width, height = struct.unpack_from(">II", content, 16)
    scanlines = [[0] * 3 * (width + 1)]
    for _ in range(height):
        type_code = next(data)
        prev_line = scanlines[-1]
        line = [0, 0, 0]
        for x in range(3, len(prev_line)):
            line.append(
                (
                    next(data)
                    + _png_filter_predictor(
                        type_code, line[x - 3], prev_line[x], prev_line[x - 3]
                    )
                )
                % 256
            )
        scanlines.append(line)
    return np.array(scanlines).reshape(height + 1, width + 1, 3)[1:, 1:]


def generate_noise_png(height: int = 9, width: int = 12, seed: int = 0) -> bytes:
    """Generate a PNG of random pixels."""
    return png_bytes(
        np.random.default_rng(seed).integers(0, 256, (height, width, 3)), range(5)
    )


def get_first_successful_attempts(data_dir: str) -> dict[str, dict | None]:
    """Map each attempted URL to its first successful attempt (HTTP 200 with a body) within three tries, or None."""
    first_success_by_url = {}
    for row in sorted(
        read_stored_rows(data_dir, "fetch_attempts"),
        key=lambda r: (r["attempt_no"], r["attempt_id"]),
    ):
        succeeded = row["attempt_no"] <= 3 and row["http_status"] == 200 and row["body"]
        first_success_by_url[row["url"]] = first_success_by_url.get(row["url"]) or (
            row if succeeded else None
        )
    return first_success_by_url
