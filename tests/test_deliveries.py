"""Test CSV ingestion against reference parsers built on Python's csv module."""

import csv
import io
import math
import re
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from fieldmark.plans import ingest
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import SCHEMAS
from tests.support import as_tuples, assert_same_rows, read_stored_rows

NULL_VALUES = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
REQUIRED_COLUMNS = [
    "observed_on",
    "latitude",
    "longitude",
    "place_state_name",
    "url",
    "image_url",
    "tipo",
]


def read_delivered_files(data_dir, subdir):
    files = [
        row
        for row in read_stored_rows(data_dir, "csv_files")
        if row["path"].startswith(f"{subdir}/")
    ]
    return sorted((row["path"], row["content"].removeprefix("\ufeff")) for row in files)


def parse_csv_records(text, delimiter=","):
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))


def sniff_and_parse_csv(text):
    first_line = next((line for line in re.split("\r?\n", text) if line), "")
    delimiter = max(",;\t", key=first_line.count)
    header, *records = [
        record for record in parse_csv_records(text, delimiter) if record
    ] or [[]]
    return delimiter, [name.strip().lower() for name in header], records


def cell(header, record, column):
    return record[header.index(column)] if column in header[: len(record)] else None


def cast_value(text, data_type):
    patterns = {
        "bigint": r"[+-]?\d{1,18}",
        "int": r"[+-]?\d{1,9}",
        "double": r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*",
        "boolean": "true|false",
        "date": r"\d{4}-\d\d-\d\d",
    }
    parsers = {
        "string": str,
        "bigint": int,
        "int": int,
        "double": lambda value: float(value) if math.isfinite(float(value)) else None,
        "boolean": lambda value: value == "true",
        "date": lambda value: datetime.fromisoformat(value).date(),
        "timestamp_ntz": lambda value: datetime.strptime(
            value, "%Y-%m-%d %H:%M:%S UTC"
        ),
    }
    try:
        return (
            parsers[data_type](text)
            if text is not None
            and re.fullmatch(patterns.get(data_type, "(?s).*"), text)
            else None
        )
    except ValueError:
        return None


def parse_export_records(data_dir):
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS["observations"])
    }
    column_types["observed_on"] = "date"
    for path, text in read_delivered_files(data_dir, "exports"):
        header, *records = [record for record in parse_csv_records(text) if record] or [
            []
        ]
        for record in records:
            values = [None if value in NULL_VALUES else value for value in record]
            row = {
                name: cast_value(cell(header, values, name), data_type)
                for name, data_type in column_types.items()
            }
            if len(record) == len(header) and row["id"] is not None:
                yield {"source_file": path, **row}


def files(**contents):
    return [
        {"path": f"{name.replace('_', '/')}.csv", "content": text}
        for name, text in contents.items()
    ]


def test_exports_are_cast_to_schema(spark, data_dir):
    assert_same_rows(
        ingest.load_observation_exports(spark, data_dir),
        list(parse_export_records(data_dir)),
    )


def test_upsert_keeps_latest_version_of_each_observation(spark, data_dir):
    def sort_key(value):
        return (0,) if value is None else (2,) if value != value else (1, value)

    existing = [
        {**row, "action": "kept"} for row in read_stored_rows(data_dir, "observations")
    ]
    existing_ids = {row["id"] for row in existing}
    incoming = [row for row in parse_export_records(data_dir) if row["updated_at"]]
    candidates = existing + [
        {**row, "action": "updated" if row["id"] in existing_ids else "inserted"}
        for row in incoming
    ]
    tiebreakers = ("latitude", "longitude", "scientific_name")
    candidates.sort(
        key=lambda row: (
            row["updated_at"],
            row["action"] == "kept",
            [sort_key(row[c]) for c in tiebreakers],
        )
    )
    latest_by_id = {row["id"]: row for row in candidates}
    assert_same_rows(
        ingest.merge_new_exports(spark, data_dir), list(latest_by_id.values())
    )


def test_sheets_are_unioned(spark, data_dir):
    expected = []
    for path, text in read_delivered_files(data_dir, "sheets"):
        _, header, records = sniff_and_parse_csv(text)
        for record_no, record in enumerate(records, 1):
            values = [None if value in NULL_VALUES else value for value in record]
            cells = {
                name: cell(header, values, name)
                for name in [*REQUIRED_COLUMNS, "place_county_name"]
            }
            if set(REQUIRED_COLUMNS) <= set(header) and len(record) <= len(header):
                expected.append({"source_file": path, "record_no": record_no, **cells})
    assert_same_rows(ingest.read_sheet_files(spark, data_dir), expected)


def test_sheet_headers_are_validated(spark, data_dir):
    expected = []
    for path, text in read_delivered_files(data_dir, "sheets"):
        delimiter, header, _ = sniff_and_parse_csv(text)
        missing_columns = ",".join(
            name for name in REQUIRED_COLUMNS if name not in header
        )
        delimiter_name = {",": "comma", ";": "semicolon", "\t": "tab"}[delimiter]
        expected.append(
            (
                path,
                delimiter_name,
                missing_columns,
                not missing_columns,
                "place_county_name" in header,
            )
        )
    assert as_tuples(ingest.check_sheet_headers(spark, data_dir)) == expected


def test_url_lists_are_unioned(spark, data_dir):
    expected = []
    for path, text in read_delivered_files(data_dir, "lists"):
        for record_no, record in enumerate(parse_csv_records(text), 1):
            if len(record) >= 2 and record[0].strip():
                if (
                    record_no > 1
                    or "url" not in record[0].lower()
                    or "class" not in record[1].lower()
                ):
                    expected.append(
                        (path, record_no, record[0].strip(), record[1].strip())
                    )
    assert as_tuples(ingest.read_url_list_files(spark, data_dir)) == expected


def test_ledger_deduplication_keeps_last_record_per_url(spark, data_dir):
    latest_by_url = {}
    for path, text in read_delivered_files(data_dir, "ledgers"):
        _, header, records = sniff_and_parse_csv(text)
        path_column = "path_source" if "path_source" in header else "path_consolidated"
        for record in records:
            url = cell(header, record, "url") or ""
            stored_path = cell(header, record, path_column) or ""
            if url.strip() and stored_path.strip():
                latest_by_url[url] = (url, stored_path.split("/")[-1], path)
    assert as_tuples(ingest.read_ledger_files(spark, data_dir)) == sorted(
        latest_by_url.values()
    )


def test_invalid_export_records_are_quarantined_with_file_reason_and_cells(
    spark, tables, outputs
):
    data_dir = tables(csv_files=files(exports_a="id,url\n1,a\nx,b\n3\n"))
    for _ in range(2):
        ingest.load_observation_exports(spark, data_dir, outputs.folder)
    assert as_tuples(outputs.table("observations").read(), "id", "url") == [(1, "a")]
    assert as_tuples(outputs.table("quarantine").read()) == [
        ("exports/a.csv", 2, "unreadable id", '["x","b"]'),
        ("exports/a.csv", 3, "cell count differs from the header's", '["3"]'),
    ]


@pytest.mark.parametrize(
    "job, name, reason",
    [
        (
            ingest.read_sheet_files,
            "sheets",
            "missing required columns: " + ",".join(REQUIRED_COLUMNS[:-1]),
        ),
        (ingest.read_url_list_files, "lists", "no usable record"),
        (ingest.read_ledger_files, "ledgers", "no url column or no path column"),
    ],
)
def test_invalid_files_are_quarantined_and_logged(
    spark, tables, outputs, caplog, job, name, reason
):
    assert job(
        spark, tables(csv_files=files(**{f"{name}_a": "tipo\nH\n"})), outputs.folder
    ).isEmpty()
    assert as_tuples(outputs.table("quarantine").read(), "source_file", "reason") == [
        (f"{name}/a.csv", reason)
    ]
    assert f"{name}/a.csv" in caplog.text


def test_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tables, outputs
):
    observations = read_stored_rows(awkward_dir, "observations")
    csv_files = read_stored_rows(awkward_dir, "csv_files")
    ingest.merge_new_exports(spark, awkward_dir, outputs.path("at_once"))
    for batch in (csv_files[1::2], csv_files[::2], csv_files):
        ingest.merge_new_exports(
            spark,
            tables(observations=observations, csv_files=batch),
            outputs.path("stepwise"),
        )
    full_load_df, incremental_df = (
        Outputs(spark, outputs.path(name)).keyed("current_observations", ["id"]).read()
        for name in ("at_once", "stepwise")
    )
    assert set(observations[0]) <= set(incremental_df.columns)
    assert_same_rows(incremental_df, full_load_df.toArrow())
