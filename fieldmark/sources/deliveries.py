"""Readers for the four types of input CSV file: exports, label sheets, URL lists and download ledgers.

Each accepts a DataFrame with ``path`` and ``content`` columns or a ``FileLines``. Invalid files and records are
rejected with a reason instead of failing the job.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    regexp_substr,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fieldmark.functions.paths import base_name
from fieldmark.functions.text import finite_number, is_not_blank, trimmed
from fieldmark.operators.downloads import is_valid_line
from fieldmark.operators.sheets import REQUIRED_SHEET_COLUMNS, SHEET_COLUMNS
from fieldmark.runtime import materialize
from fieldmark.sources.delimited import (
    NULL_VALUES,
    CsvDialect,
    FileInput,
    ParsedFiles,
    has_column,
    get_located_cell,
    normalize_nulls,
)
from fieldmark.sources.tables import SCHEMAS

_STRICT_DIALECT = CsvDialect(separators=("comma",), exact_names=True)
_LENIENT_DIALECT = CsvDialect()


class ParseResult(NamedTuple):
    """The parsed ``rows`` and the ``rejected`` records and files.

    A rejected record has its ``source_file``, its ``record_no``, the ``reason`` and its ``cells`` as
    JSON. For a rejected file, ``record_no`` and ``cells`` are null.
    """

    rows: DataFrame
    rejected: DataFrame


def _build_file_rejections(files: DataFrame, reason: Column) -> DataFrame:
    null_cells = lit(None).cast("string").alias("cells")
    return files.select(
        "source_file",
        lit(None).cast("long").alias("record_no"),
        reason.alias("reason"),
        null_cells,
    )


def _split_valid_and_rejected(
    records: DataFrame, columns: Sequence[Column], reason: Column
) -> ParseResult:
    """Parse records once and split them into valid and rejected rows. Rejected rows keep their cells as JSON."""
    # The lambda also stops codegen from turning this wide projection into one method too large for the JVM to compile.
    cell_values = transform("cells", lambda cell: coalesce(cell, lit("")))
    cells_json = when(col("reason").isNotNull(), to_json(cell_values)).alias("cells")
    validated = records.withColumn("reason", reason)
    parsed = materialize(
        validated.select("source_file", "record_no", *columns, "reason", cells_json)
    )
    return ParseResult(
        parsed.filter(col("reason").isNull()).drop("reason", "cells"),
        parsed.filter(col("reason").isNotNull()).select(
            "source_file", "record_no", "reason", "cells"
        ),
    )


def _cast_cell(cell: Column, dtype: str) -> Column:
    if dtype == "double":
        return finite_number(cell)
    if dtype == "boolean":
        return when(cell.rlike(r"^(?i:true|false)\z"), cell.try_cast(dtype))
    if dtype == "timestamp_ntz":
        return regexp_substr(
            cell, lit(r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?= UTC\z)")
        ).try_cast(dtype)
    return cell if dtype == "string" else cell.try_cast(dtype)


def get_export_schema() -> StructType:
    """Return the schema of an observation platform export, with columns in file order."""
    return StructType.fromDDL(SCHEMAS["observations"])


def read_exports(files: FileInput, needed: Sequence[str] = ("id",)) -> ParseResult:
    """Parse observation platform exports into the ``observations`` schema.

    Columns are matched by name; missing columns and values that cannot be cast become null. A record is
    rejected if its cell count differs from the header's, or if any ``needed`` column is null after casting.
    """
    parsed_files = _STRICT_DIALECT.open(files)
    records = _STRICT_DIALECT.records(
        parsed_files, _STRICT_DIALECT.locate(parsed_files, get_export_schema().names)
    )
    values = {
        field.name: _cast_cell(get_located_cell(index), field.dataType.simpleString())
        for index, field in enumerate(get_export_schema())
    }
    reason = when(size("cells") != col("width"), "cell count differs from the header's")
    for name in needed:
        reason = reason.when(values[name].isNull(), f"unreadable {name}")
    return _split_valid_and_rejected(
        normalize_nulls(records),
        [value.alias(name) for name, value in values.items()],
        reason,
    )


def _detect_sheet_layouts(
    parsed_files: ParsedFiles, required: Sequence[str]
) -> DataFrame:
    missing_columns = [
        when(~has_column(SHEET_COLUMNS.index(name)), name) for name in required
    ]
    layouts = _LENIENT_DIALECT.locate(parsed_files, SHEET_COLUMNS)
    return layouts.withColumn("missing_columns", concat_ws(",", *missing_columns))


def inspect_sheet_headers(
    files: FileInput, required: Sequence[str] = REQUIRED_SHEET_COLUMNS
) -> DataFrame:
    """Return each sheet's separator, its missing required columns, and whether it has a county column."""
    return _detect_sheet_layouts(_LENIENT_DIALECT.open(files), required).select(
        col("source_file").alias("path"),
        "separator",
        "missing_columns",
        (col("missing_columns") == "").alias("accepted"),
        has_column(SHEET_COLUMNS.index("place_county_name")).alias("has_county"),
    )


def read_sheets(
    files: FileInput, required: Sequence[str] = REQUIRED_SHEET_COLUMNS
) -> ParseResult:
    """Read label sheets as untrimmed strings, ignoring column order and header case.

    Files missing a ``required`` column and records with more cells than the header are rejected.
    """
    parsed_files = _LENIENT_DIALECT.open(files)
    layouts = _detect_sheet_layouts(parsed_files, required)
    has_required_columns = col("missing_columns") == ""
    valid_rows, rejected_rows = _split_valid_and_rejected(
        normalize_nulls(
            _LENIENT_DIALECT.records(parsed_files, layouts.filter(has_required_columns))
        ),
        [
            get_located_cell(index).alias(name)
            for index, name in enumerate(SHEET_COLUMNS)
        ],
        when(size("cells") > col("width"), "more cells than the header"),
    )
    reason = concat(lit("missing required columns: "), "missing_columns")
    rejected_files = _build_file_rejections(
        layouts.filter(~has_required_columns), reason
    )
    return ParseResult(valid_rows, rejected_rows.unionByName(rejected_files))


def read_labelled_urls(files: FileInput) -> ParseResult:
    """Extract ``url`` and ``classe`` from each record, dropping other columns. ``url`` is null if any cell is null.

    Values come from ``image_url`` and ``tipo``, or else ``url`` and ``classe``. Files with neither pair are rejected.
    """
    parsed_files = _LENIENT_DIALECT.open(files)
    layouts = _LENIENT_DIALECT.locate(
        parsed_files, ("image_url", "tipo", "url", "classe")
    )
    is_sheet = has_column(0) & has_column(1)
    is_list = has_column(2) & has_column(3)
    is_complete = (size("cells") == col("width")) & ~arrays_overlap(
        "cells", lit(list(NULL_VALUES))
    )
    url = (
        when(is_complete & is_sheet, get_located_cell(0))
        .when(is_complete, get_located_cell(2))
        .alias("url")
    )
    label = (
        when(is_sheet, get_located_cell(1))
        .otherwise(get_located_cell(3))
        .alias("classe")
    )
    records = _LENIENT_DIALECT.records(parsed_files, layouts.filter(is_sheet | is_list))
    return ParseResult(
        records.select("source_file", "record_no", url, label),
        _build_file_rejections(
            layouts.filter(~is_sheet & ~is_list),
            lit("no photo URL column or no label column"),
        ),
    )


def read_url_lists(files: FileInput) -> ParseResult:
    """Read two-column lists of photo URL and label. Files with no valid records are rejected."""
    parsed_files = _STRICT_DIALECT.open(files)
    url = trimmed(get("cells", 0)).alias("url")
    label = trimmed(get("cells", 1)).alias("label")
    records = _STRICT_DIALECT.records(
        parsed_files, parsed_files.heads, has_header=False
    )
    lines = materialize(records.select("source_file", "record_no", url, label))
    valid_rows = lines.filter(is_valid_line("record_no"))
    rejected_files = parsed_files.heads.join(
        valid_rows.select("source_file").distinct(), "source_file", "left_anti"
    )
    return ParseResult(
        valid_rows, _build_file_rejections(rejected_files, lit("no usable record"))
    )


def read_ledgers(files: FileInput) -> ParseResult:
    """Read download ledgers and return the latest ``basename`` and its ``source_file`` for each URL.

    Files missing ``url``, or both ``path_source`` and ``path_consolidated``, are rejected.
    """
    parsed_files = _LENIENT_DIALECT.open(files)
    layouts = _LENIENT_DIALECT.locate(
        parsed_files, ("url", "path_source", "path_consolidated")
    )
    has_url, has_source, has_consolidated = map(has_column, range(3))
    has_required_columns = has_url & (has_source | has_consolidated)
    file_path = when(has_source, get_located_cell(1)).otherwise(get_located_cell(2))
    entry = struct(
        get_located_cell(0).alias("url"), base_name(file_path).alias("basename")
    )
    complete_entry = when(
        is_not_blank(get_located_cell(0)) & is_not_blank(file_path), array(entry)
    )
    latest_entries = (
        _LENIENT_DIALECT.records(parsed_files, layouts.filter(has_required_columns))
        .select("source_file", "record_no", inline(complete_entry))
        .groupBy("url")
        .agg(F.max(struct("source_file", "record_no", "basename")).alias("last"))
    )
    return ParseResult(
        latest_entries.select("url", "last.basename", "last.source_file"),
        _build_file_rejections(
            layouts.filter(~has_required_columns),
            lit("no url column or no path column"),
        ),
    )
