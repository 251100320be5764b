"""Parse CSV files whose separator and header vary by file into records and cells.

Input is either a DataFrame with ``path`` and ``content`` columns or a ``FileLines``. Spark's CSV source supports one
dialect and one column order per read, and cannot split files with quoted line breaks across tasks. This module stores
the dialect and column order as columns, so any number of files with different layouts can be read in a single scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from fieldmark.functions import prevent_inlining
from fieldmark.functions.text import trimmed
from fieldmark.functions.vectors import argmax
from fieldmark.operators.joins import join_group_stats
from fieldmark.runtime import materialize

# Supported separators, in tie-breaking order.
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}

# Cell values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers never backtrack, so cells of any length match in linear time and constant stack space.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_LEADING_EMPTY_LINES_PATTERN = r"^(?:\r?\n)*+"


def _cell_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def _record_pattern(separator: str) -> str:
    cell = _cell_pattern(separator)
    return rf"(?!\z)({cell}(?:{separator}{cell})*+)(?:\r?\n|\z)"


def _ends_inside_quotes(line: Column, separator: str) -> Column:
    return line.rlike(
        rf'^(?:{_cell_pattern(separator)}{separator})*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def _add_running_aggregates(
    lines: DataFrame, **aggregates: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add running sums or maxima over each file's lines. Line-level windows are limited to a single block."""
    line_window = (
        Window.partitionBy("path", "block")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = [
        agg_fn(agg_fn(value)).over(prior_blocks).alias(name)
        for name, (agg_fn, value) in aggregates.items()
    ]
    result = lines.join(
        lines.groupBy("path", "block").agg(*prior_aggs), ["path", "block"]
    )
    for name, (agg_fn, value) in aggregates.items():
        running = agg_fn(value).over(line_window)
        result = result.withColumn(
            name,
            running + zeroifnull(name) if agg_fn is F.sum else greatest(running, name),
        )
    return result


def _unquote_cell(cell: Column) -> Column:
    unquoted = regexp_replace(cell, f'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _cells(record: Column, separator: str) -> Column:
    pattern = lit(f"{separator}({_cell_pattern(separator)})")
    unquoted_cells = transform(
        regexp_extract_all(concat(lit(separator), record), pattern), _unquote_cell
    )
    return when(record.contains('"'), unquoted_cells).otherwise(
        split(record, separator)
    )


class FileLines(NamedTuple):
    """Every file's ``path``, plus each ``line`` with its path, ``file_size`` and position (``block``, ``serial``)."""

    paths: DataFrame
    lines: DataFrame


FileInput = DataFrame | FileLines


class ParsedFiles(NamedTuple):
    """Each file's ``source_file``, ``separator`` and ``text``.

    When ``text`` contains only the header, ``records`` holds all of the file's records.
    """

    heads: DataFrame
    records: DataFrame | None = None


@dataclass(frozen=True)
class CsvDialect:
    """Separator and header matching rules for one type of input file."""

    separators: tuple[str, ...] = tuple(SEPARATORS)
    exact_names: bool = False

    def open(self, files: FileInput) -> ParsedFiles:
        """Detect each file's separator and strip its byte-order mark."""
        if isinstance(files, FileLines):
            return self._assembled(files)
        content = col("content")
        text = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
            content
        )
        text_df = files.select(col("path").alias("source_file"), text.alias("text"))
        first_lines = text_df.withColumn(
            "line",
            regexp_extract("text", _LEADING_EMPTY_LINES_PATTERN + r"([^\n]*)", 1),
        )
        return ParsedFiles(
            first_lines.withColumn("separator", self._commonest_separator("line")).drop(
                "line"
            )
        )

    def locate(
        self, parsed_files: ParsedFiles, column_names: Sequence[str]
    ) -> DataFrame:
        """Add each file's header ``width`` and ``places``: the first index of each column name, or -1 if missing."""
        header = self._by_separator(
            lambda s: regexp_extract(
                "text", _LEADING_EMPTY_LINES_PATTERN + _record_pattern(s), 1
            )
        )
        cells = self._by_separator(lambda separator: _cells(col("first"), separator))
        if not self.exact_names:
            cells = transform(cells, lambda name: lower(trimmed(name)))
        positions = transform(
            lit(list(column_names)), lambda name: array_position("header", name) - 1
        )
        return (
            parsed_files.heads.withColumn("first", header)
            .withColumn("header", prevent_inlining(cells))
            .withColumns(
                {"width": size("header"), "places": positions.cast("array<int>")}
            )
            .drop("first", "header")
        )

    def records(
        self,
        parsed_files: ParsedFiles,
        selected_files: DataFrame,
        has_header: bool = True,
    ) -> DataFrame:
        """Explode the ``text`` of ``selected_files`` into one row per record with ``cells`` and a 1-based ``record_no``.

        If ``has_header`` is set, the header and empty lines are skipped. Records from large files are distributed
        across the cluster before being split into cells.
        """
        file_columns = [name for name in selected_files.columns if name != "text"]
        if parsed_files.records is None:
            lines = self._by_separator(
                lambda s: regexp_extract_all("text", lit(_record_pattern(s)))
            )
            exploded = posexplode(
                array_remove(lines, "") if has_header else lines
            ).alias("index", "record")
            records = selected_files.select(*file_columns, exploded).repartition(
                "source_file", "index"
            )
        else:
            indexed = parsed_files.records.withColumn(
                "index", col("n_filled" if has_header else "n_records") - 1
            )
            indexed = indexed.filter(col("record") != "") if has_header else indexed
            records = join_group_stats(
                indexed.drop("separator"),
                selected_files.drop("text"),
                ["source_file"],
                "inner",
            )
        return (
            records.withColumn(
                "record_no", col("index").cast("long") + (0 if has_header else 1)
            )
            .filter(col("record_no") > 0)
            .select(
                *file_columns,
                "record_no",
                self._by_separator(lambda s: _cells(col("record"), s)).alias("cells"),
            )
        )

    def _assembled(self, files: FileLines) -> ParsedFiles:
        """Assemble lines into records, merging lines where a quoted cell contains line breaks.

        Each line either resets the quote state (its end state is independent of its start state), preserves it or
        toggles it. The state after a line therefore follows from the last reset and the number of toggles since.
        """
        line = col("line")
        sort_keys = ("block", "serial")
        is_non_empty = ~line.isin("", "\r")
        # Modulo 3 accounts for a three-byte BOM, which is included in the file size but stripped from the lines.
        ends_with_newline = (
            pmod(F.max("file_size") - F.sum(octet_length(line) + 1), lit(3)) == 0
        )
        first_lines = files.lines.groupBy("path").agg(
            min_by(line, when(is_non_empty, struct(*sort_keys))).alias("line"),
            ends_with_newline.alias("has_last_break"),
        )
        separators = first_lines.withColumn(
            "separator", self._commonest_separator("line")
        ).drop("line")
        from_unquoted = self._by_separator(
            lambda separator: _ends_inside_quotes(line, separator)
        )
        from_quoted = self._by_separator(
            lambda separator: _ends_inside_quotes(concat(lit('"'), line), separator)
        )
        lines = join_group_stats(files.lines, separators, ["path"]).withColumns(
            {"opens": from_unquoted, "stays": from_quoted}
        )

        opens_quote = col("opens").cast("int")
        stays_quoted = col("stays").cast("int")
        lines = _add_running_aggregates(
            lines, flips=(F.sum, opens_quote * (1 - stays_quoted))
        )
        reset = when(
            opens_quote == stays_quoted,
            struct(*sort_keys, (opens_quote - col("flips")).alias("shift")),
        )
        lines = _add_running_aggregates(lines, certain=(F.max, reset))
        end_flag = 1 - pmod(zeroifnull("certain.shift") + col("flips"), lit(2))
        lines = materialize(
            lines.select(
                "path",
                *sort_keys,
                "separator",
                "has_last_break",
                line,
                end_flag.alias("ends"),
            )
        )

        # If a record's last line is non-empty, the record is non-empty too.
        end_flag = col("ends")
        non_empty_end = col("ends") * is_non_empty.cast("int")
        lines = _add_running_aggregates(
            lines, ended=(F.sum, end_flag), ended_filled=(F.sum, non_empty_end)
        )
        part = (
            when(end_flag == 1, regexp_replace(line, r"\r\z", ""))
            .otherwise(line)
            .alias("part")
        )
        counters = {
            "n_records": col("ended") - end_flag + 1,
            "n_filled": col("ended_filled") - non_empty_end + 1,
        }
        unclosed_quote_suffix = when(
            bool_and((end_flag == 0) & col("has_last_break")), ""
        )
        parts = sort_array(collect_list(struct(*sort_keys, part)))["part"]
        record = concat_ws("\n", parts, unclosed_quote_suffix).alias("record")
        grouped = lines.withColumns(counters).groupBy(
            col("path").alias("source_file"), "separator", *counters
        )
        records = materialize(grouped.agg(record))

        headers = records.filter((col("n_filled") == 1) & (col("record") != ""))
        file_headers = files.paths.toDF("source_file").join(
            headers, "source_file", "left"
        )
        file_headers = file_headers.select(
            "source_file", col("record").alias("text"), "separator"
        )
        return ParsedFiles(
            file_headers.fillna({"text": "", "separator": self.separators[0]}), records
        )

    def _commonest_separator(self, line_column: str) -> Column:
        if len(self.separators) == 1:
            return lit(self.separators[0])
        counts = array(
            *[
                regexp_count(line_column, lit(SEPARATORS[name]))
                for name in self.separators
            ]
        )
        return get(lit(list(self.separators)), argmax(counts))

    def _by_separator(self, build_expr: Callable[[str], Column]) -> Column:
        # One branch per separator keeps every pattern constant, so each is compiled once.
        result = build_expr(SEPARATORS[self.separators[0]])
        for name in self.separators[1:]:
            result = when(
                col("separator") == name, build_expr(SEPARATORS[name])
            ).otherwise(result)
        return result


def has_column(index: int) -> Column:
    """Check whether the file's header contains the ``index``-th column passed to ``CsvDialect.locate``."""
    return col("places")[index] >= 0


def get_located_cell(index: int) -> Column:
    """Return the cell for the ``index``-th located column, or null if it is missing from the header or record."""
    return expr(f"get(cells, places[{index}])")


def normalize_nulls(
    records: DataFrame, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Replace cells that exactly match one of ``null_values`` with null."""
    return records.withColumn(
        "cells", transform("cells", lambda cell: when(~cell.isin(*null_values), cell))
    )
