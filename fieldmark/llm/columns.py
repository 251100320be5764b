"""Column helpers shared by the text operators."""

import string
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from fieldmark.functions import ColumnOrName
from fieldmark.validation import InputError

# Words are delimited by ASCII whitespace, the only characters that JVM regexes treat as whitespace by default.
WORD_PATTERN = r"\S+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split text on every whitespace character. Splitting on one literal character is faster than matching words."""
    text, space = null_to_empty(text), lit(" ")
    has_rare_whitespace = reduce(or_, [text.contains(char) for char in "\t\v\f\r"])
    normalized = when(has_rare_whitespace, regexp_replace(text, "[\t-\r]", space))
    return split(normalized.otherwise(replace(text, lit("\n"), space)), space)


def extract_words(text: ColumnOrName) -> Column:
    """Return the words of a text, or an empty array for null."""
    return array_remove(split_on_whitespace(text), "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, even inside a ``transform`` lambda."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search. Returns 0 for a null ``value``."""
    n_bits = length(F.bin(size(sorted_array)))
    strides = F.slice(lit([1 << bit for bit in reversed(range(31))]), -n_bits, n_bits)

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def stash_columns(
    df: DataFrame, *input_cols: str, leave_out: str | None = None
) -> DataFrame:
    """Rename columns by position to avoid collisions with intermediate columns, exposing only ``input_cols`` by name."""
    names = [name.lower() for name in df.columns]
    if missing := [name for name in input_cols if name not in names]:
        raise InputError(f"missing required columns: {', '.join(missing)}")
    passthrough_cols = [
        _stashed_name(index) for index, name in enumerate(names) if name != leave_out
    ]
    exposed_cols = [
        col(_stashed_name(names.index(name))).alias(name) for name in input_cols
    ]
    return df.toDF(*map(_stashed_name, range(len(names)))).select(
        *passthrough_cols, *exposed_cols
    )


def stashed_column(df: DataFrame, name: str) -> Column:
    """Return the column that ``stash_columns(df)`` renames ``name`` to."""
    return col(_stashed_name([column.lower() for column in df.columns].index(name)))


def restore_columns(
    df: DataFrame, source_df: DataFrame, *output_cols: str
) -> DataFrame:
    """Restore the original columns of ``df``, derived from ``stash_columns(source_df)``, and append ``output_cols``.

    An output column replaces an input column of the same name. The outputs pass through a generator, which stops
    Catalyst from inlining their expensive expressions into every downstream filter.
    """
    names = {
        _stashed_name(i): name
        for i, name in enumerate(source_df.columns)
        if name.lower() not in output_cols
    }
    restored = [
        col(stashed).alias(names[stashed]) for stashed in df.columns if stashed in names
    ]
    return (
        df.select(*restored, inline(array(struct(*output_cols))))
        if output_cols
        else df.select(*restored)
    )


def _stashed_name(place: int) -> str:
    return f"_input_{place}"
