"""Cleaning and parsing of manually entered text and numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, replace, rint, when

from fieldmark.functions import ColumnOrName, as_column

# All whitespace characters, as a string and as a regex. Spark's built-in trim only strips ASCII spaces.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

_DECIMAL_PATTERN = rf"^{SPACE_PATTERN}*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+{SPACE_PATTERN}*+\z"


def trimmed(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace, including tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def is_not_blank(text: ColumnOrName) -> Column:
    """Return true if the text has a non-whitespace character, false if it is blank and null if it is null."""
    return ~as_column(text).rlike(rf"^{SPACE_PATTERN}*+\z")


def slugify(text: ColumnOrName) -> Column:
    """Build a path-safe slug: lowercase, replace spaces with underscores and keep only ``a-z0-9_-``."""
    return regexp_replace(
        replace(lower(trimmed(text)), lit(" "), lit("_")), r"[^\w-]", ""
    )


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional exponent as a double. Values that overflow become infinite.

    This is stricter than a cast, which also accepts ``NaN``, ``inf``, ``1d`` and hexadecimal strings.
    """
    return when(
        as_column(text).rlike(_DECIMAL_PATTERN), trimmed(text).try_cast("double")
    )


def finite_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, returning null on invalid input or overflow."""
    number = trimmed(text).try_cast("double")
    return when(as_column(text).rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def is_finite(number: ColumnOrName) -> Column:
    """Return whether the number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def round_to_nine_decimals(number: Column) -> Column:
    """Round off digits that vary between math libraries. Avoids ``round``, which allocates a BigDecimal per value."""
    # Adding zero normalizes -0.0 to 0.0.
    return rint(number * 1e9) / 1e9 + 0.0
