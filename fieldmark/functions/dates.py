"""Parsing of manually entered dates and extraction of calendar features."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    dayofyear,
    lit,
    month,
    regexp_replace,
    sin,
    when,
    year,
)

from fieldmark.functions import ColumnOrName, as_column
from fieldmark.functions.text import SPACE_PATTERN, round_to_nine_decimals

# Date formats used in the label sheets, in order of precedence.
DAY_FIRST_FORMATS = ("d/M/yyyy", "yyyy-M-d", "d-M-yyyy")
LENIENT_FORMATS = (*DAY_FIRST_FORMATS, "M/d/yyyy")

# A failed cast throws an expensive exception internally, so the patterns reject most invalid dates up front.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "M": "0?[1-9]|1[0-2]",
    "d": r"[0-2]?\d|3[01]",
}
_FULL_MATCH_TEMPLATE = r"^{}\z"
_FIRST_WORD_TEMPLATE = (
    r"(?s)^" + SPACE_PATTERN + r"*+{}(?:" + SPACE_PATTERN + r".*+)?+\z"
)
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def _parse_with_format(text: Column, date_format: str, template: str) -> Column:
    """Rewrite to year-month-day and cast, so parsing is independent of the session time zone and parser policy."""
    fields = re.findall(r"\w+", date_format)
    pattern = template.replace(
        "{}",
        re.sub(r"\w+", lambda match: f"({_FIELD_PATTERNS[match[0]]})", date_format),
    )
    replacement = "-".join(f"${fields.index(field) + 1}" for field in _FIELD_PATTERNS)
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, replacement).try_cast("date")
    )


def _parse_with_formats(text: Column, formats: Sequence[str], template: str) -> Column:
    return coalesce(
        *[_parse_with_format(text, date_format, template) for date_format in formats]
    )


def lenient_date(text: ColumnOrName) -> Column:
    """Parse the first token as a day-first or year-first date, falling back to month-first."""
    return _parse_with_formats(as_column(text), LENIENT_FORMATS, _FIRST_WORD_TEMPLATE)


def day_first_date(text: ColumnOrName) -> Column:
    """Parse the first token as a day-first or year-first date."""
    return _parse_with_formats(as_column(text), DAY_FIRST_FORMATS, _FIRST_WORD_TEMPLATE)


def strict_date(text: ColumnOrName) -> Column:
    """Parse the entire string as ``d/M/yyyy``, without trimming."""
    return _parse_with_formats(as_column(text), ("d/M/yyyy",), _FULL_MATCH_TEMPLATE)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse the entire string as ``yyyy-MM-dd`` (the observation platform's format), without trimming."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return year, month and day-of-year expressions, keyed by column name."""
    return {"year": year(date), "month": month(date), "dayofyear": dayofyear(date)}


def cyclical_date_features(
    date: ColumnOrName, day_prefix: str = "doy", days_per_year: int = 366
) -> dict[str, Column]:
    """Encode month and day of year as sine and cosine, so that December is adjacent to January.

    Null dates are encoded as angle 0.
    """
    year_fractions = {
        "month": month(date) / 12,
        day_prefix: dayofyear(date) / days_per_year,
    }
    return {
        f"{prefix}_{name}": round_to_nine_decimals(
            trig_fn(coalesce(fraction, lit(0.0)) * math.tau)
        )
        for prefix, fraction in year_fractions.items()
        for name, trig_fn in (("sin", sin), ("cos", cos))
    }
