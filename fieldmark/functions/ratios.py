"""Column expressions for ratios and percentages of counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    try_divide,
    when,
)

from fieldmark.functions import ColumnOrName


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent_label(count: Column, total: Column, threshold_pct: int) -> Column:
    """Format a chart label such as ``12.5%``, or an empty string unless the percentage exceeds ``threshold_pct``.

    Uses integer arithmetic so that ties are detected exactly and rounded half to even.
    """
    tenths = call_function("div", count * 1000, total)
    twice_remainder = count * 1000 % total * 2
    round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (tenths % 2 == 1)
    )
    tenths = tenths + round_up.cast("long")
    label = format_string("%d.%d%%", call_function("div", tenths, lit(10)), tenths % 10)
    return when(count * 100 > total * threshold_pct, label).otherwise("")
