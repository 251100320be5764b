"""Input validation checks that fail fast with actionable error messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a job's input is missing, empty or malformed, or an option is out of range."""


def require_columns(
    df: DataFrame, required: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df`` with trimmed, lowercase column names, or raise ``InputError`` listing missing required columns."""
    normalized_names = [name.strip().lower() for name in df.columns]
    missing = [name for name in required if name not in normalized_names]
    if missing:
        raise InputError(
            f"{input_name}: missing required columns: {', '.join(missing)}"
        )
    return df if normalized_names == df.columns else df.toDF(*normalized_names)


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise ``InputError`` with ``message`` if it is empty."""
    if df.isEmpty():
        raise InputError(message)
    return df
