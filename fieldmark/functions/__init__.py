"""Column expressions that run in the JVM and return null instead of raising on invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that Catalyst does not inline it into every filter that references it."""
    return explode(array(expr))
