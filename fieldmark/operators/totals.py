"""Grand totals and zero-filled rows that reports must include even when there is no matching data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit


def with_grand_total_row(counts: DataFrame, key_col: str) -> DataFrame:
    """Append a grand total row with a null ``key_col`` that sums every other column. Empty input gives zeros."""
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in counts.columns
        if name != key_col
    ]
    return counts.unionByName(counts.agg(*sums), allowMissingColumns=True)


def fill_missing_keys(
    counts: DataFrame, key_values: Mapping[str, Sequence[str | int]]
) -> DataFrame:
    """Add a zero-filled row for each combination of ``key_values`` missing from ``counts``."""
    value_cols = [name for name in counts.columns if name not in key_values]
    zeros = counts.sparkSession.range(0, 1, 1, 1).select(
        *[lit(0).alias(name) for name in value_cols]
    )
    for key_col, values in key_values.items():
        zeros = zeros.withColumn(key_col, explode(lit(list(values))))
    return (
        counts.unionByName(zeros)
        .groupBy(*key_values)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
    )
