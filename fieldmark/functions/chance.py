"""Deterministic pseudo-random numbers derived by hashing a row's key columns.

Unlike ``rand()``, they do not depend on row order or partitioning, so task retries produce the same values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from fieldmark.functions import ColumnOrName

DEFAULT_SEED = 42


def lot(seed: int | str, *key_cols: ColumnOrName) -> Column:
    """Return a seeded 64-bit hash of the key columns."""
    return xxhash64(lit(str(seed)), *key_cols)


def uniform(seed: int | str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in the open interval (0, 1), determined by the seed and key columns."""
    return (shiftrightunsigned(lot(seed, *key_cols), 12) + 0.5) / float(2**52)
