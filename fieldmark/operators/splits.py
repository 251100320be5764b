"""Deterministic splits and folds with exact sizes. Assignments are added as a column; no image files are moved."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    rint,
    sha1,
    unhex,
    when,
)

from fieldmark.functions import ColumnOrName
from fieldmark.functions.chance import DEFAULT_SEED, lot
from fieldmark.functions.paths import base_name
from fieldmark.operators.ordering import with_position
from fieldmark.validation import InputError

_RANKING_COLUMNS = ("_lot", "position", "group_size")


def is_valid_train_ratio(ratio: float) -> bool:
    """Return whether the train ratio is in the range [0.5, 1)."""
    return 0.5 <= ratio < 1


def stratified_split(
    df: DataFrame,
    strata: Sequence[str],
    hash_key: ColumnOrName,
    tie_breaker: str,
    train_ratio: float,
) -> DataFrame:
    """Add ``split`` by ordering each stratum by the SHA-1 of ``hash_key`` and assigning the first rows to train.

    The train count is the stratum size times ``train_ratio``, rounded half to even.
    """
    if not is_valid_train_ratio(train_ratio):
        raise InputError(
            f"the train ratio must be from 0.5 to below 1, got {train_ratio}"
        )
    ranked = with_position(
        df.withColumn("_lot", unhex(sha1(hash_key))), strata, ["_lot", tie_breaker]
    )
    is_train = col("position") <= rint(col("group_size") * train_ratio)
    return ranked.withColumn("split", when(is_train, "train").otherwise("val")).drop(
        *_RANKING_COLUMNS
    )


def split_by_class(
    samples: DataFrame, train_ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split samples into train and val, stratified by class and ordered by a hash of file name and seed."""
    hash_key = concat(base_name("path"), lit(str(seed)))
    return stratified_split(samples, ["class_name"], hash_key, "path", train_ratio)


def split_per_seed(
    samples: DataFrame, train_ratio: float, seeds: Sequence[int]
) -> DataFrame:
    """Compute the ``split_by_class`` assignments for multiple seeds in a single sort."""
    seeded_samples = samples.select(explode(lit(list(seeds))).alias("seed"), "*")
    hash_key = concat(base_name("path"), col("seed").cast("string"))
    return stratified_split(
        seeded_samples, ["seed", "class_name"], hash_key, "path", train_ratio
    )


def compute_split_sizes(split_df: DataFrame) -> DataFrame:
    """Count the total, train and val samples per class."""
    split_counts = [
        count_if(col("split") == split).alias(split) for split in ("train", "val")
    ]
    return split_df.groupBy("class_name").agg(count("*").alias("total"), *split_counts)


def random_holdout(
    df: DataFrame,
    key_cols: Sequence[str],
    val_ratio: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add an unstratified ``split``, assigning ``val_ratio`` of the rows (rounded down, at least one) to val."""
    fraction = _to_fraction(val_ratio)
    ranked = with_position(
        df.withColumn("_lot", lot(f"holdout {seed}", *key_cols)),
        [],
        ["_lot", *key_cols],
    )
    position = col("position")
    is_val = (position == 1) | (
        position * fraction.denominator <= col("group_size") * fraction.numerator
    )
    return ranked.withColumn("split", when(is_val, "val").otherwise("train")).drop(
        *_RANKING_COLUMNS
    )


def stratified_holdout(
    df: DataFrame,
    key_cols: Sequence[str],
    test_ratio: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, stratified by a 0/1 ``target``, assigning ``test_ratio`` of the rows (rounded up) to ``test``.

    Test rows are allocated proportionally using the largest remainder method, with ties going to target 0.
    """
    fraction = _to_fraction(test_ratio)
    randomized = df.withColumn("_lot", lot(f"test {seed}", *key_cols))
    ranked = with_position(randomized, ["target"], ["_lot", *key_cols])
    n_total, n_positive = ranked.agg(count("*"), count_if(col("target") == 1)).first()
    n_test = math.ceil(n_total * fraction)
    n_test_positive = math.ceil(
        Fraction(n_test * n_positive, max(1, n_total)) - Fraction(1, 2)
    )
    quota = when(col("target") == 1, n_test_positive).otherwise(
        n_test - n_test_positive
    )
    split = when(col("position") <= quota, "test").otherwise("train")
    return ranked.withColumn("split", split).drop(*_RANKING_COLUMNS)


def assign_stratified_folds(
    df: DataFrame,
    stratum_col: str,
    key_cols: Sequence[str],
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``fold`` by ordering each stratum randomly and assigning rows round-robin, continuing across strata.

    Fold sizes differ by at most one, both within each stratum and overall.
    """
    if folds < 2:
        raise InputError(f"cross-validation needs at least 2 folds, got {folds}")
    randomized = df.withColumn("_lot", lot(f"folds {seed}", *key_cols))
    ranked = with_position(randomized, [], [stratum_col, "_lot", *key_cols])
    return ranked.withColumn("fold", ((col("position") - 1) % folds).cast("int")).drop(
        *_RANKING_COLUMNS
    )


def split_at_fold(folds_df: DataFrame, fold: int, folds: int) -> DataFrame:
    """Add ``split``, assigning the given fold to val and all other folds to train."""
    if not 0 <= fold < folds:
        raise InputError(f"the fold must be from 0 to {folds - 1}, got {fold}")
    return folds_df.withColumn(
        "split", when(col("fold") == fold, "val").otherwise("train")
    )


def compute_fold_sizes(folds_df: DataFrame, stratum_col: str, folds: int) -> DataFrame:
    """Count the train and val rows per fold and stratum."""
    fold_counts = array(*[count_if(col("fold") == fold) for fold in range(folds)])
    sizes = folds_df.groupBy(stratum_col).agg(
        count("*").alias("total"), fold_counts.alias("per_fold")
    )
    exploded = sizes.select(
        stratum_col, "total", posexplode("per_fold").alias("fold", "val")
    )
    return exploded.select(
        "fold", stratum_col, (col("total") - col("val")).alias("train"), "val"
    )


def _to_fraction(ratio: float) -> Fraction:
    if not 0 < ratio < 1:
        raise InputError(f"the held-out share must lie between 0 and 1, got {ratio}")
    return Fraction(ratio).limit_denominator(10_000)
