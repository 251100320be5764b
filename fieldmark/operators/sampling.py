"""Class weights and reproducible random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from fieldmark.functions.chance import DEFAULT_SEED, lot, uniform
from fieldmark.operators.joins import join_group_stats, lookup_join
from fieldmark.operators.ordering import with_position


def with_class_weights(samples: DataFrame) -> DataFrame:
    """Add ``class_size`` and an inverse-frequency ``weight`` that gives every class the same total weight."""
    class_sizes = samples.groupBy("class_name").agg(count("*").alias("class_size"))
    weight = (1 / (col("class_size") + 1e-8)).alias("weight")
    return join_group_stats(samples, class_sizes, ["class_name"]).select(
        *samples.columns, "class_size", weight
    )


def sample_class_balanced(samples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Resample with replacement to the same row count, giving every class equal probability.

    Inverse-frequency sampling is equivalent to drawing a class and then one of its samples. Each draw therefore
    computes a target position and looks it up with an equi-join, avoiding a search over cumulative weights.
    """
    numbered = with_position(
        samples.select("class_name", "path"), [], ["class_name", "path"]
    )
    class_ranges = numbered.groupBy("class_name").agg(
        F.min("position").alias("start"), count("*").alias("size")
    )
    classes = with_position(class_ranges, [], ["class_name"]).select(
        (col("position") - 1).alias("class_idx"), "class_name", "start", "size"
    )
    n_classes, n_samples = classes.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    draws = samples.sparkSession.range(n_samples).select(
        col("id").alias("draw_no"),
        pmod(lot(f"class {seed}", "id"), max(1, n_classes)).alias("class_idx"),
    )
    position = col("start") + pmod(lot(f"sample {seed}", "draw_no"), "size")
    target_positions = lookup_join(draws, classes, ["class_idx"]).withColumn(
        "position", position
    )
    sampled = lookup_join(
        target_positions, numbered.select("position", "path"), ["position"]
    )
    return sampled.select("draw_no", "path", "class_name")


def sample_without_replacement(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, giving every row equal probability, including duplicates.

    Each row gets an exponential arrival time and the earliest are selected. Duplicates are indistinguishable, so
    they are counted and only the first ``size`` arrival times of each group are generated: with ``m`` duplicates
    remaining, the inter-arrival time is exponential with rate ``m``.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    counts = counts.withColumn("_identity", xxhash64(to_json(struct(*df.columns))))
    candidates = counts.withColumn(
        "_copy", explode(sequence(lit(0), least("_copies", lit(size)) - 1))
    )
    arrival_time = aggregate(
        sequence(lit(0), "_copy"),
        lit(0.0),
        lambda acc, copy_idx: acc
        - log(uniform(seed, "_identity", copy_idx)) / (col("_copies") - copy_idx),
    )
    return (
        candidates.withColumn("_arrival", arrival_time)
        .orderBy("_arrival")
        .limit(size)
        .select(*df.columns)
    )
