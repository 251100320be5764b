"""Daily and yearly observer activity metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    explode,
    left,
    lit,
    map_from_entries,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_element_at,
    year,
)

from fieldmark.functions import prevent_inlining
from fieldmark.functions.dates import parse_iso_date

# Observer sketches retain 2**14 hashes: counts are exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_SIZE_LOG2 = 14


def extract_visits(observations: DataFrame) -> DataFrame:
    """Select ``day`` and ``user_id`` for each observation with a valid date."""
    visits = observations.select(
        prevent_inlining(parse_iso_date("observed_on")).alias("day"), "user_id"
    )
    return visits.filter(col("day").isNotNull())


def daily_counts(observations: DataFrame) -> DataFrame:
    """Compute exact daily counts of observations and distinct observers."""
    visits_by_day = extract_visits(observations).groupBy("day")
    return visits_by_day.agg(
        count("*").alias("n_observations"),
        count_distinct("user_id").alias("n_observers"),
    )


def effort_by_year(observations: DataFrame) -> DataFrame:
    """Compute observations per observer-day for every year from first to last, including years with no data."""
    days_by_year = daily_counts(observations).groupBy(year("day").alias("year"))
    totals = days_by_year.agg(
        struct(
            F.sum("n_observations").alias("n"), F.sum("n_observers").alias("days")
        ).alias("sums")
    )
    # Years have four digits, so this map has fewer than 10,000 entries.
    calendar = totals.agg(
        sequence(F.min("year"), F.max("year")).alias("years"),
        map_from_entries(collect_list(struct("year", "sums"))).alias("by_year"),
    )
    sums = try_element_at("by_year", "year")
    return calendar.withColumn("year", explode("years")).select(
        "year",
        coalesce(sums["n"], lit(0)).alias("n_observations"),
        coalesce(sums["days"], lit(0)).alias("observer_days"),
        (sums["n"] / sums["days"]).alias("ratio"),
    )


def first_days(observations: DataFrame) -> DataFrame:
    """Return each observer's first observation date. Supports streaming input."""
    return (
        extract_visits(observations)
        .groupBy("user_id")
        .agg(F.min("day").alias("first_day"))
    )


def new_observers_by_year(observers: DataFrame) -> DataFrame:
    """Count new observers per year from the output of ``first_days``."""
    return observers.groupBy(year("first_day").alias("year")).agg(
        count("*").alias("new_observers")
    )


def new_observers_by_day(observations: DataFrame) -> DataFrame:
    """Count new observers for each day with observations, along with the total for that year."""
    first_visits = first_days(observations).select(
        col("first_day").alias("day"), lit(1).alias("begins")
    )
    all_visits = extract_visits(observations).select("day", lit(0).alias("begins"))
    daily_totals = (
        first_visits.unionByName(all_visits)
        .groupBy("day")
        .agg(F.sum("begins").alias("new_observers"))
    )
    return daily_totals.withColumn(
        "new_observers_in_year",
        F.sum("new_observers").over(Window.partitionBy(year("day"))),
    )


def daily_sketches(observations: DataFrame) -> DataFrame:
    """Count observations and build a Theta sketch of ``observers`` per day. Supports streaming input.

    The sketch depends only on the set of observers, so duplicates and merge order do not affect it.
    """
    observer_sketch = theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("observers")
    return (
        extract_visits(observations)
        .groupBy("day")
        .agg(count("*").alias("n_observations"), observer_sketch)
    )


def estimate_distinct_observers(sketch: Column) -> Column:
    """Estimate the number of distinct observers from a Theta sketch."""
    return theta_sketch_estimate(sketch).alias("approx_observers")


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_sketches`` into daily, yearly and all-time estimates."""
    date = col("day").cast("string")
    periods = create_map(
        lit("day"), date, lit("year"), left(date, lit(4)), lit("all"), lit("all")
    )
    return (
        sketches.select(
            explode(periods).alias("grain", "period"), "n_observations", "observers"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("n_observations").alias("n_observations"),
            estimate_distinct_observers(theta_union_agg("observers", SKETCH_SIZE_LOG2)),
        )
    )
