"""Chart-ready aggregates by species, location and observer. Source rows are not deduplicated by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldmark.operators import activity, species
from fieldmark.operators.sampling import sample_without_replacement
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import read_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _read_southeast_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return species.filter_southeast(_read_observations(spark, data_dir))


def yearly_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by species, state and year.

    Rows missing a valid date, scientific name or state are excluded.
    """
    return species.count_by_year(_read_observations(spark, data_dir))


def southeast_species_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank south-eastern (state, species) pairs by count and export them in that order as ``species_counts``."""
    ranked_counts = species.rank_state_species_counts(
        _read_southeast_observations(spark, data_dir)
    )
    csv_sink = Outputs(spark, out_dir, "southeast_species_counts").csv("species_counts")
    csv_sink.replace(ranked_counts.orderBy("position").drop("position"))
    return ranked_counts


def southeast_species_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the species distribution of each south-eastern state, with pie chart labels.

    Minor species are grouped into one category, and shares of 5% or less get an empty label.
    """
    return species.compute_species_distribution(
        _read_southeast_observations(spark, data_dir)
    )


def main_species_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each main species across south-eastern states, for pie charts."""
    return species.compute_state_distribution(
        _read_southeast_observations(spark, data_dir)
    )


def state_species_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observation counts by state and species, for a treemap.

    Returns the grand total, state subtotals and species counts per state, each with its share of the parent level.
    """
    return species.compute_rollup_totals(_read_observations(spark, data_dir))


def southeast_species_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observation counts by south-eastern state and species, for a treemap."""
    return species.compute_rollup_totals(_read_southeast_observations(spark, data_dir))


def genus_only_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank names by frequency for observations identified only to genus level, many of which are hybrids.

    Observers' species guesses and the platform's common names are ranked separately, by ``field``.
    """
    return species.rank_names_by_frequency(
        species.filter_genus_only(_read_observations(spark, data_dir))
    )


def common_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank common names by frequency across all observations, with the total count of non-null values."""
    return species.rank_names_by_frequency(
        _read_observations(spark, data_dir), ("common_name",)
    )


def sample_genus_photos(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Sample photos of observations identified only to genus level, for manual review.

    Sampling is uniform, without replacement and deterministic across runs.
    """
    candidates = species.filter_genus_only(_read_observations(spark, data_dir)).filter(
        col("image_url").isNotNull()
    )
    return sample_without_replacement(
        candidates.select("id", "image_url", *species.get_taxon_columns(candidates)),
        size,
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and distinct observers per day."""
    return activity.daily_counts(_read_observations(spark, data_dir))


def yearly_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize yearly counts by observer effort to distinguish population growth from increased participation.

    Returns observations, observer days and their ratio for every year from the first to the last.
    """
    return activity.effort_by_year(_read_observations(spark, data_dir))


def first_time_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time observers by day and by year to track community growth.

    Returns one row per day with observations. Uses the observation date, not the upload date.
    """
    return activity.new_observers_by_day(_read_observations(spark, data_dir))


def approx_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct observers by day, by year and overall in a single scan by merging daily sketches.

    Returns one row per ``grain`` and ``period``. Observation counts are exact.
    """
    return activity.roll_up_sketches(
        activity.daily_sketches(_read_observations(spark, data_dir))
    )
