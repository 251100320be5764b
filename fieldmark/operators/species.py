"""Geographic distribution of species. Data is pre-aggregated by name and state before computing shares and ranks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    grouping_id,
    lit,
    make_date,
    try_divide,
    when,
    year,
)

from fieldmark.functions.dates import parse_iso_date
from fieldmark.functions.ratios import percent_label
from fieldmark.operators.joins import join_group_stats
from fieldmark.operators.ordering import with_position

# The states of south-eastern Brazil, the genus under study, and its species that are rare in that region.
SOUTHEAST_STATES = ("São Paulo", "Rio de Janeiro", "Minas Gerais", "Espírito Santo")
GENUS = "Callithrix"
MINOR_SPECIES = ("Callithrix geoffroyi", "Callithrix flaviceps", "Callithrix kuhlii")
OTHER_SPECIES_LABEL = "Outras"

STATE = "place_state_name"
SPECIES = "scientific_name"


def _observation_count() -> Column:
    return F.count("*").alias("n_observations")


def _total_per(partition_col: str) -> Column:
    return F.sum("n_observations").over(Window.partitionBy(partition_col))


def filter_with_state_and_name(observations: DataFrame) -> DataFrame:
    """Return the observations that have both a state and a scientific name."""
    return observations.filter(col(STATE).isNotNull() & col(SPECIES).isNotNull())


def filter_southeast(observations: DataFrame) -> DataFrame:
    """Return the observations whose state exactly matches one of the four south-eastern states."""
    return observations.filter(col(STATE).isin(*SOUTHEAST_STATES))


def filter_genus_only(observations: DataFrame) -> DataFrame:
    """Return the observations identified only to genus level."""
    return observations.filter(col(SPECIES) == GENUS)


def get_taxon_columns(observations: DataFrame) -> list[str]:
    """Return the taxon column names, which run from ``species_guess`` to the end of the export schema."""
    return observations.columns[observations.columns.index("species_guess") :]


def count_by_year(observations: DataFrame) -> DataFrame:
    """Count observations with a valid date by species, year and state."""
    with_year = filter_with_state_and_name(observations).withColumn(
        "year", year(parse_iso_date("observed_on"))
    )
    counts = (
        with_year.filter(col("year").isNotNull())
        .groupBy(SPECIES, "year", STATE)
        .agg(_observation_count())
    )
    year_start = make_date("year", lit(1), lit(1)).alias("year_start")
    return counts.select(SPECIES, "year", STATE, year_start, "n_observations")


def rank_state_species_counts(observations: DataFrame) -> DataFrame:
    """Count observations by state and species, and add ``position`` in descending order of count."""
    counts = (
        filter_with_state_and_name(observations)
        .groupBy(STATE, SPECIES)
        .agg(F.count("*").alias("counts"))
    )
    return with_position(counts, [], [desc("counts"), STATE, SPECIES]).drop(
        "group_size"
    )


def compute_species_distribution(
    observations: DataFrame, label_threshold_pct: int = 5
) -> DataFrame:
    """Compute species percentages per state, grouping minor species together and leaving small shares unlabelled."""
    species = when(col(SPECIES).isin(*MINOR_SPECIES), OTHER_SPECIES_LABEL).otherwise(
        col(SPECIES)
    )
    counts = (
        filter_with_state_and_name(observations)
        .groupBy(STATE, species.alias("species"))
        .agg(_observation_count())
    )
    count = col("n_observations")
    total = col("total")
    shares = {
        "pct": count * 100 / total,
        "pct_label": percent_label(count, total, label_threshold_pct),
    }
    return (
        counts.withColumn("total", _total_per(STATE)).withColumns(shares).drop("total")
    )


def compute_state_distribution(observations: DataFrame) -> DataFrame:
    """Compute the percentage of each species' observations in each state, excluding minor species."""
    main_species = filter_with_state_and_name(observations).filter(
        ~col(SPECIES).isin(*MINOR_SPECIES)
    )
    counts = main_species.groupBy(SPECIES, STATE).agg(_observation_count())
    return counts.withColumn("pct", col("n_observations") * 100 / _total_per(SPECIES))


def compute_rollup_totals(observations: DataFrame) -> DataFrame:
    """Count observations overall, by state and by species within state, each with its share of the parent level."""
    counts = (
        filter_with_state_and_name(observations)
        .groupBy(STATE, SPECIES)
        .agg(_observation_count())
    )
    # A rollup of empty input has no grand total row, so add a row with null keys and a count of 0 to guarantee one.
    zero_row = observations.sparkSession.range(0, 1, 1, 1).toDF("n_observations")
    totals = (
        counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup(STATE, SPECIES)
        .agg(
            F.sum("n_observations").alias("n_observations"),
            grouping_id().alias("pooled"),
        )
    )
    level = (
        when(col("pooled") == 0, "species")
        .when(col("pooled") == 1, "state")
        .otherwise("total")
    )
    totals = totals.withColumn("level", level).filter(
        (col("n_observations") > 0) | (col("level") == "total")
    )
    window = Window.partitionBy("level", when(col("level") == "species", col(STATE)))
    share = when(
        col("level") != "total",
        try_divide("n_observations", F.sum("n_observations").over(window)),
    )
    return totals.select(
        "level", STATE, SPECIES, "n_observations", share.alias("share_of_parent")
    )


def rank_names_by_frequency(
    observations: DataFrame, fields: tuple[str, ...] = ("species_guess", "common_name")
) -> DataFrame:
    """Rank the non-null values of each free-text name column in ``fields`` by frequency."""
    values = observations.unpivot([], list(fields), "field", "value").filter(
        col("value").isNotNull()
    )
    counts = values.groupBy("field", "value").agg(_observation_count())
    ranked = with_position(counts, ["field"], [desc("n_observations"), "value"])
    totals = ranked.groupBy("field").agg(F.sum("n_observations").alias("field_total"))
    return join_group_stats(ranked, totals, ["field"]).select(
        *counts.columns, "field_total", "position"
    )
