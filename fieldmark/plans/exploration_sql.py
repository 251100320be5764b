"""DuckDB reference queries for the ``exploration`` jobs that return exact results."""

from fieldmark.plans.common_sql import iso_date

DATED_OBSERVATIONS = f"(SELECT *, {iso_date('observed_on')} AS day FROM observations WHERE day IS NOT NULL)"
FIRST_OBSERVATION_DATES = (
    f"(SELECT min(day) AS first_day FROM {DATED_OBSERVATIONS} GROUP BY user_id)"
)

_OBSERVATIONS_WITH_STATE_AND_NAME = "(SELECT * FROM observations WHERE place_state_name IS NOT NULL AND scientific_name IS NOT NULL)"
_SOUTHEAST_OBSERVATIONS = f"""(
    SELECT * FROM {_OBSERVATIONS_WITH_STATE_AND_NAME}
    WHERE place_state_name IN ('São Paulo', 'Rio de Janeiro', 'Minas Gerais', 'Espírito Santo'))"""
_IS_MINOR_SPECIES = "scientific_name IN ('Callithrix geoffroyi', 'Callithrix flaviceps', 'Callithrix kuhlii')"


def _build_rollup_query(relation: str) -> str:
    return f"""
    SELECT 'species' AS level, place_state_name, scientific_name, count(*) AS n_observations,
           count(*) / sum(count(*)) OVER (PARTITION BY place_state_name) AS share_of_parent
    FROM {relation} GROUP BY place_state_name, scientific_name
    UNION ALL
    SELECT 'state', place_state_name, NULL, count(*), count(*) / sum(count(*)) OVER ()
    FROM {relation} GROUP BY place_state_name
    UNION ALL
    SELECT 'total', NULL, NULL, count(*), NULL FROM {relation}"""


def _build_name_ranking_query(field: str, condition: str) -> str:
    return f"""
    SELECT '{field}' AS field, {field} AS value, count(*) AS n_observations,
           (sum(count(*)) OVER ())::BIGINT AS field_total,
           row_number() OVER (ORDER BY count(*) DESC, {field}) AS position
    FROM observations WHERE {condition} AND {field} IS NOT NULL GROUP BY {field}"""


YEARLY_COUNTS = f"""
    SELECT scientific_name, year(day)::INT AS year, place_state_name, date_trunc('year', day)::DATE AS year_start,
           count(*) AS n_observations
    FROM {DATED_OBSERVATIONS} WHERE scientific_name IS NOT NULL AND place_state_name IS NOT NULL GROUP BY ALL"""

SOUTHEAST_COUNTS = f"""
    SELECT place_state_name, scientific_name, count(*) AS counts,
           row_number() OVER (ORDER BY count(*) DESC, place_state_name, scientific_name) AS position
    FROM {_SOUTHEAST_OBSERVATIONS} GROUP BY place_state_name, scientific_name"""

SPECIES_DISTRIBUTION = f"""
    WITH counts AS (
        SELECT place_state_name, CASE WHEN {_IS_MINOR_SPECIES} THEN 'Outras' ELSE scientific_name END AS species,
               count(*) AS n_observations, sum(count(*)) OVER (PARTITION BY place_state_name) AS total
        FROM {_SOUTHEAST_OBSERVATIONS} GROUP BY 1, 2)
    SELECT place_state_name, species, n_observations, 100 * n_observations / total AS pct,
           CASE WHEN pct > 5 THEN printf('%.1f%%', round_even(1000 * n_observations / total, 0) / 10)
                ELSE '' END AS pct_label
    FROM counts"""

STATE_DISTRIBUTION = f"""
    SELECT scientific_name, place_state_name, count(*) AS n_observations,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY scientific_name) AS pct
    FROM {_SOUTHEAST_OBSERVATIONS} WHERE NOT {_IS_MINOR_SPECIES} GROUP BY scientific_name, place_state_name"""

ROLLUP_TOTALS = _build_rollup_query(_OBSERVATIONS_WITH_STATE_AND_NAME)

SOUTHEAST_ROLLUP_TOTALS = _build_rollup_query(_SOUTHEAST_OBSERVATIONS)

GENUS_ONLY_NAMES = " UNION ALL ".join(
    _build_name_ranking_query(field, "scientific_name = 'Callithrix'")
    for field in ("species_guess", "common_name")
)

COMMON_NAMES = _build_name_ranking_query("common_name", "TRUE")

DAILY_COUNTS = f"""
    SELECT day, count(*) AS n_observations, count(DISTINCT user_id) AS n_observers FROM {DATED_OBSERVATIONS} GROUP BY day"""

YEARLY_EFFORT = f"""
    WITH days AS ({DAILY_COUNTS}),
    years AS (SELECT unnest(generate_series(year(min(day)), year(max(day))))::INT AS year FROM days)
    SELECT year, coalesce(sum(days.n_observations), 0)::BIGINT AS n_observations,
           coalesce(sum(n_observers), 0)::BIGINT AS observer_days,
           sum(days.n_observations) / sum(n_observers) AS ratio
    FROM years LEFT JOIN days ON year = year(day) GROUP BY year"""

DAILY_NEW_OBSERVERS = f"""
    SELECT day, (SELECT count(*) FROM {FIRST_OBSERVATION_DATES} WHERE first_day = days.day) AS new_observers,
           (SELECT count(*) FROM {FIRST_OBSERVATION_DATES} WHERE year(first_day) = year(days.day)) AS new_observers_in_year
    FROM (SELECT DISTINCT day FROM {DATED_OBSERVATIONS}) AS days"""

OBSERVERS_BY_PERIOD = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, strftime(day, '{date_format}') AS period, count(*) AS n_observations,
           count(DISTINCT user_id) AS n_observers
    FROM {DATED_OBSERVATIONS} GROUP BY period"""
    for grain, date_format in {"day": "%Y-%m-%d", "year": "%Y", "all": "all"}.items()
)
