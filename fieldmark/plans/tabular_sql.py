"""DuckDB reference queries for the jobs in ``tabular`` that do not use random sampling."""

from fieldmark.plans.common_sql import (
    CLASS_FILES,
    FIRST_SHEET_ROWS,
    SHEET_HAS_VALID_COORDINATES,
    day_first_date,
    number,
    strict_date,
    trim,
    cyclic_encoding,
)

_Z_SCORES = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
             ELSE round(({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER (), 9) END AS z_{name}"""
    for name in (
        "latitude",
        "longitude",
        "year",
        "month_sin",
        "month_cos",
        "day_sin",
        "day_cos",
    )
)

STANDARDIZED_FEATURES = f"""
    WITH dated AS (SELECT *, {day_first_date('observed_on')} AS day FROM label_sheets),
    examples AS (
        SELECT sheet_file, line_no, (tipo = 'H')::INT AS target, {trim('place_state_name')} AS state,
               {number('latitude')} AS latitude, {number('longitude')} AS longitude, year(day) AS year,
               {cyclic_encoding('sin', 'month(day)', 12)} AS month_sin, {cyclic_encoding('cos', 'month(day)', 12)} AS month_cos,
               {cyclic_encoding('sin', 'dayofyear(day)', 365)} AS day_sin, {cyclic_encoding('cos', 'dayofyear(day)', 365)} AS day_cos
        FROM dated WHERE tipo IN ('H', 'N-H') AND state IS NOT NULL AND day IS NOT NULL AND {SHEET_HAS_VALID_COORDINATES})
    SELECT sheet_file, line_no, target, (dense_rank() OVER (ORDER BY state) - 1)::INT AS state_idx, {_Z_SCORES}
    FROM examples"""

_STATE = f"coalesce({trim('place_state_name')}, 'nan')"

_PHOTO_FEATURES_CTE = f"""
    WITH facts AS (
        SELECT name, {number('latitude')} AS latitude, {number('longitude')} AS longitude,
               {strict_date('observed_on')} AS day, {_STATE} AS state
        FROM {FIRST_SHEET_ROWS}),
    known AS (
        SELECT coalesce(list_sort(list(DISTINCT {_STATE})), []) AS states
        FROM label_sheets WHERE {trim('image_url')} <> ''),
    vectors AS (
        SELECT name, [latitude, longitude, year(day), month(day), dayofyear(day),
                      {cyclic_encoding('sin', 'month(day)', 12)}, {cyclic_encoding('cos', 'month(day)', 12)},
                      {cyclic_encoding('sin', 'dayofyear(day)', 366)}, {cyclic_encoding('cos', 'dayofyear(day)', 366)}]
                     || [(one = state)::DOUBLE FOR one IN states] AS features
        FROM facts, known),
    pictures AS (SELECT * FROM {CLASS_FILES} WHERE split <> 'raw' AND is_sample)"""

PHOTO_VECTORS = f"{_PHOTO_FEATURES_CTE} SELECT name, features FROM vectors"

IMAGES_WITH_METADATA = f"""{_PHOTO_FEATURES_CTE}
    SELECT path, split, class_name, latitude, longitude, year(day)::INT AS year, month(day)::INT AS month,
           dayofyear(day)::INT AS dayofyear, state
    FROM pictures JOIN facts USING (name)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND day IS NOT NULL"""

IMAGES_WITH_VECTORS = f"""{_PHOTO_FEATURES_CTE}
    SELECT path, vectors.features IS NOT NULL AS matched,
           coalesce(vectors.features, repeat([0::DOUBLE], 9 + (SELECT len(states) FROM known))) AS features
    FROM pictures LEFT JOIN vectors USING (name)"""
