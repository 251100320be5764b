"""DuckDB reference queries for the jobs in ``preparation``."""

from fieldmark.plans.common_sql import (
    CLASS_FILES,
    LEDGER_FILE_NAMES,
    SHEET_HAS_VALID_COORDINATES,
    day_first_date,
    classify_for_download,
    lenient_date,
    number,
    photo_name,
    classify_for_preparation,
    classify_for_reconciliation,
    strict_date,
    trim,
    cyclic_encoding,
)

_CLEANED_SHEETS = f"""(
    SELECT sheet_file, line_no, {lenient_date('observed_on')} AS day,
           {number('latitude')} AS latitude, {number('longitude')} AS longitude,
           {trim('place_state_name')} AS place_state_name, {trim('place_county_name')} AS place_county_name,
           {trim('url')} AS url, {trim('image_url')} AS image_url, tipo, {classify_for_preparation('tipo')} AS binary_label
    FROM label_sheets WHERE {SHEET_HAS_VALID_COORDINATES})"""

_CALENDAR_COLUMNS = (
    "year(day)::INT AS year, month(day)::INT AS month, dayofyear(day)::INT AS dayofyear"
)

PREPARED_OBSERVATIONS = f"""
    SELECT sheet_file, line_no, strftime(day, '%d/%m/%Y') AS observed_on, latitude, longitude, place_state_name,
           url, image_url, basename, tipo, binary_label, {_CALENDAR_COLUMNS},
           {cyclic_encoding('sin', 'month(day)', 12)} AS month_sin, {cyclic_encoding('cos', 'month(day)', 12)} AS month_cos,
           {cyclic_encoding('sin', 'dayofyear(day)', 366)} AS doy_sin, {cyclic_encoding('cos', 'dayofyear(day)', 366)} AS doy_cos
    FROM {_CLEANED_SHEETS} LEFT JOIN {LEDGER_FILE_NAMES} ON url = ledger_url"""

TRAINING_TABLE = f"""
    SELECT sheet_file, line_no, strftime(day, '%d/%m/%Y') AS observed_on, latitude, longitude, place_state_name,
           place_county_name, url, image_url, basename, tipo, binary_label, {_CALENDAR_COLUMNS}
    FROM {_CLEANED_SHEETS} JOIN {LEDGER_FILE_NAMES} ON image_url = ledger_url"""

REPAIRED_LOCATIONS = """
    WITH latest AS (
        SELECT url, latitude, longitude FROM observations
        QUALIFY row_number() OVER (
            PARTITION BY url ORDER BY updated_at DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1)
    SELECT sheet.* REPLACE (latest.latitude AS latitude, latest.longitude AS longitude),
           latest.url IS NOT NULL AS matched
    FROM label_sheets AS sheet LEFT JOIN latest ON sheet.url = latest.url"""

REPAIRED_AND_PREPARED = f"""
    SELECT sheet_file, line_no, {lenient_date('observed_on')} AS observed_date, latitude, longitude,
           {trim('place_state_name')} AS place_state_name, {trim('image_url')} AS image_url,
           {classify_for_preparation('tipo')} AS binary_label, basename
    FROM ({REPAIRED_LOCATIONS}) LEFT JOIN {LEDGER_FILE_NAMES} ON {trim('image_url')} = ledger_url
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"""

URL_LABEL_PAIRS = """
    SELECT sheet_file, line_no, image_url AS url, tipo AS classe
    FROM (SELECT * FROM label_sheets WHERE COLUMNS(*) IS NOT NULL)"""

UNCOVERED_ROWS = f"""
    SELECT sheet_file, line_no, url, tipo, count(*) OVER sheet AS file_rows,
           count(*) FILTER (matched) OVER sheet AS file_covered
    FROM ({REPAIRED_LOCATIONS}) WINDOW sheet AS (PARTITION BY sheet_file) QUALIFY NOT matched"""

MATCH_RATES = f"""
    WITH checked AS (
        SELECT sheet_file, {SHEET_HAS_VALID_COORDINATES} AS kept,
               {trim('url')} IN (SELECT ledger_url FROM {LEDGER_FILE_NAMES}) AS by_url,
               {trim('image_url')} IN (SELECT ledger_url FROM {LEDGER_FILE_NAMES}) AS by_image_url
        FROM label_sheets)
    SELECT sheet_file, count(*) AS rows_in, count(*) FILTER (kept) AS rows_kept,
           count(*) FILTER (kept AND by_url) AS matched_by_url,
           count(*) FILTER (kept AND by_image_url) AS matched_by_image_url,
           matched_by_url / greatest(rows_kept, 1) AS url_rate,
           matched_by_image_url / greatest(rows_kept, 1) AS image_url_rate
    FROM checked GROUP BY ROLLUP (sheet_file)"""

COVERAGE_FUNNEL = f"""
    WITH latest AS (SELECT * FROM observations QUALIFY updated_at = max(updated_at) OVER (PARTITION BY url)),
    stages AS (
        SELECT sheet_file, {photo_name(trim('image_url'))} AS photo,
               url IN (SELECT url FROM observations) AS exported,
               url IN (SELECT url FROM latest WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS located,
               {trim('image_url')} <> '' AS has_photo
        FROM label_sheets),
    files AS (SELECT name, split FROM {CLASS_FILES} WHERE is_direct)
    SELECT sheet_file, count(*) AS n_rows, count(*) FILTER (exported) AS n_exported,
           count(*) FILTER (located) AS n_located, count(*) FILTER (located AND has_photo) AS n_with_photo,
           count(*) FILTER (located AND has_photo AND photo IN (SELECT name FROM files)) AS n_stored,
           count(*) FILTER (located AND has_photo AND photo IN (SELECT name FROM files WHERE split <> 'raw'))
               AS n_in_split
    FROM stages GROUP BY sheet_file"""

HYBRID_SHARES = f"""
    SELECT place_state_name, year(day)::INT AS year, count(*) AS n_rows,
           count(*) FILTER (binary_label = 'hibrido') AS n_hybrid, n_hybrid / n_rows AS hybrid_share
    FROM {_CLEANED_SHEETS} WHERE place_state_name <> '' AND day IS NOT NULL GROUP BY 1, 2"""

LABEL_CLASSIFICATIONS = f"""
    SELECT tipo, n_rows, {classify_for_download('tipo')} AS rule_download, {classify_for_preparation('tipo')} AS rule_prepare,
           {classify_for_reconciliation('tipo')} AS rule_reconcile,
           rule_download <> rule_prepare OR rule_prepare <> rule_reconcile AS disagree
    FROM (SELECT tipo, count(*) AS n_rows FROM label_sheets GROUP BY tipo)"""

PARSED_DATES = f"""
    SELECT *, year(lenient_date)::INT AS year, month(lenient_date)::INT AS month, day(lenient_date)::INT AS day,
           dayofyear(lenient_date)::INT AS dayofyear
    FROM (SELECT observed_on, count(*) AS n_rows, {lenient_date('observed_on')} AS lenient_date,
                 {day_first_date('observed_on')} AS day_first_date, {strict_date('observed_on')} AS strict_date
          FROM label_sheets WHERE observed_on IS NOT NULL GROUP BY observed_on)"""

UNEXPECTED_TARGETS = """
    SELECT tipo, count(*) AS n_rows, count(DISTINCT sheet_file) AS n_files, min(sheet_file) AS first_file,
           first(line_no ORDER BY sheet_file, line_no) AS first_line
    FROM label_sheets WHERE tipo NOT IN ('H', 'N-H') GROUP BY tipo"""

DUPLICATE_PHOTOS = f"""
    SELECT *, (sum(n_rows) OVER (PARTITION BY image_url))::BIGINT AS n_rows_all_files
    FROM (SELECT sheet_file, {trim('image_url')} AS image_url, count(*) AS n_rows FROM label_sheets GROUP BY 1, 2)
    WHERE image_url <> '' QUALIFY n_rows > 1"""
