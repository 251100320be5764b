"""DuckDB reference queries for the jobs in ``stocktaking``."""

from fieldmark.plans.common_sql import (
    CLASS_FILES,
    photo_name,
    classify_for_reconciliation,
    trim,
)

URL_NAMES = f"""
    SELECT DISTINCT {trim('image_url')} AS image_url, {classify_for_reconciliation('tipo')} AS class_name,
           {photo_name(trim('image_url'))} AS name
    FROM label_sheets WHERE {trim('image_url')} <> ''"""

_INVENTORY_CTE = f"""
    WITH classes (class_name) AS (VALUES ('hibrido'), ('nao_hibrido')),
    wanted AS (SELECT DISTINCT class_name, name, TRUE AS is_wanted FROM ({URL_NAMES})),
    files AS (SELECT split, class_name, name FROM {CLASS_FILES} JOIN classes USING (class_name) WHERE is_direct),
    present AS (SELECT DISTINCT class_name, name, TRUE AS is_present FROM files),
    compared AS (SELECT * FROM wanted FULL JOIN present USING (class_name, name))"""

CLASS_TOTALS = f"""{_INVENTORY_CTE}
    SELECT class_name, count(is_wanted) AS expected, count(is_present) AS on_disk,
           count(*) FILTER (is_wanted AND is_present) AS ok, expected - ok AS missing, on_disk - ok AS extra
    FROM classes LEFT JOIN compared USING (class_name) GROUP BY class_name"""

MISSING_AND_EXTRA = f"""{_INVENTORY_CTE}
    SELECT class_name, name, CASE WHEN is_wanted THEN 'missing' ELSE 'extra' END AS problem
    FROM compared WHERE is_wanted IS NULL OR is_present IS NULL"""

FOLDER_TOTALS = f"""{_INVENTORY_CTE}
    SELECT split, class_name, count(name) AS on_disk, count(name) - count(is_wanted) AS extra
    FROM (SELECT unnest(['raw', 'train', 'val']) AS split, class_name FROM classes)
    LEFT JOIN (SELECT * FROM files LEFT JOIN wanted USING (class_name, name)) USING (split, class_name)
    GROUP BY split, class_name"""
