"""DuckDB reference queries for the ``datasets`` jobs that do not use random sampling."""

from fieldmark.plans.common_sql import CLASS_FILES, assign_split

_RAW_SAMPLES = f"(SELECT path, class_name, name FROM {CLASS_FILES} WHERE split = 'raw' AND is_sample)"

SAMPLES_WITH_CLASS_INDEX = rf"""
    SELECT path, split, class_name,
           (dense_rank() OVER (PARTITION BY split ORDER BY class_name) - 1)::INT AS class_idx,
           name AS basename, regexp_replace(name, '\.[^.]*$', '') AS stem, size_bytes
    FROM {CLASS_FILES} QUALIFY is_sample"""

CLASS_SPLIT = f"SELECT *, {assign_split('class_name', 'sha1(name || 42), path', 0.9)} AS split FROM {_RAW_SAMPLES}"

REPLACED_SPLIT = f"""
    SELECT path, split, class_name, 'new' AS origin FROM ({CLASS_SPLIT})
    UNION ALL
    SELECT path, split, class_name, 'kept' FROM {CLASS_FILES}
    WHERE class_name NOT IN (SELECT class_name FROM {CLASS_FILES} WHERE split = 'raw')"""

SPLITS_PER_SEED = f"""
    SELECT seed, path, class_name, {assign_split('seed, class_name', 'sha1(name || seed), path', 0.8)} AS split
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS seed FROM {_RAW_SAMPLES})"""

CLASS_WEIGHTS = f"""
    SELECT path, class_name, count(*) OVER (PARTITION BY class_name) AS class_size,
           1 / (class_size + 1e-8) AS weight
    FROM {CLASS_FILES} WHERE split = 'train' AND is_sample"""

CLASS_BALANCE = f"""
    SELECT split, coalesce(sum(n), 0)::BIGINT AS total, count(n)::INT AS n_classes,
           coalesce(sum(n) FILTER (class_name = 'nao_hibrido'), 0) / greatest(total, 1) AS positive_prevalence,
           concat('{{', string_agg(to_json(class_name) || ':' || n, ',' ORDER BY class_name), '}}') AS counts_json
    FROM (VALUES ('train'), ('val')) AS sides (split)
    LEFT JOIN (SELECT split, class_name, count(*) AS n FROM {CLASS_FILES} WHERE is_sample GROUP BY ALL)
        USING (split)
    GROUP BY split"""
