"""DuckDB reference queries for the ``downloading`` jobs, excluding steps that decode images."""

from fieldmark.plans.common_sql import (
    base_name,
    classify_for_download,
    photo_name,
    classify_for_preparation,
    assign_split,
    trim,
)

_LIST_NAME = (
    rf"replace(regexp_replace({base_name('list_file')}, '\.[^.]*$', ''), 'raw_', '')"
)
_DOWNLOAD_KEY = "url || '|' || source || '|' || binary_label"

LISTED_PHOTOS = f"""(
    SELECT *, 'data/raw_sources/' || source || '/' || binary_label || '/' || {photo_name(_DOWNLOAD_KEY)}
               AS path_source
    FROM (SELECT list_file, line_no, {trim('url')} AS url, {trim('label')} AS original_label,
                 regexp_replace(replace(lower({trim(_LIST_NAME)}), ' ', '_'), '[^a-z0-9_-]', '', 'g') AS source,
                 {classify_for_download('label')} AS binary_label
          FROM url_lists)
    WHERE url <> '' AND original_label IS NOT NULL
      AND NOT (line_no = 1 AND url ILIKE '%url%' AND original_label ILIKE '%class%'))"""

LIST_SUMMARIES = f"""
    SELECT list_file, source, count(*) AS n_images, count(*) FILTER (with_pattern = 'hibrido') AS n_hybrid,
           count(*) FILTER (with_pattern <> binary_label) AS n_by_pattern,
           string_agg(DISTINCT with_pattern, ',' ORDER BY with_pattern) AS classes
    FROM (SELECT *, {classify_for_download('original_label', '|mesti[cç]|^cruz| x ')} AS with_pattern
          FROM {LISTED_PHOTOS})
    GROUP BY list_file, source"""

FIRST_LINES_PER_CLASS = f"""
    SELECT list_file, line_no, url, original_label, binary_label,
           row_number() OVER (PARTITION BY list_file, binary_label ORDER BY line_no) AS position
    FROM {LISTED_PHOTOS} QUALIFY position <= 50"""

PENDING_DOWNLOADS = f"""
    SELECT url, source, binary_label, path_source, count(*) AS n_lines
    FROM {LISTED_PHOTOS} WHERE path_source NOT IN (SELECT path FROM image_files) GROUP BY ALL"""

RETRY_OUTCOMES = """
    SELECT url, count(*) AS n_attempts, count(*) FILTER (good) > 0 AS succeeded,
           min(attempt_no) FILTER (good) AS success_attempt_no,
           first(octet_length(body) ORDER BY attempt_no, attempt_id) FILTER (good) AS body_bytes,
           list(http_status ORDER BY fetched_at, attempt_id)[-1] AS last_status
    FROM (SELECT DISTINCT *, http_status = 200 AND octet_length(body) > 0 AS good
          FROM fetch_attempts WHERE attempt_no <= 3)
    GROUP BY url"""

CONSOLIDATED_SPLIT = f"""
    WITH files AS (
        SELECT *, {base_name('path_source')} AS name FROM download_ledger
        WHERE {trim('source')} <> '' AND {trim('binary_label')} <> '' AND {trim('path_source')} <> ''
        QUALIFY entry_no = max(entry_no) OVER (PARTITION BY source, binary_label, path_source))
    SELECT source, binary_label, path_source, original_label,
           'data/raw/' || binary_label || '/' || name AS path_consolidated,
           {assign_split('source, binary_label', 'sha1(name), path_source', 0.85)} AS split
    FROM files"""

SHEET_PHOTOS = f"""
    SELECT DISTINCT {trim('image_url')} AS image_url, {classify_for_preparation('tipo')} AS class_name,
           {photo_name(trim('image_url'))} AS name
    FROM label_sheets WHERE {trim('image_url')} <> ''"""
