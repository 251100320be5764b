"""Shared DuckDB SQL fragments for the reference queries in the ``_sql`` modules.

The queries are written for readability, using the simple windows and all-pairs joins that the Spark jobs
deliberately avoid, and share no code with those jobs.
"""

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(text: str) -> str:
    """Parse a finite decimal number, returning NULL for invalid input."""
    value = f"TRY_CAST({trim(text)} AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({trim(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END)"


def _parse_date(text: str, pattern: str, date_format: str) -> str:
    is_match = (
        f"regexp_full_match({text}, '{pattern}') AND NOT contains({text}, '0000')"
    )
    return (
        f"(CASE WHEN {is_match} THEN try_strptime({text}, '{date_format}')::DATE END)"
    )


def iso_date(text: str) -> str:
    """Parse the entire string as yyyy-MM-dd."""
    return _parse_date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def strict_date(text: str) -> str:
    """Parse the entire string as d/M/yyyy."""
    return _parse_date(text, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")


def _first_word(text: str) -> str:
    return f"regexp_split_to_array({trim(text)}, '{_WHITESPACE_PATTERN}')[1]"


def day_first_date(text: str) -> str:
    """Parse the first token as d/M/yyyy, yyyy-M-d or d-M-yyyy."""
    token = _first_word(text)
    year_first = _parse_date(token, r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")
    day_first_dashed = _parse_date(token, r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")
    return f"coalesce({strict_date(token)}, {year_first}, {day_first_dashed})"


def lenient_date(text: str) -> str:
    """Parse the first token with ``day_first_date``, falling back to M/d/yyyy."""
    month_first = _parse_date(_first_word(text), r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")
    return f"coalesce({day_first_date(text)}, {month_first})"


def cyclic_encoding(trig_function: str, value: str, period: int) -> str:
    """Encode a cyclic value with sine or cosine, treating NULL as angle 0."""
    return f"round({trig_function}(2 * pi() * coalesce({value}, 0) / {period}), 9)"


def base_name(path: str) -> str:
    """Extract the path segment after the last slash."""
    return f"split({path}, '/')[-1]"


def photo_name(text: str) -> str:
    """Build a photo file name from the SHA-1 hash of ``text``."""
    return f"(sha1({text})[1:16] || '.jpg')"


def _classify_label(label: str, hybrid_pattern: str) -> str:
    normalized = f"lower({trim(label)})"
    return f"""(CASE WHEN {normalized} IN ('n-h', 'não-hibrido', 'nao-hibrido', 'non-hybrid') THEN 'nao_hibrido'
                     WHEN regexp_matches({normalized}, '{hybrid_pattern}') THEN 'hibrido' ELSE 'nao_hibrido' END)"""


def classify_for_download(label: str, extra_pattern: str = "") -> str:
    """Classify a label using the download rule, appending ``extra_pattern`` to the hybrid regex."""
    return _classify_label(label, f"^h$|hybrid|h[íiìý]brido{extra_pattern}")


def classify_for_preparation(label: str) -> str:
    """Classify a label using the preparation rule."""
    return _classify_label(label, "^h$|hybr|hí|hibr")


def classify_for_reconciliation(label: str) -> str:
    """Classify a label using the reconciliation rule."""
    return f"(CASE WHEN regexp_matches(lower({label}), 'hybr|^h$|^híbrido$') THEN 'hibrido' ELSE 'nao_hibrido' END)"


def assign_split(strata: str, order_by: str, train_ratio: float) -> str:
    """Assign the first ``train_ratio`` of each stratum's rows to train and the rest to val."""
    return f"""(CASE WHEN row_number() OVER (PARTITION BY {strata} ORDER BY {order_by})
                       <= round_even(count(*) OVER (PARTITION BY {strata}) * {train_ratio}::DOUBLE, 0)
                     THEN 'train' ELSE 'val' END)"""


SHEET_HAS_VALID_COORDINATES = (
    f"(abs({number('latitude')}) <= 90 AND abs({number('longitude')}) <= 180)"
)

CLASS_FILES = rf"""(
    SELECT path, size_bytes, split(path, '/')[2] AS split, split(path, '/')[3] AS class_name,
           {base_name('path')} AS name, len(split(path, '/')) = 4 AS is_direct,
           regexp_matches(lower(path), '\.(jpe?g|png|bmp|webp|tiff?)$') AS is_sample
    FROM image_files WHERE regexp_matches(path, '^data/(raw|train|val)/[^/]*/'))"""

FIRST_SHEET_ROWS = f"""(
    SELECT *, {photo_name(trim('image_url'))} AS name FROM label_sheets WHERE {trim('image_url')} <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY sheet_file, line_no) = 1)"""

LEDGER_FILE_NAMES = f"""(
    SELECT url AS ledger_url, {base_name('path_source')} AS basename
    FROM download_ledger WHERE {trim('path_source')} <> ''
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY entry_no DESC) = 1)"""
