"""Column expressions for parsing file paths and deriving photo file names from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    replace,
    sha1,
    substring,
    substring_index,
    when,
)

from fieldmark.functions import ColumnOrName, as_column
from fieldmark.functions.text import slugify

# Parent directory of raw_sources, raw, train and val in the stored paths.
DATA_ROOT = "data"

# Recognized image file extensions.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".bmp", ".webp", ".tif", ".tiff")


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def _extension(name: Column) -> Column:
    """Return the last extension including its dot, or an empty string if there is none."""
    return when(
        name.contains("."), concat(lit("."), substring_index(name, ".", -1))
    ).otherwise("")


def stem(path: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    name = base_name(path)
    return left(name, length(name) - length(_extension(name)))


def last_folder(path: ColumnOrName) -> Column:
    """Return the last non-empty path component, or an empty string if there is none."""
    return base_name(btrim(path, lit("/")))


def has_image_extension(path: ColumnOrName) -> Column:
    """Return whether the path has an image extension (case-insensitive)."""
    return lower(_extension(as_column(path))).isin(*IMAGE_EXTENSIONS)


def hashed_photo_name(*parts: ColumnOrName) -> Column:
    """Build a file name from 16 hex digits of the SHA-1 of ``parts`` joined with ``|``; null if any part is null."""
    delimited_parts = [item for part in parts for item in (lit("|"), part)][1:]
    return concat(substring(sha1(concat(*delimited_parts)), 1, 16), lit(".jpg"))


def join_path(base_dir: str, *parts: ColumnOrName) -> Column:
    """Join ``parts`` into a path under the literal ``base_dir``."""
    return concat_ws("/", lit(base_dir), *parts)


def source_tag(list_file: ColumnOrName) -> Column:
    """Derive a source tag from a URL list's file name: ``lote_1/raw_Aurita Sul.csv`` becomes ``aurita_sul``."""
    return slugify(replace(stem(list_file), lit("raw_")))
