"""Filesystem readers that load CSV files line by line and images into the ``image_files`` schema."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from fieldmark import filesystem
from fieldmark.functions import ColumnOrName
from fieldmark.functions.paths import DATA_ROOT, join_path
from fieldmark.runtime import materialize
from fieldmark.sources.delimited import FileLines
from fieldmark.validation import InputError


def _strip_scheme_and_host(uri: ColumnOrName) -> Column:
    return regexp_replace(uri, r"^[\w+.-]+:(//[^/]*)?", "")


def _decode_uri_path(uri: ColumnOrName) -> Column:
    return _strip_scheme_and_host(url_decode(replace(uri, lit("+"), lit("%2B"))))


def _scan_files(
    spark: SparkSession, location: str, file_format: str, **options: str
) -> DataFrame:
    """Read all files under ``location`` recursively. As usual, Spark skips names starting with ``.`` or ``_``."""
    if not filesystem.glob_exists(spark, location):
        raise InputError(f"no file matches {location}")
    return spark.read.load(location, file_format, recursiveFileLookup=True, **options)


def _list_input_paths(scan: DataFrame) -> DataFrame:
    """Convert the scan's file index to a DataFrame within the JVM. Unlike the scan, the index includes empty files."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        _decode_uri_path("value").alias("path")
    )


def _relative_path(spark: SparkSession, base_dir: str) -> Column:
    return substr(
        "path", lit(len(filesystem.absolute_path(spark, base_dir).rstrip("/")) + 2)
    )


def read_text_files(spark: SparkSession, pattern: str) -> FileLines:
    """Read UTF-8 files matching a glob pattern. Paths are relative to the last directory before any wildcard.

    Files can be any size: they are split across tasks, and each task holds only one record at a time.
    """
    scan = _scan_files(spark, pattern, "text", lineSep="\n")
    lines = scan.select(
        _decode_uri_path("_metadata.file_path").alias("path"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    relative_path = _relative_path(
        spark, re.match(r"(?:[^*?\[{]*/)?", pattern)[0] or "./"
    )
    paths = _list_input_paths(scan).withColumn("path", relative_path)
    return FileLines(paths, materialize(lines.withColumn("path", relative_path)))


def read_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in ``folder`` recursively, with paths rooted at ``data``. Content is read only if it is used."""
    scan = _scan_files(spark, folder, "binaryFile")
    files = scan.select(
        _strip_scheme_and_host("path").alias("path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("length").alias("size_bytes"),
        "content",
    )
    empty_files = _list_input_paths(scan).join(files, "path", "left_anti")
    empty_files = empty_files.withColumns({"size_bytes": lit(0), "content": lit(b"")})
    all_files = files.unionByName(empty_files, allowMissingColumns=True)
    return all_files.withColumn(
        "path", join_path(DATA_ROOT, _relative_path(spark, folder))
    )
