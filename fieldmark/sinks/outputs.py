"""Versioned output tables.

Every write is a regular Spark write to a new version folder, such as ``000001-full`` or ``000002-added``, and is
committed once its marker file exists. A table consists of its latest full snapshot plus subsequent appends. A
compacted folder such as ``000070-since5`` supersedes the earlier folders from version 5 onward. A job that fails
mid-write therefore leaves the previous result intact, and replacing an output never deletes data.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    max_by,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from fieldmark import filesystem
from fieldmark.operators.joins import anti_join, fits_broadcast, prefilter_by_keys
from fieldmark.runtime import get_checkpoint_dir
from fieldmark.validation import InputError

log = logging.getLogger(__name__)

VERSION_COLUMN = "_version"

# Incrementally written tables compact their recent folders once the active folder count exceeds this threshold.
COMPACTION_THRESHOLD = 64

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(?:full|added|since(\d+))")
_MARKER_FILE = "_schema.json"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _escape_partition_value(column_name: str) -> Column:
    # Spark reads empty strings and its null partition sentinel back as null. Append a tilde to keep them distinct.
    return regexp_replace(column_name, r"(^|^__HIVE_DEFAULT_PARTITION__|~)\z", "$1~")


def _unescape_partition_value(column_name: str) -> Column:
    return regexp_replace(column_name, r"~\z", "")


class OutputTable:
    """A versioned Parquet or CSV table that supports overwrites and appends from one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = tuple(partition_by)

    def folders(self) -> list[str]:
        """List the active version folders, oldest first. Any other folders can be deleted."""
        return [folder for _, folder in self._live()]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.folders())

    def read(self, *folders: str) -> DataFrame:
        """Read the current snapshot, or only the given ``folders``. Later writes do not affect the result."""
        folders = list(folders) or self._required_folders()
        schema = StructType.fromJson(
            json.loads(
                filesystem.read_text(self.spark, f"{folders[-1]}/{_MARKER_FILE}")
            )
        )
        options = _FORMAT_OPTIONS[self.file_format]
        # Spark partition discovery supports only one root path per read.
        path_groups = (
            [[folder] for folder in folders] if self.partition_by else [folders]
        )
        dfs = [
            self.spark.read.load(paths, self.file_format, schema, **options)
            for paths in path_groups
        ]
        unescaped_columns = {
            name: _unescape_partition_value(name) for name in self._text_folders(schema)
        }
        return (
            reduce(DataFrame.unionByName, dfs)
            .withColumns(unescaped_columns)
            .select(*schema.names)
        )

    def side_file(self, name: str) -> str:
        """Read a sidecar text file stored with the table data."""
        return filesystem.read_text(self.spark, f"{self._required_folders()[0]}/{name}")

    def replace(
        self, df: DataFrame, sidecar_files: dict[str, str] | None = None
    ) -> "OutputTable":
        """Replace the table contents with ``df``, optionally writing small sidecar text files."""
        self._write(df, "full", sidecar_files or {})
        return self

    def replace_groups(self, df: DataFrame, partitions_df: DataFrame) -> None:
        """Replace a partitioned CSV table, writing header-only files for empty partitions in ``partitions_df``."""
        empty_partitions_df = (
            partitions_df.select(*self.partition_by)
            .distinct()
            .subtract(df.select(*self.partition_by).distinct())
        )
        header_columns = {
            name: lit(name) for name in df.columns if name not in self.partition_by
        }
        self._write(df, "full", {}, empty_partitions_df.withColumns(header_columns))

    def build_once(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building it first unless a previous run committed it. See ``Outputs.bind_to``."""
        return self.read() if self.exists() else self.replace(build_fn()).read()

    def append(self, df: DataFrame) -> "OutputTable":
        """Append ``df`` atomically."""
        self._write(df, "added", {})
        return self

    def append_new(self, df: DataFrame, key: Sequence[str]) -> "OutputTable":
        """Idempotently append rows whose ``key`` is not yet in the table. Keys must be unique and non-null."""
        return self.append(
            anti_join(df, self.read(), key).select(*df.columns) if self.exists() else df
        )

    def compact(
        self,
        most: int = COMPACTION_THRESHOLD,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the newest folders into one when there are more than ``most`` active folders.

        Compaction starts with the newer half and extends back until it reaches a folder with more rows than all later
        ones combined. An older folder is thus rewritten only when it at least doubles, and a large history is untouched.
        """
        active_folders = self._live()
        if len(active_folders) > most:
            start = len(active_folders) // 2
            while (
                start
                and self.read(active_folders[start - 1][1]).count()
                <= self.read(*dict(active_folders[start:]).values()).count()
            ):
                start -= 1
            compacted_df = merge_fn(self.read(*dict(active_folders[start:]).values()))
            self._write(
                compacted_df,
                f"since{active_folders[start][0]}" if start else "full",
                {},
            )

    def read_last_write(self) -> DataFrame:
        """Read only the rows from the latest committed write."""
        return self.read(self._required_folders()[-1])

    def next_version(self) -> int:
        """Return the next version number. Numbers taken by uncommitted writes are not reused."""
        return max((version for version, _ in self._numbered_folders()), default=0) + 1

    def _live(self) -> list[tuple[int, str]]:
        """List the active folders, oldest first, each paired with the earliest version it contains."""
        active_folders = []
        for version, name in reversed(self._numbered_folders()):
            folder = f"{self.path}/{name}"
            if (
                not active_folders or version < active_folders[0][0]
            ) and filesystem.exists(self.spark, f"{folder}/{_MARKER_FILE}"):
                active_folders.insert(
                    0,
                    (
                        int(_VERSION_FOLDER_PATTERN.fullmatch(name)[2] or version),
                        folder,
                    ),
                )
                if name.endswith("full"):
                    break
        return active_folders

    def _required_folders(self) -> list[str]:
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return folders

    def _numbered_folders(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            filesystem.list_directory(self.spark, self.path),
        )
        return sorted((int(match[1]), match[0]) for match in matches if match)

    def _write(
        self,
        df: DataFrame,
        write_type: str,
        sidecar_files: dict[str, str],
        headers_df: DataFrame | None = None,
    ) -> None:
        folder = f"{self.path}/{self.next_version():06d}-{write_type}"
        escaped_df = df.withColumns(
            {
                name: _escape_partition_value(name)
                for name in self._text_folders(df.schema)
            }
        )
        writer = escaped_df.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*self.partition_by).save(folder)
        if headers_df is not None:
            headers_df.write.partitionBy(*self.partition_by).csv(folder, "append")
        for name, text in {**sidecar_files, _MARKER_FILE: df.schema.json()}.items():
            filesystem.write_text(self.spark, f"{folder}/{name}", text)
        log.info("wrote %s", folder)

    def _text_folders(self, schema: StructType) -> list[str]:
        is_parquet = self.file_format == "parquet"
        return [
            name
            for name in self.partition_by
            if is_parquet and schema[name].dataType == StringType()
        ]


class KeyedTable:
    """A Parquet table with one current row per non-null key. An upsert writes only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.key = list(key)
        self.compact_after = compact_after
        self._history = OutputTable(spark, path)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._history.exists()

    def read(self, *columns: str) -> DataFrame:
        """Read the latest row for each key. Passing ``columns`` prunes the other columns before any shuffle.

        The oldest write usually holds most rows, so it is filtered without a shuffle while later changes are small.
        """
        folders = self._history.folders()
        history_df = self._history.read()
        value_columns = list(columns) or [
            name
            for name in history_df.columns
            if name not in (*self.key, VERSION_COLUMN)
        ]
        if len(folders) == 1:
            return history_df.select(*self.key, *value_columns)
        changes_df = self._history.read(*folders[1:])
        if fits_broadcast(history_df) or not fits_broadcast(
            changes_df.select(*self.key)
        ):
            return self._latest(history_df, value_columns)
        unchanged_df = anti_join(self._history.read(folders[0]), changes_df, self.key)
        return unchanged_df.select(*self.key, *value_columns).unionByName(
            self._latest(changes_df, value_columns)
        )

    def find(self, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Look up ``columns`` from the latest row for each key in ``keys_df``.

        ``keys_df`` must be distinct and materialized. A small key set avoids shuffling the full history.
        """
        history_df = prefilter_by_keys(self._history.read(), keys_df, self.key).join(
            keys_df.select(*self.key), self.key, "left_semi"
        )
        return self._latest(history_df, columns)

    def upsert(self, df: DataFrame) -> None:
        """Insert or overwrite rows by key, compacting recent writes as needed. Keys in ``df`` must be unique."""
        value_columns = [name for name in df.columns if name not in self.key]
        self._history.compact(
            self.compact_after,
            lambda recent_df: self._stamped(self._latest(recent_df, value_columns)),
        )
        self._history.append(self._stamped(df))

    def _latest(self, history_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
        latest_df = history_df.groupBy(*self.key).agg(
            max_by(struct(*value_columns), VERSION_COLUMN).alias("row")
        )
        return latest_df.select(*self.key, "row.*")

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(VERSION_COLUMN, lit(self._history.next_version()))


class Outputs:
    """A job's output folder. If ``folder`` is not set, a unique path under the checkpoint directory is used."""

    def __init__(self, spark: SparkSession, folder: str | None, job_name: str = "job"):
        self.spark = spark
        self.folder = (
            folder
            or f"{get_checkpoint_dir(spark)}/fieldmark-outputs/{job_name}-{uuid.uuid4().hex[:12]}"
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    def bind_to(self, **inputs: DataFrame) -> None:
        """Record a fingerprint of each input, or fail if the folder holds outputs built from different inputs.

        Call this before reusing any output from a previous run.
        """
        fingerprint_expr = concat_ws(
            " rows, checksum ", count("*"), F.sum(xxhash64("*").cast("decimal(28, 0)"))
        )
        fingerprints = {
            name: df.agg(fingerprint_expr).first()[0] for name, df in inputs.items()
        }
        path = self.path("inputs.json")
        if not filesystem.exists(self.spark, path):
            filesystem.write_text(self.spark, path, json.dumps(fingerprints, indent=2))
        stored_fingerprints = json.loads(filesystem.read_text(self.spark, path))
        if changed_inputs := sorted(
            {name for name, _ in fingerprints.items() ^ stored_fingerprints.items()}
        ):
            raise InputError(
                f"cannot resume in {self.folder}: the {' and '.join(changed_inputs)} changed; use a new folder"
            )

    def part(self, name: str) -> "Outputs":
        """Return the output subfolder for one step of the job."""
        return Outputs(self.spark, self.path(name))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> OutputTable:
        """Open a Parquet output table."""
        return OutputTable(self.spark, self.path(name), "parquet", partition_by)

    def csv(self, name: str, partition_by: Sequence[str] = ()) -> OutputTable:
        """Open a CSV output table with a header."""
        return OutputTable(self.spark, self.path(name), "csv", partition_by)

    def keyed(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Open an output table that supports upserts."""
        return KeyedTable(self.spark, self.path(name), key)

    def export(
        self,
        name: str,
        df: DataFrame,
        per: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        """Replace a CSV output table, partitioned by ``per`` and sorted by ``order`` across its part files."""
        self.csv(name, per).replace(df.orderBy(*per, *order) if order else df)
