"""Persistent train/val split assignments for images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fieldmark.operators.joins import anti_join, join_group_stats
from fieldmark.sinks.outputs import VERSION_COLUMN, Outputs

_CLEARED_MARKER = "cleared"


class SplitStore:
    """A table of ``path``, ``split`` and ``class_name``, partitioned by split and class.

    Partition overwrite is not atomic and would leave stale data in partitions that receive no new rows. Instead, a
    write appends a tombstone for each class it replaces, and readers filter out earlier rows of those classes.
    """

    def __init__(self, outputs: Outputs):
        self._table = outputs.table("split", ["split", "class_name"])

    def exists(self) -> bool:
        """Return whether any split has been stored."""
        return self._table.exists()

    def version(self) -> str:
        """Return the latest version folder's name, which changes whenever the split may have changed."""
        return self._table.folders()[-1].rpartition("/")[2]

    def read(self) -> DataFrame:
        """Read the current split assignments."""
        history_df = self._table.read()
        assignments_df = history_df.filter(col("split") != _CLEARED_MARKER)
        if len(self._table.folders()) > 1:
            tombstones_by_class = history_df.filter(
                col("split") == _CLEARED_MARKER
            ).groupBy("class_name")
            assignments_df = join_group_stats(
                assignments_df,
                tombstones_by_class.agg(F.max(VERSION_COLUMN).alias("_since")),
                ["class_name"],
            )
            assignments_df = assignments_df.filter(
                col(VERSION_COLUMN) >= coalesce("_since", lit(0))
            )
        return assignments_df.select(*history_df.columns).drop(VERSION_COLUMN)

    def add(self, df: DataFrame) -> None:
        """Append assignments for unassigned images, leaving existing assignments unchanged."""
        self._append(anti_join(df, self.read(), ["path"]) if self.exists() else df)

    def replace_classes(self, df: DataFrame, classes_df: DataFrame) -> None:
        """Atomically clear all earlier assignments for the classes in ``classes_df`` and append ``df``."""
        tombstones_df = (
            classes_df.select("class_name")
            .distinct()
            .withColumn("split", lit(_CLEARED_MARKER))
        )
        self._append(df.unionByName(tombstones_df, allowMissingColumns=True))

    def _append(self, df: DataFrame) -> None:
        self._table.append(
            df.withColumn(VERSION_COLUMN, lit(self._table.next_version()))
        )
