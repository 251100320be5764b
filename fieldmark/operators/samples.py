"""Labelled samples from a ``ROOT/SPLIT/CLASS/...`` directory layout."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)

from fieldmark.functions.paths import DATA_ROOT, base_name, has_image_extension
from fieldmark.functions.ratios import ratio_or_zero
from fieldmark.operators.joins import join_group_stats

TRAINING_SPLITS = ("train", "val")
ALL_SPLITS = ("raw", *TRAINING_SPLITS)
UNSPLIT = "all"


def in_folders(splits: Sequence[str], root: str = DATA_ROOT) -> Column:
    """Build a ``path`` prefix predicate for ``splits`` that can be pushed down to skip Parquet row groups."""
    return reduce(
        operator.or_, [col("path").startswith(f"{root}/{split}/") for split in splits]
    )


def filter_class_files(
    files: DataFrame, splits: Sequence[str], root: str = DATA_ROOT
) -> DataFrame:
    """Filter to files under a class folder and add ``split``, ``class_name``, ``name`` and ``nested``.

    ``nested`` marks files in a subfolder of the class folder. If ``splits`` is empty, the class folders are
    directly under ``root`` and the split is ``all``.
    """
    depth = 1 if splits else 0
    path_parts = F.split(substr("path", lit(len(root) + 2)), "/", depth + 2)
    has_prefix = (
        in_folders(splits, root) if splits else col("path").startswith(f"{root}/")
    )
    return files.filter(has_prefix & (size(path_parts) == depth + 2)).withColumns(
        {
            "split": get(path_parts, 0) if splits else lit(UNSPLIT),
            "class_name": get(path_parts, depth),
            "name": base_name("path"),
            "nested": get(path_parts, depth + 1).contains("/"),
        }
    )


def get_image_samples(
    files: DataFrame, splits: Sequence[str], root: str = DATA_ROOT
) -> DataFrame:
    """Return the class files that have an image extension. File contents are not validated."""
    return filter_class_files(files, splits, root).filter(has_image_extension("path"))


def with_class_index(samples: DataFrame, class_files: DataFrame) -> DataFrame:
    """Add ``class_idx``, the 0-based index of the class among its split's sorted class names in ``class_files``."""
    folders = class_files.select("split", "class_name").distinct()
    class_idx = row_number().over(Window.partitionBy("split").orderBy("class_name")) - 1
    return join_group_stats(
        samples, folders.withColumn("class_idx", class_idx), folders.columns
    )


def summarize_classes(samples: DataFrame, positive_class: str) -> DataFrame:
    """Summarize the train and val splits: totals, ``positive_class`` prevalence and class counts as JSON."""
    counts = samples.groupBy("split", "class_name").count()
    required_splits = samples.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(TRAINING_SPLITS)))
    )
    total = coalesce(F.sum("count"), lit(0))
    positives = F.sum(when(col("class_name") == positive_class, col("count")))
    class_counts = collect_list(when(col("count") > 0, struct("class_name", "count")))
    return (
        counts.unionByName(required_splits.toDF("split"), allowMissingColumns=True)
        .groupBy("split")
        .agg(
            total.alias("total"),
            count("class_name").cast("int").alias("n_classes"),
            ratio_or_zero(positives, total).alias("positive_prevalence"),
            to_json(map_from_entries(sort_array(class_counts))).alias("counts_json"),
        )
    )
