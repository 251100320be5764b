"""Image dataset jobs: listing, splitting, fold assignment and class balancing. None of them read image content."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldmark.functions.chance import DEFAULT_SEED
from fieldmark.functions.labels import NON_HYBRID
from fieldmark.functions.paths import DATA_ROOT, base_name, has_image_extension, stem
from fieldmark.operators import samples, sampling, splits
from fieldmark.sinks.outputs import Outputs
from fieldmark.sinks.split_store import SplitStore
from fieldmark.sources.tables import read_table
from fieldmark.validation import require_rows

log = logging.getLogger(__name__)

TRAIN_RATIO = 0.9
FOLDS = 5


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def _select_samples(files: DataFrame, split: str, root: str = DATA_ROOT) -> DataFrame:
    return samples.get_image_samples(files, [split], root).select("path", "class_name")


def _read_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_samples(_files(spark, data_dir), "train")


def _assign_training_folds(spark: SparkSession, data_dir: str, folds: int) -> DataFrame:
    images = require_rows(
        _read_training_samples(spark, data_dir), "there is no training picture"
    )
    return splits.assign_stratified_folds(images, "class_name", ["path"], folds)


def list_samples(files: DataFrame) -> DataFrame:
    """List the images in the class directories of raw, train and val, with their class indices."""
    class_files = samples.filter_class_files(files, samples.ALL_SPLITS)
    return samples.with_class_index(
        class_files.filter(has_image_extension("path")), class_files
    ).select(
        "path",
        "split",
        "class_name",
        "class_idx",
        col("name").alias("basename"),
        stem("name").alias("stem"),
        "size_bytes",
    )


def split_raw_folder(
    files: DataFrame,
    outputs: Outputs,
    root: str = DATA_ROOT,
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
    clear: bool = False,
) -> DataFrame:
    """Split ``root/raw``, write the ``split`` table, export its ``sizes`` and return the stored assignments.

    Existing assignments are preserved unless ``clear`` is set, which overwrites them for the classes in raw.
    A warning reports how many preserved assignments differ from those the current settings would produce.
    """
    require_rows(
        files.filter(samples.in_folders(["raw"], root)),
        f"there is no folder {root}/raw",
    )
    split_df = splits.split_by_class(
        _select_samples(files, "raw", root), train_ratio, seed
    )
    store = SplitStore(outputs)
    if clear:
        store.replace_classes(
            split_df, samples.filter_class_files(files, ["raw"], root)
        )
    else:
        if store.exists():
            joined = split_df.join(
                store.read().select("path", col("split").alias("earlier")), "path"
            )
            if n_conflicts := joined.filter(col("split") != col("earlier")).count():
                log.warning(
                    "%d pictures keep the side that an earlier split gave them; clear to split anew",
                    n_conflicts,
                )
        store.add(split_df)
    stored = store.read()
    outputs.export("sizes", splits.compute_split_sizes(stored))
    return stored.select("path", "class_name", base_name("path").alias("name"), "split")


def list_image_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labelled images as loaded for training, using the directory name as the class.

    Images are identified by file extension. Class indices follow the sorted directory names within each split.
    """
    return list_samples(_files(spark, data_dir))


def split_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str = DATA_ROOT,
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
    clear: bool = False,
) -> DataFrame:
    """Split the consolidated images deterministically into train and val, stratified by class.

    Writes ``split`` and its per-class ``sizes``, and returns each image's assignment. Assignments from earlier runs
    are preserved unless ``clear`` is set.
    """
    outputs = Outputs(spark, out_dir, "split_dataset")
    return split_raw_folder(
        _files(spark, data_dir), outputs, root, train_ratio, seed, clear
    )


def resplit_with_clear(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Initialize the split from the train and val directories, then overwrite it for the classes in raw.

    Returns the stored ``split``, in which each file's ``origin`` is ``kept`` or ``new``.
    """
    files = _files(spark, data_dir)
    store = SplitStore(Outputs(spark, out_dir, "resplit_with_clear"))

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select("path", "split", "class_name", lit(origin).alias("origin"))

    if not store.exists():
        store.add(
            with_origin(
                samples.filter_class_files(files, samples.TRAINING_SPLITS), "kept"
            )
        )
    split_df = splits.split_by_class(_select_samples(files, "raw"), train_ratio, seed)
    store.replace_classes(
        with_origin(split_df, "new"), samples.filter_class_files(files, ["raw"])
    )
    return store.read()


def repeated_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_ratio: float = 0.8,
    seeds: Sequence[int] = range(5),
) -> DataFrame:
    """Generate one split per seed, to measure how sensitive training results are to the split.

    Writes ``splits``, with one row per seed and image. Unlike folds, the val sets of different seeds may overlap.
    """
    split_df = splits.split_per_seed(
        _select_samples(_files(spark, data_dir), "raw"), train_ratio, seeds
    )
    table = Outputs(spark, out_dir, "repeated_splits").table(
        "splits", ["seed", "split", "class_name"]
    )
    return table.replace(split_df).read()


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 10% of the training images for validation, for use when there is no val directory.

    The split is not stratified. Returns every training image with its assignment.
    """
    return splits.random_holdout(_read_training_samples(spark, data_dir), ["path"])


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = FOLDS,
    fold: int | None = None,
) -> DataFrame:
    """Assign each training image to a validation fold, and add ``split`` if ``fold`` is given.

    Fold sizes differ by at most one, within each class and overall. They are written to ``sizes``.
    """
    folds_df = _assign_training_folds(spark, data_dir, folds)
    result = folds_df if fold is None else splits.split_at_fold(folds_df, fold, folds)
    Outputs(spark, out_dir, "stratified_folds").export(
        "sizes", splits.compute_fold_sizes(folds_df, "class_name", folds)
    )
    return result


def fold_class_sizes(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Count the train and val images per fold and class, to identify classes with too few samples."""
    return splits.compute_fold_sizes(
        _assign_training_folds(spark, data_dir, folds), "class_name", folds
    )


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training images so that the minority hybrid class has the same total weight as each other class.

    An image's weight is the inverse of its class size.
    """
    return sampling.with_class_weights(_read_training_samples(spark, data_dir))


def balanced_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the images for one training epoch with approximately equal class frequencies.

    Returns one row per draw. Sampling is with replacement, and the sample size equals the number of images.
    """
    return sampling.sample_class_balanced(_read_training_samples(spark, data_dir), seed)


def class_balance(
    spark: SparkSession, data_dir: str, positive_class: str = NON_HYBRID
) -> DataFrame:
    """Summarize the class distribution of train and val in the format logged by training runs.

    Returns two rows, each with the total count, the prevalence of ``positive_class`` and per-class counts as JSON.
    """
    images = samples.get_image_samples(_files(spark, data_dir), samples.TRAINING_SPLITS)
    return samples.summarize_classes(images, positive_class)
