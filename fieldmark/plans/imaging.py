"""Jobs that validate, transform, embed and classify binary image data."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, length, lit, max_by, struct

from fieldmark.functions.chance import DEFAULT_SEED
from fieldmark.functions.geo import COORDINATE_COLUMNS
from fieldmark.functions.labels import CLASSES
from fieldmark.functions.paths import DATA_ROOT, base_name, hashed_photo_name, stem
from fieldmark.functions.ratios import ratio_or_zero
from fieldmark.kernels.decoding import UNSUPPORTED_FORMAT_MESSAGE
from fieldmark.kernels.networks import Network
from fieldmark.kernels.transforms import INPUT_SIZE
from fieldmark.operators import downloads, pictures, samples, sheets
from fieldmark.operators.augmentation import (
    AUGMENTATION_PARAM_COLUMNS,
    with_augmented_pixels,
)
from fieldmark.operators.joins import lookup_join, prefilter_by_keys
from fieldmark.operators.scoring import with_embeddings, with_predictions
from fieldmark.operators.splits import split_by_class
from fieldmark.plans.datasets import TRAIN_RATIO
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.models import BEST_MODEL_NAME, read_network
from fieldmark.sources.tables import read_table
from fieldmark.validation import InputError

log = logging.getLogger(__name__)

SPLIT_CHOICES = (*samples.TRAINING_SPLITS, samples.UNSPLIT)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files").select("path", "content")


def _quarantine_invalid_images(
    results: DataFrame, outputs: Outputs, key_column: str = "path"
) -> None:
    """Write invalid images and their rejection reasons to ``quarantine``, and warn about unsupported formats."""
    quarantine_table = outputs.table("quarantine").replace(
        pictures.rejected(results, key_column)
    )
    if (
        n_unsupported := quarantine_table.read()
        .filter(col("verdict") == UNSUPPORTED_FORMAT_MESSAGE)
        .count()
    ):
        log.warning(
            "%d pictures in %s have an %s",
            n_unsupported,
            quarantine_table.path,
            UNSUPPORTED_FORMAT_MESSAGE,
        )


def _validate_split(split: str) -> None:
    if split not in SPLIT_CHOICES:
        raise InputError(
            f"the split must be one of {', '.join(SPLIT_CHOICES)}, got {split}"
        )


def _build_model_card(network: Network) -> dict[str, str]:
    class_to_idx = {name: index for index, name in enumerate(network.class_names or [])}
    metadata = {"class_to_idx": class_to_idx, "model_name": network.name}
    return {"_model.json": json.dumps(metadata, ensure_ascii=False, indent=2)}


def _write_results(
    results: DataFrame,
    outputs: Outputs,
    table_name: str,
    key_column: str = "path",
    side_files: dict[str, str] | None = None,
) -> DataFrame:
    """Write valid rows to ``table_name`` and invalid ones to ``quarantine``, decoding each image only once."""
    results = materialize(results)
    output_table, _ = run_in_parallel(
        outputs.spark,
        lambda: outputs.table(table_name).replace(
            pictures.accepted(results).drop("verdict"), side_files
        ),
        lambda: _quarantine_invalid_images(results, outputs, key_column),
    )
    return output_table.read()


def verify(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Validate each file by decoding its content, and write failures to ``quarantine`` with the specific reason."""
    results = materialize(pictures.decode_images(files.select("path", "content")))
    _quarantine_invalid_images(results, outputs)
    return results.replace(
        [UNSUPPORTED_FORMAT_MESSAGE, "too_large"], "undecodable", ["verdict"]
    )


def embed(
    files: DataFrame,
    network: Network,
    outputs: Outputs,
    root: str = DATA_ROOT,
    split: str = samples.UNSPLIT,
) -> DataFrame:
    """Write ``embeddings`` for the train split, the val split or both; if ``root`` has neither, embed all its images."""
    _validate_split(split)
    if files.filter(samples.in_folders(samples.TRAINING_SPLITS, root)).isEmpty():
        folders = ()
    else:
        folders = samples.TRAINING_SPLITS if split == samples.UNSPLIT else (split,)
    selected_images = samples.get_image_samples(files, folders, root).select(
        "path", "split", "class_name", "content"
    )
    # Join class indices after the binary content is dropped, so image bytes are never shuffled or broadcast.
    embeddings = samples.with_class_index(
        with_embeddings(selected_images, network),
        samples.filter_class_files(files, folders, root),
    )
    feature_columns = [
        get("features", i).cast("float").alias(f"f_{i}")
        for i in range(network.n_features)
    ]
    name_columns = [base_name("path").alias("basename"), stem("path").alias("stem")]
    wide_embeddings = embeddings.select(
        "path",
        *name_columns,
        col("class_idx").alias("y"),
        "split",
        *feature_columns,
        "verdict",
    )
    return _write_results(
        wide_embeddings, outputs, "embeddings", side_files=_build_model_card(network)
    )


def store_as_jpeg(
    responses: DataFrame, outputs: Outputs, quality: int = pictures.JPEG_QUALITY
) -> DataFrame:
    """Write each ``content`` as an RGB JPEG named by its ``url`` hash to ``jpegs``, partitioned by ``verdict``."""
    originals = responses.select(
        "url", length("content").cast("long").alias("original_bytes"), "content"
    )
    encoded = pictures.with_jpeg(originals, quality).select(
        "url",
        hashed_photo_name("url").alias("name"),
        "width",
        "height",
        "original_bytes",
        length("jpeg").cast("long").alias("jpeg_bytes"),
        "jpeg",
        "verdict",
    )
    return pictures.accepted(
        outputs.table("jpegs", ["verdict"]).replace(encoded).read()
    ).drop("verdict")


def predict(files: DataFrame, network: Network, outputs: Outputs) -> DataFrame:
    """Write ``predictions`` for every decodable image that meets the minimum size."""
    return _write_results(
        with_predictions(files.select("path", "content"), network),
        outputs,
        "predictions",
    )


def predict_urls(
    urls: DataFrame, attempts: DataFrame, network: Network, outputs: Outputs
) -> DataFrame:
    """Write ``predictions`` from the first successful response for each of the distinct ``urls``; quarantine failures.

    Inference runs before grouping by URL to avoid shuffling response bodies.
    """
    responses = downloads.filter_successful_responses(attempts).drop("fetched_at")
    predictions = downloads.get_first_responses(
        with_predictions(responses, network)
    ).drop("attempt_no", "attempt_id")
    return _write_results(
        urls.join(predictions, "url", "left").fillna("no_reply", ["verdict"]),
        outputs,
        "predictions",
        "url",
    )


def verify_image_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect empty files, HTML pages and truncated images in the image store before they break training.

    Returns each file's ``verdict`` and pixel dimensions, and records unreadable files in ``quarantine``.
    """
    return verify(
        _files(spark, data_dir), Outputs(spark, out_dir, "verify_image_files")
    )


def preprocess_images(
    spark: SparkSession, data_dir: str, size: int = INPUT_SIZE
) -> DataFrame:
    """Apply the validation transform to every stored image, producing a normalized square model input.

    Resizes the shorter side to slightly more than ``size``, then takes a centre crop. Unreadable files are dropped.
    """
    transformed = pictures.accepted(
        pictures.with_validation_pixels(_files(spark, data_dir), size)
    )
    return transformed.select("path", "resized_width", "resized_height", "pixels")


def augment_training_images(
    spark: SparkSession,
    data_dir: str,
    preset: str = "strong",
    epoch: int = 1,
    size: int = INPUT_SIZE,
) -> DataFrame:
    """Randomly augment every training image for one epoch and return the pixels and augmentation parameters.

    ``preset`` is ``light`` or ``strong``. The result is deterministic for a given image and epoch.
    """
    train_images = samples.get_image_samples(_files(spark, data_dir), ["train"]).select(
        "path", "class_name", "content"
    )
    augmented = pictures.accepted(
        with_augmented_pixels(train_images, preset, epoch, size)
    )
    return augmented.select(
        "path",
        "class_name",
        lit(preset).alias("preset"),
        *AUGMENTATION_PARAM_COLUMNS,
        "pixels",
    )


def reencode_images_as_jpeg(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quality: int = pictures.JPEG_QUALITY,
) -> DataFrame:
    """Write each URL's fetched image to ``jpegs`` as an RGB JPEG; invalid responses go to separate partitions."""
    responses = downloads.get_first_responses(
        downloads.filter_successful_responses(
            read_table(spark, data_dir, "fetch_attempts")
        )
    )
    return store_as_jpeg(
        responses, Outputs(spark, out_dir, "reencode_images_as_jpeg"), quality
    )


def convert_archived_originals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quality: int = pictures.JPEG_QUALITY,
) -> DataFrame:
    """Convert archived original uploads, which may use palettes or transparency, to the image store's RGB JPEG format.

    Alpha is discarded, so transparent pixels keep their underlying colour. Writes and returns ``jpegs``.
    """
    originals = read_table(spark, data_dir, "fetched_originals").withColumnRenamed(
        "body", "content"
    )
    return store_as_jpeg(
        originals, Outputs(spark, out_dir, "convert_archived_originals"), quality
    )


def extract_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = BEST_MODEL_NAME,
    root: str = DATA_ROOT,
    split: str = samples.UNSPLIT,
) -> DataFrame:
    """Extract image embeddings with a saved network, for use as features in downstream models.

    Writes and returns ``embeddings``, with the class mapping and model name in a sidecar file. Images that are
    unreadable or too small go to ``quarantine``.
    """
    outputs = Outputs(spark, out_dir, "extract_embeddings")
    return embed(
        _files(spark, data_dir),
        read_network(spark, data_dir, model),
        outputs,
        root,
        split,
    )


def embed_downloaded_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = BEST_MODEL_NAME,
    split: str = samples.UNSPLIT,
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a training table of downloaded photos with a class-stratified split, features, coordinates and date.

    Labels come from each photo's latest ledger entry; coordinates and date from its first geotagged label sheet row.
    Writes and returns ``embeddings`` for train, val or both, and exports the label sheet match rate as ``coverage``.
    """
    _validate_split(split)
    outputs = Outputs(spark, out_dir, "embed_downloaded_dataset")
    network = read_network(spark, data_dir, model)
    ledger = read_table(spark, data_dir, "download_ledger").filter(
        col("binary_label").isin(*CLASSES)
    )
    latest_entry = max_by(
        struct("url", col("binary_label").alias("class_name")), "entry_no"
    ).alias("entry")
    latest_downloads = (
        ledger.groupBy(col("path_source").alias("path"))
        .agg(latest_entry)
        .select("path", "entry.*")
    )
    files = _files(spark, data_dir)
    split_assignments = split_by_class(
        materialize(latest_downloads.join(files, "path", "left_semi")),
        train_ratio,
        seed,
    )
    selected_photos = (
        split_assignments
        if split == samples.UNSPLIT
        else split_assignments.filter(col("split") == split)
    )

    locations = sheets.get_first_photo_locations(
        read_table(spark, data_dir, "label_sheets")
    )
    selected_photos = materialize(lookup_join(selected_photos, locations, ["url"]))
    # Compute embeddings before the join to avoid shuffling image bytes.
    embeddings = with_embeddings(
        prefilter_by_keys(files, selected_photos, ["path"]), network
    ).join(selected_photos, "path")
    renamed = embeddings.withColumnsRenamed(
        {"path": "path_source", "class_name": "binary_label"}
    )
    results = renamed.select(
        "path_source",
        "url",
        "binary_label",
        "split",
        "features",
        *COORDINATE_COLUMNS,
        "observed_on",
        "verdict",
    )
    saved_embeddings = _write_results(
        results, outputs, "embeddings", "path_source", _build_model_card(network)
    )
    counts = saved_embeddings.agg(
        count("*").alias("n_pictures"), count("latitude").alias("n_with_sheet_row")
    )
    outputs.export(
        "coverage",
        counts.withColumn("share", ratio_or_zero("n_with_sheet_row", "n_pictures")),
    )
    return saved_embeddings


def predict_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = BEST_MODEL_NAME,
) -> DataFrame:
    """Classify every stored image, regardless of its directory or file name.

    Writes and returns ``predictions`` with a probability per class; invalid files go to ``quarantine``.
    """
    outputs = Outputs(spark, out_dir, "predict_images")
    return predict(
        _files(spark, data_dir), read_network(spark, data_dir, model), outputs
    )


def predict_fetched_urls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "patch_bare",
) -> DataFrame:
    """Classify images from HTTP responses without storing them. Models without class names return class indices.

    Writes and returns ``predictions``; URLs without a valid image go to ``quarantine`` with the rejection reason.
    """
    outputs = Outputs(spark, out_dir, "predict_fetched_urls")
    attempts = read_table(spark, data_dir, "fetch_attempts")
    return predict_urls(
        attempts.select("url").distinct(),
        attempts,
        read_network(spark, data_dir, model),
        outputs,
    )
