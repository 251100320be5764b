"""Embeddings and predictions from a saved image classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from fieldmark.functions.vectors import argmax, label_at, softmax
from fieldmark.kernels.networks import Network
from fieldmark.operators.pictures import decode_images


def with_embeddings(files: DataFrame, network: Network) -> DataFrame:
    """Replace ``content`` with each image's ``verdict`` and ``features`` embedding."""
    embeddings = decode_images(
        files,
        "features array<double>",
        lambda pixels, rows: [network.features(pixels)],
        network.backbone.min_side,
    )
    return embeddings.drop("width", "height")


def with_predictions(files: DataFrame, network: Network) -> DataFrame:
    """Replace ``content`` with ``verdict``, ``pred_idx``, ``pred_label`` and a ``prob_`` column per class.

    Also supports streaming DataFrames.
    """
    outputs = decode_images(
        files,
        "logits array<double>",
        lambda pixels, rows: [network.logits(pixels)],
        network.backbone.min_side,
    )
    predictions = outputs.withColumns(
        {"pred_idx": argmax("logits"), "probs": softmax("logits")}
    )
    label = label_at(lit(network.class_names).cast("array<string>"), "pred_idx")
    probabilities = {
        f"prob_{index}": get("probs", index) for index in range(network.n_classes)
    }
    return predictions.withColumns({"pred_label": label, **probabilities}).drop(
        "logits", "probs", "width", "height"
    )
