"""Random augmentation of training images.

Each image's augmentation parameters are sampled in Spark from its path, the seed and the epoch. They are kept in
the output, so any augmented image can be traced and reproduced regardless of cluster layout.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from fieldmark.functions.chance import DEFAULT_SEED, lot, uniform
from fieldmark.kernels.distortions import apply_augmentations
from fieldmark.kernels.networks import Network
from fieldmark.kernels.transforms import INPUT_SIZE, normalized
from fieldmark.operators.pictures import ImageBatchFunction, decode_images
from fieldmark.validation import InputError


class AugmentationTransform(NamedTuple):
    """With probability ``chance``, each parameter is sampled uniformly from its ``amounts`` range; else all are 0."""

    chance: float
    amounts: dict[str, tuple[float, float]]


# Angles are in degrees and noise is in grey levels; the other parameters are fractions.
_SHARED_TRANSFORMS = [
    AugmentationTransform(
        1.0,
        {
            "crop_log_aspect": (math.log(3 / 4), math.log(4 / 3)),
            "crop_x": (0, 1),
            "crop_y": (0, 1),
        },
    ),
    AugmentationTransform(0.5, {"flip": (1, 1)}),
]
PRESETS = {
    "light": [
        AugmentationTransform(1.0, {"crop_area": (0.8, 1.0)}),
        *_SHARED_TRANSFORMS,
        AugmentationTransform(
            0.3, {"brightness": (-0.15, 0.15), "contrast": (-0.15, 0.15)}
        ),
        AugmentationTransform(0.2, {"hue": (-8, 8), "saturation": (-0.1, 0.1)}),
    ],
    "strong": [
        AugmentationTransform(1.0, {"crop_area": (0.6, 1.0)}),
        *_SHARED_TRANSFORMS,
        AugmentationTransform(0.25, {"rotation": (-5, 5)}),
        AugmentationTransform(0.15, {"tilt": (-0.05, 0.05)}),
        AugmentationTransform(
            0.4, {"brightness": (-0.2, 0.2), "contrast": (-0.2, 0.2)}
        ),
        AugmentationTransform(0.25, {"hue": (-10, 10), "saturation": (-0.15, 0.15)}),
        AugmentationTransform(0.2, {"blur": (0.1, 0.3)}),
        AugmentationTransform(0.2, {"noise": (5, 25), "noise_seed": (0, 1)}),
        AugmentationTransform(0.2, {"hole_share": (0.5, 0.5), "hole_offset": (0, 1)}),
    ],
}
AUGMENTATION_PARAM_COLUMNS = tuple(
    name for transform in PRESETS["strong"] for name in transform.amounts
)


def _sample_augmentation_params(
    transforms: Sequence[AugmentationTransform], seed_col: str
) -> dict[str, Column]:
    params = dict.fromkeys(AUGMENTATION_PARAM_COLUMNS, lit(0.0))
    for index, transform in enumerate(transforms):
        should_apply = uniform(index, seed_col) < transform.chance
        for name, (low, high) in transform.amounts.items():
            params[name] = when(
                should_apply, uniform(name, seed_col) * (high - low) + low
            ).otherwise(0.0)
    return params


def _with_augmentation_params(
    files: DataFrame, preset: str, epoch: int, seed: int
) -> DataFrame:
    if preset not in PRESETS:
        raise InputError(
            f"the preset must be one of {', '.join(PRESETS)}, got {preset}"
        )
    seeded = files.withColumn("_lot", lot(f"augment {seed} {epoch}", "path"))
    return seeded.withColumns(
        _sample_augmentation_params(PRESETS[preset], "_lot")
    ).drop("_lot")


def _make_augmentation_fn(
    size: int, postprocess: Callable[[np.ndarray], np.ndarray]
) -> ImageBatchFunction:
    def augment_batch(pixels: np.ndarray, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            postprocess(
                apply_augmentations(
                    pixels,
                    {
                        name: batch[name].to_numpy()
                        for name in AUGMENTATION_PARAM_COLUMNS
                    },
                    size,
                )
            )
        ]

    return augment_batch


def with_augmented_pixels(
    files: DataFrame,
    preset: str = "strong",
    epoch: int = 1,
    size: int = INPUT_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add augmentation parameters and each image's augmented, normalized ``pixels`` in channels-first (CHW) order."""
    files_with_params = _with_augmentation_params(files, preset, epoch, seed)
    return decode_images(
        files_with_params,
        "pixels array<float>",
        _make_augmentation_fn(size, normalized),
    )


def with_augmented_embeddings(
    files: DataFrame,
    network: Network,
    preset: str,
    epoch: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add augmentation parameters and the ``features`` that the backbone extracts from each augmented image."""
    files_with_params = _with_augmentation_params(files, preset, epoch, seed)
    backbone = network.backbone
    embed_batch = _make_augmentation_fn(backbone.input_size, backbone.features)
    return decode_images(files_with_params, "features array<double>", embed_batch)
