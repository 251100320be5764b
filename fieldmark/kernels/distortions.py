"""Batched image augmentation. The parameters for each image are sampled in Spark."""

from collections.abc import Mapping

import numpy as np

from fieldmark.kernels.jpeg import RGB_TO_YCBCR
from fieldmark.kernels.transforms import bilinear_sample

AugmentationParams = Mapping[str, np.ndarray]


def apply_augmentations(
    pixels: np.ndarray, params: AugmentationParams, size: int
) -> np.ndarray:
    """Apply crop, flip, tilt, rotation, colour jitter, blur, noise and grid dropout using per-image parameters."""
    params = {name: values[:, None, None] for name, values in params.items()}
    images = _apply_blur(
        _apply_colour_jitter(_apply_affine_warp(pixels, params, size), params),
        params["blur"][..., None],
    )
    for index in np.flatnonzero(params["noise"]):
        rng = np.random.default_rng(int(params["noise_seed"][index, 0, 0] * 2**52))
        images[index] += rng.normal(0, params["noise"][index, 0, 0], images.shape[1:])
    return np.where(_grid_dropout_mask(params, size)[..., None], 0, images.clip(0, 255))


def _apply_affine_warp(
    pixels: np.ndarray, params: AugmentationParams, size: int
) -> np.ndarray:
    _, height, width, _ = pixels.shape
    area = params["crop_area"] * height * width
    aspect = np.exp(params["crop_log_aspect"])
    crop_width = np.minimum(np.sqrt(area * aspect), width)
    crop_height = np.minimum(np.sqrt(area / aspect), height)
    grid = (np.arange(size) + 0.5) / size - 0.5
    depth = 1 + 2 * params["tilt"] * grid[:, None]
    x = grid * crop_width * (1 - 2 * params["flip"]) / depth
    y = grid[:, None] * crop_height / depth
    cos = np.cos(np.radians(params["rotation"]))
    sin = np.sin(np.radians(params["rotation"]))
    centre_x = (width - 1) / 2 + (params["crop_x"] - 0.5) * (width - crop_width)
    centre_y = (height - 1) / 2 + (params["crop_y"] - 0.5) * (height - crop_height)
    return bilinear_sample(
        pixels, centre_y + x * sin + y * cos, centre_x + x * cos - y * sin
    )


def _apply_colour_jitter(images: np.ndarray, params: AugmentationParams) -> np.ndarray:
    # Represent chroma as a complex number whose angle is the hue and whose magnitude is the saturation.
    luma, cb, cr = np.einsum("cv,nyxv->cnyx", RGB_TO_YCBCR, images)
    chroma = (
        (cb + 1j * cr)
        * (1 + params["saturation"])
        * np.exp(1j * np.radians(params["hue"]))
    )
    images = np.einsum(
        "vc,cnyx->nyxv", np.linalg.inv(RGB_TO_YCBCR), [luma, chroma.real, chroma.imag]
    )
    return (
        images * (1 + params["contrast"][..., None])
        + 255 * params["brightness"][..., None]
    )


def _apply_blur(images: np.ndarray, neighbour_weight: np.ndarray) -> np.ndarray:
    for _ in ("down", "across"):
        padded = np.pad(images, ((0, 0), (1, 1), (0, 0), (0, 0)), mode="edge")
        images = (
            images + neighbour_weight * (padded[:, :-2] + padded[:, 2:] - 2 * images)
        ).swapaxes(1, 2)
    return images


def _grid_dropout_mask(params: AugmentationParams, size: int) -> np.ndarray:
    period = max(4, size // 8)
    in_hole = (np.arange(size) / period + params["hole_offset"]) % 1 < params[
        "hole_share"
    ]
    return in_hole & in_hole.swapaxes(1, 2)
