"""Geometric transforms and normalization for image batches of shape (batch, height, width, channel)."""

import numpy as np

# ImageNet RGB means and standard deviations, for pixel values scaled to [0, 1].
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# Side length of the released models' square input, in pixels.
INPUT_SIZE = 8

# The shorter side is resized to this multiple of the target size before centre cropping.
RESIZE_MARGIN = 1.15


def normalized(pixels: np.ndarray) -> np.ndarray:
    """Normalize 0-255 pixels with the ImageNet statistics and transpose to (batch, channel, height, width)."""
    return ((pixels / 255 - CHANNEL_MEANS) / CHANNEL_STDS).transpose(0, 3, 1, 2)


def centre_crop(pixels: np.ndarray, size: int) -> np.ndarray:
    """Crop the central square, rounding offsets down."""
    top, left = ((side - size) // 2 for side in pixels.shape[1:3])
    return pixels[:, top : top + size, left : left + size]


def bilinear_sample(
    pixels: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Interpolate at edge-clamped coordinates. ``rows`` and ``columns`` broadcast to (batch, height, width)."""
    batch_size, height, width, _ = pixels.shape
    image_idx = np.arange(batch_size)[:, None, None]
    rows = np.clip(rows, 0, height - 1)
    columns = np.clip(columns, 0, width - 1)
    top, left = rows.astype(int), columns.astype(int)
    bottom = np.minimum(top + 1, height - 1)
    right = np.minimum(left + 1, width - 1)
    dy = (rows - top)[..., None]
    dx = (columns - left)[..., None]
    upper, lower = (
        pixels[image_idx, row, left] * (1 - dx) + pixels[image_idx, row, right] * dx
        for row in (top, bottom)
    )
    return upper * (1 - dy) + lower * dy


def resized_shape(height: int, width: int, size: int) -> tuple[int, int]:
    """Return the (height, width) with the shorter side at ``size * RESIZE_MARGIN``, preserving the aspect ratio."""
    short_side = int(size * RESIZE_MARGIN)
    return round(height * short_side / min(height, width)), round(
        width * short_side / min(height, width)
    )


def resize_and_centre_crop(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize to ``resized_shape`` and centre-crop, interpolating only the pixels inside the crop."""
    shape = pixels.shape[1:3]
    rows, columns = (
        (np.arange(size) + (new_size - size) // 2 + 0.5) * old_size / new_size - 0.5
        for old_size, new_size in zip(shape, resized_shape(*shape, size))
    )
    return bilinear_sample(pixels, rows[None, :, None], columns[None, None, :])
