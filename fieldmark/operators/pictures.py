"""Image operators that process Arrow batches within each partition, without shuffling image bytes.

Input rows have a binary ``content``. Output rows keep the other columns and gain a ``verdict``: ``ok``, ``empty``,
``undecodable``, ``too_small``, ``too_large`` or ``UNSUPPORTED_FORMAT_MESSAGE``. Invalid files produce nulls and
never fail the job.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmark.kernels.decoding import decode_image_batches, get_failure_reason
from fieldmark.kernels.jpeg import encode_jpeg_batch
from fieldmark.kernels.transforms import (
    INPUT_SIZE,
    normalized,
    resize_and_centre_crop,
    resized_shape,
)
from fieldmark.validation import InputError

OK = "ok"
JPEG_QUALITY = 92

# Takes a batch of same-sized images and their rows, and returns one sequence of values per new column.
ImageBatchFunction = Callable[[np.ndarray, pa.RecordBatch], Sequence[Sequence]]


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    if not pa.types.is_list(dtype):
        return pa.array(values, dtype)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
    return pa.ListArray.from_arrays(
        offsets, pa.array(values.ravel()).cast(dtype.value_type), dtype
    )


def decode_images(
    files: DataFrame,
    extra_schema: str | None = None,
    batch_fn: ImageBatchFunction | None = None,
    min_side: int = 1,
    keep_content: bool = False,
) -> DataFrame:
    """Decode each file and add ``verdict``, ``width``, ``height`` and the ``extra_schema`` columns from ``batch_fn``."""
    new_fields = StructType.fromDDL(
        ", ".join(filter(None, ["verdict string, width int, height int", extra_schema]))
    )
    passthrough_fields = [
        field for field in files.schema if keep_content or field.name != "content"
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    new_schema = to_arrow_schema(new_fields)

    def compute_columns(
        pixels: np.ndarray | None, rows: pa.RecordBatch
    ) -> list[Sequence]:
        if pixels is None:
            return [
                [get_failure_reason(content) for content in rows["content"].to_pylist()]
            ]
        count, height, width, _ = pixels.shape
        status = OK if min(height, width) >= min_side else "too_small"
        results = batch_fn(pixels, rows) if batch_fn and status == OK else []
        return [[status] * count, [width] * count, [height] * count, *results]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, pixels in decode_image_batches(batch["content"].to_pylist()):
                rows = batch.take(indices)
                computed = [
                    _to_arrow_array(*column)
                    for column in zip(compute_columns(pixels, rows), new_schema.types)
                ]
                null_padding = [
                    pa.nulls(len(rows), dtype)
                    for dtype in new_schema.types[len(computed) :]
                ]
                columns = [
                    *rows.select(passthrough_cols).columns,
                    *computed,
                    *null_padding,
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, [*passthrough_cols, *new_schema.names]
                )

    return files.mapInArrow(
        decode_partition, StructType([*passthrough_fields, *new_fields])
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid images."""
    return decoded.where(col("verdict") == OK)


def rejected(decoded: DataFrame, key_col: str = "path") -> DataFrame:
    """Return the key and ``verdict`` of each invalid image."""
    return decoded.where(col("verdict") != OK).select(key_col, "verdict")


def with_validation_pixels(files: DataFrame, size: int = INPUT_SIZE) -> DataFrame:
    """Resize, centre-crop and normalize each image, adding ``pixels`` in channel, height, width (CHW) order."""

    def transform(pixels: np.ndarray, rows: pa.RecordBatch) -> list[Sequence]:
        height, width = resized_shape(*pixels.shape[1:3], size)
        return [
            [width] * len(rows),
            [height] * len(rows),
            normalized(resize_and_centre_crop(pixels, size)),
        ]

    return decode_images(
        files, "resized_width int, resized_height int, pixels array<float>", transform
    )


def with_jpeg(files: DataFrame, quality: int = JPEG_QUALITY) -> DataFrame:
    """Add ``jpeg``, the image encoded as an RGB JPEG at the given quality."""
    if not 1 <= quality <= 100:
        raise InputError(f"the JPEG quality must be from 1 to 100, got {quality}")
    return decode_images(
        files, "jpeg binary", lambda pixels, rows: [encode_jpeg_batch(pixels, quality)]
    )
