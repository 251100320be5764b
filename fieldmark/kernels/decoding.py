"""Decode image bytes to RGB pixels, batched by image shape so that downstream operations can be vectorized.

Non-interlaced 8-bit PNG is decoded directly. All other formats require Pillow on the workers.
"""

import io
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

try:
    from PIL import Image
except ImportError:
    Image = None

# Flush batches once this many decoded bytes are buffered, to bound task memory. The image count per batch
# is also capped, because thumbnails may later be upscaled to a model's input size.
MAX_BATCH_BYTES = 2 << 20
MAX_BATCH_IMAGES = 256
MAX_PIXELS = 100_000_000

_PNG_HEADER_PREFIX = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOUR_TYPE = 3
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4

# File signatures of the formats that require Pillow: JPEG (including its end marker), GIF, BMP, WebP and TIFF.
_NON_PNG_SIGNATURES = re.compile(
    rb"\xff\xd8\xff.*\xff\xd9|GIF8[79]a|BM....\0\0\0\0|RIFF....WEBP|II\*\0|MM\0\*",
    re.DOTALL,
)

UNSUPPORTED_FORMAT_MESSAGE = "unsupported format, install Pillow"

Shape = tuple[int, int, int]


def decode_image_batches(
    contents: Iterable[bytes | None],
) -> Iterator[tuple[list[int], np.ndarray | None]]:
    """Yield indices into ``contents`` with their pixels as an (N, H, W, C) array, or None if decoding failed."""
    pending, pending_bytes = defaultdict(dict), 0
    for index, content in enumerate(contents):
        shape, scanlines = (
            _read_png_scanlines(content or b"")
            or _read_pillow_scanlines(content)
            or (None, b"")
        )
        pending[shape][index] = scanlines
        pending_bytes += len(scanlines)
        if pending_bytes >= MAX_BATCH_BYTES:
            yield from _decode_pending_batches(pending)
            pending, pending_bytes = defaultdict(dict), 0
    yield from _decode_pending_batches(pending)


def get_failure_reason(content: bytes | None) -> str:
    """Return why decoding failed, distinguishing a missing decoder or an exceeded size limit from a corrupt file."""
    if not content:
        return "empty"
    width, height, bit_depth, _, _, _, interlaced = _parse_png_header(content) or (
        0,
        0,
        8,
        0,
        0,
        0,
        0,
    )
    if width * height > MAX_PIXELS:
        return "too_large"
    needs_pillow = bit_depth != 8 or interlaced or _NON_PNG_SIGNATURES.match(content)
    return (
        UNSUPPORTED_FORMAT_MESSAGE if needs_pillow and Image is None else "undecodable"
    )


def _decode_pending_batches(
    pending: dict[Shape | None, dict[int, bytes]],
) -> Iterator[tuple[list[int], np.ndarray | None]]:
    for shape, images in pending.items():
        indices = list(images)
        pixels = _unfilter(b"".join(images.values()), shape) if shape else None
        for start in range(0, len(indices), MAX_BATCH_IMAGES):
            batch = slice(start, start + MAX_BATCH_IMAGES)
            yield indices[batch], pixels[batch] if shape else None


def _parse_png_header(content: bytes) -> tuple[int, ...] | None:
    if content.startswith(_PNG_HEADER_PREFIX) and content[29:33] == zlib.crc32(
        content[12:29]
    ).to_bytes(4, "big"):
        return struct.unpack_from(">IIBBBBB", content, 16)
    return None


def _read_png_scanlines(content: bytes) -> tuple[Shape, bytes] | None:
    """Decompress a PNG and return its shape and filtered scanlines, or None if unsupported, corrupt or truncated."""
    width, height, bit_depth, colour_type, _, _, interlaced = (
        _parse_png_header(content) or (0,) * 7
    )
    channels = _CHANNELS_BY_COLOUR_TYPE.get(colour_type)
    if (
        bit_depth != 8
        or not channels
        or interlaced
        or not 0 < width * height <= MAX_PIXELS
    ):
        return None
    chunks, offset = defaultdict(list), 33
    while offset + 8 <= len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type].append(content[offset + 8 : offset + 8 + length])
        offset += length + 12
    stride = 1 + width * channels
    decompressor = zlib.decompressobj()
    try:
        scanlines = decompressor.decompress(
            b"".join(chunks[b"IDAT"]), height * stride + 1
        )
    except zlib.error:
        return None
    is_valid = (
        decompressor.eof
        and len(scanlines) == height * stride
        and max(scanlines[::stride]) <= _PAETH
    )
    if is_valid and colour_type == _PALETTE_COLOUR_TYPE:
        palette = np.frombuffer(
            b"".join(chunks[b"PLTE"]).ljust(768, b"\0"), np.uint8, 768
        ).reshape(256, 3)
        return _to_scanlines(
            palette[_unfilter(scanlines, (height, width, 1))[0, :, :, 0]]
        )
    return ((height, width, channels), scanlines) if is_valid else None


def _read_pillow_scanlines(content: bytes | None) -> tuple[Shape, bytes] | None:
    if Image is None or not content:
        return None
    try:
        pixels = np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))
    except (OSError, ValueError, SyntaxError, Image.DecompressionBombError):
        return None
    return _to_scanlines(pixels)


def _to_scanlines(pixels: np.ndarray) -> tuple[Shape, bytes]:
    return (
        pixels.shape,
        np.pad(pixels.reshape(len(pixels), -1), ((0, 0), (1, 0))).tobytes(),
    )


def _unfilter(data: bytes, shape: Shape) -> np.ndarray:
    """Reverse the PNG scanline filters row by row, vectorized across a batch of images."""
    height, width, channels = shape
    scanlines = np.frombuffer(data, np.uint8).reshape(-1, height, 1 + width * channels)
    # Zero-pad the top and left edges so that every pixel has left, upper and upper-left neighbours.
    padded = np.pad(
        scanlines[:, :, 1:].reshape(-1, *shape), ((0, 0), (1, 0), (1, 0), (0, 0))
    )
    for row, filters in enumerate(scanlines[:, :, 0].T):
        prev_line = padded[:, row]
        line = padded[:, row + 1]
        line[filters == _SUB] = line[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
        line[filters == _UP] += prev_line[filters == _UP]
        for filter_type, predict in (
            (_AVERAGE, _average_predictor),
            (_PAETH, _paeth_predictor),
        ):
            mask = filters == filter_type
            if mask.any():
                decoded = line[mask].astype(np.int16)
                up = prev_line[mask].astype(np.int16)
                for x in range(width):
                    decoded[:, x + 1] = (
                        decoded[:, x + 1]
                        + predict(decoded[:, x], up[:, x + 1], up[:, x])
                    ) & 0xFF
                line[mask] = decoded
    return padded[:, 1:, 1:, [0, 1, 2] if channels >= 3 else [0, 0, 0]]


def _average_predictor(
    left: np.ndarray, up: np.ndarray, corner: np.ndarray
) -> np.ndarray:
    return (left + up) // 2


def _paeth_predictor(
    left: np.ndarray, up: np.ndarray, corner: np.ndarray
) -> np.ndarray:
    neighbours = np.stack([left, up, corner])
    return np.choose(np.abs(left + up - corner - neighbours).argmin(axis=0), neighbours)
