"""Baseline JPEG encoding (ITU-T T.81) for batches of RGB images, without chroma subsampling."""

import struct

import numpy as np

RGB_TO_YCBCR = np.array(
    [[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]]
)

# The standard's example luminance and chrominance quantization tables, corresponding to quality 50.
_LUMA_QUANT_TABLE = [
    [16, 11, 10, 16, 24, 40, 51, 61],
    [12, 12, 14, 19, 26, 58, 60, 55],
    [14, 13, 16, 24, 40, 57, 69, 56],
    [14, 17, 22, 29, 51, 87, 80, 62],
    [18, 22, 37, 56, 68, 109, 103, 77],
    [24, 35, 55, 64, 81, 104, 113, 92],
    [49, 64, 78, 87, 103, 121, 120, 101],
    [72, 92, 95, 98, 112, 100, 103, 99],
]
_CHROMA_QUANT_TABLE = np.pad(
    [[17, 18, 24, 47], [18, 21, 26, 66], [24, 26, 56, 99], [47, 66, 99, 99]],
    (0, 4),
    constant_values=99,
)

_ZIGZAG = sorted(
    range(64), key=lambda i: (i // 8 + i % 8, i if (i // 8 + i % 8) % 2 else -i)
)
_DCT = np.cos(np.outer(range(8), range(1, 16, 2)) * np.pi / 16) * np.sqrt(
    [[1 / 8]] + 7 * [[1 / 4]]
)


def encode_jpeg_batch(pixels: np.ndarray, quality: int) -> list[bytes]:
    """Encode each image as a JFIF file with per-image Huffman tables."""
    batch_size, height, width, _ = pixels.shape
    scale = 5000 // quality if quality < 50 else 200 - 2 * quality
    qtables = (
        (
            np.array([_LUMA_QUANT_TABLE, _CHROMA_QUANT_TABLE]).reshape(2, 64)[
                :, _ZIGZAG
            ]
            * scale
            + 50
        )
        // 100
    ).clip(1, 255)
    header = b"".join(
        [
            b"\xff\xd8",
            _build_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
            _build_segment(0xDB, bytes([0, *qtables[0], 1, *qtables[1]])),
            _build_segment(
                0xC0,
                struct.pack(">BHHB", 8, height, width, 3) + b"\1\x11\0\2\x11\1\3\x11\1",
            ),
        ]
    )
    image_idx, symbols, extra_bits = _run_length_encode(
        _compute_dct_coefficients(pixels, qtables[[0, 1, 1]])
    )
    codes, lengths, tables = _build_huffman_tables(
        np.bincount(image_idx * 512 + symbols, minlength=batch_size * 512).reshape(
            -1, 256
        )
    )
    code_idx = image_idx * 512 + symbols
    extra_lengths = symbols & 15
    scans = _pack_bits(
        image_idx,
        codes.ravel()[code_idx] << extra_lengths | extra_bits,
        lengths.ravel()[code_idx] + extra_lengths,
    )
    start_of_scan = _build_segment(0xDA, b"\3\1\0\2\0\3\0\0\x3f\0")
    return [
        header
        + _build_segment(0xC4, b"\0" + dc + b"\x10" + ac)
        + start_of_scan
        + scan
        + b"\xff\xd9"
        for dc, ac, scan in zip(tables[::2], tables[1::2], scans)
    ]


def _build_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def _compute_dct_coefficients(pixels: np.ndarray, qtables: np.ndarray) -> np.ndarray:
    """Return quantized coefficients as (image, block, zigzag index), with DC values delta-encoded per component."""
    batch_size, height, width, _ = pixels.shape
    padded = np.pad(
        pixels, ((0, 0), (0, -height % 8), (0, -width % 8), (0, 0)), mode="edge"
    )
    ycbcr = padded @ RGB_TO_YCBCR.T - (128, 0, 0)
    blocks = ycbcr.reshape(batch_size, -1, 8, padded.shape[2] // 8, 8, 3).transpose(
        0, 1, 3, 5, 2, 4
    )
    coeffs = np.rint(
        (_DCT @ blocks @ _DCT.T).reshape(batch_size, -1, 3, 64)[..., _ZIGZAG] / qtables
    ).astype(np.int16)
    coeffs[..., 0] = np.diff(coeffs[..., 0], axis=1, prepend=0)
    return coeffs.reshape(batch_size, -1, 64)


def _run_length_encode(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode all blocks, returning each symbol's image index, value (AC offset by 256) and extra bits."""
    position = np.arange(64, dtype=np.int8)
    is_coded = (blocks != 0) | (position == 0)
    last_coded = np.maximum.accumulate(is_coded * position, axis=-1)
    zero_run = (position - np.roll(last_coded, 1, axis=-1) - 1) % 16
    end = last_coded[..., -1:]
    # Emit a symbol for each coded value, every sixteenth zero in a run (ZRL) and the first trailing zero (EOB).
    emit_mask = is_coded | ((position < end) & (zero_run == 15)) | (position == end + 1)
    values = blocks[emit_mask].astype(np.int64)
    bit_lengths = np.frexp(values)[1].astype(np.int64)
    symbol_base = np.where(
        position == 0, 0, 256 + 16 * (zero_run * (position <= end)).astype(np.int16)
    )[emit_mask]
    image_idx = np.repeat(np.arange(len(blocks)), emit_mask.sum(axis=(1, 2)))
    return (
        image_idx,
        symbol_base + bit_lengths,
        (values - (values < 0)) & ((1 << bit_lengths) - 1),
    )


def _build_huffman_tables(
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the canonical codes, code lengths and serialized table for each row of symbol counts."""
    used = counts > 0
    # Shannon code lengths from slightly scaled-down probabilities fit in 16 bits and leave the all-ones code unused.
    probs = 0.99 * counts / counts.sum(axis=1, keepdims=True) + 2.0**-16
    lengths = np.where(used, np.ceil(-np.log2(probs)), 17).astype(np.int8)
    order = np.argsort(lengths, axis=1, kind="stable")
    lengths = lengths.astype(np.int64)
    code_spans = np.take_along_axis(65536 >> lengths, order, axis=1)
    starts = np.empty_like(code_spans)
    np.put_along_axis(starts, order, code_spans.cumsum(axis=1) - code_spans, axis=1)
    length_counts = np.column_stack(
        [(lengths == length).sum(axis=1) for length in range(1, 17)]
    )
    tables = np.hstack([length_counts, order]).astype(np.uint8)
    return (
        starts << lengths >> 16,
        lengths,
        [row[: 16 + n].tobytes() for row, n in zip(tables, used.sum(axis=1))],
    )


def _pack_bits(
    image_idx: np.ndarray, bits: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Concatenate each image's bit strings, pad the last byte with ones and apply 0xFF byte stuffing."""
    total_bits = np.bincount(image_idx, lengths).astype(np.int64)
    padding = -total_bits % 8
    image_ends = np.bincount(image_idx).cumsum()
    bits = np.insert(bits, image_ends, (1 << padding) - 1)
    lengths = np.insert(lengths, image_ends, padding)
    bit_ends = lengths.cumsum()
    # Each bit string is at most 32 bits long, so it spans at most two adjacent 32-bit words.
    word_idx = (bit_ends + 31) // 32
    aligned = bits << (-bit_ends % 32)
    words = np.bincount(word_idx, aligned & 0xFFFFFFFF) + np.bincount(
        word_idx - 1, aligned >> 32, word_idx[-1] + 1
    )
    data = words[1:].astype(">u4").tobytes()
    offsets = [0, *((total_bits + padding).cumsum() // 8)]
    return [
        data[start:stop].replace(b"\xff", b"\xff\0")
        for start, stop in zip(offsets, offsets[1:])
    ]
