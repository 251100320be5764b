"""Build a small ONNX model by encoding its protobuf fields directly, so the tests need no exporter."""

import numpy as np

_FLOAT, _INTEGER_LIST = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    return _encode_message(
        *[(1, dim) for dim in values.shape],
        (2, _FLOAT),
        (8, name),
        (9, values.astype("<f4").tobytes())
    )


def _encode_value_info(name: str, *shape: int | str) -> bytes:
    dimensions = _encode_message(
        *[
            (1, _encode_message((1 if isinstance(dim, int) else 2, dim)))
            for dim in shape
        ]
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, _FLOAT), (2, dimensions))))),
    )


def build_patch_conv_model(
    weight: np.ndarray, bias: np.ndarray, image_size: int, pictures: int | str = "n"
) -> bytes:
    """Build a serialized Conv + ReLU model over 4x4 patches of square images; ``pictures`` is the batch dimension."""
    strides = _encode_message((1, "strides"), (8, 4), (8, 4), (20, _INTEGER_LIST))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "pictures"),
                (1, "weight"),
                (1, "bias"),
                (2, "sums"),
                (4, "Conv"),
                (5, strides),
            ),
        ),
        (1, _encode_message((1, "sums"), (2, "maps"), (4, "Relu"))),
        (2, "patches"),
        (5, _encode_tensor("weight", weight.reshape(-1, 3, 4, 4))),
        (5, _encode_tensor("bias", bias)),
        (11, _encode_value_info("pictures", pictures, 3, image_size, image_size)),
        (
            12,
            _encode_value_info(
                "maps", pictures, len(bias), image_size // 4, image_size // 4
            ),
        ),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
