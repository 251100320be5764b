"""Executor-side image classifiers: a feature extraction backbone with a linear classification head."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast

from fieldmark.kernels.transforms import (
    INPUT_SIZE,
    centre_crop,
    normalized,
    resize_and_centre_crop,
)

PATCH_SIZE = 4


@dataclass(frozen=True)
class PatchStem:
    """Backbone of the released models: centre crop, linear patch projection, ReLU and average pooling."""

    weight: np.ndarray
    bias: np.ndarray

    input_size = INPUT_SIZE
    min_side = INPUT_SIZE

    def view(self, pixels: np.ndarray) -> np.ndarray:
        """Centre-crop a batch of images to the backbone's input size."""
        return centre_crop(pixels, INPUT_SIZE)

    def features(self, crops: np.ndarray) -> np.ndarray:
        """Compute embeddings for a batch of cropped images."""
        grid_size = INPUT_SIZE // PATCH_SIZE
        tiles = normalized(crops).reshape(
            len(crops), 3, grid_size, PATCH_SIZE, grid_size, PATCH_SIZE
        )
        patches = tiles.transpose(0, 2, 4, 1, 3, 5).reshape(
            len(crops), grid_size**2, -1
        )
        # Unlike a BLAS matmul, einsum uses the same summation order for each image regardless of batch size.
        return np.maximum(
            np.einsum("npv,cv->npc", patches, self.weight) + self.bias, 0
        ).mean(axis=1)

    def as_columns(self) -> dict:
        """Return the column values that represent this backbone in a model table."""
        return {"stem_weight": self.weight.tolist(), "stem_bias": self.bias.tolist()}


def create_onnx_session(model_bytes: bytes):
    """Create a single-threaded ONNX session, since Spark already runs a task per core. Requires onnxruntime."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


@dataclass(frozen=True)
class OnnxBackbone:
    """Backbone for any ONNX model that takes normalized square images. Applies global average pooling."""

    file: str
    model: Broadcast
    input_size: int

    min_side = 1

    @cached_property
    def _session(self):
        return create_onnx_session(self.model.value)

    def view(self, pixels: np.ndarray) -> np.ndarray:
        """Resize and centre-crop a batch of images to the backbone's input size."""
        return resize_and_centre_crop(pixels, self.input_size)

    def features(self, crops: np.ndarray) -> np.ndarray:
        """Compute embeddings for a batch of cropped images."""
        inputs = {
            self._session.get_inputs()[0].name: normalized(crops).astype(np.float32)
        }
        feature_maps = self._session.run(None, inputs)[0]
        return feature_maps.reshape(*feature_maps.shape[:2], -1).mean(
            axis=2, dtype=float
        )

    def as_columns(self) -> dict:
        """Return the column values that represent this backbone in a model table."""
        return {"onnx_file": self.file}


@dataclass(frozen=True)
class Network:
    """A backbone and a linear head with one weight row per class. ``class_names`` is None if it was not saved."""

    name: str
    class_names: list[str] | None
    backbone: PatchStem | OnnxBackbone
    head_weight: np.ndarray
    head_bias: np.ndarray

    @property
    def n_classes(self) -> int:
        """The number of logits per image."""
        return self.head_weight.shape[0]

    @property
    def n_features(self) -> int:
        """The embedding dimension."""
        return self.head_weight.shape[1]

    def features(self, pixels: np.ndarray) -> np.ndarray:
        """Compute embeddings for a batch of images."""
        return self.backbone.features(self.backbone.view(pixels))

    def logits(self, pixels: np.ndarray) -> np.ndarray:
        """Compute per-class logits for a batch of images."""
        return (
            np.einsum("nc,kc->nk", self.features(pixels), self.head_weight)
            + self.head_bias
        )
