"""Load and serialize image classifiers stored as model table rows or ONNX files."""

from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fieldmark import filesystem
from fieldmark.kernels.networks import (
    PATCH_SIZE,
    Network,
    OnnxBackbone,
    PatchStem,
    create_onnx_session,
)
from fieldmark.sources.tables import SCHEMAS, read_table
from fieldmark.validation import InputError

BEST_MODEL_NAME = "patch_best"


def read_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load a model from the ``released_models`` table."""
    return network_from_table(read_table(spark, data_dir, "released_models"), name)


def network_from_table(models: DataFrame, name: str) -> Network:
    """Load a model from ``models`` by name. Raise ``InputError`` if it is missing or its weights are invalid."""
    model_row = models.filter(col("model_name") == name).first()
    if model_row is None:
        raise InputError(f"there is no released model named {name}")
    if model_row.asDict().get("onnx_file"):
        onnx_network = read_onnx_network(models.sparkSession, model_row.onnx_file)
        backbone = onnx_network.backbone
        n_features = onnx_network.n_features
    else:
        n_features = len(model_row.stem_bias)
        stem_weight = _load_weights(
            model_row, "stem_weight", n_features, 3 * PATCH_SIZE**2
        )
        backbone = PatchStem(
            stem_weight, _load_weights(model_row, "stem_bias", n_features)
        )
    n_classes = len(model_row.head_bias)
    head_weight = _load_weights(model_row, "head_weight", n_classes, n_features)
    return Network(
        name,
        model_row.class_names,
        backbone,
        head_weight,
        _load_weights(model_row, "head_bias", n_classes),
    )


def network_to_table(spark: SparkSession, network: Network) -> DataFrame:
    """Serialize a model to a single-row DataFrame that ``network_from_table`` can load."""
    columns = {
        "model_name": network.name,
        "class_names": network.class_names,
        **network.backbone.as_columns(),
        "head_weight": network.head_weight.tolist(),
        "head_bias": network.head_bias.tolist(),
    }
    schema = StructType.fromDDL(SCHEMAS["released_models"]).add("onnx_file", "string")
    return spark.createDataFrame(pa.Table.from_pylist([columns])).to(schema)


def read_onnx_network(spark: SparkSession, path: str) -> Network:
    """Load an ONNX model, using its first output as both features and logits."""
    if not filesystem.exists(spark, path):
        raise InputError(f"there is no model file {path}")
    # An ONNX file is a single protobuf message, so it is under 2 GB regardless of dataset size.
    model_bytes = filesystem.read_bytes(spark, path)
    session = create_onnx_session(model_bytes)
    match session.get_inputs()[0].shape, session.get_outputs()[0].shape:
        case [str() | None, 3, int(height), int(width)], [_, int(n_outputs), *_] if (
            height == width
        ):
            backbone = OnnxBackbone(
                path, spark.sparkContext.broadcast(model_bytes), height
            )
            return Network(
                PurePosixPath(path).stem,
                None,
                backbone,
                np.eye(n_outputs),
                np.zeros(n_outputs),
            )
    raise InputError(
        f"{path} must take any number of RGB squares of a fixed size and give a fixed number of channels"
    )


def _load_weights(model_row: Row, column: str, *shape: int) -> np.ndarray:
    values = np.array(model_row[column], dtype=object)
    if values.shape != shape or not np.isfinite(values.astype(float)).all():
        raise InputError(
            f"{column} of model {model_row.model_name} must hold finite numbers in the shape {shape}"
        )
    return values.astype(float)
