"""Test that ONNX exports support embedding, prediction and use as a backbone, as released models do."""

import numpy as np
import pytest

from fieldmark.kernels.transforms import normalized, resize_and_centre_crop
from fieldmark.learning.head import TrainingSettings
from fieldmark.learning.picture_models import (
    TRAINED_MODEL,
    ImageClassifierTrainer,
    embedded,
)
from fieldmark.operators.samples import TRAINING_SPLITS, get_image_samples
from fieldmark.operators.scoring import with_embeddings, with_predictions
from fieldmark.sources.models import network_from_table, read_onnx_network
from fieldmark.sources.tables import read_table
from fieldmark.validation import InputError
from tests.onnx_files import build_patch_conv_model
from tests.support import (
    as_tuples,
    generate_noise_png,
    pairwise_auroc,
    decode_png_pixels,
)

pytest.importorskip("onnxruntime")

IMAGE_SIZE = 12
WEIGHT = np.random.default_rng(4).normal(0, 0.2, (16, 48))
BIAS = np.linspace(-1, 1, 16)


@pytest.fixture
def network(spark, tmp_path):
    (tmp_path / "patches.onnx").write_bytes(
        build_patch_conv_model(WEIGHT, BIAS, IMAGE_SIZE)
    )
    return read_onnx_network(spark, str(tmp_path / "patches.onnx"))


def features_of(content):
    inputs = normalized(
        resize_and_centre_crop(decode_png_pixels(content)[None], IMAGE_SIZE)
    )[0]
    patches = [
        inputs[:, y : y + 4, x : x + 4].ravel()
        for y in range(0, IMAGE_SIZE, 4)
        for x in range(0, IMAGE_SIZE, 4)
    ]
    return np.mean([np.maximum(WEIGHT @ patch + BIAS, 0) for patch in patches], axis=0)


def test_embeddings_and_predictions_use_average_pooled_feature_maps(frame, network):
    images = [
        generate_noise_png(30, 20),
        generate_noise_png(30, 20, seed=1),
        generate_noise_png(1, 1),
    ]
    files_df = frame(
        "number int, content binary", list(enumerate([*images, b"<html>"]))
    )
    *embeddings, undecodable_row = as_tuples(with_embeddings(files_df, network))
    assert np.allclose(
        [features for _, _, features in embeddings],
        list(map(features_of, images)),
        atol=1e-5,
    )
    assert undecodable_row == (3, "undecodable", None)
    labels = [
        label
        for _, label in as_tuples(
            with_predictions(files_df, network), "number", "pred_label"
        )
    ]
    assert labels == [*[str(features_of(image).argmax()) for image in images], None]


def test_head_trained_on_onnx_backbone_can_be_reloaded(
    spark, sample_dir, network, outputs
):
    images_df = get_image_samples(
        read_table(spark, sample_dir, "image_files"), TRAINING_SPLITS
    )
    settings = TrainingSettings()
    trainer = ImageClassifierTrainer(network, settings, outputs, images_df)
    scored_df, _ = trainer.train(embedded(images_df, network, settings.classes))
    validation_pdf = scored_df.where("split = 'val'").toPandas()
    assert (
        pairwise_auroc(validation_pdf.p_hybrid, validation_pdf.class_name == "hibrido")
        >= 0.68
    )

    reloaded_network = network_from_table(
        outputs.table("best_model").read(), TRAINED_MODEL
    )
    joined_df = with_predictions(images_df, reloaded_network).join(scored_df, "path")
    assert np.allclose(*zip(*as_tuples(joined_df, "prob_0", "p_hybrid")), atol=1e-5)


def test_rejects_missing_model_file_and_fixed_batch_size(spark, tmp_path):
    model_path = tmp_path / "single.onnx"
    with pytest.raises(InputError, match="no model file"):
        read_onnx_network(spark, str(model_path))
    model_path.write_bytes(build_patch_conv_model(WEIGHT, BIAS, IMAGE_SIZE, pictures=1))
    with pytest.raises(InputError, match="any number of RGB squares"):
        read_onnx_network(spark, str(model_path))
