"""Tests that image jobs match per-pixel reference implementations. The corrupt files used here are synthetic."""

import contextlib
import hashlib
import json
import math
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import sha1

from fieldmark.kernels import decoding, distortions, jpeg
from fieldmark.operators.augmentation import (
    PRESETS,
    AUGMENTATION_PARAM_COLUMNS,
    with_augmented_pixels,
)
from fieldmark.plans import backfills, imaging
from fieldmark.sources.tables import read_table
from fieldmark.validation import InputError
from tests.support import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    get_first_successful_attempts,
    generate_noise_png,
    png_bytes,
    decode_png_pixels,
    read_stored_rows,
)

MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".bmp", ".webp", ".tif", ".tiff")


def decode_image_files(data_dir):
    return {
        row["path"]: decode_png_pixels(row["content"])
        for row in read_stored_rows(data_dir, "image_files")
    }


def filter_by_min_size(images):
    return {
        key: pixels
        for key, pixels in images.items()
        if pixels is not None and min(pixels.shape[:2]) >= 8
    }


def get_model_by_name(data_dir, name):
    return next(
        row
        for row in read_stored_rows(data_dir, "released_models")
        if row["model_name"] == name
    )


def compute_reference_features(pixels, model):
    top = (len(pixels) - 8) // 2
    left = (len(pixels[0]) - 8) // 2
    normalized = (pixels / 255 - MEANS) / STDS
    quadrants = [
        [
            normalized[top + y + row, left + x + column, channel]
            for channel, row, column in np.ndindex(3, 4, 4)
        ]
        for y in (0, 4)
        for x in (0, 4)
    ]
    return np.mean(
        [
            np.maximum(0, np.dot(model["stem_weight"], q) + model["stem_bias"])
            for q in quadrants
        ],
        axis=0,
    )


def compute_reference_prediction(pixels, model):
    logit_0, logit_1 = (
        np.dot(model["head_weight"], compute_reference_features(pixels, model))
        + model["head_bias"]
    )
    pred_idx = int(logit_1 > logit_0)
    prob_0 = 1 / (1 + math.exp(logit_1 - logit_0))
    label = (model["class_names"] or "01")[pred_idx]
    return {
        "pred_idx": pred_idx,
        "pred_label": label,
        "prob_0": prob_0,
        "prob_1": 1 - prob_0,
    }


def decode_single_image(content):
    [(_, pixels)] = decoding.decode_image_batches([content])
    return None if pixels is None else pixels[0]


@settings(deadline=None, database=None)
@given(
    shape=st.tuples(st.integers(1, 9), st.integers(1, 9), st.integers(1, 4)),
    filters=st.lists(st.lists(st.integers(0, 4), min_size=1), min_size=1, max_size=4),
)
def test_png_round_trips_for_all_filters_and_color_types(shape, filters):
    originals = np.random.default_rng(0).integers(0, 256, (len(filters), *shape))
    [(_, decoded)] = decoding.decode_image_batches(map(png_bytes, originals, filters))
    assert np.array_equal(
        decoded, originals[..., [0, 1, 2] if shape[2] > 2 else [0, 0, 0]]
    )


def test_decoding_rejects_truncated_and_corrupt_images():
    valid_png = generate_noise_png(3, 3)
    pixel_data_end = len(valid_png) - 16
    assert all(
        decode_single_image(valid_png[:length]) is None
        for length in range(pixel_data_end)
    )
    for offset in (17, 45, pixel_data_end - 8):
        assert (
            decode_single_image(
                valid_png[:offset]
                + bytes([valid_png[offset] ^ 0xFF])
                + valid_png[offset + 1 :]
            )
            is None
        )


def test_decoded_batches_are_size_bounded_and_cover_all_inputs():
    contents = [generate_noise_png(60, 60), b"junk"] * 500
    batches = list(decoding.decode_image_batches(contents))
    assert sorted(index for indices, _ in batches for index in indices) == list(
        range(1000)
    )
    assert (
        max(pixels.nbytes for _, pixels in batches if pixels is not None)
        < 1.1 * decoding.MAX_BATCH_BYTES
    )


def test_non_png_formats_fall_back_to_pillow(monkeypatch):
    pixels = np.arange(24, dtype=np.uint8).reshape(2, 4, 3)
    stub_image = SimpleNamespace(convert=lambda mode: pixels)
    monkeypatch.setattr(
        decoding, "Image", SimpleNamespace(open=lambda stream: stub_image)
    )
    assert np.array_equal(decode_single_image(b"\xff\xd8"), pixels)


def test_verification_status_matches_file_content(spark, data_dir, outputs):
    expected = []
    for row in read_stored_rows(data_dir, "image_files"):
        pixels = decode_png_pixels(row["content"])
        error_status = "undecodable" if row["content"] else "empty"
        expected.append(
            (
                row["path"],
                *(
                    (error_status, None, None)
                    if pixels is None
                    else ("ok", *pixels.shape[1::-1])
                ),
            )
        )
    assert as_tuples(
        imaging.verify_image_files(spark, data_dir, outputs.folder)
    ) == sorted(expected)
    assert as_tuples(outputs.table("quarantine").read()) == sorted(
        row[:2] for row in expected if row[1] != "ok"
    )


def test_validation_transform_matches_reference(spark, data_dir):
    expected = []
    for path, pixels in decode_image_files(data_dir).items():
        if pixels is not None:
            height, width = (
                round(side * 9 / min(pixels.shape[:2])) for side in pixels.shape[:2]
            )
            for axis, length in enumerate((height, width)):
                source_coords = (np.arange(length) + 0.5) * pixels.shape[
                    axis
                ] / length - 0.5
                pixels = np.apply_along_axis(
                    lambda v, x: np.interp(x, range(len(v)), v),
                    axis,
                    pixels,
                    source_coords,
                )
            center_crop = (
                pixels[(height - 8) // 2 :, (width - 8) // 2 :][:8, :8] / 255 - MEANS
            ) / STDS
            values = np.moveaxis(center_crop, 2, 0).ravel().tolist()
            expected.append(
                {
                    "path": path,
                    "resized_width": width,
                    "resized_height": height,
                    "pixels": values,
                }
            )
    assert_same_rows(
        imaging.preprocess_images(spark, data_dir), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(
    "job", [imaging.predict_images, backfills.stream_predict_images]
)
def test_predictions_match_reference(spark, data_dir, job):
    model = get_model_by_name(data_dir, "patch_best")
    images = filter_by_min_size(decode_image_files(data_dir))
    expected = [
        {"path": path, **compute_reference_prediction(pixels, model)}
        for path, pixels in images.items()
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_fetched_url_predictions_match_reference(spark, data_dir, outputs):
    model = get_model_by_name(data_dir, "patch_bare")
    responses = get_first_successful_attempts(data_dir)
    images = filter_by_min_size(
        {
            url: decode_png_pixels(response and response["body"])
            for url, response in responses.items()
        }
    )
    expected = [
        {"url": url, **compute_reference_prediction(pixels, model)}
        for url, pixels in images.items()
    ]
    assert_same_rows(
        imaging.predict_fetched_urls(spark, data_dir, outputs.folder), expected
    )
    assert {url for url, _ in as_tuples(outputs.table("quarantine").read())} == set(
        responses
    ) - set(images)


def test_embeddings_match_reference(spark, data_dir):
    model = get_model_by_name(data_dir, "patch_best")
    images = decode_image_files(data_dir)
    split_and_class = {
        p: p.split("/")[1:3]
        for p in images
        if p.startswith(("data/train/", "data/val/")) and p.count("/") > 2
    }
    expected = []
    for path, pixels in filter_by_min_size(images).items():
        if path in split_and_class and path.lower().endswith(IMAGE_EXTENSIONS):
            (split, class_name), name = split_and_class[path], path.split("/")[-1]
            y = sorted(
                {
                    label
                    for split_name, label in split_and_class.values()
                    if split_name == split
                }
            ).index(class_name)
            features = {
                f"f_{index}": value
                for index, value in enumerate(compute_reference_features(pixels, model))
            }
            expected.append(
                dict(
                    path=path,
                    basename=name,
                    stem=name.rpartition(".")[0],
                    y=y,
                    split=split,
                    **features,
                )
            )
    assert_same_rows(
        imaging.extract_embeddings(spark, data_dir), expected, tolerance=1e-6
    )


def test_embeddings_support_single_split_and_unsplit_root(spark, sample_dir, outputs):
    val_df = imaging.extract_embeddings(spark, sample_dir, outputs.folder, split="val")
    assert set(as_tuples(val_df, "split")) == {("val",)}
    metadata = json.loads(
        Path(outputs.table("embeddings").folders()[0], "_model.json").read_text()
    )
    assert metadata == {
        "class_to_idx": {"hibrido": 0, "nao_hibrido": 1},
        "model_name": "patch_best",
    }
    unsplit_df = imaging.extract_embeddings(spark, sample_dir, root="data/raw")
    assert set(as_tuples(unsplit_df, "split", "y")) == {
        ("all", 0),
        ("all", 1),
        ("all", 2),
    }


def test_missing_and_malformed_models_are_rejected(spark, sample_dir, tables):
    with pytest.raises(InputError, match="no released model named other"):
        imaging.predict_images(spark, sample_dir, model="other")
    model = get_model_by_name(sample_dir, "patch_best")
    for invalid_fields in (
        {"stem_weight": [[1.0]] + model["stem_weight"][1:]},
        {"head_bias": [0.0, None]},
    ):
        with pytest.raises(InputError, match="in the shape"):
            imaging.extract_embeddings(
                spark, tables(released_models=[model | invalid_fields])
            )


def decode_with_spark(spark, folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    images = [
        row.image for row in spark.read.format("image").load(str(folder)).collect()
    ]
    return {
        Path(image.origin)
        .name: np.frombuffer(image.data, np.uint8)
        .reshape(image.height, image.width, 3)[..., ::-1]
        for image in images
    }


@pytest.mark.parametrize("quality, allowed_error", [(100, 1.5), (92, 12)])
def test_jpeg_round_trips_within_tolerance(spark, tmp_path, quality, allowed_error):
    rng = np.random.default_rng(1)
    dct_basis = np.cos(np.arange(1, 32, 2) * 7 * np.pi / 16)
    originals = {
        "dot.jpg": np.full((1, 1, 3), 128),
        "noise.jpg": rng.integers(0, 256, (203, 317, 3)),
        "extremes.jpg": rng.integers(0, 2, (3, 2, 3)).repeat(8, 0).repeat(8, 1) * 255,
        "long_zero_runs.jpg": (128 + 100 * np.outer(dct_basis, dct_basis))[
            ..., None
        ].repeat(3, 2),
    }
    files = {
        name: jpeg.encode_jpeg_batch(pixels[None].astype(np.uint8), quality)[0]
        for name, pixels in originals.items()
    }
    decoded = decode_with_spark(spark, tmp_path, files)
    for name, pixels in originals.items():
        assert np.sqrt(np.mean((decoded[name] - pixels) ** 2)) < allowed_error, name


def test_valid_responses_are_reencoded_as_jpeg(spark, sample_dir, tmp_path):
    images = {
        url: decode_png_pixels(response and response["body"])
        for url, response in get_first_successful_attempts(sample_dir).items()
    }
    rows = as_dicts(imaging.reencode_images_as_jpeg(spark, sample_dir))
    assert sorted(row["url"] for row in rows) == sorted(
        url for url, pixels in images.items() if pixels is not None
    )
    decoded = decode_with_spark(
        spark, tmp_path, {row["name"]: row["jpeg"] for row in rows}
    )
    for row in rows:
        assert np.abs(decoded[row["name"]] - images[row["url"]]).mean() < 10
        assert [row["jpeg"]] == jpeg.encode_jpeg_batch(
            images[row["url"]][None].astype(np.uint8), 92
        )


def test_augmentation_params_apply_expected_transforms():
    pixels = np.random.default_rng(2).integers(60, 180, (1, 8, 8, 3))

    def augment(**overrides):
        params = (
            dict.fromkeys(AUGMENTATION_PARAM_COLUMNS, 0.0)
            | {"crop_area": 1.0}
            | overrides
        )
        return distortions.apply_augmentations(
            pixels, {name: np.array([value]) for name, value in params.items()}, 8
        )

    assert np.allclose(augment(), pixels)
    assert np.allclose(augment(flip=1.0), pixels[:, :, ::-1])
    assert np.allclose(augment(rotation=90.0), np.rot90(pixels, axes=(1, 2)))
    assert np.allclose(augment(brightness=0.1, contrast=0.2), pixels * 1.2 + 25.5)
    assert np.allclose(np.ptp(augment(saturation=-1.0), axis=3), 0, atol=1e-3)
    assert np.allclose(augment(crop_area=0.25)[0, 0, 0], pixels[0, 0, 0])
    assert augment(blur=0.25).std() < 0.6 * pixels.std()
    assert 8 < (augment(noise=10.0) - pixels).std() < 12
    assert (augment(hole_share=0.5) == 0).mean() == 0.25


@pytest.mark.parametrize("preset", PRESETS)
def test_augmentation_matches_preset_probabilities_and_ranges(
    spark, sample_dir, preset
):
    augmented_pdf = imaging.augment_training_images(
        spark, sample_dir, preset
    ).toPandas()
    decodable_paths = [
        path
        for path, pixels in decode_image_files(sample_dir).items()
        if pixels is not None
    ]
    train_paths = [
        path
        for path in decodable_paths
        if path.startswith("data/train/") and path.count("/") > 2
    ]
    assert set(augmented_pdf.path) == {
        path for path in train_paths if path.lower().endswith(IMAGE_EXTENSIONS)
    }
    assert (
        np.isfinite(np.stack(augmented_pdf.pixels)).all()
        and len(augmented_pdf.pixels[0]) == 192
    )
    for probability, param_ranges in PRESETS[preset]:
        for name, (low, high) in param_ranges.items():
            applied = augmented_pdf[name][augmented_pdf[name] != 0]
            assert (
                abs(len(applied) / len(augmented_pdf) - probability) < 0.08
                and applied.between(low, high).all()
            )


def test_augmentation_varies_by_epoch_but_not_by_partitioning(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "image_files")
    first_epoch = as_tuples(with_augmented_pixels(files_df), "path", "pixels")
    assert (
        as_tuples(
            with_augmented_pixels(files_df.repartition(7, sha1("path"))),
            "path",
            "pixels",
        )
        == first_epoch
    )
    second_epoch = as_tuples(with_augmented_pixels(files_df, epoch=2), "path", "pixels")
    assert all(
        first_row != second_row
        for first_row, second_row in zip(first_epoch, second_epoch)
        if first_row[1]
    )


def test_palette_and_rgba_images_convert_to_same_rgb_jpeg(spark, tables):
    rng = np.random.default_rng(0)
    palette = rng.integers(0, 256, (5, 3), np.uint8)
    indices = rng.integers(0, 5, (9, 12, 1))
    rgb = palette[indices[:, :, 0]]
    rgba = np.dstack([rgb, indices])
    bodies = [
        png_bytes(rgb),
        png_bytes(indices, range(5), palette.tobytes()),
        png_bytes(rgba),
        b"",
    ]
    data_dir = tables(
        fetched_originals=[
            {"url": str(index), "body": body} for index, body in enumerate(bodies)
        ]
    )
    converted = as_tuples(
        imaging.convert_archived_originals(spark, data_dir), "url", "jpeg"
    )
    assert converted == [
        (url, jpeg.encode_jpeg_batch(rgb[None], 92)[0]) for url in "012"
    ]


def parse_sighting(row):
    def parse_coordinate(text):
        return (
            float(text)
            if re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip()
            )
            else math.inf
        )

    def parse_date_candidates(text):
        for date_format in ("%d/%m/%Y", "%Y-%m-%d", "%d-%m-%Y", "%m/%d/%Y"):
            with contextlib.suppress(ValueError):
                yield datetime.strptime(text, date_format).date()

    lat = parse_coordinate(row["latitude"])
    lon = parse_coordinate(row["longitude"])
    date_text = [*(row["observed_on"] or "").split(), ""][0]
    if abs(lat) <= 90 and abs(lon) <= 180:
        return {
            "latitude": lat,
            "longitude": lon,
            "observed_on": next(parse_date_candidates(date_text), None),
        }
    return None


def test_downloads_are_split_embedded_and_joined_to_sightings(spark, data_dir):
    images = decode_image_files(data_dir)
    model = get_model_by_name(data_dir, "patch_best")
    ledger = sorted(
        read_stored_rows(data_dir, "download_ledger"), key=lambda row: row["entry_no"]
    )
    latest_by_path = {
        row["path_source"]: row
        for row in ledger
        if row["binary_label"] in ("hibrido", "nao_hibrido")
    }
    sheet_rows = sorted(
        read_stored_rows(data_dir, "label_sheets"),
        key=lambda row: (row["sheet_file"], row["line_no"]),
    )
    geolocated_rows = [
        row for row in sheet_rows if row["image_url"] and parse_sighting(row)
    ]
    sightings = {
        row["image_url"].strip(): parse_sighting(row)
        for row in reversed(geolocated_rows)
    }
    expected = []
    null_sighting = dict.fromkeys(("latitude", "longitude", "observed_on"))
    for label in ("hibrido", "nao_hibrido"):
        paths = [
            path
            for path in latest_by_path
            if path in images and latest_by_path[path]["binary_label"] == label
        ]
        paths.sort(
            key=lambda path: (
                hashlib.sha1(f"{Path(path).name}42".encode()).hexdigest(),
                path,
            )
        )
        for rank, path in enumerate(paths):
            if filter_by_min_size({path: images[path]}):
                split = "train" if rank < round(len(paths) * 0.9) else "val"
                embedding_fields = {
                    "split": split,
                    "features": compute_reference_features(
                        images[path], model
                    ).tolist(),
                }
                expected.append(
                    latest_by_path[path]
                    | embedding_fields
                    | sightings.get(latest_by_path[path]["url"], null_sighting)
                )
    assert_same_rows(imaging.embed_downloaded_dataset(spark, data_dir), expected)
