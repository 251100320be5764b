"""Tests that image classifiers score held-out images, save the best epoch and resume interrupted runs."""

import hashlib
import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col

from fieldmark.functions.paths import IMAGE_EXTENSIONS
from fieldmark.functions.vectors import softmax
from fieldmark.learning import head
from fieldmark.learning.fusion import load_fusion_model
from fieldmark.learning.head import TrainingSettings
from fieldmark.operators.scoring import with_predictions
from fieldmark.plans import experiments, picture_training, workflow
from fieldmark.sources.models import network_from_table
from fieldmark.sources.tables import read_table
from fieldmark.validation import InputError
from tests.awkward import name_of
from tests.support import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    get_dataset_path,
    read_exported_csv,
    generate_noise_png,
    pairwise_auroc,
    decode_png_pixels,
    read_stored_rows,
)


def compute_auroc(scores_pdf):
    return pairwise_auroc(scores_pdf.p_hybrid, scores_pdf.class_name == "hibrido")


def read_epoch_logs(run_dir: Path):
    return [
        json.loads(file.read_text()) for file in sorted(run_dir.glob("epochs/*.json"))
    ]


@pytest.mark.parametrize(
    "job, size, n_val, least_auroc",
    [
        (picture_training.train_image_classifier, "sf0.01", 115, 0.72),
        (picture_training.train_image_classifier, "sf0.1", 1166, 0.80),
        (picture_training.train_fusion_classifier, "sf0.01", 90, 0.72),
        (picture_training.train_fusion_classifier, "sf0.1", 930, 0.85),
    ],
)
def test_validation_predictions_meet_min_auroc(spark, job, size, n_val, least_auroc):
    scores_pdf = job(spark, get_dataset_path(size)).toPandas()
    assert (
        len(scores_pdf) == n_val and scores_pdf.path.str.startswith("data/val/").all()
    )
    assert compute_auroc(scores_pdf) >= least_auroc


def test_training_converges_to_mllib_solution(like_a_cluster, frame, outputs):
    rng = np.random.default_rng(5)
    y = np.repeat([0, 1, 2], [300, 60, 40])
    x = rng.normal(size=(400, 3)) + np.eye(3)[y]
    rows = list(zip(x.tolist(), y.tolist(), (1 / np.bincount(y)[y]).tolist()))
    samples_df = frame(
        "features array<double>, y int, weight double", rows
    ).repartition(5)
    samples_df = samples_df.withColumn("validates_in", array().cast("array<int>"))
    settings = TrainingSettings(
        ("a", "b", "c"), epochs=40, tolerance=1e-9, weight_decay=0, smoothing=0
    )
    run = head.train(samples_df, [0], settings, outputs, {})[0]
    losses = [epoch.metrics["train_loss"] for epoch in run.epochs]
    assert losses == sorted(losses, reverse=True)

    vectors_df = samples_df.withColumn("vector", array_to_vector(col("features")))
    mllib_df = (
        LogisticRegression(featuresCol="vector", labelCol="y", weightCol="weight")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    comparison_df = mllib_df.select(
        softmax(head.logits(run.best().arrays["base"])),
        vector_to_array(col("probability")),
    )
    assert np.allclose(*zip(*comparison_df.collect()), atol=1e-3)


def test_saves_model_from_earliest_best_epoch(spark, sample_dir, outputs, tmp_path):
    scores_df = picture_training.train_image_classifier(
        spark, sample_dir, outputs.folder
    )
    accuracies = [
        epoch["metrics"]["bal_acc_ema"]
        for epoch in read_epoch_logs(tmp_path / "run_0")[1:]
    ]
    metadata = json.loads(next(tmp_path.glob("best_model/*/_model.json")).read_text())
    assert metadata == {
        "class_to_idx": {"hibrido": 0, "nao_hibrido": 1},
        "epoch": accuracies.index(max(accuracies)) + 1,
    }
    pdf = scores_df.toPandas()
    assert (pdf.predicted == pdf.class_name).groupby(
        pdf.class_name
    ).mean().mean() == pytest.approx(max(accuracies))
    saved_settings = json.loads((tmp_path / "run_0" / "settings.json").read_text())
    assert saved_settings["val_counts"] == pdf.class_name.value_counts().to_dict()

    network = network_from_table(outputs.table("best_model").read(), "best")
    predictions_df = with_predictions(
        read_table(spark, sample_dir, "image_files"), network
    ).join(scores_df, "path")
    assert np.allclose(
        *zip(*as_tuples(predictions_df, "prob_0", "p_hybrid")), atol=1e-5
    )


@pytest.mark.parametrize(
    "job", [picture_training.train_fusion_classifier, workflow.run_full_workflow]
)
def test_resumed_run_matches_uninterrupted_run(spark, sample_dir, tmp_path, job):
    settings = TrainingSettings(epochs=5)
    job(spark, sample_dir, str(tmp_path), replace(settings, epochs=2))
    mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*") if file.is_file()
    }
    resumed_df = job(spark, sample_dir, str(tmp_path), settings)
    assert_same_rows(resumed_df, as_dicts(job(spark, sample_dir, settings=settings)))
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())
    assert len(list(tmp_path.rglob("epochs/*.json"))) == 6


@pytest.mark.parametrize(
    "job",
    [picture_training.train_image_classifier, picture_training.train_fusion_classifier],
)
def test_augmented_training_differs_from_baseline_and_resumes_deterministically(
    spark, sample_dir, tmp_path, job
):
    settings = TrainingSettings(epochs=4, aug_preset="light")
    augmented_df = job(spark, sample_dir, settings=settings)
    baseline_df = job(spark, sample_dir, settings=replace(settings, aug_preset="none"))
    assert as_tuples(augmented_df, "path") == as_tuples(baseline_df, "path")
    assert not np.allclose(
        as_tuples(augmented_df, "p_hybrid"), as_tuples(baseline_df, "p_hybrid")
    )
    assert compute_auroc(augmented_df.toPandas()) >= 0.68

    job(spark, sample_dir, str(tmp_path), replace(settings, epochs=1))
    assert_same_rows(
        job(spark, sample_dir, str(tmp_path), settings), as_dicts(augmented_df)
    )


def test_resume_rejects_changed_settings(spark, sample_dir, outputs):
    picture_training.train_image_classifier(
        spark, sample_dir, outputs.folder, TrainingSettings(epochs=1)
    )
    with pytest.raises(InputError, match="cannot resume"):
        picture_training.train_image_classifier(
            spark, sample_dir, outputs.folder, TrainingSettings(smoothing=0)
        )


@pytest.mark.parametrize(
    "job",
    [picture_training.train_image_classifier, picture_training.train_fusion_classifier],
)
def test_training_rejects_empty_dataset(spark, empty_dir, job):
    with pytest.raises(InputError, match="no training sample"):
        job(spark, empty_dir)


def test_training_rejects_zero_epochs():
    with pytest.raises(InputError, match="at least one epoch"):
        TrainingSettings(epochs=0)


def test_cross_validation_scores_every_image_and_skips_completed_folds(
    spark, sample_dir, tmp_path, monkeypatch
):
    scores_df = picture_training.image_cross_validation(
        spark, sample_dir, str(tmp_path)
    )
    pdf = scores_df.toPandas()
    fold_sizes = pdf.groupby(["class_name", "fold"]).size().unstack().to_numpy()
    assert (
        fold_sizes.sum() == 442
        and fold_sizes.shape == (2, 5)
        and np.ptp(fold_sizes, axis=1).max() <= 1
    )
    assert (
        np.mean([compute_auroc(fold_pdf) for _, fold_pdf in pdf.groupby("fold")])
        >= 0.75
    )
    is_correct = (pdf.p_hybrid >= 0.5) == (pdf.class_name == "hibrido")
    balanced_accuracies = (
        is_correct.groupby([pdf.fold, pdf.class_name])
        .mean()
        .groupby("fold")
        .mean()
        .to_numpy()
    )
    reported_stats = [
        float(cell) for cell in read_exported_csv(tmp_path / "summary")[1][2:]
    ]
    assert reported_stats == pytest.approx(
        [balanced_accuracies.mean(), balanced_accuracies.std()]
    )

    monkeypatch.delattr(head, "_summed")
    assert_same_rows(
        picture_training.image_cross_validation(spark, sample_dir, str(tmp_path)),
        as_dicts(scores_df),
    )


def test_workflow_trains_on_existing_and_new_downloads(
    spark, sample_dir, outputs, tmp_path
):
    pdf = workflow.run_full_workflow(spark, sample_dir, outputs.folder).toPandas()
    existing_paths = {
        path
        for (path,) in as_tuples(read_table(spark, sample_dir, "image_files"), "path")
    }
    assert pdf.path.is_unique and 0 < pdf.path.isin(existing_paths).sum() < len(pdf)
    assert all(
        (splits == "train").sum() == round(len(splits) * 0.9)
        for _, splits in pdf.groupby("class_name").split
    )
    assert compute_auroc(pdf[pdf.split == "val"]) >= 0.65

    metric_rows = as_tuples(
        outputs.table("training/metrics").read(), "step", "metric", "value"
    )
    metrics = {(step, metric): value for step, metric, value in metric_rows}
    for epoch in read_epoch_logs(tmp_path / "training" / "run_0")[1:]:
        for name in ("bal_acc_ema", "bal_acc_base", "val_acc"):
            assert metrics[epoch["number"], name] == pytest.approx(
                epoch["metrics"][name]
            )


@pytest.mark.parametrize(
    "job",
    [
        picture_training.train_image_classifier,
        picture_training.train_fusion_classifier,
        picture_training.image_cross_validation,
        picture_training.track_repeated_training,
        workflow.run_full_workflow,
    ],
)
def test_resume_rejects_changed_images(spark, sample_dir, outputs, monkeypatch, job):
    monkeypatch.delattr(head, "open_runs")
    with pytest.raises((AttributeError, NameError)):
        job(spark, get_dataset_path("sf0.001"), outputs.folder)
    with pytest.raises(InputError, match="cannot resume.*pictures"):
        job(spark, sample_dir, outputs.folder)


def test_val_share_holds_out_fraction_of_train_folder(spark, sample_dir):
    settings = TrainingSettings(epochs=1)
    scores_df = picture_training.train_image_classifier(
        spark, sample_dir, settings=settings, val_share=0.1
    )
    assert [path.split("/")[1] for (path,) in as_tuples(scores_df, "path")] == [
        "train"
    ] * 44


def test_saved_fusion_model_reproduces_validation_scores(spark, sample_dir, tmp_path):
    scores_df = picture_training.predict_with_saved_fusion_model(
        spark, sample_dir, str(tmp_path)
    )
    pdf = scores_df.toPandas()
    model_dir = tmp_path / "best_model"
    assert (pdf.p_before_saving.notna() == (pdf.split == "val")).all()
    assert (pdf.p_hybrid - pdf.p_before_saving).abs().max() < 1e-9 and compute_auroc(
        pdf[pdf.split != "train"]
    ) >= 0.75
    rescored_df = picture_training.predict_with_saved_fusion_model(
        spark, sample_dir, model_dir=str(model_dir)
    )
    assert_same_rows(rescored_df.drop("p_before_saving"), as_dicts(scores_df))

    metadata = json.loads((model_dir / "000001" / "model.json").read_text())
    assert as_tuples(experiments.best_epoch(spark, str(tmp_path)), "best_step") == [
        (metadata["epoch"],)
    ]
    (model_dir / "000001" / ".model.json.crc").unlink()
    (model_dir / "000001" / "model.json").write_text(
        json.dumps(metadata | {"means": metadata["means"][1:]})
    )
    for folder, expected_error in (
        (model_dir, "shape"),
        (tmp_path / "absent", "no fusion model"),
    ):
        with pytest.raises(InputError, match=expected_error):
            load_fusion_model(spark, str(folder))


def generate_checkerboard_sightings(sample_dir, states):
    """Generate synthetic sightings that share one image, with hybrids in the north-east and south-west quadrants."""
    coordinates = np.random.default_rng(0).uniform(-5, 5, (len(states), 2))
    image = generate_noise_png()
    sheet_rows, file_rows = [], []
    for n, (latitude, longitude) in enumerate(coordinates):
        sheet_rows.append(
            (
                "a.csv",
                n,
                "1/2/2020",
                str(latitude),
                str(longitude),
                None,
                states[n],
                None,
                str(n),
            )
        )
        folder = f"{'train' if n % 10 else 'val'}/{'hibrido' if latitude * longitude > 0 else 'nao_hibrido'}"
        file_rows.append({"path": f"data/{folder}/{name_of(str(n))}", "content": image})
    return {
        "label_sheets": sheet_rows,
        "image_files": file_rows,
        "released_models": read_stored_rows(sample_dir, "released_models"),
    }


def test_fusion_learns_nonlinear_decision_boundary(spark, sample_dir, tables):
    scores_df = picture_training.train_fusion_classifier(
        spark, tables(**generate_checkerboard_sightings(sample_dir, ["Bahia"] * 1500))
    )
    assert compute_auroc(scores_df.toPandas()) >= 0.9


def test_fusion_handles_high_cardinality_state_names(spark, sample_dir, tables):
    data_dir = tables(
        **generate_checkerboard_sightings(
            sample_dir, [f"typo {n}" for n in range(2300)]
        )
    )
    assert (
        picture_training.train_fusion_classifier(
            spark, data_dir, settings=TrainingSettings(epochs=1)
        ).count()
        == 230
    )


def test_repeated_training_logs_metrics_for_run_comparison(
    spark, sample_dir, outputs, tmp_path
):
    pdf = picture_training.track_repeated_training(
        spark, sample_dir, outputs.folder
    ).toPandas()
    best_pdf = pdf[pdf.is_best].sort_values("fold")
    assert (
        len(pdf) == 5 * 15 * 2
        and set(best_pdf.model_variant) == {"ema"}
        and best_pdf.auroc.mean() >= 0.7
    )
    assert np.allclose(
        pdf.balanced_accuracy,
        (pdf.tp / pdf.n_positive + 1 - pdf.fp / pdf.n_negative) / 2,
    )

    images = {
        row["path"]: decode_png_pixels(row["content"])
        for row in read_stored_rows(sample_dir, "image_files")
    }
    image_paths = [path for path in images if path.lower().endswith(IMAGE_EXTENSIONS)]
    hybrid_paths = [
        path for path in image_paths if path.startswith("data/raw/hibrido/")
    ]
    for fold, epoch, n_positive in zip(
        best_pdf.fold, best_pdf.epoch, best_pdf.n_positive, strict=True
    ):
        hybrid_paths.sort(
            key=lambda path: (
                hashlib.sha1(f"{Path(path).name}{fold}".encode()).hexdigest(),
                path,
            )
        )
        val_images = [
            images[path] for path in hybrid_paths[round(len(hybrid_paths) * 0.8) :]
        ]
        assert n_positive == sum(
            pixels is not None and min(pixels.shape[:2]) >= 8 for pixels in val_images
        )
        assert (
            json.loads(
                outputs.table(f"run_{fold}/best_model").side_file("_model.json")
            )["epoch"]
            == epoch
        )

    best_steps = as_tuples(
        experiments.best_epoch(spark, outputs.folder), "run_id", "best_step"
    )
    assert best_steps == list(enumerate(best_pdf.epoch))
    _, n_folds, complete, mean, _ = read_exported_csv(tmp_path / "fold_summary")[1]
    assert (n_folds, complete, float(mean)) == (
        "5",
        "true",
        pytest.approx(best_pdf.balanced_accuracy.mean()),
    )
    logged_metrics = [
        row.metric
        for row in outputs.table("metric_log")
        .read()
        .where("run_id = 0 AND step = 1")
        .collect()
    ]
    expected_metrics = "train_loss val_loss mcc_base ema_auroc base_f1_macro ema_best_threshold pr_auc_ema_macro"
    expected_metrics += (
        " rec_ema_c1 cm_ema_0_1 pred_pos_rate_base ema_param_gap_l1_mean"
    )
    assert len(logged_metrics) == len(set(logged_metrics)) and set(
        expected_metrics.split()
    ) <= set(logged_metrics)
