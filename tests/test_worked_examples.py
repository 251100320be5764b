"""Tests on small synthetic datasets, with expected results computed by hand independently of the jobs and their SQL."""

import hashlib
import math
from datetime import date, datetime

import pytest
from pytest import approx

from fieldmark.plans import (
    backfills,
    datasets,
    downloading,
    evaluation,
    experiments,
    exploration,
    preparation,
    stocktaking,
    tabular,
)
from tests.support import as_tuples, write_tables

BINARY_RUN_CONFIG = {"class_names": ["no", "yes"], "pos_class": "yes", "batch_size": 16}

# (true label, class 1 probability) for each sample, keyed by run ID.
VALIDATION_PASSES = {
    # A tie at exactly 0.5: argmax picks class 0, but a threshold of 0.5 predicts class 1.
    1: [(1, 0.82), (1, 0.5), (0, 0.5), (0, 0.22)],
    # Only one class.
    2: [(1, 0.82), (1, 0.22)],
    # Inverted scores.
    3: [(1, 0.22), (0, 0.82)],
    # A full batch of eight and a last batch of one.
    4: [(1, 0.5)] * 8 + [(0, 0.875)],
}


@pytest.fixture(scope="module")
def passes_dir(tmp_path_factory):
    logits = [
        (
            run_id,
            1,
            "ema",
            sample_no,
            f"{sample_no}.jpg",
            label,
            [0, math.log(prob / (1 - prob))],
        )
        for run_id, samples in VALIDATION_PASSES.items()
        for sample_no, (label, prob) in enumerate(samples)
    ]
    runs = [BINARY_RUN_CONFIG | {"run_id": run_id} for run_id in VALIDATION_PASSES]
    return write_tables(
        tmp_path_factory.mktemp("passes"), val_logits=logits, training_runs=runs
    )


def approx_rows(*rows):
    return [approx(row, abs=1e-6) for row in rows]


def sheet(*rows, name="a.csv"):
    defaults = {
        "observed_on": "1/2/2020",
        "latitude": "1",
        "longitude": "2",
        "place_state_name": "Bahia",
        "tipo": "H",
    }
    return [
        defaults | {"sheet_file": name, "line_no": line_no} | row
        for line_no, row in enumerate(rows, 1)
    ]


def url_to_basename(url):
    return hashlib.sha1(url.encode()).hexdigest()[:16] + ".jpg"


def build_image_file_rows(*paths):
    return [{"path": f"data/{path}", "size_bytes": 1} for path in paths]


def test_confusion_matrix_classification_report_and_predictions(spark, passes_dir):
    matrix_df = evaluation.confusion_matrix(spark, passes_dir).filter("run_id = 1")
    assert as_tuples(matrix_df, "true_idx", "pred_idx", "n") == [
        (0, 0, 2),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 1),
    ]
    report_df = evaluation.classification_report(spark, passes_dir).filter("run_id < 3")
    assert as_tuples(
        report_df, "run_id", "entry", "precision", "recall", "f1", "support"
    ) == approx_rows(
        (1, "0", 2 / 3, 1, 0.8, 2),
        (1, "1", 1, 0.5, 2 / 3, 2),
        (1, "macro", 5 / 6, 0.75, 11 / 15, 4),
        (1, "weighted", 5 / 6, 0.75, 11 / 15, 4),
        (2, "0", 0, 0, 0, 0),
        (2, "1", 1, 0.5, 2 / 3, 2),
        (2, "macro", 0.5, 0.25, 1 / 3, 2),
        (2, "weighted", 1, 0.5, 2 / 3, 2),
    )
    predictions_df = evaluation.softmax_predictions(spark, passes_dir).filter(
        "run_id = 1"
    )
    expected = approx_rows(
        (0, "yes", 0.82), (1, "no", 0.5), (2, "no", 0.5), (3, "no", 0.78)
    )
    assert (
        as_tuples(predictions_df, "sample_no", "pred_label", "confidence") == expected
    )


def test_auroc_average_precision_and_minmax_scores(spark, passes_dir):
    auroc_rows = as_tuples(
        evaluation.auroc_with_orientation(spark, passes_dir),
        "run_id",
        "auroc",
        "flipped",
    )
    assert auroc_rows == [
        (1, 3.5 / 4, False),
        (2, None, False),
        (3, 1, True),
        (4, 1, True),
    ]
    ap_df = evaluation.average_precision(spark, passes_dir).filter("run_id < 4")
    assert as_tuples(
        ap_df, "run_id", "class_idx", "average_precision", "macro_average_precision"
    ) == approx_rows(
        (1, 0, 5 / 6, 5 / 6),
        (1, 1, 5 / 6, 5 / 6),
        (2, 0, 0, 0.5),
        (2, 1, 1, 0.5),
        (3, 0, 0.5, 0.5),
        (3, 1, 0.5, 0.5),
    )
    scaled_df = evaluation.minmax_scores(spark, passes_dir).filter("run_id = 3")
    assert as_tuples(scaled_df, "sample_no", "scaled_score") == approx_rows(
        (0, 0), (1, 1)
    )


def test_threshold_sweep_and_best_threshold(spark, passes_dir):
    sweep_df = evaluation.threshold_sweep(spark, passes_dir).filter(
        "run_id = 1 AND threshold_pct IN (20, 50, 55, 85)"
    )
    assert as_tuples(
        sweep_df, "threshold_pct", "tp", "fp", "fn", "tn", "macro_f1"
    ) == approx_rows(
        (20, 2, 2, 0, 0, 1 / 3),
        (50, 2, 1, 0, 1, 11 / 15),
        (55, 1, 0, 1, 2, 11 / 15),
        (85, 0, 0, 2, 2, 1 / 3),
    )
    best_threshold_df = evaluation.best_threshold(spark, passes_dir)
    assert as_tuples(
        best_threshold_df, "run_id", "f1_at_half", "best_f1", "best_threshold"
    ) == approx_rows(
        (1, 11 / 15, 11 / 15, 0.25),
        (2, 1 / 3, 1, 0.05),
        (3, 1, 1, 0.2),
        (4, 1, 1, 0.15),
    )


def test_epoch_metrics_weight_partial_and_full_batches_equally(spark, passes_dir):
    metrics_df = evaluation.evaluate_epochs(spark, passes_dir).filter(
        "run_id IN (1, 4)"
    )
    assert as_tuples(
        metrics_df,
        "run_id",
        "loss",
        "accuracy_pct",
        "balanced_accuracy",
        "mcc",
        "pred_pos_rate",
    ) == approx_rows(
        (1, -math.log(0.82 * 0.5 * 0.5 * 0.78) / 4, 75, 0.75, 2 / math.sqrt(12), 0.25),
        (4, (math.log(2) + math.log(8)) / 2, 0, 0, -1, 1 / 9),
    )


def test_best_epoch_and_fold_summary(spark, tables):
    metrics = {
        1: ["0.5", "0.7", "0.7", "nan"],
        2: ["0.1"],
        3: ["0.9", "0.2"],
        4: ["None"],
    }
    log_rows = [
        (run, step, "bal_acc_ema", value)
        for run in metrics
        for step, value in enumerate(metrics[run], 1)
    ]
    experiment = {"model": "net", "data_dir": "sets/apes/", "cv_splits": 3}
    runs = [
        experiment
        | {"run_id": run, "cv_fold": run // 2, "started_at": datetime(2024, 1, run)}
        for run in metrics
    ]
    data_dir = tables(metric_log=log_rows, training_runs=runs)
    best_epochs = as_tuples(
        experiments.best_epoch(spark, data_dir), "run_id", "best_step", "best_value"
    )
    assert best_epochs == [(1, 2, 0.7), (2, 1, 0.1), (3, 1, 0.9), (4, None, -1)]
    flags_df = experiments.new_best_flags(spark, data_dir).filter("run_id = 1")
    assert as_tuples(flags_df, "step", "is_new_best") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
    ]
    assert as_tuples(experiments.fold_summary(spark, data_dir)) == [
        ("net-apes-cv3", 2, False, 0.8, 0.1)
    ]
    assert experiments.clean_metric_log(spark, data_dir).count() == 6


def test_ema_weight_gap_averages_per_tensor_means(spark, tables):
    weights = {
        ("a", "base"): [1, 1, 1],
        ("a", "ema"): [1, 2, 3],
        ("b", "base"): [0],
        ("b", "ema"): [-3],
    }
    weights["without a partner", "ema"] = [9]
    tensors = [
        (1, 1, variant, name, [len(values)], values)
        for (name, variant), values in weights.items()
    ]
    assert as_tuples(
        experiments.ema_weight_gap(spark, tables(checkpoint_tensors=tensors))
    ) == [(1, 1, 2, 2.0)]


def test_retry_outcomes_are_limited_to_three_attempts(spark, tables):
    responses = [("a", 1, 500, b"x"), ("a", 2, 200, b""), ("a", 3, 200, b"abc")]
    responses += [("b", 3, 404, None), ("b", 4, 200, b"late")]
    attempts = [
        (i, url, attempt, datetime(2024, 1, attempt), status, None, body)
        for i, (url, attempt, status, body) in enumerate(responses)
    ]
    outcomes_df = downloading.retry_outcomes(
        spark, tables(fetch_attempts=attempts + attempts[:1])
    )
    assert as_tuples(outcomes_df) == [
        ("a", 3, True, 3, 3, 200),
        ("b", 1, False, None, None, 404),
    ]


def test_dry_run_pending_downloads_and_per_class_limit(spark, tables):
    lines = [
        ("URL", "classe"),
        ("u", "H"),
        (" u ", "hybrid"),
        ("v", "mestiço"),
        ("w", "N-H"),
        ("", "H"),
        ("x", None),
    ]
    url_rows = [
        ("lote/raw_Serra Azul.csv", line_no, *line)
        for line_no, line in enumerate(lines, 1)
    ]
    downloaded = build_image_file_rows(
        "raw_sources/serra_azul/nao_hibrido/"
        + url_to_basename("w|serra_azul|nao_hibrido")
    )
    data_dir = tables(url_lists=url_rows, image_files=downloaded)
    dry_run_df = downloading.download_dry_run(spark, data_dir)
    assert as_tuples(dry_run_df, "source", "n_images", "n_hybrid", "n_by_pattern") == [
        ("serra_azul", 4, 3, 1)
    ]
    pending = as_tuples(
        downloading.pending_downloads(spark, data_dir), "url", "binary_label", "n_lines"
    )
    assert pending == [("u", "hibrido", 2), ("v", "nao_hibrido", 1)]
    assert as_tuples(downloading.per_class_limit(spark, data_dir, 1), "line_no") == [
        (2,),
        (4,),
    ]


def test_match_rates(spark, tables):
    out_of_range_row = {"url": "p", "latitude": "91"}
    rows = sheet(
        {"url": " p ", "image_url": "i"},
        {"image_url": "i"},
        {"image_url": "j"},
        out_of_range_row,
    )
    ledger = [
        {"url": url, "path_source": path}
        for url, path in [("p", "x"), ("i", "x"), ("i", "y"), ("j", " ")]
    ]
    data_dir = tables(
        label_sheets=rows + sheet({"latitude": "1,5"}, name="b.csv"),
        download_ledger=ledger,
    )
    assert as_tuples(preparation.match_report(spark, data_dir)) == approx_rows(
        (None, 5, 3, 1, 2, 1 / 3, 2 / 3),
        ("a.csv", 4, 3, 1, 2, 1 / 3, 2 / 3),
        ("b.csv", 1, 0, 0, 0, 0, 0),
    )


def test_funnel_and_uncovered_rows(spark, tables):
    rows = sheet(
        {"url": "absent"},
        {"url": "hidden"},
        *[{"url": "ok", "image_url": url} for url in " abc"],
    )
    records = [("hidden", 2020, 1.0), ("hidden", 2021, None), ("ok", 2020, 1.0)]
    observations = [
        dict(url=url, updated_at=datetime(year, 1, 1), latitude=coord, longitude=coord)
        for url, year, coord in records
    ]
    files = build_image_file_rows(
        f"raw/hibrido/{url_to_basename('b')}", f"val/hibrido/{url_to_basename('c')}"
    )
    data_dir = tables(label_sheets=rows, observations=observations, image_files=files)
    assert as_tuples(preparation.sheet_to_dataset_funnel(spark, data_dir)) == [
        ("a.csv", 6, 5, 4, 3, 2, 1)
    ]
    assert as_tuples(
        preparation.uncovered_sheet_rows(spark, data_dir), "url", "file_covered"
    ) == [("absent", 5)]


def test_sheet_audits(spark, tables):
    rows = sheet(
        {"image_url": "i"},
        {"image_url": "i", "observed_on": "2/13/2020", "tipo": "non-hybrid"},
    )
    data_dir = tables(label_sheets=rows)
    feb_1 = date(2020, 2, 1)
    feb_13 = date(2020, 2, 13)
    parsed = as_tuples(preparation.parse_sheet_dates(spark, data_dir))
    date_rows = [
        [value for value in row if not isinstance(value, int)] for row in parsed
    ]
    assert [row[:4] for row in date_rows] == [
        ["1/2/2020", feb_1, feb_1, feb_1],
        ["2/13/2020", feb_13, None, None],
    ]
    assert as_tuples(preparation.hybrid_share_by_state_year(spark, data_dir)) == [
        ("Bahia", 2020, 2, 1, 0.5)
    ]
    assert as_tuples(preparation.unexpected_target_values(spark, data_dir), "tipo") == [
        ("non-hybrid",)
    ]
    assert as_tuples(
        preparation.duplicate_image_urls(spark, data_dir), "image_url"
    ) == [("i",)]


def test_features_are_standardized_with_population_stddev(spark, tables):
    rows = sheet(
        {}, {"latitude": "3", "place_state_name": " Acre", "tipo": "N-H"}, {"tipo": "h"}
    )
    features_df = tabular.geo_classifier_features(spark, tables(label_sheets=rows))
    assert as_tuples(
        features_df, "target", "state_idx", "z_latitude", "z_longitude"
    ) == [(0, 0, 1, 0), (1, 1, -1, 0)]


def test_file_reconciliation_sample_weights_and_class_balance(spark, tables):
    files = build_image_file_rows(
        f"train/hibrido/{url_to_basename('a')}",
        "train/nao_hibrido/x.jpg",
        "train/nao_hibrido/y.PNG",
    )
    data_dir = tables(
        label_sheets=sheet({"image_url": "a"}, {"image_url": "b"}), image_files=files
    )
    names = as_tuples(stocktaking.missing_and_extra_files(spark, data_dir), "name")
    assert names == [(url_to_basename("b"),), ("x.jpg",), ("y.PNG",)]
    assert as_tuples(datasets.sample_weights(spark, data_dir), "weight") == approx_rows(
        (0.5,), (0.5,), (1,)
    )
    assert as_tuples(datasets.class_balance(spark, data_dir)) == approx_rows(
        ("train", 3, 2, 2 / 3, '{"hibrido":1,"nao_hibrido":2}'), ("val", 0, 0, 0, "{}")
    )


def test_effort_counts_observer_days_and_keeps_empty_years(spark, tables):
    visits = [
        (1, "2020-01-01"),
        (1, "2020-01-01"),
        (1, "2020-01-02"),
        (1, "2022-05-05"),
        (2, "2022-05-05"),
    ]
    visits += [(3, "2021")]
    data_dir = tables(
        observations=[
            {"user_id": user_id, "observed_on": day} for user_id, day in visits
        ]
    )
    effort = as_tuples(exploration.yearly_effort(spark, data_dir))
    assert effort == [(2020, 3, 2, 1.5), (2021, 0, 0, None), (2022, 2, 2, 1)]
    assert [
        row[1:] for row in as_tuples(exploration.daily_activity(spark, data_dir))
    ] == [(2, 1), (1, 1), (2, 2)]
    assert [
        row[1:] for row in as_tuples(exploration.first_time_observers(spark, data_dir))
    ] == [(1, 1), (0, 1), (1, 1)]


def test_repaired_rows_use_latest_observation_and_last_ledger_entry(spark, tables):
    malformed_row = {
        "url": "moved",
        "latitude": "-2.250.000",
        "image_url": " i ",
        "observed_on": "2/13/2020 noon",
    }
    rows = sheet(
        malformed_row,
        {"url": "tied", "tipo": "non-hybrid"},
        {"url": "hidden"},
        {"url": " moved"},
    )
    records = [
        ("moved", 2020, 9.0),
        ("moved", 2021, 2.0),
        ("tied", 2020, 3.0),
        ("tied", 2020, 4.0),
    ]
    records += [("hidden", 2020, 1.0), ("hidden", 2021, None)]
    observations = [
        dict(url=url, updated_at=datetime(year, 1, 1), latitude=coord, longitude=coord)
        for url, year, coord in records
    ]
    ledger = [
        dict(entry_no=i, url="i", path_source=path)
        for i, path in enumerate(["a/old.jpg", "a/new.jpg", " "])
    ]
    data_dir = tables(
        label_sheets=rows, observations=observations, download_ledger=ledger
    )
    prepared_df = preparation.fix_and_prepare_sheets(spark, data_dir)
    assert as_tuples(
        prepared_df, "latitude", "observed_date", "binary_label", "basename"
    ) == [
        (2, date(2020, 2, 13), "hibrido", "new.jpg"),
        (4, date(2020, 2, 1), "nao_hibrido", None),
    ]


def test_label_rules_disagree_on_whitespace_and_negations(spark, tables):
    raw_labels = ["H", "H", " h", "nao_hibrido", "non-hybrid", "hýbrido", None]
    audit_df = preparation.label_rule_audit(
        spark, tables(label_sheets=sheet(*[{"tipo": label} for label in raw_labels]))
    )
    hybrid, non_hybrid = "hibrido", "nao_hibrido"
    assert as_tuples(audit_df) == [
        (None, 1, non_hybrid, non_hybrid, non_hybrid, False),
        (" h", 1, hybrid, hybrid, non_hybrid, True),
        ("H", 2, hybrid, hybrid, hybrid, False),
        ("hýbrido", 1, hybrid, non_hybrid, non_hybrid, True),
        ("nao_hibrido", 1, hybrid, hybrid, non_hybrid, True),
        ("non-hybrid", 1, non_hybrid, non_hybrid, hybrid, True),
    ]


def test_file_in_wrong_class_counts_as_extra(spark, tables):
    rows = sheet(
        {"image_url": "a"},
        {"image_url": " a "},
        {"image_url": "b"},
        {"image_url": "b", "tipo": "N-H"},
    )
    name_a = url_to_basename("a")
    name_b = url_to_basename("b")
    files = build_image_file_rows(
        f"raw/hibrido/{name_a}",
        f"train/hibrido/{name_a}",
        f"val/nao_hibrido/{name_a}",
        f"val/nao_hibrido/{name_b}",
    )
    data_dir = tables(
        label_sheets=rows,
        image_files=files
        + build_image_file_rows("raw/hibrido/notes.txt", "val/hibrido/old/x.jpg"),
    )
    assert as_tuples(stocktaking.files_per_split(spark, data_dir)) == [
        ("raw", "hibrido", 2, 1),
        ("raw", "nao_hibrido", 0, 0),
        ("train", "hibrido", 1, 0),
        ("train", "nao_hibrido", 0, 0),
        ("val", "hibrido", 0, 0),
        ("val", "nao_hibrido", 2, 1),
    ]
    names = as_tuples(stocktaking.url_name_map(spark, data_dir))
    assert names == [
        ("a", "hibrido", name_a),
        ("b", "hibrido", name_b),
        ("b", "nao_hibrido", name_b),
    ]


def test_fusion_samples_use_first_sheet_row_per_image(spark, tables):
    complete_row = {
        "image_url": "a",
        "latitude": "1e2",
        "longitude": "2",
        "observed_on": "1/7/2020",
    }
    incomplete_row = {
        "image_url": "b",
        "latitude": "1,5",
        "longitude": "2",
        "observed_on": None,
        "place_state_name": None,
    }
    files = build_image_file_rows(
        f"train/nao_hibrido/{url_to_basename('a')}",
        f"val/hibrido/{url_to_basename('b')}",
        "val/nao_hibrido/stray.png",
    )
    data_dir = tables(
        label_sheets=sheet(complete_row, incomplete_row, {"image_url": "b"}),
        image_files=files,
    )
    samples = as_tuples(tabular.fusion_samples(spark, data_dir))
    assert [row[1:] for row in samples] == [
        ("train", "nao_hibrido", 100, 2, 2020, 7, 183, "Bahia")
    ]
    # Cyclical encoding maps July to 210 degrees and day 183 of 366 to 180 degrees.
    assert [
        row[1:]
        for row in as_tuples(tabular.fusion_samples_zero_filled(spark, data_dir))
    ] == [
        (True, approx([100, 2, 2020, 7, 183, -0.5, -math.sqrt(3) / 2, 0, -1, 1, 0])),
        (True, [None, 2, None, None, None, 0, 1, 0, 1, 0, 1]),
        (False, [0] * 11),
    ]


def test_accuracy_by_state_uses_earliest_epoch_with_best_balanced_accuracy(
    spark, tables
):
    # Epoch 1 has the highest accuracy, but epochs 2 and 3 have higher balanced accuracy (mean recall): 2/3 vs. 1/2.
    predictions_by_epoch = {1: [0, 0, 0, 0], 2: [1, 0, 1, 1], 3: [1, 1, 1, 0]}
    logits = [
        (
            1,
            epoch,
            "ema",
            sample_no,
            url_to_basename(url),
            int(url == "a"),
            [0, pred_idx],
        )
        for epoch, predictions in predictions_by_epoch.items()
        for sample_no, (url, pred_idx) in enumerate(zip("abcd", predictions))
    ]
    states = [("a", " Acre"), ("a", "Bahia"), ("b", " "), ("c", "Acre")]
    rows = sheet(
        *[{"image_url": url, "place_state_name": state} for url, state in states]
    )
    data_dir = tables(
        val_logits=logits,
        training_runs=[BINARY_RUN_CONFIG | {"run_id": 1}],
        label_sheets=rows,
    )
    accuracy_by_state = as_tuples(
        evaluation.validation_accuracy_by_state(spark, data_dir)
    )
    assert accuracy_by_state == [
        (1, "Acre", 2, 2, 1, 0.5),
        (1, "unknown", 2, 2, 1, 0.5),
    ]


def build_observation_rows(counts):
    return [
        {"place_state_name": state, "scientific_name": name}
        for state, name, n in counts
        for _ in range(n)
    ]


def test_species_shares_group_minor_species_and_round_half_to_even(spark, tables):
    minas, rio = "Minas Gerais", "Rio de Janeiro"
    counts = [
        (minas, "A", 1),
        (minas, "Callithrix kuhlii", 7),
        (minas, "Callithrix flaviceps", 8),
        (minas, None, 3),
    ]
    data_dir = tables(
        observations=build_observation_rows(
            [*counts, (rio, "A", 19), (rio, "B", 1), ("Bahia", "A", 5)]
        )
    )
    assert as_tuples(
        exploration.southeast_species_shares(spark, data_dir)
    ) == approx_rows(
        (minas, "A", 1, 6.25, "6.2%"),
        (minas, "Outras", 15, 93.75, "93.8%"),
        (rio, "A", 19, 95, "95.0%"),
        (rio, "B", 1, 5, ""),
    )
    shares_by_state = as_tuples(exploration.main_species_state_shares(spark, data_dir))
    assert shares_by_state == approx_rows(
        ("A", minas, 1, 5), ("A", rio, 19, 95), ("B", rio, 1, 100)
    )


def test_rollups_compute_share_of_parent_count(spark, tables):
    counts = [
        ("Bahia", "A", 1),
        ("Bahia", "B", 3),
        ("São Paulo", "A", 1),
        (None, "A", 2),
        ("Bahia", None, 2),
    ]
    data_dir = tables(observations=build_observation_rows(counts))
    assert as_tuples(exploration.state_species_rollup(spark, data_dir)) == [
        ("species", "Bahia", "A", 1, 0.25),
        ("species", "Bahia", "B", 3, 0.75),
        ("species", "São Paulo", "A", 1, 1),
        ("state", "Bahia", None, 4, 0.8),
        ("state", "São Paulo", None, 1, 0.2),
        ("total", None, None, 5, None),
    ]
    southeast_rollup = as_tuples(
        exploration.southeast_species_rollup(spark, data_dir), "level", "n_observations"
    )
    assert southeast_rollup == [("species", 1), ("state", 1), ("total", 1)]


def test_yearly_counts_require_valid_iso_dates(spark, tables):
    days = [
        "2020-01-01",
        "2020-12-31",
        "2021-01-01",
        "2021-02-29",
        "2021-1-1",
        " 2021-01-01",
        None,
    ]
    rows = [
        row | {"observed_on": day}
        for day in days
        for row in build_observation_rows([("Bahia", "A", 1), (None, "A", 1)])
    ]
    counts = as_tuples(
        exploration.yearly_counts_by_state(spark, tables(observations=rows))
    )
    assert counts == [
        ("A", 2020, "Bahia", date(2020, 1, 1), 2),
        ("A", 2021, "Bahia", date(2021, 1, 1), 1),
    ]


def test_names_rank_by_count_and_then_by_code_point(spark, tables):
    names = [
        ("Callithrix", "mico", "sagui"),
        ("Callithrix", "Sagui", "sagui"),
        ("Callithrix", None, ""),
    ]
    names += [("Callithrix aurita", "mico", "sagui")]
    rows = [
        dict(zip(("scientific_name", "species_guess", "common_name"), row))
        for row in names
    ]
    data_dir = tables(observations=rows)
    assert as_tuples(exploration.genus_only_name_counts(spark, data_dir)) == [
        ("common_name", "", 1, 3, 2),
        ("common_name", "sagui", 2, 3, 1),
        ("species_guess", "Sagui", 1, 2, 1),
        ("species_guess", "mico", 1, 2, 2),
    ]
    common_names_df = exploration.common_name_counts(spark, data_dir)
    assert as_tuples(common_names_df, "position", "value", "n_observations") == [
        (1, "sagui", 3),
        (2, "", 1),
    ]


def test_stream_match_report_counts_each_valid_row_once(spark, tables):
    rows = sheet(
        {"image_url": " i "},
        {"image_url": "i"},
        {"image_url": "j"},
        {},
        {"image_url": "i", "latitude": "91"},
    )
    ledger = [
        {"url": url, "path_source": path}
        for url, path in [("i", "x"), ("i", "y"), ("j", " "), (None, "z")]
    ]
    data_dir = tables(
        label_sheets=rows + sheet({"latitude": "1,5"}, name="b.csv"),
        download_ledger=ledger,
    )
    assert as_tuples(backfills.stream_match_report(spark, data_dir)) == [
        ("a.csv", 5, 4, 2, 0.5),
        ("b.csv", 1, 0, 0, 0),
    ]


def test_stream_best_epoch_keeps_earliest_best_step_and_latest_value(spark, tables):
    metrics = [
        (1, 3, "0.9", 1),
        (1, 2, " 9e-1 ", 1),
        (1, 4, "0.8", 1),
        (1, 4, "0.2", 2),
        (1, 4, "0.3", 2),
    ]
    metrics += [(1, 5, "nan", 3), (2, 1, "1e999", 1)]
    log_rows = [
        (run_id, step, "bal_acc_ema", value, datetime(2024, 1, day))
        for run_id, step, value, day in metrics
    ]
    data_dir = tables(
        metric_log=[*log_rows, *log_rows, (1, 9, "loss", "5", datetime(2024, 1, 9))]
    )
    assert as_tuples(backfills.stream_best_epoch(spark, data_dir)) == [
        (1, 2, 0.9, 4, 0.3)
    ]
