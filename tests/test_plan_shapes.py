"""Tests that physical plans built with large-input settings read only the required data and avoid unscalable operators."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from fieldmark.plans import (
    datasets,
    downloading,
    evaluation,
    experiments,
    exploration,
    imaging,
    preparation,
    regions,
    stocktaking,
    tabular,
)
from tests.support import get_dataset_path, get_physical_plan, read_stored_rows

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "BroadcastExchange",
)


@pytest.fixture
def plans_of(like_a_cluster, monkeypatch):
    """Provide a function that runs a job and returns the physical plans of its writes and result as one string."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    def run_and_explain(job, data_dir=None):
        result_df = job(like_a_cluster, data_dir or get_dataset_path("sf0.001"))
        return "".join(
            get_physical_plan(df, "formatted") for df in [*written_dfs, result_df]
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return run_and_explain


@pytest.mark.parametrize(
    "job",
    [
        datasets.balanced_sample,
        datasets.list_image_samples,
        datasets.split_dataset,
        downloading.pending_downloads,
        evaluation.evaluate_epochs,
        experiments.fold_summary,
        preparation.fix_and_prepare_sheets,
        preparation.sheet_to_dataset_funnel,
        stocktaking.reconcile_dataset,
        tabular.fusion_samples_zero_filled,
    ],
)
def test_plans_avoid_forbidden_operators_and_prune_large_columns(plans_of, job):
    plans = plans_of(job)
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plans] == []
    assert "ReadSchema" in plans and not re.search(
        r"ReadSchema: .*\b(content|body|description):", plans
    )


@pytest.mark.parametrize(
    "job", [imaging.extract_embeddings, imaging.predict_fetched_urls]
)
def test_images_are_decoded_before_any_shuffle(plans_of, job):
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans_of(job))
    assert shuffle_inputs and not any(
        re.search(r"\b(content|body)#", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "job",
    [imaging.predict_images, imaging.augment_training_images, regions.nearest_centroid],
)
def test_map_only_jobs_do_not_shuffle(plans_of, job):
    assert "Exchange" not in plans_of(job)


@pytest.mark.parametrize(
    "job, pushed",
    [
        (exploration.southeast_species_shares, "In(place_state_name"),
        (exploration.sample_genus_photos, "EqualTo(scientific_name,Callithrix)"),
        (experiments.best_epoch, "EqualTo(metric,bal_acc_ema)"),
        (datasets.sample_weights, "StringStartsWith(path,data/train/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plans_of, job, pushed):
    assert re.search(f"PushedFilters: .*{re.escape(pushed)}", plans_of(job))


@pytest.mark.parametrize(
    "job",
    [
        preparation.match_report,
        preparation.sheet_to_dataset_funnel,
        preparation.fix_and_prepare_sheets,
        evaluation.evaluate_epochs,
    ],
)
def test_tables_are_scanned_at_most_twice_with_skewed_key(plans_of, tables, job):
    table_names = (
        "label_sheets",
        "observations",
        "download_ledger",
        "image_files",
        "val_logits",
        "training_runs",
    )
    rows_by_table = {
        name: read_stored_rows(get_dataset_path("sf0.001"), name)
        for name in table_names
    }
    rows_by_table["label_sheets"] += [
        rows_by_table["label_sheets"][0] | {"line_no": 10_000 + n}
        for n in range(15_000)
    ]
    data_dir = tables(**rows_by_table)
    scan_counts = Counter(
        re.findall(r"Location: .*/(\w+)\.parquet\]", plans_of(job, data_dir))
    )
    assert scan_counts and max(scan_counts.values()) <= 2, scan_counts
