"""Splits, folds and samples have exact sizes, are unbiased, and do not depend on row order or partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from fieldmark.operators import sampling, splits
from fieldmark.plans import datasets, datasets_sql, exploration, tabular
from fieldmark.sinks.split_store import SplitStore
from fieldmark.validation import InputError
from tests.support import (
    as_dicts,
    as_tuples,
    read_exported_csv,
    run_sql,
    read_stored_rows,
)


def pictures(folder, count, start=0):
    return [
        {"path": f"data/{folder}/{index}.jpg"} for index in range(start, start + count)
    ]


def get_training_samples(data_dir):
    return sorted(
        (row["path"], row["class_name"])
        for row in as_dicts(run_sql(datasets_sql.CLASS_WEIGHTS, data_dir))
    )


def test_split_sizes_round_half_to_even(spark, tables, tmp_path):
    train_sizes = {5: 4, 15: 14, 25: 22, 45: 40, 123: 111, 403: 363}
    files = [file for size in train_sizes for file in pictures(f"raw/{size}", size)]
    datasets.split_dataset(spark, tables(image_files=files), str(tmp_path))
    reported_sizes = sorted(
        [int(cell) for cell in row] for row in read_exported_csv(tmp_path / "sizes")[1:]
    )
    assert reported_sizes == [
        [size, size, train_size, size - train_size]
        for size, train_size in train_sizes.items()
    ]


@pytest.mark.parametrize("ratio", [0.49, 1.0])
def test_rejects_out_of_range_train_ratio(spark, sample_dir, ratio):
    with pytest.raises(ValueError, match="train ratio"):
        datasets.split_dataset(spark, sample_dir, train_ratio=ratio)


def test_split_assignments_are_preserved_unless_cleared(spark, sample_dir, outputs):
    initial_split = as_tuples(datasets.split_dataset(spark, sample_dir, outputs.folder))
    assert (
        as_tuples(datasets.split_dataset(spark, sample_dir, outputs.folder, seed=1))
        == initial_split
    )
    new_split = as_tuples(
        datasets.split_dataset(spark, sample_dir, outputs.folder, seed=1, clear=True)
    )
    assert (
        initial_split
        != new_split
        == as_tuples(datasets.split_dataset(spark, sample_dir, seed=1))
    )


def test_resplit_clears_stale_assignments_from_split_with_no_new_rows(
    spark, tables, outputs, monkeypatch
):
    data_dir = tables(
        image_files=pictures("val/a", 2, 10)
        + pictures("val/b", 1)
        + pictures("raw/a", 1)
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SplitStore, "replace_classes")
        datasets.resplit_with_clear(spark, data_dir, outputs.folder)
    for _ in range(2):
        assert as_tuples(
            datasets.resplit_with_clear(spark, data_dir, outputs.folder)
        ) == [
            ("data/raw/a/0.jpg", "train", "a", "new"),
            ("data/val/b/0.jpg", "val", "b", "kept"),
        ]


@pytest.mark.parametrize(
    "size, held_out", [(0, 0), (1, 1), (19, 1), (30, 3), (299, 29)]
)
def test_holdout_is_ten_percent_with_minimum_of_one(
    like_a_cluster, tables, size, held_out
):
    assignments = as_tuples(
        datasets.holdout_split(
            like_a_cluster, tables(image_files=pictures("train/a", size))
        ),
        "split",
    )
    assert (len(assignments), assignments.count(("val",))) == (size, held_out)


@pytest.mark.parametrize(
    "sizes, places",
    [
        ((0, 0), (0, 0)),
        ((1, 1), (1, 0)),
        ((1, 2), (0, 1)),
        ((0, 15), (0, 3)),
        ((62, 19), (13, 4)),
    ],
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    like_a_cluster, tables, sizes, places
):
    labels = ["N-H"] * sizes[0] + ["H"] * sizes[1] + ["h", " H", None]
    rows = [
        {"sheet_file": "a", "line_no": line_no, "tipo": label}
        for line_no, label in enumerate(labels)
    ]
    assignments = as_tuples(
        tabular.stratified_test_split(like_a_cluster, tables(label_sheets=rows)),
        "target",
        "split",
    )
    assert len(assignments) == sum(sizes)
    assert (assignments.count((0, "test")), assignments.count((1, "test"))) == places


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_folds_are_balanced_per_class_and_overall(spark, data_dir):
    rows = as_tuples(datasets.stratified_folds(spark, data_dir))
    assert [row[:2] for row in rows] == get_training_samples(data_dir)
    fold_counts = Counter(row[1:] for row in rows)
    class_counts = Counter(row[1] for row in rows)
    for class_names in [class_counts, *[[name] for name in class_counts]]:
        sizes = [
            sum(fold_counts[name, fold] for name in class_names) for fold in range(5)
        ]
        assert max(sizes) - min(sizes) <= 1
    expected = [
        (f, name, n - fold_counts[name, f], fold_counts[name, f])
        for name, n in class_counts.items()
        for f in range(5)
    ]
    assert as_tuples(datasets.fold_class_sizes(spark, data_dir)) == sorted(expected)


def test_fold_selection_and_input_validation(spark, sample_dir, empty_dir):
    assignments = set(
        as_tuples(
            datasets.stratified_folds(spark, sample_dir, folds=3, fold=1),
            "fold",
            "split",
        )
    )
    assert assignments == {(0, "train"), (1, "val"), (2, "train")}
    with pytest.raises(ValueError, match="from 0 to 4"):
        datasets.stratified_folds(spark, sample_dir, fold=5)
    with pytest.raises(ValueError, match="at least 2 folds"):
        splits.assign_stratified_folds(spark.range(3), "id", ["id"], folds=1)
    with pytest.raises(InputError, match="no training picture"):
        datasets.stratified_folds(spark, empty_dir)


def test_balanced_sample_is_uniform_across_and_within_classes(spark, data_dir):
    samples = get_training_samples(data_dir)
    draws = as_tuples(datasets.balanced_sample(spark, data_dir))
    assert [draw[0] for draw in draws] == list(range(len(samples)))
    assert {draw[1:] for draw in draws} <= set(samples)
    class_counts = Counter(class_name for _, class_name in samples)
    for class_name, size in class_counts.items():
        sampled_paths = [
            path for _, path, sampled_class in draws if sampled_class == class_name
        ]
        assert abs(
            len(sampled_paths) - len(samples) / len(class_counts)
        ) <= 2 * math.sqrt(len(samples))
        assert abs(
            len(set(sampled_paths)) - size * (1 - (1 - 1 / size) ** len(sampled_paths))
        ) <= 2 * math.sqrt(size)


def test_duplicate_rows_are_sampled_individually_with_equal_probability(spark):
    df = spark.range(30_000).select(when(col("id") % 3 > 0, col("id")).alias("id"))
    sampled_rows = as_tuples(sampling.sample_without_replacement(df, 600))
    assert len(sampled_rows) == 600 and abs(sampled_rows.count((None,)) - 200) < 40
    small_df = spark.range(5).select(col("id") % 2).toDF("id")
    assert as_tuples(sampling.sample_without_replacement(small_df, 10)) == as_tuples(
        small_df
    )


def test_sampled_genus_photos_are_subset_of_candidates(spark, data_dir):
    sampled_df = exploration.sample_genus_photos(spark, data_dir)
    candidates = Counter(
        tuple(row[name] for name in sampled_df.columns)
        for row in read_stored_rows(data_dir, "observations")
        if row["scientific_name"] == "Callithrix" and row["image_url"] is not None
    )
    assert (
        sampled_df.count() == min(10, candidates.total())
        and Counter(as_tuples(sampled_df)) <= candidates
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (datasets.holdout_split, "image_files"),
        (datasets.stratified_folds, "image_files"),
        (datasets.balanced_sample, "image_files"),
        (tabular.stratified_test_split, "label_sheets"),
        (exploration.sample_genus_photos, "observations"),
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, sample_dir, tables, request, job, table
):
    expected = as_tuples(job(spark, sample_dir))
    reversed_dir = tables(**{table: read_stored_rows(sample_dir, table)[::-1]})
    assert (
        as_tuples(job(request.getfixturevalue("like_a_cluster"), reversed_dir))
        == expected
    )
