"""Tests that output writes are atomic and preserve existing data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from fieldmark import filesystem, runtime
from fieldmark.plans import (
    datasets,
    experiments,
    exploration,
    preparation,
    stocktaking,
    tabular,
)
from fieldmark.sinks.outputs import KeyedTable
from fieldmark.sinks.picture_tree import write_image_tree
from fieldmark.sources.tables import SCHEMAS
from tests.support import as_dicts, as_tuples, read_exported_csv, get_physical_plan


def test_failed_write_preserves_previous_result(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert as_tuples(table.read()) == [(0,), (1,), (2,)]
    table.append(spark.range(3, 4))
    assert table.read().count() == 4


def test_replace_supersedes_rows_without_deleting_files(spark, outputs, tmp_path):
    table = outputs.table("numbers")
    previous_df = table.append(spark.range(3)).read()
    paths_before = set(tmp_path.rglob("*"))
    table.replace(spark.range(5, 6))
    assert as_tuples(table.read()) == [(5,)]
    assert paths_before <= set(tmp_path.rglob("*")) and previous_df.count() == 3


def test_append_new_is_idempotent(spark, outputs):
    table = outputs.table("numbers")
    for stop in (2, 4, 4):
        table.append_new(spark.range(stop), ["id"])
    assert as_tuples(table.read()) == [(0,), (1,), (2,), (3,)]


def test_partition_values_round_trip(frame, outputs):
    partition_values = [
        "007",
        "1e3",
        "a/b=c%20",
        " é ",
        "",
        None,
        "__HIVE_DEFAULT_PARTITION__",
        "~",
        "a~~",
    ]
    df = frame(
        "folder string, n int",
        [(value, index) for index, value in enumerate(partition_values)],
    )
    assert as_tuples(outputs.table("t", ["folder"]).replace(df).read()) == as_tuples(df)


def test_upsert_keeps_latest_row_after_compaction(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    for step in range(6):
        table.upsert(
            frame(
                "key int, value int", [(step, step), (99, None if step == 5 else step)]
            )
        )
    assert as_tuples(table.read()) == [*[(step, step) for step in range(6)], (99, None)]
    assert list(tmp_path.glob("*-full"))


def test_large_keyed_table_with_small_deltas_uses_broadcast_anti_join(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for value, (start, stop) in enumerate(
        [(0, 100_000), (99_998, 100_002), (99_999, 100_001)]
    ):
        table.upsert(spark.range(start, stop).withColumn("value", lit(value)))
    assert as_tuples(table.read().groupBy("value").count()) == [
        (0, 99_998),
        (1, 2),
        (2, 2),
    ]
    assert re.search("BroadcastHashJoin.*LeftAnti", get_physical_plan(table.read()))


def test_write_image_tree_skips_existing_files_and_rejects_path_traversal(
    frame, tmp_path
):
    root = tmp_path / "árvore 100%"
    root.mkdir()
    (root / "old.jpg").write_bytes(b"old")
    files_df = frame(
        "path string, content binary",
        [(path, b"new") for path in ("a é/b.gz", "old.jpg", "../out.jpg")],
    )
    outcomes = as_tuples(write_image_tree(files_df, str(root)))
    assert outcomes == [
        ("../out.jpg", "refused"),
        ("a é/b.gz", "written"),
        ("old.jpg", "existing"),
    ]
    contents_by_path = {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    assert contents_by_path == {root / "a é" / "b.gz": b"new", root / "old.jpg": b"old"}


def test_sidecar_files_are_never_overwritten(spark, tmp_path):
    filesystem.write_text(spark, f"{tmp_path}/note.txt", "olá")
    with pytest.raises(FileExistsError):
        filesystem.write_text(spark, f"{tmp_path}/note.txt", "other")
    assert filesystem.read_text(spark, f"{tmp_path}/note.txt") == "olá"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = filesystem.absolute_path(spark, runtime.get_checkpoint_dir(spark))
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize(spark.range(5)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_prepared_csv_preserves_row_order_per_sheet(
    like_a_cluster, awkward_dir, tmp_path
):
    for _ in range(2):
        prepared_df = preparation.prepare_training_table(
            like_a_cluster, awkward_dir, str(tmp_path)
        )
    header, *rows = read_exported_csv(tmp_path / "prepared", "sheet_file=a.csv")
    expected = as_tuples(
        prepared_df.filter("sheet_file = 'a.csv'").fillna(""), "line_no", "tipo"
    )
    assert header == prepared_df.columns[1:]
    assert [(int(row[0]), row[header.index("tipo")]) for row in rows] == expected

    header, *report_rows = read_exported_csv(tmp_path / "report")
    totals = dict(zip(header, next(row for row in report_rows if not row[0])))
    assert (
        int(totals["rows_in"]) == 401
        and int(totals["rows_matched"]) == prepared_df.count()
    )
    assert (
        float(totals["match_rate"])
        == prepared_df.count() / int(totals["rows_kept"])
        < 1
    )


def test_url_lists_are_written_in_line_order(like_a_cluster, awkward_dir, tmp_path):
    url_labels_df = preparation.make_url_label_lists(
        like_a_cluster, awkward_dir, str(tmp_path)
    )
    expected = [
        [url, label]
        for _, _, url, label in as_tuples(url_labels_df.filter("sheet_file = 'a.csv'"))
    ]
    assert read_exported_csv(tmp_path / "url_lists", "sheet_file=a.csv") == [
        ["url", "classe"],
        *expected,
    ]


def test_location_repair_reports_coverage(spark, sample_dir, outputs):
    repaired_df = preparation.fix_locations(spark, sample_dir, outputs.folder)
    total_count = repaired_df.count()
    matched_count = repaired_df.filter("matched").count()
    assert outputs.csv("location_fixed", ["sheet_file"]).read().count() == total_count
    assert as_tuples(outputs.csv("coverage").read())[0] == (
        None,
        total_count,
        matched_count,
    )
    assert outputs.csv("uncovered").read().count() == total_count - matched_count


def test_species_counts_are_exported_in_rank_order(
    like_a_cluster, sample_dir, tmp_path
):
    ranked_df = exploration.southeast_species_counts(
        like_a_cluster, sample_dir, str(tmp_path)
    )
    expected = [
        [state, name, str(n)]
        for state, name, n, _ in ranked_df.orderBy("position").collect()
    ]
    assert read_exported_csv(tmp_path / "species_counts") == [
        ["place_state_name", "scientific_name", "counts"],
        *expected,
    ]


def test_reconciliation_lists_are_sorted_and_complete(
    like_a_cluster, sample_dir, tmp_path
):
    for totals in as_dicts(
        stocktaking.reconcile_dataset(like_a_cluster, sample_dir, str(tmp_path))
    ):
        for problem in ("missing", "extra"):
            _, *names = read_exported_csv(
                tmp_path / "problems",
                f"problem={problem}",
                f"class_name={totals['class_name']}",
            )
            assert names == sorted(names) and len(names) == totals[problem]
    for split, class_name, _, extra_count in read_exported_csv(
        tmp_path / "folder_counts"
    )[1:]:
        _, *names = read_exported_csv(
            tmp_path / "extra_by_split", f"split={split}", f"class_name={class_name}"
        )
        assert names == sorted(names) and len(names) == int(extra_count)


def test_splits_are_partitioned_by_seed_split_and_class(spark, sample_dir, outputs):
    datasets.repeated_splits(spark, sample_dir, outputs.folder)
    assert Path(
        outputs.table("splits").folders()[0],
        "seed=4",
        "split=val",
        "class_name=hibrido",
    ).is_dir()


def test_run_params_are_recorded_once(spark, sample_dir, outputs):
    for _ in range(2):
        params_df = experiments.run_params(spark, sample_dir, outputs.folder)
    assert as_tuples(outputs.table("parameters").read()) == as_tuples(params_df)


def test_saved_encoding_applies_to_new_rows(spark, tables, frame, outputs):
    def make_row(line_no, latitude, state):
        fields = dict(
            observed_on="1/1/2020",
            latitude=latitude,
            longitude="0.1",
            place_state_name=state,
            tipo="H",
        )
        return dict(sheet_file="a", line_no=line_no, **fields)

    data_dir = tables(
        label_sheets=[make_row(1, "10", "Bahia"), make_row(2, "20", "Acre")]
    )
    tabular.geo_classifier_features(spark, data_dir, outputs.folder)
    new_df = frame(
        SCHEMAS["label_sheets"], [make_row(3, "30", "Pará"), make_row(4, "15", "Bahia")]
    )
    encoded_df = tabular.encode_with_saved_scaling(new_df, outputs)
    assert as_tuples(encoded_df, "state_idx", "z_latitude", "z_longitude") == [
        (None, 3.0, 0.0),
        (1, 0.0, 0.0),
    ]


def test_feature_names_match_vectors(spark, sample_dir, outputs):
    vectors_df = tabular.tabular_vectors(spark, sample_dir, outputs.folder)
    indices, names = zip(*as_tuples(outputs.table("feature_names").read()))
    assert indices == tuple(range(len(vectors_df.first().features)))
    assert names[:2] == ("latitude", "longitude") and list(names[9:]) == sorted(
        names[9:]
    )


def test_compaction_does_not_rewrite_large_commit(spark, outputs):
    table = outputs.table("ledger").append(spark.range(1000))
    for row_id in range(1000, 1008):
        table.compact(most=3)
        table.append(spark.range(row_id, row_id + 1))
    assert len(table.folders()) <= 4 and table.folders()[0].endswith("000001-added")
    assert as_tuples(table.read()) == [(row_id,) for row_id in range(1008)]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with runtime.scratch_scope(spark):
        (scratch_file,) = runtime.run_in_parallel(
            spark, lambda: runtime.materialize(spark.range(3)).inputFiles()[0]
        )
        assert filesystem.exists(spark, scratch_file)
    assert (
        not filesystem.exists(spark, scratch_file)
        and runtime.materialize(spark.range(3)).count() == 3
    )


def test_materialize_with_cleanup_keeps_result_and_deletes_scratch_tables(spark):
    scratch_files = []

    def build_result():
        numbers_df = runtime.materialize(spark.range(5))
        scratch_files.extend(numbers_df.inputFiles())
        return numbers_df.filter("id > 1")

    assert runtime.materialize_with_cleanup(spark, build_result).count() == 3
    assert scratch_files and not any(
        filesystem.exists(spark, path) for path in scratch_files
    )
