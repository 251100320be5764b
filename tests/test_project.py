"""Project steps read raw files from real directories, can be chained, and run from the CLI."""

import csv

import numpy as np
import pytest

from fieldmark import cli
from fieldmark.kernels import decoding
from fieldmark.kernels.jpeg import encode_jpeg_batch
from fieldmark.learning.head import TrainingSettings
from fieldmark.operators.sheets import PrepareOptions, extract_url_label_pairs
from fieldmark.plans import (
    datasets,
    downloading,
    exploration,
    imaging,
    ingest,
    preparation,
    stocktaking,
)
from fieldmark.project import Project
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.deliveries import get_export_schema
from fieldmark.sources.tables import get_table_path
from fieldmark.validation import InputError
from tests.awkward import name_of
from tests.support import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    get_dataset_path,
    read_exported_csv,
    generate_noise_png,
    read_stored_rows,
)

SHORT_TRAINING_SETTINGS = TrainingSettings(epochs=2)


@pytest.fixture(scope="module")
def small_dir():
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="module")
def loose(small_dir, tmp_path_factory):
    """Write the small dataset as raw image and CSV files and return the root directory."""
    root = tmp_path_factory.mktemp("loose files")

    def prepare_file_path(path):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        return root / path

    for row in read_stored_rows(small_dir, "image_files") + read_stored_rows(
        small_dir, "csv_files"
    ):
        prepare_file_path(row["path"]).write_bytes(
            row["content"] if "size_bytes" in row else row["content"].encode()
        )
    for table in ("label_sheets", "url_lists"):
        for row in sorted(
            read_stored_rows(small_dir, table), key=lambda row: row["line_no"]
        ):
            name, line_no, *cells = row.values()
            with prepare_file_path(f"{table}/{name}").open(
                "a", newline="", encoding="utf-8"
            ) as file:
                header = (
                    [list(row)[2:]] if table == "label_sheets" and line_no == 1 else []
                )
                csv.writer(file).writerows(
                    [*header, cells[:1] if row.get("label", "") is None else cells]
                )
    return root


@pytest.fixture
def project(spark, loose, tmp_path):
    return Project(spark, str(tmp_path / "project"), str(loose / "data"))


def test_file_based_steps_match_table_jobs(spark, small_dir, loose, project):
    sheets = f"{loose}/label_sheets/*"
    lists = f"{loose}/url_lists/*"
    attempts = get_table_path(small_dir, "fetch_attempts")
    models = get_table_path(small_dir, "released_models")
    for actual_df, job in [
        (
            project.load_exports(f"{loose}/export?/*.csv"),
            ingest.load_observation_exports,
        ),
        (project.read_sheets(f"{loose}/sheet?/*.csv"), ingest.read_sheet_files),
        (project.check_sheets(f"{loose}/sheet?/*.csv"), ingest.check_sheet_headers),
        (project.read_lists(f"{loose}/list?"), ingest.read_url_list_files),
        (project.list_samples(), datasets.list_image_samples),
        (project.reconcile(sheets), stocktaking.reconcile_dataset),
        (project.embed(models), imaging.extract_embeddings),
        (project.predict(models), imaging.predict_images),
        (project.download(lists, attempts), downloading.download_labelled_images),
        (
            project.download_sheets(sheets, attempts, train_ratio=0.85),
            downloading.download_from_prepared,
        ),
    ]:
        assert_same_rows(actual_df, as_dicts(job(spark, small_dir)))


def test_files_split_across_partitions_match_whole_file_reads(
    spark, awkward_dir, configure, tables, tmp_path
):
    # Synthetic exports with reordered, missing and extra columns, a byte-order mark, and malformed quoting.
    cells = [
        '"two\r\n\nlines, ""quoted"""',
        '5" tall',
        '"closed"then"open',
        '"\n""\n,""x\n"',
        "",
        '"a\n","b\nc"',
    ]
    records = [
        f"u{n},{n},{cells[n % len(cells)]},x\r\n" + "\n" * (n % 3) for n in range(400)
    ]
    exports = {"é [1]+%": "\ufeffuuid,id,description,surplus\n" + "".join(records)}
    exports |= {"few": '\n\nlatitude,id\n1.5,7\n2,"8', "no": ""}
    files = read_stored_rows(awkward_dir, "csv_files")
    files += [
        {"path": f"exports/{name}.csv", "content": text}
        for name, text in exports.items()
    ]
    for row in files:
        (tmp_path / row["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / row["path"]).write_bytes(row["content"].encode())
    project = Project(spark, f"{tmp_path}/project")
    data_dir = tables(csv_files=files)
    jobs = (
        ingest.load_observation_exports,
        ingest.read_sheet_files,
        ingest.read_url_list_files,
    )
    expected = [as_dicts(job(spark, data_dir)) for job in jobs]
    assert {
        "uuid": "u0",
        "id": 0,
        "description": 'two\r\n\nlines, "quoted"',
        "url": None,
    }.items() <= min(
        (row for row in expected[0] if "é" in row["source_file"]),
        key=lambda row: row["id"],
    ).items()

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_same_rows(project.load_exports(f"{tmp_path}/export?"), expected[0])
    assert_same_rows(project.read_sheets(f"{tmp_path}/sheet?"), expected[1])
    assert_same_rows(project.read_lists(f"{tmp_path}/list?"), expected[2])


def test_writes_header_when_all_sheet_rows_are_dropped(project, tmp_path):
    header = "observed_on,latitude,longitude,place_state_name,url,image_url,tipo\n"
    (tmp_path / "good.csv").write_text(header + "1/2/2020,1,2,Bahia,page,a,H\n")
    (tmp_path / "lost.csv").write_text(header + "1/2/2020,,2,Bahia,page,b,H\n")
    project.prepare(f"{tmp_path}/*.csv")
    project.make_lists(f"{tmp_path}/*.csv")
    for output in ("prepare/prepared", "make_lists/url_lists"):
        expected_header, _ = read_exported_csv(
            tmp_path / "project" / output, "sheet_file=good.csv"
        )
        assert read_exported_csv(
            tmp_path / "project" / output, "sheet_file=lost.csv"
        ) == [expected_header]


def test_stored_tables_are_valid_input_for_table_jobs(
    spark, small_dir, loose, project, tmp_path
):
    data_dir = f"{tmp_path}/tables"
    exports = f"{loose}/exports/*"
    downloads_df = project.download(
        f"{loose}/url_lists/*", get_table_path(small_dir, "fetch_attempts")
    )
    row_counts = dict(
        as_tuples(
            project.store_tables(
                data_dir, exports, f"{loose}/label_sheets/*", f"{loose}/url_lists/*"
            )
        )
    )
    assert (
        row_counts["download_ledger"]
        == downloads_df.filter("outcome IN ('existing', 'downloaded')").count()
    )
    for job in (
        preparation.hybrid_share_by_state_year,
        downloading.download_dry_run,
        datasets.class_balance,
    ):
        assert_same_rows(job(spark, data_dir), as_dicts(job(spark, small_dir)))
    daily_counts_df = (
        project.load_exports(exports).groupBy("observed_on").count().dropna()
    )
    assert as_tuples(
        exploration.daily_activity(spark, data_dir), "day", "n_observations"
    ) == as_tuples(daily_counts_df)
    with pytest.raises(InputError, match="exists already"):
        project.store_tables(data_dir)


def test_merge_exports_upserts_observations_and_ignores_stale_records(
    project, tmp_path
):
    for name, years in {
        "first": {1: 2020, 2: 2020},
        "second": {1: 2019, 2: 2021, 3: 2000},
    }.items():
        records = [
            f"{key},{year}-01-01 00:00:00 UTC,{name}\n" for key, year in years.items()
        ]
        (tmp_path / f"{name}.csv").write_text(
            "".join(["id,updated_at,description\n", *records])
        )
        merged_df = project.merge_exports(f"{tmp_path}/{name}.csv")
    assert merged_df.columns == get_export_schema().names
    assert as_tuples(merged_df, "id", "description") == [
        (1, "first"),
        (2, "second"),
        (3, "second"),
    ]


def test_verify_detects_empty_files(spark, tmp_path):
    folder = tmp_path / "tree" / "train" / "a b+c%"
    folder.mkdir(parents=True)
    (folder / "empty é.jpg").touch()
    (folder / "whole.jpg").write_bytes(generate_noise_png())
    verification_df = Project(
        spark, str(tmp_path / "project"), str(tmp_path / "tree")
    ).verify()
    assert as_tuples(verification_df, "path", "verdict") == [
        ("data/train/a b+c%/empty é.jpg", "empty"),
        ("data/train/a b+c%/whole.jpg", "ok"),
    ]


def test_pipeline_runs_end_to_end(spark, small_dir, loose, tmp_path):
    project = Project(spark, str(tmp_path))
    sheets = f"{loose}/label_sheets/*"
    downloads_df = project.download(
        f"{loose}/url_lists/*", get_table_path(small_dir, "fetch_attempts")
    )
    basenames = {
        path.split("/")[-1]
        for (path,) in as_tuples(
            downloads_df.filter("outcome = 'downloaded'"), "path_source"
        )
    }
    split_df = project.split(train_ratio=0.8)
    assert {name for (name,) in as_tuples(split_df, "name")} == basenames
    prepared_df = project.prepare(
        sheets, options=PrepareOptions("image_url", geo_clusters=2, drop_unmatched=True)
    )
    assert set() < {name for (name,) in as_tuples(prepared_df, "basename")} <= basenames
    assert prepared_df.columns[-1] == "geo_cluster"
    embeddings_df = project.embed(
        get_table_path(small_dir, "released_models"), split="val"
    )
    assert as_tuples(embeddings_df, "basename") == as_tuples(
        split_df.filter("split = 'val'"), "name"
    )
    scored_df = project.train(
        get_table_path(small_dir, "released_models"), settings=SHORT_TRAINING_SETTINGS
    )
    assert as_tuples(scored_df, "path") == as_tuples(
        split_df.filter("split = 'val'"), "path"
    )
    assert not project.predict(f"{tmp_path}/train/default/best_model", "best").isEmpty()


def test_exports_each_split_version_to_separate_directory(loose, project, tmp_path):
    with pytest.raises(InputError, match="no split"):
        project.export_split()
    for seed in (1, 2):
        assignments = as_tuples(
            project.split(train_ratio=0.5, seed=seed, clear=True), "path", "split"
        )
        assert set(as_tuples(project.export_split(), "outcome")) == {("written",)}
        export_dir = max((tmp_path / "project" / "export_split").iterdir())
        exported = {
            str(file.relative_to(export_dir)): file.read_bytes()
            for file in export_dir.rglob("*")
            if file.is_file()
        }
        assert exported == {
            path.replace("data/raw", split, 1): (loose / path).read_bytes()
            for path, split in assignments
        }


def test_prepare_uses_coordinates_from_exports(project, tmp_path):
    header = "observed_on,latitude,longitude,place_state_name,url,image_url,tipo\n"
    (tmp_path / "sheet.csv").write_text(
        header + "1/2/2020,-2350,-4625,Bahia,known,a,H\n1/2/2020,1,2,Bahia,other,b,H\n"
    )
    (tmp_path / "export.csv").write_text(
        "id,url,latitude,longitude\n1,known,-23.5,-46.25\n"
    )
    prepared_df = project.prepare(f"{tmp_path}/sheet.csv", f"{tmp_path}/export.csv")
    assert as_tuples(prepared_df, "url", "latitude", "longitude") == [
        ("known", -23.5, -46.25)
    ]


def test_download_already_in_raw_directory_is_counted_once(spark, tables, tmp_path):
    folder = tmp_path / "tree" / "raw" / "hibrido"
    folder.mkdir(parents=True)
    (folder / name_of("old", "aurita", "hibrido")).write_bytes(generate_noise_png())
    (tmp_path / "raw_aurita.csv").write_text("old,H\nnew,H\n")
    responses = [
        dict(attempt_no=1, url=url, http_status=200, body=generate_noise_png())
        for url in ("old", "new")
    ]
    project = Project(spark, f"{tmp_path}/project", f"{tmp_path}/tree")
    project.download(
        f"{tmp_path}/raw_aurita.csv",
        get_table_path(tables(fetch_attempts=responses), "fetch_attempts"),
    )
    assert project.list_samples().count() == 2


def test_valid_jpeg_is_stored_and_not_marked_corrupt_without_pillow(
    spark, tables, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(decoding, "Image", None)
    (jpeg,) = encode_jpeg_batch(np.zeros((1, 8, 8, 3), np.uint8), 92)
    (tmp_path / "list.csv").write_text("whole,H\ncut,H\n")
    bodies = {"whole": jpeg, "cut": jpeg[:-5]}
    responses = [
        dict(attempt_no=1, url=url, http_status=200, body=body)
        for url, body in bodies.items()
    ]
    project = Project(spark, str(tmp_path))
    attempts = get_table_path(tables(fetch_attempts=responses), "fetch_attempts")
    downloads_df = project.download(
        f"{tmp_path}/list.csv", attempts, split_after_download=0.9
    )
    assert as_tuples(downloads_df, "url", "outcome") == [
        ("cut", "invalid"),
        ("whole", "downloaded"),
    ]
    assert as_tuples(project.verify(), "verdict") == [("undecodable",)]
    quarantine_df = Outputs(spark, f"{tmp_path}/verify").table("quarantine").read()
    assert (
        as_tuples(quarantine_df, "verdict") == [(decoding.UNSUPPORTED_FORMAT_MESSAGE,)]
        and "install Pillow" in caplog.text
    )
    assert as_tuples(project.split(train_ratio=0.5), "split") == [("train",)]
    assert "1 pictures keep the side" in caplog.text


def test_listed_urls_are_classified(spark, small_dir, loose, project):
    models, attempts = (
        get_table_path(small_dir, name)
        for name in ("released_models", "fetch_attempts")
    )
    urls_df = project.read_lists(f"{loose}/url_lists/*")
    expected = as_dicts(
        imaging.predict_fetched_urls(spark, small_dir).join(urls_df, "url", "left_semi")
    )
    assert expected
    assert_same_rows(
        project.predict_urls(f"{loose}/url_lists/*", models, "patch_bare", attempts),
        expected,
    )


def test_make_lists_handles_different_sheet_schemas(project, tmp_path, caplog):
    (tmp_path / "sheet.csv").write_text(
        "url;Image_URL;notes;Tipo\npage;a;x;H\npage;b;NA;H\npage;c\n"
    )
    (tmp_path / "list.csv").write_text("url,classe\nd, N-H\ne,\n")
    (tmp_path / "other.csv").write_text("url,notes\nf,x\n")
    pairs_df = project.make_lists(f"{tmp_path}/*.csv")
    assert as_tuples(pairs_df) == [
        ("list.csv", 1, "d", " N-H"),
        ("sheet.csv", 1, "a", "H"),
    ]
    assert "other.csv" in caplog.text


def test_training_without_val_directory_holds_out_ten_percent(
    spark, small_dir, loose, tmp_path
):
    project = Project(spark, str(tmp_path), str(loose / "data" / "train"))
    assert (
        project.train(
            get_table_path(small_dir, "released_models"),
            settings=SHORT_TRAINING_SETTINGS,
        ).count()
        == 3
    )


def test_fusion_can_be_cross_validated(small_dir, loose, project):
    models = get_table_path(small_dir, "released_models")
    scored_df = project.train(
        models,
        fusion_sheets=f"{loose}/label_sheets/*",
        folds=3,
        settings=SHORT_TRAINING_SETTINGS,
    )
    assert set(as_tuples(scored_df, "fold")) == {(0,), (1,), (2,)}


def test_missing_ledger_warns_and_leaves_basename_null(
    spark, small_dir, loose, project, caplog
):
    prepared_df = project.prepare(
        f"{loose}/label_sheets/*", ledger=f"{loose}/absent.csv"
    )
    expected = [
        row | {"basename": None}
        for row in as_dicts(preparation.prepare_observations(spark, small_dir))
    ]
    assert_same_rows(prepared_df, expected)
    assert "no download ledger" in caplog.text


def test_missing_files_and_columns_raise_descriptive_errors(project, tmp_path):
    with pytest.raises(InputError, match="no file matches"):
        project.load_exports(f"{tmp_path}/*.csv")
    (tmp_path / "short.csv").write_text(
        "Tipo;URL;image_url;observed_on;place_state_name\n"
    )
    with pytest.raises(
        InputError, match="short.csv: missing required columns: latitude,longitude"
    ):
        project.prepare(f"{tmp_path}/short.csv")


def test_extract_url_label_pairs_accepts_url_list_schema(frame):
    df = frame(
        "sheet_file string, line_no bigint, URL string, Classe string",
        [("a", 1, "u", "H"), ("a", 2, "v")],
    )
    assert as_dicts(extract_url_label_pairs(df)) == [
        {"sheet_file": "a", "line_no": 1, "url": "u", "classe": "H"}
    ]


def test_cli_runs_jobs_and_steps(spark, small_dir, loose, tmp_path, capsys):
    cli.main(["job", "sample_genus_photos", "--data-dir", small_dir, "--size", "3"])
    assert capsys.readouterr().out.count("https://") == 3
    cli.main(
        [
            "project",
            "--folder",
            str(tmp_path),
            "download",
            "--lists",
            f"{loose}/url_lists/*",
            "--dry-run",
        ]
    )
    assert "n_hybrid" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="there is no folder data/raw"):
        cli.main(["project", "--folder", str(tmp_path), "split"])


def test_cli_applies_options_and_saves_result(spark, small_dir, tmp_path):
    flags = [
        "--lookup-by",
        "image_url",
        "--keep-county",
        "--no-cyclic",
        "--drop-unmatched",
    ]
    cli.main(
        [
            "job",
            "prepare_observations",
            "--data-dir",
            small_dir,
            "--save-result",
            f"{tmp_path}/rows",
            *flags,
        ]
    )
    expected = preparation.prepare_training_table(spark, small_dir).toArrow()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows"), expected)
