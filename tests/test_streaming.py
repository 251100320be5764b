"""Streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldmark.plans import backfills, backfills_sql, exploration_sql
from fieldmark.sources.models import read_network
from fieldmark.sources.tables import SCHEMAS, read_table
from fieldmark.streaming import jobs
from fieldmark.streaming.inbox import read_file_stream
from tests.support import (
    build_arrow_table,
    as_dicts,
    as_tuples,
    assert_same_rows,
    get_first_successful_attempts,
    generate_noise_png,
    decode_png_pixels,
    run_sql,
    read_stored_rows,
)

# Maps each job to its streaming source table and its static table, if any.
JOBS = {
    jobs.take_in_lists: ("url_lists", "download_ledger"),
    jobs.track_daily_activity: ("observations", None),
    jobs.track_newcomers: ("observations", None),
    jobs.route_fetches: ("fetch_attempts", None),
    jobs.track_match_rates: ("label_sheets", "download_ledger"),
    jobs.classify_arrivals: ("image_files", "released_models"),
    jobs.track_best_epochs: ("metric_log", None),
    jobs.track_confusion: ("val_logits", "training_runs"),
}


def write_inbox_and_stream(outputs, table, *batches):
    """Write each batch of rows to the inbox as a Parquet file and return a streaming DataFrame over the inbox."""
    inbox = Path(outputs.path("inbox"))
    inbox.mkdir(parents=True, exist_ok=True)
    for rows in batches:
        pq.write_table(
            build_arrow_table(SCHEMAS[table], rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
    return read_file_stream(outputs.spark, str(inbox), table, files_per_batch=1)


def delete_last_commit(outputs):
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    commits_dir = Path(outputs.path("progress"), "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarts_and_replayed_batches_do_not_change_results(
    spark, awkward_dir, outputs, job
):
    table, static_table = JOBS[job]
    static_inputs = (
        [read_table(spark, awkward_dir, static_table)] if static_table else []
    )
    if static_table == "released_models":
        static_inputs = [read_network(spark, awkward_dir, "patch_best")]
    rows = read_stored_rows(awkward_dir, table)
    baseline_outputs = outputs.part("smooth")
    replay_outputs = outputs.part("bumpy")

    expected = as_dicts(
        job(
            write_inbox_and_stream(baseline_outputs, table, rows),
            *static_inputs,
            baseline_outputs,
        ).caught_up()
    )
    job(
        write_inbox_and_stream(replay_outputs, table, rows[2::3], rows[1::3]),
        *static_inputs,
        replay_outputs,
    ).caught_up()
    delete_last_commit(replay_outputs)
    assert expected
    assert_same_rows(
        job(
            write_inbox_and_stream(replay_outputs, table, [], rows[::3]),
            *static_inputs,
            replay_outputs,
        ).caught_up(),
        expected,
    )


def test_daily_activity(spark, data_dir):
    exact_counts = run_sql(exploration_sql.DAILY_COUNTS, data_dir).rename_columns(
        {"n_observers": "approx_observers"}
    )
    assert_same_rows(backfills.stream_daily_activity(spark, data_dir), exact_counts)


def test_fetch_outcomes(spark, data_dir):
    expected = [
        (
            (
                url,
                "invalid" if decode_png_pixels(response["body"]) is None else "ok",
                response["attempt_id"],
            )
            if response
            else (url, "failed", None)
        )
        for url, response in get_first_successful_attempts(data_dir).items()
    ]
    assert as_tuples(backfills.stream_fetch_outcomes(spark, data_dir)) == sorted(
        expected
    )


def test_late_arriving_attempts_move_url_between_ledgers(outputs):
    for attempt_no, body, ledger in [
        (3, b"", "error"),
        (2, generate_noise_png(), "ok"),
        (1, b"<html>", "error"),
    ]:
        attempt = dict(
            attempt_id=attempt_no,
            url="u",
            attempt_no=attempt_no,
            http_status=200,
            body=body,
        )
        result_df = jobs.route_fetches(
            write_inbox_and_stream(outputs, "fetch_attempts", [attempt]), outputs
        ).caught_up()
        assert as_tuples(result_df, "url", "ledger") == [("u", ledger)]


def test_late_arriving_observation_removes_stale_year_in_running_query(outputs):
    stream_df = write_inbox_and_stream(
        outputs, "observations", [dict(user_id=1, observed_on="2024-05-01")]
    )
    running_job = jobs.track_newcomers(stream_df, outputs, interval="100 milliseconds")
    try:
        running_job.query.processAllAvailable()
        assert as_tuples(running_job.read()) == [(2024, 1)]
        write_inbox_and_stream(
            outputs, "observations", [dict(user_id=1, observed_on="1999-05-01")]
        )
        running_job.query.processAllAvailable()
        assert as_tuples(running_job.read()) == [(1999, 1)]
    finally:
        running_job.query.stop()


def test_url_list_ingestion_is_idempotent(spark, sample_dir, outputs):
    rows = read_stored_rows(sample_dir, "url_lists")
    ledger_df = read_table(spark, sample_dir, "download_ledger")
    result_df = jobs.take_in_lists(
        write_inbox_and_stream(outputs, "url_lists", rows, rows), ledger_df, outputs
    ).caught_up()
    assert_same_rows(
        result_df, as_dicts(backfills.stream_ledger_ingest(spark, sample_dir))
    )


def test_backfill_runs_in_multiple_batches_and_skips_them_on_rerun(
    spark, sample_dir, tmp_path
):
    first_result = as_tuples(
        backfills.stream_confusion_counts(spark, sample_dir, str(tmp_path))
    )
    assert (
        as_tuples(backfills.stream_confusion_counts(spark, sample_dir, str(tmp_path)))
        == first_result
    )
    assert sorted(file.name for file in tmp_path.glob("progress/commits/[0-9]*")) == [
        "0",
        "1",
        "2",
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (backfills.stream_daily_activity, exploration_sql.DAILY_COUNTS),
        (backfills.stream_first_time_observers, backfills_sql.YEARLY_NEW_OBSERVERS),
    ],
    ids=["days", "newcomers"],
)
def test_processes_new_files_even_with_old_modification_times(
    spark, sample_dir, tables, outputs, job, statement
):
    rows = read_stored_rows(sample_dir, "observations")
    data_dir = tables()
    table_dir = Path(data_dir, "observations.parquet")
    table_dir.unlink()
    table_dir.mkdir()
    for age_by_part in ({0: 0}, {1: 0}, {2: 30, 3: 0}):
        for part, age_days in age_by_part.items():
            pq.write_table(
                build_arrow_table(SCHEMAS["observations"], rows[part::4]),
                table_dir / f"{part}.parquet",
            )
            os.utime(
                table_dir / f"{part}.parquet", (time.time() - age_days * 86_400,) * 2
            )
        result_df = job(spark, data_dir, outputs.folder)
        assert_same_rows(
            result_df, run_sql(statement, data_dir).rename_columns(result_df.columns)
        )
