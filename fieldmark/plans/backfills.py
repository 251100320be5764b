"""Backfills that replay entire stored tables through the streaming jobs in micro-batches.

Rerunning with the same ``out_dir`` resumes from the checkpoint. To process a live directory instead,
pass ``inbox.read_file_stream`` to the job in ``fieldmark.streaming.jobs``.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.functions.geo import COORDINATE_COLUMNS
from fieldmark.operators.epochs import EVAL_PASS_KEY
from fieldmark.operators.pictures import accepted
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.models import BEST_MODEL_NAME, read_network
from fieldmark.sources.tables import read_table
from fieldmark.streaming import jobs
from fieldmark.streaming.inbox import replay_table

_VISIT_COLUMNS = ("observed_on", "user_id")


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest download requests from incoming URL lists, skipping duplicates and those already in a ledger.

    Returns ``intake_ledger``, with one row per URL, source and class.
    """
    outputs = Outputs(spark, out_dir, "stream_ledger_ingest")
    url_entries = replay_table(
        data_dir, "url_lists", ("list_file", "line_no", "url", "label"), outputs
    )
    return jobs.take_in_lists(
        url_entries, read_table(spark, data_dir, "download_ledger"), outputs
    ).caught_up()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily observation and observer counts, with no cutoff for late-arriving data.

    Returns ``daily_activity``. Observation counts are exact and observer counts are approximate.
    """
    outputs = Outputs(spark, out_dir, "stream_daily_activity")
    return jobs.track_daily_activity(
        replay_table(data_dir, "observations", _VISIT_COLUMNS, outputs), outputs
    ).caught_up()


def stream_first_time_observers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain yearly counts of first-time observers, correcting earlier years when late data arrives.

    Returns ``new_observers``, with one row per year that has a first-time observer.
    """
    outputs = Outputs(spark, out_dir, "stream_first_time_observers")
    return jobs.track_newcomers(
        replay_table(data_dir, "observations", _VISIT_COLUMNS, outputs), outputs
    ).caught_up()


def stream_fetch_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route each URL to the ok or error ledger, handling out-of-order fetch attempts.

    Returns each URL's outcome (ok, invalid or failed) and the attempt that determined it.
    """
    outputs = Outputs(spark, out_dir, "stream_fetch_outcomes")
    attempts = replay_table(
        data_dir,
        "fetch_attempts",
        ("attempt_id", "url", "attempt_no", "http_status", "body"),
        outputs,
    )
    return jobs.route_fetches(attempts, outputs).caught_up().drop("ledger")


def stream_match_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each label sheet's match rate against downloaded photos as newly labelled rows arrive.

    Returns ``match_report``, with the input, kept and matched row counts per sheet.
    """
    outputs = Outputs(spark, out_dir, "stream_match_report")
    label_sheets = replay_table(
        data_dir,
        "label_sheets",
        ("sheet_file", *COORDINATE_COLUMNS, "image_url"),
        outputs,
    )
    return jobs.track_match_rates(
        label_sheets, read_table(spark, data_dir, "download_ledger"), outputs
    ).caught_up()


def stream_predict_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = BEST_MODEL_NAME,
) -> DataFrame:
    """Classify each image once, as it arrives in the image store.

    Returns ``predictions``. Invalid files are quarantined and do not fail the stream.
    """
    outputs = Outputs(spark, out_dir, "stream_predict_images")
    network = read_network(spark, data_dir, model)
    files = replay_table(data_dir, "image_files", ("path", "content"), outputs)
    return accepted(jobs.classify_arrivals(files, network, outputs).caught_up()).drop(
        "verdict"
    )


def stream_best_epoch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of each run's best and latest score as metrics are logged.

    Returns ``board``, with one row per run that has logged a finite value of the monitored metric.
    """
    outputs = Outputs(spark, out_dir, "stream_best_epoch")
    metric_log = replay_table(
        data_dir,
        "metric_log",
        ("run_id", "step", "metric", "raw_value", "logged_at"),
        outputs,
    )
    return jobs.track_best_epochs(metric_log, outputs).caught_up()


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the confusion matrix of each evaluation pass incrementally as its logits arrive.

    Returns ``confusion_counts``, with one row per pass and observed (true, predicted) class pair.
    """
    outputs = Outputs(spark, out_dir, "stream_confusion_counts")
    logits = replay_table(
        data_dir, "val_logits", (*EVAL_PASS_KEY, "y", "logits"), outputs
    )
    return jobs.track_confusion(
        logits, read_table(spark, data_dir, "training_runs"), outputs
    ).caught_up()
