"""Streaming jobs. Each updates a stored table from a streaming DataFrame and resumes from its checkpoint on restart.

No job sets a watermark, because uploads can arrive years late and must still be counted. State is kept per day,
observer, URL or run, never per input row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from fieldmark.functions.geo import is_valid_coordinate, parse_coordinates
from fieldmark.functions.text import trimmed
from fieldmark.kernels.decoding import UNSUPPORTED_FORMAT_MESSAGE
from fieldmark.kernels.networks import Network
from fieldmark.operators import activity, confusion, downloads, epochs, sheets, tracking
from fieldmark.operators.joins import anti_join, lookup_join
from fieldmark.operators.pictures import OK, decode_images
from fieldmark.operators.scoring import with_predictions
from fieldmark.runtime import materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.streaming.live import (
    StreamingTable,
    start_upsert_stream,
    compute_running_totals,
    start,
    start_foreach_batch,
)


def take_in_lists(
    lines: DataFrame, ledger: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Append requested downloads to ``intake_ledger``, skipping those already in it or in the download ledger.

    Batches are deduplicated against the intake ledger itself, so the stream is stateless.
    """
    intake_table = outputs.table("intake_ledger")
    existing_keys = materialize(ledger.select(*downloads.DOWNLOAD_KEY).distinct())

    def append_new_downloads(batch_df: DataFrame, batch_id: int) -> None:
        intake_table.compact()
        # Materialize so the batch size is known and a small batch's keys can filter both ledgers during the scan.
        new_rows = anti_join(
            materialize(batch_df.distinct()), existing_keys, downloads.DOWNLOAD_KEY
        )
        intake_table.append_new(
            new_rows.withColumn("path_source", downloads.source_path()),
            downloads.DOWNLOAD_KEY,
        )

    requested_keys = downloads.parse_url_lists(lines).select(*downloads.DOWNLOAD_KEY)
    return StreamingTable(
        start_foreach_batch(requested_keys, append_new_downloads, outputs, interval),
        intake_table.read,
    )


def track_daily_activity(
    observations: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Upsert each day's exact observation count and approximate distinct observer count into ``daily_activity``."""
    sketches = activity.daily_sketches(observations)
    daily_metrics = sketches.select(
        "day", "n_observations", activity.estimate_distinct_observers(col("observers"))
    )
    return start_upsert_stream(
        daily_metrics, outputs.keyed("daily_activity", ["day"]), outputs, interval
    )


def track_newcomers(
    observations: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Maintain each observer's first active day in ``first_days`` and yearly new observer counts in ``new_observers``.

    Late data can move an observer to a different year, so each batch applies positive and negative deltas. The
    counts are written first, along with their batch ID, so reprocessing a batch is idempotent.
    """
    first_days = outputs.keyed("first_days", ["user_id"])
    yearly_counts = outputs.keyed("new_observers", ["year"])

    def update_observer_counts(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates)
        deltas = activity.new_observers_by_year(updates)
        if first_days.exists():
            previous_counts = activity.new_observers_by_year(
                first_days.find(updates, "first_day")
            )
            deltas = deltas.unionByName(
                previous_counts.withColumn("new_observers", -col("new_observers"))
            )
        net_deltas = deltas.groupBy("year").agg(
            F.sum("new_observers").alias("new_observers")
        )
        yearly_counts.upsert(
            compute_running_totals(yearly_counts, net_deltas, batch_id)
        )
        first_days.upsert(updates)

    query = start_foreach_batch(
        activity.first_days(observations), update_observer_counts, outputs, interval
    )
    return StreamingTable(
        query,
        lambda: yearly_counts.read("new_observers").filter(col("new_observers") > 0),
    )


def route_fetches(
    attempts: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Upsert each URL's fetch outcome into ``ledgers``, setting the ``ledger`` column to ``ok`` or ``error``.

    Both ledgers share one keyed table, so a URL whose outcome changes moves between them in a single upsert.
    Response bodies are validated map-side; only the validation result is shuffled and kept in state.
    """
    content = when(downloads.is_successful_response(), col("body")).alias("content")
    decoded = decode_images(attempts.select("url", "attempt_no", "attempt_id", content))
    response = struct(
        "attempt_no",
        "attempt_id",
        col("verdict").isin(OK, UNSUPPORTED_FORMAT_MESSAGE).alias("is_picture"),
    )
    first_responses = decoded.groupBy("url").agg(
        F.min(when(col("verdict") != "empty", response)).alias("reply")
    )
    is_image = col("reply.is_picture")
    outcomes = first_responses.select(
        "url",
        when(is_image, "ok")
        .when(~is_image, "invalid")
        .otherwise("failed")
        .alias("outcome"),
        "reply.attempt_id",
        when(is_image, "ok").otherwise("error").alias("ledger"),
    )
    return start_upsert_stream(
        outcomes, outputs.keyed("ledgers", ["url"]), outputs, interval
    )


def track_match_rates(
    rows: DataFrame, ledger: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Maintain per-sheet counts of input rows, valid rows and rows with a downloaded photo in ``match_report``.

    The ledger's URLs are materialized once and joined per micro-batch, so skewed keys can be detected and spread out.
    """
    report = outputs.keyed("match_report", ["sheet_file"])
    url_lookup = materialize(
        sheets.get_downloaded_urls(ledger).toDF("image_url").distinct()
    ).withColumn("has_file", lit(True))

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        counts = sheets.count_preparation_stages(
            lookup_join(batch_df, url_lookup, ["image_url"])
        )
        report.upsert(
            sheets.with_match_rate(compute_running_totals(report, counts, batch_id))
        )

    cleaned = rows.withColumns(parse_coordinates()).select(
        "sheet_file",
        is_valid_coordinate().alias("kept"),
        trimmed("image_url").alias("image_url"),
    )
    query = start_foreach_batch(cleaned, update_report, outputs, interval)
    return StreamingTable(query, lambda: report.read().drop("batch_id"))


def classify_arrivals(
    files: DataFrame, network: Network, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Append one row per image to ``predictions``. Partitions other than ``verdict=ok`` hold quarantined rows.

    Spark's file sink commits valid and quarantined rows together, exactly once.
    """
    predictions = with_predictions(files.select("path", "content"), network)
    output_path = outputs.path("predictions")
    writer = (
        predictions.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", output_path)
    )
    reader = outputs.spark.read.schema(predictions.schema)
    return StreamingTable(
        start(writer, outputs, interval), lambda: reader.parquet(output_path)
    )


def track_best_epochs(
    log: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Upsert each run's best and latest monitored score into ``board``."""
    return start_upsert_stream(
        tracking.build_leaderboard(log),
        outputs.keyed("board", ["run_id"]),
        outputs,
        interval,
    )


def track_confusion(
    logits: DataFrame, runs: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingTable:
    """Upsert the confusion matrix counts for each validation pass into ``confusion_counts``.

    Predictions are aggregated before being validated against their run, so even a large run joins only a few rows.
    """
    key = [*epochs.EVAL_PASS_KEY, "true_idx", "pred_idx"]
    run_configs = epochs.get_run_configs(runs).select("run_id", "n_classes")

    def filter_matching_runs(cells: DataFrame) -> DataFrame:
        matched_cells = lookup_join(
            cells, run_configs, run_configs.columns, "left_semi"
        )
        return matched_cells.select(*epochs.EVAL_PASS_KEY, "y", "pred", "n").toDF(
            *key, "n"
        )

    cells = confusion.confusion_cells(
        epochs.get_valid_predictions(logits), epochs.EVAL_PASS_KEY
    )
    return start_upsert_stream(
        cells,
        outputs.keyed("confusion_counts", key),
        outputs,
        interval,
        filter_matching_runs,
    )
