"""Jobs that prepare training data from hand-labelled sheets and audit where rows are dropped."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fieldmark import filesystem
from fieldmark.functions.geo import COORDINATE_COLUMNS
from fieldmark.operators import audits, locations, sheets
from fieldmark.operators.joins import with_match_flag
from fieldmark.operators.sheets import SHEET_ROW_KEY, PrepareOptions
from fieldmark.operators.totals import with_grand_total_row
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import (
    create_empty_table,
    read_table_with_inferred_schema,
    read_table,
    get_table_path,
)
from fieldmark.validation import InputError

log = logging.getLogger(__name__)

TRAINING_OPTIONS = PrepareOptions(
    lookup_by="image_url", keep_county=True, cyclic=False, drop_unmatched=True
)


def _read_label_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_sheets")


def create_empty_file_lookup(spark: SparkSession, reason: str) -> DataFrame:
    """Warn that no download ledger can be used, and give the lookup that matches nothing."""
    log.warning("%s, so no row is matched to a file", reason)
    return create_empty_table(spark, "url string, basename string")


def _file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    if not filesystem.exists(spark, get_table_path(data_dir, "download_ledger")):
        return create_empty_file_lookup(
            spark, f"there is no download ledger in {data_dir}"
        )
    try:
        return sheets.get_latest_file_names(
            read_table_with_inferred_schema(spark, data_dir, "download_ledger")
        )
    except InputError as error:
        return create_empty_file_lookup(spark, str(error))


def _export_per_sheet(
    outputs: Outputs, name: str, sheet_rows: DataFrame, all_sheet_rows: DataFrame
) -> None:
    outputs.csv(name, ["sheet_file"]).replace_groups(
        sheet_rows.orderBy(*SHEET_ROW_KEY), all_sheet_rows
    )


def _write_prepared(
    prepared: DataFrame, cleaned: DataFrame, outputs: Outputs
) -> DataFrame:
    report = sheets.with_match_rate(
        with_grand_total_row(sheets.count_preparation_stages(cleaned), "sheet_file")
    )
    run_in_parallel(
        outputs.spark,
        lambda: _export_per_sheet(outputs, "prepared", prepared, cleaned),
        lambda: outputs.export("report", report),
    )
    return prepared


def prepare(
    sheet_rows: DataFrame,
    file_lookup: DataFrame,
    outputs: Outputs,
    options: PrepareOptions,
) -> DataFrame:
    """Clean sheet rows, join them to file names, and write ``prepared`` per sheet along with a ``report``."""
    cleaned = materialize(
        sheets.clean_sheets(sheet_rows, file_lookup, options.lookup_by)
    )
    return _write_prepared(
        sheets.build_prepared_table(cleaned, options), cleaned, outputs
    )


def repair_locations(
    sheet_rows: DataFrame, observations: DataFrame, outputs: Outputs
) -> DataFrame:
    """Overwrite coordinates from the export; write ``location_fixed`` per sheet, ``coverage`` and ``uncovered``."""
    repaired = materialize(locations.with_export_coordinates(sheet_rows, observations))
    run_in_parallel(
        outputs.spark,
        lambda: outputs.export(
            "location_fixed",
            repaired.drop("matched"),
            per=["sheet_file"],
            order=["line_no"],
        ),
        lambda: outputs.export(
            "coverage", with_grand_total_row(locations.coverage(repaired), "sheet_file")
        ),
        lambda: outputs.export("uncovered", locations.uncovered(repaired)),
    )
    return repaired


def write_url_lists(sheet_rows: DataFrame, outputs: Outputs) -> DataFrame:
    """Extract the URL and label from sheet rows and write them per sheet to ``url_lists``."""
    pairs = sheets.extract_url_label_pairs(sheet_rows)
    outputs.csv("url_lists", ["sheet_file"]).replace_groups(
        pairs.orderBy(*SHEET_ROW_KEY).drop("line_no"), sheet_rows
    )
    return pairs


def prepare_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: PrepareOptions = PrepareOptions(),
) -> DataFrame:
    """Clean the label sheets, add calendar features and a binary label, and look up each row's downloaded file.

    Returns the rows with valid coordinates and writes them to ``prepared``, one CSV folder per sheet (header only if
    no rows remain). ``report`` counts the rows read, kept and matched. If the ledger is missing or invalid, the job
    logs a warning and leaves all rows unmatched.
    """
    outputs = Outputs(spark, out_dir, "prepare_observations")
    return prepare(
        read_table_with_inferred_schema(spark, data_dir, "label_sheets"),
        _file_names(spark, data_dir),
        outputs,
        options,
    )


def prepare_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare only the rows whose photo has been downloaded, with the county and without cyclic features.

    Files are looked up by photo URL. ``report`` gives the match rate before the unmatched rows are dropped.
    """
    outputs = Outputs(spark, out_dir, "prepare_training_table")
    return prepare(
        read_table_with_inferred_schema(spark, data_dir, "label_sheets"),
        _file_names(spark, data_dir),
        outputs,
        TRAINING_OPTIONS,
    )


def fix_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace coordinates corrupted by spreadsheet software with those from the platform export.

    Returns every sheet row; rows missing from the exports get null coordinates and ``matched`` set to false. Writes
    ``location_fixed`` per sheet, each sheet's ``coverage``, and the ``uncovered`` rows.
    """
    observations = read_table(spark, data_dir, "observations")
    return repair_locations(
        _read_label_sheets(spark, data_dir),
        observations,
        Outputs(spark, out_dir, "fix_locations"),
    )


def fix_and_prepare_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair, clean and label the sheets and join them to file names in one job, without intermediate CSV files.

    Returns the rows with valid export coordinates and writes them to ``prepared`` along with a ``report``.
    """
    observations = read_table(spark, data_dir, "observations")
    repaired = materialize(
        locations.with_export_coordinates(
            _read_label_sheets(spark, data_dir), observations
        )
    )
    columns = (
        *SHEET_ROW_KEY,
        "observed_date",
        *COORDINATE_COLUMNS,
        "place_state_name",
        "image_url",
        "binary_label",
        "basename",
    )
    cleaned = sheets.clean_sheets(repaired, _file_names(spark, data_dir), "image_url")
    cleaned = materialize(cleaned.select(*columns, "matched", "kept", "has_file"))
    outputs = Outputs(spark, out_dir, "fix_and_prepare_sheets")
    return _write_prepared(cleaned.filter("kept").select(*columns), cleaned, outputs)


def make_url_label_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each sheet's complete rows to the two-column list that the downloader expects.

    Rows with a null in any column are dropped. Writes ``url_lists``, one CSV folder per sheet, and returns the rows.
    """
    outputs = Outputs(spark, out_dir, "make_url_label_lists")
    return write_url_lists(
        read_table_with_inferred_schema(spark, data_dir, "label_sheets"), outputs
    )


def uncovered_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with no matching observation in the exports, along with their sheet's coverage.

    These observations need to be re-exported. URLs must match exactly, including whitespace.
    """
    sheet_rows = _read_label_sheets(spark, data_dir).select(
        *SHEET_ROW_KEY, "url", "tipo"
    )
    exported_urls = read_table(spark, data_dir, "observations").select("url")
    return locations.uncovered(
        materialize(with_match_flag(sheet_rows, exported_urls, "matched"))
    )


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare download ledger match rates for two join keys: the observation URL and the photo URL.

    Returns counts of rows read, kept and matched per sheet, plus a grand total row with a null ``sheet_file``.
    """
    return sheets.compute_match_rates_by_key(
        _read_label_sheets(spark, data_dir),
        read_table(spark, data_dir, "download_ledger"),
    )


def sheet_to_dataset_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each sheet that remain after each pipeline stage, up to the train and val splits.

    The stages are: found in an export, valid export coordinates, photo URL present, photo stored, photo in a split.
    """
    observations, files = (
        read_table(spark, data_dir, name) for name in ("observations", "image_files")
    )
    return locations.compute_coverage_funnel(
        _read_label_sheets(spark, data_dir), observations, files
    )


def hybrid_share_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of labelled observations that are hybrids, by state and year.

    Only rows with valid coordinates, a state and a parseable date are included.
    """
    return sheets.compute_hybrid_shares(_read_label_sheets(spark, data_dir))


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the raw labels that the download, preparation and reconciliation rules classify differently.

    Returns one row per raw label with its count and each rule's class. Mismatches explain photos that appear misfiled.
    """
    return audits.label_readings(_read_label_sheets(spark, data_dir))


def parse_sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string with the lenient, day-first and strict parsers.

    Preparation, the tabular classifier and fusion each use one of these parsers, so this shows which rows each loses.
    """
    return audits.date_readings(_read_label_sheets(spark, data_dir))


def unexpected_target_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List the labels that are invalid for the tabular classifier; with ``strict``, raise if there are any.

    Returns one row per label other than exactly ``H`` or ``N-H``, with its counts and first occurrence.
    """
    invalid_labels = audits.unexpected_targets(_read_label_sheets(spark, data_dir))
    if strict:
        audits.refuse_unexpected_targets(invalid_labels)
    return invalid_labels


def duplicate_image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate photo URLs within each sheet.

    Returns one row per sheet and photo URL, with its row count in that sheet and across all sheets.
    """
    return audits.repeated_photos(_read_label_sheets(spark, data_dir))
