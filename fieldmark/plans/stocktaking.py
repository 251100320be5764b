"""Jobs that reconcile stored photos against the label sheets. They only read paths and never modify images."""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.functions.labels import RECONCILE_RULE
from fieldmark.operators import reconciliation
from fieldmark.operators.downloads import extract_sheet_photos
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sinks.outputs import Outputs
from fieldmark.sources.tables import read_table


def _read_sheets_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "label_sheets"), read_table(
        spark, data_dir, "image_files"
    )


def _export_discrepancies(discrepancies: DataFrame, outputs: Outputs) -> None:
    outputs.export(
        "problems", discrepancies, per=["problem", "class_name"], order=["name"]
    )


def _export_orphans(inventory: DataFrame, outputs: Outputs) -> None:
    outputs.export(
        "extra_by_split",
        reconciliation.find_orphan_files(inventory),
        per=["split", "class_name"],
        order=["name"],
    )


def reconcile(sheet_rows: DataFrame, files: DataFrame, outputs: Outputs) -> DataFrame:
    """Return totals per class and write ``problems``, ``extra_by_split``, ``folder_counts`` and ``url_names``."""
    inventory = materialize(reconciliation.build_inventory(sheet_rows, files))
    run_in_parallel(
        outputs.spark,
        lambda: _export_discrepancies(reconciliation.problems(inventory), outputs),
        lambda: _export_orphans(inventory, outputs),
        lambda: outputs.export(
            "folder_counts", reconciliation.count_by_folder(inventory)
        ),
        lambda: outputs.export(
            "url_names", extract_sheet_photos(sheet_rows, RECONCILE_RULE)
        ),
    )
    return reconciliation.count_by_class(inventory)


def reconcile_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count matched, missing and extra photos per class, and write all detail reports.

    The raw, train and val splits are counted together. The reports are ``problems``, ``extra_by_split``,
    ``folder_counts`` and ``url_names``.
    """
    return reconcile(
        *_read_sheets_and_files(spark, data_dir),
        Outputs(spark, out_dir, "reconcile_dataset")
    )


def missing_and_extra_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List missing photos that need to be downloaded again and extra photos that no sheet references.

    Writes ``problems``, sorted by name. A photo in the wrong class is missing from one class and extra in the other.
    """
    discrepancies = materialize(
        reconciliation.problems(
            reconciliation.build_inventory(*_read_sheets_and_files(spark, data_dir))
        )
    )
    _export_discrepancies(
        discrepancies, Outputs(spark, out_dir, "missing_and_extra_files")
    )
    return discrepancies


def files_per_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count total and orphan files in each split and class folder, and list the orphan files.

    An orphan file is one that no sheet references under its class. These are written to ``extra_by_split``.
    """
    inventory = materialize(
        reconciliation.build_inventory(*_read_sheets_and_files(spark, data_dir)).filter(
            "on_disk"
        )
    )
    _export_orphans(inventory, Outputs(spark, out_dir, "files_per_split"))
    return reconciliation.count_by_folder(inventory)


def url_name_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each hashed file name to its source URL, since the hash is not reversible.

    Returns one row per photo URL and class, and writes the rows to ``url_names``.
    """
    photos = extract_sheet_photos(
        read_table(spark, data_dir, "label_sheets"), RECONCILE_RULE
    )
    Outputs(spark, out_dir, "url_name_map").export("url_names", photos)
    return photos
