"""Test that jobs reading stored tables detect missing columns and missing download ledgers."""

import pyarrow.parquet as pq
import pytest

from fieldmark.plans import downloading, preparation, preparation_sql, tabular
from fieldmark.sources.tables import SCHEMAS, get_table_path
from fieldmark.validation import InputError
from tests.support import as_dicts, assert_same_rows, run_sql


@pytest.fixture
def lacking(awkward_dir, tmp_path):
    """Return a function that copies the edge-case dataset, dropping the given columns or, if none, the whole table."""

    def copy_dataset_without(table_name, *columns):
        for name in SCHEMAS:
            arrow_table = pq.read_table(get_table_path(awkward_dir, name))
            if name != table_name:
                pq.write_table(arrow_table, get_table_path(str(tmp_path), name))
            elif columns:
                pq.write_table(
                    arrow_table.drop_columns(columns),
                    get_table_path(str(tmp_path), name),
                )
        return str(tmp_path)

    return copy_dataset_without


@pytest.mark.parametrize(
    "job, named",
    [
        (preparation.prepare_observations, "latitude, image_url, tipo"),
        (preparation.prepare_training_table, "latitude, image_url, tipo"),
        (preparation.make_url_label_lists, "image_url, tipo"),
        (downloading.download_from_prepared, "image_url, tipo"),
        (tabular.tabular_vectors, "image_url"),
    ],
)
def test_error_lists_missing_sheet_columns(spark, lacking, job, named):
    with pytest.raises(InputError, match=f"missing required columns: {named}$"):
        job(spark, lacking("label_sheets", "latitude", "image_url", "tipo"))


def test_county_column_is_optional(spark, awkward_dir, lacking):
    expected = run_sql(preparation_sql.TRAINING_TABLE, awkward_dir).drop_columns(
        "place_county_name"
    )
    assert_same_rows(
        preparation.prepare_training_table(
            spark, lacking("label_sheets", "place_county_name")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "columns, warning",
    [((), "no download ledger"), (("path_source",), "columns: path_source")],
)
def test_missing_or_invalid_ledger_warns_and_matches_no_rows(
    spark, awkward_dir, lacking, caplog, columns, warning
):
    expected = as_dicts(run_sql(preparation_sql.PREPARED_OBSERVATIONS, awkward_dir))
    prepared_df = preparation.prepare_observations(
        spark, lacking("download_ledger", *columns)
    )
    assert_same_rows(prepared_df, [row | {"basename": None} for row in expected])
    assert warning in caplog.text
