"""Tests that the logged epoch metrics match the results of the individual metric jobs."""

import math

import pytest

from fieldmark.plans import evaluation, evaluation_sql
from tests.support import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    run_sql,
    read_stored_rows,
)

METRIC_NAME_TEMPLATES = {
    evaluation_sql.BEST_THRESHOLDS: {
        "f1_at_half": "{model_variant}_f1_macro",
        "best_threshold": "{model_variant}_best_threshold",
        "flipped": "{model_variant}_orientation_flipped",
    },
    evaluation_sql.AVERAGE_PRECISIONS: {
        "macro_average_precision": "pr_auc_{model_variant}_macro"
    },
    f"FROM ({evaluation_sql.CLASSIFICATION_REPORTS}) WHERE entry NOT IN ('macro', 'weighted')": {
        "precision": "prec_{model_variant}_c{entry}",
        "recall": "rec_{model_variant}_c{entry}",
        "f1": "f1_{model_variant}_c{entry}",
    },
    f"FROM ({evaluation_sql.CONFUSION_MATRICES}) WHERE model_variant = 'ema'": {
        "n": "cm_ema_{true_idx}_{pred_idx}"
    },
}


def test_logged_metrics_are_complete_unique_and_finite(spark, awkward_dir, outputs):
    evaluation.evaluate_epochs(spark, awkward_dir, outputs.folder)
    rows = as_tuples(
        outputs.table("metrics").read(), "run_id", "step", "metric", "value"
    )
    metrics = {row[:3]: row[3] for row in rows}
    assert len(metrics) == len(rows) and all(map(math.isfinite, metrics.values()))
    for query, templates in METRIC_NAME_TEMPLATES.items():
        for row in as_dicts(run_sql(query, awkward_dir)):
            for column, template in templates.items():
                assert metrics[
                    row["run_id"], row["epoch"], template.format(**row)
                ] == pytest.approx(float(row[column]))


def test_incremental_run_logs_only_new_epochs(spark, sample_dir, tables, outputs):
    first_epoch_rows = [
        row for row in read_stored_rows(sample_dir, "val_logits") if row["epoch"] == 1
    ]
    first_epoch_dir = tables(
        val_logits=first_epoch_rows,
        training_runs=read_stored_rows(sample_dir, "training_runs"),
    )
    evaluation.evaluate_epochs(spark, first_epoch_dir, outputs.folder)
    metrics_df = evaluation.evaluate_epochs(spark, sample_dir, outputs.folder)
    assert_same_rows(metrics_df, run_sql(evaluation_sql.EPOCH_METRICS, sample_dir))
    assert (
        spark.read.parquet(outputs.table("metrics").folders()[1])
        .filter("step = 1")
        .isEmpty()
    )
