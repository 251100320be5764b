"""Test each SQL-expressible job against its reference query on sample, edge-case and empty datasets."""

import pytest

from fieldmark.plans import (
    backfills,
    backfills_sql,
    datasets,
    datasets_sql,
    downloading,
    downloading_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    regions,
    regions_sql,
    stocktaking,
    stocktaking_sql,
    tabular,
    tabular_sql,
)
from fieldmark.validation import InputError
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    preparation.prepare_observations: preparation_sql.PREPARED_OBSERVATIONS,
    preparation.prepare_training_table: preparation_sql.TRAINING_TABLE,
    preparation.fix_locations: preparation_sql.REPAIRED_LOCATIONS,
    preparation.fix_and_prepare_sheets: preparation_sql.REPAIRED_AND_PREPARED,
    preparation.make_url_label_lists: preparation_sql.URL_LABEL_PAIRS,
    preparation.uncovered_sheet_rows: preparation_sql.UNCOVERED_ROWS,
    preparation.match_report: preparation_sql.MATCH_RATES,
    preparation.sheet_to_dataset_funnel: preparation_sql.COVERAGE_FUNNEL,
    preparation.hybrid_share_by_state_year: preparation_sql.HYBRID_SHARES,
    preparation.label_rule_audit: preparation_sql.LABEL_CLASSIFICATIONS,
    preparation.parse_sheet_dates: preparation_sql.PARSED_DATES,
    preparation.unexpected_target_values: preparation_sql.UNEXPECTED_TARGETS,
    preparation.duplicate_image_urls: preparation_sql.DUPLICATE_PHOTOS,
    downloading.consolidate_and_split_downloads: downloading_sql.CONSOLIDATED_SPLIT,
    downloading.download_dry_run: downloading_sql.LIST_SUMMARIES,
    downloading.per_class_limit: downloading_sql.FIRST_LINES_PER_CLASS,
    downloading.pending_downloads: downloading_sql.PENDING_DOWNLOADS,
    downloading.retry_outcomes: downloading_sql.RETRY_OUTCOMES,
    stocktaking.reconcile_dataset: stocktaking_sql.CLASS_TOTALS,
    stocktaking.missing_and_extra_files: stocktaking_sql.MISSING_AND_EXTRA,
    stocktaking.files_per_split: stocktaking_sql.FOLDER_TOTALS,
    stocktaking.url_name_map: stocktaking_sql.URL_NAMES,
    datasets.list_image_samples: datasets_sql.SAMPLES_WITH_CLASS_INDEX,
    datasets.split_dataset: datasets_sql.CLASS_SPLIT,
    datasets.resplit_with_clear: datasets_sql.REPLACED_SPLIT,
    datasets.repeated_splits: datasets_sql.SPLITS_PER_SEED,
    datasets.sample_weights: datasets_sql.CLASS_WEIGHTS,
    datasets.class_balance: datasets_sql.CLASS_BALANCE,
    tabular.geo_classifier_features: tabular_sql.STANDARDIZED_FEATURES,
    tabular.tabular_vectors: tabular_sql.PHOTO_VECTORS,
    tabular.fusion_samples: tabular_sql.IMAGES_WITH_METADATA,
    tabular.fusion_samples_zero_filled: tabular_sql.IMAGES_WITH_VECTORS,
    evaluation.evaluate_epochs: evaluation_sql.EPOCH_METRICS,
    evaluation.softmax_predictions: evaluation_sql.PREDICTIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORTS,
    evaluation.auroc_with_orientation: evaluation_sql.ORIENTED_AUROC,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISIONS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_METRICS,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.minmax_scores: evaluation_sql.MINMAX_SCORES,
    evaluation.validation_accuracy_by_state: evaluation_sql.ACCURACY_BY_STATE,
    experiments.clean_metric_log: experiments_sql.FINITE_METRICS,
    experiments.run_params: experiments_sql.RUN_PARAMS,
    experiments.best_epoch: experiments_sql.BEST_STEPS,
    experiments.new_best_flags: experiments_sql.IMPROVEMENTS,
    experiments.fold_summary: experiments_sql.EXPERIMENT_SCORES,
    experiments.ema_weight_gap: experiments_sql.EMA_WEIGHT_DISTANCES,
    exploration.yearly_counts_by_state: exploration_sql.YEARLY_COUNTS,
    exploration.southeast_species_counts: exploration_sql.SOUTHEAST_COUNTS,
    exploration.southeast_species_shares: exploration_sql.SPECIES_DISTRIBUTION,
    exploration.main_species_state_shares: exploration_sql.STATE_DISTRIBUTION,
    exploration.state_species_rollup: exploration_sql.ROLLUP_TOTALS,
    exploration.southeast_species_rollup: exploration_sql.SOUTHEAST_ROLLUP_TOTALS,
    exploration.genus_only_name_counts: exploration_sql.GENUS_ONLY_NAMES,
    exploration.common_name_counts: exploration_sql.COMMON_NAMES,
    exploration.daily_activity: exploration_sql.DAILY_COUNTS,
    exploration.yearly_effort: exploration_sql.YEARLY_EFFORT,
    exploration.first_time_observers: exploration_sql.DAILY_NEW_OBSERVERS,
    regions.nearest_centroid: regions_sql.NEAREST_CENTROIDS,
    backfills.stream_ledger_ingest: backfills_sql.NEW_DOWNLOADS,
    backfills.stream_first_time_observers: backfills_sql.YEARLY_NEW_OBSERVERS,
    backfills.stream_match_report: backfills_sql.PHOTO_MATCH_RATES,
    backfills.stream_best_epoch: backfills_sql.LEADERBOARD,
    backfills.stream_confusion_counts: backfills_sql.CONFUSION_COUNTS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, empty_dir, job):
    if job is datasets.split_dataset and data_dir == empty_dir:
        with pytest.raises(InputError, match="no folder data/raw"):
            job(spark, data_dir)
    else:
        assert_same_rows(job(spark, data_dir), run_sql(SQL_BY_JOB[job], data_dir))
