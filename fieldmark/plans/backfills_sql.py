"""DuckDB reference queries for the final output of the streaming backfills that produce exact results."""

from fieldmark.plans.downloading_sql import LISTED_PHOTOS
from fieldmark.plans.evaluation_sql import SAMPLES_CTE
from fieldmark.plans.experiments_sql import FINITE_METRICS
from fieldmark.plans.exploration_sql import FIRST_OBSERVATION_DATES
from fieldmark.plans.preparation_sql import MATCH_RATES

NEW_DOWNLOADS = f"""
    SELECT DISTINCT url, source, binary_label, path_source
    FROM {LISTED_PHOTOS} ANTI JOIN download_ledger USING (url, source, binary_label)"""

YEARLY_NEW_OBSERVERS = f"SELECT year(first_day)::INT AS year, count(*) AS new_observers FROM {FIRST_OBSERVATION_DATES} GROUP BY 1"

PHOTO_MATCH_RATES = f"""
    SELECT sheet_file, rows_in, rows_kept, matched_by_image_url AS rows_matched, image_url_rate AS match_rate
    FROM ({MATCH_RATES}) WHERE sheet_file IS NOT NULL"""

LEADERBOARD = f"""
    SELECT run_id, first(step ORDER BY value DESC, step) AS best_step, max(value) AS best_value,
           max(step) AS last_step, last(value ORDER BY step, logged_at, value) AS last_value
    FROM ({FINITE_METRICS}) WHERE metric = 'bal_acc_ema' GROUP BY run_id"""

CONFUSION_COUNTS = f"""{SAMPLES_CTE}
    SELECT run_id, epoch, model_variant, y AS true_idx, pred AS pred_idx, count(*) AS n FROM samples GROUP BY ALL"""
