"""DuckDB reference queries for the ``experiments`` jobs."""

from fieldmark.plans.common_sql import number

FINITE_METRICS = f"""
    SELECT run_id, step, metric, {number('raw_value')} AS value, logged_at FROM metric_log WHERE value IS NOT NULL"""

_STEP_SCORES = f"""(
    SELECT run_id, step, max(coalesce({number('raw_value')}, -1)) AS value
    FROM metric_log WHERE metric = 'bal_acc_ema' GROUP BY ALL)"""

BEST_STEPS = f"""
    SELECT run_id, first(step ORDER BY value DESC, step) FILTER (value > -1) AS best_step,
           greatest(max(value), -1) AS best_value, count(*) AS n_steps
    FROM {_STEP_SCORES} GROUP BY run_id"""

IMPROVEMENTS = f"""
    SELECT *, value > best_before AS is_new_best
    FROM (SELECT *, (SELECT greatest(coalesce(max(value), -1), -1) FROM {_STEP_SCORES} AS earlier
                     WHERE earlier.run_id = here.run_id AND earlier.step < here.step) AS best_before
          FROM {_STEP_SCORES} AS here)"""

EXPERIMENT_SCORES = f"""
    WITH scores AS (
        SELECT run_id, max(value) AS score FROM ({FINITE_METRICS}) WHERE metric = 'bal_acc_ema' GROUP BY run_id),
    folds AS (
        SELECT *, model || '-' || regexp_extract(data_dir, '([^/]*)/*$', 1) || '-cv' || cv_splits AS cv_group
        FROM training_runs JOIN scores USING (run_id) WHERE cv_splits > 1 AND cv_fold BETWEEN 0 AND cv_splits - 1
        QUALIFY row_number() OVER (PARTITION BY cv_group, cv_fold ORDER BY started_at DESC, run_id DESC) = 1)
    SELECT cv_group, count(*)::INT AS n_folds, count(*) = max(cv_splits) AS complete,
           round(avg(score), 9) AS mean_score, round(stddev_pop(score), 9) AS std_score
    FROM folds GROUP BY cv_group"""

RUN_PARAMS = """
    WITH texts AS (
        SELECT run_id, model, data_dir, pos_class, aug_preset, fusion_glob, 'bal_acc_ema' AS monitor_metric
        FROM training_runs),
    numbers AS (
        SELECT run_id, epochs, batch_size, lr, weight_decay, ema_decay,
               CASE WHEN fusion_glob <> '' THEN 0 ELSE mixup END AS mixup,
               CASE WHEN cv_splits > 1 THEN cv_splits END AS cv_splits,
               CASE WHEN cv_splits > 1 THEN cv_fold END AS cv_fold
        FROM training_runs)
    SELECT * FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE run_id) INTO NAME name VALUE text_value)
    UNION ALL BY NAME
    SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE run_id) INTO NAME name VALUE number_value)"""

EMA_WEIGHT_DISTANCES = """
    WITH usable AS (
        SELECT * FROM checkpoint_tensors
        WHERE len(weights) > 0 AND len([x FOR x IN weights IF isfinite(x)]) = len(weights)),
    entries AS (
        SELECT run_id, epoch, tensor, unnest(plain.weights)::DOUBLE - unnest(averaged.weights)::DOUBLE AS difference
        FROM usable AS plain JOIN usable AS averaged USING (run_id, epoch, tensor)
        WHERE plain.model_variant = 'base' AND averaged.model_variant = 'ema'
          AND len(plain.weights) = len(averaged.weights)),
    gaps AS (SELECT run_id, epoch, tensor, avg(abs(difference)) AS gap FROM entries GROUP BY ALL)
    SELECT run_id, epoch, count(gap) AS n_tensors, coalesce(avg(gap), 0) AS mean_gap
    FROM (SELECT DISTINCT run_id, epoch FROM checkpoint_tensors) LEFT JOIN gaps USING (run_id, epoch) GROUP BY ALL"""
