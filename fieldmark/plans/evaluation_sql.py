"""DuckDB reference queries for the ``evaluation`` jobs."""

from fieldmark.plans.common_sql import FIRST_SHEET_ROWS, trim

_EVAL_PASS_KEY = "run_id, epoch, model_variant"

_OUTPUTS_CTE = """
    WITH finite AS (
        SELECT *, [exp(x - list_max(logits)) FOR x IN logits::DOUBLE[]] AS powers,
               (list_position(logits, list_max(logits)) - 1)::INT AS pred
        FROM val_logits WHERE len(logits) > 0 AND len([x FOR x IN logits IF isfinite(x)]) = len(logits)),
    outputs AS (SELECT *, [x / list_sum(powers) FOR x IN powers] AS probs FROM finite)"""

SAMPLES_CTE = f"""{_OUTPUTS_CTE},
    samples AS (
        SELECT *, len(class_names)::INT AS n_classes,
               coalesce(CASE WHEN pos_class IS NOT NULL THEN list_position(class_names, pos_class) END,
                        n_classes) - 1 AS pos_idx,
               probs[pos_idx + 1] AS score, y = pos_idx AS positive
        FROM outputs JOIN training_runs USING (run_id)
        WHERE len(logits) = len(class_names) AND y >= 0 AND y < len(class_names))"""

_CLASS_METRICS_CTE = f"""
    one_against_rest AS (SELECT *, unnest(range(n_classes))::INT AS class_idx FROM samples),
    classes AS (
        SELECT {_EVAL_PASS_KEY}, class_idx, count(*) FILTER (y = class_idx) AS support,
               count(*) FILTER (pred = class_idx) AS predicted, count(*) FILTER (y = class_idx AND y = pred) AS hits,
               hits / greatest(predicted, 1) AS precision, hits / greatest(support, 1) AS recall,
               2 * hits / greatest(support + predicted, 1) AS f1, avg((y = pred)::INT) AS accuracy
        FROM one_against_rest GROUP BY {_EVAL_PASS_KEY}, class_idx)"""

_AUROC_CTE = f"""
    pairs AS (
        SELECT {_EVAL_PASS_KEY}, avg((sign(one.score - other.score) + 1) / 2) AS auroc_direct
        FROM samples AS one JOIN samples AS other USING ({_EVAL_PASS_KEY})
        WHERE one.positive AND NOT other.positive GROUP BY ALL),
    areas AS (
        SELECT *, coalesce(auroc_direct < 0.5, FALSE) AS flipped, greatest(auroc_direct, 1 - auroc_direct) AS auroc
        FROM (SELECT {_EVAL_PASS_KEY}, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative
              FROM samples GROUP BY ALL)
        LEFT JOIN pairs USING ({_EVAL_PASS_KEY}))"""


def _threshold_metrics_cte(scores_table: str) -> str:
    return f"""
    decisions AS (
        SELECT {_EVAL_PASS_KEY}, threshold_pct,
               count(*) FILTER (positive AND says_yes) AS tp, count(*) FILTER (NOT positive AND says_yes) AS fp,
               count(*) FILTER (positive AND NOT says_yes) AS fn, count(*) - tp - fp - fn AS tn,
               list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS macro_f1
        FROM (SELECT *, score >= threshold_pct / 100 AS says_yes
              FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM {scores_table}))
        GROUP BY {_EVAL_PASS_KEY}, threshold_pct)"""


PREDICTIONS = f"""{_OUTPUTS_CTE}
    SELECT {_EVAL_PASS_KEY}, sample_no, probs, pred AS pred_idx, list_max(probs) AS confidence,
           coalesce(class_names[pred + 1], pred::VARCHAR) AS pred_label
    FROM outputs LEFT JOIN training_runs USING (run_id)"""

CONFUSION_MATRICES = f"""{SAMPLES_CTE}, {_CLASS_METRICS_CTE}
    SELECT {_EVAL_PASS_KEY}, class_idx AS true_idx, pred_idx, count(*) FILTER (y = class_idx AND pred = pred_idx) AS n
    FROM (SELECT *, unnest(range(n_classes))::INT AS pred_idx FROM one_against_rest) GROUP BY ALL"""

CLASSIFICATION_REPORTS = f"""{SAMPLES_CTE}, {_CLASS_METRICS_CTE}
    SELECT {_EVAL_PASS_KEY}, class_idx::VARCHAR AS entry, precision, recall, f1, support, accuracy FROM classes
    UNION ALL
    SELECT {_EVAL_PASS_KEY}, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
    FROM classes WHERE support + predicted > 0 GROUP BY {_EVAL_PASS_KEY}
    UNION ALL
    SELECT {_EVAL_PASS_KEY}, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY {_EVAL_PASS_KEY}"""

ORIENTED_AUROC = f"{SAMPLES_CTE}, {_AUROC_CTE} SELECT * FROM areas"

AVERAGE_PRECISIONS = f"""{SAMPLES_CTE}, {_CLASS_METRICS_CTE},
    ranked AS (
        SELECT *, avg((y = class_idx)::INT) OVER (
            PARTITION BY {_EVAL_PASS_KEY}, class_idx ORDER BY probs[class_idx + 1] DESC) AS precision_here
        FROM one_against_rest)
    SELECT *, avg(average_precision) OVER (PARTITION BY {_EVAL_PASS_KEY}) AS macro_average_precision
    FROM (SELECT {_EVAL_PASS_KEY}, class_idx, count(*) FILTER (y = class_idx) AS n_positive,
                 coalesce(avg(precision_here) FILTER (y = class_idx), 0) AS average_precision
          FROM ranked GROUP BY ALL)"""

THRESHOLD_METRICS = (
    f"{SAMPLES_CTE}, {_threshold_metrics_cte('samples')} SELECT * FROM decisions"
)

BEST_THRESHOLDS = f"""{SAMPLES_CTE}, {_AUROC_CTE},
    turned AS (
        SELECT {_EVAL_PASS_KEY}, positive, CASE WHEN flipped THEN 1 - score ELSE score END AS score
        FROM samples JOIN areas USING ({_EVAL_PASS_KEY})), {_threshold_metrics_cte('turned')}
    SELECT {_EVAL_PASS_KEY}, flipped, max(macro_f1) FILTER (threshold_pct = 50) AS f1_at_half, best_f1,
           CASE WHEN best_f1 > 0 THEN min(threshold_pct / 100) FILTER (macro_f1 >= best_f1 - 1e-12)
                ELSE 0.5 END AS best_threshold
    FROM (SELECT *, max(macro_f1) OVER (PARTITION BY {_EVAL_PASS_KEY}) AS best_f1 FROM decisions) JOIN areas USING ({_EVAL_PASS_KEY})
    GROUP BY {_EVAL_PASS_KEY}, flipped, best_f1"""

EPOCH_METRICS = f"""{SAMPLES_CTE}, {_CLASS_METRICS_CTE}, {_AUROC_CTE},
    batches AS (
        SELECT {_EVAL_PASS_KEY}, avg(ln(list_sum(powers)) + (list_max(logits)::DOUBLE - logits[y + 1])) AS loss
        FROM samples GROUP BY {_EVAL_PASS_KEY}, floor(sample_no / greatest(8, coalesce(batch_size, 32) // 2))),
    losses AS (SELECT {_EVAL_PASS_KEY}, avg(loss) AS loss FROM batches GROUP BY ALL),
    rates AS (
        SELECT {_EVAL_PASS_KEY}, count(*) AS n, 100 * avg((y = pred)::INT) AS accuracy_pct,
               avg((pred = pos_idx)::INT) AS pred_pos_rate
        FROM samples GROUP BY ALL),
    agreement AS (
        SELECT {_EVAL_PASS_KEY}, avg(recall) FILTER (support > 0) AS balanced_accuracy,
               sum(hits) * sum(support) - sum(support * predicted) AS covariance,
               (sum(support) ** 2 - sum(support ** 2)) * (sum(support) ** 2 - sum(predicted ** 2)) AS variances
        FROM classes GROUP BY ALL)
    SELECT {_EVAL_PASS_KEY}, n, loss, accuracy_pct, balanced_accuracy,
           CASE WHEN variances > 0 THEN covariance / sqrt(variances) ELSE 0 END AS mcc, pred_pos_rate, auroc
    FROM rates JOIN losses USING ({_EVAL_PASS_KEY}) JOIN agreement USING ({_EVAL_PASS_KEY}) JOIN areas USING ({_EVAL_PASS_KEY})"""

MINMAX_SCORES = f"""
    SELECT *, (raw_score - min(raw_score) OVER pass)
              / (max(raw_score) OVER pass - min(raw_score) OVER pass + 1e-9) AS scaled_score
    FROM (SELECT {_EVAL_PASS_KEY}, sample_no, logits[2]::DOUBLE - logits[1]::DOUBLE AS raw_score
          FROM val_logits WHERE len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]))
    WINDOW pass AS (PARTITION BY {_EVAL_PASS_KEY})"""

ACCURACY_BY_STATE = f"""{SAMPLES_CTE}, {_CLASS_METRICS_CTE},
    best AS (
        SELECT {_EVAL_PASS_KEY} FROM classes WHERE model_variant = 'ema' AND support > 0 GROUP BY {_EVAL_PASS_KEY}
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(avg(recall), 9) DESC, epoch) = 1)
    SELECT run_id, coalesce(nullif({trim('place_state_name')}, ''), 'unknown') AS state, epoch, count(*) AS n,
           count(*) FILTER (y = pred) AS n_correct, n_correct / n AS accuracy
    FROM samples JOIN best USING ({_EVAL_PASS_KEY}) LEFT JOIN {FIRST_SHEET_ROWS} ON basename = name GROUP BY 1, 2, 3"""
