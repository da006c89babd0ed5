"""Reference SQL for the evaluation jobs."""

from propensity.plans.common_sql import (
    VALID_SCORES_CTE,
    unpivot_ctes,
    confusion_columns,
    is_best,
    safe_divide,
    scoring_ctes,
    split,
    sweep_ctes,
)

_MODEL = ["model_name"]
_MODEL_AND_SPLIT = ["model_name", "split_name"]
_TEST_SCORES_CTES = (
    f"{VALID_SCORES_CTE}, tested AS (FROM scores WHERE split_name = 'test')"
)
_TEST_CONTACTS_CTES = f"""{_TEST_SCORES_CTES},
contacts AS (
  SELECT model_name, probability, label, campaign_contacts.*
  FROM tested JOIN campaign_contacts USING (row_id))"""
_SCORED_SPLIT_CTES = f"{split()}, {scoring_ctes('split', 'row_id')}"

CLASSIFICATION_METRICS = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, split_name, count(*) - count(label) AS n_skipped, {confusion_columns(0.5)}
FROM (SELECT score_id, model_name, split_name FROM logged_scores)
LEFT JOIN scores USING (score_id, model_name, split_name) GROUP BY model_name, split_name
"""

LOG_LOSS = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, split_name, count(*) AS n_rows,
  avg(-ln(CASE WHEN label = 1 THEN p ELSE 1 - p END)) AS log_loss
FROM (SELECT *, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM scores) GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
WITH {VALID_SCORES_CTE}, {sweep_ctes("scores", range(10, 96, 5), _MODEL_AND_SPLIT)} FROM swept
"""

THRESHOLD_COMPARISON = f"""
WITH {_TEST_SCORES_CTES}, {sweep_ctes("tested", range(30, 71, 10), _MODEL)}
SELECT * EXCLUDE (tp, fp, tn, fn) FROM swept
"""

BEST_THRESHOLDS = f"""
WITH {_TEST_SCORES_CTES}, {sweep_ctes("tested", range(10, 91, 10), _MODEL)}
SELECT model_name, first(threshold ORDER BY f1 DESC, threshold) AS best_f1_threshold,
  max(f1) AS best_f1, first(threshold ORDER BY recall DESC, threshold) AS best_recall_threshold,
  max(recall) AS best_recall
FROM swept GROUP BY model_name
"""

THRESHOLD_TRADEOFF = f"""
WITH {_TEST_SCORES_CTES}
SELECT model_name, count(*) FILTER (label = 1) AS n_yes,
  count(*) FILTER (probability >= 0.5 AND label = 1) AS tp_05,
  count(*) FILTER (probability >= 0.5 AND label = 0) AS fp_05,
  count(*) FILTER (probability >= 0.3 AND label = 1) AS tp_03,
  count(*) FILTER (probability >= 0.3 AND label = 0) AS fp_03,
  {safe_divide("tp_05", "n_yes")} AS recall_05, {safe_divide("tp_03", "n_yes")} AS recall_03,
  tp_03 - tp_05 AS extra_tp, fp_03 - fp_05 AS extra_fp
FROM tested GROUP BY model_name
"""

VALIDATED_THRESHOLD = f"""
WITH {VALID_SCORES_CTE}, {sweep_ctes("scores", range(1, 61), _MODEL_AND_SPLIT)}
SELECT model_name, threshold, train.f1 AS train_f1, test.f1 AS test_f1,
  max(test.f1) OVER (PARTITION BY model_name) AS best_test_f1, best_test_f1 - test.f1 AS optimism
FROM swept AS train JOIN swept AS test USING (model_name, threshold)
WHERE train.split_name = 'train' AND test.split_name = 'test'
QUALIFY {is_best("train.f1", _MODEL)}
"""

FULL_THRESHOLD_CURVE = f"""
WITH {VALID_SCORES_CTE},
counts AS (
  SELECT DISTINCT model_name, split_name, probability AS threshold,
    (sum(label) OVER from_top)::BIGINT AS tp, (sum(1 - label) OVER from_top)::BIGINT AS fp,
    (sum(1 - label) OVER whole)::BIGINT - fp AS tn, (sum(label) OVER whole)::BIGINT - tp AS fn
  FROM scores
  WINDOW whole AS (PARTITION BY model_name, split_name),
    from_top AS (PARTITION BY model_name, split_name ORDER BY probability DESC))
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy, {safe_divide("tp", "tp + fp")} AS "precision",
  {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
FROM counts
"""

RANKING_QUALITY = f"""
WITH {VALID_SCORES_CTE},
ranked AS (
  SELECT *, (rank() OVER from_bottom + count(*) OVER from_bottom) / 2 AS mid_rank,
    avg(label) OVER (PARTITION BY model_name, split_name ORDER BY probability DESC) AS yes_share
  FROM scores WINDOW from_bottom AS (PARTITION BY model_name, split_name ORDER BY probability))
SELECT model_name, split_name, count(*) FILTER (label = 1) AS n_yes,
  count(*) FILTER (label = 0) AS n_no,
  (sum(mid_rank * label) - n_yes * (n_yes + 1) / 2) / nullif(n_yes * n_no, 0) AS roc_auc,
  avg(yes_share) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY model_name, split_name
"""

BEST_THRESHOLD_BY_BRANCH = f"""
WITH {_TEST_CONTACTS_CTES}, {sweep_ctes("contacts", range(10, 96, 5), ["model_name", "branch_id"])}
SELECT model_name, branch_id, tp + fp + tn + fn AS n_rows, threshold, tp, fp, fn, f1
FROM swept WHERE branch_id IS NOT NULL QUALIFY {is_best("f1", ["model_name", "branch_id"])}
"""

SEGMENT_METRICS = f"""
WITH {_TEST_CONTACTS_CTES}, {unpivot_ctes("contacts", "model_name, probability, label")}
SELECT model_name, feature, coalesce(raw, 'unknown') AS level_name, {confusion_columns(0.3)}
FROM texts GROUP BY model_name, feature, level_name
"""

BUDGET_GAINS = f"""
WITH {VALID_SCORES_CTE},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY model_name, split_name) AS n, row_number() OVER (
    PARTITION BY model_name, split_name ORDER BY probability DESC, score_id) AS place
  FROM scores),
budgets AS (
  SELECT *, place <= (n * budget_pct + 99) // 100 AS called
  FROM (SELECT *, unnest(range(10, 101, 10))::INT AS budget_pct FROM ranked))
SELECT model_name, split_name, budget_pct, count(*) FILTER (called) AS n_calls,
  min(probability) FILTER (called) AS cutoff, count(*) FILTER (called AND label = 1) AS tp,
  tp / n_calls AS "precision", {safe_divide("tp", "sum(label)")} AS recall
FROM budgets GROUP BY model_name, split_name, budget_pct
"""

SPLIT_EVALUATION = f"""
WITH {_SCORED_SPLIT_CTES}, {sweep_ctes("scored", (15, 30, 50), ["split_name"])}
SELECT threshold, metric, max(value) FILTER (split_name = 'train') AS train_value,
  max(value) FILTER (split_name = 'test') AS test_value
FROM swept UNPIVOT (value FOR metric IN (accuracy, "precision", recall, f1)) GROUP BY ALL
"""

THRESHOLD_REPORT = f"""
WITH {_SCORED_SPLIT_CTES}, {sweep_ctes("scored WHERE split_name = 'test'", range(10, 91, 10))}
SELECT *, tp - (SELECT tp FROM swept WHERE threshold = 0.5) AS extra_tp,
  fp - (SELECT fp FROM swept WHERE threshold = 0.5) AS extra_fp,
  {is_best("f1")} AS best_f1, {is_best("recall")} AS best_recall
FROM swept
"""

PREDICTION_SAMPLE = f"""
WITH {_SCORED_SPLIT_CTES}
SELECT row_number() OVER (ORDER BY split_key)::INT AS sample_no, row_id,
  round(scored.probability, 4) AS probability, (scored.probability >= 0.5)::INT AS predicted_05,
  (scored.probability >= 0.3)::INT AS predicted_03, label, predicted_05 = label AS correct
FROM scored WHERE split_name = 'test' ORDER BY split_key LIMIT 15
"""
