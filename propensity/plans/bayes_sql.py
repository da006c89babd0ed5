"""Reference SQL for the naive Bayes jobs."""

from collections.abc import Sequence

from propensity.plans.common_sql import (
    EXTENDED_NUMERIC_FEATURES,
    EXTENDED_CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    CATEGORICAL_FEATURES,
    confusion_columns,
    is_best,
    preprocessing_ctes,
    split,
    sweep_ctes,
)


def bayes_ctes(
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> str:
    """Build the ``parameters`` and per-row ``evidence`` and ``posteriors`` CTEs from ``split``."""
    return f"""{preprocessing_ctes(True, numeric_cols, categorical_cols)},
    priors AS (
      SELECT trial, y AS class_y, count(*) / sum(count(*)) OVER (PARTITION BY trial) AS prior
      FROM split WHERE split_name = 'train' GROUP BY trial, y),
    gaussians AS (
      SELECT trial, y AS class_y, term_no, feature, level_name,
        avg(x) AS mean_value, var_pop(x) + 1e-6 AS var_value
      FROM scaled JOIN terms USING (trial, feature) WHERE split_name = 'train' GROUP BY ALL),
    rates AS (
      SELECT trial, y AS class_y, term_no, feature, level_name,
        (count(*) FILTER (filled = level_name) + 1) / (count(*) + 2) AS rate
      FROM filled_texts JOIN terms USING (trial, feature) WHERE split_name = 'train' GROUP BY ALL),
    parameters AS (
      SELECT class_y AS y, term_no, feature, level_name, prior, mean_value, var_value, rate
      FROM (FROM gaussians UNION ALL BY NAME FROM rates) JOIN priors USING (trial, class_y)),
    evidence AS (
      SELECT *, ln(prior) AS log_prior, ln(prior) + gaussian_ll + bernoulli_ll AS joint
      FROM (
        SELECT trial, split_name, row_id, label, class_y,
          -0.5 * sum(ln(2 * pi() * var_value) + (x - mean_value) ^ 2 / var_value) AS gaussian_ll
        FROM scaled JOIN gaussians USING (trial, feature) GROUP BY ALL)
      JOIN (
        SELECT trial, split_name, row_id, class_y,
          sum(ln(CASE WHEN filled = level_name THEN rate ELSE 1 - rate END)) AS bernoulli_ll
        FROM filled_texts JOIN rates USING (trial, feature) GROUP BY ALL)
        USING (trial, split_name, row_id, class_y)
      JOIN priors USING (trial, class_y)),
    posteriors AS (
      SELECT trial, split_name, row_id, label,
        sum(share) FILTER (class_y = 'yes') / sum(share) AS exact,
        CASE WHEN exact < 1e-300 THEN 0 ELSE exact END AS probability
      FROM (SELECT *, exp(joint - max(joint) OVER (PARTITION BY trial, split_name, row_id)) AS share
            FROM evidence)
      GROUP BY trial, split_name, row_id, label)"""


_FITTED_CTES = f"{split()}, {bayes_ctes()}"

BAYES_PARAMETERS = f"WITH {_FITTED_CTES} FROM parameters"

BAYES_EVIDENCE = f"""
WITH {_FITTED_CTES}
SELECT row_id, class_y, log_prior, gaussian_ll, bernoulli_ll FROM evidence WHERE split_name = 'test'
"""

BAYES_SCORES = f"""
WITH {split("extended_contacts")}, {bayes_ctes(EXTENDED_NUMERIC_FEATURES, EXTENDED_CATEGORICAL_FEATURES)}
SELECT row_id, split_name, probability, (probability >= 0.5)::INT AS predicted FROM posteriors
"""

BAYES_THRESHOLD_SEARCH = f"""
WITH {_FITTED_CTES}, {sweep_ctes("posteriors WHERE split_name = 'test'", range(1, 61))}
SELECT *, {is_best("f1")} AS is_best FROM swept
"""

BAYES_REQUEST_SCORES = f"""
WITH split AS (
  FROM (WITH {split()} FROM split WHERE split_name = 'train')
  UNION ALL BY NAME
  SELECT DISTINCT *, request_id AS row_id, 0 AS trial, 'request' AS split_name FROM score_requests),
{bayes_ctes()}
SELECT row_id AS request_id, probability FROM posteriors WHERE split_name = 'request'
"""

BAYES_FOLD_METRICS = f"""
WITH split AS (
  SELECT *, CASE WHEN ('0x' || md5('42:' || row_id)[:8])::BIGINT % 5 = trial
    THEN 'test' ELSE 'train' END AS split_name
  FROM (SELECT *, (y = 'yes')::INT AS label, unnest([0, 1, 2, 3, 4]) AS trial
        FROM campaign_contacts WHERE y IN ('yes', 'no'))),
{bayes_ctes()}
SELECT * FROM (
  SELECT trial AS fold, count(*) AS n_train FROM split WHERE split_name = 'train' GROUP BY trial)
JOIN (
  SELECT trial AS fold, {confusion_columns(0.5)} FROM posteriors WHERE split_name = 'test' GROUP BY trial)
  USING (fold)
"""
