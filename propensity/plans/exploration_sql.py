"""Reference SQL for the exploration jobs."""

from propensity.plans.common_sql import (
    CATEGORICAL_FEATURES,
    unpivot_ctes,
    safe_divide,
    split,
    nan_to_null,
)

_UNKNOWN_COUNT_EXPR = " + ".join(
    f"count(*) FILTER ({name} = 'unknown')" for name in CATEGORICAL_FEATURES
)
_SCOPE_CTES = f"""{split()},
scoped AS (
  SELECT 'all' AS scope, * FROM campaign_contacts
  UNION ALL BY NAME SELECT split_name AS scope, * FROM split)"""

DATASET_SUMMARY = """
SELECT count(*) AS n_rows, 16 AS n_features, 7 AS n_numeric, 9 AS n_categorical,
  count(*) FILTER (y = 'yes') AS n_yes, count(*) FILTER (y = 'no') AS n_no,
  n_rows - n_yes - n_no AS n_unlabelled, 100 * n_yes / n_rows AS positive_pct,
  least(n_yes, n_no) < 0.2 * (n_yes + n_no) AS imbalanced
FROM campaign_contacts
"""

CLASS_DISTRIBUTION = f"""
WITH {_SCOPE_CTES},
wanted AS (
  SELECT scope, unnest(['yes', 'no']) AS y FROM (SELECT unnest(['all', 'train', 'test']) AS scope))
SELECT scope, wanted.y, count(*) FILTER (scoped.y = wanted.y) AS n_rows,
  {safe_divide("100 * n_rows", "count(row_id)")} AS pct
FROM wanted LEFT JOIN scoped USING (scope) GROUP BY scope, wanted.y
"""

SENTINEL_AUDIT = f"""
WITH {_SCOPE_CTES}, {unpivot_ctes("scoped", "scope")}
SELECT scope, feature, count(*) AS n_unknown,
  row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, feature_no)::INT AS audit_rank
FROM texts WHERE raw = 'unknown' AND scope <> 'test' GROUP BY scope, feature, feature_no
"""

NUMERIC_PROFILE = f"""
WITH {unpivot_ctes("campaign_contacts", "row_id")}
SELECT feature, count(value) AS n_present, avg(value) AS mean_value,
  stddev_samp(value) AS std_value, min(value) AS min_value, median(value) AS median_value,
  max(value) AS max_value
FROM numbers GROUP BY feature
"""

FEATURE_CATALOG = f"""
WITH {unpivot_ctes("campaign_contacts", "row_id", texts=[*CATEGORICAL_FEATURES, "y"])},
profile AS (
  SELECT feature, count(*) - count(value) AS n_null, 0 AS n_unknown, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value
  FROM numbers GROUP BY feature
  UNION ALL
  SELECT feature, count(*) - count(raw), count(*) FILTER (raw = 'unknown'), NULL, NULL, NULL
  FROM texts GROUP BY feature)
SELECT feature, feature_kind, feature_role, description, notes, profile.* EXCLUDE (feature)
FROM profile LEFT JOIN feature_dictionary USING (feature)
"""

LEVEL_RESPONSE_RATES = f"""
WITH {split()}, {unpivot_ctes("split", "label")}
SELECT feature, coalesce(raw, 'unknown') AS level_name, count(*) AS n_rows,
  count(*) FILTER (label = 1) AS n_yes, n_yes / n_rows AS yes_rate,
  avg(label) / (SELECT nullif(avg(label), 0) FROM split) AS lift
FROM texts GROUP BY feature, level_name
"""

BRANCH_PROFILE = f"""
SELECT branch_id, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients,
  count(*) FILTER (y = 'yes') AS n_yes, count(*) FILTER (y = 'no') AS n_no,
  100 * n_yes / n_rows AS positive_pct, {_UNKNOWN_COUNT_EXPR} AS n_unknown, median(age) AS median_age,
  median({nan_to_null("balance")}) AS median_balance, median(duration) AS median_duration
FROM campaign_contacts GROUP BY branch_id
"""
