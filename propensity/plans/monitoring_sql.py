"""The monitoring jobs in plain SQL."""

from propensity.plans.common_sql import (
    LATEST_LABELS_CTE,
    REQUESTS_CTE,
    SCORED_REQUESTS_CTES,
    unpivot_ctes,
    tier,
)
from propensity.sources.tables import CALL_FEATURES

_REQUEST_FEATURE_CTES = f"""{REQUESTS_CTE}, {unpivot_ctes("requests", "received_at")},
terms AS (FROM model_terms WHERE model_name = 'v2_full')"""

REQUEST_DRIFT = f"""
WITH {_REQUEST_FEATURE_CTES}
SELECT date_trunc('week', received_at)::DATE AS week_start, feature, count(*) AS n_requests,
  count(*) - count(value) AS n_missing, avg(x) AS scaled_mean, stddev_samp(x) AS scaled_std
FROM (SELECT *, coalesce((value - center) / spread, 0) AS x FROM numbers JOIN terms USING (feature))
GROUP BY ALL
"""

UNSEEN_LEVELS = f"""
WITH {_REQUEST_FEATURE_CTES}
SELECT feature, value AS level_name, count(*) AS n_requests, min(received_at)::DATE AS first_seen
FROM texts ANTI JOIN terms ON texts.feature = terms.feature AND value = terms.level_name
WHERE value IS NOT NULL GROUP BY ALL
"""

TIER_MIGRATION = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT {tier("old.probability")} AS old_tier, {tier("new.probability")} AS new_tier,
  count(*) AS n_requests, avg(old.probability) AS old_mean, avg(new.probability) AS new_mean
FROM probabilities AS old JOIN probabilities AS new USING (request_id)
WHERE old.model_name = 'v1_full' AND new.model_name = 'v2_full' GROUP BY ALL
"""

TIER_OUTCOMES = f"""
WITH {SCORED_REQUESTS_CTES}, {LATEST_LABELS_CTE}
SELECT {tier()} AS tier, count(*) AS n_requests, count(y) AS n_labelled,
  count(*) FILTER (y = 'yes') AS n_yes, avg(probability) FILTER (y IS NOT NULL) AS mean_probability,
  n_yes / nullif(n_labelled, 0) AS yes_rate
FROM scored LEFT JOIN latest USING (request_id) GROUP BY tier
"""

LABELLED_REQUESTS = f"""
WITH {REQUESTS_CTE}, {LATEST_LABELS_CTE}
SELECT request_id, outcome_id, {", ".join(CALL_FEATURES)}, y
FROM requests JOIN latest USING (request_id)
"""
