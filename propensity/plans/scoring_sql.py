"""The scoring jobs in plain SQL."""

from propensity.functions.decisions import TIERS
from propensity.plans.common_sql import (
    LATEST_PER_CLIENT_CTE,
    REQUESTS_CTE,
    SCORED_REQUESTS_CTES,
    contribution_ctes,
    scoring_ctes,
    tier,
)
from propensity.plans.preparation_sql import COMPLETED_RECORDS

_ADVICE_CASES = " ".join(f"WHEN '{band.name}' THEN '{band.advice}'" for band in TIERS)

RECORD_SCORES = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT request_id, round(scored.probability, 6) AS probability,
  printf('%.2f%%', 100 * scored.probability) AS probability_pct,
  {tier("scored.probability")} AS tier,
  CASE tier WHEN 'High' THEN 'green' WHEN 'Low' THEN 'red' ELSE 'orange' END AS colour,
  CASE tier {_ADVICE_CASES} END AS advice
FROM scored
"""

FORM_SCORES = f"""
WITH entries AS ({COMPLETED_RECORDS}), {scoring_ctes("entries", "entry_id")}
SELECT entry_id, round(scored.probability, 6) AS probability,
  CASE WHEN scored.probability >= 0.5 THEN 'Subscribe' ELSE 'Not Subscribe' END AS outcome,
  {tier("scored.probability")} AS tier
FROM scored
"""

ALL_MODEL_SCORES = f"""
WITH {SCORED_REQUESTS_CTES} SELECT *, (probability >= 0.5)::INT AS predicted FROM probabilities
"""

THRESHOLD_DECISIONS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT request_id, threshold, probability >= threshold AS decision,
  CASE WHEN decision THEN 'Yes' ELSE 'No' END AS decision_label
FROM (SELECT *, unnest([10, 20, 30, 50]) / 100 AS threshold FROM scored)
"""

SCORE_REASONS = f"""
WITH {REQUESTS_CTE}, {contribution_ctes("requests", "request_id")},
by_feature AS (
  SELECT request_id, feature, sum(contribution) AS contribution
  FROM contributions WHERE model_name = 'v2_full' GROUP BY ALL)
SELECT request_id,
  row_number() OVER (
    PARTITION BY request_id ORDER BY abs(contribution) DESC, feature)::INT AS reason_rank,
  feature, contribution, CASE WHEN contribution > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM by_feature QUALIFY reason_rank <= 3
"""

CALL_LIST = f"""
WITH {REQUESTS_CTE}, {scoring_ctes("requests", "request_id", "v2_pre_call")}, {LATEST_PER_CLIENT_CTE}
SELECT client_id, branch_id,
  row_number() OVER (PARTITION BY branch_id ORDER BY probability DESC, client_id) AS call_rank,
  request_id, probability
FROM clients WHERE branch_id IS NOT NULL
QUALIFY call_rank <= ceil(count(*) OVER (PARTITION BY branch_id) / 10)
"""
