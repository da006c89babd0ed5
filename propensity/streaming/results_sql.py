"""Reference SQL for the expected output of each streaming job after it has processed all input."""

from propensity.plans.bayes_sql import bayes_ctes
from propensity.plans.common_sql import (
    LATEST_PER_CLIENT_CTE,
    SCORED_REQUESTS_CTES,
    CATEGORICAL_FEATURES,
    VALID_SCORES_CTE,
    confusion_columns,
    tier,
)
from propensity.plans.ingestion_sql import ACCEPTED_LINES_CTES

_UNKNOWN_COUNT_EXPR = " + ".join(
    f"count(*) FILTER ({name} = 'unknown')" for name in CATEGORICAL_FEATURES
)

FILE_COUNTS = f"""
WITH {ACCEPTED_LINES_CTES}
SELECT contact_lines.file_name, count(row_id) AS n_accepted,
  count(*) FILTER (line_no <> 1) - n_accepted AS n_rejected,
  count(*) FILTER (y = 'yes') AS n_yes, {_UNKNOWN_COUNT_EXPR} AS n_unknown
FROM contact_lines LEFT JOIN accepted ON line_id = row_id GROUP BY 1
"""

REQUEST_SCORES = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT request_id, round(scored.probability, 6) AS probability,
  (scored.probability >= 0.5)::INT AS predicted, {tier("scored.probability")} AS tier
FROM scored
"""

DAILY_TIER_COUNTS = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT coalesce(requested_at, received_at)::DATE AS request_date, {tier()} AS tier,
  count(*) AS n_requests, count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS n_late,
  sum(probability) AS expected_yes
FROM scored GROUP BY ALL
"""

CLIENT_SCORES = f"""
WITH {SCORED_REQUESTS_CTES}, {LATEST_PER_CLIENT_CTE}
SELECT client_id, request_id, branch_id, probability, {tier()} AS tier FROM clients
"""

WEEKLY_MODEL_METRICS = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, {confusion_columns(0.5)}
FROM scores GROUP BY model_name, week_start
"""

OUTCOME_MATCHES = f"""
WITH {SCORED_REQUESTS_CTES}
SELECT DISTINCT outcome_id, request_id, probability, y,
  (probability >= 0.5) = (y = 'yes') AS correct
FROM scored JOIN request_outcomes USING (request_id)
WHERE y IN ('yes', 'no') AND recorded_at BETWEEN requested_at AND requested_at + INTERVAL 720 HOUR
"""

FULL_DATA_BAYES_PARAMETERS = f"""
WITH split AS (
  SELECT *, (y = 'yes')::INT AS label, 0 AS trial, 'train' AS split_name
  FROM campaign_contacts WHERE y IN ('yes', 'no')),
{bayes_ctes()}
FROM parameters
"""
