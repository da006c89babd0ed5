"""The preprocessing jobs in plain SQL."""

from collections.abc import Sequence

from propensity.plans.common_sql import (
    EXTENDED_NUMERIC_FEATURES,
    EXTENDED_CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    REQUESTS_CTE,
    CATEGORICAL_FEATURES,
    unpivot_ctes,
    preprocessing_ctes,
    split,
    nan_to_null,
)
from propensity.sources.tables import CALL_FEATURES

_PREPROCESSING_CTES = f"{split()}, {preprocessing_ctes()}"
_NON_FORM_FEATURES = (
    "credit_default",
    "contact_day",
    "contact_month",
    "duration",
    "pdays",
    "previous",
)


def _pivot_columns(value_col: str, feature_names: Sequence[str]) -> str:
    return ", ".join(
        f"max({value_col}) FILTER (feature = '{name}') AS {name}"
        for name in feature_names
    )


def _design_matrix(numeric_features: Sequence[str]) -> str:
    return f"""
    SELECT * FROM (
      SELECT row_id, split_name, label, {_pivot_columns("x", numeric_features)} FROM scaled GROUP BY ALL)
    JOIN (
      SELECT row_id, list((filled = level_name)::INT ORDER BY term_no) AS indicators
      FROM filled_texts JOIN terms USING (feature) GROUP BY row_id) USING (row_id)"""


def _nullify_sentinel_expr(name: str, dtype: str) -> str:
    cleaned = f"nullif({name}, 'unknown')" if dtype == "string" else nan_to_null(name)
    return f"{cleaned} AS {name}"


def _value_or_default_expr(name: str) -> str:
    if name not in _NON_FORM_FEATURES:
        return name
    if name in NUMERIC_FEATURES:
        return f"(SELECT median({name}) FROM campaign_contacts) AS {name}"
    return f"""coalesce((SELECT {name} FROM campaign_contacts WHERE {name} IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'unknown') AS {name}"""


SELECTED_FEATURES = f"""
WITH {unpivot_ctes("extended_contacts", "row_id", EXTENDED_NUMERIC_FEATURES, EXTENDED_CATEGORICAL_FEATURES)},
counted AS (
  SELECT feature, 'numeric' AS feature_kind, count(value) AS n_present FROM numbers GROUP BY 1
  UNION ALL SELECT feature, 'categorical', count(value) FROM texts GROUP BY 1)
SELECT feature, row_number() OVER (ORDER BY cid)::INT AS feature_no, feature_kind, n_present
FROM counted JOIN pragma_table_info('extended_contacts') ON name = feature
WHERE feature NOT IN ('duration', 'balance')
"""

HOLDOUT_SPLIT = f"""
WITH {split()}
SELECT row_id, label, md5('42:' || row_id) AS split_key,
  coalesce(split_name, 'unlabelled') AS split_name
FROM campaign_contacts LEFT JOIN split USING (row_id)
"""

NULLED_SENTINELS = f"""
SELECT row_id, {", ".join(_nullify_sentinel_expr(*feature) for feature in CALL_FEATURES.items())}
FROM campaign_contacts
"""

IMPUTED_FEATURES = f"""
WITH {_PREPROCESSING_CTES}
SELECT row_id, split_name, {", ".join(CALL_FEATURES)}
FROM (SELECT row_id, split_name, {_pivot_columns("filled", NUMERIC_FEATURES)} FROM filled_numbers GROUP BY ALL)
JOIN (SELECT row_id, {_pivot_columns("filled", CATEGORICAL_FEATURES)} FROM filled_texts GROUP BY ALL) USING (row_id)
"""

VOCABULARY = f"""
WITH {_PREPROCESSING_CTES}
SELECT term_no, feature, level_name, feature AS term_name, count(value) AS n_train, false AS is_mode
FROM terms JOIN numbers USING (feature) WHERE split_name = 'train' GROUP BY ALL
UNION ALL
SELECT term_no, feature, level_name, feature || '_' || level_name, count(*), level_name = mode
FROM terms JOIN filled_texts USING (feature)
WHERE split_name = 'train' AND value = level_name GROUP BY ALL
"""

LINEAR_DESIGN = f"WITH {_PREPROCESSING_CTES} {_design_matrix(NUMERIC_FEATURES)}"

BAYES_DESIGN = f"""
WITH {split("extended_contacts")}, {preprocessing_ctes(True, EXTENDED_NUMERIC_FEATURES, EXTENDED_CATEGORICAL_FEATURES)}
{_design_matrix(EXTENDED_NUMERIC_FEATURES)}
"""

ENCODED_REQUESTS = f"""
WITH {_PREPROCESSING_CTES}, {REQUESTS_CTE},
held AS (
  SELECT request_id, feature, coalesce(nullif(raw, 'unknown'), mode) AS filled
  FROM (FROM requests UNPIVOT INCLUDE NULLS (raw FOR feature IN ({", ".join(CATEGORICAL_FEATURES)})))
  LEFT JOIN modes USING (feature))
SELECT request_id,
  list((filled = level_name)::INT ORDER BY term_no) FILTER (term_no IS NOT NULL) AS indicators,
  (count(DISTINCT feature) FILTER (filled IS NOT NULL) - list_sum(indicators))::INT AS n_unseen
FROM held LEFT JOIN terms USING (feature) GROUP BY request_id
"""

COMPLETED_RECORDS = f"""
SELECT DISTINCT entry_id, {", ".join(map(_value_or_default_expr, CALL_FEATURES))} FROM form_entries
"""

_IMPUTED_COUNT_COLUMNS = """count(*) FILTER (value IS NULL AND split_name = 'train') AS n_filled_train,
  count(*) FILTER (value IS NULL AND split_name = 'test') AS n_filled_test"""

IMPUTATION_REPORT = f"""
WITH {_PREPROCESSING_CTES}
SELECT feature, 'mean (numeric)' AS strategy, max(center) AS fill_number, NULL AS fill_text, {_IMPUTED_COUNT_COLUMNS}
FROM filled_numbers GROUP BY feature
UNION ALL
SELECT feature, 'mode (categorical)', NULL, max(mode), {_IMPUTED_COUNT_COLUMNS} FROM filled_texts GROUP BY feature
"""

ENCODING_REPORT = f"""
WITH {_PREPROCESSING_CTES}
SELECT texts.feature, count(DISTINCT term_no) AS n_indicators,
  count(value) FILTER (split_name = 'test' AND term_no IS NULL) AS n_unseen_test
FROM texts LEFT JOIN terms ON texts.feature = terms.feature AND value = level_name GROUP BY 1
"""

SCALING_REPORT = f"""
WITH {_PREPROCESSING_CTES}
SELECT feature, max(center) AS train_mean, max(spread) FILTER (x IS NOT NULL) AS train_std,
  round(avg(x), 6) + 0 AS scaled_mean, round(stddev_samp(x), 6) AS scaled_std
FROM scaled WHERE split_name = 'train' GROUP BY feature
"""

PREPARATION_SUMMARY = f"""
WITH {_PREPROCESSING_CTES}
SELECT (SELECT count(*) FROM split WHERE split_name = 'train') AS n_train,
  (SELECT count(*) FROM split WHERE split_name = 'test') AS n_test,
  16 AS n_features, count(*)::INT AS n_encoded,
  list(concat_ws('_', feature, level_name) ORDER BY term_no) AS encoded_names,
  EXISTS (FROM texts WHERE split_name = 'train' AND raw = 'unknown') AS has_unknowns
FROM terms
"""


def _prepared_requests_query(name: str) -> str:
    double_casts = ", ".join(
        f"{nan_to_null(f'{feature}::DOUBLE')} AS {feature}"
        for feature in NUMERIC_FEATURES
    )
    return f"""(
    WITH {split()}, {preprocessing_ctes(name == "bayes")}, {REQUESTS_CTE},
    sent_numbers AS (
      SELECT request_id, feature, coalesce((raw - center) / spread, 0) AS x
      FROM (FROM (SELECT request_id, {double_casts} FROM requests)
            UNPIVOT INCLUDE NULLS (raw FOR feature IN ({", ".join(NUMERIC_FEATURES)})))
      JOIN (SELECT feature, max(center) AS center, max(spread) AS spread FROM scaled GROUP BY 1)
        USING (feature)),
    sent_levels AS (
      SELECT request_id, feature,
        coalesce(nullif(raw, 'unknown'), mode, 'missing') AS level_name
      FROM (FROM requests UNPIVOT INCLUDE NULLS (raw FOR feature IN ({", ".join(CATEGORICAL_FEATURES)})))
      LEFT JOIN modes USING (feature))
    SELECT * FROM (
      SELECT request_id, '{name}' AS preparation, {_pivot_columns("x", NUMERIC_FEATURES)}
      FROM sent_numbers GROUP BY request_id)
    JOIN (
      SELECT request_id,
        coalesce(list(term_no - {len(NUMERIC_FEATURES)} ORDER BY term_no) FILTER (term_no > 0), [])
          AS level_nos
      FROM sent_levels LEFT JOIN terms USING (feature, level_name) GROUP BY request_id)
    USING (request_id))"""


PREPARED_REQUESTS = f"{_prepared_requests_query('linear')} UNION ALL {_prepared_requests_query('bayes')}"
