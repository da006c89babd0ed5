"""Building blocks for the DuckDB reference queries that the tests compare jobs against.

The queries favour clarity over scalability: they sort whole tables, impute missing values row by
row and expand every one-hot indicator, so they share no optimisations with the jobs.
"""

from collections.abc import Iterable, Sequence

from propensity.sources.tables import CALL_FEATURES

NUMERIC_FEATURES = [name for name, dtype in CALL_FEATURES.items() if dtype != "string"]
CATEGORICAL_FEATURES = [
    name for name, dtype in CALL_FEATURES.items() if dtype == "string"
]
EXTENDED_NUMERIC_FEATURES = [
    *(name for name in NUMERIC_FEATURES if name not in ("balance", "contact_day")),
    *("job_growth", "price_index", "base_rate", "term_months"),
]
EXTENDED_CATEGORICAL_FEATURES = [
    *CATEGORICAL_FEATURES,
    "contact_weekday",
    "online_user",
    "referral",
]

REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM score_requests)"
VALID_SCORES_CTE = """scores AS (
  SELECT *, (y = 'yes')::INT AS label FROM logged_scores
  WHERE y IN ('yes', 'no') AND probability BETWEEN 0 AND 1)"""
LATEST_LABELS_CTE = """latest AS (
  SELECT * FROM request_outcomes WHERE y IN ('yes', 'no')
  QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY recorded_at DESC, outcome_id DESC) = 1)"""
LATEST_PER_CLIENT_CTE = """clients AS (
  SELECT * FROM scored WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY client_id ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1)"""


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def tier(probability: str = "probability") -> str:
    return f"""CASE WHEN {probability} >= 0.5 THEN 'High' WHEN {probability} >= 0.3 THEN 'Medium'
      WHEN {probability} >= 0.15 THEN 'Low-Medium' ELSE 'Low' END"""


def confusion_columns(threshold: str | float) -> str:
    """Build SELECT expressions for the confusion matrix counts and metrics at a threshold."""
    return f"""
      count(*) FILTER (probability >= {threshold} AND label = 1) AS tp,
      count(*) FILTER (probability >= {threshold} AND label = 0) AS fp,
      count(*) FILTER (probability < {threshold} AND label = 0) AS tn,
      count(*) FILTER (probability < {threshold} AND label = 1) AS fn,
      {safe_divide("tp + tn", "tp + fp + tn + fn")} AS accuracy, {safe_divide("tp", "tp + fp")} AS "precision",
      {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""


def sweep_ctes(
    source: str, threshold_pcts: Iterable[int], keys: Sequence[str] = ()
) -> str:
    """Build the ``swept`` CTE with confusion counts and metrics per key and threshold."""
    group_cols = ", ".join([*keys, "threshold"])
    return f"""swept AS (
      SELECT {group_cols}, {confusion_columns("threshold")}
      FROM (SELECT *, unnest({list(threshold_pcts)}) / 100 AS threshold FROM {source})
      GROUP BY {group_cols})"""


def is_best(metric: str, keys: Sequence[str] = ()) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return (
        f"row_number() OVER ({partition_clause} ORDER BY {metric} DESC, threshold) = 1"
    )


def split(table: str = "campaign_contacts") -> str:
    """Build the ``split`` CTE of labelled train/test rows. ``trial`` identifies repeated splits."""
    return f"""split AS (
      SELECT *, 0 AS trial,
        CASE WHEN row_number() OVER (ORDER BY split_key, row_id) <= count(*) OVER () * 4 // 5
          THEN 'train' ELSE 'test' END AS split_name
      FROM (SELECT *, (y = 'yes')::INT AS label, md5('42:' || row_id) AS split_key
            FROM {table} WHERE y IN ('yes', 'no')))"""


def unpivot_ctes(
    source: str,
    keys: str,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    texts: Sequence[str] = CATEGORICAL_FEATURES,
) -> str:
    """Build the ``numbers`` and ``texts`` CTEs with one row per record and feature.

    Missing values are null in the ``value`` column.
    """

    def unpivot(columns: Sequence[str], template: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {keys}, {index} AS feature_no, '{name}' AS feature, {template.format(name)}"
            f" FROM {source}"
            for index, name in enumerate(columns)
        )

    numeric_template = f"{nan_to_null('{0}::DOUBLE')} AS value"
    categorical_template = (
        "{0}::VARCHAR AS raw, nullif({0}::VARCHAR, 'unknown') AS value"
    )
    return f"numbers AS ({unpivot(numeric_cols, numeric_template)}), texts AS ({unpivot(texts, categorical_template)})"


def preprocessing_ctes(
    for_bayes: bool = False,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    texts: Sequence[str] = CATEGORICAL_FEATURES,
) -> str:
    """Unpivot ``split`` and build the ``filled_texts``, ``scaled`` and ``terms`` CTEs."""
    train_window = "FILTER (split_name = 'train') OVER (PARTITION BY trial, feature)"
    mode_fallback, stddev_input_col = (
        ("'missing'", "value") if for_bayes else ("NULL", "filled")
    )
    return f"""{unpivot_ctes("split", "trial, row_id, split_name, label, y", numeric_cols, texts)},
    filled_numbers AS (
      SELECT *, avg(value) {train_window} AS center, coalesce(value, center) AS filled FROM numbers),
    scaled AS (
      SELECT *, coalesce(nullif(stddev_samp({stddev_input_col}) {train_window}, 0), 1) AS spread,
        (filled - center) / spread AS x
      FROM filled_numbers),
    modes AS (
      SELECT trial, feature, value AS mode FROM texts
      WHERE split_name = 'train' AND value IS NOT NULL GROUP BY trial, feature, value
      QUALIFY row_number() OVER (PARTITION BY trial, feature ORDER BY count(*) DESC, value) = 1),
    filled_texts AS (
      SELECT *, coalesce(value, mode, {mode_fallback}) AS filled
      FROM texts LEFT JOIN modes USING (trial, feature)),
    terms AS (
      SELECT *, row_number() OVER (
        PARTITION BY trial ORDER BY level_name IS NOT NULL, feature_no, level_name)::INT AS term_no
      FROM (SELECT trial, feature_no, feature, NULL AS level_name FROM numbers
            UNION SELECT trial, feature_no, feature, filled FROM filled_texts
            WHERE split_name = 'train' AND filled IS NOT NULL))"""


def contribution_ctes(source: str, key: str) -> str:
    """Build the ``contributions`` CTE: weight times encoded value per model, record and term."""
    return f"""{unpivot_ctes(source, key)},
    contributions AS (
      SELECT {key}, model_name, term_no, feature,
        weight * coalesce((value - center) / spread, 0) AS contribution
      FROM numbers JOIN model_terms USING (feature)
      UNION ALL
      SELECT {key}, model_name, term_no, feature,
        weight * coalesce(value = level_name, is_mode)::INT
      FROM texts JOIN model_terms USING (feature))"""


def scoring_ctes(source: str, key: str, model_name: str = "v2_full") -> str:
    """Build the ``probabilities`` CTE for all saved models and ``scored`` for ``model_name``."""
    return f"""{contribution_ctes(source, key)},
    probabilities AS (
      SELECT {key}, model_name,
        1 / (1 + exp(-greatest(-500, least(500, bias + sum(contribution ORDER BY term_no)))))
          AS probability
      FROM contributions JOIN saved_models USING (model_name) GROUP BY {key}, model_name, bias),
    scored AS (
      SELECT * FROM {source} JOIN probabilities USING ({key}) WHERE model_name = '{model_name}')"""


SCORED_REQUESTS_CTES = f"{REQUESTS_CTE}, {scoring_ctes('requests', 'request_id')}"
