"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from propensity.errors import NotFoundError
from propensity.functions.cells import OUTCOME
from propensity.models.store import load_logistic
from propensity.operators.copies import deduplicate_by_key
from propensity.operators.evaluation import filter_valid_scores
from propensity.operators.features import Features, select_features
from propensity.operators.split import SEED, TEST_SHARE, Holdout, assign_splits
from propensity.sources.small_tables import create_small_table
from propensity.sources.tables import (
    CONTACT_KEYS,
    REQUEST_KEYS,
    read_table,
    require_columns,
)

CONTACTS = "campaign_contacts"
# Labelled calls with a different schema. Any job that takes a ``table`` works on either.
EXTENDED_CONTACTS = "extended_contacts"

_DICTIONARY_SCHEMA = "feature string, feature_kind string, feature_role string, description string, notes string"


def load_labelled_table(
    spark: SparkSession, data_dir: str, table: str = CONTACTS
) -> tuple[DataFrame, Features]:
    """Load a table of labelled calls and return it with its features."""
    df = read_table(spark, data_dir, table)
    return df, _select_call_features(df, table)


def load_holdout(
    spark: SparkSession,
    data_dir: str,
    table: str = CONTACTS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> Holdout:
    """Load a labelled table and split it into train and test sets."""
    return build_holdout(read_table(spark, data_dir, table), table, test_share, seed)


def build_holdout(
    df: DataFrame, source_name: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> Holdout:
    """Split labelled calls from any source into train and test sets."""
    require_columns(df, ["row_id"], source_name)
    features = _select_call_features(df, source_name)
    return Holdout(assign_splits(df, test_share=test_share, seed=seed), features)


def load_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Features]:
    """Load the scoring requests, including redeliveries, and return them with their features."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests_df, select_features(requests_df, exclude=REQUEST_KEYS)


def load_and_score_requests(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    model_dir: str | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per request with its ID, the ``keep`` columns and a saved model's probability.

    Scoring runs before deduplication so that only a few columns per request are shuffled.
    """
    model = load_logistic(spark, model_dir or data_dir, model_name)
    scored_df = model.score(read_table(spark, data_dir, "score_requests"))
    return deduplicate_by_key(
        scored_df.select("request_id", *keep, "probability"), "request_id"
    )


def load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged scores that are valid for evaluation."""
    return filter_valid_scores(read_table(spark, data_dir, "logged_scores"))


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained column descriptions, or an empty DataFrame if none exist."""
    try:
        return read_table(spark, data_dir, "feature_dictionary")
    except NotFoundError:
        return create_small_table(spark, [], _DICTIONARY_SCHEMA)


def _select_call_features(df: DataFrame, source_name: str) -> Features:
    require_columns(df, [OUTCOME.name], source_name)
    return select_features(df, exclude=[*CONTACT_KEYS, OUTCOME.name])
