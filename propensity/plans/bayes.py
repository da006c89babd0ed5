"""Training, scoring and validation jobs for the mixed naive Bayes classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from propensity.analysis import comparison
from propensity.functions.cells import OUTCOME, column
from propensity.functions.decisions import DEFAULT_THRESHOLD, classify
from propensity.models import bayes_terms
from propensity.models.bayes import PSEUDO_COUNT, VARIANCE_SMOOTHING, with_posterior
from propensity.operators import thresholds
from propensity.operators.copies import deduplicate_by_key
from propensity.operators.split import TEST, TRAIN
from propensity.plans import reports
from propensity.plans.inputs import (
    CONTACTS,
    EXTENDED_CONTACTS,
    load_labelled_table,
    load_holdout,
)
from propensity.plans.reports import BY_SPLIT
from propensity.sources.small_tables import computed_once
from propensity.sources.storage import stored
from propensity.sources.tables import read_table
from propensity.sources.versions import OutputFolder


def bayes_fit(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Fit naive Bayes and return each class's prior, Gaussian parameters and level probabilities."""
    holdout = load_holdout(spark, data_dir, table)
    return bayes_terms.parameters(
        bayes_terms.fit_terms(holdout.train, holdout.features)
    )


def bayes_score(
    spark: SparkSession, data_dir: str, *, table: str = EXTENDED_CONTACTS
) -> DataFrame:
    """Fit naive Bayes on a table with any feature schema, then score and classify both splits."""
    holdout = load_holdout(spark, data_dir, table)
    _, scorecard = bayes_terms.fit_with_scorecard(holdout.train, holdout.features)
    scored = with_posterior(holdout.labelled, [scorecard])
    return scored.select(
        "row_id", "split_name", "probability", classify().alias("predicted")
    )


def bayes_log_likelihood(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Decompose each test prediction into prior, numeric and categorical contributions per class."""
    holdout = load_holdout(spark, data_dir, table)
    terms = bayes_terms.fit_terms(holdout.train, holdout.features)
    return bayes_terms.evidence(holdout.test, terms, keep=["row_id"])


def bayes_study(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    variance_smoothing: float = VARIANCE_SMOOTHING,
    pseudo_count: float = PSEUDO_COUNT,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save naive Bayes, and search 60 thresholds for the best test F1.

    Also publishes the metrics at 0.5, at the best threshold and at the highlighted thresholds, plus
    the rows excluded for having an invalid label.
    """
    holdout = load_holdout(spark, data_dir, table)
    smoothing = variance_smoothing, pseudo_count
    terms, scorecard = bayes_terms.fit_with_scorecard(
        holdout.train, holdout.features, *smoothing
    )

    # A single scan produces both the test scores and the full records of the few unlabelled rows.
    is_test = col("split_name") == TEST
    scored = with_posterior(holdout.rows.where(col("split_name") != TRAIN), [scorecard])
    unlabelled_record = when(~is_test, struct(*map(column, holdout.unlabelled.columns)))
    non_train_df = stored(
        scored.select(
            "split_name", "label", "probability", unlabelled_record.alias("row")
        )
    )

    sweep_df = thresholds.sweep_thresholds(
        non_train_df.where(is_test), thresholds.SEARCH_GRID, BY_SPLIT
    )
    flagged = sweep_df.withColumn("is_best", thresholds.is_best("f1", BY_SPLIT))
    search_df = computed_once(flagged.drop("split_name"))
    threshold = col("threshold")
    tables = {
        "unlabelled": non_train_df.where(~is_test).select("row.*").hint("rebalance"),
        "threshold_search": search_df,
        "search_highlights": search_df.where(
            threshold.isin(*thresholds.SEARCH_HIGHLIGHTS)
        ),
        "test_metrics": search_df.where(
            (threshold == DEFAULT_THRESHOLD) | col("is_best")
        ),
        "bayes_terms": terms,
    }
    return reports.publish(spark, "bayes-study", tables, output_dir, model_dir)[
        "threshold_search"
    ]


def save_and_reload_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Fit and save naive Bayes, then score the requests using only the reloaded model."""
    holdout = load_holdout(spark, data_dir)
    model_folder = OutputFolder.at(spark, model_dir, "bayes-model")
    model_folder.publish(
        {"bayes_terms": bayes_terms.fit_terms(holdout.train, holdout.features)}
    )
    return score_with_saved_bayes(spark, data_dir, model_dir=model_folder.path)


def score_with_saved_bayes(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Score the requests with a previously saved naive Bayes model."""
    terms = read_table(spark, model_dir, "bayes_terms")
    scored = bayes_terms.score(read_table(spark, data_dir, "score_requests"), [terms])
    return deduplicate_by_key(scored.select("request_id", "probability"), "request_id")


def bayes_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    n_folds: int = comparison.N_FOLDS,
) -> DataFrame:
    """Evaluate naive Bayes on each fold, refitting the preprocessing on the remaining folds."""
    df, features = load_labelled_table(spark, data_dir, table)
    labelled = df.withColumn("label", OUTCOME.label()).where(col("label").isNotNull())
    return comparison.cross_validate_bayes(labelled, features, n_folds)
