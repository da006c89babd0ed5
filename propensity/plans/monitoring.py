"""Jobs that monitor a deployed model on new requests and outcomes, and collect new labels."""

from pyspark.sql import DataFrame, SparkSession

from propensity.analysis import monitoring
from propensity.functions.cells import OUTCOME, column
from propensity.models.store import (
    CURRENT_MODEL,
    PREVIOUS_MODEL,
    load_logistic_models,
    load_terms,
)
from propensity.operators.keyed_table import KeyedTable
from propensity.operators.outcomes import (
    REPORT_ORDER,
    split_by_time,
    validate_outcomes,
    latest_labels,
    requests_with_outcomes,
)
from propensity.plans.inputs import load_requests, load_and_score_requests
from propensity.sources.storage import make_unique_path, scratch_folder, stored
from propensity.sources.tables import read_table
from propensity.sources.versions import OutputFolder


def request_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the weekly drift of numeric request features from a model's training data."""
    preprocessor = load_terms(spark, model_dir or data_dir, model_name).preparation
    requests = read_table(spark, data_dir, "score_requests")
    return monitoring.weekly_drift(requests, preprocessor, "request_id", "received_at")


def unseen_level_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """List the requests' categorical levels that a model has no weight for and silently ignores."""
    preprocessor = load_terms(spark, model_dir or data_dir, model_name).preparation
    requests, features = load_requests(spark, data_dir)
    return monitoring.find_unseen_levels(
        requests, features, preprocessor, "request_id", "received_at"
    )


def tier_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    old_model: str = PREVIOUS_MODEL,
    new_model: str = CURRENT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Count how requests would move between tiers if one model replaced another."""
    models = load_logistic_models(spark, model_dir or data_dir, [old_model, new_model])
    requests = read_table(spark, data_dir, "score_requests")
    return monitoring.tier_migration(
        requests, models[old_model], models[new_model], "request_id"
    )


def tier_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the predicted and observed positive rates for each tier."""
    latest_outcomes = latest_labels(read_table(spark, data_dir, "request_outcomes"))
    labels = latest_outcomes.select("request_id", OUTCOME.label().alias("label"))
    scored = load_and_score_requests(spark, data_dir, model_name, model_dir)
    return monitoring.tier_outcomes(scored.join(labels, "request_id", "left"))


def merge_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    n_batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert late-arriving and corrected outcomes into the labelled table used for retraining.

    Outcomes are merged into the table at ``output_dir`` in batches ordered by report time. Each
    merge is atomic and idempotent, so an interrupted job is safe to rerun. ``set_aside`` holds all
    outcomes rejected so far, without duplicates.
    """
    requests, features = load_requests(spark, data_dir)
    feature_cols = [column(name) for name in features.names]
    requests = requests.select("request_id", *feature_cols)
    outcomes = read_table(spark, data_dir, "request_outcomes")

    table = labelled_request_table(
        spark, output_dir or make_unique_path(spark, "labelled-requests")
    )
    with scratch_folder(spark, "outcomes") as folder:
        requests = stored(requests_with_outcomes(requests, outcomes), folder)
        for batch in split_by_time(
            stored(validate_outcomes(requests, outcomes), folder), n_batches
        ):
            existing_rejects = table.folder.current("set_aside", batch.schema)
            retained_rejects = existing_rejects.join(batch, "outcome_id", "left_anti")
            rejects = retained_rejects.unionByName(batch.dropna(subset=["reason"]))
            labelled = latest_labels(batch.drop("reason")).join(requests, "request_id")
            table.merge(labelled, set_aside=rejects)
    return table.read().select("request_id", "outcome_id", *feature_cols, OUTCOME.name)


def labelled_request_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the labelled request table that :func:`merge_outcomes` maintains for retraining."""
    return KeyedTable(OutputFolder(spark, output_dir), "request_id", REPORT_ORDER)
