"""Jobs that score new records with saved models.

Models are loaded from ``model_dir``, such as a training job's output, or from ``data_dir`` if it is
not given. Duplicate records produce a single score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from propensity.analysis import targeting
from propensity.analysis.comparison import score_with_models
from propensity.functions.decisions import classify
from propensity.models.store import (
    CURRENT_MODEL,
    PRE_CALL_MODEL,
    load_logistic,
    load_logistic_models,
    load_terms,
    logistic_tables,
)
from propensity.operators import sketches
from propensity.operators.copies import deduplicate_by_key, latest_per_key
from propensity.plans.inputs import load_and_score_requests, load_holdout
from propensity.plans.preparation import complete_records
from propensity.plans.reports import publish
from propensity.sources.tables import REQUEST_ORDER, read_table
from propensity.sources.versions import OutputFolder


def score_records(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "score_requests",
    id_column: str = "request_id",
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute a probability, propensity tier and recommendation for each record.

    Publishes ``scores``, which also includes the input columns.
    """
    model = load_logistic(spark, model_dir or data_dir, model_name)
    records = deduplicate_by_key(read_table(spark, data_dir, table), id_column)
    scored = targeting.add_recommendations(model.score(records))
    scores = publish(spark, "scores", {"scores": scored}, output_dir)["scores"]
    return scores.select(
        id_column, "probability", "probability_pct", "tier", "colour", "advice"
    )


def apply_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "score_requests",
    id_column: str = "request_id",
    thresholds: Sequence[float] = targeting.DECISION_THRESHOLDS,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a table and classify each record at the model's saved threshold and at ``thresholds``.

    The saved threshold defaults to 0.5. Publishes ``scores``, which includes the input columns.
    """
    model = load_logistic(spark, model_dir or data_dir, model_name)
    records = deduplicate_by_key(read_table(spark, data_dir, table), id_column)
    predictions = targeting.apply_model(model, records, thresholds)
    scores = publish(spark, "decisions", {"scores": predictions}, output_dir)["scores"]
    prediction_cols = [
        "probability",
        "tier",
        "tuned_threshold",
        "predicted",
        "decisions",
    ]
    return scores.select(id_column, *prediction_cols)


def apply_tuned_model(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = targeting.DECISION_THRESHOLDS,
    model_name: str = PRE_CALL_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune a saved model's threshold on the test split, save both, and classify the requests.

    The tuned model is published to ``model`` under ``output_dir`` and reloaded for scoring.
    """
    model = load_logistic(spark, model_dir or data_dir, model_name)
    tuned_model, metrics = targeting.tune_threshold(
        model, load_holdout(spark, data_dir).test
    )
    output_folder = OutputFolder.at(spark, output_dir, "tuned-model")
    model_folder = OutputFolder(spark, f"{output_folder.path}/model")
    model_folder.publish(
        {"test_metrics": metrics, **logistic_tables(spark, tuned_model, model_name)}
    )
    return apply_saved_model(
        spark,
        data_dir,
        thresholds=thresholds,
        model_name=model_name,
        model_dir=model_folder.path,
        output_dir=output_folder.path,
    )


def score_form_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[float] = targeting.DECISION_THRESHOLDS,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score form entries after imputing the features that the form does not collect.

    Publishes each completed entry with its score and recommended action, and its decisions at the
    ``thresholds``.
    """
    model = load_logistic(spark, model_dir or data_dir, model_name)
    scored = model.score(complete_records(spark, data_dir)).withColumns(
        {
            "outcome": targeting.predicted_outcome(),
            "decisions": targeting.decisions_at_thresholds(thresholds),
        }
    )
    published = publish(
        spark,
        "form-scores",
        {"scores": targeting.add_recommendations(scored)},
        output_dir,
    )
    return published["scores"].select("entry_id", "probability", "outcome", "tier")


def logistic_score(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score and classify every request with each saved model, so versions can be compared."""
    models = load_logistic_models(spark, model_dir or data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    return score_with_models(requests, models, "request_id").withColumn(
        "predicted", classify()
    )


def threshold_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "score_requests",
    id_column: str = "request_id",
    thresholds: Sequence[float] = targeting.DECISION_THRESHOLDS,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify every record as yes or no at each of the given thresholds."""
    model = load_logistic(spark, model_dir or data_dir, model_name)
    scored = model.score(read_table(spark, data_dir, table)).select(
        id_column, "probability"
    )
    deduplicated = deduplicate_by_key(scored, id_column)
    return deduplicated.select(
        id_column, inline(targeting.decisions_at_thresholds(thresholds))
    )


def score_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    n_reasons: int = targeting.N_REASONS,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the features with the largest absolute contributions to each request's score."""
    scorecard = load_terms(spark, model_dir or data_dir, model_name)
    requests = read_table(spark, data_dir, "score_requests")
    return targeting.top_feature_contributions(
        requests, scorecard, "request_id", n_reasons
    )


def call_list(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = 10,
    model_name: str = PRE_CALL_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the top-scoring clients in each branch, using each client's latest request."""
    model = load_logistic(spark, model_dir or data_dir, model_name)
    requests = read_table(spark, data_dir, "score_requests").where(
        col("client_id").isNotNull()
    )
    scored = model.score(requests).select(
        "client_id", *REQUEST_ORDER, "branch_id", "probability"
    )
    clients = latest_per_key(scored, "client_id", REQUEST_ORDER).drop("requested_at")
    clients_with_branch = clients.where(col("branch_id").isNotNull())
    top_clients = targeting.select_top_percent(
        clients_with_branch, ["branch_id"], "client_id", percent
    )
    return top_clients.select(
        "client_id", "branch_id", "call_rank", "request_id", "probability"
    )


def approx_budget_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    budgets: Sequence[int] = (5, 10, 20, 50),
    model_name: str = PRE_CALL_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate each branch's score cutoff for each call budget, without ranking its requests."""
    scored = load_and_score_requests(
        spark, data_dir, model_name, model_dir, keep=["branch_id"]
    )
    requests_with_branch = scored.where(col("branch_id").isNotNull())
    cutoffs = sketches.budget_cutoffs(requests_with_branch, ["branch_id"], budgets)
    return cutoffs.withColumnRenamed("n_rows", "n_requests")
