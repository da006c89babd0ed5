"""Jobs that retrain on outcomes reported since deployment and backtest monthly retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from propensity.analysis.backtesting import backtest_monthly
from propensity.errors import InvalidInputError
from propensity.functions.cells import OUTCOME, column
from propensity.functions.literals import array_literal
from propensity.functions.metrics import CONFUSION_COLUMNS, METRICS
from propensity.models.logistic import (
    LEARNING_RATE,
    N_STEPS,
    LogisticModel,
    Schedule,
    fit_logistic,
    score_side_by_side,
)
from propensity.models.store import CURRENT_MODEL, load_logistic, logistic_tables
from propensity.operators import thresholds
from propensity.operators.outcomes import (
    validate_outcomes,
    latest_labels,
    requests_with_outcomes,
)
from propensity.operators.split import Holdout, assign_splits
from propensity.plans import reports
from propensity.plans.inputs import CONTACTS, load_labelled_table, load_requests
from propensity.sources.small_tables import computed_once, create_small_table
from propensity.sources.storage import scratch_folder, stored
from propensity.sources.tables import read_table, require_columns


def retrain_from_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = 0.1,
    n_steps: int = 3000,
    model_name: str = CURRENT_MODEL,
    new_name: str = "retrained",
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain on reported outcomes, evaluate against the current model, and save the better one.

    The new model is trained on the historical calls and 80% of the labelled requests. Both models
    are evaluated on the remaining 20%, each at its best-F1 threshold. The current model wins ties,
    so it is also kept when no request has a label. The selected model is published to
    ``output_dir`` with that threshold, along with the unlabelled calls and rejected outcomes;
    ``model_dir`` is only read.
    """
    if new_name == model_name:
        raise InvalidInputError(
            f"The retrained model needs another name than {model_name!r}."
        )
    schedule = Schedule(learning_rate, n_steps)
    current_model = load_logistic(spark, model_dir or data_dir, model_name)
    contacts, features = load_labelled_table(spark, data_dir)
    calls = Holdout(contacts.withColumn("label", OUTCOME.label()), features)

    with scratch_folder(spark, "retraining") as folder:
        labelled, rejects = _load_labelled_requests(spark, data_dir, folder)
        request_holdout = Holdout(assign_splits(labelled, "request_id"), features)
        train_cols = [*map(column, features.names), "label"]
        train_df = calls.labelled.select(*train_cols).union(
            request_holdout.train.select(*train_cols)
        )
        models = {
            model_name: current_model,
            new_name: fit_logistic(train_df, features, schedule),
        }

        comparison = computed_once(
            _compare_models(models, request_holdout.test, train_df.count())
        )
        best = comparison.where("is_chosen").first()
        tuned_model = replace(models[best.model_name], threshold=best.threshold)
        tables = {
            "comparison": comparison,
            "set_aside": rejects,
            **reports.set_aside(calls),
            **logistic_tables(spark, tuned_model, best.model_name),
        }
        return reports.publish(spark, "retraining", tables, output_dir)["comparison"]


def backtest_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model trained on earlier months.

    The preprocessor, weights and best-F1 threshold are all fitted on the earlier months.
    Also publishes calls that lack a valid label or a timestamp as ``set_aside``.
    """
    contacts, features = load_labelled_table(spark, data_dir, table)
    require_columns(contacts, ["contacted_at"], table)
    is_valid = OUTCOME.label().isNotNull() & isnotnull("contacted_at")
    labelled = contacts.where(is_valid).withColumn("label", OUTCOME.label())
    monthly_metrics = backtest_monthly(
        labelled, features, "contacted_at", Schedule(learning_rate, n_steps)
    )
    tables = {
        "backtest": monthly_metrics,
        "set_aside": contacts.where(~is_valid).hint("rebalance"),
    }
    return reports.publish(spark, "backtest", tables, output_dir)["backtest"]


def _load_labelled_requests(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the requests joined to their latest valid outcome, and the rejected outcomes."""
    requests, features = load_requests(spark, data_dir)
    requests = requests.select("request_id", *map(column, features.names))
    outcomes = read_table(spark, data_dir, "request_outcomes")
    matched_requests = stored(requests_with_outcomes(requests, outcomes), folder)
    labels = latest_labels(outcomes).select("request_id", OUTCOME.name)
    rejects = validate_outcomes(matched_requests, outcomes).dropna(subset=["reason"])
    return stored(matched_requests.join(labels, "request_id"), folder), rejects


def _compare_models(
    models: dict[str, LogisticModel], test_df: DataFrame, n_train: int
) -> DataFrame:
    """Evaluate each model at its best threshold in one scan; select the first with the top F1."""
    grid = thresholds.DASHBOARD_GRID
    group_cols = ["model_no"]
    histogram = thresholds.score_histogram(
        score_side_by_side(test_df, [*models.values()]), grid, group_cols
    )
    # A zero-count bin keeps each model in the comparison when the test set is empty.
    empty_bins = create_small_table(
        test_df.sparkSession,
        [(model_no, 0.0, 0, 0) for model_no in range(len(models))],
        "model_no int, reached double, n_yes bigint, n_no bigint",
    )
    sweep = thresholds.sweep_histogram(
        histogram.unionByName(empty_bins), grid, group_cols
    )
    best = thresholds.best_rows(sweep, group_cols).withColumn(
        "n_test", sum(map(col, CONFUSION_COLUMNS))
    )
    return best.select(
        array_literal([*models], "string")[col("model_no")].alias("model_name"),
        lit(n_train).cast("long").alias("n_train"),
        "n_test",
        "threshold",
        *CONFUSION_COLUMNS,
        *METRICS,
        thresholds.is_best("f1", ["n_test"], ties=group_cols).alias("is_chosen"),
    )
