"""Training jobs for logistic regression models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from propensity.analysis.coefficients import coefficient_table
from propensity.analysis.targeting import tune_threshold
from propensity.functions.decisions import DEFAULT_THRESHOLD, classify
from propensity.functions.metrics import CONFUSION_COLUMNS, confusion_counts
from propensity.models import per_group
from propensity.models.logistic import (
    LEARNING_RATE,
    N_STEPS,
    Schedule,
    fit_converged,
    fit_logistic,
    cached_design_matrix,
)
from propensity.models.preparation import Preparation
from propensity.models.resumable import train_with_checkpoints
from propensity.models.store import logistic_tables, preprocessor_table
from propensity.models.summary import summarise
from propensity.operators.copies import deduplicate_by_key
from propensity.operators.identity import parse_content_id
from propensity.operators.split import SEED, TEST_SHARE
from propensity.plans import reports
from propensity.plans.ingestion import parse_with_content_ids
from propensity.plans.inputs import (
    CONTACTS,
    EXTENDED_CONTACTS,
    build_holdout,
    load_holdout,
)
from propensity.plans.reports import TRAINED_MODEL
from propensity.sources.tables import LEAKING_FEATURE, read_table
from propensity.sources.versions import OutputFolder


def train_logistic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
    model_name: str = TRAINED_MODEL,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the logistic model, evaluate it on both splits and save it for scoring.

    Also publishes the per-step loss, the named coefficients and the rows rejected for an
    invalid label.
    """
    holdout = load_holdout(spark, data_dir, table)
    model = fit_logistic(
        holdout.train, holdout.features, Schedule(learning_rate, n_steps)
    )
    sweep_df = reports.sweep_splits(model.score(holdout.labelled), [DEFAULT_THRESHOLD])
    tables = reports.training(holdout, model, sweep_df, model_name)
    tables["coefficients"] = coefficient_table(tables["model_terms"]).drop("model_name")
    return reports.publish(spark, "training", tables, output_dir, model_dir)[
        "training_metrics"
    ]


def train_from_plain_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    learning_rate: float = 0.1,
    n_steps: int = 3000,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    exclude: Sequence[str] = (LEAKING_FEATURE,),
    model_name: str = TRAINED_MODEL,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, score and save the logistic model using export files without row IDs.

    Reads ``contact_lines``, or the given ``files`` in ``data_dir``, which may have any schema with
    a ``y`` column. Splits are assigned by record content, so they do not depend on file names,
    line order or file boundaries. Returns each labelled record's split and probability.
    Also publishes the metrics for both splits, the rejected lines and the unlabelled rows.
    """
    schedule = Schedule(learning_rate, n_steps)
    with OutputFolder.at(spark, output_dir, "training").new_version() as version:
        contacts = version.write_all(parse_with_content_ids(spark, data_dir, files))[
            "contacts"
        ]
        holdout = build_holdout(contacts, "the export files", test_share, seed).without(
            *exclude
        )
        model = fit_logistic(holdout.train, holdout.features, schedule)
        scored_df = model.score(holdout.labelled)
        output_cols = [
            *parse_content_id("row_id"),
            "split_name",
            "label",
            "probability",
        ]
        scores = version.write("scores", scored_df.select(*output_cols))
        tables = reports.training(
            holdout, model, reports.sweep_splits(scores, []), model_name
        )
        version.write_all(tables)
    reports.publish_model(spark, tables, model_dir, output_dir)
    return scores


def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = EXTENDED_CONTACTS,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
) -> DataFrame:
    """Fit the logistic model on a table with any schema and return its bias and weights."""
    holdout = load_holdout(spark, data_dir, table)
    model = fit_logistic(
        holdout.train, holdout.features, Schedule(learning_rate, n_steps)
    )
    return model.parameters(spark)


def approx_logistic_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    tolerance: float = 0.05,
) -> DataFrame:
    """Approximate the default model in about three data passes and score the test set.

    Fitting stops once a pass changes no weight by more than ``tolerance``. The remaining error is
    roughly ``tolerance`` squared.
    """
    holdout = load_holdout(spark, data_dir, table)
    model = fit_logistic(holdout.train, holdout.features, tolerance=tolerance)
    return model.score(holdout.test).select("row_id", "label", "probability")


def logistic_converged(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Train the logistic model to convergence and score both splits."""
    holdout = load_holdout(spark, data_dir, table)
    with cached_design_matrix(holdout.train, holdout.features) as design:
        model = fit_converged(design)
    return model.score(holdout.labelled).select(
        "row_id", "split_name", "label", "probability"
    )


def resumable_training(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
    pause_after: int = 400,
    model_name: str = TRAINED_MODEL,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train for ``pause_after`` steps, resume from the checkpoint and return the full loss curve.

    If the job is interrupted, rerunning it with the same ``output_dir`` resumes from the last
    checkpoint. The model is published once the schedule is complete.
    """
    output = OutputFolder.at(spark, output_dir, "resumable-training")
    checkpoints = OutputFolder(spark, f"{output.path}/progress-{output.next_number()}")
    holdout = load_holdout(spark, data_dir)
    schedule = Schedule(learning_rate, n_steps)

    train_with_checkpoints(
        holdout.train, holdout.features, schedule, checkpoints, until=pause_after
    )
    model = train_with_checkpoints(
        holdout.train, holdout.features, schedule, checkpoints
    )
    tables = {
        "loss_curve": model.loss_curve(spark),
        **logistic_tables(spark, model, model_name),
    }
    published_tables = output.publish(tables)
    reports.publish_model(spark, tables, model_dir, output_dir)
    return published_tables["loss_curve"]


def pre_call_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = "pre_call",
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which clients to call using only features available before the call.

    The model is trained to convergence without call duration, and its threshold is tuned to
    maximise test F1. Publishes the model, the threshold and the test metrics at that threshold.
    """
    holdout = load_holdout(spark, data_dir).without(LEAKING_FEATURE)
    with cached_design_matrix(holdout.train, holdout.features) as design:
        model = fit_converged(design)
    model, best_metrics = tune_threshold(model, holdout.test)
    threshold = model.threshold
    tables = {"test_metrics": best_metrics, **logistic_tables(spark, model, model_name)}
    reports.publish(spark, "pre-call-model", tables, output_dir, model_dir)

    scored_df = model.score(read_table(spark, data_dir, "score_requests"))
    deduped_df = deduplicate_by_key(
        scored_df.select("request_id", "probability"), "request_id"
    )
    return deduped_df.withColumns(
        {"threshold": lit(threshold), "predicted": classify(threshold)}
    )


def logistic_by_branch(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
    max_task_rows: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and evaluate one logistic model per branch, using a shared preprocessor.

    Also publishes each branch's bias and weights, and the preprocessor. Branches with more than
    ``max_task_rows`` rows (by default, an even share of the workload) are fitted by multiple tasks.
    """
    group_key = "branch_id"
    holdout = load_holdout(spark, data_dir)
    train_summary = summarise(holdout.train, holdout.features)
    preprocessor = Preparation.for_logistic(train_summary, holdout.features)
    schedule = Schedule(learning_rate, n_steps)
    max_task_rows = max_task_rows or per_group.max_rows_per_task(
        spark, train_summary.n_rows
    )
    with OutputFolder.at(spark, output_dir, "branch-models").new_version() as version:
        fitted_df = per_group.fit_per_group(
            holdout.train, preprocessor, group_key, schedule, max_task_rows
        )
        models_df = version.write("branch_models", fitted_df)
        scored_df = per_group.score_per_group(
            holdout.test, models_df, preprocessor, group_key, max_task_rows
        )
        confusion_df = scored_df.groupBy(group_key).agg(
            *confusion_counts(DEFAULT_THRESHOLD)
        )
        train_stats_df = models_df.where(isnull("term_no")).select(
            group_key, "n_train", "final_loss"
        )
        tables = {
            "branch_metrics": train_stats_df.join(
                confusion_df, group_key, "left"
            ).fillna(0, CONFUSION_COLUMNS),
            "branch_weights": per_group.group_parameters(
                models_df, preprocessor, group_key
            ),
            "preparation": preprocessor_table(spark, preprocessor),
        }
        return version.write_all(tables)["branch_metrics"]
