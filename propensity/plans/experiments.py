"""Experiments that fit multiple models. All fits in an experiment share passes over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.analysis import coefficients, comparison, experiments
from propensity.analysis.experiments import (
    GRID_SCHEDULES,
    GRID_THRESHOLDS,
    SENSITIVITY_SCHEDULES,
)
from propensity.errors import InvalidInputError
from propensity.models import bayes_terms
from propensity.models.design import cached_design
from propensity.models.logistic import (
    LogisticModel,
    Schedule,
    fit_schedules,
    cached_design_matrix,
)
from propensity.models.preparation import Preparation
from propensity.models.store import logistic_tables
from propensity.models.summary import summary_from_statistics
from propensity.operators.split import Holdout
from propensity.operators.statistics import feature_statistics
from propensity.plans import reports
from propensity.plans.inputs import CONTACTS, load_holdout
from propensity.sources.small_tables import computed_once
from propensity.sources.storage import stored
from propensity.sources.tables import LEAKING_FEATURE, read_table


def schedule_sensitivity(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Report how learning rate and iteration count affect loss, test metrics and convergence."""
    holdout = load_holdout(spark, data_dir, table)
    results_df = experiments.evaluate_fits(
        holdout.test, _fit(holdout, SENSITIVITY_SCHEDULES)
    )
    return experiments.schedule_sensitivity(results_df)


def duration_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    feature: str = LEAKING_FEATURE,
) -> DataFrame:
    """Measure the model's dependence on a feature with target leakage by refitting without it."""
    holdout = load_holdout(spark, data_dir, table)
    ablation_schedule = Schedule(without=feature)
    if feature not in holdout.features.names:
        raise InvalidInputError(f"{table} has no feature {feature!r} to leave out.")
    models = _fit(holdout, reports.ablation_schedules(ablation_schedule))
    return experiments.feature_ablation(
        experiments.evaluate_fits(holdout.test, models), ablation_schedule
    )


def ablate_every_feature(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Refit without each feature in turn and measure the drop in test metrics."""
    holdout = load_holdout(spark, data_dir, table)
    schedules = [
        Schedule(without=feature) for feature in (None, *holdout.features.names)
    ]
    return experiments.leave_one_feature_out(holdout.test, _fit(holdout, schedules))


def grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank every combination of learning rate, iteration count and threshold by test F1.

    Also publishes the leaderboard, the improvement over the defaults, the most frequent
    hyperparameters among the top results, and the best model's call duration ablation.
    """
    tables = _tune(load_holdout(spark, data_dir, table))
    return reports.publish(spark, "grid-search", tables, output_dir)["grid"]


def tuned_ablation(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Compare the tuned model's performance with and without the call duration feature."""
    return _tune(load_holdout(spark, data_dir, table))["tuned_ablation"]


def feature_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    top_n: int = coefficients.TOP_N,
    output_dir: str | None = None,
) -> DataFrame:
    """Explain the default logistic model by ranking its coefficients.

    Also publishes the features with the most extreme coefficients, the schedule sensitivity and
    the duration ablation.
    """
    holdout = load_holdout(spark, data_dir, table)
    ablation_schedule = Schedule(without=LEAKING_FEATURE)
    models = _fit(
        holdout,
        [*SENSITIVITY_SCHEDULES, *reports.ablation_schedules(ablation_schedule)],
    )
    results_df = computed_once(experiments.evaluate_fits(holdout.test, models))
    terms_df = logistic_tables(spark, models[Schedule()], reports.TRAINED_MODEL)[
        "model_terms"
    ]
    tables = reports.explanation_tables(terms_df, results_df, ablation_schedule, top_n)
    return reports.publish(spark, "feature-report", tables, output_dir)["coefficients"]


def top_signed_coefficients(
    spark: SparkSession, data_dir: str, *, top_n: int = coefficients.TOP_N
) -> DataFrame:
    """Return each saved model's top positive and negative coefficients by magnitude."""
    return coefficients.top_coefficients_by_sign(
        read_table(spark, data_dir, "model_terms"), top_n
    )


def compare_classifiers(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Compare logistic regression and naive Bayes on one split, each at its best threshold."""
    holdout = load_holdout(spark, data_dir, table)
    features = holdout.features
    stats_df = stored(feature_statistics(holdout.train, features, ["label"]))
    bayes_scored_df = bayes_terms.score(
        holdout.test, [bayes_terms.fit_terms_from_statistics(stats_df, features)]
    )
    preparation = Preparation.for_logistic(
        summary_from_statistics(stats_df, features), features
    )
    with cached_design(holdout.train, preparation) as design_matrix:
        (logistic_model,) = fit_schedules(design_matrix, [Schedule()]).values()
    probability_cols = {"logistic": col("by_logistic"), "bayes": col("probability")}
    return comparison.compare_at_best_thresholds(
        logistic_model.score(bayes_scored_df, "by_logistic"), probability_cols
    )


def _fit(
    holdout: Holdout, schedules: Sequence[Schedule]
) -> dict[Schedule, LogisticModel]:
    with cached_design_matrix(holdout.train, holdout.features) as design_matrix:
        return fit_schedules(design_matrix, schedules)


def _tune(holdout: Holdout) -> reports.Tables:
    with cached_design_matrix(holdout.train, holdout.features) as design_matrix:
        models = fit_schedules(design_matrix, GRID_SCHEDULES)
        results_df = computed_once(
            experiments.evaluate_fits(holdout.test, models, GRID_THRESHOLDS)
        )
        return reports.tuning_tables(
            design_matrix, holdout.test, results_df, LEAKING_FEATURE
        )
