"""Build the sets of output tables that jobs publish. Larger studies combine several sets.

Within a set, the data is aggregated once and the tables are views of that aggregate.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from propensity.analysis import coefficients, encoding, experiments
from propensity.concurrency import call_concurrently
from propensity.functions.cells import OUTCOME, text
from propensity.functions.decisions import DEFAULT_THRESHOLD
from propensity.functions.metrics import CONFUSION_COLUMNS, METRICS
from propensity.models.design import AnyDesignMatrix
from propensity.models.logistic import LogisticModel, Schedule, fit_schedules
from propensity.models.preparation import Preparation
from propensity.models.store import logistic_tables
from propensity.models.summary import (
    Summary,
    collect_summaries,
    merge_summaries,
    moments_table,
    summary_from_statistics,
)
from propensity.operators import evaluation, imputation, profiling, thresholds
from propensity.operators.features import Features
from propensity.operators.selection import exact_medians
from propensity.operators.split import TEST, TRAIN, Holdout
from propensity.operators.statistics import feature_statistics
from propensity.sources.small_tables import computed_once
from propensity.sources.storage import stored
from propensity.sources.versions import OutputFolder

Tables = dict[str, DataFrame]

BY_SPLIT = ["split_name"]
TRAINED_MODEL = "logistic"
_MODEL_TABLES = ("saved_models", "model_terms", "bayes_terms")


def publish(
    spark: SparkSession,
    job_name: str,
    tables: Tables,
    output_dir: str | None,
    model_dir: str | None = None,
) -> Tables:
    """Publish a job's tables, and also publish any model tables to ``model_dir`` if given."""
    published = OutputFolder.at(spark, output_dir, job_name).publish(tables)
    publish_model(spark, tables, model_dir, output_dir)
    return published


def publish_model(
    spark: SparkSession, tables: Tables, model_dir: str | None, output_dir: str | None
) -> None:
    """Publish a job's model tables as the current version in ``model_dir``, if given."""
    if model_dir and model_dir != output_dir:
        model_tables = {
            name: table for name, table in tables.items() if name in _MODEL_TABLES
        }
        OutputFolder.at(spark, model_dir, "model").publish(model_tables)


def exploration_tables(df: DataFrame, features: Features) -> Tables:
    """Profile a raw labelled table: size, class balance, numeric statistics and sentinel counts."""
    labelled = df.withColumn("label", OUTCOME.label())
    # Only the sentinel level is reported, so collapse all other levels into one group.
    sentinel = features.sentinel
    sentinel_cols = {
        name: when(text(name) == sentinel, sentinel) for name in features.categorical
    }
    statistics, medians = call_concurrently(
        df.sparkSession,
        lambda: computed_once(
            feature_statistics(labelled.withColumns(sentinel_cols), features, ["label"])
        ),
        lambda: exact_medians(df, features.numeric),
    )
    first_feature_stats = statistics.where(col("feature") == features.names[0])
    counts = first_feature_stats.withColumnRenamed("n_rows", "count")
    overall_summary = merge_summaries(collect_summaries(statistics, features).values())
    numeric_stats = moments_table(df.sparkSession, overall_summary, features)
    return {
        "dataset_summary": profiling.summary_from_counts(counts, features),
        "class_distribution": profiling.distribution_from_counts(counts),
        "numeric_profile": profiling.profile_from_statistics(numeric_stats, medians),
        "sentinel_audit": profiling.sentinel_audit(statistics, features),
    }


def preparation(holdout: Holdout) -> tuple[Summary, Tables]:
    """Return the training summary and reports on the imputation, encoding and scaling it yields."""
    features = holdout.features
    statistics = stored(feature_statistics(holdout.labelled, features, BY_SPLIT))
    is_numeric = col("n_present").isNotNull()
    is_train = col("split_name") == TRAIN
    numeric_stats = statistics.where(is_numeric)
    level_stats = statistics.where(~is_numeric)
    train_summary = summary_from_statistics(statistics.where(is_train), features)
    encoder = Preparation.unscaled(train_summary, features)
    audit = profiling.sentinel_audit(level_stats, features, [TRAIN])
    return train_summary, {
        "preparation_summary": encoding.preparation_summary(
            statistics, encoder.n_terms, features
        ),
        "encoded_columns": encoder.layout(statistics.sparkSession),
        "train_sentinel_audit": audit.where(col("scope") == TRAIN),
        "imputation": imputation.imputation_report(
            numeric_stats, level_stats, features
        ),
        "encoding": encoding.encoding_report(level_stats, features),
        "scaling": encoding.scaling_report(holdout.train, train_summary, features),
    }


def set_aside(holdout: Holdout) -> Tables:
    """Return rows without a valid label, rebalanced to avoid writing one file per input task."""
    return {"unlabelled": holdout.unlabelled.hint("rebalance")}


def sweep_splits(scored: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Compute confusion counts and metrics per split at each grid threshold and the default."""
    return computed_once(
        thresholds.sweep_thresholds(
            scored, sorted({*grid, DEFAULT_THRESHOLD}), BY_SPLIT
        )
    )


def filter_test_sweep(sweep: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Filter the output of :func:`sweep_splits` to the test split and the given thresholds."""
    return sweep.where((col("split_name") == TEST) & col("threshold").isin(*grid))


def training(
    holdout: Holdout, model: LogisticModel, sweep: DataFrame, model_name: str
) -> Tables:
    """Build the training outputs: model tables, loss curve, metrics and unlabelled rows."""
    spark = sweep.sparkSession
    metrics = sweep.where(col("threshold") == DEFAULT_THRESHOLD).select(
        "split_name",
        sum(map(col, CONFUSION_COLUMNS)).alias("n_rows"),
        *CONFUSION_COLUMNS,
        *METRICS,
        lit(model.preparation.n_terms).alias("n_encoded"),
        lit(model.losses[-1]).alias("final_loss"),
    )
    return {
        **set_aside(holdout),
        "training_metrics": metrics,
        "loss_curve": model.loss_curve(spark),
        **logistic_tables(spark, model, model_name),
    }


def evaluation_tables(
    holdout: Holdout,
    model: LogisticModel,
    sweep: DataFrame,
    eval_thresholds: Sequence[float],
) -> Tables:
    """Compare train and test metrics per threshold, with confusion counts and sample predictions."""
    metrics = sweep.where(col("threshold").isin(*eval_thresholds))
    class_count_exprs = ["tp + fn AS n_yes", "fp + tn AS n_no"]
    return {
        "sample_predictions": evaluation.prediction_sample(
            holdout.test, model.score, eval_thresholds
        ),
        "evaluation": evaluation.pivot_split_metrics(metrics),
        "confusion_matrices": metrics.select(
            "threshold", "split_name", *CONFUSION_COLUMNS
        ),
        "test_class_counts": filter_test_sweep(sweep, [DEFAULT_THRESHOLD]).selectExpr(
            *class_count_exprs
        ),
    }


def threshold_tables(sweep: DataFrame, grid: Sequence[float]) -> Tables:
    """Report test metrics for each grid threshold, the best thresholds and standard comparisons."""
    test_sweep = filter_test_sweep(sweep, grid)
    tables = {
        "thresholds": thresholds.mark_best(
            thresholds.gains_over_baseline(test_sweep, BY_SPLIT), BY_SPLIT
        ),
        "best_thresholds": thresholds.best_thresholds(test_sweep, BY_SPLIT),
        "threshold_comparison": filter_test_sweep(
            sweep, thresholds.COMPARISON_THRESHOLDS
        ),
        "threshold_tradeoff": thresholds.tradeoff(test_sweep, BY_SPLIT),
    }
    return {name: table.drop("split_name") for name, table in tables.items()}


def explanation_tables(
    terms: DataFrame, results: DataFrame, ablated: Schedule, top_n: int
) -> Tables:
    """Report a model's ranked coefficients, schedule sensitivity and feature ablation results."""
    ranked = coefficients.coefficient_table(terms, top_n)
    return {
        "coefficients": ranked.drop("model_name"),
        "top_coefficients": coefficients.top_coefficients(ranked),
        "extreme_coefficients": coefficients.extreme_coefficients(ranked),
        "schedule_sensitivity": experiments.schedule_sensitivity(results),
        "ablation": experiments.feature_ablation(results, ablated),
    }


def tuning_tables(
    design: AnyDesignMatrix,
    test_df: DataFrame,
    results: DataFrame,
    ablated_feature: str,
) -> Tables:
    """Report ranked grid search results. The ablation refits the best model without retuning."""
    ranked = computed_once(experiments.rank_grid(results))
    best = ranked.where("best_f1").first()
    ablated = Schedule(best.learning_rate, best.n_steps, ablated_feature)
    ablated_results = experiments.evaluate_fits(
        test_df, fit_schedules(design, [ablated]), [best.threshold]
    )
    combined_results = results.where(col("without").isNull()).unionByName(
        ablated_results
    )
    return {
        "tuned_ablation": experiments.feature_ablation(
            combined_results, ablated, best.threshold
        ),
        "grid": ranked,
        "grid_leaderboard": experiments.leaderboard(ranked),
        "grid_default": experiments.gain_over_default(ranked),
        "grid_contenders": experiments.summarise_top_hyperparameters(ranked),
    }


def ablation_schedules(ablated: Schedule) -> list[Schedule]:
    """Return the training schedules with and without the ablated feature."""
    return [replace(ablated, without=None), ablated]
