"""Logistic model experiments: training schedule sensitivity, feature ablation and grid search.

:func:`evaluate_fits` scores all models in one scan and returns one row per model and threshold.
The other operators are views of those results. Hyperparameters selected this way are tuned on the
evaluation data, so the best scores are somewhat optimistic.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_set,
    desc,
    max_by,
    min_by,
    row_number,
    sort_array,
    when,
)

from propensity.functions.decisions import DEFAULT_THRESHOLD
from propensity.functions.literals import array_literal
from propensity.functions.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    confusion_counts,
    metric_columns,
    row_log_loss,
    value_where,
)
from propensity.models.logistic import LogisticModel, Schedule, score_side_by_side
from propensity.operators.thresholds import is_best, sweep_thresholds


def build_schedule_grid(
    learning_rates: Iterable[float], step_counts: Iterable[int]
) -> tuple[Schedule, ...]:
    """Build a schedule for every combination of learning rate and step count."""
    return tuple(
        Schedule(rate, n_steps)
        for rate, n_steps in product(learning_rates, step_counts)
    )


# Default search spaces: learning rates, step counts and decision thresholds.
SENSITIVITY_SCHEDULES = build_schedule_grid((0.001, 0.01, 0.05), (500, 1000))
GRID_SCHEDULES = build_schedule_grid((0.01, 0.03, 0.05, 0.07, 0.1), (1000, 2000, 3000))
GRID_THRESHOLDS = (0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.50)
# Number of top grid rows in the leaderboard and in the hyperparameter summary.
LEADERBOARD_SIZE = 10
N_TOP_CANDIDATES = 20
# An ablation is flagged as noticeable when F1 drops by more than this.
NOTICEABLE_F1_CHANGE = 0.01
FULL_SETTING = "full_features"

_SPLIT_COLUMNS = ["split_name"]
_HYPERPARAMETER_COLUMNS = ("learning_rate", "n_steps", "threshold")


def evaluate_fits(
    df: DataFrame,
    models: Mapping[Schedule, LogisticModel],
    thresholds: Sequence[float] = (DEFAULT_THRESHOLD,),
) -> DataFrame:
    """Return confusion counts, metrics and training loss per model and threshold for a split."""
    scored_df = score_side_by_side(df, list(models.values()))
    return _with_hyperparameters(
        sweep_thresholds(scored_df, thresholds, [*_SPLIT_COLUMNS, "model_no"]), models
    )


def schedule_sensitivity(
    results_df: DataFrame, schedules: Sequence[Schedule] = SENSITIVITY_SCHEDULES
) -> DataFrame:
    """Report loss and metrics per schedule, comparing each learning rate's shortest and longest run.

    ``improved`` means the loss fell between the two runs, and ``stable`` means it did not double.
    """
    rate_window = Window.partitionBy("learning_rate")
    shortest_run_loss = min_by("train_loss", "n_steps").over(rate_window)
    longest_run_loss = max_by("train_loss", "n_steps").over(rate_window)
    return _filter_full_feature_fits(results_df, schedules, [DEFAULT_THRESHOLD]).select(
        "learning_rate",
        "n_steps",
        "train_loss",
        *METRICS,
        is_best("f1", _SPLIT_COLUMNS, ties=_HYPERPARAMETER_COLUMNS).alias("is_best"),
        (longest_run_loss < shortest_run_loss).alias("improved"),
        (shortest_run_loss > longest_run_loss / 2).alias("stable"),
    )


def feature_ablation(
    results_df: DataFrame,
    ablated_schedule: Schedule,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare a schedule with and without its ablated feature. Changes are full minus ablated."""
    is_full_model = col("without").isNull()

    def compute_delta(metric: str) -> Column:
        signed_metric = when(is_full_model, col(metric)).otherwise(-col(metric))
        return F.sum(signed_metric).over(Window.partitionBy(*_SPLIT_COLUMNS))

    is_compared = is_full_model | (col("without") == ablated_schedule.without)
    return results_df.where(
        is_compared & _matches_hyperparameters([ablated_schedule], [threshold])
    ).select(
        when(is_full_model, FULL_SETTING)
        .otherwise(f"without_{ablated_schedule.without}")
        .alias("setting"),
        *CONFUSION_COLUMNS,
        *METRICS,
        compute_delta("f1").alias("f1_change"),
        compute_delta("recall").alias("recall_change"),
        (compute_delta("f1") > NOTICEABLE_F1_CHANGE).alias("noticeable"),
    )


def leave_one_feature_out(
    df: DataFrame, models: Mapping[Schedule, LogisticModel]
) -> DataFrame:
    """Measure the drop in F1 and recall per feature, given a full model and one without each feature."""
    metrics_df = (
        score_side_by_side(df, list(models.values()))
        .groupBy(*_SPLIT_COLUMNS, "model_no")
        .agg(
            *confusion_counts(DEFAULT_THRESHOLD), avg(row_log_loss()).alias("test_loss")
        )
        .withColumns(metric_columns())
    )
    is_full_model = col("without").isNull()
    split_window = Window.partitionBy(*_SPLIT_COLUMNS)
    deltas = [
        (value_where(is_full_model, metric).over(split_window) - col(metric)).alias(
            f"{metric}_change"
        )
        for metric in ("f1", "recall")
    ]
    comparison_df = _with_hyperparameters(metrics_df, models).select(
        col("without").alias("feature"), "f1", "recall", "test_loss", *deltas
    )
    return comparison_df.where(col("feature").isNotNull())


def rank_grid(
    results_df: DataFrame,
    schedules: Sequence[Schedule] = GRID_SCHEDULES,
    thresholds: Sequence[float] = GRID_THRESHOLDS,
) -> DataFrame:
    """Rank the grid by F1, breaking ties by lowest hyperparameters, and flag each metric's best row."""
    f1_window = Window.partitionBy(*_SPLIT_COLUMNS).orderBy(
        desc("f1"), *_HYPERPARAMETER_COLUMNS
    )
    ranked_df = _filter_full_feature_fits(results_df, schedules, thresholds).withColumn(
        "f1_rank", row_number().over(f1_window)
    )
    best_flags = [
        is_best(metric, _SPLIT_COLUMNS, ties=["f1_rank"]).alias(f"best_{metric}")
        for metric in ("f1", "recall", "precision")
    ]
    return ranked_df.select(
        *_HYPERPARAMETER_COLUMNS,
        "train_loss",
        *CONFUSION_COLUMNS,
        *METRICS,
        "f1_rank",
        *best_flags,
    )


def leaderboard(ranked_df: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the best ``top_n`` rows of a ranked grid."""
    return ranked_df.where(col("f1_rank") <= top_n).select(
        "f1_rank", *_HYPERPARAMETER_COLUMNS, *METRICS, "train_loss"
    )


def summarise_top_hyperparameters(
    ranked_df: DataFrame, top_n: int = N_TOP_CANDIDATES
) -> DataFrame:
    """Return the distinct and maximum learning rates and step counts in the best ``top_n`` rows."""
    return leaderboard(ranked_df, top_n).agg(
        sort_array(collect_set("learning_rate")).alias("top_rates"),
        sort_array(collect_set("n_steps")).alias("top_steps"),
        F.max("learning_rate").alias("highest_rate"),
        F.max("n_steps").alias("most_steps"),
    )


def gain_over_default(
    ranked_df: DataFrame,
    default_schedule: Schedule = Schedule(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the default configuration's rank, F1 and gain from tuning; empty if it is not in the grid."""
    is_default = _matches_hyperparameters([default_schedule], [threshold])
    return ranked_df.agg(
        value_where(is_default, "f1_rank").alias("default_rank"),
        value_where(is_default, "f1").alias("default_f1"),
        (F.max("f1") - value_where(is_default, "f1")).alias("f1_gain"),
    ).dropna()


def _with_hyperparameters(
    metrics_df: DataFrame, models: Mapping[Schedule, LogisticModel]
) -> DataFrame:
    lookup_arrays = {
        "learning_rate": array_literal(
            [schedule.learning_rate for schedule in models], "double"
        ),
        "n_steps": array_literal([schedule.n_steps for schedule in models], "int"),
        "without": array_literal([schedule.without for schedule in models], "string"),
        "train_loss": array_literal(
            [model.losses[-1] for model in models.values()], "double"
        ),
    }
    model_columns = {
        name: values[col("model_no")] for name, values in lookup_arrays.items()
    }
    return metrics_df.withColumns(model_columns).drop("model_no")


def _matches_hyperparameters(
    schedules: Sequence[Schedule], thresholds: Sequence[float]
) -> Column:
    """Check that a row matches one schedule's learning rate and step count, and one of ``thresholds``."""
    rate_step_pairs = array_literal(
        [[schedule.learning_rate, schedule.n_steps] for schedule in schedules],
        "array<double>",
    )
    matches_schedule = array_contains(
        rate_step_pairs, array("learning_rate", "n_steps")
    )
    return matches_schedule & col("threshold").isin(*thresholds)


def _filter_full_feature_fits(
    results_df: DataFrame, schedules: Sequence[Schedule], thresholds: Sequence[float]
) -> DataFrame:
    return results_df.where(
        col("without").isNull() & _matches_hyperparameters(schedules, thresholds)
    )
