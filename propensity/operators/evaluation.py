"""Model-agnostic evaluation of scores against labels at a single threshold.

A *scored* table has a ``probability`` and a 0/1 ``label`` column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from propensity.functions.cells import OUTCOME, Target, column
from propensity.functions.decisions import (
    DEFAULT_THRESHOLD,
    OUTREACH_THRESHOLD,
    classify,
)
from propensity.functions.metrics import (
    CONFUSION_COLUMNS,
    METRICS,
    confusion_counts,
    metric_columns,
    row_log_loss,
    value_where,
)
from propensity.operators.features import Features
from propensity.operators.profiling import explode_segments
from propensity.operators.split import TEST, TRAIN, take_split_sample

SAMPLE_SIZE = 15


def normalise_score_log(log_df: DataFrame, target: Target = OUTCOME) -> DataFrame:
    """Convert a score log to a scored table, encoding labels and nulling invalid probabilities."""
    probability = col("probability")
    valid_probability = when(probability.between(0, 1), probability)
    return log_df.withColumns(
        {"label": target.label(), "probability": valid_probability}
    )


def filter_valid_scores(log_df: DataFrame, target: Target = OUTCOME) -> DataFrame:
    """Return the score log rows that have a valid label and a probability in [0, 1]."""
    has_valid_label = column(target.name).isin(target.positive, target.negative)
    valid_df = log_df.where(has_valid_label & col("probability").between(0, 1))
    return valid_df.withColumn("label", target.label())


def threshold_suffix(threshold: float) -> str:
    """Format a threshold as a column name suffix, e.g. 0.5 as ``05``."""
    return f"{threshold:g}".replace(".", "")


def classification_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and metrics per group.

    ``n_skipped`` counts the rows with a null label or score.
    """
    is_skipped = col("label").isNull() | col("probability").isNull()
    counts_df = scored_df.groupBy(*by).agg(
        count_if(is_skipped).alias("n_skipped"), *confusion_counts(threshold)
    )
    return counts_df.withColumns(metric_columns())


def log_loss(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean binary cross-entropy per group, over the ``n_rows`` with a label and a score."""
    grouped_losses = scored_df.withColumn("loss", row_log_loss()).groupBy(*by)
    return grouped_losses.agg(
        count("loss").alias("n_rows"), avg("loss").alias("log_loss")
    )


def pivot_split_metrics(sweep_df: DataFrame) -> DataFrame:
    """Pivot a sweep on ``split_name`` into train and test values per threshold and metric."""
    long_df = sweep_df.unpivot(
        ["split_name", "threshold"], list(METRICS), "metric", "value"
    )
    return long_df.groupBy("threshold", "metric").agg(
        *(
            coalesce(value_where(col("split_name") == name, "value"), lit(0.0)).alias(
                f"{name}_value"
            )
            for name in (TRAIN, TEST)
        )
    )


def prediction_sample(
    split_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    thresholds: Sequence[float] = (DEFAULT_THRESHOLD, OUTREACH_THRESHOLD),
    size: int = SAMPLE_SIZE,
    id_column: str = "row_id",
) -> DataFrame:
    """Score the first rows of a split, in its shuffled order, with one prediction per threshold.

    ``correct`` indicates whether the prediction at the first threshold matches the label.
    """
    scored_df = score_fn(take_split_sample(split_df, size))
    return scored_df.select(
        "sample_no",
        id_column,
        F.round("probability", 4).alias("probability"),
        *(
            classify(threshold).alias(f"predicted_{threshold_suffix(threshold)}")
            for threshold in thresholds
        ),
        "label",
        (classify(thresholds[0]) == col("label")).alias("correct"),
    )


def segment_metrics(
    scored_df: DataFrame,
    records_df: DataFrame,
    features: Features,
    by: Sequence[str],
    threshold: float = OUTREACH_THRESHOLD,
    id_column: str = "row_id",
) -> DataFrame:
    """Compute metrics per group for each level of the scored records' categorical features.

    Scores are pre-aggregated per record, so a frequently scored record cannot skew the join.
    """
    counts_df = scored_df.groupBy(id_column, *by).agg(*confusion_counts(threshold))
    levels_df = records_df.select(id_column, *map(column, features.categorical))
    return (
        explode_segments(
            counts_df.join(levels_df, id_column),
            features,
            keep=[*by, *CONFUSION_COLUMNS],
        )
        .groupBy(*by, "feature", "level_name")
        .agg(*(F.sum(name).alias(name) for name in CONFUSION_COLUMNS))
        .withColumns(metric_columns())
    )
