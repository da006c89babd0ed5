"""Decision threshold selection for scored tables.

A sweep reads each score once, regardless of the number of thresholds: scores are bucketed by the
highest threshold they meet, and all counts and metrics are derived from that histogram.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    max_by,
    row_number,
    struct,
    when,
)

from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.decisions import DEFAULT_THRESHOLD, OUTREACH_THRESHOLD
from propensity.functions.literals import array_literal
from propensity.functions.metrics import (
    CONFUSION_COLUMNS,
    class_counts,
    metric_columns,
    sum_where,
    value_where,
)
from propensity.operators.evaluation import threshold_suffix
from propensity.operators.split import TEST, TRAIN


def threshold_grid(first_pct: int, last_pct: int, step: int = 1) -> tuple[float, ...]:
    """Convert an inclusive percentage range to thresholds, each the double nearest its decimal."""
    return tuple(pct / 100 for pct in range(first_pct, last_pct + 1, step))


# Standard grids for reports, the dashboard and a fine-grained search of low thresholds.
REPORT_GRID = threshold_grid(10, 90, 10)
DASHBOARD_GRID = threshold_grid(10, 95, 5)
SEARCH_GRID = threshold_grid(1, 60)
# Thresholds compared in reports, and those highlighted from the fine-grained search.
COMPARISON_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
SEARCH_HIGHLIGHTS = (0.01, 0.03, 0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50)

_BELOW_MIN_THRESHOLD = -1.0
_MAX_FUSED_THRESHOLDS = 32


def threshold_bucket(
    thresholds: Sequence[float], probability_column: str = "probability"
) -> Column:
    """Binary-search for the highest threshold at or below the probability; -1 if there is none."""

    def build_search_sql(bounds: Sequence[float]) -> str:
        if len(bounds) == 1:
            return f"{bounds[0]!r}D"
        lower = bounds[: len(bounds) // 2]
        upper = bounds[len(bounds) // 2 :]
        return f"IF({probability_column} >= {upper[0]!r}D, {build_search_sql(upper)}, {build_search_sql(lower)})"

    bucket = expr(
        build_search_sql([_BELOW_MIN_THRESHOLD, *sorted(map(float, thresholds))])
    )
    return (
        without_whole_stage_codegen(bucket)
        if len(thresholds) > _MAX_FUSED_THRESHOLDS
        else bucket
    )


def score_histogram(
    scored: DataFrame, thresholds: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return ``n_yes`` and ``n_no`` per group and threshold bucket (the ``reached`` column)."""
    bucket = when(col("probability").isNotNull(), threshold_bucket(thresholds))
    return scored.groupBy(*by, bucket.alias("reached")).agg(*class_counts())


def sweep_histogram(
    histogram: DataFrame, thresholds: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and metrics per group and threshold from a :func:`score_histogram`."""
    # Each group has at most one row per threshold. Repartitioning by group first lets the explode,
    # the aggregation and any downstream ranking share one small shuffle.
    partitioned = histogram.repartition(*by) if by else histogram
    predicted_yes = col("reached") >= col("threshold")
    confusion_cells = (
        (predicted_yes, "n_yes"),
        (predicted_yes, "n_no"),
        (~predicted_yes, "n_no"),
        (~predicted_yes, "n_yes"),
    )
    grid = array_literal(sorted(set(thresholds)), "double")
    return (
        partitioned.withColumn("threshold", explode(grid))
        .groupBy(*by, "threshold")
        .agg(
            *(
                sum_where(*cell).alias(name)
                for name, cell in zip(CONFUSION_COLUMNS, confusion_cells)
            )
        )
        .withColumns(metric_columns())
    )


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and metrics per group and threshold; score >= threshold is positive."""
    return sweep_histogram(score_histogram(scored, thresholds, by), thresholds, by)


def sweep_by_attribute(
    scored: DataFrame,
    records: DataFrame,
    attribute: str,
    thresholds: Sequence[float],
    by: Sequence[str],
    id_column: str = "row_id",
) -> DataFrame:
    """Sweep thresholds per group and non-null value of ``attribute``, joined from ``records``.

    Scores are pre-aggregated per record, so a record with many scores cannot skew the join.
    """
    histogram = (
        score_histogram(scored, thresholds, [id_column, *by])
        .join(records.select(id_column, attribute).dropna(), id_column)
        .groupBy(*by, attribute, "reached")
        .agg(F.sum("n_yes").alias("n_yes"), F.sum("n_no").alias("n_no"))
    )
    return sweep_histogram(histogram, thresholds, [*by, attribute])


def is_best(
    metric: str, by: Sequence[str], ties: Sequence[str] = ("threshold",)
) -> Column:
    """Flag the row with the highest ``metric`` per group, using ``ties`` as ascending tie-breakers."""
    return row_number().over(Window.partitionBy(*by).orderBy(desc(metric), *ties)) == 1


def best_rows(sweep_df: DataFrame, by: Sequence[str], metric: str = "f1") -> DataFrame:
    """Return each group's row with the highest ``metric``, breaking ties by lowest threshold."""
    return (
        sweep_df.withColumn("is_best", is_best(metric, by))
        .where("is_best")
        .drop("is_best")
    )


def mark_best(sweep_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the flags ``best_f1`` and ``best_recall``."""
    return sweep_df.withColumns(
        {f"best_{metric}": is_best(metric, by) for metric in ("f1", "recall")}
    )


def best_thresholds(
    sweep_df: DataFrame, by: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Return each group's best F1 and best recall, and the lowest threshold that achieves each.

    If ``decimals`` is set, metrics are rounded to that many places before they are compared.
    """
    aggregates = []
    for metric in ("f1", "recall"):
        value = col(metric) if decimals is None else F.round(metric, decimals)
        best_threshold = max_by("threshold", struct(value, -col("threshold")))
        aggregates += [
            best_threshold.alias(f"best_{metric}_threshold"),
            F.max(value).alias(f"best_{metric}"),
        ]
    return sweep_df.groupBy(*by).agg(*aggregates)


def gains_over_baseline(
    sweep_df: DataFrame, by: Sequence[str], baseline: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``extra_tp`` and ``extra_fp``: each row's counts minus those at threshold ``baseline``."""
    is_baseline = col("threshold") == baseline
    group_window = Window.partitionBy(*by)
    deltas = {
        name: col(name) - value_where(is_baseline, name).over(group_window)
        for name in ("tp", "fp")
    }
    return sweep_df.withColumns(
        {f"extra_{name}": value for name, value in deltas.items()}
    )


def tradeoff(
    sweep_df: DataFrame,
    by: Sequence[str],
    high: float = DEFAULT_THRESHOLD,
    low: float = OUTREACH_THRESHOLD,
) -> DataFrame:
    """Return the additional true and false positives per group from lowering the threshold."""

    def metric_at(threshold: float, name: str) -> Column:
        return value_where(col("threshold") == threshold, name)

    def aliased_metric_at(threshold: float, name: str) -> Column:
        return metric_at(threshold, name).alias(f"{name}_{threshold_suffix(threshold)}")

    return sweep_df.groupBy(*by).agg(
        (metric_at(high, "tp") + metric_at(high, "fn")).alias("n_yes"),
        *(
            aliased_metric_at(threshold, name)
            for threshold in (high, low)
            for name in ("tp", "fp")
        ),
        *(aliased_metric_at(threshold, "recall") for threshold in (high, low)),
        *(
            (metric_at(low, name) - metric_at(high, name)).alias(f"extra_{name}")
            for name in ("tp", "fp")
        ),
    )


def validate_on_test(sweep_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select each group's best threshold on the training set and evaluate it on the test set.

    ``sweep_df`` must also be grouped by ``split_name``. ``optimism`` is how much higher the test F1
    would be if the threshold were selected on the test set itself.
    """
    f1 = {name: value_where(col("split_name") == name, "f1") for name in (TRAIN, TEST)}
    f1_by_threshold = (
        sweep_df.groupBy(*by, "threshold")
        .agg(f1[TRAIN].alias("train_f1"), f1[TEST].alias("test_f1"))
        .dropna(subset=["train_f1", "test_f1"])
        .withColumn("best_test_f1", F.max("test_f1").over(Window.partitionBy(*by)))
    )
    best_on_train = best_rows(f1_by_threshold, by, "train_f1")
    return best_on_train.withColumn("optimism", col("best_test_f1") - col("test_f1"))
