"""Model evaluation without a fixed threshold grid: at every score, or under a call budget."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    get,
    lit,
    log,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from propensity.functions.literals import array_literal
from propensity.functions.metrics import class_counts, metric_columns, safe_divide
from propensity.operators.joins import null_safe_join
from propensity.operators.ranking import running_totals, ceil_percentage
from propensity.operators.sketches import coalesce_for_sketches
from propensity.sources.small_tables import broadcast_if_small

BUDGET_PERCENTAGES = tuple(range(10, 101, 10))

_CLASS_COUNT_COLUMNS = ("n_yes", "n_no")
_CALL_COUNT_COLUMNS = ("n_calls", "n_yes")
_MAX_BROADCAST_CANDIDATES = 2_000_000


def threshold_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group at each distinct probability threshold."""
    counts_df = scored_df.groupBy(*by, col("probability").alias("threshold")).agg(
        *class_counts()
    )
    return _curve_from_totals(
        running_totals(counts_df, by, [desc("threshold")], _CLASS_COUNT_COLUMNS), by
    )


def ranking_quality(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts and the exact ``roc_auc`` and ``average_precision`` per group.

    ROC AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half; it is null unless both classes occur. Average precision is the mean
    precision at each positive's score; it is null if there are no positives. Both are computed as
    sums along the curve, so pairs are never materialised.
    """
    counts_df = scored_df.groupBy(*by, "probability").agg(*class_counts())
    curve_df = running_totals(
        counts_df, by, [desc("probability")], _CLASS_COUNT_COLUMNS
    )
    n_positive, n_negative, tp, fp = map(
        col, (*_CLASS_COUNT_COLUMNS, "running_n_yes", "running_n_no")
    )
    # Count pairs as doubles, since a few billion rows would overflow a long.
    concordant_pairs = F.sum(n_negative * (tp - n_positive / 2))
    return curve_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS),
        try_divide(
            concordant_pairs, F.sum(n_positive).cast("double") * F.sum(n_negative)
        ).alias("roc_auc"),
        try_divide(F.sum(n_positive * (tp / (tp + fp))), F.sum(n_positive)).alias(
            "average_precision"
        ),
    )


def near_best_threshold(
    scored_df: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Return one curve row per group, with exact counts and F1 within ``tolerance`` of the best.

    Candidates are approximate quantiles of the positives' scores. Raising the best threshold to the
    next candidate adds no false positives and loses at most a fraction d of the positives, which
    lowers F1 by at most 2d. Quantile spacing and sketch error are set so d is ``tolerance / 2``.
    """
    n_quantiles = math.ceil(4 / tolerance)
    quantiles = array_literal(
        [i / n_quantiles for i in range(n_quantiles + 1)], "double"
    )
    sketch = percentile_approx("probability", quantiles, 2 * n_quantiles).alias(
        "scores"
    )
    quantiles_df = (
        coalesce_for_sketches(scored_df.where(col("label") == 1))
        .groupBy(*by)
        .agg(sketch)
    )
    candidates_df = broadcast_if_small(
        quantiles_df, _MAX_BROADCAST_CANDIDATES // n_quantiles
    )
    rows = scored_df.select(*by, "probability", "label")
    curve_df = _curve_at_candidates(
        null_safe_join(rows, candidates_df, by, "left"), n_quantiles + 1, by
    )

    value_columns = [name for name in curve_df.columns if name not in by]
    best_row = max_by(struct(*value_columns), struct("f1", -col("threshold")))
    return curve_df.groupBy(*by).agg(best_row.alias("best")).select(*by, "best.*")


def budget_gains(
    scored_df: DataFrame,
    by: Sequence[str],
    id_column: str,
    budgets: Sequence[int] = BUDGET_PERCENTAGES,
) -> DataFrame:
    """Compute cumulative gains per group when calling only each budget's top percentage of rows.

    Ranks are exact, with ties broken by the unique ``id_column``. Scores are first counted in
    narrow bins, and only rows in bins that contain a budget cutoff are ranked.
    """
    binned_df = scored_df.select(
        *by,
        id_column,
        "probability",
        _score_bin().alias("bin"),
        lit(1).alias("n_calls"),
        col("label").alias("n_yes"),
    )
    bin_keys = [*by, "bin"]
    order_by = [desc("probability"), id_column]
    cutoff_rows_df = null_safe_join(
        binned_df, broadcast_if_small(_cutoff_bins(binned_df, by, budgets)), bin_keys
    )
    n_calls = col("n_calls_above") + col("running_n_calls")
    tp = col("n_yes_above") + col("running_n_yes")
    return (
        _explode_budgets(
            running_totals(cutoff_rows_df, bin_keys, order_by, _CALL_COUNT_COLUMNS),
            budgets,
        )
        .where(n_calls == col("allowed"))
        .select(
            *by,
            "budget_pct",
            n_calls.alias("n_calls"),
            col("probability").alias("cutoff"),
            tp.alias("tp"),
            safe_divide(tp, n_calls).alias("precision"),
            safe_divide(tp, col("n_yes_in_all")).alias("recall"),
        )
    )


def _cutoff_bins(
    rows: DataFrame, by: Sequence[str], budgets: Sequence[int]
) -> DataFrame:
    """Return the bins containing a budget cutoff, with counts for higher bins and group totals."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(desc("bin")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts_above = {
        f"{name}_above": zeroifnull(F.sum(name).over(preceding_window))
        for name in _CALL_COUNT_COLUMNS
    }
    group_totals = {
        f"{name}_in_all": F.sum(name).over(group_window) for name in _CALL_COUNT_COLUMNS
    }
    bins_df = rows.groupBy(*by, "bin").agg(
        *(F.sum(name).alias(name) for name in _CALL_COUNT_COLUMNS)
    )
    return (
        _explode_budgets(bins_df.withColumns(counts_above | group_totals), budgets)
        .where((col("allowed") - col("n_calls_above")).between(1, col("n_calls")))
        .select(*by, "bin", *counts_above, *group_totals)
        .distinct()
    )


def _explode_budgets(rows: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Repeat each row for every ``budget_pct`` and add that budget's call limit as ``allowed``."""
    exploded_df = rows.withColumn("budget_pct", explode(array_literal(budgets, "int")))
    return exploded_df.withColumn(
        "allowed", ceil_percentage(col("n_calls_in_all"), col("budget_pct"))
    )


def _score_bin() -> Column:
    """Map a score to one of about 7,000 logit bins, narrowest near 0 and 1 where scores cluster."""
    probability = col("probability")
    return floor(128 * log((probability + 1e-12) / (1 - probability + 1e-12)))


def _curve_at_candidates(
    rows: DataFrame, n_candidates: int, by: Sequence[str]
) -> DataFrame:
    """Compute each group's curve at the lowest score at or above each candidate threshold.

    Rows are bucketed by binary search over the sorted candidates in ``scores``.
    """
    rows = rows.withColumn("n_reached", lit(0))
    n_reached = col("n_reached")
    for bit in reversed(range(n_candidates.bit_length())):
        meets_threshold = get("scores", n_reached + (2**bit - 1)) <= col("probability")
        rows = rows.withColumn(
            "n_reached", n_reached + when(meets_threshold, 2**bit).otherwise(0)
        )
    buckets = rows.groupBy(*by, "n_reached")
    buckets = buckets.agg(F.min("probability").alias("threshold"), *class_counts())
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(desc("threshold"))
    running_counts = {
        f"running_{name}": F.sum(name).over(running_window)
        for name in _CLASS_COUNT_COLUMNS
    }
    group_totals = {
        f"total_{name}": F.sum(name).over(group_window) for name in _CLASS_COUNT_COLUMNS
    }
    return _curve_from_totals(buckets.withColumns(running_counts | group_totals), by)


def _curve_from_totals(totals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    tp = col("running_n_yes")
    fp = col("running_n_no")
    confusion_df = totals_df.select(
        *by,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (col("total_n_no") - fp).alias("tn"),
        (col("total_n_yes") - tp).alias("fn"),
    )
    return confusion_df.withColumns(metric_columns())
