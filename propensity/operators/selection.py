"""Exact medians for groups of any size, using histogram-based selection instead of sorting.

The first scan builds a histogram with logarithmic bins for each group, as in DDSketch (Masson, Rim
and Lee, 2019). Its exact counts identify the bin containing the middle rank, and that bin's minimum
and maximum bracket the median. Each subsequent scan counts only the values in the bracket, using
65,536 equal-width bins. An initial bin spans fewer than 2^46 doubles, so four scans always suffice.

A median is resolved once its bin contains a single distinct value, or once the middle rank falls
between two bins. Small integers take one scan, and most other columns take two.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    isnotnull,
    isnull,
    log,
    rint,
    signum,
    when,
)

from propensity.functions import cells
from propensity.operators.features import unpivot_features
from propensity.operators.joins import skew_aware_join
from propensity.sources.small_tables import computed_once
from propensity.sources.storage import stored

_BINS_PER_LOG_UNIT = 256
_BINS_PER_BRACKET = 1 << 16


def exact_medians(
    df: DataFrame, feature_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``median_value`` for each group and ``feature`` with non-null values.

    For an even count, the two middle values are averaged. Only per-bin counts are shuffled.
    """
    keys = [*by, "feature"]
    materialize = stored if by else computed_once
    value = col("value")
    low = col("low")
    high = col("high")

    def unpivot_values(names: Sequence[str]) -> DataFrame:
        return unpivot_features(df, names, cells.number, "value", by).where(
            value.isNotNull()
        )

    log_bin = rint(_BINS_PER_LOG_UNIT * log(F.abs(value)))
    scan_results = [
        materialize(
            _median_brackets(
                unpivot_values(feature_names), keys, [signum(value), log_bin]
            )
        )
    ]
    while True:
        unresolved = scan_results[-1].where(isnull("median_value"))
        if not (feature_names := unresolved.agg(collect_set("feature")).first()[0]):
            resolved = reduce(DataFrame.union, scan_results).where(
                isnotnull("median_value")
            )
            return resolved.select(*keys, "median_value")
        with_bounds = skew_aware_join(
            unpivot_values(feature_names), unresolved, keys, "n_values"
        )
        candidates = with_bounds.where(value.between(low, high))
        linear_bin = floor((value - low) / (high - low) * _BINS_PER_BRACKET)
        scan_results.append(
            materialize(
                _median_brackets(
                    candidates, keys, [linear_bin], known=["n_values", "n_below"]
                )
            )
        )


def _median_brackets(
    values: DataFrame,
    keys: Sequence[str],
    bins: Sequence[Column],
    known: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``median_value`` if resolved, or otherwise the bin that contains it.

    The bin spans ``low`` to ``high``, and ``n_below`` of the group's ``n_values`` fall below it.
    When refining a previous bracket, pass these two existing count columns as ``known``.
    """
    histogram = values.groupBy(*keys, *known, *bins).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    group_window = Window.partitionBy(*keys)
    n = col("n")
    n_preceding = F.sum(n).over(group_window.orderBy("low")) - n
    if known:
        ranked = histogram.withColumn("n_below", col("n_below") + n_preceding)
    else:
        ranked = histogram.withColumns(
            {"n_below": n_preceding, "n_values": F.sum(n).over(group_window)}
        )

    n_values = col("n_values")
    n_below = col("n_below")
    median_bins = ranked.where(n_values.between(2 * n_below, 2 * (n_below + n)))
    lower, upper = F.min("high"), F.max("low")
    median = when(lower == upper, lower).when(count("*") == 2, lower / 2 + upper / 2)
    return median_bins.groupBy(*keys).agg(
        median.alias("median_value"),
        *(F.min(name).alias(name) for name in ("n_values", "n_below", "low", "high")),
    )
