"""Approximate statistics from mergeable sketches, in one scan and without shuffling input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from propensity.concurrency import parallelism
from propensity.functions import cells
from propensity.functions.literals import array_literal
from propensity.operators.features import Features, aggregate_per_feature

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500
# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are almost exact.
_REGISTER_BITS = 14
_TASK_BYTES = 4 << 30
_MAX_PARTITIONS = 2**31 - 1


def coalesce_for_sketches(df: DataFrame, task_bytes: int = _TASK_BYTES) -> DataFrame:
    """Coalesce partitions to reduce the number of sketches to merge.

    Each task reads up to about ``task_bytes`` by Spark's estimate, which bounds the cost of a retry.
    """
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_tasks = max(2 * parallelism(df.sparkSession), n_bytes // task_bytes + 1)
    return df.coalesce(min(n_tasks, _MAX_PARTITIONS))


def approximate_quartiles(
    df: DataFrame, features: Features, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return approximate quartiles and the exact minimum and maximum of each numeric feature."""

    def build_aggregates(name: str) -> list[Column]:
        value = cells.column(name)
        return [
            count(value).alias("n_present"),
            F.min(value).alias("min_value"),
            percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
            F.max(value).alias("max_value"),
        ]

    numeric_df = df.select(
        *(cells.number(name).alias(name) for name in features.numeric)
    )
    quartiles = col("quartiles")
    return aggregate_per_feature(
        coalesce_for_sketches(numeric_df), features.numeric, build_aggregates
    ).select(
        "feature",
        "n_present",
        "min_value",
        quartiles[0].alias("q25"),
        quartiles[1].alias("median_value"),
        quartiles[2].alias("q75"),
        "max_value",
    )


def approximate_cardinalities(df: DataFrame, features: Features) -> DataFrame:
    """Return the exact non-missing count and approximate distinct count of each feature."""

    # Hash the values first: the HLL sketch does not support doubles and ignores empty strings.
    def hash_feature(name: str) -> Column:
        value = features.value(name)
        return when(value.isNotNull(), xxhash64(value)).alias(name)

    def build_aggregates(name: str) -> list[Column]:
        hashes = cells.column(name)
        estimate = hll_sketch_estimate(hll_sketch_agg(hashes, _REGISTER_BITS))
        return [count(hashes).alias("n_present"), estimate.alias("n_distinct")]

    hashed_df = df.select(*map(hash_feature, features.names))
    return aggregate_per_feature(
        coalesce_for_sketches(hashed_df), features.names, build_aggregates
    )


def budget_cutoffs(
    scored: DataFrame,
    by: Sequence[str],
    budgets: Sequence[int],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate, per group and budget, the probability cutoff for that top percentage of rows."""
    quantiles = [1 - budget / 100 for budget in budgets]
    cutoffs = scored.groupBy(*by).agg(
        count("*").alias("n_rows"),
        percentile_approx("probability", quantiles, accuracy).alias("cutoffs"),
    )
    return cutoffs.select(
        *by, "n_rows", posexplode("cutoffs").alias("place", "cutoff")
    ).select(
        *by,
        array_literal(budgets, "int")[col("place")].alias("budget_pct"),
        "n_rows",
        "cutoff"
    )
