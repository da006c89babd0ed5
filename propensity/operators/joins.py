"""Null-safe and skew-aware joins on grouping keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating null keys as equal, as ``groupBy`` does."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_aware_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    n_broadcast: int = 100_000,
) -> DataFrame:
    """Inner-join to a materialised table with one row per group and its size in ``count_column``.

    The ``n_broadcast`` largest groups are broadcast. Only rows in the remaining groups are
    shuffled, and none of those groups is large enough to be a hot key.
    """
    if groups_df.count() <= n_broadcast:
        return null_safe_join(df, broadcast(groups_df), keys)
    largest_df = broadcast(
        groups_df.orderBy(desc(count_column), *keys).limit(n_broadcast)
    )
    remaining_df = null_safe_join(df, largest_df, keys, "left_anti")
    return null_safe_join(df, largest_df, keys).unionByName(
        null_safe_join(remaining_df, groups_df, keys)
    )
