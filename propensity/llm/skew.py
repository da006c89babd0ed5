"""Salted join of rows to per-group aggregates when the join key may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from propensity.concurrency import parallelism

_MAX_SALTED_GROUPS = 10_000
_ROWS_PER_SALT = 100
_SALTS_PER_TASK = 4


def salted_join(
    df: DataFrame, groups_df: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Inner join ``df`` to ``groups_df``, salting hot keys to mitigate skew.

    ``groups_df`` must have one row per ``join_key``, with the group's row count in ``count_col``.
    Rows of the largest groups are spread across tasks, and the group's row is replicated for each
    salt. Only the hot keys are broadcast. They are capped at 10,000, so any group excluded by the
    cap holds under 0.01% of the rows. ``groups_df`` is read twice and should be persisted.
    """
    max_salts = _SALTS_PER_TASK * parallelism(df.sparkSession)
    salts_per_key = least(ceil(col(count_col) / _ROWS_PER_SALT), lit(max_salts))
    hot_keys_df = broadcast(
        groups_df.where(col(count_col) > _ROWS_PER_SALT)
        .orderBy(desc(count_col), join_key)
        .limit(_MAX_SALTED_GROUPS)
        .select(join_key, salts_per_key.alias("n_salts"))
    )
    n_salts = coalesce("n_salts", lit(1))
    salted_df = df.join(hot_keys_df, join_key, "left").select(
        *df.columns, pmod(xxhash64(*df.columns), n_salts).alias("salt")
    )
    replicated_df = groups_df.join(hot_keys_df, join_key, "left").select(
        *groups_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("salt")
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")
