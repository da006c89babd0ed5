"""Deduplication of repeated and superseded rows.

Both operators use aggregations rather than window functions. Partial aggregation reduces each
task's rows before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, struct

from propensity.functions.cells import column


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates."""
    if all(dtype != "string" for name, dtype in df.dtypes if name != key):
        return df.dropDuplicates([key])
    # Strings rule out hash aggregation; without it, one struct is twice as fast as separate fields.
    return _select_row_per_key(df, key, (), first)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, key, order_by, F.max)


def _select_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    other_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    selected_row = agg_fn(struct(*map(column, [*order_by, *other_columns]))).alias(
        "winner"
    )
    return (
        df.groupBy(key)
        .agg(selected_row)
        .select(key, "winner.*")
        .select(*map(column, df.columns))
    )
