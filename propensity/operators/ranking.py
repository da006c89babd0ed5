"""Exact ranks and running totals within groups of any size.

A window partitioned by the group key would send a whole group to one task. Instead, the table is
range-partitioned on (group, order) into partitions of roughly equal size. A large group spans many
partitions; each is summed independently, then offset by the group's totals in preceding partitions.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    zeroifnull,
)

from propensity.operators.joins import null_safe_join
from propensity.sources.small_tables import broadcast_if_small
from propensity.sources.storage import checkpoint

Batches = Iterator[pa.RecordBatch]

# A task buffers groups of up to this many rows. Totals for larger groups are added by a join.
_MAX_HELD_ROWS = 100_000


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<c>`` (including the current row) and ``total_<c>`` for each count column.

    ``order_by`` must be unique within a group: aggregate ties first, or add a tie-breaker.
    """
    # Range boundaries are sampled. Checkpoint so that both consumers below see the same partitions.
    sorted_df = rows.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = checkpoint(sorted_df.withColumn("slice_no", spark_partition_id()))
    running_columns, total_columns = (
        [f"{kind}_{name}" for name in count_columns] for kind in ("running", "total")
    )
    schema = partitioned.withColumns(
        dict.fromkeys(running_columns + total_columns, lit(None).cast("long"))
    ).schema
    partial_sums = partitioned.mapInArrow(
        make_running_totals_mapper(by, count_columns, _MAX_HELD_ROWS), schema
    )

    offsets = broadcast_if_small(_large_group_offsets(partitioned, by, count_columns))
    return null_safe_join(partial_sums, offsets, [*by, "slice_no"], "left").select(
        *rows.columns,
        *(
            (col(name) + zeroifnull(f"earlier_{name}")).alias(name)
            for name in running_columns
        ),
        *(coalesce(f"whole_{name}", name).alias(name) for name in total_columns),
    )


def make_running_totals_mapper(
    by: Sequence[str], count_columns: Sequence[str], max_held: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that adds running and group totals to a sorted partition.

    The last group of a batch is buffered until it ends or exceeds ``max_held`` rows. Past that
    limit, only its key and sums are carried forward, so its rows get partial totals. A window would
    trigger another shuffle, because Spark cannot tell that ``slice_no`` identifies a partition.
    """
    output_columns = [
        f"{kind}_{name}" for kind in ("running", "total") for name in count_columns
    ]

    def add_running_totals(batches: Batches) -> Batches:
        # After a group is flushed, its last row stays buffered to carry its key and running sums.
        buffered = None
        is_flushed = False
        carried_sums = np.zeros(len(count_columns), np.int64)
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch])
            if buffered is not None:
                previous_rows = buffered.select(rows.column_names).cast(rows.schema)
                rows = pa.concat_tables([previous_rows, rows]).combine_chunks()
            is_group_start = np.arange(len(rows)) == 0
            for name in by:
                keys = rows[name].chunk(0).dictionary_encode(null_encoding="encode")
                is_group_start[1:] |= np.diff(keys.indices) != 0
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1

            values = np.array(
                [rows[name].fill_null(0).to_numpy() for name in count_columns], np.int64
            )
            if is_flushed:
                values[:, 0] = carried_sums
            running = values.cumsum(axis=1)
            running -= (running - values)[:, group_starts[group_ids]]
            totals = np.add.reduceat(values, group_starts, axis=1)[:, group_ids]
            result = pa.table(
                [*rows.columns, *running, *totals],
                [*rows.column_names, *output_columns],
            )

            is_large = len(rows) - group_starts[-1] > max_held or (
                is_flushed and len(group_starts) == 1
            )
            end = len(rows) if is_large else group_starts[-1]
            yield from result[int(is_flushed) : end].to_batches()
            buffered = result[end - is_large :]
            is_flushed = is_large
            carried_sums = running[:, -1]
        if buffered is not None and not is_flushed:
            yield from buffered.to_batches()

    return add_running_totals


def _large_group_offsets(
    partitioned: DataFrame, by: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return per-partition offsets and totals for groups that span partitions or exceed the buffer."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_large = (count("*").over(group_window) > 1) | (
        col("slice_size") > _MAX_HELD_ROWS
    )
    return (
        partitioned.groupBy(*by, "slice_no")
        .agg(
            count("*").alias("slice_size"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .select(
            *by,
            "slice_no",
            is_large.alias("is_large"),
            *(
                F.sum(name).over(preceding_window).alias(f"earlier_running_{name}")
                for name in count_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"whole_total_{name}")
                for name in count_columns
            ),
        )
        .where("is_large")
    )


def rank_within(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``."""
    ranked = running_totals(
        rows.withColumn("rows", lit(1)), by, order_by, ["rows"]
    ).drop("rows")
    return ranked.withColumnsRenamed(
        {"running_rows": "rank", "total_rows": "group_size"}
    )


def ceil_percentage(size: Column, percent: Column | int) -> Column:
    """Return ``ceil(size * percent / 100)`` for an integer ``percent``, using integer arithmetic."""
    return call_function("div", size * percent + 99, lit(100))
