"""Probability calibration by isotonic regression, matching scores to observed positive rates.

Adjacent scores whose positive rate does not increase are pooled into one block (pool adjacent
violators). The result is independent of pooling order, so each range partition is pooled locally
and only the remaining blocks are shuffled to one task per model. Their rates are distinct
fractions, so n rows yield at most about n^(2/3) blocks. Spark's built-in isotonic regression is
not used because it fits a single model and collects it to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    least,
    lit,
    log,
    row_number,
    sequence,
    stack,
    when,
)

from propensity.sources.small_tables import broadcast_if_small

Batches = Iterator[pa.RecordBatch]

_SEGMENT_COLUMNS = ("piece_start", "piece_end", "chance_at_start", "chance_at_end")


def fit_calibration(scored_df: DataFrame, key: str) -> DataFrame:
    """Fit an isotonic regression of the 0/1 ``label`` on ``probability`` for each ``key``.

    Returns one row per block, with its score range (``low`` to ``high``), row count (``n_rows``),
    positive count (``n_yes``) and calibrated probability (``chance``, or ``n_yes / n_rows``).
    """
    blocks_df = scored_df.groupBy(key, col("probability").alias("low")).agg(
        F.max("probability").alias("high"),
        count_if(col("label") == 1).alias("n_yes"),
        count("*").alias("n_rows"),
    )

    def pool_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(key, "low").mapInArrow(
            make_block_pooler(key), blocks_df.schema
        )

    pooled_df = pool_partitions(
        pool_partitions(blocks_df.repartitionByRange(key, "low")).repartition(key)
    )
    return pooled_df.withColumn("chance", col("n_yes") / col("n_rows"))


def calibrate(scores_df: DataFrame, calibration_df: DataFrame, key: str) -> DataFrame:
    """Add a ``calibrated`` column for scores in [0, 1]; it is null for keys with no calibration.

    The probability is interpolated between blocks and constant beyond the outermost ones. Segments
    are assigned to narrow score bins, so the range join compares each score with only a few.
    """
    start, end, start_prob, end_prob = map(col, _SEGMENT_COLUMNS)
    bins = explode(sequence(_score_bin(start), _score_bin(least(end, lit(1.0)))))
    binned_df = _linear_segments(calibration_df, key).withColumn("piece_bin", bins)
    segments_df = broadcast_if_small(binned_df.withColumnRenamed(key, "piece_key"))

    score = col("probability")
    bin_conditions = [
        col(key).eqNullSafe(col("piece_key")),
        _score_bin(score) == col("piece_bin"),
    ]
    interpolated = start_prob + (score - start) / (end - start) * (
        end_prob - start_prob
    )
    joined_df = scores_df.join(
        segments_df, [*bin_conditions, start <= score, score < end], "left"
    )
    return joined_df.withColumn("calibrated", least(interpolated, end_prob)).drop(
        *segments_df.columns
    )


def make_block_pooler(key: str) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that pools blocks sorted by key and score.

    It holds only one batch and one key's result in memory.
    """

    def pool_blocks(batches: Batches) -> Batches:
        pending_batches = []
        for batch in filter(len, batches):
            blocks = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
            key_codes = (
                blocks[key].chunk(0).dictionary_encode(null_encoding="encode").indices
            )
            is_key_start = np.diff(key_codes, prepend=-1) != 0
            start_indices = np.arange(len(blocks))
            counts = np.array([blocks["n_yes"].to_numpy(), blocks["n_rows"].to_numpy()])
            while True:
                is_boundary = is_key_start[start_indices] | (
                    np.diff(counts[0] / counts[1], prepend=0) > 0
                )
                if is_boundary.all():
                    break
                counts = np.add.reduceat(counts, np.flatnonzero(is_boundary), axis=1)
                start_indices = start_indices[is_boundary]

            end_indices = np.append(start_indices[1:], len(blocks)) - 1
            bounds = [
                *blocks.select([key, "low"]).take(start_indices),
                blocks["high"].take(end_indices),
            ]
            pooled = pa.table([*bounds, *counts], schema=blocks.schema)
            n_finished = np.flatnonzero(is_key_start[start_indices])[-1]
            yield from pooled[:n_finished].to_batches()
            pending_batches = pooled[n_finished:].to_batches()
        yield from pending_batches

    return pool_blocks


def _linear_segments(calibration_df: DataFrame, key: str) -> DataFrame:
    """Convert a calibration to linear segments: one per block and one between adjacent blocks."""
    window = Window.partitionBy(key).orderBy("low")
    prob = col("chance")
    next_low, next_prob = (lead(name).over(window) for name in ("low", "chance"))
    low = when(row_number().over(window) == 1, 0.0).otherwise(col("low"))
    high = when(next_low.isNull(), 2.0).otherwise(col("high"))
    endpoints = {
        "low": low,
        "high": high,
        "next_low": next_low,
        "next_chance": next_prob,
    }
    within_block = ("low", "high", "chance", "chance")
    between_blocks = ("high", "next_low", "chance", "next_chance")
    segments = stack(lit(2), *within_block, *between_blocks).alias(*_SEGMENT_COLUMNS)
    return (
        calibration_df.withColumns(endpoints)
        .select(key, segments)
        .where("piece_start < piece_end")
    )


def _score_bin(score: Column) -> Column:
    """Map a score to one of about 900 logit bins, narrowest near 0 and 1 where scores cluster."""
    return floor(16 * log((score + 1e-12) / (1 - score + 1e-12)))
