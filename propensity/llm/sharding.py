"""Sharding by jump consistent hash (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring to store. Going
from ``n`` to ``n + 1`` shards moves ``1 / (n + 1)`` of the rows, all of them to the new shard.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from propensity.concurrency import parallelism
from propensity.errors import InvalidInputError
from propensity.functions.cells import column

MAX_SHARDS = 1_000_000

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)
_CELLS_PER_TASK = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard using jump consistent hashing."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _MULTIPLIER + 1
        next_shards = (shards[active_indices] + 1.0) * (2.0**31 / ((keys >> 33) + 1))
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_of(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a key.

    Keys are hashed as strings, so widening an id's type does not change its shard.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise InvalidInputError(
            f"The number of shards must be from 1 to {MAX_SHARDS:,}."
        )

    def jump_hash_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return arrow_udf(jump_hash_batch, "int")(xxhash64(key.cast("string")))


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, replacing any existing ones.

    Rows with the same ``key``, including null, share a shard. Slots are contiguous from 0 and
    pseudo-randomly ordered by a hash of ``id_col``; rows with the same id get adjacent slots in
    arbitrary order. An empty DataFrame stays empty. Texts of any length pass through unchanged.

    To avoid processing a whole shard in one task, each shard is split into hash-range buckets
    (``cell``). Rows are numbered within each bucket, then offset by the sizes of preceding buckets.
    Those sizes come from a scan of only the key and id columns, and there are at most 16 buckets
    per task plus one per shard.
    """
    n_buckets = ceil(_CELLS_PER_TASK * parallelism(df.sparkSession) / max(n_shards, 1))
    sort_hash = shiftrightunsigned(
        xxhash64(lit("slot"), column(id_col).cast("string")), 32
    )
    bucketed_df = df.select(
        shard_of(column(key), n_shards).alias("shard"),
        shiftright(sort_hash * n_buckets, 32).alias("cell"),
        sort_hash.alias("draw"),
        struct("*").alias("row"),
    )
    shard_window = Window.partitionBy("shard").orderBy("cell")
    bucket_counts_df = bucketed_df.groupBy("shard", "cell").count()
    first_slot = F.sum("count").over(shard_window) - col("count")
    offsets_df = bucket_counts_df.select(
        "shard", "cell", first_slot.alias("first_slot")
    )

    bucket_window = Window.partitionBy("shard", "cell").orderBy(
        "draw", col("row")[id_col]
    )
    numbered_df = bucketed_df.join(
        broadcast(offsets_df), ["shard", "cell"], "left"
    ).withColumn("slot", col("first_slot") + row_number().over(bucket_window) - 1)
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, path: str, n_shards: int, key: str = "doc_id", id_col: str = "doc_id"
) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by ``shard``.

    Multiple tasks write each shard, and every file is sorted by slot. Fails if ``path`` exists.
    """
    sharded_df = assign_shards(df, n_shards, key, id_col)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_rows_to_reshard(
    df: DataFrame, n_before: int, n_after: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``from_shard`` and ``to_shard``.

    New shards receive only their proportional share, and no row moves between two retained shards.
    Existing columns with those names are replaced. No shuffle is required.
    """
    from_shard = shard_of(column(key), n_before)
    to_shard = shard_of(column(key), n_after)
    assigned_df = df.withColumns({"from_shard": from_shard, "to_shard": to_shard})
    return assigned_df.where(col("from_shard") != col("to_shard"))
