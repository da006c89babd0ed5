from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, spark_partition_id

from propensity.errors import InvalidInputError
from propensity.llm.sharding import assign_shards, jump_hash, find_rows_to_reshard
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

KEYS = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)


def reference_jump_hash(key: int, n_shards: int) -> int:
    next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def reference_shard_id(doc_id: object, n_shards: int) -> int:
    # Spark seeds its hash with 42 and returns the seed for null.
    key_hash = (
        42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
    )
    return reference_jump_hash(key_hash, n_shards)


def assert_slots_are_contiguous(rows: list) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    expected = sorted(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("n_shards", [1, 2, 16, 100])
def test_jump_hash_stays_balanced_and_moves_keys_only_to_new_shard(n_shards):
    before = jump_hash(KEYS, n_shards)
    after = jump_hash(KEYS, n_shards + 1)
    assert before[:500].tolist() == [
        reference_jump_hash(int(key), n_shards) for key in KEYS[:500]
    ]
    assert set(after[before != after]) == {n_shards}
    expected_size = len(KEYS) / (n_shards + 1)
    assert np.abs(np.bincount(after) - expected_size).max() < 4.5 * np.sqrt(
        expected_size
    )


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, many_partitions
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *((n, "same") for n in range(10, 900))]
    rows += [(None, "a"), (None, "a"), (5, "again"), (-(2**63), "x" * 10**6)]
    docs = documents(spark, rows).withColumn("shard", lit("stale"))
    sharded_df = assign_shards(docs, 16)
    assert sharded_df.columns == [*docs.columns, "slot"]
    actual = sharded_df.collect()
    assert_same_rows([row[:2] for row in actual], rows)
    assert all(
        row.shard == reference_shard_id(row.doc_id, 16) and row.cell == "cell"
        for row in actual
    )
    assert_slots_are_contiguous(actual)
    repartitioned_df = assign_shards(docs.repartition(5), 16).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(
        repartitioned_df, [(row.doc_id, row.shard, row.slot) for row in actual]
    )


def test_hot_key_maps_to_one_shard_but_spreads_across_tasks(spark, many_partitions):
    docs = documents(spark, [(n, "hot") for n in range(2000)])
    rows = (
        assign_shards(docs, 4, key="text")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {row.shard for row in rows} == {reference_shard_id("hot", 4)}
    assert max(Counter(row.task for row in rows).values()) < 700
    assert_slots_are_contiguous(rows)


def test_resharding_moves_rows_only_to_new_shards(spark):
    ids = [None, 7, *range(600)]
    moved_rows = find_rows_to_reshard(
        documents(spark, [(n, None) for n in ids]), 16, 20
    ).collect()
    assignments = [
        (n, reference_shard_id(n, 16), reference_shard_id(n, 20)) for n in ids
    ]
    assert_same_rows(
        [(row.doc_id, row.from_shard, row.to_shard) for row in moved_rows],
        [assignment for assignment in assignments if assignment[2] >= 16],
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
    with pytest.raises(InvalidInputError):
        assign_shards(documents(spark, []), 0)
