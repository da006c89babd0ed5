"""Tests for ranking and running totals on skewed data."""

import random
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from propensity.operators import ranking
from propensity.operators.copies import latest_per_key
from propensity.sources.small_tables import create_small_table
from tests.comparing import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "branch string, id long, score double, amount long"


@pytest.fixture(scope="module")
def rows():
    """Return rows with a hot key, many null keys and many small groups; about half tie on score."""
    rng = random.Random(3)
    branches = (
        ["hot"] * 3000 + [None] * 1200 + [f"b{rng.randrange(300)}" for _ in range(800)]
    )
    return [
        (branch, row_id, rng.choice([0.5, rng.random()]), rng.randrange(4))
        for row_id, branch in enumerate(branches)
    ]


def group_by_branch(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), -row[2], row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("max_held", [100_000, 3])
def test_running_totals_match_sequential_sum(spark, rows, monkeypatch, max_held):
    monkeypatch.setattr(ranking, "_MAX_HELD_ROWS", max_held)
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    expected = []
    for group in group_by_branch(rows):
        running_totals = list(accumulate(row[3] for row in group))
        expected += [
            (*row, subtotal, running_totals[-1])
            for row, subtotal in zip(group, running_totals)
        ]
    df = create_small_table(spark, rows, SCHEMA)
    result_df = ranking.running_totals(
        df, ["branch"], [desc("score"), "id"], ["amount"]
    )
    streamed_side_plan = get_query_plan(result_df, "simple").partition(
        "BroadcastExchange"
    )[0]
    assert "Exchange" not in streamed_side_plan
    assert_same_rows(result_df, expected)


def test_hot_key_is_ranked_across_multiple_tasks(spark, rows):
    ranked_df = ranking.rank_within(
        create_small_table(spark, rows, SCHEMA), ["branch"], ["score", "id"]
    )
    hot_rows = (
        ranked_df.withColumn("task", spark_partition_id())
        .where("branch = 'hot'")
        .collect()
    )
    assert sorted(row.rank for row in hot_rows) == list(range(1, 3001))
    assert len({row.task for row in hot_rows}) >= 3


def test_running_totals_mapper_streams_batches_with_bounded_buffer():
    sizes = [2, 500, 1, 30, 9]
    keys = [group for group, size in enumerate(sizes) for _ in range(size)]
    n_read, output_rows = 0, []

    def iter_batches():
        nonlocal n_read
        for batch in pa.table({"key": keys, "n": [1] * len(keys)}).to_batches(4):
            assert n_read - len(output_rows) <= 30
            n_read += len(batch)
            yield batch

    for batch in ranking.make_running_totals_mapper(["key"], ["n"], max_held=30)(
        iter_batches()
    ):
        output_rows += batch.to_pylist()
    assert [row["running_n"] for row in output_rows] == [
        i + 1 for size in sizes for i in range(size)
    ]
    assert all(
        row["total_n"] == sizes[row["key"]] for row in output_rows if row["key"] != 1
    )


def test_ceil_percentage_rounds_up_without_floating_point_error(spark):
    sizes_df = create_small_table(spark, zip([0, 1, 30, 31, 2**55 + 1]), "n long")
    actual = sizes_df.select(ranking.ceil_percentage(col("n"), 10)).collect()
    assert [value for (value,) in actual] == [0, 1, 3, 4, 2**55 // 10 + 1]


def test_latest_per_key_deduplicates_and_treats_null_time_as_earliest(spark):
    records = [
        ("a", None, 9, "x"),
        ("a", 1, 2, "y"),
        ("a", 1, 3, None),
        ("b", None, 1, "z"),
    ]
    df = create_small_table(
        spark, records * 2, "key string, time int, id int, note string"
    )
    assert_same_rows(latest_per_key(df, "key", ["time", "id"]), records[2:])
