import hashlib

import pytest
from pyspark.sql.functions import col, lit, nullif

from propensity.errors import InvalidInputError
from propensity.functions.cells import Target
from propensity.operators import split
from propensity.operators.features import select_features
from propensity.operators.split import Holdout, assign_splits
from tests.event_log import recorded


def sort_by_seeded_hash(ids, seed=42):
    return sorted(
        ids, key=lambda row_id: hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()
    )


def make_calls_df(spark, n_rows, n_partitions=3):
    return (
        spark.range(0, n_rows, 1, n_partitions)
        .toDF("row_id")
        .withColumn("y", lit("no"))
    )


def collect_train_ids(split_df):
    return {row.row_id for row in split_df.where("split_name = 'train'").collect()}


@pytest.mark.parametrize(
    ("n_rows", "test_share", "n_train"),
    [
        (0, 0.2, 0),
        (1, 0.2, 0),
        (2, 0.2, 1),
        (5, 0.2, 4),
        (90, 0.3, 62),
        (20_000, 0.2, 16_000),
    ],
)
def test_assigns_first_rows_in_hash_order_to_train(spark, n_rows, test_share, n_train):
    split_df = assign_splits(make_calls_df(spark, n_rows), test_share=test_share)
    assert collect_train_ids(split_df) == set(
        sort_by_seeded_hash(range(n_rows))[:n_train]
    )


@pytest.mark.parametrize("test_share", [1e-4, 0.25, 0.5, 0.9999])
def test_boundary_is_exact_at_hex_digit_carries_and_extreme_shares(spark, test_share):
    split_df = assign_splits(make_calls_df(spark, 30_000), test_share=test_share)
    assert collect_train_ids(split_df) == set(
        sort_by_seeded_hash(range(30_000))[: int(30_000 * (1 - test_share))]
    )


def test_finds_boundary_between_buckets_in_one_scan(spark, tmp_path):
    make_calls_df(spark, 50_000).write.parquet(path := f"{tmp_path}/calls.parquet")
    with recorded(spark, tmp_path) as executions:
        split_df = assign_splits(spark.read.parquet(path))
    assert executions.scans_of("calls") == 1
    assert collect_train_ids(split_df) == set(
        sort_by_seeded_hash(range(50_000))[:40_000]
    )


def test_finds_boundary_inside_narrowest_bucket(spark):
    keys = [f"cccccc{i:026x}" for i in range(10)]
    assert (
        split._find_split_boundary(
            spark.createDataFrame(zip(keys), "split_key string"), 0.8
        )
        == keys[7]
    )


def test_split_depends_on_seed_not_partitioning(spark):
    split_df = assign_splits(make_calls_df(spark, 500, 11).repartition(5), seed=7)
    assert collect_train_ids(split_df) == set(
        sort_by_seeded_hash(range(500), seed=7)[:400]
    )


def test_refines_boundary_search_for_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(split, "_MAX_SORTED_KEYS", 5)
    ids = sort_by_seeded_hash(range(20_000))[:2000]
    df = spark.createDataFrame(
        [(row_id, "yes") for row_id in ids], "row_id long, y string"
    )
    assert collect_train_ids(assign_splits(df)) == set(ids[:1600])


def test_rows_without_exact_label_match_are_unlabelled(spark):
    outcomes = ["won", "lost", "Won", "won ", "", None]
    df = spark.createDataFrame(
        list(zip("abcdef", outcomes)), "`deal.id` string, result string"
    )
    target = Target("result", "won", "lost")
    rows = assign_splits(df, "deal.id", target, test_share=0.5).collect()
    assert [row.label for row in rows] == [1, 0, None, None, None, None]
    assert (
        sorted(row.split_name for row in rows) == ["test", "train"] + ["unlabelled"] * 4
    )


def test_rejects_invalid_input(spark):
    with pytest.raises(InvalidInputError, match="test share"):
        assign_splits(make_calls_df(spark, 5), test_share=1.0)
    with pytest.raises(InvalidInputError, match="nulls"):
        assign_splits(
            make_calls_df(spark, 5).withColumn("row_id", nullif(col("row_id"), lit(3)))
        )
    conflicting_df = make_calls_df(spark, 5).withColumn("label", lit("gold"))
    with pytest.raises(InvalidInputError, match="Rename"):
        Holdout(conflicting_df, select_features(conflicting_df, ["row_id", "y"]))
