"""Tests for selection-based exact medians on skewed groups with many duplicate values."""

import math
import random
import re
import statistics

import pytest
from pyspark.sql.functions import expr

from propensity.operators.joins import skew_aware_join
from propensity.operators.selection import exact_medians
from propensity.sources.small_tables import create_small_table
from tests.comparing import assert_same_rows
from tests.event_log import recorded

VALUE_COLUMNS = ["unique", "half_tied", "four_values"]


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed by branch: one hot key, a large null group and many small groups."""
    rng = random.Random(3)
    branches = (
        ["hot"] * 30_000
        + [None] * 1201
        + [f"b{rng.randrange(300)}" for _ in range(800)]
    )
    return [
        (branch, i, rng.choice([0.5, rng.random()]), rng.randrange(4))
        for i, branch in enumerate(branches)
    ]


@pytest.fixture
def table(spark, rows, tmp_path):
    schema = "branch string, unique long, half_tied double, four_values int"
    create_small_table(spark, rows, schema).repartition(5).write.parquet(
        f"{tmp_path}/calls.parquet"
    )
    return spark.read.parquet(f"{tmp_path}/calls.parquet")


def expected_medians(rows):
    groups = {}
    for branch, *values in rows:
        groups.setdefault(branch, []).append(values)
    return [
        (branch, name, float(statistics.median(values)))
        for branch, group in groups.items()
        for name, values in zip(VALUE_COLUMNS, zip(*group))
    ]


def test_grouped_medians_avoid_range_partitioning_and_python_udfs(
    spark, table, rows, tmp_path
):
    with recorded(spark, tmp_path) as executions:
        assert_same_rows(
            exact_medians(table, VALUE_COLUMNS, ["branch"]), expected_medians(rows)
        )
    assert executions.scans_of("calls") == 2
    plan_text = " ".join(node["simpleString"] for node in executions.nodes())
    assert not re.search("rangepartitioning|ExistingRDD|Python|Arrow", plan_text)


def test_distinguishes_adjacent_doubles_in_four_scans(spark, tmp_path):
    ulp_offsets = [sign * 2**power for sign in (1, -1) for power in range(42)]
    values = [1.5 + offset * 2.0**-52 for offset in (*ulp_offsets, 0, 6, 7)]
    create_small_table(spark, zip(values), "x double").write.parquet(
        f"{tmp_path}/close.parquet"
    )
    with recorded(spark, tmp_path) as executions:
        actual = exact_medians(
            spark.read.parquet(f"{tmp_path}/close.parquet"), ["x"]
        ).collect()
    assert actual == [("x", statistics.median(values))]
    assert executions.scans_of("close") == 4


def test_averages_middle_values_from_different_tie_groups(spark):
    tied_df = spark.range(0, 20_000, 1, 4).select(
        expr("IF(id % 2 = 0, -3, 8)").alias("level")
    )
    assert_same_rows(exact_medians(tied_df, ["level"]), [("level", 2.5)])


def test_ignores_nulls_and_nans_but_keeps_extreme_values(spark):
    values = [
        (1, 4.0, None, math.inf, 1.7e308),
        (1, math.nan, None, math.inf, 1.5e308),
        (2, None, None, -math.inf, None),
        (2, -1.0, None, None, None),
    ]
    schema = "value int, `a.b` double, empty double, low double, huge double"
    df = create_small_table(spark, values, schema)
    expected = [("value", 1.5), ("a.b", 1.5), ("low", math.inf), ("huge", 1.6e308)]
    assert_same_rows(exact_medians(df, df.columns), expected)
    assert exact_medians(df.limit(0), ["value"]).isEmpty()


def test_skew_aware_join_matches_keys_beyond_broadcast_limit(spark):
    df = create_small_table(
        spark, zip(["a", "a", "b", None, "c", "absent"]), "key string"
    )
    counts_df = create_small_table(
        spark, [("a", 2), ("b", 1), (None, 1), ("c", 1)], "key string, n int"
    )
    expected = [("a", 2), ("a", 2), ("b", 1), (None, 1), ("c", 1)]
    assert_same_rows(
        skew_aware_join(df, counts_df, ["key"], "n", n_broadcast=2), expected
    )
