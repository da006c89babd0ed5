"""Tests for imputation, encoding and scaling on DataFrames small enough to verify by hand."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from propensity.analysis import encoding
from propensity.errors import InvalidInputError, TooLargeError
from propensity.functions.literals import position_in
from propensity.models.preparation import Preparation
from propensity.models.summary import Moments, collect_summaries, summarise
from propensity.operators import imputation, profiling
from propensity.operators.features import nullify_sentinels, select_features
from propensity.operators.statistics import (
    feature_statistics,
    level_counts,
    numeric_statistics,
)
from propensity.sources.small_tables import create_small_table
from tests.comparing import assert_same_rows

SCHEMA = "id long, v long, c long, k string"
FIT_ROWS = [
    (1, 1, 5, "b"),
    (2, 2, 5, "a.x"),
    (3, None, 5, "unknown"),
    (4, 4, 5, "a.x"),
    (5, 3, 5, "b"),
]
NEW_ROWS = [(6, None, 5, "z"), (7, 4, 7, "unknown")]


def summarise_with_features(df, exclude=("id",), **options):
    features = select_features(df, exclude, **options)
    return summarise(df, features), features


def test_transform_aligns_new_rows_to_fitted_feature_layout(spark):
    preprocessor = Preparation.for_logistic(
        *summarise_with_features(create_small_table(spark, FIT_ROWS, SCHEMA))
    )
    assert [term.name for term in preprocessor.terms] == ["v", "c", "k_a.x", "k_b"]
    encoded_df = preprocessor.transform(
        create_small_table(spark, NEW_ROWS, SCHEMA), keep=["id"]
    )
    assert_same_rows(
        encoded_df, [(6, 0.0, 0.0, [0, 0]), (7, 1.5 / math.sqrt(1.25), 2.0, [1, 0])]
    )


def test_stddev_is_computed_after_imputation_for_logistic_and_before_for_bayes(spark):
    fit_args = summarise_with_features(create_small_table(spark, FIT_ROWS, SCHEMA))
    assert Preparation.for_logistic(*fit_args).scales["v"] == pytest.approx(
        (2.5, 1.118034)
    )
    assert Preparation.for_bayes(*fit_args).scales["v"] == pytest.approx(
        (2.5, 1.290994)
    )


def test_constant_float_column_scales_to_exactly_zero(spark):
    df = spark.range(0, 1001, 1, 7).withColumn("rate", lit(0.1))
    assert Preparation.for_logistic(*summarise_with_features(df)).scales["rate"] == (
        0.1,
        1.0,
    )


def test_features_with_all_training_values_missing(spark):
    df = create_small_table(
        spark, [(1, None, 5, "unknown"), (2, None, 6, None)], SCHEMA
    )
    summary, features = summarise_with_features(df)
    with pytest.raises(InvalidInputError, match="value for: v"):
        Preparation.for_logistic(summary, features)
    assert Preparation.for_logistic(summary, features.without("v")).vocabularies == {}
    assert Preparation.for_bayes(summary, features.without("v")).terms[-1] == (
        "k",
        "missing",
    )
    report_df = encoding.scaling_report(df, summary, features)
    assert_same_rows(
        report_df, [("v", None, None, None, None), ("c", 5.5, math.sqrt(0.5), 0.0, 1.0)]
    )


def test_rejects_infinite_values(spark):
    df = create_small_table(spark, [(1, 1.0), (2, math.inf)], "id int, ratio double")
    with pytest.raises(InvalidInputError, match="ratio are infinite"):
        Preparation.for_bayes(*summarise_with_features(df))


def test_supports_special_column_names_mixed_types_and_custom_sentinel(spark):
    rows = [
        (Decimal("1.5"), True, "n/a"),
        (Decimal("2.5"), None, "unknown"),
        (None, False, "n/a"),
    ]
    schema = "`net.worth` decimal(4,1), `is``member` boolean, feature string"
    df = create_small_table(spark, rows, schema)
    preprocessor = Preparation.for_logistic(
        *summarise_with_features(df, sentinel="n/a")
    )
    expected_names = [
        "net.worth",
        "is`member_false",
        "is`member_true",
        "feature_unknown",
    ]
    assert [term.name for term in preprocessor.terms] == expected_names
    expected = [(-1.0, [0, 1, 1]), (1.0, [1, 0, 1]), (0.0, [1, 0, 1])]
    assert_same_rows(preprocessor.transform(df), expected)


def test_numeric_only_and_categorical_only_features(spark):
    df = create_small_table(spark, FIT_ROWS, SCHEMA)
    numeric_preprocessor = Preparation.for_logistic(
        *summarise_with_features(df, ["id", "k"])
    )
    assert numeric_preprocessor.transform(df).first().indicators == []
    categorical_preprocessor = Preparation.for_logistic(
        *summarise_with_features(df, ["id", "v", "c"])
    )
    assert categorical_preprocessor.transform(df).first() == ([0, 1],)


def test_error_lists_columns_with_unsupported_types(spark):
    df = create_small_table(
        spark, [(1, date(2025, 1, 1), [1])], "n int, day date, tags array<int>"
    )
    with pytest.raises(InvalidInputError, match=r"day \(date\), tags \(array<int>\)"):
        select_features(df)
    assert select_features(df, ["day", "tags", "not_there"]).names == ("n",)


def test_oversized_vocabulary_raises_instead_of_truncating(spark):
    df = spark.range(50).select(col("id").cast("string").alias("note"))
    features = select_features(df)
    with pytest.raises(TooLargeError, match="free-text"):
        collect_summaries(feature_statistics(df, features), features, max_rows=49)


@pytest.mark.parametrize("n_levels", [3, 1000])
def test_level_lookup_is_exact_for_small_and_large_vocabularies(spark, n_levels):
    levels = ["", "é", '"${x}\\', *(f"level {i}" for i in range(n_levels))]
    df = create_small_table(spark, zip([*levels, "é", "level", None]), "value string")
    actual = df.select(position_in(col("value"), levels)).collect()
    assert [position for (position,) in actual] == [
        *range(1, len(levels) + 1),
        0,
        0,
        None,
    ]


def test_merged_moments_match_statistics_of_combined_values():
    merged = Moments(2, 1.5, 0.25, 1.0, 2.0) + Moments() + Moments.repeated(6.0, 1)
    assert (merged.n, merged.low, merged.high) == (3, 1.0, 6.0)
    assert (merged.mean, merged.sample_deviation()) == pytest.approx(
        (3.0, math.sqrt(7))
    )


def test_nullify_sentinels_requires_exact_match_and_preserves_types(spark):
    rows = [(-1, math.nan, "unknown"), (2, 0.5, " unknown"), (None, None, "")]
    df = create_small_table(spark, rows, "a int, b float, c string")
    cleaned_df = nullify_sentinels(df, select_features(df))
    assert cleaned_df.dtypes == df.dtypes
    assert_same_rows(cleaned_df, [(-1, None, None), *rows[1:]])


def test_imputed_values_ignore_test_split_and_means_are_not_truncated(spark):
    rows = [
        ("train", 1, None, "b"),
        ("train", 2, None, "a"),
        ("test", None, None, None),
    ]
    rows += [("test", 100, 3, "b")] * 2
    df = create_small_table(
        spark, rows, "split_name string, v int, never int, k string"
    )
    features = select_features(df, ["split_name"])
    group_cols = ["split_name"]
    imputation_df = imputation.imputation_report(
        numeric_statistics(df, features, group_cols),
        level_counts(df, features, group_cols),
        features,
    )
    assert imputation.impute_missing(df, features, imputation_df).collect()[2] == (
        "test",
        1.5,
        None,
        "a",
    )


def test_reports_list_every_feature_of_an_empty_table(spark):
    df = create_small_table(spark, [], "split_name string, v int, k string")
    features = select_features(df, ["split_name"])
    group_cols = ["split_name"]
    stats_df = numeric_statistics(df, features, group_cols)
    levels_df = level_counts(df, features, group_cols)
    imputation_df = imputation.imputation_report(stats_df, levels_df, features)
    assert_same_rows(
        imputation_df.drop("strategy"), [(name, None, None, 0, 0) for name in "vk"]
    )
    assert (
        dict(imputation.impute_missing(df, features, imputation_df).dtypes)["v"]
        == "double"
    )
    assert_same_rows(encoding.encoding_report(levels_df, features), [("k", 0, 0)])


def test_add_missing_features_fills_only_absent_columns(spark):
    rows = [(1, 1, None, "unknown", None), (9, 2, None, "unknown", None)]
    rows.append((9, None, None, "a", None))
    baseline_df = create_small_table(
        spark, rows, "given int, v int, never int, k string, blank string"
    )
    partial_df = create_small_table(spark, [(None, 7)], "given int, id int")
    features = select_features(baseline_df)
    completed_df = imputation.add_missing_features(partial_df, baseline_df, features)
    assert completed_df.columns == ["id", *baseline_df.columns]
    assert_same_rows(completed_df, [(7, None, 1.5, None, "unknown", "unknown")])
    assert_same_rows(
        imputation.add_missing_features(baseline_df, baseline_df, features), rows
    )


def test_profiling_empty_table_returns_zero_count_rows(spark):
    df = create_small_table(spark, [], "v int, k string, y string")
    features = select_features(df, ["y"])
    distribution_df = profiling.class_distribution(df)
    assert_same_rows(distribution_df, [("all", "yes", 0, 0.0), ("all", "no", 0, 0.0)])
    assert_same_rows(profiling.numeric_profile(df, features), [("v", 0, *[None] * 5)])
    assert profiling.dataset_summary(df, features).first() == (
        0,
        2,
        1,
        1,
        0,
        0,
        0,
        0.0,
        False,
    )
