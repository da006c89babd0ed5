"""Reports on the feature encoding and scaling fitted on the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    stddev_samp,
)

from propensity.functions.literals import position_in
from propensity.functions.metrics import sum_where
from propensity.models.preparation import Preparation, find_empty_numeric_features
from propensity.models.summary import Summary
from propensity.operators.features import Features, aggregate_per_feature
from propensity.operators.split import TEST, TRAIN
from propensity.operators.statistics import (
    is_valid_level,
    level_counts,
    most_frequent,
    assign_term_numbers,
    numeric_statistics,
    pad_missing_features,
)
from propensity.sources.storage import stored


def vocabulary_table(train_df: DataFrame, features: Features) -> DataFrame:
    """Return one row per encoded column, with its training row count before imputation."""
    level_counts_df = stored(
        level_counts(train_df, features).where(is_valid_level(features))
    )
    modes_df = level_counts_df.groupBy("feature").agg(
        most_frequent(lit(True)).alias("mode")
    )
    level_terms_df = assign_term_numbers(level_counts_df, features).join(
        broadcast(modes_df), "feature"
    )
    numeric_terms_df = numeric_statistics(train_df, features).select(
        "feature",
        position_in(col("feature"), features.numeric).alias("term_no"),
        col("n_present").alias("n_rows"),
    )
    return numeric_terms_df.unionByName(
        level_terms_df, allowMissingColumns=True
    ).select(
        col("term_no").cast("int"),
        "feature",
        "level_name",
        concat_ws("_", "feature", "level_name").alias("term_name"),
        col("n_rows").alias("n_train"),
        coalesce(col("level_name") == col("mode"), lit(False)).alias("is_mode"),
    )


def encoding_report(level_counts_df: DataFrame, features: Features) -> DataFrame:
    """Count the one-hot columns and the test rows with unseen levels for each categorical feature.

    ``level_counts_df`` is the output of ``level_counts`` grouped by ``split_name``.
    """
    level_counts_df = pad_missing_features(level_counts_df, features.categorical)
    per_level_df = level_counts_df.groupBy("feature", "level_name").agg(
        sum_where(
            is_valid_level(features) & (col("split_name") == TRAIN), "n_rows"
        ).alias("n_train"),
        sum_where(
            is_valid_level(features) & (col("split_name") == TEST), "n_rows"
        ).alias("n_test"),
    )
    seen_in_train = col("n_train") > 0
    return per_level_df.groupBy("feature").agg(
        count_if(seen_in_train).alias("n_indicators"),
        sum_where(~seen_in_train, "n_test").alias("n_unseen_test"),
    )


def scaling_report(
    train_df: DataFrame, train_summary: Summary, features: Features
) -> DataFrame:
    """Report each numeric feature's mean and standard deviation, as fitted and after scaling.

    A feature with no training values is reported with nulls instead of raising an error.
    """
    usable_features = features.without(
        *features.categorical, *find_empty_numeric_features(train_summary, features)
    )
    preparation = (
        Preparation.for_logistic(train_summary, usable_features)
        if usable_features.names
        else Preparation({}, {})
    )

    def build_aggregations(name: str) -> list[Column]:
        mean, std = preparation.scales.get(name, (None, None))
        scaled = (
            preparation.scaled(name)
            if name in usable_features.names
            else lit(None).cast("double")
        )
        return [
            lit(mean).cast("double").alias("train_mean"),
            lit(std).cast("double").alias("train_std"),
            F.round(avg(scaled), 6).alias("scaled_mean"),
            F.round(stddev_samp(scaled), 6).alias("scaled_std"),
        ]

    return aggregate_per_feature(train_df, features.numeric, build_aggregations)


def preparation_summary(
    stats_df: DataFrame, n_encoded: int, features: Features
) -> DataFrame:
    """Return one row with split sizes, feature counts and whether the training data has the sentinel.

    ``stats_df`` is the output of ``feature_statistics`` grouped by ``split_name``.
    """
    is_train = col("split_name") == TRAIN
    is_test = col("split_name") == TEST
    is_first_feature = col("feature") == features.names[0]
    is_sentinel = col("level_name") == features.sentinel
    return stats_df.agg(
        sum_where(is_train & is_first_feature, "n_rows").alias("n_train"),
        sum_where(is_test & is_first_feature, "n_rows").alias("n_test"),
        lit(len(features.names)).alias("n_features"),
        lit(n_encoded).alias("n_encoded"),
        (count_if(is_train & is_sentinel) > 0).alias("has_unknowns"),
    )
