"""Imputation of missing values and missing columns on raw, unencoded records.

Only one fill value per feature is collected to the driver, so any cardinality is supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from propensity.functions import cells
from propensity.functions.metrics import sum_where, value_where
from propensity.operators.features import Features
from propensity.operators.selection import exact_medians
from propensity.operators.split import TEST, TRAIN
from propensity.operators.statistics import (
    is_valid_level,
    level_counts,
    most_frequent,
    pad_missing_features,
)


def imputation_report(
    numeric_stats_df: DataFrame, level_counts_df: DataFrame, features: Features
) -> DataFrame:
    """Report each feature's training mean or mode and the number of values imputed per split.

    The inputs are the results of ``numeric_statistics`` and ``level_counts`` by ``split_name``.
    """
    in_train = col("split_name") == TRAIN
    in_test = col("split_name") == TEST
    fill_counts = [
        sum_where(in_train, "n_gaps").alias("n_filled_train"),
        sum_where(in_test, "n_gaps").alias("n_filled_test"),
    ]
    means_df = (
        pad_missing_features(numeric_stats_df, features.numeric)
        .withColumn("n_gaps", col("n_rows") - col("n_present"))
        .groupBy("feature")
        .agg(
            lit("mean (numeric)").alias("strategy"),
            value_where(in_train, "mean_value").alias("fill_number"),
            lit(None).cast("string").alias("fill_text"),
            *fill_counts,
        )
    )
    modes_df = (
        pad_missing_features(level_counts_df, features.categorical)
        .withColumn("n_gaps", when(~is_valid_level(features), col("n_rows")))
        .groupBy("feature")
        .agg(
            lit("mode (categorical)").alias("strategy"),
            lit(None).cast("double").alias("fill_number"),
            most_frequent(in_train & is_valid_level(features)).alias("fill_text"),
            *fill_counts,
        )
    )
    return means_df.unionByName(modes_df)


def impute_missing(
    df: DataFrame, features: Features, fill_values_df: DataFrame
) -> DataFrame:
    """Impute missing values using the fill values from an :func:`imputation_report`.

    Numeric features are cast to double so that a mean is not truncated in an integer column.
    """
    imputed_columns = {}
    for row in fill_values_df.where(col("feature").isin(*features.names)).collect():
        fill_value = (
            row.fill_number if row.feature in features.numeric else row.fill_text
        )
        imputed_columns[row.feature] = coalesce(
            features.value(row.feature), lit(fill_value)
        )
    return df.withColumns(imputed_columns)


def add_missing_features(
    df: DataFrame, baseline_df: DataFrame, features: Features
) -> DataFrame:
    """Add the features missing from ``df``, set to their median or mode in ``baseline_df``.

    The mode is computed on raw values, so it may be the sentinel. Existing values are unchanged,
    even missing ones. The result has the non-feature columns first, then the features in order.
    """
    missing_features = features.without(*df.columns)
    modes = level_counts(baseline_df, missing_features).groupBy("feature")
    modes = modes.agg(most_frequent(col("level_name").isNotNull()).alias("mode"))
    defaults_df = exact_medians(baseline_df, missing_features.numeric).unionByName(
        modes, allowMissingColumns=True
    )

    new_columns = {name: lit(None).cast("double") for name in missing_features.numeric}
    new_columns |= {
        name: lit(features.sentinel) for name in missing_features.categorical
    }
    for row in defaults_df.dropna(how="all", subset=["median_value", "mode"]).collect():
        new_columns[row.feature] = lit(
            row.median_value if row.mode is None else row.mode
        )
    other_columns = [name for name in df.columns if name not in features.names]
    return df.withColumns(new_columns).select(
        *map(cells.column, [*other_columns, *features.names])
    )
