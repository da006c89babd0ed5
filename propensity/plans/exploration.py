"""Exploratory data analysis jobs that profile the labelled calls before training."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensity.operators import profiling, sketches
from propensity.operators.split import TEST, TRAIN
from propensity.operators.statistics import level_counts
from propensity.plans import reports
from propensity.plans.inputs import (
    CONTACTS,
    feature_dictionary,
    load_labelled_table,
    load_requests,
    load_holdout,
)


def dataset_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    output_dir: str | None = None
) -> DataFrame:
    """Summarise a labelled table's row count, feature types and class balance.

    Also publishes the class distribution, the numeric statistics and the audit of unknown values.
    """
    tables = reports.exploration_tables(*load_labelled_table(spark, data_dir, table))
    return reports.publish(spark, "dataset-summary", tables, output_dir)[
        "dataset_summary"
    ]


def class_distribution(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Count both classes overall and per split to check that the split preserves class ratios."""
    return profiling.class_distribution(
        load_holdout(spark, data_dir, table).rows, [TRAIN, TEST]
    )


def sentinel_audit(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Rank categorical features by their ``unknown`` count, overall and in the training split."""
    holdout = load_holdout(spark, data_dir, table)
    level_counts_df = level_counts(holdout.rows, holdout.features, reports.BY_SPLIT)
    return profiling.sentinel_audit(level_counts_df, holdout.features, [TRAIN])


def numeric_profile(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Compute each numeric feature's mean, standard deviation, range and exact median."""
    return profiling.numeric_profile(*load_labelled_table(spark, data_dir, table))


def approx_numeric_profile(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Estimate each numeric feature's quartiles in one scan, with at most 0.04% rank error."""
    return sketches.approximate_quartiles(*load_labelled_table(spark, data_dir, table))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality to predict the width of its encoding."""
    tables = {
        CONTACTS: load_labelled_table(spark, data_dir),
        "score_requests": load_requests(spark, data_dir),
    }
    estimates = [
        sketches.approximate_cardinalities(*table).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, estimates)


def feature_catalog(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Join each column's data profile with its feature dictionary entry."""
    df, features = load_labelled_table(spark, data_dir, table)
    return profiling.feature_catalog(df, features, feature_dictionary(spark, data_dir))


def level_response_rates(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Compute the positive response rate and lift for each categorical level."""
    return profiling.level_response_rates(*load_labelled_table(spark, data_dir, table))


def branch_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    median_of: Sequence[str] = ("age", "balance", "duration")
) -> DataFrame:
    """Profile each branch: row, client and ``unknown`` counts, class balance and exact medians."""
    contacts_df, features = load_labelled_table(spark, data_dir)
    return profiling.group_profile(contacts_df, features, "branch_id", median_of)
