"""Profiling for raw labelled tables: class balance, missing values and feature distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from propensity.functions import cells
from propensity.functions.cells import OUTCOME, Target
from propensity.functions.literals import position_in
from propensity.functions.metrics import (
    class_counts,
    safe_divide,
    sum_where,
    value_where,
)
from propensity.operators.features import (
    Features,
    aggregate_per_feature,
    unpivot_features,
)
from propensity.operators.joins import null_safe_join
from propensity.operators.selection import exact_medians
from propensity.operators.statistics import numeric_statistics

# A table is imbalanced when its minority class is below this percentage of the labelled rows.
IMBALANCED_BELOW_PCT = 20
OVERALL_SCOPE = "all"


def dataset_summary(
    df: DataFrame, features: Features, target: Target = OUTCOME
) -> DataFrame:
    """Return a one-row summary of the row count, feature counts by type and class balance."""
    return summary_from_counts(
        df.groupBy(target.label().alias("label")).count(), features
    )


def summary_from_counts(label_counts: DataFrame, features: Features) -> DataFrame:
    """Build the :func:`dataset_summary` from a precomputed ``count`` per ``label``."""
    counts = label_counts.agg(
        sum_where(lit(True), "count").alias("n_rows"),
        sum_where(col("label") == 1, "count").alias("n_yes"),
        sum_where(col("label") == 0, "count").alias("n_no"),
    )
    n_rows = col("n_rows")
    n_yes = col("n_yes")
    n_no = col("n_no")
    return counts.select(
        n_rows,
        lit(len(features.names)).alias("n_features"),
        lit(len(features.numeric)).alias("n_numeric"),
        lit(len(features.categorical)).alias("n_categorical"),
        n_yes,
        n_no,
        (n_rows - n_yes - n_no).alias("n_unlabelled"),
        safe_divide(100 * n_yes, n_rows).alias("positive_pct"),
        (100 * least(n_yes, n_no) < IMBALANCED_BELOW_PCT * (n_yes + n_no)).alias(
            "imbalanced"
        ),
    )


def class_distribution(
    df: DataFrame, splits: Sequence[str] = (), target: Target = OUTCOME
) -> DataFrame:
    """Return the count and percentage of each class, overall and for the given splits.

    Classes with no rows are still reported. The overall total includes unlabelled rows.
    """
    group_keys = ["split_name"] if splits else []
    counts = df.groupBy(*group_keys, target.label().alias("label")).count()
    return distribution_from_counts(counts, splits, target)


def distribution_from_counts(
    counts: DataFrame, splits: Sequence[str] = (), target: Target = OUTCOME
) -> DataFrame:
    """Build the :func:`class_distribution` from a precomputed ``count`` per ``label`` and split."""
    scopes = {OVERALL_SCOPE: lit(True)} | {
        name: col("split_name") == name for name in splits
    }
    row_structs = [
        struct(
            lit(scope).alias("scope"),
            lit(outcome).alias(target.name),
            sum_where(in_scope & (col("label") == label), "count").alias("n_rows"),
            sum_where(in_scope, "count").alias("n_scope"),
        )
        for scope, in_scope in scopes.items()
        for outcome, label in ((target.positive, 1), (target.negative, 0))
    ]
    exploded = counts.agg(array(*row_structs).alias("rows")).select(inline("rows"))
    return exploded.withColumn(
        "pct", safe_divide(100 * col("n_rows"), col("n_scope"))
    ).drop("n_scope")


def sentinel_audit(
    levels: DataFrame, features: Features, splits: Sequence[str] = ()
) -> DataFrame:
    """Rank the features that contain the sentinel by its count, overall and for the given splits.

    ``levels`` is the output of ``level_counts``, grouped by ``split_name`` if ``splits`` is given.
    """
    scopes = [
        lit(OVERALL_SCOPE),
        *(when(col("split_name") == name, name) for name in splits),
    ]
    rank_window = Window.partitionBy("scope").orderBy(
        desc("n_unknown"), position_in(col("feature"), features.names)
    )
    return (
        levels.where(col("level_name") == features.sentinel)
        .withColumn("scope", explode(array_compact(array(*scopes))))
        .groupBy("scope", "feature")
        .agg(F.sum("n_rows").alias("n_unknown"))
        .withColumn("audit_rank", row_number().over(rank_window))
    )


def numeric_profile(df: DataFrame, features: Features) -> DataFrame:
    """Return the count, mean, sample stddev, range and exact median of each numeric feature."""
    stats = numeric_statistics(df, features)
    return profile_from_statistics(stats, exact_medians(df, features.numeric))


def profile_from_statistics(stats: DataFrame, medians: DataFrame) -> DataFrame:
    """Build the :func:`numeric_profile` from one row of statistics and one median per feature."""
    n = col("n_present")
    return stats.join(broadcast(medians), "feature", "left").select(
        "feature",
        n,
        "mean_value",
        sqrt(try_divide(col("variance") * n, n - 1)).alias("std_value"),
        "min_value",
        "median_value",
        "max_value",
    )


def feature_inventory(df: DataFrame, features: Features) -> DataFrame:
    """Return the position, type and non-missing count of each feature."""

    def build_aggregates(name: str) -> list[Column]:
        return [
            lit(features.names.index(name) + 1).alias("feature_no"),
            lit("numeric" if name in features.numeric else "categorical").alias(
                "feature_kind"
            ),
            count(features.value(name)).alias("n_present"),
        ]

    return aggregate_per_feature(df, features.names, build_aggregates)


def feature_catalog(
    df: DataFrame,
    features: Features,
    data_dictionary: DataFrame,
    target: Target = OUTCOME,
) -> DataFrame:
    """Profile each feature and the target column, and join their data dictionary entries.

    ``data_dictionary`` has one row per ``feature``; its other columns are passed through.
    """

    def build_aggregates(name: str) -> list[Column]:
        is_numeric = name in features.numeric
        value = cells.number(name) if is_numeric else cells.text(name)
        numeric_value = value if is_numeric else lit(None).cast("double")
        return [
            count_if(value.isNull()).alias("n_null"),
            count_if(lit(False) if is_numeric else value == features.sentinel).alias(
                "n_unknown"
            ),
            avg(numeric_value).alias("mean_value"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        ]

    names = [*features.names, target.name]
    profile = aggregate_per_feature(df, names, build_aggregates)
    entries = data_dictionary.where(col("feature").isin(names))
    catalog = profile.join(broadcast(entries), "feature", "left")
    return catalog.select(
        "feature", *entries.drop("feature").columns, *profile.columns[1:]
    )


def level_response_rates(
    df: DataFrame, features: Features, target: Target = OUTCOME
) -> DataFrame:
    """Return each level's positive rate and its lift over the rate across all labelled rows."""
    labelled = df.withColumn("label", target.label()).where(col("label").isNotNull())
    overall_rate = labelled.agg(avg("label")).scalar()
    return (
        explode_segments(labelled, features, keep=["label"])
        .groupBy("feature", "level_name")
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_yes"))
        .withColumn("yes_rate", col("n_yes") / col("n_rows"))
        .withColumn("lift", try_divide(col("yes_rate"), overall_rate))
    )


def explode_segments(
    df: DataFrame, features: Features, keep: Sequence[str]
) -> DataFrame:
    """Unpivot categorical features into (feature, level) rows, filling nulls with the sentinel."""

    def level_or_sentinel(name: str) -> Column:
        return coalesce(cells.text(name), lit(features.sentinel))

    return unpivot_features(
        df, features.categorical, level_or_sentinel, "level_name", keep
    )


def group_profile(
    df: DataFrame,
    features: Features,
    group_key: str,
    median_columns: Sequence[str],
    client_column: str = "client_id",
    target: Target = OUTCOME,
) -> DataFrame:
    """Return row, client and sentinel counts, class balance and exact medians per ``group_key``."""
    sentinel_flags = (
        cells.text(name).eqNullSafe(features.sentinel) for name in features.categorical
    )
    counts = (
        df.withColumn("label", target.label())
        .withColumn(
            "n_unknown", sum((flag.cast("int") for flag in sentinel_flags), lit(0))
        )
        .groupBy(group_key)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(client_column).alias("n_clients"),
            *class_counts(),
            (100 * count_if(col("label") == 1) / count("*")).alias("positive_pct"),
            F.sum("n_unknown").alias("n_unknown"),
        )
    )
    pivot_exprs = [
        value_where(col("feature") == name, "median_value").alias(f"median_{name}")
        for name in median_columns
    ]
    medians = (
        exact_medians(df, median_columns, [group_key])
        .groupBy(group_key)
        .agg(*pivot_exprs)
    )
    return null_safe_join(counts, medians, [group_key], "left")
