"""Feature aggregates used for profiling and for fitting preprocessing steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    stack,
    struct,
    var_pop,
    when,
)

from propensity.functions import cells
from propensity.functions.literals import array_literal, position_in
from propensity.operators.features import (
    Features,
    aggregate_per_feature,
    unpivot_features,
)
from propensity.operators.ranking import rank_within
from propensity.sources.small_tables import create_small_table


def numeric_statistics(
    df: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Return counts, mean, population variance and range per group and numeric feature."""
    return aggregate_per_feature(
        df, features.numeric, lambda name: _moments(cells.number(name)), by
    )


def level_counts(
    df: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, categorical feature and ``level_name``, including null and sentinel."""
    unpivoted = unpivot_features(df, features.categorical, cells.text, "level_name", by)
    return unpivoted.groupBy(*by, "feature", "level_name").agg(
        count("*").alias("n_rows")
    )


def feature_statistics(
    df: DataFrame, features: Features, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the rows of :func:`numeric_statistics` and :func:`level_counts` in a single scan.

    Each feature is unpivoted to a level or a value, so one aggregation handles both feature types.
    ``n_present`` is null for categorical features.
    """
    null_level = lit(None).cast("string")
    null_value = lit(None).cast("double")
    pairs = [(null_level, cells.number(name)) for name in features.numeric]
    pairs += [(cells.text(name), null_value) for name in features.categorical]
    if not pairs:
        df, pairs = df.limit(0), [(null_level, null_value)]
    stack_args = (
        column for index, pair in enumerate(pairs) for column in (lit(index), *pair)
    )
    stacked = stack(lit(len(pairs)), *stack_args).alias(
        "feature_no", "level_name", "value"
    )
    grouped = df.select(*by, stacked).groupBy(*by, "feature_no", "level_name")
    stats = grouped.agg(*_moments(col("value")))
    feature_no = col("feature_no")
    column_updates = {
        "feature_no": array_literal(
            [*features.numeric, *features.categorical], "string"
        )[feature_no],
        "n_present": when(feature_no < len(features.numeric), col("n_present")),
    }
    return stats.withColumns(column_updates).withColumnRenamed("feature_no", "feature")


def pad_missing_features(stats: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Append a placeholder row per feature, so that reports list them all even for empty input."""
    placeholders = create_small_table(
        stats.sparkSession, zip(feature_names), "feature string"
    )
    return stats.unionByName(placeholders, allowMissingColumns=True)


def is_valid_level(features: Features) -> Column:
    """Return whether the level in a :func:`level_counts` row is neither null nor the sentinel."""
    return coalesce(col("level_name") != features.sentinel, lit(False))


def assign_term_numbers(levels: DataFrame, features: Features) -> DataFrame:
    """Add ``term_no`` to unique (feature, level) rows in encoding order, after the numeric terms."""
    order_by = [position_in(col("feature"), features.names), "level_name"]
    ranked = rank_within(levels, [], order_by)
    return ranked.select(
        *levels.columns, (col("rank") + len(features.numeric)).alias("term_no")
    )


def most_frequent(condition: Column) -> Column:
    """Aggregate matching :func:`level_counts` rows to their mode; ties go to the smallest level."""
    candidate = struct((-col("n_rows")).alias("rarity"), "level_name")
    return F.min(when(condition, candidate))["level_name"]


def _moments(value: Column) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count(value).alias("n_present"),
        avg(value).alias("mean_value"),
        var_pop(value).alias("variance"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
