"""Mergeable summary statistics: merging two summaries describes the union of their rows.

Preprocessors and naive Bayes models are fitted from these summaries. A single scan therefore covers
both classes and every cross-validation fold, and streaming jobs never need to reread a row.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, lit

from propensity.errors import InvalidInputError
from propensity.models.vocabulary import (
    RareLevels,
    max_embedded_levels,
    cardinality_threshold,
)
from propensity.operators.features import Features
from propensity.operators.ranking import rank_within
from propensity.operators.statistics import (
    feature_statistics,
    is_valid_level,
    most_frequent,
)
from propensity.sources.small_tables import (
    MAX_ROWS,
    collect_small,
    computed_once,
    create_small_table,
)
from propensity.sources.storage import scratch_folder, stored

_MOMENTS_SCHEMA = "n_present bigint, mean_value double, variance double, min_value double, max_value double"
CLASS_STATISTICS_SCHEMA = (
    f"label int, feature string, level_name string, n_rows bigint, {_MOMENTS_SCHEMA}"
)


@dataclass(frozen=True)
class Moments:
    """Count, mean, population variance and range of numeric values."""

    n: int = 0
    mean: float = 0.0
    variance: float = 0.0
    low: float = math.inf
    high: float = -math.inf

    @classmethod
    def repeated(cls, value: float, n: int) -> "Moments":
        return cls(n, value, 0.0, value, value) if n else cls()

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        low = min(self.low, other.low)
        high = max(self.high, other.high)
        # Keep constant features exactly constant, or scaling would amplify floating-point noise.
        if low >= high:
            return Moments.repeated(low, n)
        self_weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        within_var = self_weight * self.variance + other_weight * other.variance
        between_var = self_weight * other_weight * delta * delta
        return Moments(
            n, self.mean + other_weight * delta, within_var + between_var, low, high
        )

    def sample_deviation(self) -> float:
        """Return the sample standard deviation, or 0 for fewer than two values."""
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else 0.0


@dataclass
class Summary:
    """A row count, plus the moments and level counts of non-missing values.

    For ``wide`` features, ``levels`` counts only common levels, so those counts are not mergeable.
    """

    n_rows: int = 0
    numbers: dict[str, Moments] = field(default_factory=lambda: defaultdict(Moments))
    levels: dict[str, Counter] = field(default_factory=lambda: defaultdict(Counter))
    wide: dict[str, RareLevels] = field(default_factory=dict)


def merge_summaries(summaries: Iterable[Summary]) -> Summary:
    """Merge partial summaries into one summary of all their rows."""
    merged = Summary()
    for summary in summaries:
        merged.n_rows += summary.n_rows
        for feature, moments in summary.numbers.items():
            merged.numbers[feature] += moments
        for feature, counts in summary.levels.items():
            merged.levels[feature].update(counts)
    return merged


def collect_summaries(
    statistics: DataFrame,
    features: Features,
    by: Sequence[str] = (),
    max_rows: int = MAX_ROWS,
) -> dict[tuple, Summary]:
    """Collect ``feature_statistics`` and merge the rows into one summary per group.

    This collects every level to the driver. Use :func:`summary_from_statistics` for any cardinality.
    """
    summaries = defaultdict(Summary)
    error_context = "feature levels; exclude free-text features or group their values"
    for row in collect_small(statistics, error_context, max_rows):
        summary = summaries[tuple(row[name] for name in by)]
        if row.feature == features.names[0]:
            summary.n_rows += row.n_rows
        if row.n_present:
            summary.numbers[row.feature] += Moments(
                row.n_present,
                row.mean_value,
                row.variance,
                row.min_value,
                row.max_value,
            )
        elif row.level_name not in (None, features.sentinel):
            summary.levels[row.feature][row.level_name] += row.n_rows
    return dict(summaries)


def collect_classes(statistics: DataFrame, features: Features) -> dict[int, Summary]:
    """Collect one summary per class from ``feature_statistics`` grouped by ``label``."""
    by_label = collect_summaries(statistics, features, ["label"])
    if not by_label.keys() <= {(0,), (1,)}:
        raise InvalidInputError("Every training row needs a label of 0 or 1.")
    return {label: summary for (label,), summary in by_label.items()}


def collapse_levels(statistics: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Shrink the statistics by aggregating all levels of the given features as missing values."""
    is_selected = col("feature").isin(*feature_names)
    grouped = statistics.where(is_selected).groupBy(
        *_label_group_columns(statistics), "feature"
    )
    collapsed_df = grouped.agg(F.sum("n_rows").alias("n_rows"))
    return statistics.where(~is_selected).unionByName(
        collapsed_df, allowMissingColumns=True
    )


def summarise(df: DataFrame, features: Features, labelled: bool = False) -> Summary:
    """Summarise a DataFrame in one scan. If ``labelled``, it must have a 0/1 ``label`` column."""
    statistics = feature_statistics(df, features, ["label"] if labelled else [])
    with scratch_folder(df.sparkSession, "statistics") as folder:
        return summary_from_statistics(stored(statistics, folder), features)


def summary_from_statistics(statistics: DataFrame, features: Features) -> Summary:
    """Build an overall summary from materialised ``feature_statistics`` of any cardinality.

    Statistics grouped by ``label`` must have valid labels. The result does not reread them.
    """
    spark = statistics.sparkSession
    if statistics.count() <= max_embedded_levels(spark):
        return _collect_summary(statistics, features)

    n_rows = F.sum("n_rows").alias("n_rows")
    levels_df = (
        statistics.where(is_valid_level(features))
        .groupBy("feature", "level_name")
        .agg(n_rows)
    )
    feature_stats_df = computed_once(
        levels_df.groupBy("feature").agg(
            count("*").alias("n_levels"),
            F.sum("n_rows").alias("n_cells"),
            most_frequent(lit(True)).alias("mode"),
        )
    )
    cardinalities = dict(feature_stats_df.select("feature", "n_levels").collect())
    max_levels = cardinality_threshold(spark, cardinalities)
    wide_features = [
        name for name in features.categorical if cardinalities.get(name, 0) > max_levels
    ]
    summary = _collect_summary(collapse_levels(statistics, wide_features), features)
    if not wide_features:
        return summary

    is_mode = col("level_name") == col("mode")
    is_common = is_mode | (col("n_rows") * max_levels > col("n_cells"))
    ranked_df = rank_within(
        levels_df.where(col("feature").isin(*wide_features)),
        ["feature"],
        ["level_name"],
    )
    indexed_df = stored(
        ranked_df.join(broadcast(feature_stats_df), "feature").select(
            *levels_df.columns, col("rank").alias("place"), is_common.alias("is_common")
        )
    )
    common_levels = sorted(
        indexed_df.where("is_common").collect(), key=lambda level: level.place
    )
    for name in wide_features:
        feature_levels = [level for level in common_levels if level.feature == name]
        rare_df = indexed_df.where(~col("is_common") & (col("feature") == name))
        common_positions = tuple(level.place for level in feature_levels)
        summary.levels[name].update(
            {level.level_name: level.n_rows for level in feature_levels}
        )
        summary.wide[name] = RareLevels(
            rare_df.select("level_name", "place"), cardinalities[name], common_positions
        )
    return summary


def moments_table(
    spark: SparkSession, summary: Summary, features: Features
) -> DataFrame:
    """Return one row of moments per numeric feature, with nulls for features with no values."""
    feature_moments = ((name, summary.numbers[name]) for name in features.numeric)
    rows = [
        (name, *astuple(moments)) if moments.n else (name, 0, *[None] * 4)
        for name, moments in feature_moments
    ]
    return create_small_table(spark, rows, f"feature string, {_MOMENTS_SCHEMA}")


def merge_statistics(statistics: DataFrame, features: Features) -> DataFrame:
    """Merge materialised per-label statistics, keeping a format that can be merged again."""
    class_summaries = collect_classes(
        collapse_levels(statistics, features.categorical), features
    )
    rows = [
        (label, name, None, summary.n_rows, *astuple(summary.numbers[name]))
        for label, summary in class_summaries.items()
        for name in features.numeric
    ]
    numeric_df = create_small_table(
        statistics.sparkSession, rows, CLASS_STATISTICS_SCHEMA
    )
    grouped_levels = statistics.where(isnull("n_present")).groupBy(
        "label", "feature", "level_name"
    )
    level_counts_df = grouped_levels.agg(F.sum("n_rows").alias("n_rows"))
    return numeric_df.unionByName(level_counts_df, allowMissingColumns=True)


def _label_group_columns(statistics: DataFrame) -> list[str]:
    return ["label"] if "label" in statistics.columns else []


def _collect_summary(statistics: DataFrame, features: Features) -> Summary:
    collect_fn = (
        collect_classes if _label_group_columns(statistics) else collect_summaries
    )
    return merge_summaries(collect_fn(statistics, features).values())
