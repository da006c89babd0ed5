"""Production model monitoring: drift from the training data, tier migration and tier calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    stddev_samp,
    when,
)

from propensity.functions import cells
from propensity.functions.decisions import tier
from propensity.models.logistic import LogisticModel
from propensity.models.preparation import Preparation
from propensity.operators.copies import deduplicate_by_key
from propensity.operators.features import (
    Features,
    aggregate_per_feature,
    unpivot_features,
)


def weekly_drift(
    df: DataFrame, preparation: Preparation, id_column: str, time_column: str
) -> DataFrame:
    """Compute each numeric feature's weekly mean and standard deviation after the fitted scaling.

    These stay near 0 and 1 as long as new records follow the training distribution.
    """
    feature_names = list(preparation.scales)
    week = cells.week_start(time_column).alias("week_start")
    numeric_df = df.select(id_column, week, *map(cells.column, feature_names))

    def build_aggregations(name: str) -> list[Column]:
        scaled = preparation.scaled(name)
        return [
            count("*").alias("n_requests"),
            count_if(cells.number(name).isNull()).alias("n_missing"),
            avg(scaled).alias("scaled_mean"),
            stddev_samp(scaled).alias("scaled_std"),
        ]

    return aggregate_per_feature(
        deduplicate_by_key(numeric_df, id_column),
        feature_names,
        build_aggregations,
        ["week_start"],
    )


def find_unseen_levels(
    df: DataFrame,
    features: Features,
    preparation: Preparation,
    id_column: str,
    time_column: str,
) -> DataFrame:
    """Return the categorical levels unknown to the model, with record counts and first-seen dates.

    Known levels are filtered out during the scan, so only unseen values are shuffled.
    """

    def get_unseen_level(name: str) -> Column:
        return when(preparation.is_unseen(name), cells.text(name))

    passthrough_columns = [id_column, time_column]
    indexed_df = preparation.locate(df)
    return (
        unpivot_features(
            indexed_df,
            features.categorical,
            get_unseen_level,
            "level_name",
            passthrough_columns,
        )
        .where(col("level_name").isNotNull())
        .groupBy("feature", "level_name")
        .agg(
            count_distinct(id_column).alias("n_requests"),
            F.min(time_column).cast("date").alias("first_seen"),
        )
    )


def tier_migration(
    df: DataFrame, old_model: LogisticModel, new_model: LogisticModel, id_column: str
) -> DataFrame:
    """Count the records that move from each tier of the old model to each tier of the new model."""
    scored_df = new_model.score(old_model.score(df, "old_probability"))
    probabilities_df = scored_df.select(
        id_column, "old_probability", "probability"
    ).toDF(id_column, "old", "new")
    tier_columns = [
        tier(probability=version).alias(f"{version}_tier") for version in ("old", "new")
    ]
    return (
        deduplicate_by_key(probabilities_df, id_column)
        .groupBy(*tier_columns)
        .agg(
            count("*").alias("n_requests"),
            avg("old").alias("old_mean"),
            avg("new").alias("new_mean"),
        )
    )


def tier_outcomes(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed positive rates per tier. ``label`` is null if not yet known."""
    label = col("label")
    return scored_df.groupBy(tier().alias("tier")).agg(
        count("*").alias("n_requests"),
        count(label).alias("n_labelled"),
        count_if(label == 1).alias("n_yes"),
        avg(when(label.isNotNull(), col("probability"))).alias("mean_probability"),
        avg(label).alias("yes_rate"),
    )
