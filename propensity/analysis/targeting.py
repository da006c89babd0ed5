"""Targeting from model scores: per-record recommendations, reason codes and call lists."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.decisions import (
    TIERS,
    Tier,
    classify,
    effect_direction,
    format_percent,
    tier,
)
from propensity.models.logistic import LogisticModel
from propensity.models.scorecard import Scorecard, contributions, join_rare_weights
from propensity.operators.copies import deduplicate_by_key
from propensity.operators.ranking import rank_within, ceil_percentage
from propensity.operators.thresholds import DASHBOARD_GRID, best_rows, sweep_thresholds
from propensity.sources.small_tables import computed_once

# Every scored record gets a yes/no decision at each of these thresholds.
DECISION_THRESHOLDS = (0.1, 0.2, 0.3, 0.5)
# Probabilities are rounded for display only; decisions always use the exact value.
DISPLAY_DECIMALS = 6
N_REASONS = 3


def add_recommendations(
    scored_df: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Add the formatted percentage, tier, colour and advice columns, and round the probability."""
    return scored_df.withColumns(
        {
            "probability": F.round("probability", DISPLAY_DECIMALS),
            "probability_pct": format_percent(),
            "tier": tier("name", tiers=tiers),
            "colour": tier("colour", tiers=tiers),
            "advice": tier("advice", tiers=tiers),
        }
    )


def predicted_outcome() -> Column:
    """Return the prediction at the default threshold as the label shown on the scoring form."""
    return when(classify() == 1, "Subscribe").otherwise("Not Subscribe")


def decisions_at_thresholds(
    thresholds: Sequence[float] = DECISION_THRESHOLDS,
) -> Column:
    """Return an array of structs with a scored record's yes/no decision at each threshold."""
    decisions = []
    for threshold in thresholds:
        decision = col("probability") >= threshold
        decisions.append(
            struct(
                lit(float(threshold)).alias("threshold"),
                decision.alias("decision"),
                when(decision, "Yes").otherwise("No").alias("decision_label"),
            )
        )
    return array(*decisions)


def tune_threshold(
    model: LogisticModel, split_df: DataFrame
) -> tuple[LogisticModel, DataFrame]:
    """Return the model with the threshold that maximises F1 on one split, and the resulting metrics."""
    metrics_df = sweep_thresholds(model.score(split_df), DASHBOARD_GRID, ["split_name"])
    best_df = computed_once(best_rows(metrics_df, ["split_name"]))
    return replace(model, threshold=best_df.first().threshold), best_df


def apply_model(
    model: LogisticModel,
    df: DataFrame,
    thresholds: Sequence[float] = DECISION_THRESHOLDS,
) -> DataFrame:
    """Add the probability, tier, prediction at the tuned threshold and decisions at ``thresholds``."""
    decisions = array(*(col("probability") >= threshold for threshold in thresholds))
    return model.score(df).withColumns(
        {
            "tier": tier("name"),
            "tuned_threshold": lit(model.threshold),
            "predicted": classify(model.threshold),
            "decisions": decisions.cast("array<boolean>"),
        }
    )


def top_feature_contributions(
    df: DataFrame, scorecard: Scorecard, id_column: str, n_reasons: int = N_REASONS
) -> DataFrame:
    """Return each record's largest log-odds contributions by magnitude, deduplicated by ``id_column``.

    Contributions are sorted in an array within each row, so no window is needed.
    """
    feature_exprs = contributions([scorecard])
    column_names = [f"part_{i}" for i in range(len(feature_exprs))]
    # Adding 0.0 normalises the -0.0 that a negative weight produces for a missing value.
    contribution_columns = [
        (expr + 0.0).alias(name)
        for expr, name in zip(feature_exprs.values(), column_names)
    ]
    contributions_df = join_rare_weights(df, [scorecard]).select(
        id_column, *contribution_columns
    )
    deduplicated_df = deduplicate_by_key(contributions_df, id_column)

    candidates = [
        struct(
            (0.0 - F.abs(name)).alias("weakness"),
            lit(feature).alias("feature"),
            col(name).alias("contribution"),
        )
        for feature, name in zip(feature_exprs, column_names)
    ]
    top_contributions = without_whole_stage_codegen(
        F.slice(sort_array(array(*candidates)), 1, n_reasons)
    )
    # posexplode_outer stops Spark from inferring a non-empty filter that would sort each array twice.
    reasons_df = (
        deduplicated_df.withColumn("strongest", top_contributions)
        .select(id_column, posexplode_outer("strongest").alias("place", "reason"))
        .select(id_column, (col("place") + 1).alias("reason_rank"), "reason.*")
        .drop("weakness")
    )
    return reasons_df.withColumn("direction", effect_direction("contribution"))


def select_top_percent(
    scored_df: DataFrame, group_columns: Sequence[str], id_column: str, percent: int
) -> DataFrame:
    """Select the top ``percent`` of each group by probability, rounded up, with an exact ``call_rank``."""
    ranked_df = rank_within(scored_df, group_columns, [desc("probability"), id_column])
    top_df = ranked_df.where(col("rank") <= ceil_percentage(col("group_size"), percent))
    return top_df.drop("group_size").withColumnRenamed("rank", "call_rank")
