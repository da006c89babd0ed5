"""Score raw records with additive models, whose log odds sum one contribution per feature.

This covers logistic regression, and naive Bayes when numeric features have a quadratic term.
A categorical feature uses a single weight lookup instead of a product per level, so the
expression grows with the number of features, not with the vocabulary or the number of models.
Rare-level weights of a wide (high-cardinality) feature are a table, joined once for all models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, zeroifnull

from propensity.functions import cells
from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.decisions import clip
from propensity.functions.literals import array_literal, position_in
from propensity.functions.metrics import value_where
from propensity.models.preparation import Preparation, Scale, Term
from propensity.models.vocabulary import Vocabulary, join_levels

# Standardised values are clipped to this magnitude before squaring to avoid overflow.
MAX_SQUARED_VALUE = 1e100

_IDENTITY_SCALE = Scale(0.0, 1.0)
_EMPTY_VOCABULARY = Vocabulary((), None)


@dataclass(frozen=True)
class Scorecard:
    """An additive model: a preprocessor, a bias, term weights and optional quadratic weights.

    ``weights`` covers the embedded terms. If the preprocessor has wide features,
    ``rare_weights`` holds their rare terms with a ``weight`` column.
    """

    preparation: Preparation
    bias: float
    weights: dict[Term, float]
    square_weights: dict[str, float] = field(default_factory=dict)
    rare_weights: DataFrame | None = None


def join_rare_weights(df: DataFrame, scorecards: Sequence[Scorecard]) -> DataFrame:
    """Join the rare-level weights (:func:`rare_columns`) that :func:`contributions` requires."""
    for model in scorecards:
        model.preparation.require_features(df)
    for feature, weights_col in rare_columns(scorecards).items():
        wide_models = {
            i: model
            for i, model in enumerate(scorecards)
            if feature in model.preparation.wide
        }
        weight_dfs = (
            model.rare_weights.withColumn("card_no", lit(i))
            for i, model in wide_models.items()
        )
        weight_exprs = [
            value_where(col("card_no") == i, "weight") for i in range(len(scorecards))
        ]
        weights_df = (
            reduce(DataFrame.unionByName, weight_dfs)
            .where(col("feature") == feature)
            .groupBy("level_name")
            .agg(array(*weight_exprs).alias(weights_col))
        )
        first, *others = (model.preparation for model in wide_models.values())
        embedded_values = set.intersection(
            *(prep.embedded_values(feature) for prep in (first, *others))
        )
        df = join_levels(df, feature, weights_df, embedded_values, [*first.spans])
    return df


def rare_columns(scorecards: Sequence[Scorecard]) -> dict[str, str]:
    """Map each wide feature to the name of the column holding its per-model rare-level weights."""
    return {
        feature: f"_weights_of_{feature}"
        for model in scorecards
        for feature in model.preparation.wide
    }


def with_log_odds(
    df: DataFrame,
    scorecards: Sequence[Scorecard],
    output_col: str,
    model_index: Column | None = None,
) -> DataFrame:
    """Add the :func:`log_odds` of each raw record as ``output_col``."""
    scored_df = join_rare_weights(df, scorecards).withColumn(
        output_col, log_odds(scorecards, model_index)
    )
    return scored_df.drop(*rare_columns(scorecards).values())


def level_indices(scorecards: Sequence[Scorecard]) -> dict[str, Column]:
    """Map each categorical feature to the index of a record's level in the weight lookup arrays."""
    indices = {}
    for feature in dict.fromkeys(
        feature for model in scorecards for feature in model.preparation.vocabularies
    ):
        levels = _known_levels(feature, scorecards)
        indices[feature] = coalesce(
            position_in(cells.text(feature), levels), lit(len(levels) + 1)
        )
    return indices


def contributions(
    scorecards: Sequence[Scorecard],
    model_index: Column | None = None,
    index_cols: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Return each feature's contribution to the log odds.

    With multiple scorecards, ``model_index`` selects one per row. ``index_cols`` optionally
    supplies precomputed :func:`level_indices` columns.
    """
    numeric_features = dict.fromkeys(
        feature for model in scorecards for feature in model.preparation.scales
    )
    exprs = {
        feature: _numeric_contribution(feature, scorecards, model_index)
        for feature in numeric_features
    }
    for feature, level_index in (index_cols or level_indices(scorecards)).items():
        level_weight = _level_weights(feature, scorecards, model_index)[level_index]
        exprs[feature] = (
            exprs[feature] + level_weight if feature in exprs else level_weight
        )
    for feature, weights_col in rare_columns(scorecards).items():
        exprs[feature] += zeroifnull(
            cells.column(weights_col)[0 if model_index is None else model_index]
        )
    return exprs


def log_odds(
    scorecards: Sequence[Scorecard],
    model_index: Column | None = None,
    index_cols: Mapping[str, Column] | None = None,
) -> Column:
    """Return the bias plus the sum of all :func:`contributions`. The result is never null."""
    bias = _select_card_value([model.bias for model in scorecards], model_index)
    return without_whole_stage_codegen(
        sum(contributions(scorecards, model_index, index_cols).values(), lit(bias))
    )


def _select_card_value(
    values: Sequence[float], model_index: Column | None
) -> Column | float:
    return (
        values[0]
        if len(set(values)) == 1
        else array_literal(values, "double")[model_index]
    )


def _numeric_contribution(
    feature: str, scorecards: Sequence[Scorecard], model_index: Column | None
) -> Column:
    centers, spreads = zip(
        *(
            model.preparation.scales.get(feature, _IDENTITY_SCALE)
            for model in scorecards
        )
    )
    value = cells.standardise_column(
        feature,
        _select_card_value(centers, model_index),
        _select_card_value(spreads, model_index),
    )
    weight = _select_card_value(
        [model.weights.get(Term(feature), 0.0) for model in scorecards], model_index
    )
    square_weights = [model.square_weights.get(feature, 0.0) for model in scorecards]
    if not any(square_weights):
        return value * weight
    value = clip(value, MAX_SQUARED_VALUE)
    return value * (value * _select_card_value(square_weights, model_index) + weight)


def _known_levels(feature: str, scorecards: Sequence[Scorecard]) -> list[str]:
    levels = {model.preparation.sentinel for model in scorecards}
    for model in scorecards:
        levels.update(
            model.preparation.vocabularies.get(feature, _EMPTY_VOCABULARY).levels
        )
    return sorted(levels)


def _level_weights(
    feature: str, scorecards: Sequence[Scorecard], model_index: Column | None
) -> Column:
    """Return the selected model's weight lookup array, ordered as unseen, known levels, null."""
    known_levels = _known_levels(feature, scorecards)
    weight_arrays = []
    for model in scorecards:
        levels, mode = model.preparation.vocabularies.get(feature, _EMPTY_VOCABULARY)
        weights = {level: model.weights[Term(feature, level)] for level in levels}
        missing_weight = weights[model.preparation.sentinel] = weights.get(mode, 0.0)
        weight_arrays.append(
            [0.0, *(weights.get(level, 0.0) for level in known_levels), missing_weight]
        )
    if len(scorecards) == 1:
        return array_literal(weight_arrays[0], "double")
    return array_literal(weight_arrays, "array<double>")[model_index]
