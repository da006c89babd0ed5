"""Unregularised logistic regression, trained for a fixed number of steps or to convergence.

Spark's built-in solver has no learning rate or step count, which the tuning experiments vary, and
it needs several times more passes over the data than either method here.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, zeroifnull

from propensity.errors import InvalidInputError
from propensity.functions.cells import column
from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.decisions import DEFAULT_THRESHOLD, sigmoid
from propensity.functions.literals import array_literal, position_in
from propensity.models.descent import (
    EXACT_TOLERANCE,
    GradientDescent,
    run_gradient_descent,
)
from propensity.models.design import AnyDesignMatrix, WideDesignMatrix, cached_design
from propensity.models.newton import minimise
from propensity.models.objective import WeightLayout
from propensity.models.preparation import Preparation, Term
from propensity.models.scorecard import (
    Scorecard,
    join_rare_weights,
    level_indices,
    log_odds,
    rare_columns,
    with_log_odds,
)
from propensity.models.summary import summarise
from propensity.models.wide_fit import run_wide_gradient_descent, minimise_wide
from propensity.operators.features import Features
from propensity.sources.small_tables import create_small_table
from propensity.sources.storage import stored

Weight = TypeVar("Weight", float, Column)

_log = logging.getLogger(__name__)

# Default training schedule.
LEARNING_RATE = 0.01
N_STEPS = 1000

LOGISTIC_PARAMETER_SCHEMA = (
    "term_no int, feature string, level_name string, weight double"
)


@dataclass(frozen=True)
class Schedule:
    """Learning rate, step count and optional excluded feature for a fit from zero weights."""

    learning_rate: float = LEARNING_RATE
    n_steps: int = N_STEPS
    without: str | None = None

    def __post_init__(self) -> None:
        if not (self.learning_rate > 0 and self.n_steps >= 1):
            raise InvalidInputError(
                f"A schedule needs a positive rate and step count: {self}."
            )


@dataclass(frozen=True)
class LogisticModel(Scorecard):
    """A fitted model, with its training loss before each update and its decision threshold."""

    losses: tuple[float, ...] = ()
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def untrained(cls, preparation: Preparation) -> "LogisticModel":
        rare_weights = None
        if preparation.wide:
            rare_weights = preparation.rare_terms().withColumn("weight", lit(0.0))
        return cls(
            preparation,
            0.0,
            dict.fromkeys(preparation.terms, 0.0),
            rare_weights=rare_weights,
        )

    def score(self, records: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the positive-class probability to a batch or streaming DataFrame of raw records.

        Only wide (high-cardinality) features require a join.
        """
        return with_log_odds(records, [self], output_col).withColumn(
            output_col, sigmoid(column(output_col))
        )

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark, enumerate(self.losses, start=1), "step_no int, loss double"
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the weights as one row per term, with the bias as term 0."""
        rows = [(0, None, None, self.bias)]
        for term, term_no in self.preparation.term_numbers.items():
            rows.append((term_no, *term, self.weights[term]))
        embedded = create_small_table(spark, rows, LOGISTIC_PARAMETER_SCHEMA)
        if self.rare_weights is None:
            return embedded
        return embedded.union(
            self.rare_weights.withColumn("term_no", col("term_no").cast("int"))
        )

    def moved_to(self, preparation: Preparation) -> "LogisticModel":
        """Reparameterise the model for refitted preprocessing.

        Records without missing values keep the same score.
        """
        bias, (weights, rare_weights) = self.bias, self._weights_for(preparation)
        for name, new_scale in preparation.scales.items():
            old_scale = self.preparation.scales.get(name, new_scale)
            unscaled_weight = weights[Term(name)] / old_scale.spread
            weights[Term(name)] = unscaled_weight * new_scale.spread
            bias += unscaled_weight * (new_scale.center - old_scale.center)
        return LogisticModel(preparation, bias, weights, rare_weights=rare_weights)

    def blended_with(self, other: "LogisticModel", fraction: float) -> "LogisticModel":
        """Interpolate by ``fraction`` towards another model with the same preprocessing."""

        def interpolate(start: Weight, end: Weight) -> Weight:
            return start + fraction * (end - start)

        weights = {
            term: interpolate(weight, other.weights[term])
            for term, weight in self.weights.items()
        }
        blended = LogisticModel(
            self.preparation, interpolate(self.bias, other.bias), weights
        )
        if self.rare_weights is None:
            return blended
        other_weights = other.rare_weights.select(
            "term_no", col("weight").alias("theirs")
        )
        joined = self.rare_weights.join(other_weights, "term_no")
        rare_weights = joined.withColumn(
            "weight", interpolate(col("weight"), col("theirs"))
        ).drop("theirs")
        return replace(blended, rare_weights=stored(rare_weights))

    def _weights_for(
        self, preparation: Preparation
    ) -> tuple[dict[Term, float], DataFrame | None]:
        """Map the weights to the embedded and rare terms of ``preparation``. New terms get 0."""
        weights = {term: self.weights.get(term, 0.0) for term in preparation.terms}
        join_keys = ["feature", "level_name"]
        if self.rare_weights is not None:
            spark = self.rare_weights.sparkSession
            embedded = create_small_table(
                spark, preparation.terms, "feature string, level_name string"
            )
            newly_embedded = self.rare_weights.join(
                broadcast(embedded), join_keys
            ).collect()
            weights |= {
                Term(row.feature, row.level_name): row.weight for row in newly_embedded
            }
        if not preparation.wide:
            return weights, None
        terms = preparation.rare_terms()
        joined = terms.join(
            self.parameters(terms.sparkSession).drop("term_no"), join_keys, "left"
        )
        return weights, stored(
            joined.select(*terms.columns, zeroifnull("weight").alias("weight"))
        )


def fit_preprocessor(train: DataFrame, features: Features) -> Preparation:
    """Fit the logistic model's imputation, scaling and encoding on raw training rows."""
    return Preparation.for_logistic(summarise(train, features, labelled=True), features)


def cached_design_matrix(
    train: DataFrame, features: Features
) -> AbstractContextManager[AnyDesignMatrix]:
    """Fit preprocessing on raw training rows and cache the encoded rows for the ``with`` block."""
    return cached_design(train, fit_preprocessor(train, features))


def fit_logistic(
    train: DataFrame,
    features: Features,
    schedule: Schedule = Schedule(),
    tolerance: float = EXACT_TOLERANCE,
) -> LogisticModel:
    """Fit the preprocessing and the model on raw rows with a 0/1 ``label``."""
    with cached_design_matrix(train, features) as design:
        return fit_schedules(design, [schedule], tolerance)[schedule]


def fit_schedules(
    design: AnyDesignMatrix,
    schedules: Iterable[Schedule],
    tolerance: float = EXACT_TOLERANCE,
) -> dict[Schedule, LogisticModel]:
    """Fit multiple schedules in shared passes, with the same results as fitting each separately.

    A shorter schedule is a prefix of a longer one with the same learning rate. Features are
    preprocessed independently, so excluding one is equivalent to freezing its weights at zero.
    """
    schedules = list(schedules)
    checkpoints = defaultdict(set)
    for schedule in schedules:
        checkpoints[schedule.learning_rate, schedule.without].add(schedule.n_steps)
    runs = {}
    for (rate, excluded), step_counts in checkpoints.items():
        trainable = trainable_mask(design.preparation, design.slots, excluded)
        initial_weights = np.zeros(design.slots.width)
        runs[rate, excluded] = GradientDescent(
            initial_weights, rate, step_counts, trainable, tolerance
        )
    excluded_by_run = {run: excluded for (_, excluded), run in runs.items()}
    models = _run_gradient_descent(
        design, excluded_by_run, LogisticModel.untrained(design.preparation)
    )
    return {s: models[runs[s.learning_rate, s.without], s.n_steps] for s in schedules}


def continue_fit(
    design: AnyDesignMatrix, model: LogisticModel, learning_rate: float, n_steps: int
) -> LogisticModel:
    """Warm-start from ``model`` for ``n_steps`` steps. It must use the design's preprocessing."""
    weights = [model.bias, *(model.weights[term] for term in design.preparation.terms)]
    run = GradientDescent(design.slots.arrange(weights), learning_rate, [n_steps])
    fitted = _run_gradient_descent(design, {run: None}, model)[run, n_steps]
    return replace(fitted, losses=model.losses + fitted.losses)


def fit_converged(design: AnyDesignMatrix, tolerance: float = 1e-7) -> LogisticModel:
    """Fit the model that minimises the training loss, to within about ``tolerance``.

    Shifting all of a feature's level weights affects the loss in the same way as shifting the bias.
    Each feature's mode is used as the reference level with weight 0, so a level unseen in training
    scores the same as a missing value.
    """
    if isinstance(design, WideDesignMatrix):
        model = _build_model(design, *minimise_wide(design, tolerance))
    else:
        model = _build_model(design, *minimise(design.measure, design.slots, tolerance))
    vocabularies = model.preparation.vocabularies.items()
    shifts = {name: model.weights[Term(name, mode)] for name, (_, mode) in vocabularies}
    weights = {
        term: value - shifts.get(term.feature, 0.0)
        for term, value in model.weights.items()
    }
    shifted = replace(model, bias=model.bias + sum(shifts.values()), weights=weights)
    if model.rare_weights is None:
        return shifted
    shift = array_literal(shifts.values(), "double")[
        position_in(col("feature"), [*shifts]) - 1
    ]
    rare_weights = model.rare_weights.withColumn("weight", col("weight") - shift)
    return replace(shifted, rare_weights=rare_weights)


def score_side_by_side(
    records: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Return one row per record and model, adding a zero-based ``model_no`` and ``probability``."""
    # Look up levels once per record, before exploding to one row per model.
    lookups = {
        name: without_whole_stage_codegen(index)
        for name, index in level_indices(models).items()
    }
    aliases = {feature: f"entry_{i}" for i, feature in enumerate(lookups)}
    index_cols = {feature: column(name) for feature, name in aliases.items()}
    return (
        join_rare_weights(records, models)
        .withColumns({aliases[feature]: lookup for feature, lookup in lookups.items()})
        .withColumn("model_no", explode(array_literal(range(len(models)), "int")))
        .withColumn(
            "probability", sigmoid(log_odds(models, col("model_no"), index_cols))
        )
        .drop(*aliases.values(), *rare_columns(models).values())
    )


def trainable_mask(
    preparation: Preparation, slots: WeightLayout, excluded_feature: str | None
) -> np.ndarray:
    """Return a mask with 0 for the excluded feature's weights and 1 for the bias and all others."""
    return slots.arrange(
        [True, *(term.feature != excluded_feature for term in preparation.terms)]
    )


def _run_gradient_descent(
    design: AnyDesignMatrix,
    excluded_by_run: Mapping[GradientDescent, str | None],
    initial_model: LogisticModel,
) -> dict[tuple[GradientDescent, int], LogisticModel]:
    """Complete runs starting from ``initial_model`` and return a model per run and checkpoint."""
    rare_weights = {}
    if isinstance(design, WideDesignMatrix):
        spans = design.preparation.spans
        frozen_terms = {
            run: spans.get(feature, range(0))
            for run, feature in excluded_by_run.items()
        }
        rare_weights = run_wide_gradient_descent(
            design, frozen_terms, initial_model.rare_weights
        )
    else:
        n_passes = run_gradient_descent(excluded_by_run, design.measure)
        _log.info("Fitted %d runs in %d passes", len(excluded_by_run), n_passes)
    return {
        (run, n_steps): _build_model(
            design, weights, run.losses[:n_steps], rare_weights.get((run, n_steps))
        )
        for run in excluded_by_run
        for n_steps, weights in run.weights_after.items()
    }


def _build_model(
    design: AnyDesignMatrix,
    weight_vector: np.ndarray,
    losses: Sequence[float],
    rare_weights: DataFrame | None = None,
) -> LogisticModel:
    bias, *values = weight_vector[design.slots.of_term].tolist()
    weights = dict(zip(design.preparation.terms, values))
    return LogisticModel(
        design.preparation,
        bias,
        weights,
        rare_weights=rare_weights,
        losses=tuple(losses),
    )
