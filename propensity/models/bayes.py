"""Mixed naive Bayes with class-conditional Gaussian numeric and Bernoulli categorical features.

Spark's built-in naive Bayes uses one distribution for all features, so it cannot fit this model.
Preprocessing and model parameters are both fitted from one aggregation of the raw training rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, inline_outer, lit, struct, when

from propensity.errors import InvalidInputError
from propensity.functions.cells import OUTCOME, Target, column
from propensity.models.preparation import Preparation, Term, imputed_moments
from propensity.models.scorecard import Scorecard, log_odds, with_log_odds
from propensity.models.summary import Summary, collect_classes, merge_summaries
from propensity.operators.features import Features
from propensity.operators.statistics import feature_statistics

# VARIANCE_SMOOTHING is added to every variance, and PSEUDO_COUNT to both counts of every Bernoulli
# rate (Laplace smoothing). Rates are clipped to [RATE_EPSILON, 1 - RATE_EPSILON].
VARIANCE_SMOOTHING = 1e-6
PSEUDO_COUNT = 1.0
RATE_EPSILON = 1e-12
# Posteriors below this are reported as 0 because they are close to double-precision underflow.
MIN_POSTERIOR = 1e-300

BAYES_PARAMETER_SCHEMA = (
    "y string, term_no int, feature string, level_name string, prior double, mean_value double, "
    "var_value double, rate double"
)


class Gaussian(NamedTuple):
    mean: float
    variance: float


@dataclass(frozen=True)
class ClassModel:
    """The prior of one class and its conditional distribution for each preprocessed term."""

    prior: float
    gaussians: dict[str, Gaussian]
    rates: dict[Term, float]

    @classmethod
    def fit(
        cls,
        summary: Summary,
        n_train: int,
        preparation: Preparation,
        variance_smoothing: float,
        pseudo_count: float,
    ) -> "ClassModel":
        gaussians = {}
        for name, (center, scale) in preparation.scales.items():
            moments = imputed_moments(summary, name, center)
            variance = moments.variance / scale**2 + variance_smoothing
            gaussians[name] = Gaussian((moments.mean - center) / scale, variance)
        rates = {}
        trials = summary.n_rows + 2 * pseudo_count
        for name, (levels, mode) in preparation.vocabularies.items():
            counts = summary.levels[name].copy()
            counts[mode] += summary.n_rows - counts.total()
            for level in levels:
                rates[Term(name, level)] = (counts[level] + pseudo_count) / trials
        return cls(summary.n_rows / n_train, gaussians, rates)


@dataclass(frozen=True)
class BayesModel:
    """Fitted preprocessing plus a :class:`ClassModel` for each label seen in training."""

    preparation: Preparation
    classes: dict[int, ClassModel]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Features,
        variance_smoothing: float = VARIANCE_SMOOTHING,
        pseudo_count: float = PSEUDO_COUNT,
    ) -> "BayesModel":
        """Fit the preprocessing and the model on raw rows with a 0/1 ``label``."""
        summaries = collect_classes(
            feature_statistics(train, features, ["label"]), features
        )
        return cls.from_summaries(summaries, features, variance_smoothing, pseudo_count)

    @classmethod
    def from_summaries(
        cls,
        summaries: Mapping[int, Summary],
        features: Features,
        variance_smoothing: float = VARIANCE_SMOOTHING,
        pseudo_count: float = PSEUDO_COUNT,
    ) -> "BayesModel":
        """Fit the preprocessing and the model from per-class summary statistics."""
        merged = merge_summaries(summaries.values())
        preparation = Preparation.for_bayes(merged, features)
        class_models = {
            label: ClassModel.fit(
                summary, merged.n_rows, preparation, variance_smoothing, pseudo_count
            )
            for label, summary in summaries.items()
        }
        return cls(preparation, class_models)

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``probability`` to raw batch or streaming records, without a shuffle."""
        return with_posterior(records, [self.scorecard()])

    def evidence(
        self, records: DataFrame, keep: Sequence[str], target: Target = OUTCOME
    ) -> DataFrame:
        """Return the log prior and Gaussian and Bernoulli log likelihoods per record and class."""
        self.preparation.require_features(records)
        per_class = [
            struct(
                lit(target.spelling(label)).alias(f"class_{target.name}"),
                lit(math.log(class_model.prior)).alias("log_prior"),
                self._number_evidence(label).alias("gaussian_ll"),
                log_odds([self.level_evidence(label)]).alias("bernoulli_ll"),
            )
            for label, class_model in self.classes.items()
        ]
        # Use inline_outer so Spark does not add a non-empty filter that evaluates the array twice.
        scored = records.withColumn("classes", array(*per_class))
        return scored.select(*map(column, keep), inline_outer("classes"))

    def scorecard(self) -> Scorecard:
        """Return the positive-class log odds as one quadratic per numeric feature plus level weights.

        Subtracting the class coefficients term by term before scoring avoids catastrophic
        cancellation, where an extreme value of one feature dominates both log likelihoods and the
        other features' contributions are lost.
        """
        if self.classes.keys() != {0, 1}:
            raise InvalidInputError("Naive Bayes needs training rows of both classes.")
        pos = self.level_evidence(1)
        neg = self.level_evidence(0)
        bias = (
            math.log(self.classes[1].prior / self.classes[0].prior)
            + pos.bias
            - neg.bias
        )
        weights = {term: pos.weights[term] - neg.weights[term] for term in pos.weights}
        square_weights = {}
        for name in self.preparation.scales:
            pos_mean, pos_variance = self.classes[1].gaussians[name]
            neg_mean, neg_variance = self.classes[0].gaussians[name]
            square_weights[name] = 0.5 * (1 / neg_variance - 1 / pos_variance)
            weights[Term(name)] = pos_mean / pos_variance - neg_mean / neg_variance
            bias += 0.5 * (neg_mean**2 / neg_variance - pos_mean**2 / pos_variance)
            bias += 0.5 * math.log(neg_variance / pos_variance)
        return Scorecard(self.preparation, bias, weights, square_weights)

    def level_evidence(self, label: int) -> Scorecard:
        """Return a class's Bernoulli log likelihood as a scorecard.

        The bias assumes every indicator is 0, and each weight adjusts for a level that is present.
        """
        bias, weights = 0.0, {}
        for term, rate in self.classes[label].rates.items():
            rate = min(max(rate, RATE_EPSILON), 1 - RATE_EPSILON)
            bias += math.log1p(-rate)
            weights[term] = math.log(rate) - math.log1p(-rate)
        categorical_prep = Preparation(
            {}, self.preparation.vocabularies, self.preparation.sentinel
        )
        return Scorecard(categorical_prep, bias, weights)

    def _number_evidence(self, label: int) -> Column:
        total = lit(0.0)
        for name, (mean, variance) in self.classes[label].gaussians.items():
            squared_distance = F.pow(self.preparation.scaled(name) - mean, 2) / variance
            total = total + (squared_distance + math.log(2 * math.pi * variance))
        return -0.5 * total


def with_posterior(
    records: DataFrame, scorecards: Sequence[Scorecard], selector: Column | None = None
) -> DataFrame:
    """Add the positive-class ``probability``.

    With multiple scorecards, ``selector`` determines which one applies to each row.
    """
    posterior = 1.0 / (1.0 + exp(-col("probability")))
    probability = when(posterior >= MIN_POSTERIOR, posterior).otherwise(0.0)
    return with_log_odds(records, scorecards, "probability", selector).withColumn(
        "probability", probability
    )
