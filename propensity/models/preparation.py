"""Imputation, scaling and one-hot encoding, fitted on training rows.

Encoding is sparse: each record is mapped to the indices of its levels, which are converted to a
dense array or a vector only at the end. It takes a projection, plus one join for each wide
(high-cardinality) feature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    zeroifnull,
)

from propensity.errors import InvalidInputError
from propensity.functions import cells
from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.literals import array_literal, position_in
from propensity.functions.vectors import one_hot, sparse_vector
from propensity.models.summary import Moments, Summary
from propensity.models.vocabulary import RareLevels, Vocabulary, join_levels
from propensity.operators.features import Features
from propensity.sources.small_tables import create_small_table
from propensity.sources.tables import require_columns

# Naive Bayes placeholder level for a categorical feature that is always missing in training.
ALL_MISSING_LEVEL = "missing"

_LEVEL_NOS = "_level_nos"


class Term(NamedTuple):
    """One encoded column: a numeric feature, or one level of a categorical feature."""

    feature: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.feature if self.level is None else f"{self.feature}_{self.level}"


class Scale(NamedTuple):
    """Standardisation parameters of a numeric feature. Missing values are imputed as ``center``."""

    center: float
    spread: float

    @classmethod
    def of(cls, moments: Moments) -> "Scale":
        return cls(moments.mean, moments.sample_deviation() or 1.0)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state for encoding raw records consistently with the training rows.

    Terms are numbered from 1: the numeric features first, then each categorical feature's levels.
    """

    scales: dict[str, Scale]
    vocabularies: dict[str, Vocabulary]
    sentinel: str = cells.UNKNOWN
    wide: dict[str, RareLevels] = field(default_factory=dict)

    @classmethod
    def for_logistic(cls, summary: Summary, features: Features) -> "Preparation":
        """Fit standard deviations after imputation, and drop features with no levels."""
        _validate_numeric_features(summary, features)
        scales = {
            name: Scale.of(imputed_moments(summary, name, summary.numbers[name].mean))
            for name in features.numeric
        }
        return cls(
            scales,
            _fit_vocabularies(summary, features),
            features.sentinel,
            summary.wide,
        )

    @classmethod
    def for_bayes(cls, summary: Summary, features: Features) -> "Preparation":
        """Fit standard deviations before imputation; features with no levels get a placeholder."""
        _validate_numeric_features(summary, features)
        scales = {name: Scale.of(summary.numbers[name]) for name in features.numeric}
        fitted_vocabularies = _fit_vocabularies(summary, features)
        placeholder = Vocabulary((ALL_MISSING_LEVEL,), ALL_MISSING_LEVEL)
        vocabularies = {
            name: fitted_vocabularies.get(name, placeholder)
            for name in features.categorical
        }
        return cls(scales, vocabularies, features.sentinel, summary.wide)

    @classmethod
    def unscaled(cls, summary: Summary, features: Features) -> "Preparation":
        """Fit only the encoded layout. Works even if a numeric feature has no training values."""
        scales = dict.fromkeys(features.numeric, Scale(0.0, 1.0))
        return cls(
            scales,
            _fit_vocabularies(summary, features),
            features.sentinel,
            summary.wide,
        )

    @cached_property
    def spans(self) -> dict[str, range]:
        """The range of term numbers for each feature."""
        sizes = dict.fromkeys(self.scales, 1)
        for name, (levels, _) in self.vocabularies.items():
            sizes[name] = self.wide[name].size if name in self.wide else len(levels)
        spans, start = {}, 1
        for name, size in sizes.items():
            spans[name], start = range(start, start + size), start + size
        return spans

    @cached_property
    def term_numbers(self) -> dict[Term, int]:
        """The number of each embedded term, meaning every term except the rare levels."""
        term_nos = {Term(name): self.spans[name].start for name in self.scales}
        for name, (levels, _) in self.vocabularies.items():
            span = self.spans[name]
            if name in self.wide:
                span = [
                    span[position - 1] for position in self.wide[name].embedded_places
                ]
            term_nos |= {
                Term(name, level): term_no for level, term_no in zip(levels, span)
            }
        return term_nos

    @cached_property
    def terms(self) -> tuple[Term, ...]:
        """The embedded terms, in order."""
        return tuple(self.term_numbers)

    @property
    def n_terms(self) -> int:
        """The number of encoded columns, including rare levels."""
        return sum(map(len, self.spans.values()))

    @property
    def n_levels(self) -> int:
        """The number of one-hot indicators."""
        return self.n_terms - len(self.scales)

    def rare_terms(self) -> DataFrame:
        """Return ``term_no``, ``feature`` and ``level_name`` for the wide features' rare levels."""
        term_dfs = (
            rare_levels.table.select(
                (col("place") + (self.spans[name].start - 1)).alias("term_no"),
                lit(name).alias("feature"),
                "level_name",
            )
            for name, rare_levels in self.wide.items()
        )
        return reduce(DataFrame.union, term_dfs)

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return ``term_no``, ``feature``, ``level_name`` and ``term_name`` for every term."""
        rows = ((term_no, *term) for term, term_no in self.term_numbers.items())
        terms_df = create_small_table(
            spark, rows, "term_no bigint, feature string, level_name string"
        )
        terms_df = terms_df.union(self.rare_terms()) if self.wide else terms_df
        return terms_df.withColumn("term_name", concat_ws("_", "feature", "level_name"))

    def require_features(self, df: DataFrame) -> None:
        """Raise if ``df`` is missing any feature column."""
        require_columns(df, self.spans, "the records")

    def embedded_values(self, feature: str) -> set[str]:
        """Return the feature's values that need no join: its embedded levels and the sentinel."""
        return {self.sentinel, *self.vocabularies[feature].levels}

    def locate(self, df: DataFrame) -> DataFrame:
        """Join the rare level indices onto ``df``, as :meth:`term_no` and its callers require."""
        for name, rare_levels in self.wide.items():
            level_index_df = rare_levels.table.withColumnRenamed(
                "place", _level_index_column(name)
            )
            df = join_levels(
                df, name, level_index_df, self.embedded_values(name), [*self.spans]
            )
        return df

    def scaled(self, feature: str) -> Column:
        """Return a numeric feature, imputed and standardised."""
        return cells.standardise_column(feature, *self.scales[feature])

    def position(self, feature: str) -> Column:
        """Return the imputed value's 1-based index in the embedded levels, or 0 if absent."""
        levels, mode = self.vocabularies[feature]
        return position_in(
            coalesce(cells.level(feature, self.sentinel), lit(mode)), levels
        )

    def rare_term_no(self, feature: str) -> Column:
        """Return a wide feature's term number, or null if not rare. Requires :meth:`locate`."""
        return cells.column(_level_index_column(feature)) + (
            self.spans[feature].start - 1
        )

    def term_no(self, feature: str) -> Column:
        """Return the imputed value's term number, or null if unseen. Requires :meth:`locate`."""
        term_nos = [
            self.term_numbers[feature, level]
            for level in self.vocabularies[feature].levels
        ]
        embedded_term = get(
            array_literal([None, *term_nos], "bigint"), self.position(feature)
        )
        return (
            coalesce(embedded_term, self.rare_term_no(feature))
            if feature in self.wide
            else embedded_term
        )

    def level_nos(self) -> Column:
        """Return a record's sorted 1-based indices among all levels. Requires :meth:`locate`."""
        level_indices = (
            zeroifnull(self.term_no(name) - len(self.scales))
            for name in self.vocabularies
        )
        return without_whole_stage_codegen(
            array_remove(array(*level_indices).cast("array<int>"), 0)
        )

    def indicators(self) -> Column:
        """Return a dense array with one 0/1 indicator per level. Requires :meth:`locate`."""
        blocks = [
            one_hot(
                self.term_no(name) - (self.spans[name].start - 1), len(self.spans[name])
            )
            for name in self.vocabularies
        ]
        return without_whole_stage_codegen(concat(array_literal([], "int"), *blocks))

    def is_unseen(self, feature: str) -> Column:
        """Return whether a categorical value was unseen in training. Requires :meth:`locate`."""
        if feature in self.vocabularies:
            return self.term_no(feature).isNull()
        return cells.level(feature, self.sentinel).isNotNull()

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns, the scaled numeric features and the sparse ``level_nos``."""
        return self._beside_numbers(df, keep, self.level_nos().alias("level_nos"))

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`encode`, but with dense ``indicators``. Unseen levels encode as all zeros."""
        return self._beside_numbers(df, keep, self.indicators().alias("indicators"))

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the encoded features as a single sparse MLlib vector column."""
        self.require_features(df)
        vector = sparse_vector(
            [*map(self.scaled, self.scales)], col(_LEVEL_NOS), self.n_levels
        )
        indexed_df = self.locate(df).withColumn(_LEVEL_NOS, self.level_nos())
        return indexed_df.withColumn(output_col, vector).drop(
            _LEVEL_NOS, *map(_level_index_column, self.wide)
        )

    def _beside_numbers(
        self, df: DataFrame, keep: Sequence[str], levels: Column
    ) -> DataFrame:
        self.require_features(df)
        scaled_cols = [self.scaled(name).alias(name) for name in self.scales]
        return self.locate(df).select(*keep, *scaled_cols, levels)


# Preprocessor factories, keyed by the name used to select and save them.
PREPROCESSORS = {"linear": Preparation.for_logistic, "bayes": Preparation.for_bayes}


def imputed_moments(summary: Summary, feature: str, fill_value: float) -> Moments:
    """Return a numeric feature's moments after imputing missing values with ``fill_value``."""
    observed = summary.numbers[feature]
    return observed + Moments.repeated(fill_value, summary.n_rows - observed.n)


def find_empty_numeric_features(summary: Summary, features: Features) -> list[str]:
    """Return the numeric features that have no training values and so cannot be imputed."""
    return [name for name in features.numeric if not summary.numbers[name].n]


def _level_index_column(feature: str) -> str:
    return f"_place_of_{feature}"


def _fit_vocabularies(summary: Summary, features: Features) -> dict[str, Vocabulary]:
    observed_features = [name for name in features.categorical if summary.levels[name]]
    return {name: Vocabulary.of(summary.levels[name]) for name in observed_features}


def _validate_numeric_features(summary: Summary, features: Features) -> None:
    if not summary.n_rows:
        raise InvalidInputError("There are no training rows.")
    if empty_features := find_empty_numeric_features(summary, features):
        raise InvalidInputError(
            f"No training row has a value for: {', '.join(empty_features)}."
        )
    for name in features.numeric:
        if not math.isfinite(
            summary.numbers[name].mean + summary.numbers[name].variance
        ):
            raise InvalidInputError(
                f"The values of {name} are infinite or too large to scale."
            )
