"""Save and load preprocessors and models as ordinary tables with one row per term.

A logistic model is stored as one row in ``saved_models`` plus its rows in ``model_terms``. Naive
Bayes models use ``bayes_terms``, and standalone preprocessors use ``preparation_terms``. Loaders
accept a plain folder of tables or a job's output folder, and do not need the training data. Rare
levels of wide (high-cardinality) features are saved and loaded without collecting to the driver.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from propensity.concurrency import call_concurrently, map_concurrently
from propensity.errors import NotFoundError
from propensity.functions.cells import UNKNOWN
from propensity.functions.decisions import DEFAULT_THRESHOLD
from propensity.models.bayes import BayesModel, ClassModel, Gaussian
from propensity.models.logistic import LogisticModel
from propensity.models.preparation import Preparation, Scale, Term
from propensity.models.scorecard import Scorecard
from propensity.models.vocabulary import RareLevels, Vocabulary, cardinality_threshold
from propensity.sources.small_tables import collect_small, create_small_table
from propensity.sources.tables import read_table, resolve_table_path

# Names of the saved models that jobs use by default.
CURRENT_MODEL = "v2_full"
PREVIOUS_MODEL = "v1_full"
PRE_CALL_MODEL = "v2_pre_call"

# Older tables lack the sentinel, is_common and threshold columns, which are read as null.
_PREPROCESSOR_SCHEMA = (
    "term_no bigint, feature string, term_kind string, level_name string, is_mode boolean, "
    "center double, spread double, sentinel string, is_common boolean"
)
_SAVED_MODELS_SCHEMA = (
    "model_name string, saved_at timestamp_ntz, bias double, threshold double"
)
_MODEL_TERMS_SCHEMA = f"model_name string, {_PREPROCESSOR_SCHEMA}, weight double"
BAYES_TERMS_SCHEMA = f"label int, prior double, {_PREPROCESSOR_SCHEMA}, mean_value double, var_value double, rate double"


@dataclass(frozen=True)
class SavedTerms:
    """A model's saved terms: embedded terms collected in ``rows``, and the rest in ``rare``."""

    rows: list[Row]
    rare: DataFrame | None
    preparation: Preparation

    @classmethod
    def read(
        cls, terms_df: DataFrame, empty_message: str = "No terms were saved."
    ) -> "SavedTerms":
        """Collect the terms that can be embedded in a query, leaving rare terms in a DataFrame."""
        bounds_df = terms_df.groupBy("feature", "term_kind").agg(
            F.min("term_no"), F.max("term_no")
        )
        if not (bounds := bounds_df.collect()):
            raise NotFoundError(empty_message)
        spans = {
            name: range(first, last + 1)
            for name, kind, first, last in bounds
            if kind == "level"
        }
        max_levels = cardinality_threshold(
            terms_df.sparkSession, {name: len(span) for name, span in spans.items()}
        )
        spans = {name: span for name, span in spans.items() if len(span) > max_levels}

        is_common = col("is_mode") | col("is_common").eqNullSafe(True)
        is_rare = col("feature").isin(*spans) & ~is_common
        rows = sorted(
            collect_small(terms_df.where(~is_rare), "terms"),
            key=lambda row: row.term_no,
        )
        rare_levels = {}
        for name, span in spans.items():
            position = (col("term_no") - (span.start - 1)).alias("place")
            rare_df = terms_df.where(is_rare & (col("feature") == name)).select(
                "level_name", position
            )
            common_positions = {
                span.index(row.term_no) + 1 for row in rows if row.feature == name
            }
            rare_levels[name] = RareLevels(
                rare_df, len(span), tuple(sorted(common_positions))
            )
        return cls(
            rows,
            terms_df.where(is_rare) if rare_levels else None,
            _read_preprocessor(rows, rare_levels),
        )

    def scorecard(self, bias: float = 0.0) -> Scorecard:
        """Build a scorecard from each term's ``weight`` and optional ``square_weight``."""
        quadratic_rows = [row for row in self.rows if row.asDict().get("square_weight")]
        rare_weights_df = self.rare and self.rare.select(
            "term_no", "feature", "level_name", "weight"
        )
        return Scorecard(
            self.preparation,
            bias,
            {_read_term(row): row.weight for row in self.rows},
            {row.feature: row.square_weight for row in quadratic_rows},
            rare_weights_df,
        )


def level_columns(
    sentinel: str, is_mode: Column, is_common: Column
) -> dict[str, Column]:
    """Return a level's terms table columns, excluding its term number, feature and name."""
    return {
        "term_kind": lit("level"),
        "is_mode": is_mode,
        "center": lit(0.0),
        "spread": lit(1.0),
        "sentinel": lit(sentinel),
        "is_common": is_common,
    }


def preprocessor_table(spark: SparkSession, preprocessor: Preparation) -> DataFrame:
    """Serialise a preprocessor as one row per term, with its imputation value and scale."""
    terms_df = create_small_table(
        spark,
        (row for _, row in _preprocessor_rows(preprocessor)),
        _PREPROCESSOR_SCHEMA,
    )
    return _append_rare_terms(
        terms_df, preprocessor, preprocessor.rare_terms() if preprocessor.wide else None
    )


def preprocessor_tables(
    spark: SparkSession, preprocessors: Mapping[str, Preparation]
) -> dict[str, DataFrame]:
    """Build the output table for saving named preprocessors without a model."""
    term_dfs = (
        preprocessor_table(spark, preprocessor).select(
            lit(name).alias("preparation"), "*"
        )
        for name, preprocessor in preprocessors.items()
    )
    return {"preparation_terms": reduce(DataFrame.union, term_dfs)}


def load_preprocessor(spark: SparkSession, folder: str, name: str) -> Preparation:
    """Load a standalone preprocessor, raising ``NotFoundError`` if it is missing."""
    terms_df = read_table(spark, folder, "preparation_terms").where(
        col("preparation") == name
    )
    return SavedTerms.read(
        terms_df, f"preparation_terms in {folder} lacks {name}."
    ).preparation


def scorecard_table(spark: SparkSession, scorecard: Scorecard) -> DataFrame:
    """Serialise a model's preprocessor with each term's ``weight`` and any ``square_weight``."""
    rows = [
        (*row, scorecard.weights[term], scorecard.square_weights.get(term.feature))
        for term, row in _preprocessor_rows(scorecard.preparation)
    ]
    terms_df = create_small_table(
        spark, rows, f"{_PREPROCESSOR_SCHEMA}, weight double, square_weight double"
    )
    return _append_rare_terms(terms_df, scorecard.preparation, scorecard.rare_weights)


def logistic_tables(
    spark: SparkSession, model: LogisticModel, name: str
) -> dict[str, DataFrame]:
    """Build the output tables for saving a logistic model and its decision threshold."""
    saved_at = datetime.now(timezone.utc).replace(tzinfo=None)
    metadata_row = (name, saved_at, model.bias, model.threshold)
    terms_df = scorecard_table(spark, model).drop("square_weight")
    return {
        "saved_models": create_small_table(spark, [metadata_row], _SAVED_MODELS_SCHEMA),
        "model_terms": terms_df.select(lit(name).alias("model_name"), "*"),
    }


def load_logistic_models(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> dict[str, LogisticModel]:
    """Load the named models (all by default), raising ``NotFoundError`` if any is missing."""
    folder = resolve_table_path(spark, folder, "saved_models")
    names = names or list(_read_model_metadata(spark, folder, ()))
    metadata, scorecards = call_concurrently(
        spark,
        lambda: _read_model_metadata(spark, folder, names),
        lambda: map_concurrently(
            spark, lambda name: load_terms(spark, folder, name), names
        ),
    )
    return {
        name: LogisticModel(
            scorecard.preparation,
            metadata[name].bias,
            scorecard.weights,
            rare_weights=scorecard.rare_weights,
            threshold=metadata[name].threshold,
        )
        for name, scorecard in zip(names, scorecards)
    }


def load_logistic(spark: SparkSession, folder: str, name: str) -> LogisticModel:
    """Load a saved logistic model by name."""
    return load_logistic_models(spark, folder, [name])[name]


def load_terms(spark: SparkSession, folder: str, name: str) -> Scorecard:
    """Load a model's preprocessor and weights, without its bias, for auditing or explanation."""
    terms_df = read_table(spark, folder, "model_terms", _MODEL_TERMS_SCHEMA)
    empty_message = f"model_terms in {folder} lacks {name}."
    return SavedTerms.read(
        terms_df.where(col("model_name") == name), empty_message
    ).scorecard()


def bayes_tables(spark: SparkSession, model: BayesModel) -> dict[str, DataFrame]:
    """Build the output table for saving a naive Bayes model."""
    rows = []
    for label, class_model in model.classes.items():
        for term, term_row in _preprocessor_rows(model.preparation):
            gaussian = class_model.gaussians.get(term.feature, (None, None))
            rows.append(
                (
                    label,
                    class_model.prior,
                    *term_row,
                    *gaussian,
                    class_model.rates.get(term),
                )
            )
    return {"bayes_terms": create_small_table(spark, rows, BAYES_TERMS_SCHEMA)}


def load_bayes(spark: SparkSession, folder: str) -> BayesModel:
    """Load the naive Bayes model into memory. Wide models are scored from their table instead."""
    terms_df = read_table(spark, folder, "bayes_terms")
    return bayes_from_rows(collect_small(terms_df, "naive Bayes terms"))


def bayes_from_rows(rows: Sequence[Row]) -> BayesModel:
    """Build a naive Bayes model from ``bayes_terms`` rows."""
    if not rows:
        raise NotFoundError("The saved naive Bayes model has no terms.")
    rows = sorted(rows, key=lambda row: row.term_no)
    classes = {row.label: ClassModel(row.prior, {}, {}) for row in rows}
    for row in rows:
        if row.term_kind == "numeric":
            classes[row.label].gaussians[row.feature] = Gaussian(
                row.mean_value, row.var_value
            )
        else:
            classes[row.label].rates[_read_term(row)] = row.rate
    return BayesModel(_read_preprocessor(rows, {}), classes)


def _read_model_metadata(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, Row]:
    """Return the ``saved_models`` rows for the named models, or all rows if ``names`` is empty."""
    models_df = read_table(spark, folder, "saved_models", _SAVED_MODELS_SCHEMA)
    models_df = models_df.where(col("model_name").isin(*names)) if names else models_df
    rows = collect_small(
        models_df.fillna({"threshold": DEFAULT_THRESHOLD}), "saved_models"
    )
    metadata = {row.model_name: row for row in rows}
    missing = [name for name in names if name not in metadata]
    if missing or not metadata:
        raise NotFoundError(
            f"saved_models in {folder} lacks {', '.join(missing) or 'any model'}."
        )
    return metadata


def _append_rare_terms(
    terms_df: DataFrame, preprocessor: Preparation, rare_df: DataFrame | None
) -> DataFrame:
    if rare_df is None:
        return terms_df
    false_lit = lit(False)
    rare_terms_df = rare_df.withColumns(
        level_columns(preprocessor.sentinel, false_lit, false_lit)
    )
    return terms_df.unionByName(rare_terms_df, allowMissingColumns=True)


def _preprocessor_rows(preprocessor: Preparation) -> Iterable[tuple[Term, tuple]]:
    for term, term_no in preprocessor.term_numbers.items():
        if term.level is None:
            term_fields = ("numeric", "", False, *preprocessor.scales[term.feature])
        else:
            is_mode = term.level == preprocessor.vocabularies[term.feature].mode
            term_fields = ("level", term.level, is_mode, 0.0, 1.0)
        yield term, (term_no, term.feature, *term_fields, preprocessor.sentinel, True)


def _read_preprocessor(
    rows: Iterable[Row], rare_levels: dict[str, RareLevels]
) -> Preparation:
    """Build a preprocessor from rows sorted by term, deduplicating any per-class rows."""
    scales = {}
    levels = defaultdict(list)
    modes = {}
    sentinel = UNKNOWN
    for row in {row.term_no: row for row in rows}.values():
        if row.term_kind == "numeric":
            scales[row.feature] = Scale(row.center, row.spread)
        else:
            levels[row.feature].append(row.level_name)
        if row.is_mode:
            modes[row.feature] = row.level_name
        if row.sentinel is not None:
            sentinel = row.sentinel
    vocabularies = {
        name: Vocabulary(tuple(values), modes.get(name))
        for name, values in levels.items()
    }
    return Preparation(scales, vocabularies, sentinel, rare_levels)


def _read_term(row: Row) -> Term:
    return Term(row.feature, None if row.term_kind == "numeric" else row.level_name)
