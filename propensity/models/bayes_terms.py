"""Mixed naive Bayes stored as a terms table, for categorical features of any cardinality.

All statistics come from a single scan of the training data. For small vocabularies, Bernoulli
rates are computed on the driver; large ones are aggregated, converted to rates and saved on the
cluster. Scoring embeds the common levels in the query and joins the rare ones. The model is the
same as in :mod:`propensity.models.bayes`, which is always used to fit the numeric features.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from propensity.concurrency import call_concurrently, map_concurrently
from propensity.functions import cells
from propensity.functions.cells import OUTCOME, Target
from propensity.functions.literals import array_literal, position_in
from propensity.functions.metrics import sum_where
from propensity.models.bayes import (
    PSEUDO_COUNT,
    RATE_EPSILON,
    VARIANCE_SMOOTHING,
    BayesModel,
    with_posterior,
)
from propensity.models.preparation import ALL_MISSING_LEVEL
from propensity.models.scorecard import Scorecard, with_log_odds
from propensity.models.store import (
    SavedTerms,
    bayes_from_rows,
    bayes_tables,
    level_columns,
)
from propensity.models.summary import Summary, collect_classes, collapse_levels
from propensity.models.vocabulary import max_embedded_levels
from propensity.operators.features import Features
from propensity.operators.statistics import (
    feature_statistics,
    is_valid_level,
    most_frequent,
    assign_term_numbers,
)
from propensity.sources.storage import scratch_folder, stored


class _FitResult(NamedTuple):
    """A fitted terms table, plus the equivalent in-memory model if the vocabulary is small."""

    terms: DataFrame
    in_memory: BayesModel | None = None


def fit_terms(
    train: DataFrame,
    features: Features,
    variance_smoothing: float = VARIANCE_SMOOTHING,
    pseudo_count: float = PSEUDO_COUNT,
) -> DataFrame:
    """Fit a model on raw rows with a 0/1 ``label`` and return its ``bayes_terms`` table."""
    return _fit_from_rows(train, features, variance_smoothing, pseudo_count).terms


def fit_with_scorecard(
    train: DataFrame,
    features: Features,
    variance_smoothing: float = VARIANCE_SMOOTHING,
    pseudo_count: float = PSEUDO_COUNT,
) -> tuple[DataFrame, Scorecard]:
    """Fit a model and return its :func:`fit_terms` table and :func:`scorecard`.

    For small vocabularies, the scorecard is built in memory without reading the table back.
    """
    terms, model = _fit_from_rows(train, features, variance_smoothing, pseudo_count)
    return terms, model.scorecard() if model else scorecard(terms)


def class_moments(statistics: DataFrame, features: Features) -> dict[int, Summary]:
    """Collect per-class row counts and moments from ``feature_statistics`` grouped by label.

    Individual levels are not collected to the driver.
    """
    return collect_classes(collapse_levels(statistics, features.categorical), features)


def fit_terms_from_statistics(
    statistics: DataFrame,
    features: Features,
    variance_smoothing: float = VARIANCE_SMOOTHING,
    pseudo_count: float = PSEUDO_COUNT,
) -> DataFrame:
    """Fit a model from stored ``feature_statistics`` and return one row per class and term.

    The statistics rows must be additive within each label. The result has no lineage to them.
    """
    return _fit_from_statistics(
        statistics, features, variance_smoothing, pseudo_count
    ).terms


def _fit_from_rows(
    train: DataFrame, features: Features, variance_smoothing: float, pseudo_count: float
) -> _FitResult:
    with scratch_folder(train.sparkSession, "statistics") as folder:
        statistics = stored(feature_statistics(train, features, ["label"]), folder)
        return _fit_from_statistics(
            statistics, features, variance_smoothing, pseudo_count
        )


def _fit_from_statistics(
    statistics: DataFrame,
    features: Features,
    variance_smoothing: float,
    pseudo_count: float,
) -> _FitResult:
    spark = statistics.sparkSession
    if statistics.count() <= max_embedded_levels(spark) or not features.categorical:
        summaries = collect_classes(statistics, features)
        model = BayesModel.from_summaries(
            summaries, features, variance_smoothing, pseudo_count
        )
        return _FitResult(bayes_tables(spark, model)["bayes_terms"], model)

    summaries, level_counts = call_concurrently(
        spark,
        lambda: class_moments(statistics, features),
        lambda: assign_term_numbers(
            _imputed_level_counts(statistics, features), features
        ),
    )
    numeric_features = features.without(*features.categorical)
    gaussian = BayesModel.from_summaries(
        summaries, numeric_features, variance_smoothing
    )
    rates = [
        struct(
            lit(label).alias("label"),
            lit(gaussian.classes[label].prior).alias("prior"),
            (
                (col(f"n_{label}") + pseudo_count) / (stats.n_rows + 2 * pseudo_count)
            ).alias("rate"),
        )
        for label, stats in summaries.items()
    ]
    n_values = sum(stats.n_rows for stats in summaries.values()) * len(
        features.categorical
    )
    is_common = (col("n_0") + col("n_1")) * max_embedded_levels(spark) > n_values
    metadata_cols = level_columns(features.sentinel, col("is_mode"), is_common)
    level_terms = level_counts.withColumns(metadata_cols).select(
        "*", inline(array(*rates))
    )
    numeric_terms = bayes_tables(spark, gaussian)["bayes_terms"]
    terms = numeric_terms.unionByName(level_terms, allowMissingColumns=True)
    return _FitResult(stored(terms.select(*numeric_terms.columns)))


def parameters(terms: DataFrame, target: Target = OUTCOME) -> DataFrame:
    """Return the prior and either a mean and variance or a rate for each class and term."""
    outcome = when(col("label") == 1, target.positive).otherwise(target.negative)
    return terms.select(
        outcome.alias(target.name),
        col("term_no").cast("int"),
        "feature",
        when(col("term_kind") == "level", col("level_name")).alias("level_name"),
        "prior",
        "mean_value",
        "var_value",
        "rate",
    )


def scorecard(terms: DataFrame) -> Scorecard:
    """Build a scorecard for the positive-class log odds from a terms table."""
    saved_terms = SavedTerms.read(terms)
    return _with_rare_levels(
        bayes_from_rows(saved_terms.rows).scorecard(), saved_terms, yes=1, no=0
    )


def score(
    records: DataFrame, models: Sequence[DataFrame], model_index: Column | None = None
) -> DataFrame:
    """Add the positive-class posterior ``probability``, using models given as terms tables.

    With multiple models, ``model_index`` selects the model for each row.
    """
    return with_posterior(
        records, map_concurrently(records.sparkSession, scorecard, models), model_index
    )


def evidence(
    records: DataFrame, terms: DataFrame, keep: Sequence[str], target: Target = OUTCOME
) -> DataFrame:
    """Return the log prior and the Gaussian and Bernoulli log likelihoods per record and class."""
    saved_terms = SavedTerms.read(terms)
    model = bayes_from_rows(saved_terms.rows)
    if saved_terms.rare is None:
        return model.evidence(records, keep, target)

    passthrough = [*dict.fromkeys([*keep, *model.preparation.vocabularies])]
    cards = [
        _with_rare_levels(model.level_evidence(label), saved_terms, yes=label)
        for label in model.classes
    ]
    class_col = cells.column(f"class_{target.name}")
    class_index = position_in(class_col, [*map(target.spelling, model.classes)]) - 1
    scored = with_log_odds(
        model.evidence(records, passthrough, target), cards, "bernoulli_ll", class_index
    )
    keep_cols = map(cells.column, keep)
    return scored.select(
        *keep_cols, class_col, "log_prior", "gaussian_ll", "bernoulli_ll"
    )


def _with_rare_levels(
    card: Scorecard, saved_terms: SavedTerms, yes: int, no: int | None = None
) -> Scorecard:
    """Add the rare levels' log likelihood to a scorecard of embedded terms.

    Uses the log likelihood under label ``yes``, minus that under label ``no`` if given. The bias
    absorbs the baseline in which all rare levels are absent, and each weight is the change from
    that baseline when its level is present.
    """
    if saved_terms.rare is None:
        return card
    rate = least(greatest("rate", lit(RATE_EPSILON)), lit(1 - RATE_EPSILON))
    sign = when(col("label") == yes, 1).when(col("label") == no, -1)
    weights = stored(
        saved_terms.rare.groupBy("term_no", "feature", "level_name").agg(
            F.sum(sign * (log(rate) - log1p(-rate))).alias("weight"),
            F.sum(sign * log1p(-rate)).alias("absence"),
        )
    )
    (bias_offset,) = weights.agg(zeroifnull(F.sum("absence"))).first()
    # Deduplicate the levels, since the saved table has one row per level and class.
    wide = saved_terms.preparation.wide
    deduplicated = {
        name: rare._replace(table=rare.table.distinct()) for name, rare in wide.items()
    }
    return replace(
        card,
        preparation=replace(card.preparation, wide=deduplicated),
        bias=card.bias + bias_offset,
        rare_weights=weights.drop("absence"),
    )


def _imputed_level_counts(statistics: DataFrame, features: Features) -> DataFrame:
    """Return per-class row counts for each feature and level after mode imputation."""
    counts = statistics.where(col("n_present").isNull())
    totals = counts.groupBy("feature", "level_name").agg(
        F.sum("n_rows").alias("n_rows")
    )
    modes = dict(
        totals.groupBy("feature").agg(most_frequent(is_valid_level(features))).collect()
    )
    fill_values = array_literal([None, *modes.values()], "string")
    mode = coalesce(
        fill_values[position_in(col("feature"), [*modes])], lit(ALL_MISSING_LEVEL)
    )
    imputed = (
        when(is_valid_level(features), col("level_name"))
        .otherwise(mode)
        .alias("level_name")
    )
    class_counts = [
        sum_where(col("label") == label, "n_rows").alias(f"n_{label}")
        for label in (0, 1)
    ]
    level_counts = counts.groupBy("feature", imputed).agg(*class_counts)
    return level_counts.withColumn("is_mode", col("level_name") == mode)
