"""``pyspark.ml`` stages for preprocessing and both classifiers, for a ``Pipeline`` or a tuner.

``FeaturePreparation`` converts raw columns to a feature vector for any MLlib model. The classifiers
take raw columns and a 0/1 label, and fit their own preprocessor. A fitted stage is saved as
standard Spark metadata plus a Parquet table of terms, so vocabulary size is not limited.
"""

from abc import abstractmethod

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasStepSize,
    HasThreshold,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from propensity.errors import InvalidInputError
from propensity.functions.cells import UNKNOWN, column
from propensity.functions.decisions import classify, sigmoid
from propensity.models import bayes_terms
from propensity.models.bayes import PSEUDO_COUNT, VARIANCE_SMOOTHING
from propensity.models.logistic import (
    LEARNING_RATE,
    N_STEPS,
    Schedule,
    fit_converged,
    fit_logistic,
    cached_design_matrix,
)
from propensity.models.preparation import PREPROCESSORS, Preparation
from propensity.models.scorecard import Scorecard, with_log_odds
from propensity.models.store import SavedTerms, preprocessor_table, scorecard_table
from propensity.models.summary import summarise
from propensity.operators.features import Features, select_features


class _TableBacked(Model, MLWritable, MLReadable):
    """A fitted stage persisted as a terms table and a few named scalars."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> tuple[DataFrame, dict[str, float]]:
        """Return the terms table and the model-level scalars."""

    @classmethod
    @abstractmethod
    def from_table(cls, terms: SavedTerms, **numbers: float) -> "_TableBacked":
        """Restore a stage serialised by :meth:`to_table`."""

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class _TableWriter(MLWriter):
    def __init__(self, stage: _TableBacked):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        terms_df, scalars = self.stage.to_table(self.sparkSession)
        terms_df.write.parquet(f"{path}/terms")
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, {"numbers": scalars}
        )


class _TableReader(MLReader):
    def __init__(self, kind: type[_TableBacked]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _TableBacked:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        terms = SavedTerms.read(self.sparkSession.read.parquet(f"{path}/terms"))
        stage = self.kind.from_table(terms, **metadata["numbers"])._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class PreparationModel(_TableBacked, HasOutputCol):
    """Adds a sparse vector of scaled numeric features followed by one-hot encoded levels."""

    def __init__(self, preparation: Preparation):
        super().__init__()
        self.preparation = preparation
        self._setDefault(outputCol="features")

    def to_table(self, spark: SparkSession) -> tuple[DataFrame, dict[str, float]]:
        return preprocessor_table(spark, self.preparation), {}

    @classmethod
    def from_table(cls, terms: SavedTerms) -> "PreparationModel":
        return cls(terms.preparation)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preparation.with_vector(dataset, self.getOutputCol())


class ScorecardModel(_TableBacked, HasThreshold):
    """Adds ``probability`` and ``prediction``, which is 1.0 at or above ``threshold``."""

    def __init__(self, scorecard: Scorecard):
        super().__init__()
        self.scorecard = scorecard

    def to_table(self, spark: SparkSession) -> tuple[DataFrame, dict[str, float]]:
        return scorecard_table(spark, self.scorecard), {"bias": self.scorecard.bias}

    @classmethod
    def from_table(cls, terms: SavedTerms, bias: float) -> "ScorecardModel":
        return cls(terms.scorecard(bias))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds_df = with_log_odds(dataset, [self.scorecard], "probability")
        scored_df = log_odds_df.withColumn(
            "probability", sigmoid(column("probability"))
        )
        return scored_df.withColumn(
            "prediction", classify(self.getThreshold()).cast("double")
        )


class _RawFeaturesMixin(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    sentinel = Param(
        Params._dummy(), "sentinel", "text meaning missing", TypeConverters.toString
    )

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(sentinel=UNKNOWN)
        self._set(**params)

    def _features(self, dataset: DataFrame) -> Features:
        input_df = dataset.select(*map(column, self.getInputCols()))
        return select_features(input_df, sentinel=self.getOrDefault(self.sentinel))


class FeaturePreparation(_RawFeaturesMixin, HasOutputCol):
    """Fits imputation, scaling and one-hot encoding as used by the ``linear`` or ``bayes`` model."""

    kind = Param(
        Params._dummy(), "kind", " or ".join(PREPROCESSORS), TypeConverters.toString
    )

    def __init__(self, **params: object):
        super().__init__(**params)
        self._setDefault(kind="linear", outputCol="features")

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        kind = self.getOrDefault(self.kind)
        features = self._features(dataset)
        if kind not in PREPROCESSORS:
            raise InvalidInputError(f"A preparation is {self.kind.doc}, not {kind!r}.")
        preprocessor = PREPROCESSORS[kind](summarise(dataset, features), features)
        return self._copyValues(PreparationModel(preprocessor))


class _Classifier(_RawFeaturesMixin, HasLabelCol, HasThreshold):
    def _fit(self, dataset: DataFrame) -> ScorecardModel:
        label = column(self.getLabelCol()).alias("label")
        train_df = dataset.select(label, *map(column, self.getInputCols()))
        return self._copyValues(
            ScorecardModel(self._fit_scorecard(train_df, self._features(dataset)))
        )

    @abstractmethod
    def _fit_scorecard(self, train_df: DataFrame, features: Features) -> Scorecard:
        """Fit a scorecard on raw rows with a ``label`` column."""


class LogisticPropensity(_Classifier, HasStepSize, HasMaxIter):
    """Logistic regression trained for ``maxIter`` steps of ``stepSize``, or until convergence."""

    converge = Param(
        Params._dummy(),
        "converge",
        "train until the loss stops falling",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params: object):
        super().__init__(**params)
        self._setDefault(stepSize=LEARNING_RATE, maxIter=N_STEPS, converge=False)

    def _fit_scorecard(self, train_df: DataFrame, features: Features) -> Scorecard:
        if not self.getOrDefault(self.converge):
            return fit_logistic(
                train_df, features, Schedule(self.getStepSize(), self.getMaxIter())
            )
        with cached_design_matrix(train_df, features) as design_matrix:
            return fit_converged(design_matrix)


class BayesPropensity(_Classifier):
    """Mixed Gaussian and Bernoulli naive Bayes."""

    varianceSmoothing = Param(
        Params._dummy(),
        "varianceSmoothing",
        "added to every variance",
        TypeConverters.toFloat,
    )
    pseudoCount = Param(
        Params._dummy(),
        "pseudoCount",
        "added to both counts of a rate",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object):
        super().__init__(**params)
        self._setDefault(varianceSmoothing=VARIANCE_SMOOTHING, pseudoCount=PSEUDO_COUNT)

    def _fit_scorecard(self, train_df: DataFrame, features: Features) -> Scorecard:
        smoothing = self.getOrDefault(self.varianceSmoothing), self.getOrDefault(
            self.pseudoCount
        )
        _, scorecard = bayes_terms.fit_with_scorecard(train_df, features, *smoothing)
        return scorecard
