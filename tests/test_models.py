"""Tests for fitting, scoring, persisting and resuming models on small DataFrames."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col

from propensity.analysis.comparison import cross_validate_bayes
from propensity.errors import InvalidInputError, NotFoundError
from propensity.models import design, store
from propensity.models.bayes import BayesModel
from propensity.models.logistic import (
    LogisticModel,
    Schedule,
    fit_logistic,
    score_side_by_side,
)
from propensity.models.preparation import Preparation, Scale, Term, Vocabulary
from propensity.models.resumable import train_with_checkpoints
from propensity.models.stages import BayesPropensity, LogisticPropensity
from propensity.operators.features import select_features
from propensity.sources.small_tables import create_small_table
from propensity.sources.versions import OutputFolder
from tests.brute_force import step_by_step
from tests.comparing import assert_same_rows

SCHEMA = "x double, k string, label int"
ROWS = [(0.0, "a", 0), (2.0, "a", 0), (4.0, "b", 1), (6.0, "a", 1)]
SAMPLE_MODEL = LogisticModel(
    Preparation(
        {"x": Scale(1.0, 2.0)}, {"k": Vocabulary(("", "a"), "a")}, sentinel="n/a"
    ),
    bias=-1.0,
    weights={Term("x"): 4.0, Term("k", ""): 0.25, Term("k", "a"): 0.5},
)


@pytest.fixture(scope="module")
def train(spark):
    return create_small_table(spark, ROWS, SCHEMA)


@pytest.fixture(scope="module")
def features(train):
    return select_features(train, ["label"])


def predict_probabilities(spark, model, records):
    scored_df = model.score(create_small_table(spark, records, "x double, k string"))
    return [row.probability for row in scored_df.collect()]


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_logistic_scoring_handles_missing_unseen_and_extreme_values(spark):
    records = [
        (3.0, ""),
        (None, None),
        (math.nan, "n/a"),
        (1.0, "A"),
        (1e308, "a"),
        (-1e308, "a"),
    ]
    expected = [logistic(z) for z in (3.25, -0.5, -0.5, -1.0, 500, -500)]
    assert predict_probabilities(spark, SAMPLE_MODEL, records) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_multi_model_scoring_matches_individual_scoring_with_different_features(
    spark, train
):
    single_level_preprocessor = Preparation({}, {"k": Vocabulary(("b",), "b")})
    other_model = LogisticModel(single_level_preprocessor, 0.3, {Term("k", "b"): 2.0})
    expected = [
        (*row[:3], model_idx, row.probability)
        for model_idx, model in enumerate([SAMPLE_MODEL, other_model])
        for row in model.score(train).collect()
    ]
    assert_same_rows(score_side_by_side(train, [SAMPLE_MODEL, other_model]), expected)


def test_migrating_model_to_new_preprocessor_preserves_scores(spark):
    new_preprocessor = Preparation(
        {"x": Scale(5.0, 0.1)}, {"k": Vocabulary(("", "a", "new"), "new")}
    )
    records = [(3.0, ""), (0.5, "a"), (1.0, "new")]
    expected = predict_probabilities(spark, SAMPLE_MODEL, records)
    assert predict_probabilities(
        spark, SAMPLE_MODEL.moved_to(new_preprocessor), records
    ) == pytest.approx(expected)


def test_scoring_rejects_missing_feature_column(train):
    with pytest.raises(InvalidInputError, match="records: k"):
        SAMPLE_MODEL.score(train.drop("k"))


def test_tree_aggregation_with_large_vocabulary_matches_reference_gradient_descent(
    spark, monkeypatch
):
    monkeypatch.setattr(design, "_MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(design, "_FAN_IN", 3)
    rng = random.Random(1)
    rows = [
        (
            rng.gauss(label, 1),
            f"town {int(400 * rng.random() ** (2 + label)):03d}",
            label,
        )
        for label in rng.choices([0, 1], [4, 1], k=1500)
    ]
    df = create_small_table(spark, rows, SCHEMA)
    model = fit_logistic(df, select_features(df, ["label"]), Schedule(0.05, 300))

    x, towns, labels = (pd.Series(values) for values in zip(*rows))
    assert towns.nunique() > 2 * design.MAX_DENSE_LEVELS
    matrix = np.column_stack(
        [np.ones(len(x)), (x - x.mean()) / x.std(), pd.get_dummies(towns)]
    )
    weights, _ = step_by_step(matrix, labels.to_numpy(), 0.05, 300)
    np.testing.assert_allclose(
        [model.bias, *model.weights.values()], weights, rtol=0, atol=1e-10
    )


def test_training_rejects_invalid_labels_and_schedules(spark, features):
    null_label_df = create_small_table(spark, [*ROWS, (1.0, "a", None)], SCHEMA)
    for fit in (BayesModel.fit, fit_logistic):
        with pytest.raises(InvalidInputError, match="label of 0 or 1"):
            fit(null_label_df, features)
    with pytest.raises(InvalidInputError, match="no training rows"):
        fit_logistic(null_label_df.limit(0), features)
    with pytest.raises(InvalidInputError, match="positive"):
        Schedule(n_steps=0)


def test_training_resumes_from_checkpoint_and_validates_schedule(
    spark, train, features, tmp_path
):
    checkpoints = OutputFolder(spark, str(tmp_path))
    schedule = Schedule(0.5, 5)
    assert (
        len(
            train_with_checkpoints(
                train, features, schedule, checkpoints, until=2
            ).losses
        )
        == 2
    )
    with pytest.raises(InvalidInputError, match="2 steps at rate 0.5"):
        train_with_checkpoints(train, features, Schedule(0.1, 5), checkpoints)

    resumed = train_with_checkpoints(
        train, features, schedule, checkpoints, save_every=2
    )
    uninterrupted = fit_logistic(train, features, schedule)
    assert len(checkpoints.versions()) == 3
    assert resumed.losses == pytest.approx(uninterrupted.losses, abs=1e-13)
    assert resumed.weights == pytest.approx(uninterrupted.weights, abs=1e-13)


def test_bayes_matches_hand_computed_values(spark, train, features):
    model = BayesModel.fit(train, features)
    assert model.classes[0].rates == {("k", "a"): 0.75, ("k", "b"): 0.25}
    assert model.classes[1].gaussians["x"] == pytest.approx(
        (2 / math.sqrt(20 / 3), 0.15 + 1e-6)
    )
    # Midway between the class means, only k affects the score; an unseen level sets both indicators to 0.
    actual = predict_probabilities(
        spark, model, [(3.0, "b"), (3.0, "a"), (None, None), (3.0, "c")]
    )
    assert actual == pytest.approx([4 / 5, 4 / 13, 4 / 13, 4 / 7])


def test_bayes_is_numerically_stable_for_extreme_values(spark):
    df = create_small_table(spark, [(5.0, k, label) for _, k, label in ROWS], SCHEMA)
    features = select_features(df, ["label"])
    constant_feature_model = BayesModel.fit(df, features)
    assert predict_probabilities(
        spark, constant_feature_model, [(1e300, "b")]
    ) == pytest.approx([4 / 5])
    unequal_variance_model = BayesModel.fit(
        create_small_table(spark, [*ROWS, (-9.0, "a", 0)], SCHEMA), features
    )
    assert predict_probabilities(
        spark, unequal_variance_model, [(1.7e308, "a"), (-1.7e308, "a")]
    ) == [0.0, 0.0]


def test_bayes_cannot_score_with_one_class(train, features):
    with pytest.raises(InvalidInputError, match="both classes"):
        BayesModel.fit(train.where("label = 0"), features).score(train)


def test_empty_cross_validation_fold_reports_zeros(spark, features):
    rows = [(row_id, *row) for row_id, row in enumerate(ROWS * 2)]
    df = create_small_table(spark, rows, f"row_id int, {SCHEMA}")
    folds = cross_validate_bayes(df, features, n_folds=12).collect()
    assert sorted(row.fold for row in folds) == list(range(12))
    assert all(row.n_train + row.tp + row.fp + row.tn + row.fn == 8 for row in folds)


def test_models_round_trip_through_save_and_load(spark, train, features, tmp_path):
    model_dir = str(tmp_path)
    bayes_model = BayesModel.fit(train, features)
    for load in (store.load_bayes, store.load_logistic_models):
        with pytest.raises(NotFoundError):
            load(spark, model_dir)
    tables = store.logistic_tables(spark, SAMPLE_MODEL, "mine")
    OutputFolder(spark, model_dir).publish(
        tables | store.bayes_tables(spark, bayes_model)
    )
    assert store.load_logistic(spark, model_dir, "mine") == SAMPLE_MODEL
    assert store.load_bayes(spark, model_dir) == bayes_model
    with pytest.raises(NotFoundError, match="lacks yours"):
        store.load_logistic(spark, model_dir, "yours")


@pytest.mark.parametrize(
    ("estimator", "settings", "fit"),
    [
        (BayesPropensity, {}, BayesModel.fit),
        (
            LogisticPropensity,
            {"stepSize": 1.0, "maxIter": 2},
            lambda *args: fit_logistic(*args, Schedule(1.0, 2)),
        ),
    ],
    ids=["bayes", "logistic"],
)
def test_ml_stages_fit_and_persist(train, features, tmp_path, estimator, settings, fit):
    renamed_df = train.withColumn("took", col("label").cast("double")).drop("label")
    stage = estimator(inputCols=["x", "k"], labelCol="took", **settings)
    Pipeline(stages=[stage]).fit(renamed_df).save(str(tmp_path / "saved"))
    scored_df = PipelineModel.load(str(tmp_path / "saved")).transform(renamed_df)
    expected_df = (
        fit(train, features).score(train).select("x", "probability", col("label") * 1.0)
    )
    assert_same_rows(
        scored_df.select("x", "probability", "prediction"), expected_df.collect()
    )


def test_converged_model_predicts_observed_rate_per_level(spark):
    rows = [("a", 1)] + [("a", 0)] * 4 + [("b", 1)] * 3 + [("b", 0)]
    stage = LogisticPropensity(inputCols=["k"], converge=True, threshold=0.7)
    model = stage.fit(create_small_table(spark, rows, "k string, label int"))
    scored = model.transform(
        create_small_table(spark, zip(["a", "b", "unseen"]), "k string")
    ).collect()
    assert [row.probability for row in scored] == pytest.approx(
        [0.2, 0.75, 0.2], abs=1e-3
    )
    assert [row.prediction for row in scored] == [0.0, 1.0, 0.0]
