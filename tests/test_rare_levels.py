"""Tests that joining rare levels from a lookup table preserves results, using small data and a low embed limit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import lit, spark_partition_id

from propensity.errors import InvalidInputError, NotFoundError
from propensity.models import store
from propensity.models.logistic import (
    Schedule,
    continue_fit,
    fit_converged,
    fit_preprocessor,
    fit_schedules,
    cached_design_matrix,
    score_side_by_side,
)
from propensity.models.stages import FeaturePreparation
from propensity.operators.features import select_features
from propensity.plans import (
    bayes,
    bayes_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    training,
)
from propensity.sources.small_tables import create_small_table
from propensity.sources.tables import read_table
from propensity.streaming import results_sql
from propensity.streaming.scoring import stream_score_requests
from tests.brute_force import (
    Study,
    predict_proba,
    mean_log_loss,
    compute_metrics,
    step_by_step,
)
from tests.comparing import assert_matches_sql, assert_same_rows, get_query_plan
from tests.sessions import session_with_embed_limit
from tests.test_converged_jobs import compute_minimum_loss

SQL_BY_JOB = {
    preparation.prepare_linear: preparation_sql.LINEAR_DESIGN,
    preparation.encode_requests: preparation_sql.ENCODED_REQUESTS,
    preparation.reuse_saved_preparation: preparation_sql.PREPARED_REQUESTS,
    bayes.bayes_study: bayes_sql.BAYES_THRESHOLD_SEARCH,
    scoring.logistic_score: scoring_sql.ALL_MODEL_SCORES,
    scoring.score_reasons: scoring_sql.SCORE_REASONS,
    monitoring.unseen_level_audit: monitoring_sql.UNSEEN_LEVELS,
    monitoring.tier_migration: monitoring_sql.TIER_MIGRATION,
    stream_score_requests: results_sql.REQUEST_SCORES,
}
INPUT_COLUMNS = ["age", "town", "kind", "street"]


@pytest.fixture(scope="module")
def session(spark):
    return session_with_embed_limit(spark, 45)


@pytest.fixture(scope="module")
def calls() -> pd.DataFrame:
    """Return synthetic calls with a low-cardinality column between two correlated, long-tailed ones."""
    rng = np.random.default_rng(8)
    age = rng.normal(40, 10, 2000)
    town = (80 * rng.random(2000) ** 3).astype(int)
    street = np.where(rng.random(2000) < 0.7, town, rng.integers(60, size=2000))
    is_positive = (age - 40) / 10 + np.sin(town) + np.cos(street) + rng.logistic(
        size=2000
    ) > 1
    towns = pd.Series([f"t{town_id}" for town_id in town]).replace(
        {"t5": "unknown", "t6": None, "t7": ""}
    )
    return pd.DataFrame(
        {
            "row_id": np.arange(2000),
            "branch_id": np.maximum(rng.integers(-3, 4, 2000), 0),
            "age": age,
            "town": towns,
            "kind": rng.choice(["a", "b"], 2000),
            "street": [f"s{street_id}" for street_id in street],
            "y": np.where(is_positive, "yes", "no"),
        }
    )


@pytest.fixture(scope="module")
def study(calls):
    return Study(calls)


@pytest.fixture(scope="module")
def train(session, study):
    rows = study.train[["row_id", *INPUT_COLUMNS, "label"]].to_numpy().tolist()
    schema = (
        "row_id long, age double, town string, kind string, street string, label int"
    )
    return create_small_table(session, rows, schema)


@pytest.fixture(scope="module")
def features(train):
    return select_features(train, ["row_id", "label"])


def collect_weights(session, model) -> list[float]:
    return [row.weight for row in sorted(model.parameters(session).collect())]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_jobs_match_reference_sql_with_low_embed_limit(session, rough_dir, job):
    assert_matches_sql(job(session, rough_dir), rough_dir, SQL_BY_JOB[job])


def test_only_rows_with_a_rare_level_are_joined(train, features, study):
    with cached_design_matrix(train, features) as design:
        is_rare = [
            study.train[name].notna()
            & ~study.train[name].isin(design.preparation.embedded_values(name))
            for name in design.preparation.wide
        ]
        n_rare_rows = np.any(is_rare, axis=0).sum()
        assert design.rows.count() == n_rare_rows < len(study.train)
        assert (
            design.common_rows().count() + n_rare_rows
            == design.n_rows
            == len(study.train)
        )


def test_multi_schedule_and_resumed_fits_match_reference_gradient_descent(
    session, train, features, study
):
    schedules = [Schedule(0.05, 4), Schedule(0.05, 60), Schedule(0.02, 30, "town")]
    with cached_design_matrix(train, features) as design:
        models = fit_schedules(design, schedules)
        models[Schedule(0.05, 6)] = continue_fit(design, models[schedules[0]], 0.05, 2)
    assert list(design.preparation.wide) == ["town", "street"]

    expected = []
    for model_idx, (schedule, model) in enumerate(models.items()):
        column_mask = [
            not name or name != schedule.without
            for name, _ in study.columns(study.train)
        ]
        matrix = study.matrix(study.train) * column_mask
        labels = study.train.label.to_numpy()
        weights, losses = step_by_step(
            matrix, labels, schedule.learning_rate, schedule.n_steps
        )
        np.testing.assert_allclose(
            collect_weights(session, model), weights, rtol=0, atol=1e-10
        )
        np.testing.assert_allclose(model.losses, losses, rtol=0, atol=1e-10)
        row_scores = zip(study.train.row_id, predict_proba(matrix, weights).tolist())
        expected += [
            (row_id, model_idx, probability) for row_id, probability in row_scores
        ]
    scored_df = score_side_by_side(train, [*models.values()])
    assert_same_rows(scored_df.drop(*INPUT_COLUMNS, "label"), expected)


def test_training_to_convergence_reaches_minimum_loss(train, features, study):
    with cached_design_matrix(train, features) as design:
        model = fit_converged(design, tolerance=1e-5)
    labels, probabilities = np.array(
        model.score(train).select("label", "probability").collect()
    ).T
    min_loss = compute_minimum_loss(
        study.matrix(study.train), study.train.label.to_numpy()
    )
    assert mean_log_loss(labels, probabilities) == pytest.approx(min_loss, abs=0.001)


def test_scores_are_preserved_when_levels_switch_between_common_and_rare(
    train, features
):
    with cached_design_matrix(train, features) as design:
        (model,) = fit_schedules(design, [Schedule(1.0, 1)]).values()
    skewed_df = train.withColumns({"town": lit("t70"), "street": lit("s50")})
    migrated = model.moved_to(
        fit_preprocessor(
            train.union(skewed_df).union(skewed_df).union(skewed_df), features
        )
    )
    assert ("town", "t70") in migrated.weights.keys() - model.weights.keys()
    assert ("town", "t0") in model.weights.keys() - migrated.weights.keys()

    known_town_df = train.where("town != 'unknown'")
    assert_same_rows(
        migrated.score(known_town_df), model.score(known_town_df).collect()
    )
    blended = migrated.blended_with(migrated.untrained(migrated.preparation), 0.5)
    weights, blended_weights = (
        np.array(collect_weights(train.sparkSession, m)) for m in (migrated, blended)
    )
    np.testing.assert_allclose(blended_weights, weights / 2)


def test_small_and_large_branches_fit_separate_rare_level_weights(
    session, calls, study, tmp_path
):
    calls.to_parquet(tmp_path / "campaign_contacts.parquet")
    options = {"n_steps": 2, "learning_rate": 1.0, "output_dir": f"{tmp_path}/out"}
    result_df = training.logistic_by_branch(
        session, str(tmp_path), max_task_rows=400, **options
    )

    expected_metrics, expected_weights = [], []
    for branch, train_pdf in study.train.groupby("branch_id"):
        weights, losses = step_by_step(
            study.matrix(train_pdf), train_pdf.label.to_numpy(), 1.0, 2
        )
        test_pdf = study.test[study.test.branch_id == branch]
        metrics = compute_metrics(
            test_pdf.label.to_numpy(), predict_proba(study.matrix(test_pdf), weights)
        )
        expected_metrics.append((branch, len(train_pdf), losses[-1], *metrics[:4]))
        expected_weights += [
            (branch, i, weight) for i, weight in enumerate(weights.tolist()) if weight
        ]
    assert_same_rows(result_df, expected_metrics)
    published_df = read_table(session, options["output_dir"], "branch_weights").where(
        "weight != 0"
    )
    assert_same_rows(
        published_df.select("branch_id", "term_no", "weight"), expected_weights
    )


def test_join_distributes_common_level_rows_across_partitions(spark, train, features):
    shuffle_session = session_with_embed_limit(spark, 45)
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = create_small_table(shuffle_session, train.collect(), train.schema)
    joined_df = (
        fit_preprocessor(df, features).locate(df).select("street", spark_partition_id())
    )
    assert (
        len(
            {
                partition_id
                for street, partition_id in joined_df.collect()
                if street == "s0"
            }
        )
        == 8
    )


@pytest.mark.parametrize("n_embedded", [45, 2000], ids=["joined", "embedded"])
def test_preprocessor_works_in_mllib_pipeline_before_and_after_reload(
    spark, train, study, tmp_path, n_embedded
):
    df = create_small_table(
        session_with_embed_limit(spark, n_embedded), train.collect(), train.schema
    )
    stages = [
        FeaturePreparation(inputCols=INPUT_COLUMNS),
        LogisticRegression(maxIter=2, regParam=0.1),
    ]
    pipeline_model = Pipeline(stages=stages).fit(df)
    assert bool(pipeline_model.stages[0].preparation.wide) == (n_embedded == 45)
    assert "Python" not in get_query_plan(pipeline_model.transform(df))

    rows_before_save = sorted(pipeline_model.transform(df).collect())
    vectors = [row.features.toArray() for row in rows_before_save]
    matrix_without_bias = study.matrix(study.train.sort_values("row_id"))[:, 1:]
    np.testing.assert_allclose(vectors, matrix_without_bias, atol=1e-12)
    pipeline_model.save(f"{tmp_path}/saved")
    assert (
        sorted(PipelineModel.load(f"{tmp_path}/saved").transform(df).collect())
        == rows_before_save
    )


def test_preprocessor_can_be_saved_and_applied_standalone(
    session, train, features, tmp_path
):
    base_dir = str(tmp_path)
    train.write.parquet(f"{base_dir}/calls.parquet")
    options = {"table": "calls", "id_column": "row_id", "output_dir": f"{base_dir}/out"}
    with pytest.raises(NotFoundError, match="preparation_terms"):
        preparation.apply_saved_preparation(
            session, base_dir, model_dir=base_dir, **options
        )
    with pytest.raises(InvalidInputError, match="linear or bayes"):
        FeaturePreparation(inputCols=INPUT_COLUMNS, kind="cubic").fit(train)

    preprocessor = fit_preprocessor(train, features)
    terms_df = store.preprocessor_tables(session, {"mine": preprocessor})[
        "preparation_terms"
    ]
    terms_df.write.parquet(f"{base_dir}/preparation_terms.parquet")
    with pytest.raises(NotFoundError, match="lacks linear"):
        preparation.apply_saved_preparation(
            session, base_dir, model_dir=base_dir, **options
        )
    options["names"] = ["mine"]
    preparation.apply_saved_preparation(
        session, base_dir, model_dir=base_dir, **options
    )
    vectors_df = read_table(session, f"{base_dir}/out", "prepared").select(
        "row_id", "features"
    )
    assert_same_rows(
        vectors_df,
        preprocessor.with_vector(train).select("row_id", "features").collect(),
    )
    layout_df = read_table(session, f"{base_dir}/out", "encoded_columns").drop(
        "preparation"
    )
    assert_same_rows(layout_df, preprocessor.layout(session).collect())
