"""Tests for the logistic training jobs at their real schedules, against the reference solver."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from propensity.errors import InvalidInputError
from propensity.models.store import load_logistic
from propensity.plans import (
    bayes_sql,
    experiments,
    ingestion_sql,
    scoring,
    studies,
    training,
)
from propensity.plans.common_sql import split
from propensity.sources.tables import read_table
from propensity.sources.versions import OutputFolder
from tests.brute_force import (
    Study,
    fit_optimal_weights,
    predict_proba,
    mean_log_loss,
    compute_metrics,
    step_by_step,
)
from tests.comparing import assert_same_rows, run_sql

DEFAULT_TRAINING_PARAMS = (0.01, 1000, None)
FINE_THRESHOLD_GRID = [step / 20 for step in range(2, 20)]


@pytest.fixture(scope="module")
def study(rough_dir):
    return Study(pd.read_parquet(f"{rough_dir}/campaign_contacts.parquet"))


@pytest.fixture(scope="module")
def requests(rough_dir):
    return pd.read_parquet(f"{rough_dir}/score_requests.parquet").drop_duplicates(
        "request_id"
    )


@pytest.fixture(scope="module")
def grid(study):
    """Return (rate, steps, threshold, loss, metrics) for all 120 grid points by descending F1."""
    rows = []
    for rate, n_steps in product((0.01, 0.03, 0.05, 0.07, 0.1), (1000, 2000, 3000)):
        scores = study.scores(study.test, rate, n_steps)
        loss = study.fit(rate, n_steps, None)[1][-1]
        for threshold in (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.5):
            rows.append(
                (rate, n_steps, threshold, loss, study.test_quality(scores, threshold))
            )
    return sorted(rows, key=lambda row: -row[-1].f1)


def ranked_terms(study):
    """Return (term number, name, weight) for the default model's terms by descending weight."""
    columns = study.columns(study.test)
    names = [name if level is None else f"{name}_{level}" for name, level in columns]
    terms = list(
        zip(range(len(names)), names, study.fit(*DEFAULT_TRAINING_PARAMS)[0].tolist())
    )[1:]
    return sorted(terms, key=lambda term: -round(term[2], 9))


def best_threshold(study, scores, thresholds, metric="f1"):
    return max(
        thresholds,
        key=lambda threshold: getattr(study.test_quality(scores, threshold), metric),
    )


@pytest.mark.runs(job=training.train_logistic_model)
def test_training_metrics_and_saved_model_match_reference(
    run, spark, rough_dir, study, requests
):
    weights, losses = study.fit(*DEFAULT_TRAINING_PARAMS)
    expected = [
        (name, len(rows), *compute_metrics(rows.label.to_numpy(), study.scores(rows)))
        for name, rows in (("train", study.train), ("test", study.test))
    ]
    assert_same_rows(
        run.rows, [(*row, len(weights) - 1, losses[-1]) for row in expected]
    )
    assert_same_rows(run.published("loss_curve"), enumerate(losses, start=1))
    n_unlabelled = study.n_rows - len(study.train) - len(study.test)
    assert run.published("unlabelled").count() == n_unlabelled

    scores_df = scoring.logistic_score(spark, rough_dir, model_dir=run.output_dir)
    expected_scores = zip(requests.request_id.tolist(), study.scores(requests).tolist())
    assert_same_rows(scores_df.select("request_id", "probability"), expected_scores)


def test_retraining_replaces_the_saved_model(spark, data_dir, tmp_path):
    biases = []
    for rate in (0.1, 0.2):
        options = {"learning_rate": rate, "n_steps": 1, "model_dir": str(tmp_path)}
        training.train_logistic_model(spark, data_dir, **options)
        (saved_model,) = read_table(spark, str(tmp_path), "saved_models").collect()
        biases.append(saved_model.bias)
    assert biases[1] == pytest.approx(2 * biases[0])


@pytest.mark.runs(job=training.logistic_fit)
def test_fit_matches_reference_on_extended_schema(run, rough_dir):
    reference = Study(pd.read_parquet(f"{rough_dir}/extended_contacts.parquet"))
    terms = zip(
        reference.columns(reference.test),
        reference.fit(*DEFAULT_TRAINING_PARAMS)[0].tolist(),
    )
    assert_same_rows(
        run.rows, [(i, *term, weight) for i, (term, weight) in enumerate(terms)]
    )
    assert [row.weight for row in run.rows if row.feature == "term_months"] == [0.0]


@pytest.mark.runs(job=training.resumable_training)
def test_resumed_training_matches_uninterrupted_loss_curve(run, spark, study):
    assert_same_rows(
        run.rows, enumerate(study.fit(*DEFAULT_TRAINING_PARAMS)[1], start=1)
    )
    assert min(run.rows).loss == pytest.approx(math.log(2), abs=1e-14)
    versions = OutputFolder(spark, f"{run.output_dir}/progress-0").versions()
    checkpoints = [
        read_table(spark, version.folder, "progress").first() for version in versions
    ]
    assert [len(checkpoint.losses) for checkpoint in checkpoints] == [400, 1000]


@pytest.mark.runs(job=training.approx_logistic_fit)
def test_approximate_fit_is_within_tolerance_of_exact_fit(run, study):
    result = run.as_pandas().set_index("row_id")
    assert sorted(result.index) == sorted(study.test.row_id)
    error = (result.probability[study.test.row_id] - study.scores(study.test)).abs()
    assert error.mean() < 0.001 and error.max() < 0.01


@pytest.mark.runs(job=training.logistic_converged)
def test_converged_fit_reaches_minimum_loss(run, study):
    labels = study.train.label.to_numpy()
    optimum = fit_optimal_weights(study.matrix(study.train), labels)
    result = run.as_pandas().set_index("row_id")
    assert len(result) == len(study.train) + len(study.test)

    loss = mean_log_loss(labels, result.probability[study.train.row_id].to_numpy())
    assert (
        loss
        < mean_log_loss(labels, predict_proba(study.matrix(study.train), optimum))
        + 1e-5
    )
    error = result.probability[study.test.row_id] - predict_proba(
        study.matrix(study.test), optimum
    )
    assert error.abs().mean() < 0.005


@pytest.mark.runs(job=training.pre_call_model)
def test_pre_call_model_ignores_duration(spark, rough_dir, run, study, requests):
    optimum = fit_optimal_weights(
        study.matrix(study.train, "duration"), study.train.label.to_numpy()
    )
    test_scores = predict_proba(study.matrix(study.test, "duration"), optimum)
    threshold = best_threshold(study, test_scores, FINE_THRESHOLD_GRID)

    result = run.as_pandas()
    assert sorted(result.request_id) == sorted(requests.request_id)
    assert set(result.threshold) == {threshold}
    assert (result.predicted == (result.probability >= threshold)).all()
    expected_scores = predict_proba(study.matrix(requests, "duration"), optimum)
    error = (
        result.set_index("request_id").probability[requests.request_id]
        - expected_scores
    )
    assert error.abs().median() < 1e-4 and error.abs().mean() < 0.02
    assert run.published("saved_models").first().threshold == threshold
    assert run.published("model_terms").where("feature = 'duration'").isEmpty()
    options = {"model_name": "pre_call", "model_dir": run.output_dir}
    rescored_df = scoring.apply_saved_model(spark, rough_dir, **options)
    assert_same_rows(rescored_df.drop("tier", "decisions"), run.rows)


@pytest.mark.runs(job=scoring.apply_tuned_model, thresholds=(0.5, 0.05))
def test_tuned_model_predicts_with_saved_threshold(
    spark, rough_dir, run, study, requests
):
    model = load_logistic(spark, rough_dir, "v2_pre_call")
    scored_df = model.score(read_table(spark, rough_dir, "campaign_contacts"))
    scores = dict(scored_df.select("row_id", "probability").collect())
    expected_threshold = best_threshold(
        study, study.test.row_id.map(scores).to_numpy(), FINE_THRESHOLD_GRID
    )
    assert sorted(row.request_id for row in run.rows) == sorted(requests.request_id)
    for _, probability, _, threshold, predicted, decisions in run.rows:
        assert (threshold, predicted) == (
            expected_threshold,
            probability >= expected_threshold,
        )
        assert decisions == [probability >= 0.5, probability >= 0.05]
    assert "age" in run.published("scores").columns


def test_ablation_rejects_unknown_feature(spark, data_dir):
    with pytest.raises(InvalidInputError, match="'duraton'"):
        experiments.duration_ablation(spark, data_dir, feature="duraton")


def assert_branch_models_equal_separate_fits(run, study):
    x_train = study.matrix(study.train)
    x_test = study.matrix(study.test)
    expected_metrics, expected_weights = [], []
    for branch in study.train.branch_id.dropna().astype(int).unique().tolist():
        train_mask = study.train.branch_id == branch
        test_mask = study.test.branch_id == branch
        labels = study.train.label[train_mask].to_numpy()
        weights, losses = step_by_step(x_train[train_mask], labels, 0.01, 1000)
        metrics = compute_metrics(
            study.test.label[test_mask].to_numpy(),
            predict_proba(x_test[test_mask], weights),
        )
        expected_metrics.append(
            (branch, int(train_mask.sum()), losses[-1], *metrics[:4])
        )
        expected_weights += [
            (branch, i, weight) for i, weight in enumerate(weights.tolist())
        ]

    assert_same_rows(run.rows, expected_metrics)
    weights_df = run.published("branch_weights")
    assert_same_rows(
        weights_df.select("branch_id", "term_no", "weight"), expected_weights
    )


@pytest.mark.runs(job=training.logistic_by_branch)
def test_single_task_branch_fits_match_reference(run, study):
    assert_branch_models_equal_separate_fits(run, study)


@pytest.mark.runs(job=training.logistic_by_branch, max_task_rows=40)
def test_distributed_fits_of_skewed_branches_match_reference(run, study):
    assert_branch_models_equal_separate_fits(run, study)


@pytest.mark.runs(job=experiments.schedule_sensitivity)
def test_schedule_sensitivity(run, study):
    schedules = list(product((0.001, 0.01, 0.05), (500, 1000)))
    metrics = {
        schedule: study.test_quality(study.scores(study.test, *schedule))
        for schedule in schedules
    }
    best = max(schedules, key=lambda schedule: metrics[schedule].f1)
    expected = []
    for rate, n_steps in schedules:
        losses = study.fit(rate, 1000, None)[1]
        flags = (
            (rate, n_steps) == best,
            losses[999] < losses[499],
            losses[499] > losses[999] / 2,
        )
        expected.append(
            (rate, n_steps, losses[n_steps - 1], *metrics[rate, n_steps][4:], *flags)
        )
    assert_same_rows(run.rows, expected)


def ablation_rows(study, rate, n_steps, threshold):
    full, ablated = (
        study.test_quality(
            study.scores(study.test, rate, n_steps, excluded_feature), threshold
        )
        for excluded_feature in (None, "duration")
    )
    deltas = (
        full.f1 - ablated.f1,
        full.recall - ablated.recall,
        full.f1 - ablated.f1 > 0.01,
    )
    return [("full_features", *full, *deltas), ("without_duration", *ablated, *deltas)]


@pytest.mark.runs(job=experiments.duration_ablation)
def test_duration_ablation(run, study):
    assert_same_rows(run.rows, ablation_rows(study, 0.01, 1000, 0.5))


@pytest.mark.runs(job=experiments.ablate_every_feature)
def test_ablating_each_feature_matches_refitting_without_it(run, study):
    baseline = study.test_quality(study.scores(study.test))
    expected = []
    for feature in study.features:
        scores = study.scores(study.test, without=feature)
        metrics = study.test_quality(scores)
        loss = mean_log_loss(study.test.label.to_numpy(), scores)
        deltas = (baseline.f1 - metrics.f1, baseline.recall - metrics.recall)
        expected.append((feature, metrics.f1, metrics.recall, loss, *deltas))
    assert_same_rows(run.rows, expected)


@pytest.mark.runs(job=experiments.grid_search)
def test_grid_search_matches_separate_fits(run, study, grid):
    metrics = ("f1", "recall", "precision")
    best_rows = [
        max(grid, key=lambda row, name=name: getattr(row[-1], name)) for name in metrics
    ]
    expected = [
        (*row[:-1], *row[-1], rank, *(row is best_row for best_row in best_rows))
        for rank, row in enumerate(grid, start=1)
    ]
    assert_same_rows(run.rows, expected)

    leaderboard_df = run.published("grid_leaderboard")
    top_ten = [(rank, *row[:3]) for rank, row in enumerate(grid[:10], start=1)]
    assert_same_rows(
        leaderboard_df.select("f1_rank", "learning_rate", "n_steps", "threshold"),
        top_ten,
    )
    ablation_df = run.published("tuned_ablation")
    assert_same_rows(ablation_df, ablation_rows(study, *grid[0][:3]))


@pytest.mark.runs(job=experiments.tuned_ablation)
def test_tuned_ablation_refits_with_best_hyperparameters(run, study, grid):
    assert_same_rows(run.rows, ablation_rows(study, *grid[0][:3]))


@pytest.mark.runs(job=experiments.feature_report)
def test_feature_report(run, study):
    terms = ranked_terms(study)
    expected = [
        (*term, abs(term[2]), "positive" if term[2] > 0 else "negative", rank)
        + (rank <= 10, rank > len(terms) - 10)
        for rank, term in enumerate(terms, start=1)
    ]
    assert_same_rows(run.rows, expected)
    extremes_df = run.published("extreme_coefficients")
    assert_same_rows(extremes_df, [("logistic", *terms[0][1:], *terms[-1][1:])])
    assert run.published("schedule_sensitivity").count() == 6


@pytest.mark.runs(job=experiments.compare_classifiers)
def test_classifier_comparison(run, rough_dir, study):
    with_clause = f"WITH {split()}, {bayes_sql.bayes_ctes()}"
    statement = f"{with_clause} SELECT row_id, probability FROM posteriors"
    posteriors = dict(run_sql(rough_dir, statement).fetchall())
    scores = {
        "logistic": study.scores(study.test),
        "bayes": study.test.row_id.map(posteriors).to_numpy(),
    }
    candidates = [step / 100 for step in range(1, 61)]
    thresholds = {
        name: best_threshold(study, scores[name], candidates) for name in scores
    }
    tp_masks = {
        name: (scores[name] >= thresholds[name]) & (study.test.label == 1)
        for name in scores
    }
    n_shared_tp = int(np.sum(tp_masks["logistic"] & tp_masks["bayes"]))

    expected = []
    for name, threshold in thresholds.items():
        default = study.test_quality(scores[name])
        best = study.test_quality(scores[name], threshold)
        expected.append(
            (name, default.f1, threshold, *best[:2], *best[5:], best.tp - n_shared_tp)
        )
    assert_same_rows(run.rows, expected)


@pytest.mark.runs(job=studies.full_study)
def test_full_study(run, study, grid):
    weights, losses = study.fit(*DEFAULT_TRAINING_PARAMS)
    scores = study.scores(study.test)
    terms = ranked_terms(study)
    rate, n_steps, threshold, _, best_metrics = grid[0]
    default_f1 = study.test_quality(scores).f1
    default_ablated_scores = study.scores(study.test, without="duration")
    tuned_ablated_scores = study.scores(study.test, rate, n_steps, "duration")
    expected = {
        "n_rows": study.n_rows,
        "n_train": len(study.train),
        "n_test": len(study.test),
        "n_encoded": len(weights) - 1,
        "final_loss": losses[-1],
        "f1_at_05": default_f1,
        "f1_at_03": study.test_quality(scores, 0.3).f1,
        "best_threshold": best_threshold(
            study, scores, [step / 10 for step in range(1, 10)]
        ),
        "most_positive": terms[0][1],
        "most_negative": terms[-1][1],
        "f1_change": default_f1 - study.test_quality(default_ablated_scores).f1,
        "grid_rate": rate,
        "grid_steps": n_steps,
        "grid_threshold": threshold,
        "grid_f1": best_metrics.f1,
        "default_rank": [row[:3] for row in grid].index((0.01, 1000, 0.5)) + 1,
        "f1_gain": best_metrics.f1 - default_f1,
        "top_rates": sorted({row[0] for row in grid[:20]}),
        "top_steps": sorted({row[1] for row in grid[:20]}),
        "tuned_f1_without_duration": study.test_quality(
            tuned_ablated_scores, threshold
        ).f1,
    }
    assert run.result.columns == list(expected)
    assert_same_rows(run.rows, [expected.values()])

    row_counts = {
        "grid": 120,
        "evaluation": 8,
        "sample_predictions": 15,
        "feature_catalog": 17,
    }
    row_counts |= {
        "thresholds": 9,
        "schedule_sensitivity": 6,
        "ablation": 2,
        "example_score": 1,
    }
    assert {name: run.published(name).count() for name in row_counts} == row_counts


@pytest.mark.runs(job=studies.dashboard_refresh)
def test_dashboard_refresh(run, rough_dir):
    ingested = run_sql(rough_dir, ingestion_sql.INGESTED_CONTACTS)
    reference = Study(pd.DataFrame(ingested.fetchall(), columns=ingested.columns))
    scores = reference.scores(reference.test, 0.1, 3000)
    best = [
        best_threshold(reference, scores, FINE_THRESHOLD_GRID, metric)
        for metric in ("f1", "recall")
    ]
    expected = [
        (
            threshold,
            *reference.test_quality(scores, threshold),
            threshold == best[0],
            threshold == best[1],
        )
        for threshold in FINE_THRESHOLD_GRID
    ]
    assert_same_rows(run.rows, expected)

    row_counts = {
        "loss_curve": 3000,
        "strongest_coefficients": 20,
        "evaluation": 4,
        "saved_models": 1,
    }
    assert {name: run.published(name).count() for name in row_counts} == row_counts
