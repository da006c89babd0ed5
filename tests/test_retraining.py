"""Tests for retraining from reported outcomes, checked against an in-memory reference implementation."""

from pathlib import Path

import pandas as pd
import pytest

from propensity.errors import InvalidInputError, NotFoundError
from propensity.models.store import load_logistic, load_logistic_models
from propensity.plans.monitoring_sql import LABELLED_REQUESTS
from propensity.plans.retraining import retrain_from_outcomes
from propensity.plans.scoring_sql import ALL_MODEL_SCORES
from tests.brute_force import Study
from tests.comparing import assert_same_rows, run_sql

THRESHOLD_GRID = [step / 20 for step in range(2, 20)]
UNUSABLE_OUTCOMES = """
SELECT DISTINCT outcome_id FROM request_outcomes
WHERE coalesce(y, '') NOT IN ('yes', 'no')
  OR request_id NOT IN (SELECT request_id FROM score_requests)
"""


@pytest.mark.runs(job=retrain_from_outcomes)
def test_saves_best_model_with_its_threshold(run, spark, rough_dir):
    requests_pdf = run_sql(rough_dir, LABELLED_REQUESTS).to_arrow_table().to_pandas()
    study = Study(requests_pdf.rename(columns={"request_id": "row_id"}))
    call_study = Study(pd.read_parquet(f"{rough_dir}/campaign_contacts.parquet"))
    study.train = pd.concat(
        [call_study.train, call_study.test, study.train], ignore_index=True
    )
    baseline_scores = (
        run_sql(rough_dir, ALL_MODEL_SCORES)
        .df()
        .set_index(["model_name", "request_id"])
    )
    scores = {
        "v2_full": baseline_scores.probability["v2_full"][study.test.row_id].to_numpy(),
        "retrained": study.scores(study.test, 0.1, 3000),
    }
    best_trials = {}
    for name, probabilities in scores.items():
        trials = [
            (threshold, *study.test_quality(probabilities, threshold))
            for threshold in THRESHOLD_GRID
        ]
        best_trials[name] = max(trials, key=lambda trial: trial[-1])
    best_name = max(best_trials, key=lambda name: best_trials[name][-1])
    split_sizes = len(study.train), len(study.test)
    assert_same_rows(
        run.rows,
        [
            (name, *split_sizes, *best_trials[name], name == best_name)
            for name in best_trials
        ],
    )

    ((name, saved_model),) = load_logistic_models(spark, run.output_dir).items()
    assert (name, saved_model.threshold) == (best_name, best_trials[best_name][0])
    rescored_df = saved_model.score(
        spark.read.parquet(f"{rough_dir}/score_requests.parquet")
    )
    actual = dict(rescored_df.select("request_id", "probability").collect())
    assert [actual[request_id] for request_id in study.test.row_id] == pytest.approx(
        scores[best_name]
    )

    unusable_ids = run_sql(rough_dir, UNUSABLE_OUTCOMES).fetchall()
    assert_same_rows(run.published("set_aside").select("outcome_id"), unusable_ids)
    assert run.published("unlabelled").count() == call_study.n_rows - len(
        call_study.train
    ) - len(call_study.test)


def test_keeps_current_model_when_outcomes_are_empty(spark, data_dir, tmp_path):
    for name in ("campaign_contacts", "score_requests"):
        (tmp_path / f"{name}.parquet").symlink_to(
            Path(data_dir, f"{name}.parquet").resolve()
        )
    outcomes_df = spark.read.parquet(f"{data_dir}/request_outcomes.parquet")
    outcomes_df.limit(0).write.parquet(f"{tmp_path}/request_outcomes.parquet")
    output_dir = f"{tmp_path}/output"
    result_df = retrain_from_outcomes(
        spark, str(tmp_path), n_steps=5, model_dir=data_dir, output_dir=output_dir
    )
    assert_same_rows(
        result_df.select("model_name", "n_test", "f1", "is_chosen"),
        [("v2_full", 0, 0.0, True), ("retrained", 0, 0.0, False)],
    )
    saved, original = (
        load_logistic(spark, model_dir, "v2_full")
        for model_dir in (output_dir, data_dir)
    )
    assert (saved.bias, saved.weights) == (original.bias, original.weights)


def test_rejects_unknown_model_and_conflicting_name(spark, data_dir):
    with pytest.raises(NotFoundError, match="v9"):
        retrain_from_outcomes(spark, data_dir, model_name="v9")
    with pytest.raises(InvalidInputError, match="another name"):
        retrain_from_outcomes(spark, data_dir, new_name="v2_full")
