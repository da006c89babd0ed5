"""Tests for the tables that jobs publish in addition to the DataFrame they return."""

import pytest
from pyspark.sql.functions import inline

from propensity.plans import (
    bayes,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    scoring,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def filter_sql_by_scope(query, scope):
    return f"FROM ({query}) WHERE scope = '{scope}'"


@pytest.mark.runs(job=exploration.dataset_summary)
def test_exploration_tables(run, rough_dir):
    queries = {
        "class_distribution": filter_sql_by_scope(
            exploration_sql.CLASS_DISTRIBUTION, "all"
        ),
        "numeric_profile": exploration_sql.NUMERIC_PROFILE,
        "sentinel_audit": filter_sql_by_scope(exploration_sql.SENTINEL_AUDIT, "all"),
    }
    for name, query in queries.items():
        assert_matches_sql(run.published(name), rough_dir, query)


@pytest.mark.runs(job=preparation.preparation_report)
def test_preparation_tables(run, rough_dir):
    queries = {
        "train_sentinel_audit": filter_sql_by_scope(
            exploration_sql.SENTINEL_AUDIT, "train"
        ),
        "imputation": preparation_sql.IMPUTATION_REPORT,
        "encoding": preparation_sql.ENCODING_REPORT,
        "scaling": preparation_sql.SCALING_REPORT,
    }
    for name, query in queries.items():
        assert_matches_sql(run.published(name), rough_dir, query)


@pytest.mark.runs(job=evaluation.evaluation_report)
def test_evaluation_tables(run, rough_dir):
    sample_df = run.published("sample_predictions").drop("predicted_015")
    assert_matches_sql(sample_df, rough_dir, evaluation_sql.PREDICTION_SAMPLE)
    matrices = run.published("confusion_matrices").collect()
    assert len(matrices) == 6
    class_counts = {
        (row.tp + row.fn, row.fp + row.tn)
        for row in matrices
        if row.split_name == "test"
    }
    assert_same_rows(run.published("test_class_counts"), class_counts)


@pytest.mark.runs(job=evaluation.threshold_report)
def test_threshold_tables(run):
    by_threshold = {row.threshold: row for row in run.rows}
    expected = [by_threshold[threshold][:9] for threshold in (0.3, 0.4, 0.5, 0.6, 0.7)]
    assert_same_rows(run.published("threshold_comparison"), expected)
    tradeoff = run.published("threshold_tradeoff").first()
    assert (tradeoff.extra_tp, tradeoff.extra_fp) == (
        by_threshold[0.3].extra_tp,
        by_threshold[0.3].extra_fp,
    )
    assert by_threshold[
        run.published("best_thresholds").first().best_f1_threshold
    ].best_f1


@pytest.mark.runs(job=bayes.bayes_study)
def test_bayes_study_tables(run, spark, rough_dir):
    expected_metrics = [row for row in run.rows if row.is_best or row.threshold == 0.5]
    assert_same_rows(run.published("test_metrics"), expected_metrics)
    assert run.published("search_highlights").count() == 10
    unlabelled_sql = "FROM campaign_contacts WHERE coalesce(y, '') NOT IN ('yes', 'no')"
    assert_matches_sql(run.published("unlabelled"), rough_dir, unlabelled_sql)
    assert not bayes.score_with_saved_bayes(
        spark, rough_dir, model_dir=run.output_dir
    ).isEmpty()


@pytest.mark.runs(job=scoring.score_records)
def test_published_scores_include_input_columns(run, rough_dir):
    input_df = run.published("scores").drop(*run.result.columns[1:])
    assert_matches_sql(input_df, rough_dir, "SELECT DISTINCT * FROM score_requests")


@pytest.mark.runs(job=scoring.score_form_entries)
def test_form_scores_include_decisions_and_advice(run):
    decisions = run.published("scores").select("*", inline("decisions")).collect()
    assert len(decisions) == 4 * len(run.rows)
    for row in decisions:
        assert row.advice
        assert row.decision_label == (
            "Yes" if row.probability >= row.threshold else "No"
        )
