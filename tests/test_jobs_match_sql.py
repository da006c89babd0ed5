"""Tests that every batch job expressible in plain SQL matches its reference query on dirty data."""

import re

import pytest

from propensity.plans import (
    bayes,
    bayes_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
)
from tests.comparing import assert_matches_sql, get_query_plan

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and global sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    "Cartesian|NestedLoop|BatchEvalPython|Arguments: rangepartitioning"
)

SQL_BY_JOB = {
    ingestion.ingest_contact_files: ingestion_sql.INGESTED_CONTACTS,
    exploration.dataset_summary: exploration_sql.DATASET_SUMMARY,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.sentinel_audit: exploration_sql.SENTINEL_AUDIT,
    exploration.numeric_profile: exploration_sql.NUMERIC_PROFILE,
    exploration.feature_catalog: exploration_sql.FEATURE_CATALOG,
    exploration.level_response_rates: exploration_sql.LEVEL_RESPONSE_RATES,
    exploration.branch_profile: exploration_sql.BRANCH_PROFILE,
    preparation.select_features: preparation_sql.SELECTED_FEATURES,
    preparation.holdout_split: preparation_sql.HOLDOUT_SPLIT,
    preparation.null_sentinels: preparation_sql.NULLED_SENTINELS,
    preparation.impute_features: preparation_sql.IMPUTED_FEATURES,
    preparation.fit_vocabulary: preparation_sql.VOCABULARY,
    preparation.prepare_linear: preparation_sql.LINEAR_DESIGN,
    preparation.prepare_bayes: preparation_sql.BAYES_DESIGN,
    preparation.encode_requests: preparation_sql.ENCODED_REQUESTS,
    preparation.reuse_saved_preparation: preparation_sql.PREPARED_REQUESTS,
    preparation.complete_records: preparation_sql.COMPLETED_RECORDS,
    preparation.imputation_report: preparation_sql.IMPUTATION_REPORT,
    preparation.encoding_report: preparation_sql.ENCODING_REPORT,
    preparation.scaling_report: preparation_sql.SCALING_REPORT,
    preparation.preparation_report: preparation_sql.PREPARATION_SUMMARY,
    bayes.bayes_fit: bayes_sql.BAYES_PARAMETERS,
    bayes.bayes_score: bayes_sql.BAYES_SCORES,
    bayes.bayes_log_likelihood: bayes_sql.BAYES_EVIDENCE,
    bayes.bayes_study: bayes_sql.BAYES_THRESHOLD_SEARCH,
    bayes.save_and_reload_model: bayes_sql.BAYES_REQUEST_SCORES,
    bayes.bayes_cross_validation: bayes_sql.BAYES_FOLD_METRICS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.threshold_comparison: evaluation_sql.THRESHOLD_COMPARISON,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.threshold_tradeoff: evaluation_sql.THRESHOLD_TRADEOFF,
    evaluation.validated_threshold: evaluation_sql.VALIDATED_THRESHOLD,
    evaluation.full_threshold_curve: evaluation_sql.FULL_THRESHOLD_CURVE,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.best_threshold_by_branch: evaluation_sql.BEST_THRESHOLD_BY_BRANCH,
    evaluation.segment_metrics: evaluation_sql.SEGMENT_METRICS,
    evaluation.budget_gains: evaluation_sql.BUDGET_GAINS,
    evaluation.evaluation_report: evaluation_sql.SPLIT_EVALUATION,
    evaluation.threshold_report: evaluation_sql.THRESHOLD_REPORT,
    evaluation.prediction_sample: evaluation_sql.PREDICTION_SAMPLE,
    experiments.top_signed_coefficients: experiments_sql.TOP_SIGNED_COEFFICIENTS,
    scoring.score_records: scoring_sql.RECORD_SCORES,
    scoring.score_form_entries: scoring_sql.FORM_SCORES,
    scoring.logistic_score: scoring_sql.ALL_MODEL_SCORES,
    scoring.threshold_decisions: scoring_sql.THRESHOLD_DECISIONS,
    scoring.score_reasons: scoring_sql.SCORE_REASONS,
    scoring.call_list: scoring_sql.CALL_LIST,
    monitoring.request_drift: monitoring_sql.REQUEST_DRIFT,
    monitoring.unseen_level_audit: monitoring_sql.UNSEEN_LEVELS,
    monitoring.tier_migration: monitoring_sql.TIER_MIGRATION,
    monitoring.tier_outcomes: monitoring_sql.TIER_OUTCOMES,
    monitoring.merge_outcomes: monitoring_sql.LABELLED_REQUESTS,
}


@pytest.mark.parametrize(
    "statement",
    [
        pytest.param(statement, marks=pytest.mark.runs(job=job), id=job.__name__)
        for job, statement in SQL_BY_JOB.items()
    ],
)
def test_job_matches_sql(run, rough_dir, statement):
    assert run.rows
    assert_matches_sql(run.result, rough_dir, statement, run.rows)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_query_plan(run.result))
