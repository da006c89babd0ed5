"""Tests for the query plans that jobs execute to produce their published tables."""

import re

import pytest

from propensity.plans import bayes, exploration, monitoring, reports, scoring, studies
from tests.event_log import recorded

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and global sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|BatchEvalPython|^Sort .*, true, \d+$"
)


def find_unscalable_operators(executions):
    operators = (node["simpleString"] for node in executions.nodes())
    return [
        operator for operator in operators if UNSCALABLE_PLAN_PATTERN.search(operator)
    ]


@pytest.mark.parametrize(
    ("job", "table", "most_scans"),
    [
        (studies.full_study, "campaign_contacts", 3),
        (exploration.dataset_summary, "campaign_contacts", 3),
        (bayes.bayes_study, "campaign_contacts", 4),
        (monitoring.merge_outcomes, "score_requests", 1),
        (scoring.score_records, "score_requests", 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_publishing_jobs_limit_scans_and_avoid_unscalable_operators(
    spark, data_dir, tmp_path, job, table, most_scans
):
    with recorded(spark, tmp_path) as executions:
        job(spark, data_dir).collect()
    assert 1 <= executions.scans_of(table) <= most_scans
    assert not find_unscalable_operators(executions)


def test_detects_cross_join_and_global_sort_upstream_of_published_table(
    spark, tmp_path
):
    pairs_df = spark.range(3).crossJoin(spark.range(3).toDF("other")).orderBy("other")
    with recorded(spark, tmp_path) as executions:
        reports.publish(spark, "pairs", {"pairs": pairs_df}, None)
    assert len(find_unscalable_operators(executions)) == 2
