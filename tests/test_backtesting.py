"""Test the monthly retraining backtest against an in-memory reference implementation."""

from datetime import datetime

import pandas as pd
import pytest

from propensity.analysis import backtesting
from propensity.plans import retraining
from propensity.sources.small_tables import create_small_table
from tests.brute_force import Study, mean_log_loss, compute_metrics
from tests.comparing import assert_same_rows
from tests.sessions import session_with_embed_limit

THRESHOLD_GRID = [percent / 100 for percent in range(10, 96, 5)]


def reference_backtest(contacts: pd.DataFrame, n_steps: int = 1000) -> list[tuple]:
    valid_df = contacts[contacts.y.isin(["yes", "no"]) & contacts.contacted_at.notna()]
    months = valid_df.contacted_at.dt.to_period("M")
    results = []
    for month in sorted(set(months))[1:]:
        is_all_null = valid_df[months < month].select_dtypes("number").isna().all()
        study = Study(valid_df)
        study.features = [name for name in study.features if not is_all_null.get(name)]
        labelled_df = valid_df.assign(label=(valid_df.y == "yes").astype(int))
        study.train, study.test = (
            labelled_df[months < month],
            labelled_df[months == month],
        )
        train_scores, test_scores = (
            study.scores(df, 0.01, n_steps) for df in (study.train, study.test)
        )
        threshold = max(
            THRESHOLD_GRID,
            key=lambda t: compute_metrics(
                study.train.label.to_numpy(), train_scores, t
            ).f1,
        )
        metrics = *study.test_quality(test_scores, threshold), mean_log_loss(
            study.test.label, test_scores
        )
        results.append(
            (
                month.start_time.date(),
                len(train_scores),
                len(test_scores),
                threshold,
                *metrics,
            )
        )
    return results


@pytest.mark.runs(job=retraining.backtest_by_month)
def test_backtest_trains_only_on_prior_months(run, rough_dir):
    contacts = pd.read_parquet(f"{rough_dir}/campaign_contacts.parquet")
    assert_same_rows(run.rows, reference_backtest(contacts))
    last_month = max(run.rows)
    assert (
        run.published("set_aside").count()
        == len(contacts) - last_month.n_train - last_month.n_test
    )


def test_handles_single_training_row_with_missing_features_and_single_month_input(
    spark, tmp_path
):
    rows = [
        (1, datetime(1999, 12, 31, 23, 59, 59), None, "unknown", "no"),
        (2, datetime(2000, 1, 1), 30, "a", "yes"),
        (3, datetime(2000, 1, 31, 23, 30), 50, "b", "no"),
        (4, datetime(2025, 6, 1), 35, "new", "yes"),
        (5, None, 40, "a", "yes"),
    ]
    schema = "row_id long, contacted_at timestamp_ntz, age int, job string, y string"
    for name, case_rows in (("all", rows), ("january", rows[1:3])):
        path = f"{tmp_path}/{name}/campaign_contacts.parquet"
        create_small_table(spark, case_rows, schema).write.parquet(path)
        actual = retraining.backtest_by_month(spark, f"{tmp_path}/{name}", n_steps=2)
        assert_same_rows(actual, reference_backtest(pd.read_parquet(path), 2))


def test_design_matrix_is_reused_across_months_unless_cardinality_is_high(
    spark, tmp_path, monkeypatch
):
    # The mode and the mean change from month to month, and new levels appear.
    jobs_by_month = {
        1: ["b", "b", "c", None],
        2: ["a", "a", "a", "unknown"],
        3: ["a", "d", None, "b"],
    }
    rows = [
        (
            4 * month + i,
            datetime(2025, month, 1),
            month * i or None,
            job,
            ["no", "yes"][i % 2],
        )
        for month in jobs_by_month
        for i, job in enumerate(jobs_by_month[month])
    ]
    schema = "row_id long, contacted_at timestamp_ntz, age int, job string, y string"
    create_small_table(spark, rows, schema).write.parquet(
        path := f"{tmp_path}/campaign_contacts.parquet"
    )
    expected = reference_backtest(pd.read_parquet(path), 2)
    high_cardinality_result = retraining.backtest_by_month(
        session_with_embed_limit(spark, 2), str(tmp_path), n_steps=2
    )
    assert_same_rows(high_cardinality_result, expected)
    monkeypatch.setattr(
        backtesting, "cached_design", lambda *_: pytest.fail("Packed again.")
    )
    assert_same_rows(
        retraining.backtest_by_month(spark, str(tmp_path), n_steps=2), expected
    )
