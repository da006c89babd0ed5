"""Tests that sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from propensity.operators import curves, sketches
from propensity.operators.features import select_features
from propensity.plans import (
    common_sql,
    evaluation,
    evaluation_sql,
    exploration,
    scoring,
)
from propensity.sources.storage import stored
from tests.brute_force import compute_metrics
from tests.comparing import get_query_plan, run_sql

N_ROWS = 60_000


def assert_is_quantile(values, estimate, quantile):
    rank_tolerance = len(values) / sketches.QUANTILE_ACCURACY + 1
    assert np.sum(values < estimate - 1e-12) <= quantile * len(values) + rank_tolerance
    assert np.sum(values <= estimate + 1e-12) >= quantile * len(values) - rank_tolerance


def test_quartiles_and_cardinalities_are_accurate_beyond_sketch_capacity(spark):
    rng = np.random.default_rng(5)
    columns = {
        "tail": np.sort(rng.lognormal(size=N_ROWS)),
        "ties": rng.poisson(1, N_ROWS),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    features = select_features(df)
    for row in sketches.approximate_quartiles(df, features).collect():
        for estimate, quantile in (
            (row.q25, 0.25),
            (row.median_value, 0.5),
            (row.q75, 0.75),
        ):
            assert_is_quantile(columns[row.feature], estimate, quantile)
    for row in sketches.approximate_cardinalities(df, features).collect():
        assert row.n_distinct == pytest.approx(len(set(columns[row.feature])), rel=0.03)


def test_numeric_profile_job(spark, rough_dir):
    contacts = pd.read_parquet(f"{rough_dir}/campaign_contacts.parquet")
    profile = exploration.approx_numeric_profile(spark, rough_dir).collect()
    assert len(profile) == 7
    for row in profile:
        values = contacts[row.feature].dropna()
        assert row.n_present == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert_is_quantile(values, row.median_value, 0.5)


def test_distinct_values_job(spark, rough_dir):
    estimates = exploration.approx_distinct_values(spark, rough_dir).collect()
    assert len(estimates) == 32
    for row in estimates:
        non_null = pd.read_parquet(f"{rough_dir}/{row.table_name}.parquet")[
            row.feature
        ].dropna()
        values = non_null[non_null != "unknown"]
        assert row.n_present == len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03)


def test_budget_cutoffs_job(spark, rough_dir):
    ctes = common_sql.scoring_ctes("requests", "request_id", "v2_pre_call")
    statement = f"""WITH {common_sql.REQUESTS_CTE}, {ctes}
        SELECT branch_id, list(probability) FROM scored WHERE branch_id IS NOT NULL GROUP BY 1"""
    scores = dict(run_sql(rough_dir, statement).fetchall())
    cutoffs = scoring.approx_budget_cutoffs(spark, rough_dir).collect()
    assert len(cutoffs) == 4 * len(scores)
    for row in cutoffs:
        assert row.n_requests == len(scores[row.branch_id])
        assert_is_quantile(
            np.array(scores[row.branch_id]), row.cutoff, 1 - row.budget_pct / 100
        )


@pytest.mark.parametrize("max_candidates", [200_000, 1], ids=["broadcast", "joined"])
def test_best_threshold_job(spark, rough_dir, monkeypatch, max_candidates):
    monkeypatch.setattr(curves, "_MAX_BROADCAST_CANDIDATES", max_candidates)
    exact = run_sql(rough_dir, evaluation_sql.FULL_THRESHOLD_CURVE)
    curve = pd.DataFrame(exact.fetchall(), columns=exact.columns).groupby(
        exact.columns[:2]
    )
    results = evaluation.approx_best_threshold(spark, rough_dir).collect()
    assert len(results) == len(curve)
    for row in results:
        points = curve.get_group((row.model_name, row.split_name)).set_index(
            "threshold"
        )
        point = points.loc[row.threshold]
        assert (row.tp, row.fp, row.fn, row.f1) == (
            point.tp,
            point.fp,
            point.fn,
            point.f1,
        )
        assert row.n_rows == point.tp + point.fp + point.tn + point.fn
        assert row.f1 >= points.f1.max() - 0.005


def test_best_threshold_handles_clustered_scores_and_no_positives(spark):
    rng = np.random.default_rng(9)
    base_scores = np.sort(rng.random(N_ROWS // 3))[::-1]
    labels = (rng.random(len(base_scores)) < base_scores**3).astype(int)
    groups = {
        "vanishing": (10.0 ** (-300 * (1 - base_scores)), labels),
        "narrow": (0.5 + base_scores * 1e-9, labels),
        "no takers": (base_scores, 0 * labels),
    }
    pdf = pd.concat(
        pd.DataFrame({"model": name, "probability": scores, "label": y_true})
        for name, (scores, y_true) in groups.items()
    )
    results = curves.near_best_threshold(
        spark.createDataFrame(pdf), ["model"]
    ).collect()
    assert {row.model for row in results} == set(groups)
    for row in results:
        scores, y_true = groups[row.model]
        best_f1 = np.max(
            2 * y_true.cumsum() / (np.arange(1, len(y_true) + 1) + y_true.sum())
        )
        assert row[2:] == compute_metrics(y_true, scores, row.threshold)
        assert row.f1 >= best_f1 - 0.005


def test_near_best_threshold_handles_many_groups_without_global_sort(spark):
    rng = np.random.default_rng(4)
    scores = -np.sort(-rng.random((300, 2000)) ** rng.uniform(0.3, 2, (300, 1)))
    labels = (rng.random(scores.shape) < scores).astype(int)
    models = np.repeat(np.arange(300), 2000)
    table = pa.table(
        {"model": models, "probability": scores.ravel(), "label": labels.ravel()}
    )
    result_df = curves.near_best_threshold(
        stored(spark.createDataFrame(table)), ["model"]
    )
    assert "rangepartitioning" not in get_query_plan(result_df)
    f1 = (
        2
        * labels.cumsum(axis=1)
        / (np.arange(1, 2001) + labels.sum(axis=1, keepdims=True))
    )
    actual_f1 = np.array([row.f1 for row in sorted(result_df.collect())])
    assert (actual_f1 >= f1.max(axis=1) - 0.005).all()


def test_sketch_partition_count_grows_with_table_size(spark):
    def count_partitions(n_rows: int) -> int:
        return sketches.coalesce_for_sketches(
            spark.range(n_rows, numPartitions=5000)
        ).rdd.getNumPartitions()

    assert (
        count_partitions(N_ROWS)
        < count_partitions(10**12)
        < count_partitions(2 * 10**12)
        < 5000
    )
