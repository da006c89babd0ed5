"""Tests for execution behaviour that affects scalability and reliability on a cluster."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit, rand

from propensity.models import descent, objective, term_sums
from propensity.models.design import DesignMatrix, encode
from propensity.models.logistic import LogisticModel, Schedule, fit_logistic
from propensity.models.preparation import Preparation, Scale, Vocabulary
from propensity.models.store import load_logistic
from propensity.plans import evaluation, preparation
from propensity.plans.inputs import load_holdout
from propensity.sources.small_tables import broadcast_if_small
from propensity.sources.tables import read_table
from tests.comparing import get_query_plan

JIT_LIMIT_BYTES = 8000


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_scoring_is_a_projection_with_column_pruning(spark, data_dir):
    model = load_logistic(spark, data_dir, "v0_small")
    plan = get_query_plan(
        model.score(read_table(spark, data_dir, "score_requests")).select("probability")
    )
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert get_scanned_columns(plan) == {
        "age",
        "balance",
        "campaign",
        "housing",
        "loan",
    }


def test_holdout_split_avoids_shuffle_and_sort_once_boundary_is_known(spark, data_dir):
    plan = get_query_plan(preparation.holdout_split(spark, data_dir))
    assert not re.search("Exchange|Sort|Window", plan)
    assert get_scanned_columns(plan) == {"row_id", "y"}


def test_threshold_sweep_scans_once_with_predicate_pushdown(spark, data_dir):
    plan = get_query_plan(evaluation.best_threshold(spark, data_dir))
    assert plan.count("ReadSchema") == 1
    assert get_scanned_columns(plan) == {"model_name", "split_name", "probability", "y"}
    assert re.search(r"PushedFilters: .*EqualTo\(split_name,test\)", plan)


def test_broadcasts_only_within_row_limit(spark):
    df = spark.range(10)
    assert "broadcast" in get_query_plan(
        broadcast_if_small(df, max_rows=10), "extended"
    )
    assert broadcast_if_small(df, max_rows=9) is df


def test_codegen_methods_stay_under_jit_limit_for_wide_table(spark):
    numeric_cols = [f"n{i}" for i in range(25)]
    categorical_cols = [f"t{i}" for i in range(25)]
    preprocessor = Preparation(
        dict.fromkeys(numeric_cols, Scale(1.0, 2.0)),
        dict.fromkeys(categorical_cols, Vocabulary(("0", "1"), "0")),
    )
    model = LogisticModel(preprocessor, 0.0, dict.fromkeys(preprocessor.terms, 0.5))
    feature_exprs = {name: rand() for name in numeric_cols} | {
        name: rand() > 0.5 for name in categorical_cols
    }
    df = spark.range(10).withColumns({"label": lit(1), **feature_exprs})
    for result_df in (
        model.score(df),
        preprocessor.transform(df),
        encode(df, preprocessor),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(result_df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_training_takes_few_passes_and_tolerates_cache_eviction(
    spark, data_dir, monkeypatch
):
    holdout = load_holdout(spark, data_dir)
    schedule = Schedule()
    expected = fit_logistic(holdout.train, holdout.features, schedule)
    assert not spark.sparkContext._jsc.getPersistentRDDs()

    original_measure = DesignMatrix.measure
    passes = []

    def measure_and_evict_cache(design, requests):
        passes.append(original_measure(design, requests))
        if len(passes) == 2:
            design.blocks.unpersist(blocking=True)
        return passes[-1]

    monkeypatch.setattr(DesignMatrix, "measure", measure_and_evict_cache)
    actual = fit_logistic(holdout.train, holdout.features, schedule)
    assert len(passes) <= 8
    assert actual.weights == pytest.approx(expected.weights, abs=1e-13)


def test_executor_code_runs_without_package_installed(tmp_path):
    rare_term_funcs = (
        term_sums.measure_rows,
        term_sums.add_by_term,
        term_sums.weights_at,
    )
    pickled = cloudpickle.dumps(
        (rare_term_funcs, descent.GradientDescent, objective.sum_blocks)
    )
    script = (
        "import pickle, sys; sys.modules['propensity'] = None;"
        "pickle.load(sys.stdin.buffer)[1]([0.0], 0.1, [5]).probe()"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
