"""Tests for metrics, thresholds, tiers and rankings against hand-computed values."""

import math

import pytest

from propensity.analysis import coefficients, experiments, targeting
from propensity.functions.decisions import Tier
from propensity.models.logistic import Schedule
from propensity.operators import curves, evaluation, thresholds
from propensity.sources.small_tables import create_small_table
from tests.comparing import assert_same_rows

SCORES = [(0.9, 1), (0.5, 1), (0.5, 0), (0.3, 1), (0.15, 0), (0.1, 0)]
SCHEMA = "probability double, label int"
THRESHOLDS = (0.95, 0.5, 0.3, 0.2, 0.1)


@pytest.fixture(scope="module")
def scored(spark):
    return create_small_table(spark, SCORES, SCHEMA)


def test_thresholds_are_inclusive_and_nulls_are_ignored(spark):
    df_with_nulls = create_small_table(spark, [*SCORES, (None, 1), (0.7, None)], SCHEMA)
    sweep_df = thresholds.sweep_thresholds(df_with_nulls, THRESHOLDS).select(
        "threshold", "tp", "fp", "tn", "fn", "f1"
    )
    expected = [
        (0.95, 0, 0, 3, 3, 0.0),
        (0.5, 2, 1, 2, 1, 2 / 3),
        (0.3, 3, 1, 2, 0, 6 / 7),
        (0.2, 3, 1, 2, 0, 6 / 7),
        (0.1, 3, 3, 0, 0, 2 / 3),
    ]
    assert_same_rows(sweep_df, expected)
    assert evaluation.classification_metrics(df_with_nulls).first()[:5] == (
        2,
        2,
        1,
        2,
        1,
    )


def test_ties_resolve_to_lowest_threshold(scored):
    sweep_df = thresholds.sweep_thresholds(scored, THRESHOLDS)
    assert_same_rows(thresholds.best_thresholds(sweep_df, []), [(0.2, 6 / 7, 0.1, 1.0)])
    assert_same_rows(
        thresholds.best_thresholds(sweep_df, [], decimals=0), [(0.1, 1.0, 0.1, 1.0)]
    )
    assert_same_rows(
        thresholds.tradeoff(sweep_df, []), [(3, 2, 1, 3, 1, 2 / 3, 1.0, 1, 0)]
    )


def test_threshold_grids_have_no_floating_point_drift():
    assert all(
        threshold == float(f"{threshold:.2f}") for threshold in thresholds.SEARCH_GRID
    )
    assert [len(thresholds.REPORT_GRID), len(thresholds.DASHBOARD_GRID)] == [9, 18]


def test_log_loss_clips_extreme_probabilities_and_ignores_nulls(spark):
    df = create_small_table(spark, [(0.0, 1), (1.0, 1), (None, 0), (0.5, None)], SCHEMA)
    assert_same_rows(evaluation.log_loss(df), [(2, -math.log(1e-15) / 2)])


def test_budgets_break_ties_by_id(spark):
    rows = [
        (model, -i, *score) for i, score in enumerate(SCORES) for model in ("m", None)
    ]
    df = create_small_table(spark, rows, f"model string, id int, {SCHEMA}")
    gains = [(1, 1, 0.9, 1, 1.0, 1 / 3), (20, 2, 0.5, 1, 0.5, 1 / 3)]
    expected = [(model, *gain) for gain in gains for model in ("m", None)]
    assert_same_rows(curves.budget_gains(df, ["model"], "id", [1, 20]), expected)


def test_tiers_use_unrounded_probability(spark, scored):
    tiers = [row.tier for row in targeting.add_recommendations(scored).collect()]
    assert tiers == ["High", "High", "High", "Medium", "Low-Medium", "Low"]
    edge_cases_df = create_small_table(
        spark, zip([0.49999999, 0.075, 1.0, 0.0]), "probability double"
    )
    assert [
        row[:3] for row in targeting.add_recommendations(edge_cases_df).collect()
    ] == [
        (0.5, "50.00%", "Medium"),
        (0.075, "7.50%", "Low"),
        (1.0, "100.00%", "High"),
        (0.0, "0.00%", "Low"),
    ]


def test_custom_tiers_can_be_given_in_any_order(scored):
    custom_tiers = [
        Tier(0.0, "cold", "blue", "Wait."),
        Tier(0.9, "hot", "red", "Call."),
    ]
    tiers = [
        row.tier
        for row in targeting.add_recommendations(scored, custom_tiers).collect()
    ]
    assert tiers == ["hot"] + ["cold"] * 5


def test_coefficient_rankings_handle_ties_zeros_and_no_negative_weights(spark):
    weights = [
        ("a", "numeric", "", 0.5),
        ("b", "level", "", 0.5 + 1e-12),
        ("b", "level", "x", 0.0),
    ]
    terms_df = create_small_table(
        spark,
        [("m", term_no, *term) for term_no, term in enumerate(weights, start=1)],
        "model_name string, term_no long, feature string, term_kind string, level_name string, "
        "weight double",
    )
    ranked_df = coefficients.coefficient_table(terms_df, top_n=2)
    assert_same_rows(
        ranked_df.select(
            "term_name", "direction", "coefficient_rank", "top_positive", "top_negative"
        ),
        [
            ("a", "positive", 1, True, False),
            ("b_", "positive", 2, True, True),
            ("b_x", "negative", 3, False, True),
        ],
    )
    assert_same_rows(
        coefficients.top_coefficients(ranked_df).select("side", "place", "term_name"),
        [
            ("highest", 1, "a"),
            ("highest", 2, "b_"),
            ("lowest", 1, "b_x"),
            ("lowest", 2, "b_"),
        ],
    )
    by_sign_df = coefficients.top_coefficients_by_sign(terms_df).select(
        "direction", "strength_rank", "term_name"
    )
    assert_same_rows(by_sign_df, [("positive", 1, "b_"), ("positive", 2, "a")])


def test_no_gain_is_reported_when_the_default_is_not_in_the_grid(spark):
    ranked_df = create_small_table(
        spark,
        [(0.1, 1000, 0.2, 0.75, 1), (0.1, 1000, 0.5, 0.5, 2)],
        "learning_rate double, n_steps int, threshold double, f1 double, f1_rank int",
    )
    assert experiments.gain_over_default(ranked_df).isEmpty()
    assert_same_rows(
        experiments.gain_over_default(ranked_df, Schedule(0.1)), [(2, 0.5, 0.25)]
    )


def test_ranking_quality_counts_ties_as_half_and_requires_both_classes(
    spark, many_partitions
):
    groups = {
        "mixed": SCORES,
        "squared": [(probability**2, label) for probability, label in SCORES],
        "flat": [(0.4, 1), (0.4, 0), (0.4, 0), (0.4, 0)],
        "all yes": [(0.2, 1), (0.7, 1)],
        None: [(0.2, 0)],
    }
    rows = [(name, *row) for name, scores in groups.items() for row in scores]
    scored_df = create_small_table(spark, rows, f"model string, {SCHEMA}")
    mixed_metrics = (3, 3, 7.5 / 9, (1 + 2 / 3 + 3 / 4) / 3)
    expected = [
        ("mixed", *mixed_metrics),
        ("squared", *mixed_metrics),
        ("flat", 1, 3, 0.5, 0.25),
    ]
    expected += [("all yes", 2, 0, None, 1.0), (None, 0, 1, None, None)]
    assert_same_rows(curves.ranking_quality(scored_df, ["model"]), expected)
