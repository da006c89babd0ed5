"""Tests for the pass-efficient solvers on in-memory data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.models.descent import (
    GradientDescent,
    run_gradient_descent,
    run_gradient_descent_in_memory,
)
from propensity.models.newton import minimise
from propensity.models.objective import (
    ObjectiveRequest,
    WeightLayout,
    read_blocks,
    sum_blocks,
)
from tests.brute_force import (
    fit_optimal_weights,
    predict_proba,
    mean_log_loss,
    step_by_step,
)


class SyntheticDataset:
    """Random data with three numeric and two categorical features, in matrix and encoded form."""

    def __init__(
        self, n_rows=3000, n_levels=6, n_dense=None, outlier=None, seed=0, twins=False
    ):
        rng = np.random.default_rng(seed)
        numeric = rng.normal(size=(3, n_rows))
        if outlier:
            numeric[0, :4] = [outlier, -outlier, outlier / 2, -outlier / 3]
        width = 7 + n_levels
        terms = [rng.integers(4, 7, n_rows), rng.integers(7, width, n_rows)]
        if twins:
            noise_terms = rng.integers(7, width, n_rows)
            terms[0] = (
                np.where(rng.random(n_rows) < 0.98, terms[1], noise_terms) + n_levels
            )
            width += n_levels
        self.matrix = np.eye(width)[terms].sum(axis=0)
        self.matrix[:, 0], self.matrix[:, 1:4] = 1.0, numeric.T
        true_probs = predict_proba(
            self.matrix.clip(-3, 3), rng.normal(size=width) - np.eye(width)[0]
        )
        self.labels = (rng.random(n_rows) < true_probs).astype(np.int32)
        self.slots = WeightLayout(np.arange(width), 3, n_dense or width)
        self.rows = pa.table([self.labels, *numeric, *terms], names=list("labcde"))
        self.blocks = list(read_blocks(self.rows.to_batches(), self.slots))
        self.n_passes = 0

    def measure(self, requests):
        self.n_passes += 1
        return sum_blocks(self.blocks, requests, self.slots).measurements()

    def assert_solved(self, rate, n_steps, accuracy=1e-11):
        """Assert that weights and losses match the reference solver, and return the pass count."""
        solver = GradientDescent(np.zeros(self.slots.width), rate, [n_steps])
        n_passes = run_gradient_descent([solver], self.measure)
        weights, losses = step_by_step(self.matrix, self.labels, rate, n_steps)
        np.testing.assert_allclose(
            solver.weights_after[n_steps], weights, rtol=0, atol=accuracy
        )
        np.testing.assert_allclose(solver.losses, losses, rtol=0, atol=accuracy)
        return n_passes


def test_first_two_steps_match_hand_computed_values():
    layout = WeightLayout(np.arange(2), 1, 2)
    batch = pa.record_batch({"label": [0, 0, 0, 1], "x": [-1.0, 0.0, 1.0, 2.0]})
    solver = GradientDescent(np.zeros(2), 1.0, [1, 2])
    blocks = list(read_blocks([batch], layout))
    run_gradient_descent(
        [solver], lambda requests: sum_blocks(blocks, requests, layout).measurements()
    )
    assert solver.losses == pytest.approx([0.693147, 0.579776], abs=1e-6)
    assert solver.weights_after[1] == pytest.approx([-0.25, 0.25])
    assert solver.weights_after[2] == pytest.approx([-0.469385, 0.438297], abs=1e-6)


@pytest.mark.parametrize("n_dense", [None, 9], ids=["dense", "with rare levels"])
def test_loss_gradient_and_hessian_match_matrix_formulas(n_dense):
    problem = SyntheticDataset(n_dense=n_dense)
    matrix = problem.matrix
    dense_end = problem.slots.n_dense
    weights = np.linspace(-1, 1, problem.slots.width)
    (result,) = problem.measure([ObjectiveRequest(weights[None], 1)])

    probs = predict_proba(matrix, weights)
    hessian = (matrix.T * probs * (1 - probs)) @ matrix / len(matrix)
    assert result.losses[0] == pytest.approx(
        mean_log_loss(problem.labels, probs), abs=1e-13
    )
    gradient = (probs - problem.labels) @ matrix / len(matrix)
    np.testing.assert_allclose(result.gradients[0], gradient, atol=1e-14)
    np.testing.assert_allclose(
        result.curvature[0], hessian[:dense_end, :dense_end], atol=1e-6
    )
    np.testing.assert_allclose(
        result.rare_curvature[0], hessian.diagonal()[dense_end:], atol=1e-14
    )
    (pairwise,) = problem.measure(
        [ObjectiveRequest(weights[None], 1, strict=True, pairs=True)]
    )
    np.testing.assert_allclose(
        pairwise.rare_curvature[0], hessian[dense_end:], atol=1e-14
    )


@pytest.mark.parametrize(("rate", "n_steps"), [(0.001, 500), (0.01, 1000), (0.1, 3000)])
def test_standard_schedules_take_at_most_ten_passes(rate, n_steps):
    assert SyntheticDataset().assert_solved(rate, n_steps) <= 10


@pytest.mark.parametrize("n_dense", [None, 9], ids=["dense", "with rare levels"])
def test_sorting_deduplicates_level_combinations_without_changing_results(n_dense):
    problem = SyntheticDataset(n_dense=n_dense)
    sorted_rows = problem.rows.sort_by([(name, "ascending") for name in "lde"])
    blocks = list(read_blocks(sorted_rows.to_batches(), problem.slots))
    assert sum(block.shared.shape[1] for block in blocks) <= 2 * 3 * 6 + len(blocks)

    points = np.random.default_rng(1).normal(size=(3, problem.slots.width))
    requests = [
        ObjectiveRequest(points, 2, True),
        ObjectiveRequest(points, 2, True, np.array([1.0, -2.0, 0.5]), True),
    ]
    actual = sum_blocks(blocks, requests, problem.slots).flat
    expected = sum_blocks(problem.blocks, requests, problem.slots).flat
    np.testing.assert_allclose(actual, expected, rtol=1e-12, atol=1e-10)


def test_long_schedule_evaluates_few_points_and_reuses_converged_hessians():
    problem, results = SyntheticDataset(), []

    def evaluate_and_record(requests):
        results.extend(problem.measure(requests))
        return results[-1:]

    run_gradient_descent(
        [GradientDescent(np.zeros(problem.slots.width), 0.1, [3000])],
        evaluate_and_record,
    )
    assert sum(len(result.losses) for result in results) <= 230
    assert sum(len(result.curvature) for result in results) <= 40
    assert len(results[-1].curvature) == 0


def test_matches_reference_when_learning_rate_causes_oscillation():
    assert SyntheticDataset().assert_solved(7.0, 300) < 300


def test_matches_reference_with_outliers():
    problem = SyntheticDataset(outlier=25.0)
    solver = GradientDescent(np.zeros(problem.slots.width), 0.1, [3000])
    assert run_gradient_descent([solver], problem.measure) < 100
    weights, _ = step_by_step(problem.matrix, problem.labels, 0.1, 3000)
    np.testing.assert_allclose(solver.weights_after[3000], weights, rtol=0, atol=1e-11)


def test_clipped_losses_need_no_extra_passes():
    # Put an outlier on a negative row, in a feature for which the other rows favour a large weight.
    problem = SyntheticDataset(n_rows=20_000)
    values = problem.matrix[:, 1]
    problem.labels = (values > 0).astype(np.int32)
    values[0], problem.labels[0] = 15.0, 0
    columns = [problem.labels, values.copy(), *problem.rows.columns[2:]]
    table = pa.table(columns, names=problem.rows.column_names)
    problem.blocks = list(read_blocks(table.to_batches(), problem.slots))

    solver = GradientDescent(np.zeros(problem.slots.width), 0.1, [3000])
    assert run_gradient_descent([solver], problem.measure) <= 12
    weights = np.zeros(problem.slots.width)
    losses = []
    signed_matrix = problem.matrix * (1 - 2 * problem.labels)[:, None]
    for _ in range(3000):
        row_losses = np.logaddexp(0, signed_matrix @ weights)
        losses.append(np.minimum(row_losses, -np.log(1 - (1 - 1e-15))).mean())
        weights = weights + 0.1 * np.expm1(-row_losses) @ signed_matrix / len(
            signed_matrix
        )
    assert row_losses[0] > 40
    np.testing.assert_allclose(solver.weights_after[3000], weights, rtol=0, atol=1e-11)
    np.testing.assert_allclose(solver.losses, losses, rtol=0, atol=1e-11)


def test_matches_reference_with_many_rare_levels():
    assert (
        SyntheticDataset(n_levels=300, n_dense=20).assert_solved(
            0.01, 1000, accuracy=1e-10
        )
        <= 15
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    n_rows=st.integers(1, 60),
    rate=st.floats(1e-4, 0.5),
    n_steps=st.integers(1, 400),
    seed=st.integers(0, 1000),
)
def test_small_problems_match_reference_in_at_most_one_pass_per_step(
    n_rows, rate, n_steps, seed
):
    assert (
        SyntheticDataset(n_rows, seed=seed).assert_solved(rate, n_steps, accuracy=1e-10)
        <= n_steps
    )


@pytest.mark.parametrize(
    ("n_rows", "n_dense"), [(1, None), (500, None), (500, 9), (5000, None)]
)
def test_in_memory_descent_matches_reference(n_rows, n_dense):
    problem = SyntheticDataset(n_rows, n_dense=n_dense)
    mask = np.arange(problem.slots.width) != 2
    actual, loss = run_gradient_descent_in_memory(
        problem.rows, problem.slots, 0.05, 200, mask
    )
    weights, losses = step_by_step(problem.matrix * mask, problem.labels, 0.05, 200)
    np.testing.assert_allclose(
        [loss, *actual], [losses[-1], *weights], rtol=0, atol=1e-10
    )


def test_solvers_sharing_passes_match_separate_fits():
    problem = SyntheticDataset()
    initial = np.zeros(problem.slots.width)
    mask = np.arange(problem.slots.width) != 2
    full = GradientDescent(initial, 0.05, [200, 700])
    masked = GradientDescent(initial, 0.02, [300], mask)
    run_gradient_descent([full, masked], problem.measure)

    for n_steps in (200, 700):
        weights, _ = step_by_step(problem.matrix, problem.labels, 0.05, n_steps)
        np.testing.assert_allclose(
            full.weights_after[n_steps], weights, rtol=0, atol=1e-11
        )
    weights, _ = step_by_step(problem.matrix[:, mask], problem.labels, 0.02, 300)
    np.testing.assert_allclose(
        masked.weights_after[300][mask], weights, rtol=0, atol=1e-11
    )
    assert masked.weights_after[300][2] == 0.0


@pytest.mark.parametrize(
    "problem",
    [
        SyntheticDataset(),
        SyntheticDataset(outlier=50.0),
        SyntheticDataset(n_levels=150, n_dense=20),
        SyntheticDataset(n_rows=8),
    ],
    ids=["plain", "outliers", "rare levels", "separable"],
)
def test_newton_converges_to_minimum_loss(problem):
    weights, losses = minimise(problem.measure, problem.slots, 1e-7)
    optimum = fit_optimal_weights(problem.matrix, problem.labels)
    final_loss = mean_log_loss(problem.labels, predict_proba(problem.matrix, weights))
    min_loss = mean_log_loss(problem.labels, predict_proba(problem.matrix, optimum))
    assert final_loss < min_loss + 1e-5
    assert len(losses) <= 30


@pytest.mark.parametrize("huge", [1e7, 1e10, 1e13, 1e15])
def test_newton_converges_when_outlier_dominates_feature_scaling(huge):
    rng = np.random.default_rng(2)
    raw = np.append(rng.normal(size=2000), huge)
    labels = (raw + rng.logistic(size=len(raw)) > 0).astype(np.int32)
    layout = WeightLayout(np.arange(2), 1, 2)
    batch = pa.record_batch({"label": labels, "x": (raw - raw.mean()) / raw.std()})
    blocks = list(read_blocks([batch], layout))
    _, losses = minimise(
        lambda requests: sum_blocks(blocks, requests, layout).measurements(),
        layout,
        1e-7,
    )
    assert losses[-1] <= mean_log_loss(labels, predict_proba(raw[:, None], np.ones(1)))


@pytest.mark.parametrize("n_dense", [4, 124])
def test_newton_converges_on_nearly_collinear_high_cardinality_features(n_dense):
    problem = SyntheticDataset(n_rows=8000, n_levels=200, n_dense=n_dense, twins=True)
    weights, _ = minimise(problem.measure, problem.slots, 1e-7)
    assert problem.n_passes < 40
    optimum = np.zeros(problem.slots.width)
    for ridge in np.geomspace(1, 1e-6, 25):
        probs = predict_proba(problem.matrix, optimum)
        hessian = (problem.matrix.T * probs * (1 - probs)) @ problem.matrix
        gradient = (problem.labels - probs) @ problem.matrix
        optimum += np.linalg.solve(hessian + ridge * np.eye(len(optimum)), gradient)
    final_loss, min_loss = (
        mean_log_loss(problem.labels, predict_proba(problem.matrix, w))
        for w in (weights, optimum)
    )
    assert final_loss == pytest.approx(min_loss, abs=1e-4)
