"""Compute thousands of full-batch gradient descent steps in a few passes over the data.

Run sequentially, every update ``w -= rate * gradient(w)`` needs its own pass over the training
data. Because the weights follow a smooth trajectory, the steps can be solved jointly instead:

1. Estimate the weights at every step. The initial estimate holds them constant.
2. In one pass, evaluate the exact loss, gradient and Hessian at a few dozen steps, the *nodes*.
3. Interpolate the results to all other steps and replay the descent, using the Hessian to correct
   each gradient for the replay's drift from the estimate. This is Newton's method applied to the
   whole trajectory, and the replay becomes the next estimate.

The cost of a pass is proportional to its node count, so a coarse estimate uses only as many nodes
as it can benefit from. Once the estimate has nearly converged, the last Hessians are reused.

A step is accepted only when the replay matches the estimate *and* the interpolation predicts the
values at held-out nodes. The result then agrees with sequential descent to about 1e-13, typically
after six to eight passes. Where the trajectory is not smooth, for example because the learning
rate is too high, it is solved in shorter windows in which every step is evaluated. Each pass
accepts at least one step, so this never takes more passes than sequential descent.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from propensity.models.objective import (
    ObjectiveResult,
    ObjectiveRequest,
    WeightLayout,
    read_blocks,
    sum_blocks,
)

# Maximum drift at which a replayed step is accepted. The remaining error is a small fraction of it.
EXACT_TOLERANCE = 1e-10

_NODES_ADDED_PER_PASS = 12
_MAX_NODES = 96
# Upper bound on the target interpolation error, however coarse the estimate is.
_COARSE_TOLERANCE = 1e-2
# Reuse Hessians evaluated within _SETTLED of the trajectory, as long as each pass shrinks the drift
# to at most _GOOD_GAIN times its previous value.
_SETTLED, _GOOD_GAIN = 4e-3, 1e-2
_MAX_HESSIAN_NODES = 12
_N_HOLDOUT_NODES = 3
# The Hessian correction is not valid beyond this distance from the evaluation point.
_MAX_DRIFT = 4.0
# Caps steps * weights per window to bound a run's memory usage.
_MAX_PATH_VALUES = 4_000_000
_REPLAY_CHUNK = 16

MeasureFn = Callable[[Sequence[ObjectiveRequest]], Sequence[ObjectiveResult]]


class StepWindow:
    """The consecutive steps solved in one pass, and the interpolation ``nodes`` among them."""

    def __init__(self, first_step: int, length: int, rate: float, n_nodes: int):
        # Updates shrink as descent progresses, so the trajectory is smoothest in log time.
        self.first = first_step
        self.times = np.log1p(rate * (first_step + np.arange(length)))
        self.nodes = _choose_leja_nodes(self.times, n_nodes)
        self._bases = {}
        self.measured_steps = first_step + self.nodes

    def basis(self, n_nodes: int | None = None) -> np.ndarray:
        """Return the matrix that interpolates from the first ``n_nodes`` nodes to all steps."""
        if n_nodes not in self._bases:
            self._bases[n_nodes] = _interpolation_matrix(
                self.times, self.nodes[:n_nodes]
            )
        return self._bases[n_nodes]

    def to_steps(self, node_values: np.ndarray) -> np.ndarray:
        """Interpolate values at the nodes to every step in the window."""
        return self.basis() @ node_values

    def replay(
        self, points: np.ndarray, result: ObjectiveResult, step_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replay the descent and return the weight trajectory and per-step diagnostics.

        The trajectory holds the weights before each step and after the last. The diagnostics are
        the distance from the estimate, the loss and the interpolation error. Weights outside the
        dense block can be replayed in separate partitions, whose diagnostics are then summed.
        """
        estimate = self.basis() @ points
        gradients = self.basis() @ result.gradients
        with np.errstate(over="ignore", invalid="ignore"):
            drift = self._drift(estimate, gradients, result, step_sizes)
            losses = self.basis() @ result.losses + np.einsum(
                "ij,ij->i", gradients, drift[:-1]
            )
            losses += result.step_losses
            distance = np.maximum(drift[:-1].max(axis=1), -drift[:-1].min(axis=1))
        error = np.full(len(estimate), self._interpolation_error(result, step_sizes))
        drift[:-1] += estimate
        drift[-1] += estimate[-1]
        return drift, np.array([distance, losses, error])

    def _drift(
        self,
        estimate: np.ndarray,
        gradients: np.ndarray,
        result: ObjectiveResult,
        step_sizes: np.ndarray,
    ) -> np.ndarray:
        """Compute the weights' drift from the estimate, using Hessian-corrected gradients.

        A step from the estimated weights leaves a residual against the next step's estimate. The
        drift after a step is that residual plus the previous drift multiplied by the Jacobian of
        the update, ``I - step_size * Hessian``.
        """
        n_hessians, n_dense, _ = result.curvature.shape
        basis = self.basis(n_hessians)
        drift = np.zeros((len(estimate) + 1, len(step_sizes)))
        np.multiply(gradients, -step_sizes, out=drift[1:])
        drift[1:-1] -= np.diff(estimate, axis=0)
        dense = drift[:, :n_dense]
        rare = drift[:, n_dense:]

        node_jacobians = np.eye(n_dense) - result.curvature * step_sizes[:n_dense, None]
        for offset in range(0, len(estimate) if n_dense else 0, _REPLAY_CHUNK):
            jacobians = np.tensordot(
                basis[offset : offset + _REPLAY_CHUNK], node_jacobians, axes=1
            )
            for jacobian, previous, current in zip(
                jacobians, dense[offset:], dense[offset + 1 :]
            ):
                current += jacobian @ previous
        if rare.size:
            jacobians = basis @ (1.0 - result.rare_curvature * step_sizes[n_dense:])
            for jacobian, previous, current in zip(jacobians, rare, rare[1:]):
                current += jacobian * previous
        return drift

    def _interpolation_error(
        self, result: ObjectiveResult, step_sizes: np.ndarray
    ) -> float:
        """Return the largest change in any weight or loss when the last few nodes are held out."""
        if len(self.nodes) == len(self.times):
            return 0.0
        if len(self.nodes) <= _N_HOLDOUT_NODES:
            return np.inf
        basis_delta = self.basis().copy()
        basis_delta[:, :-_N_HOLDOUT_NODES] -= self.basis(-_N_HOLDOUT_NODES)
        weight_delta = np.cumsum(basis_delta, axis=0) @ (result.gradients * step_sizes)
        return max(
            weight_delta.max(),
            -weight_delta.min(),
            np.abs(basis_delta @ result.losses).max(),
        )


class GradientDescent:
    """A run from ``start`` that records its weights after each step count in ``checkpoints``.

    Weights are frozen where ``trainable`` is false, which is equivalent to excluding those terms.
    ``losses[i]`` is the loss before update ``i + 1``.
    """

    def __init__(
        self,
        start: np.ndarray,
        rate: float,
        checkpoints: Iterable[int],
        trainable: np.ndarray | None = None,
        tolerance: float = EXACT_TOLERANCE,
    ):
        self.losses: list[float] = []
        self.weights_after: dict[int, np.ndarray] = {}
        self.rate = rate
        self._stops = sorted(checkpoints)
        self._tolerance = tolerance
        self._step_sizes = rate * (
            np.ones(len(start)) if trainable is None else trainable
        )
        self._begin_stretch(start, self._stops[-1])

    @property
    def finished(self) -> bool:
        return len(self.losses) >= self._stops[-1]

    def probe(self) -> ObjectiveRequest:
        """Build the next pass's request from the estimated weights at the interpolation nodes."""
        self.stretch = StepWindow(
            len(self.losses), len(self._guess), self.rate, self._n_nodes
        )
        return ObjectiveRequest(
            self._guess[self.stretch.nodes],
            min(len(self.stretch.nodes), (self._n_nodes + 7) // 4, _MAX_HESSIAN_NODES),
            n_steps=len(self._guess),
            to_steps=self.stretch.to_steps,
            knows_curvature=self._known is not None,
        )

    def advance(
        self, result: ObjectiveResult, external_diagnostics: np.ndarray | float = 0.0
    ) -> None:
        """Replay the window using the result of a :meth:`probe` request and accept converged steps.

        ``external_diagnostics`` holds replay diagnostics for weights stored outside this object.
        """
        nodes = self.stretch.nodes
        if self._known:
            cached_window, curvature = self._known
            steps = (
                self.stretch.measured_steps[: len(result.rare_curvature)]
                - cached_window.first
            )
            basis = cached_window.basis(len(curvature))[steps]
            result = result._replace(curvature=np.tensordot(basis, curvature, axes=1))
        trajectory, diagnostics = self.stretch.replay(
            self._guess[nodes], result, self._step_sizes
        )
        distance, losses, errors = diagnostics + external_diagnostics

        estimate_error = np.abs(
            self.stretch.basis() @ self._guess[nodes] - self._guess
        ).max()
        error = max(errors.max(), estimate_error)
        has_enough_nodes = error <= self._tolerance / 10
        is_accurate = has_enough_nodes | np.isin(np.arange(len(distance)), nodes)
        n_accepted = max(
            1, _count_leading_true(is_accurate & (distance <= self._tolerance))
        )
        self._accept(trajectory[: n_accepted + 1], losses[:n_accepted])
        n_stable = _count_leading_true(distance <= _MAX_DRIFT)
        self._note_progress(distance[:n_stable].max(initial=0.0), result.curvature)
        self._guess_again(trajectory, n_accepted, n_stable, error)

    def _note_progress(self, max_drift: float, curvature: np.ndarray) -> None:
        """Cache the Hessians once the drift is small, and invalidate them if convergence slows."""
        if not self._known:
            self._known = (self.stretch, curvature) if max_drift <= _SETTLED else None
        elif max_drift > _GOOD_GAIN * self._moved:
            self._known = None
        self._moved = max_drift

    def _nodes_to_add(self, error: float) -> int:
        """Return how many more nodes the interpolation needs to match the next replay's accuracy.

        Each pass roughly squares the distance to the true trajectory, and each new node adds about
        as many digits of accuracy as each earlier one.
        """
        target_error = max(min(self._moved**4, _COARSE_TOLERANCE), self._tolerance / 30)
        if error <= target_error:
            return 0
        growth_ratio = (
            np.log(target_error) / np.log(error) - 1 if error < _COARSE_TOLERANCE else 1
        )
        min_added = 1 if self._n_nodes > _N_HOLDOUT_NODES else 2 * _N_HOLDOUT_NODES
        return int(
            np.clip(
                np.ceil(growth_ratio * self._n_nodes), min_added, _NODES_ADDED_PER_PASS
            )
        )

    def _guess_again(
        self, trajectory: np.ndarray, n_accepted: int, n_stable: int, error: float
    ) -> None:
        """Use the rest of the replay as the next estimate, adding nodes or shrinking the window."""
        n_steps, n_retained = len(self._guess), n_stable
        if self._n_nodes < _MAX_NODES:
            self._n_nodes += self._nodes_to_add(error)
        elif not error <= self._tolerance / 10:
            n_retained = min(n_retained, n_steps // 2)
        if n_retained < n_steps:
            self._stretch = max(n_retained, 1)
        if n_retained > n_accepted:
            self._guess = trajectory[n_accepted:n_retained]
        else:
            self._begin_stretch(trajectory[n_accepted], 2 * self._stretch)

    def _begin_stretch(self, weights: np.ndarray, length: int) -> None:
        remaining = self._stops[-1] - len(self.losses)
        self._stretch = min(length, remaining, max(1, _MAX_PATH_VALUES // len(weights)))
        self._guess = np.broadcast_to(weights, (self._stretch, len(weights)))
        self._n_nodes, self._moved = 1, np.inf
        self._known: tuple[StepWindow, np.ndarray] | None = None

    def _accept(self, trajectory: np.ndarray, losses: np.ndarray) -> None:
        first_step = len(self.losses)
        self.losses += losses.tolist()
        for checkpoint in self._stops:
            if first_step < checkpoint <= len(self.losses):
                self.weights_after[checkpoint] = trajectory[
                    checkpoint - first_step
                ].copy()


def run_gradient_descent(runs: Iterable[GradientDescent], evaluate: MeasureFn) -> int:
    """Complete all runs using shared passes over the data, and return the number of passes."""
    runs, n_passes = list(runs), 0
    while active := [run for run in runs if not run.finished]:
        for run, result in zip(active, evaluate([run.probe() for run in active])):
            run.advance(result)
        n_passes += 1
    return n_passes


def run_gradient_descent_in_memory(
    rows: pa.Table,
    slots: WeightLayout,
    rate: float,
    n_steps: int,
    trainable: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Train from zero weights on one task's encoded rows, and return the weights and last loss.

    If the rows form a single dense block, passes are cheap enough that sequential steps are faster.
    """
    batches = rows.combine_chunks().to_batches()

    def evaluate(requests: Sequence[ObjectiveRequest]) -> list[ObjectiveResult]:
        return sum_blocks(read_blocks(batches, slots), requests, slots).measurements()

    weights = np.zeros(slots.width)
    first_block = next(read_blocks(batches, slots))
    if (slots.n_dense, len(first_block)) != (slots.width, rows.num_rows):
        run = GradientDescent(weights, rate, [n_steps], trainable)
        run_gradient_descent([run], evaluate)
        return run.weights_after[n_steps], run.losses[-1]

    # Compute the sigmoid as (1 + tanh(score / 2)) / 2 to avoid overflow.
    half_design = first_block.dense() / 2
    update_matrix = half_design * (rate * trainable / half_design.shape[1])[:, None]
    for _ in range(n_steps):
        prev_weights = weights
        weights = prev_weights - update_matrix @ (
            1.0 + np.tanh(prev_weights @ half_design)
        )
    (last_result,) = evaluate([ObjectiveRequest(prev_weights[None], 0)])
    return weights, float(last_result.losses[0])


def _count_leading_true(flags: np.ndarray) -> int:
    """Count the true values before the first false one."""
    return len(flags) if flags.all() else int(flags.argmin())


def _choose_leja_nodes(times: np.ndarray, n_nodes: int) -> np.ndarray:
    """Select Leja points from step 0, each maximising the product of distances to earlier points.

    Every prefix of the sequence is itself a well-conditioned set of interpolation nodes.
    """
    nodes, distance_product = [0], np.ones(len(times))
    while len(nodes) < min(n_nodes, len(times)):
        distance_product *= np.abs(times - times[nodes[-1]])
        distance_product /= distance_product.max()
        nodes.append(int(distance_product.argmax()))
    return np.array(nodes)


def _interpolation_matrix(times: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Build the polynomial interpolation matrix that maps node values to values at all times.

    Uses the barycentric formula on an interval of length 4, which keeps the weights near 1.
    """
    scaled_times = 4 * (times - times[0]) / ((times[-1] - times[0]) or 1.0)
    diffs = scaled_times[:, None] - scaled_times[nodes]
    diffs[nodes, np.arange(len(nodes))] = 1.0
    basis = 1.0 / (diffs * diffs[nodes].prod(axis=1))
    basis[nodes] = np.eye(len(nodes))
    return basis / basis.sum(axis=1, keepdims=True)
