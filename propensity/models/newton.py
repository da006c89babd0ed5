"""Damped Newton's method for minimising the logistic loss, using the full Hessian.

Every pass computes the Hessian of the numeric features and the most frequent levels. If there are
other levels, one extra pass per step accumulates their Hessian rows from co-occurring term pairs.
The split between frequent and rare levels therefore affects the number of passes, not the steps.
"""

from typing import NamedTuple

import numpy as np

from propensity.errors import PropensityError
from propensity.models.descent import MeasureFn
from propensity.models.objective import ObjectiveResult, ObjectiveRequest, WeightLayout

# Line search multipliers for the Newton step, evaluated in one pass; the best is the next iterate.
_STEP_LENGTHS = np.array([10.0, 1.7, 1.0, 0.3, 0.02])
# One-hot levels are collinear with the bias, so add a small multiple of the Hessian's diagonal.
_RIDGE = 1e-12
# Approximate initial limit on one term's change to the log odds. It stabilises levels that occur in
# only one class, and grows or shrinks depending on whether full steps are accepted.
_INITIAL_TRUST_RADIUS = 10.0
_TRUST_RADIUS_FACTOR = 5.0
# Scaling a weight by this factor makes a nearly saturated outlier's contribution negligible.
_STEP_EXPANSION_FACTOR = 8.0
# Convergence requires that no restart point predicts a decrease above this many tolerances.
_CONVERGENCE_CHECK_FACTOR = 100.0
_CONVERGENCE_WINDOW = 4
_MAX_STEPS = 200


class _Iterate(NamedTuple):
    """Weights for numeric features centered on ``origin``, and the objective at those weights."""

    weights: np.ndarray
    origin: np.ndarray
    found: ObjectiveResult


def minimise(
    objective_fn: MeasureFn,
    slots: WeightLayout,
    tolerance: float,
    initial_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, list[float]]:
    """Minimise the loss and return the final weights and the loss history.

    Starts from ``initial_weights`` (zero by default) and stops when the actual and predicted
    decreases are below ``tolerance`` or the loss plateaus. Raises if the fit does not converge.
    """
    initial_weights = (
        np.zeros(slots.width) if initial_weights is None else initial_weights
    )
    (current,) = _evaluate_points(
        objective_fn, initial_weights[None], np.zeros(slots.n_numeric)
    )
    trust_radius = _INITIAL_TRUST_RADIUS
    decrease = np.inf
    losses = []
    for _ in range(_MAX_STEPS):
        losses.append(float(current.found.losses))
        step = _newton_step(objective_fn, current, trust_radius)
        if max(decrease, current.found.gradients @ step) < tolerance or has_converged(
            losses, tolerance
        ):
            restart_point = _find_restart_point(objective_fn, current, tolerance)
            if restart_point is None:
                return _moved(current.weights[None], -current.origin)[0], losses
            current = restart_point
            trust_radius = _INITIAL_TRUST_RADIUS
            step = _newton_step(objective_fn, current, trust_radius)

        candidates = _evaluate_recentered(
            objective_fn, current, current.weights - np.outer(_STEP_LENGTHS, step)
        )
        best_idx = int(np.argmin([candidate.found.losses for candidate in candidates]))
        decrease = current.found.losses - candidates[best_idx].found.losses
        current = candidates[best_idx] if decrease > 0 else current
        trust_radius *= (
            _TRUST_RADIUS_FACTOR
            if decrease > 0 and _STEP_LENGTHS[best_idx] >= 1
            else 1 / _TRUST_RADIUS_FACTOR
        )
    raise PropensityError(f"The logistic fit did not converge in {_MAX_STEPS} steps.")


def has_converged(losses: list[float], tolerance: float) -> bool:
    """Return whether the loss has plateaued, as it does when weights diverge to infinity."""
    recent_decrease = (
        losses[-_CONVERGENCE_WINDOW] - losses[-1]
        if len(losses) >= _CONVERGENCE_WINDOW
        else np.inf
    )
    return recent_decrease < _CONVERGENCE_CHECK_FACTOR * tolerance


def _evaluate_points(
    objective_fn: MeasureFn, points: np.ndarray, origin: np.ndarray
) -> list[_Iterate]:
    (result,) = objective_fn(
        [ObjectiveRequest(points, len(points), strict=True, origin=origin)]
    )
    result_arrays = (
        result.losses,
        result.gradients,
        result.curvature,
        result.rare_curvature,
    )
    return [
        _Iterate(point, origin, ObjectiveResult(*values))
        for point, *values in zip(points, *result_arrays)
    ]


def _evaluate_recentered(
    objective_fn: MeasureFn, current: _Iterate, points: np.ndarray
) -> list[_Iterate]:
    """Evaluate ``points`` with features centered on their curvature-weighted means at ``current``.

    This avoids losing precision when an outlier has pulled the unweighted mean far from the rows
    whose predictions are still uncertain.
    """
    shift = _curvature_weighted_means(current, current.found.curvature[0])
    return _evaluate_points(objective_fn, _moved(points, shift), current.origin + shift)


def _moved(points: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Adjust each bias so that predictions are unchanged when the origin moves by ``shift``."""
    return np.column_stack(
        [points[:, 0] + points[:, 1 : 1 + len(shift)] @ shift, points[:, 1:]]
    )


def _find_restart_point(
    objective_fn: MeasureFn, current: _Iterate, tolerance: float
) -> _Iterate | None:
    """Return an equally good point with a significant predicted loss decrease, or None.

    Until an outlier's prediction saturates, its curvature dominates that of all other rows for its
    feature. Scaling up that feature's weight removes this effect without increasing the loss.
    """
    points = np.tile(current.weights, (1 + len(current.origin), 1))
    numeric_slots = np.arange(1, len(points))
    points[numeric_slots, numeric_slots] *= _STEP_EXPANSION_FACTOR
    for candidate in _evaluate_points(objective_fn, points, current.origin):
        if candidate.found.losses <= current.found.losses + tolerance:
            (candidate,) = _evaluate_recentered(
                objective_fn, candidate, candidate.weights[None]
            )
            predicted_decrease = candidate.found.gradients @ _newton_step(
                objective_fn, candidate, _INITIAL_TRUST_RADIUS
            )
            if predicted_decrease > _CONVERGENCE_CHECK_FACTOR * tolerance:
                return candidate
    return None


def _newton_step(
    objective_fn: MeasureFn, current: _Iterate, trust_radius: float
) -> np.ndarray:
    """Solve the damped Newton equations."""
    gradient = current.found.gradients
    hessian = current.found.curvature
    if len(hessian) < len(gradient):
        (pairwise_result,) = objective_fn(
            [
                ObjectiveRequest(
                    current.weights[None], 1, True, current.origin, pairs=True
                )
            ]
        )
        (rare_hessian,) = pairwise_result.rare_curvature
        hessian = np.vstack(
            [np.hstack([hessian, rare_hessian[:, : len(hessian)].T]), rare_hessian]
        )

    diagonal = hessian.diagonal()
    feature_scales = np.ones(len(gradient))
    feature_scales[1 : 1 + len(current.origin)] = np.sqrt(
        _curvature_weighted_means(current, diagonal).clip(max=1)
    )
    damping = (
        diagonal * _RIDGE
        + np.abs(gradient) * feature_scales / trust_radius
        + np.finfo(float).tiny
    )
    damped_hessian = hessian + np.diag(damping)
    scales = np.sqrt(diagonal + damping)
    return (
        np.linalg.solve(damped_hessian / scales / scales[:, None], gradient / scales)
        / scales
    )


def _curvature_weighted_means(current: _Iterate, sums: np.ndarray) -> np.ndarray:
    """Convert the numeric entries of a Hessian row or diagonal to curvature-weighted means."""
    return sums[1 : 1 + len(current.origin)] / (sums[0] + np.finfo(float).tiny)
