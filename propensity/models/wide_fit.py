"""Logistic regression training with rare-level weights in a distributed table of any size.

The solvers hold only the embedded weights. Each pass joins the table to the training rows that
contain a rare level, sums the sparse gradients by term, and updates each rare weight in the task
that holds its row.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    lit,
    try_divide,
    zeroifnull,
)

from propensity.errors import PropensityError
from propensity.models import newton, term_sums
from propensity.models.descent import GradientDescent
from propensity.models.design import (
    WideDesignMatrix,
    cache_blocks,
    encoded_names,
    sum_over_tasks,
)
from propensity.models.objective import (
    ObjectiveResult,
    ObjectiveRequest,
    WeightLayout,
    Sums,
)
from propensity.models.term_sums import TERM_POINTS_SCHEMA, RunSegment
from propensity.sources.storage import scratch_folder, stored

_TERM_COLUMNS = ("term_no", "feature", "level_name")
# Maximum size of the coordinate-wise Newton step for a rare weight.
_TRUST_RADIUS = 4.0
_MAX_ROUNDS = 200


@dataclass(frozen=True)
class _PassResult:
    """The materialised sums of one pass, used to replay the updates to the rare weights."""

    sums: DataFrame
    legs: dict[GradientDescent, RunSegment]
    n_rows: int

    def answers(self, embedded_sums: Sums) -> list[tuple[ObjectiveResult, np.ndarray]]:
        """Return each run's objective result for embedded terms and statistics for rare terms."""
        segments = [*self.legs.values()]
        n_sums = len(embedded_sums.flat)
        offsets = np.cumsum(
            [n_sums, *(3 * len(segment.stretch.times) for segment in segments)]
        )
        report_fn = partial(
            term_sums.report, legs=segments, n_rows=self.n_rows, n_sums=n_sums
        )
        totals = sum_over_tasks(
            self.sums, self.sums.rdd.getNumPartitions(), report_fn, offsets[-1]
        )
        embedded_sums.flat[:], *rare_stats = np.split(totals, offsets[:-1])
        return list(
            zip(
                embedded_sums.measurements(),
                (stats.reshape(3, -1) for stats in rare_stats),
            )
        )

    def weights_after(
        self, steps: Mapping[GradientDescent, Sequence[int]]
    ) -> DataFrame:
        """Return each rare term's weights after the given step counts per run, as ``points``."""
        segments = [*self.legs.values()]
        n_rows = self.n_rows
        run_steps = [steps.get(run, ()) for run in self.legs]
        return self.sums.where(col("term_no") > 0).mapInArrow(
            lambda batches: term_sums.weights_at(batches, segments, n_rows, run_steps),
            TERM_POINTS_SCHEMA,
        )


def run_wide_gradient_descent(
    design: WideDesignMatrix,
    frozen_terms: Mapping[GradientDescent, range],
    initial_df: DataFrame,
) -> dict[tuple[GradientDescent, int], DataFrame]:
    """Complete all runs using shared passes and return the rare weights at each run's checkpoints.

    All runs start from the rare weights in ``initial_df``; each keeps its ``frozen_terms`` fixed.
    """
    fitted_weights, last_pass = {}, None
    points_df = initial_df.select(
        "term_no", array_repeat("weight", len(frozen_terms)).alias("points")
    )
    with ExitStack() as exit_stack:
        while requests_by_run := {
            run: run.probe() for run in frozen_terms if not run.finished
        }:
            if last_pass:
                points_df = last_pass.weights_after(
                    {run: run.stretch.measured_steps for run in requests_by_run}
                )
            requests = [*requests_by_run.values()]
            sums_df = _replace_stored(
                design.sum_by_term(requests, points_df), exit_stack
            )
            segments = {
                run: RunSegment(
                    run.stretch, request.n_curved, run.rate, frozen_terms[run]
                )
                for run, request in requests_by_run.items()
            }
            last_pass = _PassResult(sums_df, segments, design.n_rows)
            for run, result in zip(
                requests_by_run, last_pass.answers(Sums(requests, design.slots))
            ):
                run.advance(*result)

            checkpoints = {
                run: [n for n in run.weights_after if n > run.stretch.first]
                for run in requests_by_run
            }
            if reached := [
                (run, n_steps) for run in checkpoints for n_steps in checkpoints[run]
            ]:
                weights_df = stored(
                    initial_df.join(
                        last_pass.weights_after(checkpoints), "term_no", "left"
                    )
                )
                for i, checkpoint in enumerate(reached):
                    weight = coalesce(col("points")[i], "weight").alias("weight")
                    fitted_weights[checkpoint] = weights_df.select(
                        *_TERM_COLUMNS, weight
                    )
    return fitted_weights


def minimise_wide(
    design: WideDesignMatrix, tolerance: float
) -> tuple[np.ndarray, list[float], DataFrame]:
    """Minimise the loss and return the embedded weights, loss history and rare weights.

    Uses sequential subspace optimisation (Narkiss and Zibulevsky, 2005). Each round takes three
    search directions for the rare weights: the current weights, their last update, and the
    coordinate-wise Newton step. Each direction adds one value per row, so Newton's method fits
    their coefficients jointly with the embedded weights, as if they were three more features.
    """
    zero_columns = {"weight": lit(0.0), "change": lit(0.0)}
    terms_df = design.preparation.rare_terms().withColumns(zero_columns)
    layout = design.slots
    weights = np.zeros(layout.width)
    losses = []
    direction_indices = layout.n_numeric + np.arange(1, 4)
    shifted_slots = np.where(
        layout.of_term > layout.n_numeric, layout.of_term + 3, layout.of_term
    )
    extended_layout = WeightLayout(
        np.append(shifted_slots, direction_indices),
        layout.n_numeric + 3,
        layout.n_dense + 3,
    )

    with ExitStack() as exit_stack:
        for _ in range(_MAX_ROUNDS):
            directions_df = _replace_stored(
                _search_directions(design, weights, terms_df), exit_stack
            )
            projected_df = _project_onto_directions(design, directions_df)
            with cache_blocks(
                projected_df, design.preparation, extended_layout
            ) as subspace:
                initial_weights = np.insert(
                    weights, direction_indices[0], [1.0, 0.0, 0.0]
                )
                solution, round_losses = newton.minimise(
                    subspace.measure, extended_layout, tolerance, initial_weights
                )
            weights, points = np.delete(solution, direction_indices), col("points")
            weight = sum(
                points[i] * coef
                for i, coef in enumerate(solution[direction_indices].tolist())
            )
            terms_df = directions_df.withColumns(
                {"weight": weight, "change": weight - points[0]}
            )
            losses.append(round_losses[-1])
            if round_losses[0] - round_losses[-1] < tolerance or newton.has_converged(
                losses, tolerance
            ):
                return (
                    weights,
                    losses,
                    stored(terms_df.select(*_TERM_COLUMNS, "weight")),
                )
    raise PropensityError(f"The logistic fit did not converge in {_MAX_ROUNDS} rounds.")


def _search_directions(
    design: WideDesignMatrix, weights: np.ndarray, terms_df: DataFrame
) -> DataFrame:
    """Return each rare term's weight, last update and damped Newton step as ``points``."""
    points_df = terms_df.select("term_no", array("weight").alias("points"))
    sums_df = design.sum_by_term(
        [ObjectiveRequest(weights[None], 1, strict=True)], points_df
    ).drop("points")
    gradient = col("sums")[0]
    curvature = col("sums")[1]
    step = zeroifnull(
        try_divide(-gradient, curvature + F.abs(gradient) / _TRUST_RADIUS)
    )
    joined_df = terms_df.join(sums_df.hint("merge"), "term_no", "left")
    return joined_df.select(
        *_TERM_COLUMNS, array("weight", "change", step).alias("points")
    )


def _project_onto_directions(
    design: WideDesignMatrix, directions_df: DataFrame
) -> DataFrame:
    """Return the encoded rows with rare terms replaced by their projection onto each direction."""
    joined_df = design.with_points(directions_df.select("term_no", "points"))
    point_columns = [
        col(name) for name in joined_df.columns[len(design.rows.columns) :]
    ]
    projections = [
        sum(zeroifnull(points[i]) for points in point_columns).alias(f"along{i}")
        for i in range(3)
    ]
    names = encoded_names(design.preparation)
    n_numeric = design.slots.n_numeric
    rare_rows_df = joined_df.select(
        "label", *names[:n_numeric], *projections, *names[n_numeric:]
    )
    zero_columns = {f"along{i}": lit(0.0) for i in range(3)}
    return rare_rows_df.unionByName(design.common_rows().withColumns(zero_columns))


def _replace_stored(df: DataFrame, exit_stack: ExitStack) -> DataFrame:
    """Materialise ``df`` before deleting the previous scratch table, which it may depend on."""
    with exit_stack.pop_all():
        return stored(
            df, exit_stack.enter_context(scratch_folder(df.sparkSession, "weights"))
        )
