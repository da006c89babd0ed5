"""Executor-side functions for training weights stored in a table with one row per rare term.

The ``points`` column holds a term's weight at each evaluation point of a pass. Evaluation adds
``sums``: for each request, the gradient at every point, then the curvature where requested. Sums
for the embedded terms are carried in the same table, as a few long rows with negative term numbers.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from propensity.models.descent import StepWindow
from propensity.models.objective import (
    ObjectiveResult,
    ObjectiveRequest,
    WeightLayout,
    Sums,
    read_blocks,
    sum_blocks,
)

Batches = Iterator[pa.RecordBatch]

TERM_POINTS_SCHEMA = "term_no bigint, points array<double>"
TERM_SUMS_SCHEMA = f"{TERM_POINTS_SCHEMA}, sums array<double>"

_TASKS_PER_ROW = 64
# Small enough for the terms' weights across a whole step window to fit in the CPU cache.
_REPLAY_BATCH_SIZE = 256


class RunSegment(NamedTuple):
    """The segment of a training run covered by one pass. ``frozen`` terms are not updated."""

    stretch: StepWindow
    n_curved: int
    rate: float
    frozen: range


def reindex_rare_terms(
    terms: np.ndarray, slots: WeightLayout
) -> tuple[np.ndarray, np.ndarray, WeightLayout]:
    """Assign a batch's rare terms to the slots following the embedded terms.

    Returns the distinct terms, their new indices shaped like ``terms``, and the extended layout.
    A negative term number means the row has no rare level, and maps to 0.
    """
    unique_terms, inverse_indices = np.unique(terms[terms > 0], return_inverse=True)
    term_indices = np.zeros_like(terms)
    term_indices[terms > 0] = slots.width + inverse_indices
    term_slots = np.append(slots.of_term, slots.width + np.arange(len(unique_terms)))
    return unique_terms, term_indices, slots._replace(of_term=term_slots)


def measure_rows(
    batches: Batches,
    probes: Sequence[ObjectiveRequest],
    slots: WeightLayout,
    n_wide: int,
) -> Batches:
    """Yield partial sums for each batch's rare terms, then the sums for the embedded terms.

    Input rows must be encoded and end with one ``points`` column per wide feature.
    """
    embedded_sums = Sums(probes, slots)
    point_ends = np.cumsum([len(request.points) for request in probes])
    for batch in batches:
        columns = batch.columns
        terms = np.array(
            [values.to_numpy() for values in columns[-2 * n_wide : -n_wide]]
        )
        unique_terms, term_indices, extended_slots = reindex_rare_terms(terms, slots)
        row_points = np.concatenate(
            [_as_matrix(values, point_ends[-1]) for values in columns[-n_wide:]]
        )
        points = np.empty((len(unique_terms), point_ends[-1]))
        points[term_indices[terms > 0] - slots.width] = row_points

        requests = [
            request._replace(points=np.hstack([request.points, rare_points]))
            for request, rare_points in zip(probes, np.split(points.T, point_ends[:-1]))
        ]
        rows = pa.record_batch(
            [*columns[: -2 * n_wide], *term_indices], batch.schema.names[:-n_wide]
        )
        sums = embedded_sums.absorb(
            sum_blocks(read_blocks([rows], extended_slots), requests, extended_slots)
        )
        yield _build_term_batch(unique_terms, points=points, sums=sums.T)
    yield embedded_sums_batch(embedded_sums)


def embedded_sums_batch(sums: Sums) -> pa.RecordBatch:
    """Build a single-row batch holding this task's partial sums for the embedded terms."""
    row_key = -1 - TaskContext.get().partitionId() // _TASKS_PER_ROW
    return _build_term_batch(
        np.array([row_key]), points=np.empty((1, 0)), sums=sums.flat[None]
    )


def add_by_term(batches: Batches) -> Batches:
    """Aggregate rows sorted by term into one row per term, holding one batch in memory at a time."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch]).combine_chunks()
        sums = rows["sums"].chunk(0)
        is_new_term = np.diff(rows["term_no"], prepend=0) != 0
        lengths = sums.value_lengths().to_numpy()
        end_offsets = np.cumsum(lengths * is_new_term)
        output_indices = np.arange(lengths.sum()) + np.repeat(
            end_offsets - np.cumsum(lengths), lengths
        )
        totals = np.bincount(output_indices, sums.flatten().to_numpy())
        term_totals = pa.ListArray.from_arrays(
            np.append(0, end_offsets[is_new_term]), totals, sums.type
        )
        aggregated = rows.filter(is_new_term).set_column(
            2, rows.field("sums"), term_totals
        )
        yield from aggregated[:-1].to_batches()
        pending = aggregated[-1:].to_batches()
    yield from pending


def report(
    batches: Batches, legs: Sequence[RunSegment], n_rows: int, n_sums: int
) -> np.ndarray:
    """Return the ``n_sums`` embedded sums, followed by each segment's per-step replay statistics."""
    embedded_sums = np.zeros(n_sums)
    segment_stats = [np.zeros((3, len(segment.stretch.times))) for segment in legs]
    for batch in batches:
        is_rare = batch["term_no"].to_numpy() > 0
        embedded_sums += _as_matrix(batch["sums"].filter(~is_rare), n_sums).sum(axis=0)
        for _, replays in _iter_replays(batch.filter(is_rare), legs, n_rows):
            for total, (_, step_stats) in zip(segment_stats, replays):
                total += step_stats
    return np.concatenate([embedded_sums, *map(np.ravel, segment_stats)])


def weights_at(
    batches: Batches,
    legs: Sequence[RunSegment],
    n_rows: int,
    steps: Sequence[Sequence[int]],
) -> Batches:
    """Yield each rare term's replayed weights at the given steps of each segment, as ``points``."""
    step_offsets = [
        np.array(segment_steps, int) - segment.stretch.first
        for segment, segment_steps in zip(legs, steps)
    ]
    for batch in batches:
        for terms, replays in _iter_replays(batch, legs, n_rows):
            weights = [
                trajectory[offsets]
                for offsets, (trajectory, _) in zip(step_offsets, replays)
            ]
            yield _build_term_batch(terms, points=np.vstack(weights).T)


def _iter_replays(
    batch: pa.RecordBatch, legs: Sequence[RunSegment], n_rows: int
) -> Iterator[tuple]:
    """Yield small chunks of terms, each with an iterator over its per-segment replay results."""
    n_points = [len(segment.stretch.nodes) for segment in legs]
    point_ends = np.cumsum(n_points)
    sum_ends = np.cumsum([(n, segment.n_curved) for n, segment in zip(n_points, legs)])

    def replay_segments(chunk: pa.RecordBatch, terms: np.ndarray) -> Iterator[tuple]:
        points = np.split(_as_matrix(chunk["points"], point_ends[-1]).T, point_ends)
        means = np.split(_as_matrix(chunk["sums"], sum_ends[-1]).T / n_rows, sum_ends)
        for segment, eval_points, gradients, curvature in zip(
            legs, points, means[::2], means[1::2]
        ):
            empty_dense_curvature = np.zeros((segment.n_curved, 0, 0))
            result = ObjectiveResult(
                np.zeros(len(eval_points)), gradients, empty_dense_curvature, curvature
            )
            is_frozen = (terms >= segment.frozen.start) & (terms < segment.frozen.stop)
            yield segment.stretch.replay(eval_points, result, segment.rate * ~is_frozen)

    for start in range(0, len(batch), _REPLAY_BATCH_SIZE):
        chunk = batch.slice(start, _REPLAY_BATCH_SIZE)
        terms = chunk["term_no"].to_numpy()
        yield terms, replay_segments(chunk, terms)


def _as_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per non-null list."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def _build_term_batch(terms: np.ndarray, **matrices: np.ndarray) -> pa.RecordBatch:
    list_columns = {
        name: pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * matrix.shape[1], matrix.ravel()
        )
        for name, matrix in matrices.items()
    }
    return pa.record_batch({"term_no": terms, **list_columns})
