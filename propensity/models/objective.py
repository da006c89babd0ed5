"""Logistic loss, gradient and Hessian, summed over the rows of one task.

A single scan evaluates many weight vectors at once using matrix products. The bias, the numeric
features and the frequent levels form a dense block. The remaining levels are handled by index, so
the work per row does not grow with the vocabulary.

Consecutive rows with the same label and levels form a *run*. The levels' contribution to scores,
gradients and Hessians is computed once per run; only numeric features are processed per row.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from propensity.functions.decisions import MAX_LOG_ODDS
from propensity.functions.metrics import PROBABILITY_EPSILON

# Small enough for a block and its intermediate results to fit in the CPU cache.
_BLOCK_ROWS = 2048
# The maximum loss for a negative and for a positive row, given probability clipping.
_LOSS_CAPS = (-math.log(1 - (1 - PROBABILITY_EPSILON)), -math.log(PROBABILITY_EPSILON))
# Above this score, a row's loss is close to its cap.
_NEAR_CAP_THRESHOLD = 30.0
# Limits the memory used by the per-step scores of near-cap rows.
_TRACE_BATCH_SIZE = 64
# Rows per logarithm, for the other rows. The product of their inverse probabilities stays finite.
_ROWS_PER_LOG = 16


class WeightLayout(NamedTuple):
    """Mapping from terms to weight vector slots. Term 0 is the bias; dense slots come first."""

    of_term: np.ndarray
    n_numeric: int
    n_dense: int

    @property
    def width(self) -> int:
        return len(self.of_term)

    def arrange(self, term_values: Sequence[float]) -> np.ndarray:
        """Reorder per-term values into slot order."""
        vector = np.empty(self.width)
        vector[self.of_term] = term_values
        return vector


class ObjectiveRequest(NamedTuple):
    """Weight vectors to evaluate, one per row. Hessians are computed for the first ``n_curved``.

    Minimisers set ``strict`` to get an uncapped loss and a Hessian precise enough to invert.
    Otherwise the Hessian only guides the search, and single precision is sufficient.

    If given, ``origin`` is first subtracted from the numeric features. With ``pairs``, levels
    outside the dense block get Hessian entries for every term they co-occur with.

    If the points lie on a path of ``n_steps``, ``to_steps`` interpolates values at the points to
    every step. Set ``knows_curvature`` to skip the dense Hessian when the solver already has it.
    """

    points: np.ndarray
    n_curved: int
    strict: bool = False
    origin: np.ndarray | None = None
    pairs: bool = False
    n_steps: int = 0
    to_steps: Callable[[np.ndarray], np.ndarray] | None = None
    knows_curvature: bool = False


class ObjectiveResult(NamedTuple):
    """Loss and derivatives at each requested point, averaged over the training rows.

    ``curvature`` is the full Hessian of the dense slots. For the other slots, ``rare_curvature``
    holds only the diagonal, or their full Hessian rows if the request sets ``pairs``.

    The cap makes a row's loss non-smooth, so it cannot be interpolated. On a path, near-cap rows
    are therefore counted in ``step_losses``, at every step, instead of in ``losses``.
    """

    losses: np.ndarray
    gradients: np.ndarray
    curvature: np.ndarray
    rare_curvature: np.ndarray
    step_losses: np.ndarray | float = 0.0


class RowBlock:
    """Encoded rows, negated where the label is 1 so that a higher score always means a higher loss.

    The batch holds the label, the scaled numeric features, and each categorical feature's term
    number (0 if the level has no term). ``numbers`` has shape (numeric features, rows).
    ``shared`` has shape (dense slots, runs), with zeros in the numeric slots.
    """

    def __init__(self, batch: pa.RecordBatch, slots: WeightLayout):
        labels, *columns = (values.to_numpy() for values in batch.columns)
        self.signs = 1.0 - 2.0 * labels
        self.numeric = slice(1, 1 + slots.n_numeric)
        self.loss_caps = np.take(_LOSS_CAPS, labels)
        self.numbers = (
            np.reshape(columns[: slots.n_numeric], (-1, len(labels))) * self.signs
        )

        keys = np.array([labels, *columns[slots.n_numeric :]], dtype=np.intp)
        is_run_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        self.starts = np.flatnonzero(is_run_start)
        self.run_of_row = np.cumsum(is_run_start) - 1
        terms = keys[1:, self.starts]
        signs = self.signs[self.starts]
        self.shared = np.zeros((slots.n_dense, len(signs)))
        self.shared[0] = signs

        features, runs = np.nonzero(terms)
        active_slots = slots.of_term[terms[features, runs]]
        is_dense = active_slots < slots.n_dense
        self.shared[active_slots[is_dense], runs[is_dense]] = signs[runs[is_dense]]
        self.rare_runs = runs[~is_dense]
        self.rare_slots = active_slots[~is_dense]
        self.rare_features, self.rare_signs = features[~is_dense], signs[self.rare_runs]

    def __len__(self) -> int:
        return len(self.signs)

    def dense(self) -> np.ndarray:
        """Expand the runs into a matrix of shape (dense slots, rows)."""
        dense = self.shared.take(self.run_of_row, axis=1)
        dense[self.numeric] = self.numbers
        return dense

    def add_to(self, sums: ObjectiveResult, request: ObjectiveRequest) -> None:
        """Add this block's loss, gradient and Hessian at each requested point to ``sums``."""
        numbers = self.numbers
        if request.origin is not None:
            numbers = numbers - np.outer(request.origin, self.signs)
        scores = self._scores(numbers, request.points)
        near_cap_rows = np.flatnonzero(scores.max(axis=0) > _NEAR_CAP_THRESHOLD)
        if request.n_steps:
            self._add_step_losses(scores, near_cap_rows, request, sums.step_losses)
        scores[:, near_cap_rows] = np.minimum(scores[:, near_cap_rows], MAX_LOG_ODDS)
        odds = np.exp(scores, out=scores)
        inverse_probs = odds + 1.0
        error_probs = np.divide(odds, inverse_probs, out=odds)
        if not request.n_steps:
            caps = np.inf if request.strict else self.loss_caps[near_cap_rows]
            sums.losses[:] += np.minimum(
                np.log(inverse_probs[:, near_cap_rows]), caps
            ).sum(axis=1)
        inverse_probs[:, near_cap_rows] = 1.0
        sums.losses[:] += _sum_of_logs(inverse_probs)

        self._add_rows(numbers, error_probs, sums.gradients)
        variances = error_probs[: request.n_curved] * (
            1.0 - error_probs[: request.n_curved]
        )
        self._add_curvature(numbers, variances, request, sums)

    def _add_step_losses(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        request: ObjectiveRequest,
        totals: np.ndarray,
    ) -> None:
        """Add the capped loss of ``rows`` at every step by interpolating their smooth scores."""
        for start in range(0, len(rows), _TRACE_BATCH_SIZE):
            batch_rows = rows[start : start + _TRACE_BATCH_SIZE]
            losses = np.logaddexp(0.0, request.to_steps(scores[:, batch_rows]))
            totals += np.minimum(losses, self.loss_caps[batch_rows]).sum(axis=1)

    def _add_curvature(
        self,
        numbers: np.ndarray,
        variances: np.ndarray,
        request: ObjectiveRequest,
        sums: ObjectiveResult,
    ) -> None:
        """Add each row's variance-weighted outer product to the Hessian at each point."""
        shared = self.shared if request.strict else self.shared.astype(np.float32)
        run_variances = self._sum_runs(variances)
        for i, hessian in enumerate(sums.curvature):
            scaled_shared = shared * np.sqrt(run_variances[i], dtype=shared.dtype)
            weighted = numbers * variances[i]
            moments = self._sum_runs(weighted)
            cross_terms = moments @ self.shared.T
            hessian += scaled_shared @ scaled_shared.T
            hessian[self.numeric] += cross_terms
            hessian[:, self.numeric] += cross_terms.T
            hessian[self.numeric, self.numeric] += weighted @ numbers.T
            if request.pairs:
                self._add_pairs(run_variances[i], moments, sums.rare_curvature[i])
        if not request.pairs:
            rare_variances = run_variances[:, self.rare_runs].T
            np.add.at(
                sums.rare_curvature.T, self.rare_slots - len(shared), rare_variances
            )

    def _add_pairs(
        self, variances: np.ndarray, moments: np.ndarray, rare_hessian: np.ndarray
    ) -> None:
        """Accumulate the Hessian entries between each run's rare levels and all of its terms."""
        hessian_rows = self.rare_slots - len(self.shared)
        rare_variances = variances[self.rare_runs]
        cross_terms = self.shared[:, self.rare_runs] * rare_variances
        cross_terms[self.numeric] = moments[:, self.rare_runs]
        np.add.at(
            rare_hessian[:, : len(self.shared)],
            hessian_rows,
            (cross_terms * self.rare_signs).T,
        )
        for feature in np.unique(self.rare_features):
            slot_by_run = np.zeros(len(variances), np.intp)
            feature_mask = self.rare_features == feature
            slot_by_run[self.rare_runs[feature_mask]] = self.rare_slots[feature_mask]
            paired_slots = slot_by_run[self.rare_runs]
            np.add.at(
                rare_hessian,
                (hessian_rows, paired_slots),
                rare_variances * (paired_slots > 0),
            )

    def _scores(self, numbers: np.ndarray, points: np.ndarray) -> np.ndarray:
        run_scores = points[:, : len(self.shared)] @ self.shared
        np.add.at(
            run_scores.T,
            self.rare_runs,
            (points[:, self.rare_slots] * self.rare_signs).T,
        )
        scores = points[:, self.numeric] @ numbers
        scores += run_scores.take(self.run_of_row, axis=1)
        return scores

    def _add_rows(
        self, numbers: np.ndarray, row_weights: np.ndarray, totals: np.ndarray
    ) -> None:
        """Add the weighted sum of the rows to each point's totals."""
        run_weights = self._sum_runs(row_weights)
        totals[:, : len(self.shared)] += run_weights @ self.shared.T
        totals[:, self.numeric] += row_weights @ numbers.T
        np.add.at(
            totals.T,
            self.rare_slots,
            (run_weights[:, self.rare_runs] * self.rare_signs).T,
        )

    def _sum_runs(self, row_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(row_values, self.starts, axis=1)


def _sum_of_logs(values: np.ndarray) -> np.ndarray:
    """Sum the logs along axis 1 as logs of products, since multiplying is far cheaper than log."""
    full_chunks, remainder = np.hsplit(
        values, [values.shape[1] // _ROWS_PER_LOG * _ROWS_PER_LOG]
    )
    products = full_chunks.reshape(len(values), _ROWS_PER_LOG, -1).prod(axis=1)
    return np.log(products).sum(axis=1) + np.log(remainder.prod(axis=1))


def read_blocks(
    batches: Iterable[pa.RecordBatch], slots: WeightLayout
) -> Iterator[RowBlock]:
    """Lazily convert batches of encoded rows to row blocks."""
    return (RowBlock(rows, slots) for rows in _slice_batches(batches))


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each block of encoded rows to one compressed Arrow IPC value."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for rows in _slice_batches(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise blocks written by :func:`pack`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer(), options=options)


def pack_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`pack` by the group number in the last column, so no block spans two groups."""
    for batch in filter(len, batches):
        group_col = batch.schema.names[-1]
        groups = batch[group_col].to_numpy()
        rows = batch.drop_columns(group_col)
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
        ):
            for block in pack([rows[start:end]]):
                yield block.append_column(
                    group_col, batch[group_col][start : start + 1]
                )


class Recoding(NamedTuple):
    """Per-column encoding of packed raw rows: a center and scale, or a level-code-to-term map."""

    scales: dict[str, tuple[float, float]]
    terms: dict[str, np.ndarray]

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deserialise and encode the rows, imputing missing (NaN) values with the center."""
        for batch in unpack(batches):
            columns = {"label": batch["label"]}
            for name, (center, scale) in self.scales.items():
                values = batch[name].to_numpy()
                columns[name] = np.where(
                    np.isnan(values), 0.0, (values - center) / scale
                )
            for name, terms in self.terms.items():
                columns[name] = terms.take(batch[name].to_numpy())
            yield pa.record_batch(columns)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


class Sums:
    """A row count and per-request running sums, in one ``flat`` array for summing across tasks."""

    def __init__(self, probes: Sequence[ObjectiveRequest], slots: WeightLayout):
        self._probes = probes
        n_rare = slots.width - slots.n_dense
        shapes = [
            shape
            for request in probes
            for shape in ObjectiveResult(
                losses=(len(request.points),),
                gradients=(len(request.points), slots.width),
                curvature=(
                    0 if request.knows_curvature else request.n_curved,
                    *[slots.n_dense] * 2,
                ),
                rare_curvature=(
                    request.n_curved,
                    n_rare,
                    *([slots.width] if request.pairs else []),
                ),
                step_losses=(request.n_steps,),
            )
        ]
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        self.flat = np.zeros(end_offsets[-1] + 1)
        *parts, self._n_rows = np.split(self.flat, end_offsets)
        views = (part.reshape(shape) for part, shape in zip(parts, shapes))
        self._sums = [
            ObjectiveResult(*islice(views, len(ObjectiveResult._fields)))
            for _ in probes
        ]

    def add(self, block: RowBlock) -> None:
        for request, sums in zip(self._probes, self._sums):
            block.add_to(sums, request)
        self._n_rows += len(block)

    def absorb(self, other: "Sums") -> np.ndarray:
        """Merge sums from a wider layout and return the extra slots' gradients and curvature."""
        extra_slot_sums = []
        for sums, other_sums in zip(self._sums, other._sums):
            for total, other_total in zip(sums, other_sums):
                total += other_total[..., : total.shape[-1]]
            extra_slot_sums.append(other_sums.gradients[:, sums.gradients.shape[1] :])
            extra_slot_sums.append(
                other_sums.rare_curvature[:, sums.rare_curvature.shape[1] :]
            )
        self._n_rows += other._n_rows
        return np.vstack(extra_slot_sums)

    def measurements(self) -> list[ObjectiveResult]:
        """Return the sums divided by the row count, one result per request."""
        return [
            ObjectiveResult(*(total / self._n_rows for total in sums))
            for sums in self._sums
        ]


def sum_blocks(
    blocks: Iterable[RowBlock], probes: Sequence[ObjectiveRequest], slots: WeightLayout
) -> Sums:
    """Accumulate the objective sums for every request over all blocks."""
    sums = Sums(probes, slots)
    for block in blocks:
        sums.add(block)
    return sums
