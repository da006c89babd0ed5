"""Nearest-centroid assignment for integer vectors, using distance bounds to skip full scans.

Each vector stores a lower bound on its distance to every centroid but its own (Hamerly, 2010).
When centroids move, that bound is usually reduced by the largest centroid shift. A tighter update
is possible because each cluster lies within a sphere, and a centroid moving past or away from it
approaches by less than the distance it moved. Computing this update reduces to a 2D problem; see
Rysavy and Hamerly, "Geometric methods to accelerate k-means algorithms" (2016).

Vectors are integers stored as doubles, and centroids are arbitrary-precision Python integers.
Arbitrary-precision arithmetic is used only for vectors whose result could be affected by rounding,
so an outlier does not slow down other rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

ASSIGNMENT_SCHEMA = (
    "vec_id long, vector array<double>, cluster int, distance long, upper double, lower double, "
    "scanned boolean"
)

# Relative tolerance applied to the bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-6
# Squared distances are exact in doubles when the two squared norms sum to less than this.
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_MATRIX_CELLS = 1 << 22


def centroid_shift_bounds(
    old: np.ndarray, new: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on how much closer each centroid has moved to each cluster.

    Entry ``[i, j]`` bounds the decrease in distance from centroid j to any vector in cluster i,
    which lies within ``radii[i]`` of ``old[i]``. In the plane through that centre and both
    positions of j, in units of half the shift, j moves from (0, 1) to (0, -1). Points with the same
    decrease in distance form a hyperbola, and the bound is the decrease whose asymptote is tangent
    to the cluster's circle.
    """
    bounds = np.zeros((len(old), len(old)))
    for j in np.flatnonzero((old != new).any(axis=1)):
        half_shift = (new[j] - old[j]).astype(float) / 2
        unit = np.linalg.norm(half_shift)
        from_start = (old - old[j]).astype(float)
        from_midpoint = (from_start - half_shift) / unit
        direction = half_shift / unit
        y = -from_midpoint @ direction
        radius = radii / unit
        x = np.linalg.norm(from_midpoint + np.outer(y, direction), axis=1)

        # If the circle is entirely on the far side, distances increase; use the hyperbola's vertex.
        height = np.where(y > radius, y - 1, y)
        sq_dist = np.where(x > radius, x**2 + height**2, 1.0)
        tangent = (
            x * radius - height * np.sqrt(np.maximum(sq_dist - radius**2, 0))
        ) / sq_dist
        shift_fraction = np.where(x > radius, tangent, np.clip(radius - y, 0, 1))
        bounds[:, j] = 2 * unit * (shift_fraction + _BOUND_TOLERANCE)
    return bounds


@dataclass(frozen=True)
class Assignment:
    """A k-means assignment step: ``centroids`` and per-cluster lower-bound decrements ``loosen``."""

    centroids: np.ndarray
    loosen: np.ndarray

    @classmethod
    def after_move(
        cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray
    ) -> "Assignment":
        """Build the next assignment step from the old and new centroids and the cluster radii."""
        dtype = float if np.abs([old, new]).max() < _EXACT_DOUBLE_LIMIT else object
        bounds = centroid_shift_bounds(old.astype(dtype), new.astype(dtype), radii)
        return cls(
            new, bounds.max(axis=1, where=~np.eye(len(old), dtype=bool), initial=0.0)
        )

    def apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Update each row's ``cluster`` and ``lower``, yielding ``ASSIGNMENT_SCHEMA`` batches."""
        n_rows = max(1, _MAX_MATRIX_CELLS // max(self.centroids.shape))
        for batch in batches:
            for start in range(0, len(batch), n_rows):
                yield self._assign(batch.slice(start, n_rows))

    def _assign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        cluster = batch["cluster"].to_numpy().copy()
        lower = batch["lower"].to_numpy() - self.loosen[cluster]
        assigned_centroids = self._rounded[cluster]
        assigned_sq_dist = _squared_lengths(vectors - assigned_centroids)

        # Ties also need a scan, because they are broken by the lowest centroid index.
        needs_scan = np.sqrt(assigned_sq_dist) >= lower * (1 - _BOUND_TOLERANCE)
        needs_scan |= (
            _squared_lengths(vectors) + _squared_lengths(assigned_centroids)
            >= _EXACT_DOUBLE_LIMIT
        )
        distance = integers(assigned_sq_dist)
        cluster[needs_scan], distance[needs_scan], lower[needs_scan] = self._scan(
            vectors[needs_scan]
        )
        return pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "cluster": cluster,
                "distance": pa.array(
                    np.where(distance < 2**63, distance, None), pa.int64()
                ),
                "upper": np.sqrt(distance.astype(float)),
                "lower": lower,
                "scanned": needs_scan,
            }
        )

    def _scan(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return nearest centroids, exact squared distances and lower bounds for other centroids."""
        sq_norm_sums = _squared_lengths(vectors)[:, None] + _squared_lengths(
            self._rounded
        )
        error_margin = np.where(
            sq_norm_sums < _EXACT_DOUBLE_LIMIT, 0, sq_norm_sums * _BOUND_TOLERANCE
        )
        lower_bounds = sq_norm_sums - 2 * (vectors @ self._rounded.T) - error_margin
        rows = np.arange(len(vectors))
        nearest = lower_bounds.argmin(axis=1)
        distance = integers(lower_bounds[rows, nearest])
        for row in np.flatnonzero(error_margin[rows, nearest]):
            exact = ((self.centroids - integers(vectors[row])) ** 2).sum(axis=1)
            nearest[row], distance[row], lower_bounds[row] = (
                exact.argmin(),
                exact.min(),
                exact,
            )
        lower_bounds[rows, nearest] = np.inf
        return nearest, distance, np.sqrt(lower_bounds.min(axis=1))

    @cached_property
    def _rounded(self) -> np.ndarray:
        return self.centroids.astype(float)


def integers(values: np.ndarray) -> np.ndarray:
    """Convert integer-valued doubles to arbitrary-precision Python integers."""
    return np.frompyfunc(int, 1, 1)(values)


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
