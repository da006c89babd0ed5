"""NumPy helpers for vectorised text processing in a task: ragged arrays and 64-bit hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def with_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: str = "u1") -> "Ragged":
        """Return a view of a non-null string or binary column as elements of type ``dtype``."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array containing the bytes of each row."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def edges(self) -> np.ndarray:
        """Return a mask of row boundaries over the offsets 0 to ``len(values)``, inclusive."""
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.bounds] = True
        return mask


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ... size - 1`` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def find_runs(mask: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets in ``mask.values`` of each row's runs of true values."""
    continues_run = ~mask.edges()
    continues_run[1:-1] &= mask.values[:-1] & mask.values[1:]
    starts = np.flatnonzero(mask.values & ~continues_run[:-1])
    ends = np.flatnonzero(mask.values & ~continues_run[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, mask.bounds)), ends


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_odd_uint64s(count: int) -> np.ndarray:
    """Generate a deterministic sequence of pseudorandom odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_words = (ends - starts + 7) >> 3
    offsets = 8 * concat_ranges(n_words)
    positions = np.repeat(starts, n_words) + offsets
    excess_bits = 8 * np.maximum(positions + 8 - np.repeat(ends, n_words), 0)
    word_hashes = mix64(
        (uint64_view[positions] << excess_bits.view(np.uint64))
        + offsets.view(np.uint64) * GOLDEN_GAMMA
    )
    sums = np.add.reduceat(word_hashes, np.cumsum(n_words) - n_words)
    return mix64(sums + (ends - starts).astype(np.uint64))


def iter_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary column at row boundaries into blocks of about ``block_bytes``."""
    block_ids = Ragged.from_arrow(column).bounds[:-1] // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    return (column[start:end] for start, end in pairwise([*starts, len(column)]))


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from the default 64 MB to 4 MB, unless explicitly configured.

    Spark and Python each hold several copies of a batch, so jobs that send text to Python call
    this first. Operators never modify the session configuration.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_blockwise(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` to a non-null string or binary column, one block at a time.

    Working memory scales with the block size or the longest row, excluding the Arrow batches
    themselves; see :func:`use_small_arrow_batches`.
    """

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_blocks(batch, block_bytes))

    # The kernels are deterministic. The UDF is marked nondeterministic only to stop the optimizer
    # from duplicating an expensive call in every expression that uses its result.
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()(column)
