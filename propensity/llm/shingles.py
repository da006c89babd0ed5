"""Task-local construction, sketching and exact comparison of shingle sets."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensity.llm.arrays import (
    Ragged,
    find_runs,
    hash_spans,
    mix64,
    concat_ranges,
    random_odd_uint64s,
)
from propensity.llm.components import to_star_edges
from propensity.llm.documents import WHITE_SPACE

SKETCH_TYPE = "n_shingles long, set_digest binary, bands array<long>"
SHINGLE_COUNT_SCHEMA = "slice long, shingle binary, doc_id binary, n binary"

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_EMPTY_BIN = np.iinfo(np.uint64).max
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold and LSH settings for candidate generation.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the default bands, the probability that a pair shares
    no band is 5e-6 at the threshold and 5e-8 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 32
    band_width: int = 4

    def sets_of(self, column: pa.Array) -> Ragged:
        """Return the distinct shingles of each text as sorted 64-bit hashes.

        Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than one
        shingle yields a single shingle, and a text with no words yields none.
        """
        texts = Ragged.from_arrow(pc.ascii_lower(column))
        starts, ends = find_runs(Ragged(_IS_WORD_BYTE[texts.values], texts.bounds))
        # Zero-pad each text so its last shingles do not include words from the next text.
        pad_indices = np.repeat(starts.bounds[1:], self.shingle_words)
        word_hashes = np.insert(
            hash_spans(texts.values, starts.values, ends), pad_indices, 0
        )
        n_windows = len(word_hashes) - self.shingle_words + 1
        weights = enumerate(random_odd_uint64s(self.shingle_words))
        window_hashes = sum(
            word_hashes[i : i + n_windows] * weight for i, weight in weights
        )

        counts = np.maximum(starts.sizes - self.shingle_words + 1, starts.sizes > 0)
        text_offsets = starts.bounds[:-1] + self.shingle_words * np.arange(len(texts))
        window_indices = np.repeat(text_offsets, counts) + concat_ranges(counts)
        return _deduplicate_per_row(
            Ragged.with_sizes(mix64(window_hashes[window_indices]), counts)
        )

    def shingles_of(self, column: pa.Array) -> pa.Array:
        """Return the result of ``sets_of`` as an Arrow list array."""
        sets = self.sets_of(column)
        return pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.values.view(np.int64)
        )

    def sketches_of(self, column: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set digest and LSH band keys."""
        sets = self.sets_of(column)
        n_bins = self.n_bands * self.band_width
        weighted_bins = mix64(
            fast_similarity_sketch(sets, n_bins)
        ) * random_odd_uint64s(n_bins)
        band_keys = (
            weighted_bins.reshape(-1, self.band_width).sum(axis=1).view(np.int64)
        )
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * self.n_bands
        digests = pa.array(
            [hashlib.sha256(row).digest()[:16] for row in sets], pa.binary()
        )
        fields = [sets.sizes, digests, pa.ListArray.from_arrays(offsets, band_keys)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "set_digest", "bands"])

    def link(self, tile: pa.Table) -> pa.Table:
        """Return a minimal edge set connecting a tile's near duplicates, using exact Jaccard."""
        sets = _as_sets(tile["shingles"].combine_chunks())
        intersection = intersection_sizes(sets)
        union = sets.sizes[:, None] + sets.sizes - intersection
        left, right = np.nonzero(np.triu(100 * intersection >= self.percent * union, 1))
        nodes = tile["node"].to_numpy()
        return to_star_edges(nodes[left], nodes[right])


def fast_similarity_sketch(sets: Ragged, n_bins: int) -> np.ndarray:
    """Compute the sketch from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the first round that hits it. After ``n_bins`` rounds, each further round assigns all elements
    to one bin in turn, so every bin of a non-empty set is filled within ``2 * n_bins`` rounds.
    A set is skipped once its bins are full, which takes ``O(size + n_bins log n_bins)`` expected
    time. The probability that two sketches match in a bin equals the sets' Jaccard similarity, and
    the number of matching bins satisfies Chernoff bounds.
    """
    sketch = np.full((len(sets), n_bins), _EMPTY_BIN)
    elements, set_ids = sets.values, sets.owners()
    has_empty_bins = sets.sizes > 0
    for round_no, seed in enumerate(random_odd_uint64s(2 * n_bins)):
        if not len(elements):
            break
        hashes = mix64(elements + seed)
        if round_no < n_bins:
            bins = ((hashes >> 40) * n_bins >> 24).view(np.int64)
        else:
            bins = round_no - n_bins
        values = (hashes & (1 << 40) - 1) | round_no << 40
        np.minimum.at(sketch.reshape(-1), set_ids * n_bins + bins, values)
        has_empty_bins[has_empty_bins] = (
            sketch[has_empty_bins].max(axis=1) == _EMPTY_BIN
        )
        is_active = has_empty_bins[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketch


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets via indicator matrix products."""
    _, inverse, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    rows = sets.owners()[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    n_columns = np.count_nonzero(counts > 1)
    block_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, block_size):
        indicator = np.zeros(
            (len(sets), min(block_size, n_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + block_size)
        indicator[rows[in_block], columns[in_block] - start] = 1
        intersections += (indicator @ indicator.T).astype(np.int64)
    return intersections


def count_shingles(
    batches: Iterator[pa.RecordBatch], n_slices: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch shingle counts, packed into one row per hash range (``slice``).

    Each distinct shingle is emitted with its count and the id of one document that contains it.
    """
    for batch in batches:
        sets = _as_sets(batch["shingles"])
        shingles, first_idx, counts = np.unique(
            sets.values, return_index=True, return_counts=True
        )
        slices, sizes = np.unique(
            ((shingles >> 33) + 2**30) * n_slices >> 31, return_counts=True
        )
        doc_ids = batch["doc_id"].to_numpy()[sets.owners()[first_idx]]
        packed = (
            Ragged.with_sizes(arr, sizes).to_arrow()
            for arr in (shingles, doc_ids, counts)
        )
        yield pa.record_batch([slices, *packed], ["slice", "shingle", "doc_id", "n"])


def count_unshared(tallies: pa.Table) -> pa.Table:
    """Count the shingles unique to each document, given all partial counts for one slice."""
    shingles, doc_ids, counts = (
        Ragged.from_arrow(tallies[name].combine_chunks(), "i8").values
        for name in ("shingle", "doc_id", "n")
    )
    _, first_idx, n_batches = np.unique(shingles, return_index=True, return_counts=True)
    unshared_idx = first_idx[(n_batches == 1) & (counts[first_idx] == 1)]
    return pa.table(
        [*np.unique(doc_ids[unshared_idx], return_counts=True)], ["doc_id", "n"]
    )


def _as_sets(shingles: pa.ListArray) -> Ragged:
    return Ragged.with_sizes(
        shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
    )


def _deduplicate_per_row(rows: Ragged) -> Ragged:
    for row in rows:
        row.sort()
    first_idx = np.flatnonzero(
        rows.edges()[:-1] | (rows.values != np.roll(rows.values, 1))
    )
    return Ragged(rows.values[first_idx], np.searchsorted(first_idx, rows.bounds))
