"""Prune pairs of shingle sets using compact bitmaps, with no false negatives.

Each bit holds the parity of the shingles that hash to it. Shared shingles cancel out, so the
Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
(Sandes, Teodoro and Melo, "Bitmap filter", 2020). A bitmap uses 2 to 4 bits per shingle, compared
with 64 for the full set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from propensity.llm.arrays import Ragged
from propensity.llm.components import to_star_edges

BITMAP_SCHEMA = "doc_id long, n_shingles long, bitmap binary"

_PAIRS_PER_BATCH = 1 << 16


def parity_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert rows of ``doc_id`` and ``shingles`` to bitmaps whose length is a power of two."""
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
        n_bits = np.maximum(2 << np.frexp(sizes - 1)[1].astype(np.int64), 64)
        bit_idx = batch["shingles"].flatten().to_numpy() % np.repeat(n_bits, sizes)
        bit_idx += np.repeat(np.cumsum(n_bits) - n_bits, sizes)
        packed = np.zeros(n_bits.sum() // 8, np.uint8)
        np.bitwise_xor.at(packed, bit_idx >> 3, (1 << (bit_idx & 7)).astype(np.uint8))
        bitmaps = Ragged.with_sizes(packed, n_bits // 8).to_arrow()
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "bitmap": bitmaps}
        )


def find_candidate_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the pairs in a tile that may reach ``percent`` similarity.

    Each pair has one document from the tile's ``low`` block and one from its ``high`` block.
    Pairs already in the same component (equal ``node``) are skipped.
    """
    ids, nodes, sizes, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "node", "n_shingles", "block")
    )
    bitmaps = Ragged.from_arrow(tile["bitmap"].combine_chunks(), "u8")
    rows, widths = list(bitmaps), bitmaps.sizes
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    edges = to_star_edges(ids[:0], ids[:0])
    for left_block, right_block in {(low, high), (high, low)}:
        for width in np.unique(widths[blocks == left_block]):
            left = np.flatnonzero((blocks == left_block) & (widths == width))
            size_mask = (widths >= width) & (percent * sizes <= 100 * sizes[left].max())
            if not len(right := np.flatnonzero((blocks == right_block) & size_mask)):
                continue
            folded = _fold_bitmaps([rows[i] for i in right], width)
            for batch in np.array_split(
                left, 1 + len(left) * len(right) // _PAIRS_PER_BATCH
            ):
                dist = _hamming_distances(
                    _fold_bitmaps([rows[i] for i in batch], width), folded
                )
                max_dist = (
                    (100 - percent)
                    * (sizes[batch, None] + sizes[right])
                    // (100 + percent)
                )
                batch_idx, right_idx = np.nonzero(
                    (dist <= max_dist) & (nodes[batch, None] != nodes[right])
                )
                if len(batch_idx):
                    endpoints = zip(
                        edges, (ids[batch[batch_idx]], ids[right[right_idx]])
                    )
                    edges = to_star_edges(
                        *(np.append(existing, new) for existing, new in endpoints)
                    )
    return edges


def _fold_bitmaps(bitmaps: list[np.ndarray], width: int) -> np.ndarray:
    """XOR-fold each bitmap to ``width`` words and return one column per bitmap.

    Folding is equivalent to building the bitmap from its set at that width.
    """
    folded = [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
    return np.array(folded, np.uint64).reshape(-1, width).T.copy()


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.zeros((left.shape[1], right.shape[1]), np.int32)
    for left_words, right_words in zip(left, right):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
