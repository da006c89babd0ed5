"""BPE merging of a text chunk's characters into vocabulary pieces, using a priority queue.

The queue holds every pair of adjacent symbols that forms a piece, ordered by descending score with
ties broken left to right. Each step merges the top pair, invalidates the two overlapping entries
and enqueues the pairs formed by the new symbol and its neighbours, until the queue is empty.
"""

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

from propensity.llm.arrays import Ragged

# Sentinel that sorts after every valid rank. Also marks a position with no symbol.
_NO_MERGE = (1 << 31) - 1
# Chunks up to this width use vectorized merging, unless there are too few to justify the overhead.
_MAX_WIDTH, _MIN_CHUNKS = 64, 8


class PieceMerger:
    """BPE merger for a vocabulary that maps each piece to its id and score.

    A symbol is a piece's id, or ``n_ids`` plus the code point of an out-of-vocabulary character.
    """

    def __init__(self, pieces: Mapping[str, tuple[int, float]], n_ids: int) -> None:
        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        self.n_ids = n_ids
        self.ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self.ranks = {
            piece: rank_by_score[score] for piece, (_, score) in pieces.items()
        }
        merges = sorted(
            (
                self.symbol(piece[:pos]) << 32 | self.symbol(piece[pos:]),
                rank,
                self.ids[piece],
            )
            for piece, rank in self.ranks.items()
            for pos in range(1, len(piece))
            if all(
                len(part) == 1 or part in pieces for part in (piece[:pos], piece[pos:])
            )
        )
        sentinel = (_NO_MERGE << 32 | _NO_MERGE, _NO_MERGE, _NO_MERGE)
        self.pairs, self.pair_ranks, self.pair_ids = np.array(
            [*merges, sentinel]
        ).T.copy()

    def symbol(self, text: str) -> int:
        """Return the symbol for a piece or any single character."""
        return self.ids[text] if text in self.ids else self.n_ids + ord(text)

    def merge(self, chunks: Sequence[str]) -> Ragged:
        """Return the fully merged symbols of each non-empty chunk."""
        indices_by_width = defaultdict(list)
        for i, chunk in enumerate(chunks):
            indices_by_width[1 << len(chunk).bit_length()].append(i)
        chunk_indices = [np.zeros(0, np.int64)]
        symbols = [np.zeros(0, np.int64)]
        for width, indices in indices_by_width.items():
            batch = [chunks[i] for i in indices]
            if width <= _MAX_WIDTH and len(batch) >= _MIN_CHUNKS:
                merged = self.merge_many(batch, width)
            else:
                rows = [self.merge_one(chunk) for chunk in batch]
                merged = Ragged.with_sizes(np.concatenate(rows), [*map(len, rows)])
            chunk_indices.append(np.repeat(indices, merged.sizes))
            symbols.append(merged.values)
        flat_indices = np.concatenate(chunk_indices)
        ordered_symbols = np.concatenate(symbols)[
            np.argsort(flat_indices, kind="stable")
        ]
        return Ragged.with_sizes(ordered_symbols, np.bincount(flat_indices))

    def merge_one(self, chunk: str) -> list[int]:
        """Return the fully merged symbols of a single chunk of any length."""
        return [
            self.symbol(chunk[start:end])
            for start, end in pairwise(self._boundaries(chunk))
        ]

    def split(self, chunk: str, width: int) -> list[str]:
        """Split a long chunk into parts of about ``width`` without changing its tokenization.

        The symbols match those of the whole chunk if and only if every adjacent pair is unchanged
        when re-merged in isolation. Each window is therefore merged and split shortly before its
        end, and the next window validates that split point, backtracking if it is invalid.
        """
        cached_boundaries = lru_cache(maxsize=64)(self._boundaries)
        # Each entry is (split point, start of the preceding symbol).
        split_points, end = [(0, 0)], width
        while split_points[-1][0] < len(chunk):
            start, prev_start = split_points[-1]
            offsets = cached_boundaries(chunk[start:end])
            if start - prev_start not in self._boundaries(
                chunk[prev_start : start + offsets[1]]
            ):
                split_points.pop()
                continue
            split_idx = (
                -1
                if end >= len(chunk)
                else bisect_left(offsets, offsets[-1] - width // 8)
            )
            split_points.append(
                (start + offsets[split_idx], start + offsets[split_idx - 1])
            )
            end = start + offsets[split_idx] + width
        return [chunk[start:end] for (start, _), (end, _) in pairwise(split_points)]

    def _boundaries(self, chunk: str) -> list[int]:
        """Return the symbol boundaries after merging, using a heap with lazy deletion."""
        size, heap = len(chunk), []
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def push_candidate(left: int) -> None:
            end = next_pos[next_pos[left]]
            if end <= size and (rank := self.ranks.get(chunk[left:end])) is not None:
                heapq.heappush(heap, (rank, left, end))

        for position in range(size):
            push_candidate(position)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = next_pos[left]
            if next_pos[right] == end:
                next_pos[left], next_pos[right], prev_pos[end] = end, right, left
                push_candidate(left)
                if left:
                    push_candidate(prev_pos[left])
        return [start for start, end in enumerate(next_pos) if start < end]

    def merge_many(self, chunks: Sequence[str], width: int) -> Ragged:
        """Merge a batch of chunks shorter than ``width``, applying one merge per chunk per step.

        A queue entry is encoded as ``rank * width + position`` and stored at its position, so
        stale entries are overwritten. The last position stays empty as a sentinel for both ends.
        """
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        unique_codes, inverse = np.unique(code_points, return_inverse=True)
        rows = np.arange(len(chunks))
        positions = np.arange(width)
        symbols = np.full((len(chunks), width), _NO_MERGE)
        is_filled = positions < np.array([*map(len, chunks)])[:, None]
        symbols[is_filled] = np.array(
            [self.symbol(chr(code)) for code in unique_codes]
        )[inverse]
        next_pos = np.tile(np.roll(positions, -1), (len(chunks), 1))
        prev_pos = np.tile(np.roll(positions, 1), (len(chunks), 1))
        ranks, merged_ids = self._merge_of(symbols, np.roll(symbols, -1, axis=1))
        queue = ranks * width + positions

        while len(rows):
            rank, left = np.divmod(queue[rows].min(axis=1), width)
            rows = rows[rank != _NO_MERGE]
            left = left[rank != _NO_MERGE]
            right = next_pos[rows, left]
            before = prev_pos[rows, left]
            after = next_pos[rows, right]
            symbols[rows, left], symbols[rows, right] = (
                merged_ids[rows, left],
                _NO_MERGE,
            )
            next_pos[rows, left], prev_pos[rows, after] = after, left
            queue[rows, right] = _NO_MERGE * width
            for i, j in ((before, left), (left, after)):
                rank, merged_ids[rows, i] = self._merge_of(
                    symbols[rows, i], symbols[rows, j]
                )
                queue[rows, i] = rank * width + i
        return Ragged.with_sizes(
            symbols[symbols != _NO_MERGE], (symbols != _NO_MERGE).sum(axis=1)
        )

    def _merge_of(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each pair's rank and merged piece id. The id is valid only if a merge exists."""
        key = left << 32 | right
        idx = np.searchsorted(self.pairs, key)
        return (
            np.where(self.pairs[idx] == key, self.pair_ranks[idx], _NO_MERGE),
            self.pair_ids[idx],
        )
