"""Document fingerprints based on locally consistent parsing.

Texts are parsed bottom-up. Each round merges runs of identical symbols, splits the result into
blocks at landmarks chosen by deterministic coin tossing (Cole and Vishkin, 1986; Mehlhorn, Sundar
and Uhrig, 1997), and hashes each block's symbols. A landmark depends on only a few neighbours, so
identical substrings share their interior phrases regardless of position. The root phrase's hash
identifies the whole text. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    lit,
    regexp_extract_all,
    when,
    zip_with,
)

from propensity.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    apply_blockwise,
    mix64,
    concat_ranges,
    random_odd_uint64s,
)
from propensity.llm.documents import bind_once, sanitise_text

# Shorter phrases are syllable-sized and common to unrelated texts in the same language.
MIN_PHRASE_BYTES = 6

_N_SLOTS = 64
_EMPTY_SLOT = "0000"
_FINGERPRINT_PART_PATTERN = "^.{16}|.{4}"
# Four rounds reduce 64-bit hashes to six labels, with a local maximum at least every 11 symbols.
_N_COIN_TOSS_ROUNDS = 4
_POSITION_WEIGHTS = random_odd_uint64s(16)
_BLOCK_BYTES = 1 << 18
# The lowest levels are parsed in windows of this size, leaving about one symbol per 70 bytes.
WINDOW_BYTES = 1 << 19
_WINDOWED_ROUNDS = 4
_PHRASE_TYPE = "array<struct<level:int,start:long,length:long,name:long>>"


@dataclass(frozen=True)
class _Level:
    """One parse level: the concatenated symbols of a batch of texts and their byte offsets."""

    names: np.ndarray
    bounds: np.ndarray
    opens_text: np.ndarray
    is_new: np.ndarray

    @classmethod
    def end_to_end(cls, chunks: list["_Level"]) -> "_Level":
        """Concatenate consecutive chunks into a single level."""
        if len(chunks) == 1:
            return chunks[0]
        columns = (
            (chunk.names, chunk.bounds[:-1], chunk.opens_text, chunk.is_new)
            for chunk in chunks
        )
        names, starts, is_text_start, is_new = map(np.concatenate, zip(*columns))
        return cls(
            names, np.append(starts, chunks[-1].bounds[-1]), is_text_start, is_new
        )

    def __getitem__(self, key: slice) -> "_Level":
        start, end, _ = key.indices(len(self.names))
        bounds = self.bounds[start : end + 1]
        return _Level(self.names[key], bounds, self.opens_text[key], self.is_new[key])

    def starts_afresh(self) -> np.ndarray:
        """Return a mask of symbols with no left neighbour: the first of the level or of a text."""
        return np.concatenate([[True], self.opens_text[1:]])[: len(self.names)]

    def regrouped(
        self, group_starts: np.ndarray, sizes: np.ndarray, names: np.ndarray
    ) -> "_Level":
        """Build the parent level by merging ``sizes`` symbols from each group start into one."""
        bounds = np.append(self.bounds[group_starts], self.bounds[-1])
        return _Level(names, bounds, self.opens_text[group_starts], sizes > 1)

    def new_phrases(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and hash of newly formed phrases of at least ``min_bytes``."""
        lengths = np.diff(self.bounds)
        indices = np.flatnonzero(self.is_new & (lengths >= min_bytes))
        return self.bounds[indices], lengths[indices], self.names[indices]


def fingerprint(text: Column | str = "text") -> Column:
    """Return 272 hex digits: the text's root hash, then a 64-slot MinHash sketch of its phrases.

    The result depends only on the full text, so duplicate rows get the same fingerprint and empty
    input returns no rows. Null is treated as empty text, whose fingerprint is all zeros. For a
    long text, a task needs about five times the text's size in memory.
    """
    return apply_blockwise(fingerprints_of, sanitise_text(text), "string", _BLOCK_BYTES)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint parts, ignoring slots that are empty in both.

    This estimates the Jaccard similarity of the texts' phrases. It is 1 only for identical
    fingerprints, and null if either is null.
    """

    def parts_match(left_part: Column, right_part: Column) -> Column:
        return when(
            (left_part != _EMPTY_SLOT) | (right_part != _EMPTY_SLOT),
            left_part == right_part,
        )

    parts = [
        regexp_extract_all(side, lit(_FINGERPRINT_PART_PATTERN), 0)
        for side in (left, right)
    ]
    return bind_once(
        array_compact(zip_with(*parts, parts_match)),
        lambda matches: array_size(array_remove(matches, False)) / array_size(matches),
    )


def extract_phrases(
    text: Column | str = "text", min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Extract phrases as ``(level, start, length, name)``, using zero-based UTF-8 byte offsets.

    ``name`` is the phrase's content hash, so joining on it locates shared passages. Null or empty
    texts have no phrases.
    """
    return apply_blockwise(
        lambda texts: extract_phrases_arrow(texts, min_bytes),
        sanitise_text(text),
        _PHRASE_TYPE,
        _BLOCK_BYTES,
    )


def fingerprints_of(column: pa.Array) -> pa.Array:
    """Compute each text's fingerprint. Each slot stores 16 bits of its minimum phrase hash."""
    texts = Ragged.from_arrow(column)
    empty_sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full((len(texts), _N_SLOTS), empty_sentinel)
    for _, level in _parse_levels(texts):
        starts, _, hashes = level.new_phrases(MIN_PHRASE_BYTES)
        text_indices = Ragged(starts, np.searchsorted(starts, texts.bounds)).owners()
        slots = text_indices * _N_SLOTS + (hashes % _N_SLOTS).astype(np.int64)
        np.minimum.at(min_hashes.reshape(-1), slots, hashes)

    root_hashes = np.zeros((len(texts), 1), ">u8")
    root_hashes[texts.sizes > 0, 0] = mix64(level.names + GOLDEN_GAMMA)
    sketch = np.where(
        min_hashes == empty_sentinel, 0, (min_hashes // _N_SLOTS) % 0xFFFF + 1
    ).astype(">u2")
    packed = np.hstack([root_hashes.view(np.uint8), sketch.view(np.uint8)])
    return pa.array([row.tobytes().hex() for row in packed], pa.string())


def extract_phrases_arrow(column: pa.Array, min_bytes: int) -> pa.Array:
    """Return the list of phrases for each text, sorted by start offset and then level."""
    texts = Ragged.from_arrow(column)
    level_indices, by_level = zip(
        *((i, level.new_phrases(min_bytes)) for i, level in _parse_levels(texts))
    )
    levels = np.repeat(
        np.array(level_indices, np.int32), [len(phrases[0]) for phrases in by_level]
    )
    starts, lengths, hashes = map(np.concatenate, zip(*by_level))
    order = np.argsort(starts, kind="stable")
    by_text = Ragged(starts[order], np.searchsorted(starts[order], texts.bounds))
    fields = {
        "level": levels[order],
        "start": by_text.values - texts.bounds[by_text.owners()],
        "length": lengths[order],
        "name": hashes[order].view(np.int64),
    }
    phrase_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(by_text.bounds.astype(np.int32), phrase_structs)


def _parse_levels(texts: Ragged) -> Iterator[tuple[int, _Level]]:
    """Yield ``(level_index, level)`` for every parse level above the raw bytes.

    The lowest levels are yielded in chunks, one per window. In the final level, each non-empty
    text is a single symbol.
    """
    stages = [
        stage() for _ in range(_WINDOWED_ROUNDS) for stage in (_RunStage, _BlockStage)
    ]
    n_bytes = len(texts.values)
    is_text_start = texts.edges()
    parsed_windows = []
    for start in range(0, max(n_bytes, 1), WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, n_bytes)
        symbols = texts.values[start:end].astype(np.uint64)
        is_new = np.zeros(end - start, bool)
        level = _Level(
            symbols, np.arange(start, end + 1), is_text_start[start:end], is_new
        )
        for level_index, stage in enumerate(stages):
            yield level_index, (level := stage.feed(level, end == n_bytes))
        parsed_windows.append(level)

    level = _Level.end_to_end(parsed_windows)
    for level_index in count(len(stages), 2):
        yield level_index, (level := _merge_runs(level)[0])
        if level.opens_text.all():
            return
        yield level_index + 1, (level := _merge_blocks(level))


class _RunStage:
    """Streaming stage that merges runs one window at a time.

    The last run may continue in the next window, so its symbol and length are buffered.
    """

    def __init__(self) -> None:
        self.held, self.n_repeats = [], 0

    def feed(self, window: _Level, is_last: bool) -> _Level:
        level = _Level.end_to_end([*self.held, window])
        merged, run_lengths = _merge_runs(level, self.n_repeats)
        if is_last or not len(run_lengths):
            return merged
        last_run = merged[-1:]
        self.held = [
            _Level(
                level.names[-1:], last_run.bounds, last_run.opens_text, last_run.is_new
            )
        ]
        self.n_repeats = run_lengths[-1] - 1
        return merged[:-1]


class _BlockStage:
    """Streaming stage that merges blocks one window at a time.

    The last block is buffered, along with the preceding symbols that determine its boundary.
    """

    def __init__(self) -> None:
        self.held, self.next_byte = [], 0

    def feed(self, window: _Level, is_last: bool) -> _Level:
        level = _Level.end_to_end([*self.held, window])
        merged = _merge_blocks(level)
        merged = merged[np.searchsorted(merged.bounds, self.next_byte) :]
        if is_last or not len(merged.names):
            return merged
        self.next_byte = merged.bounds[-2]
        self.held = [
            level[
                max(
                    np.searchsorted(level.bounds, self.next_byte)
                    - _N_COIN_TOSS_ROUNDS
                    - 1,
                    0,
                ) :
            ]
        ]
        return merged[:-1]


def _merge_runs(level: _Level, n_repeats: int = 0) -> tuple[_Level, np.ndarray]:
    """Run-length encode a level so that adjacent symbols differ, as coin tossing requires.

    Returns the merged level and the run lengths. ``n_repeats`` is the number of additional
    occurrences of the first symbol, carried over from earlier windows.
    """
    run_starts = np.flatnonzero(
        level.starts_afresh() | (level.names != np.roll(level.names, 1))
    )
    run_lengths = np.diff(run_starts, append=len(level.names))
    run_lengths[:1] += n_repeats
    hashes = level.names[run_starts]
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = mix64(
        mix64(hashes[runs]) + run_lengths[runs].astype(np.uint64) * GOLDEN_GAMMA
    )
    return level.regrouped(run_starts, run_lengths, hashes), run_lengths


def _merge_blocks(level: _Level) -> _Level:
    """Merge symbols into blocks, splitting each text at local maxima of the coin-toss labels."""
    labels = level.names
    is_start = level.starts_afresh()
    for _ in range(_N_COIN_TOSS_ROUNDS):
        labels = _coin_toss_round(labels, is_start)
    is_peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    block_starts = np.flatnonzero(
        is_start | (is_peak & ~np.roll(is_start, 1) & ~np.roll(is_start, -1))
    )
    sizes = np.diff(block_starts, append=len(labels))
    hashes = mix64(
        np.add.reduceat(
            (level.names + GOLDEN_GAMMA) * _POSITION_WEIGHTS[concat_ranges(sizes)],
            block_starts,
        )
    )
    return level.regrouped(
        block_starts, sizes, np.where(sizes > 1, hashes, level.names[block_starts])
    )


def _coin_toss_round(labels: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit that differs from its left neighbour.

    Adjacent labels remain distinct.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[is_text_start] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
