"""Hashed word features.

A word is a lowercased run of letters and digits. Both the full word and its short prefixes are
hashed, so inflections of the same stem share features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from propensity.llm.arrays import (
    Ragged,
    find_runs,
    hash_spans,
    iter_blocks,
    mix64,
    random_odd_uint64s,
)

STEM_LENGTHS = (4, 5, 6, 7)
N_FORMS = 1 + len(STEM_LENGTHS)


@dataclass(frozen=True)
class Words:
    """Texts encoded as rows of indices into ``forms``, which holds each distinct word's hashes."""

    texts: Ragged
    forms: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        """Extract and hash the words in a block of texts."""
        texts = Ragged.from_arrow(pc.utf8_lower(column))
        data = texts.values
        byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<U1")
        in_word = Ragged(
            np.strings.isalnum(chars), np.searchsorted(byte_offsets, texts.bounds)
        )
        starts, ends = find_runs(in_word)

        word_hashes = hash_spans(data, byte_offsets[starts.values], byte_offsets[ends])
        word_ids, unique_idx = _factorize(word_hashes)
        start = starts.values[unique_idx]
        end = ends[unique_idx]
        stems = [
            hash_spans(
                data, byte_offsets[start], byte_offsets[np.minimum(start + length, end)]
            )
            for length in STEM_LENGTHS
        ]
        forms = np.column_stack([word_hashes[unique_idx], *stems]) * random_odd_uint64s(
            N_FORMS
        )
        return cls(Ragged(word_ids, starts.bounds), mix64(forms))

    @classmethod
    def of_sample(cls, texts: Sequence[str] | pa.ChunkedArray) -> "Words":
        """Extract and hash words block by block to save memory. Requires at least one text."""
        chunks = (
            texts.chunks if isinstance(texts, pa.ChunkedArray) else [pa.array(texts)]
        )
        forms = np.zeros((0, N_FORMS), np.uint64)
        word_ids = []
        sizes = []
        for block in (
            cls.of(block) for chunk in chunks for block in iter_blocks(chunk)
        ):
            local_ids = pc.index_in(forms[:, 0], pa.array(block.forms[:, 0]))
            global_ids = np.full(len(block.forms), -1, np.int32)
            global_ids[local_ids.drop_null()] = np.flatnonzero(local_ids.is_valid())
            is_new = global_ids < 0
            global_ids[is_new] = len(forms) + np.arange(is_new.sum())
            forms = np.concatenate([forms, block.forms[is_new]])
            word_ids.append(global_ids[block.texts.values])
            sizes.append(block.texts.sizes)
        return cls(
            Ragged.with_sizes(np.concatenate(word_ids), np.concatenate(sizes)), forms
        )

    def forms_in_at_least(self, min_doc_freq: int) -> np.ndarray:
        """Return the sorted hashes of word forms that occur in at least ``min_doc_freq`` texts."""
        hashes = np.sort(self.forms, axis=None)
        hashes = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
        form_ids_by_word = np.searchsorted(hashes, self.forms).astype(np.int32)
        doc_freq = np.zeros(len(hashes), np.int32)
        for text in self.texts:
            # NumPy increments a repeated index only once, so each form counts once per text.
            doc_freq[form_ids_by_word[text]] += 1
        return hashes[doc_freq >= min_doc_freq]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's zero-based dictionary code and the index of one occurrence per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(values))
    return codes, positions
