import random
import tracemalloc
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from propensity.llm import fingerprints
from propensity.llm.arrays import GOLDEN_GAMMA, mix64, random_odd_uint64s
from propensity.llm.fingerprints import (
    fingerprint,
    fingerprints_of,
    fingerprint_similarity,
    extract_phrases,
    extract_phrases_arrow,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table


def parse(text: str) -> list[dict]:
    return extract_phrases_arrow(pa.array([text]), 2)[0].as_py()


def parsed_one_by_one(text: str) -> list[dict]:
    """Compute the reference parse sequentially, using a list of (hash, start, length) tuples."""

    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def group_runs(symbols: list) -> list[tuple]:
        groups = [list(run) for _, run in groupby(symbols, lambda symbol: symbol[0])]
        return [
            (run, hash64(run[0][0]) + len(run) * int(GOLDEN_GAMMA)) for run in groups
        ]

    def group_blocks(symbols: list) -> list[tuple]:
        labels, weights = [digest for digest, _, _ in symbols], random_odd_uint64s(
            16
        ).tolist()
        for _ in range(4):
            bits = [
                0,
                *(((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in pairwise(labels)),
            ]
            labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
        inner_indices = range(2, len(labels) - 1)
        peaks = [i for i in inner_indices if labels[i - 1] < labels[i] > labels[i + 1]]
        groups = [
            symbols[start:end] for start, end in pairwise([0, *peaks, len(labels)])
        ]
        return [
            (g, sum((s[0] + int(GOLDEN_GAMMA)) * w for s, w in zip(g, weights)))
            for g in groups
        ]

    symbols, phrases = [(byte, i, 1) for i, byte in enumerate(text.encode())], []
    for level in count():
        if len(symbols) <= 1:
            return sorted(phrases, key=lambda phrase: phrase["start"])
        groups, symbols = (group_runs, group_blocks)[level % 2](symbols), []
        for group, total in groups:
            digest, start, length = (
                hash64(total),
                group[0][1],
                sum(symbol[2] for symbol in group),
            )
            symbols.append((digest, start, length) if len(group) > 1 else group[0])
            if len(group) > 1:
                signed = digest - (digest >> 63 << 64)
                phrases.append(
                    {"level": level, "start": start, "length": length, "name": signed}
                )


@pytest.mark.parametrize("window_bytes", [fingerprints.WINDOW_BYTES, 257, 7])
def test_phrases_match_sequential_parser_for_any_window_size(monkeypatch, window_bytes):
    monkeypatch.setattr(fingerprints, "WINDOW_BYTES", window_bytes)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "z",
        generate_text(400, 7),
        "ab" * 300 + "abc" * 99,
        "",
    ]
    assert extract_phrases_arrow(pa.array(texts), 2).to_pylist() == [
        *map(parsed_one_by_one, texts)
    ]


@pytest.mark.parametrize(
    "unit", [generate_text(30_000, 8), "a" * 200_000], ids=["prose", "one run"]
)
def test_peak_memory_is_bounded_for_large_text(unit):
    column = pa.array([unit * 100])
    tracemalloc.start()
    fingerprints_of(column)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert column.nbytes >= 20e6 and peak_bytes < 150e6


@pytest.mark.parametrize(
    "passage",
    [generate_text(900, 1), "".join(random.Random(1).choices("ab", k=6000))],
    ids=["prose", "two letters"],
)
def test_interior_phrases_are_shift_invariant(passage):
    size = len(passage.encode())

    def get_interior_phrases(prefix: str, suffix: str) -> set[tuple]:
        shift = len(prefix.encode())
        return {
            (phrase["start"] - shift, phrase["length"], phrase["name"])
            for phrase in parse(prefix + passage + suffix)
            if 1000 < phrase["start"] - shift < size - 1000 - phrase["length"]
            and phrase["level"] <= 8
        }

    baseline = get_interior_phrases("", "")
    assert len(baseline) > 500 and max(length for _, length, _ in baseline) > 40
    for offset in range(1, 12):
        assert (
            get_interior_phrases(
                generate_text(50, offset)[: offset * 7], generate_text(offset, "end")
            )
            == baseline
        )


def test_phrase_hashes_do_not_collide():
    text = generate_text(3000, 2) + "ab" * 500 + "c" * 700 + generate_text(3000, 2)
    phrases = parse(text)
    unique_phrases = {
        (p["name"], text.encode()[p["start"] :][: p["length"]]) for p in phrases
    }
    assert (
        len(unique_phrases)
        == len({digest for digest, _ in unique_phrases})
        < 0.5 * len(phrases)
    )
    assert max(phrase["length"] for phrase in phrases) == len(text.encode())


def test_fingerprint_covers_full_text_and_is_independent_of_batch(spark):
    long_text = generate_text(100_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        "ab",
        "ba",
        "aab",
        long_text,
        long_text + ".",
    ]
    docs = documents(spark, [*enumerate(texts), (None, "ab"), (None, "ab")])
    rows = docs.select(
        "text", fingerprint("text"), F.size(extract_phrases("text"))
    ).collect()
    assert len(rows) == len(texts) + 2
    for text, actual, n_phrases in rows:
        assert actual == fingerprints_of(pa.array([text or ""]))[0].as_py()
        assert (actual == "0" * 272) == (not text)
        assert (n_phrases > 0) == (len((text or "").encode()) >= 6)
    assert len({actual for _, actual, _ in rows}) == len(texts) - 1


def test_similarity_tracks_text_overlap(spark):
    text = generate_text(2000, 4)
    other = generate_text(2000, 5)
    splits = [int(len(text) * fraction) for fraction in (0.9, 0.5, 0)]
    pairs = [
        (text, text),
        *((text, text[:i] + other[i:]) for i in splits),
        ("", ""),
        ("", "a"),
    ]
    df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprint_df = df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    result = sorted(
        fingerprint_df.select(
            "n",
            fingerprint_similarity("a", "b"),
            fingerprint_similarity("a", lit(None)),
        ).collect()
    )
    assert [row[1] for row in result] == pytest.approx(
        [1, 0.82, 0.33, 0, 1, 0], abs=0.13
    )
    assert result[0][1:] == (1, None)


def test_empty_input_returns_no_fingerprints(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
