import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id

from propensity.llm.arrays import Ragged
from propensity.llm.components import EDGE_SCHEMA, connected_components
from propensity.llm.near_duplicates import (
    TilingConfig,
    _NearDuplicateSearch,
    find_near_duplicates,
)
from propensity.llm.parity_filter import parity_bitmaps, find_candidate_edges
from propensity.llm.shingles import (
    SimilarityConfig,
    fast_similarity_sketch,
    intersection_sizes,
)
from propensity.llm.skew import salted_join
from propensity.sources.small_tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    generate_words,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    roots = reference_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets, 2)
        if a and None not in (left_id, right_id) and 100 * len(a & b) >= 75 * len(a | b)
    )
    return [(n, len(s), roots.get(n, n), roots.get(n, n) == n) for n, s in shingle_sets]


def generate_text_variants(
    count: int, n_words: int, max_edits: int, seed: int
) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_words(n_words, seed)
        for _ in range(rng.randint(1, max_edits)):
            words[rng.randrange(n_words)] = rng.choice("xy")
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(2, 9, shingles=900, screened_factor=2)]
)
def test_groups_match_brute_force_comparison(spark, many_partitions, tiling):
    words = generate_words(400, "chain")
    texts = (
        generate_text_variants(150, 120, 6, 1)
        + generate_text_variants(90, 36, 3, 2)
        + [generate_text(40, "copy")] * 120
    )
    texts += [" ".join(words[start : start + 80]) for start in range(0, 320, 9)]
    texts += [
        f"{generate_text(40, 'template')} {generate_text(n % 30 + 4, n)}"
        for n in range(90)
    ]
    ids = random.Random(3).sample(range(-1000, 1000), len(texts))
    rows = list(zip(ids, texts))
    result = find_near_duplicates(documents(spark, rows), tiling=tiling)
    assert_same_rows(result.drop("row_key"), reference_near_duplicates(rows))


def test_parity_filter_prunes_comparisons_between_templated_pages(spark, monkeypatch):
    rng = random.Random(6)
    template = generate_words(399, "template")
    slot_values = [rng.choices("xyz", k=40) for _ in range(600)]
    slot_values += [
        rng.choices("xyz", k=15) + values[15:] for values in slot_values[:20]
    ]
    rows = [
        (
            n,
            " ".join(
                word if i % 10 else values[i // 10] for i, word in enumerate(template)
            ),
        )
        for n, values in enumerate(slot_values)
    ]
    original_link_tiles = _NearDuplicateSearch._link_tiles
    set_counts = []

    def spy_link_tiles(search, tile_assignments, *args):
        set_counts.append(tile_assignments.count())
        return original_link_tiles(search, tile_assignments, *args)

    monkeypatch.setattr(_NearDuplicateSearch, "_link_tiles", spy_link_tiles)
    result = find_near_duplicates(documents(spark, rows))
    assert_same_rows(result.drop("row_key"), reference_near_duplicates(rows))
    assert set_counts[0] <= 33 * len(rows) and sum(set_counts[1:]) < len(rows) / 10


def test_parity_filter_has_no_false_negatives_across_set_sizes():
    rng = np.random.default_rng(7)

    def is_candidate(left: np.ndarray, right: np.ndarray) -> bool:
        (batch,) = parity_bitmaps(
            [pa.record_batch({"doc_id": [1, 2], "shingles": [left, right]})]
        )
        tile = {
            **batch.to_pydict(),
            "node": [1, 2],
            "block": [0, 1],
            "low": [0, 0],
            "high": [1, 1],
        }
        return len(find_candidate_edges(pa.table(tile), 75)) == 1

    for size in [*range(4, 300, 4), 2048, 2400, 50_000]:
        hashes = rng.integers(-(2**63), 2**63, size)
        assert is_candidate(hashes, hashes[size // 4 :]) and is_candidate(
            hashes[size // 4 :], hashes
        )
        assert size < 100 or not is_candidate(hashes[size // 4 :], hashes[: -size // 4])


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_doc_words = generate_words(60_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "A",
        "Ünï x",
        "ünï x",
        "a b c d",
        "a b c d e",
        "A\tB c\nd  E",
    ]
    texts += [" ".join(generate_words(44, "on")[:n]) for n in (44, 34)]
    texts += [" ".join(generate_words(45, "under")[:n]) for n in (45, 34)]
    texts += [" ".join(long_doc_words[start:]) for start in (0, 9_000, 40_000)]
    rows = [
        *enumerate(texts),
        (None, "a"),
        (50, "b"),
        (50, "b"),
        (-(2**63), "c"),
        (2**63 - 1, "c"),
    ]
    result = find_near_duplicates(documents(spark, rows))
    assert_same_rows(result.drop("row_key"), reference_near_duplicates(rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_hashed_shingles_preserve_set_and_intersection_sizes():
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_text_variants(20, 30, 3, 4)
        + ["x " * 50]
    )
    shingle_sets = SimilarityConfig().sets_of(pa.array(texts))
    assert shingle_sets.sizes.tolist() == [len(shingles(text)) for text in texts]
    expected = [
        [len(shingles(left) & shingles(right)) for right in texts] for left in texts
    ]
    assert np.array_equal(
        np.triu(intersection_sizes(shingle_sets), 1), np.triu(expected, 1)
    )


@pytest.mark.parametrize("size", [4, 40, 1000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (400, size), np.uint64)
    full_sketches, subset_sketches = (
        fast_similarity_sketch(
            Ragged.with_sizes(sets.flatten(), [sets.shape[1]] * 400), 128
        )
        for sets in (hashes, hashes[:, size // 4 :])
    )
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() < 1.1 * np.sqrt(0.75 * 0.25 / 128)
    assert (
        (full_sketches == subset_sketches)
        .reshape(400, 32, 4)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_connected_components_merge_chains_and_stars_across_blocks(spark, tmp_path):
    chain = random.Random(5).sample(range(1000), 60)
    edges = [*itertools.pairwise(chain), (7000, 7000), (7001, 7002), (7002, 7001)]
    edges += [(5000, leaf) for leaf in range(2000, 2300)]
    result = connected_components(
        create_small_table(spark, edges, EDGE_SCHEMA), str(tmp_path), 40
    )
    roots = reference_connected_components(edges)
    assert_same_rows(
        result, [(node, root) for node, root in roots.items() if node != root]
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(9000).select("id", greatest("id", lit(6000)).alias("key"))
    counts = df.groupBy("key").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = salted_join(df, counts, "key", "count").withColumn(
            "task", spark_partition_id()
        )
        partition_counts = (
            joined.where("count = 6001").groupBy("task").count().collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(row["count"] for row in partition_counts) == 6001
    assert max(row["count"] for row in partition_counts) < 1800
