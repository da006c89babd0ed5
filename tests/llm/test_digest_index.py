import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from propensity.errors import InvalidInputError
from propensity.llm.digest_index import DigestIndex, text_digest
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import documents

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(
    spark, many_partitions, tmp_path
):
    long_text = "word " * 200_000
    rows = [(1, "a b"), (2, "a  b\n"), (3, "\ta\vb\f"), (4, "A b"), (5, "a\xa0b")]
    rows += [(6, None), (7, ""), (8, " \r"), (9, long_text), (10, long_text + "s")]
    rows += [(11, "twice"), (11, "twice"), (None, "no id"), (12, "no id")]
    hot_key_rows = [(100 + n, "flood") for n in range(500)]
    result = DigestIndex.open(spark, str(tmp_path)).add(
        documents(spark, rows + hot_key_rows)
    )
    expected = [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)]
    expected += [(n, n, 1, True) for n in (4, 5, 9, 10)]
    expected += [(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)]
    expected += [
        (11, 11, 2, True),
        (11, 11, 2, True),
        (None, 12, 2, False),
        (12, 12, 2, True),
    ]
    expected += [(n, 100, 500, n == 100) for n, _ in hot_key_rows]
    assert_same_rows(result.select(*DEDUP_COLUMNS), expected)
    assert (
        result.where("doc_id = 3").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_dedup_matches_brute_force_comparison(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aé \n\v\xa0", k=rng.randrange(7)))) for n in range(400)
    ]
    normalized = {n: b"".join(text.encode().split()) for n, text in rows}
    expected = []
    for doc_id in normalized:
        matches = [
            (-len(text), n) for n, text in rows if normalized[n] == normalized[doc_id]
        ]
        keep_id = min(matches)[1]
        digest = hashlib.sha256(normalized[doc_id]).hexdigest()
        expected.append((doc_id, keep_id, len(matches), keep_id == doc_id, digest))
    result = DigestIndex.open(spark, str(tmp_path)).add(documents(spark, rows))
    assert_same_rows(result.select(*DEDUP_COLUMNS, "text_sha256"), expected)


def test_incremental_dedup_uses_stored_index_and_is_idempotent(spark, tmp_path):
    folder = tmp_path / "it's an index"
    DigestIndex.open(spark, str(folder), 4).add(
        documents(spark, [(n, str(n)) for n in range(50)])
    )
    batch = documents(spark, [(-1, " 7 "), (60, "new"), (61, "new")])
    for _ in range(2):
        result = DigestIndex.open(spark, str(folder)).add(batch).select(*DEDUP_COLUMNS)
        assert_same_rows(
            result, [(-1, 7, 1, False), (60, 60, 2, True), (61, 60, 2, False)]
        )

    files = {
        path: pq.read_table(path)["digest"].to_pylist()
        for path in folder.glob("*.parquet")
    }
    assert sum(map(len, files.values())) == 51
    assert all(digests == sorted(digests) for digests in files.values())
    assert {int(re.search(r"_(\d+)\.c", path.name)[1]) for path in files} == {
        0,
        1,
        2,
        3,
    }
    assert not [table for table in spark.catalog.listTables() if "digest" in table.name]
    with pytest.raises(InvalidInputError, match="4 buckets"):
        DigestIndex.open(spark, str(folder), 8)


def test_absorb_compacts_and_rebuckets_index(spark, tmp_path):
    source_index = DigestIndex.open(spark, f"{tmp_path}/grown", 2)
    for start_id in (0, 40):
        source_index.add(
            documents(spark, [(n, str(n)) for n in range(start_id, start_id + 40)])
        )
    source_files = set(tmp_path.glob("grown/*.parquet"))
    compacted_index = DigestIndex.open(spark, f"{tmp_path}/compact", 3)
    for _ in range(2):
        compacted_index.absorb(source_index)

    files = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("compact/part*")
    ]
    assert (sum(map(bool, files)), sum(map(len, files))) == (3, 80)
    assert all(digests == sorted(digests) for digests in files)
    assert set(tmp_path.glob("grown/*.parquet")) == source_files
    result = compacted_index.add(
        documents(spark, [(100 + n, str(n)) for n in range(81)])
    )
    expected = [(100 + n, n, 1, False) for n in range(80)]
    assert_same_rows(result.select(*DEDUP_COLUMNS), [*expected, (180, 180, 1, True)])


def test_anti_join_uses_sort_merge_and_shuffles_only_the_batch(
    spark, data_dir, tmp_path
):
    index = DigestIndex.open(spark, str(tmp_path), 4)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with index._as_table() as table:
        new_digests = index._merge(
            docs.select(text_digest().alias("digest")), table, "left_anti"
        )
        plan = get_query_plan(new_digests, "simple")
    assert re.search("SortMergeJoin.*LeftAnti", plan)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow", plan)


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex.open(spark, str(tmp_path)).add(documents(spark, [])).collect() == []
    )
