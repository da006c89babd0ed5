import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import shiftright, spark_partition_id
from tokenizers import Tokenizer

from propensity.llm.jobs import PACKING_TOKENIZER
from propensity.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from propensity.llm.tokens import (
    CachingEncoder,
    LibraryEncoder,
    pack_ids,
    read_tokenizer_file,
    tokenize,
)
from propensity.sources.storage import stored
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer_file(spark, PACKING_TOKENIZER)


@cache
def library_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(definition: bytes, texts: list[str | None]) -> list[list[int]]:
    tokenizer = library_tokenizer(definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_packs_exactly(
    pieces: list, expected: dict[int, list[int]], capacity: int
) -> None:
    ids_by_doc = defaultdict(bytes)
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(ids_by_doc[piece.doc_id])
        assert (4 * piece.length, piece.doc_tokens) == (
            len(piece.ids),
            len(expected[piece.doc_id]),
        )
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == {doc_id: pack_ids(ids) for doc_id, ids in expected.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= capacity
    assert seq_lengths.total() > 0.97 * capacity * len(seq_lengths)


def test_packs_each_token_once_regardless_of_partitioning(spark, definition):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, "long"),
        *(generate_text(n * 7 % 300, n % 250) for n in range(300)),
    ]
    ids = [None, *range(1, len(texts))]
    docs = documents(spark, zip(ids, texts))
    pieces, repartitioned_pieces = (
        pack_documents(
            df, definition, 1, PackingConfig(1024), pool_bytes=100_000
        ).collect()
        for df in (docs, docs.repartition(2, "doc_id"))
    )
    expected = {
        n: [*tokens, 1]
        for n, tokens in zip(ids, reference_token_ids(definition, texts))
    }
    assert_packs_exactly(pieces, expected, 1024)
    assert_same_rows(pieces, repartitioned_pieces)


def test_batched_chunk_encoding_matches_individual_encoding(definition):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(3000)
    ]
    encode_chunks = LibraryEncoder(definition).encode_chunks
    for start in range(0, len(texts), 10):
        batch = texts[start : start + 10]
        expected = list(map(pack_ids, reference_token_ids(definition, batch)))
        assert CachingEncoder(encode_chunks)(pa.array(batch)).to_pylist() == expected
    assert encode_chunks([]) == []


def test_places_each_piece_in_lowest_cost_sequence_with_capacity():
    config = PackingConfig()
    lengths = (
        np.random.default_rng(1).lognormal(6, 1, 1500).astype(int) % 2048 + 1
    ).tolist()
    n_sequences = -(-sum(lengths) // 2048)
    costs, seq_lens = [0.0] * n_sequences, [0] * n_sequences
    placements = list(place_pieces(lengths, config))
    for _, _, length, sequence, offset in placements:
        candidates = [
            (costs[n], n) for n in range(len(seq_lens)) if seq_lens[n] + length <= 2048
        ]
        assert sequence == min(candidates, default=(0, len(seq_lens)))[1]
        if not candidates:
            costs, seq_lens = [*costs, 0.0], [*seq_lens, 0]
        assert offset == seq_lens[sequence]
        costs[sequence] += config.cost(length)
        seq_lens[sequence] += length
    placed_lengths = [lengths[piece] for piece, start, *_ in placements if start == 0]
    assert placed_lengths == sorted(lengths, reverse=True)
    assert sum(seq_lens) == sum(lengths) > 0.99 * 2048 * len(seq_lens)


def test_packs_duplicate_rows_and_handles_empty_input(spark, definition):
    pieces = pack_documents(documents(spark, [(1, "a"), (1, "a")]), definition, 1)
    assert_same_rows(pieces.select("doc_id", "start", "offset"), [(1, 0, 0), (1, 0, 2)])
    assert pack_documents(documents(spark, []), definition, 1).collect() == []


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, 1, 1.0, pack_ids([7])), (0, 0, 2, 2.0, pack_ids([5, 6]))]
    pieces += [(1, 0, 4, 4.0, pack_ids([1, 2, 3, 4]))]
    schema = "sequence_id long, offset long, length long, cost double, ids binary"
    assert_same_rows(
        assemble_sequences(table(spark, pieces, schema), 6, 9),
        [
            (0, pack_ids([5, 6, 7, 9, 9, 9]), [2, 1], 3, 3.0),
            (1, pieces[2][4], [4], 4, 4.0),
        ],
    )


def test_tokenizer_with_normalizer_encodes_whole_texts(spark):
    definition = read_tokenizer_file(spark, "word_bpe_49k.json")
    df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", tokenize("text", definition)
    )
    assert_same_rows(
        df, enumerate(map(pack_ids, reference_token_ids(definition, EDGE_CASE_TEXTS)))
    )


def test_partitions_scale_with_pool_count_and_tokens_are_shuffled_once(
    spark, definition
):
    docs = stored(
        documents(
            spark, [(doc_id, generate_text(20, doc_id)) for doc_id in range(1500)]
        )
    )
    pieces = pack_documents(docs, definition, 1, PackingConfig(64), pool_bytes=1000)
    assert get_query_plan(pieces, "simple").count("Exchange") == 1
    pools = {
        *pieces.select(spark_partition_id(), shiftright("sequence_id", 32)).collect()
    }
    assert (
        len(pools) > 100
        and max(Counter(partition for partition, _ in pools).values()) <= 8
    )
