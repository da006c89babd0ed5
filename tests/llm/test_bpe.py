import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.errors import InvalidInputError, NotFoundError
from propensity.llm import bpe
from propensity.llm.jobs import RANKS
from propensity.llm.tokens import CachingEncoder, pack_ids, read_tokenizer_file
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.parse_ranks(read_tokenizer_file(spark, RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary.ranks)


def build_tiktoken_encoding(ranks: dict) -> tiktoken.Encoding:
    pattern = bpe.SPLIT_PATTERN.pattern
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 1),
        generate_text(4_000, 2).replace(" ", ""),
        " " * 3000,
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    encoded_df = docs_df.withColumn("ids", bpe.encode("text", vocabulary))
    result_df = encoded_df.select("text", "ids", bpe.decode("ids", vocabulary))
    assert get_query_plan(result_df, "simple").count("ArrowEvalPython") == 2
    rows = result_df.collect()
    assert len(rows) == len(texts) + 2
    for text, ids, decoded in rows:
        assert ids == pack_ids(library.encode_ordinary(text or ""))
        assert decoded == (text or "").encode()


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_chunking_and_caching_preserve_token_ids(vocabulary, library, texts):
    encoder = CachingEncoder(vocabulary.encode_chunks, cache_bytes=2000)
    expected = [pack_ids(library.encode_ordinary(text)) for text in texts]
    for _ in range(2):
        assert encoder(pa.array(texts)).to_pylist() == expected


def test_newer_unicode_letters_and_digits_match_tiktoken(vocabulary, library):
    texts = [
        f"é{char}'s 1{char}'ll {char}.\n{char}"
        for char in "\u0558\u088f\U000323b0\U00011de0"
    ]
    expected = [pack_ids(library.encode_ordinary(text)) for text in texts]
    assert (
        CachingEncoder(vocabulary.encode_chunks)(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("kind, example", [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_categories_match_tiktoken(kind, example):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    category_filter = tiktoken.Encoding(
        "own", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    texts = (
        "".join(characters[start : start + 50_000])
        for start in range(0, len(characters), 50_000)
    )
    expected = {
        char
        for text in texts
        for char in category_filter.decode(category_filter.encode_ordinary(text))
    }
    actual = {char for char in characters if len(bpe.split_pieces(example + char)) == 1}
    assert not actual ^ expected


@pytest.mark.parametrize("seed", range(5))
def test_single_and_batch_merges_pick_leftmost_pair_on_rank_ties(seed):
    rng = random.Random(seed)

    def generate_letters(max_length: int) -> bytes:
        return bytes(rng.choices(b"aab", k=rng.randint(2, max_length)))

    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(generate_letters(5) for _ in range(25)),
    ]
    vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    )
    pieces = [
        piece
        for _ in range(200)
        if (piece := generate_letters(63)) not in vocabulary.ranks
    ]
    reference_encoding = build_tiktoken_encoding(vocabulary.ranks)
    expected = [
        pack_ids(reference_encoding.encode_ordinary(piece.decode())) for piece in pieces
    ]
    assert [vocabulary.merge_one(piece) for piece in pieces] == expected
    assert vocabulary.merge_many(pieces, 64) == expected


def test_encoding_empty_dataframe_returns_no_rows(spark, vocabulary):
    assert documents(spark, []).select(bpe.encode("text", vocabulary)).collect() == []


def test_rejects_invalid_vocabularies_and_token_ids(spark, vocabulary):
    with pytest.raises(InvalidInputError):
        bpe.parse_ranks(b"YQ== 0\n")
    with pytest.raises(NotFoundError):
        read_tokenizer_file(spark, "absent.tiktoken")
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([np.array([5, 99_999], "<u4").tobytes()]))
