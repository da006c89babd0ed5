import hashlib
import random
import struct
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from propensity.errors import InvalidInputError
from propensity.llm import jobs
from propensity.llm.piece_agenda import PieceMerger
from propensity.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    decode,
    encode,
)
from propensity.llm.tokens import read_tokenizer_file
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    documents,
    generate_text,
    table,
)

TEXT_FRAGMENTS = [
    *EDGE_CASE_FRAGMENTS,
    "▁",
    " " * 19,
    "<s>",
    "</s>",
    "<0x41>",
    "<tool>",
    "\U00012000",
    "ing",
]


def field(field_number: int, content: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(content)]) + content


def user_defined(piece: str) -> bytes:
    return field(
        1, field(1, piece.encode()) + b"\x15" + struct.pack("<f", 0) + b"\x18\x04"
    )


# Protobuf fields appended to the published model to override or extend its settings.
MODEL_VARIANTS = {
    "as published": b"",
    "spaces squeezed": field(3, b"\x20\x01"),
    "no prefix": field(3, b"\x18\x00"),
    "own pieces": user_defined("<tool>") + user_defined("<too") + user_defined("Z's"),
}


@pytest.fixture(scope="module")
def content(spark):
    return read_tokenizer_file(spark, jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(content):
    return PieceModel(content)


def reference_bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while candidates := [
        i for i in range(1, len(symbols)) if symbols[i - 1] + symbols[i] in scores
    ]:
        best = max(candidates, key=lambda i: scores[symbols[i - 1] + symbols[i]])
        symbols[best - 1 : best + 1] = [symbols[best - 1] + symbols[best]]
    return symbols


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-3, 0), max_size=30
    ),
    st.lists(st.text("aabc", min_size=1, max_size=31), min_size=1, max_size=12),
)
def test_single_and_batch_merges_prefer_highest_score_then_leftmost_pair(
    scores, chunks
):
    merger = PieceMerger(
        {piece: (i, scores[piece]) for i, piece in enumerate(scores)}, len(scores)
    )
    expected = [
        [*map(merger.symbol, reference_bpe_merge(chunk, scores))] for chunk in chunks
    ]
    assert [merger.merge_one(chunk) for chunk in chunks] == expected
    assert [row.tolist() for row in merger.merge_many(chunks, 32)] == expected
    assert [row.tolist() for row in merger.merge(chunks * 8)] == expected * 8


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-9, 0), min_size=4
    ),
    st.text("aab", min_size=30, max_size=120),
    st.integers(1, 24),
)
def test_splitting_a_chunk_preserves_tokenization(scores, chunk, width):
    merger = PieceMerger(
        {piece: (i, scores[piece]) for i, piece in enumerate(scores)}, len(scores)
    )
    parts = merger.split(chunk, width)
    part_symbols = [
        symbol for part in parts for symbol in reference_bpe_merge(part, scores)
    ]
    assert all(parts) and part_symbols == reference_bpe_merge(chunk, scores)


def test_split_backtracks_when_later_text_invalidates_a_boundary():
    # Scores increase from left to right, so the last character determines all earlier merges.
    pairs = ["ab", "bc", "cd", "de", "ef", "fg"]
    merger = PieceMerger({pair: (i, i) for i, pair in enumerate(pairs)}, len(pairs))
    assert merger.split("abcdef", 2) == ["ab", "cd", "ef"]
    assert merger.split("abcdefg", 2) == ["abcdefg"]


@pytest.mark.parametrize("variant", ["as published", "own pieces"])
def test_long_texts_without_safe_split_points_match_sentencepiece(content, variant):
    rng = random.Random(2)
    variant_model = PieceModel(content + MODEL_VARIANTS[variant])
    texts = [
        "a" * 30_001,
        " " * 20_003,
        "x" + "=" * 19_999,
        "она" * 5000,
        "Z'sa" * 5000,
    ]
    texts += [
        "".join(rng.choices("acgt", k=30_000)),
        "é" + "e" * 9000 + "<tool>" + "e" * 9001,
    ]
    assert PieceEncoder(variant_model)(
        pa.array(texts)
    ).to_pylist() == variant_model.library.encode(texts)


def test_encoding_a_repeated_character_uses_bounded_memory(model):
    encoder = PieceEncoder(model, checked=False)
    texts = pa.array(["a" * 20_000_000])
    tracemalloc.start()
    ids = encoder(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 150e6
    assert PieceDecoder(model)(ids).equals(texts)


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_unchecked_encoding_and_decoding_match_sentencepiece(content, variant):
    rng = random.Random(1)
    model_proto = content + MODEL_VARIANTS[variant]
    reference = SentencePieceProcessor(model_proto=model_proto)
    variant_model = PieceModel(model_proto)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(3000, 1),
        " " * 1000,
        "ab" * 3000,
    ]
    texts.append("".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000, 97)])))
    expected = reference.encode(texts)
    assert (
        PieceEncoder(variant_model, checked=False)(pa.array(texts)).to_pylist()
        == expected
    )

    # Control, unknown, space and byte pieces, in sequences that the encoder never produces.
    edge_case_ids = [
        0,
        1,
        2,
        259,
        28705,
        264,
        *(3 + byte for byte in b" \xe2\x96\x81\xf0\xed\xa0\xff"),
    ]
    id_lists = expected + [
        rng.choices(edge_case_ids, k=rng.randrange(9)) for _ in range(3000)
    ]
    assert PieceDecoder(variant_model)(pa.array(id_lists)).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


def test_edge_case_rows_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", generate_text(150_000, "long")]
    docs = documents(spark, [*enumerate(texts), (None, "no id")])
    encoded_df = docs.select(
        "text", encode("text", model, add_begin=True, add_end=True).alias("ids")
    )
    rows = encoded_df.withColumn("decoded", decode("ids", model)).collect()
    assert len(rows) == len(texts) + 1
    for text, ids, decoded in rows:
        assert ids == model.library.encode(text or "", add_bos=True, add_eos=True)
        assert decoded == (text or "")
    assert (
        documents(spark, []).select(decode(encode("text", model), model)).collect()
        == []
    )


@pytest.mark.parametrize("n_pieces", [32_768, 32_769])
def test_max_token_id_round_trips_at_int16_boundary(spark, content, model, n_pieces):
    extra_pieces = [f"<{i}>" for i in range(len(model.pieces), n_pieces)]
    extended_model = PieceModel(content + b"".join(map(user_defined, extra_pieces)))
    text = f"a {extra_pieces[-1]} b"
    encoded_df = documents(spark, [(0, text)]).select(
        encode("text", extended_model).alias("ids")
    )
    ids, decoded = encoded_df.withColumn(
        "decoded", decode("ids", extended_model)
    ).first()
    assert encoded_df.dtypes == [("ids", "array<int>")]
    assert (ids, max(ids), decoded) == (
        extended_model.library.encode(text),
        n_pieces - 1,
        text,
    )


def test_decode_skips_nulls_and_rejects_out_of_vocabulary_ids(spark, model):
    ids_df = table(
        spark,
        [(0, None), (1, []), (2, [None, 264, None, 287])],
        "n int, ids array<int>",
    )
    assert_same_rows(
        ids_df.select("n", decode("ids", model)), [(0, ""), (1, ""), (2, "a b")]
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        PieceDecoder(model)(pa.array([[32_000]]))


def test_encoder_raises_on_mismatch_with_sentencepiece(model):
    encoder = PieceEncoder(model)
    del encoder.encode_chunks.merger.ranks["▁the"]
    with pytest.raises(ValueError, match="differently"):
        encoder(pa.array(["the end"]))


def test_rejects_non_bpe_model(content):
    with pytest.raises(InvalidInputError, match="merge type"):
        PieceModel(content + field(2, b"\x18\x01"))


def test_round_trip_job_digests_match_sentencepiece(spark, data_dir, model):
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = model.library.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), model.library.decode(ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    result = jobs.sentencepiece_round_trip(spark, data_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_query_plan(result)
