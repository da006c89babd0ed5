"""Token id columns and corpus tokenization with a per-word cache.

A text's ids are stored as one binary value of little-endian unsigned 32-bit integers. Training code
reads this format directly, and Spark can slice, concatenate and hash it without Python.
"""

import os
import struct
from collections.abc import Callable
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, lit, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from propensity.errors import InvalidInputError
from propensity.llm.arrays import Ragged, apply_blockwise
from propensity.llm.documents import sanitise_text
from propensity.sources.storage import read_bytes

ID_TYPE, ID_BYTES = "<u4", 4
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

EncodeChunks = Callable[[list[bytes]], list[bytes]]

_BLOCK_BYTES = 2 << 20
_CACHE_BYTES = 80 << 20
_CACHE_ENTRY_OVERHEAD = 120
_CHUNKS_PER_CALL = 256


def read_tokenizer_file(spark: SparkSession, name: str) -> bytes:
    """Read a vocabulary file, resolving a bare file name against ``$TOKENIZER_DIR``.

    A path without a scheme is local to the submitting machine; executors never need the file.
    """
    if "/" not in name:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise InvalidInputError(
                f"Set {TOKENIZER_DIR_ENV_VAR} or give the whole path of {name}."
            )
        name = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"
    return read_bytes(
        spark, name if "://" in name else f"file://{os.path.abspath(name)}"
    )


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return call_function("div", octet_length(ids), lit(ID_BYTES))


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class CachingEncoder:
    """Encodes texts in chunks, storing each chunk's token ids in a size-limited cache.

    Texts are split only at guaranteed match boundaries of the byte-level split pattern, so the ids
    are the same as for the unsplit text. ``encode_chunks`` applies that pattern to cache misses.
    """

    def __init__(
        self, encode_chunks: EncodeChunks, cache_bytes: int = _CACHE_BYTES
    ) -> None:
        self.encode_chunks = encode_chunks
        self.cache_bytes = cache_bytes
        self.cache: dict[bytes, bytes] = {}
        self.used_bytes = 0

    def __call__(self, column: pa.Array) -> pa.Array:
        texts = Ragged.from_arrow(column)
        offsets = _find_safe_split_offsets(texts)
        chunks = Ragged(texts.values, offsets).to_arrow().dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = Ragged.from_arrow(self._ids_of(unique_chunks).take(chunks.indices))
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(offsets, texts.bounds)]
        ).to_arrow()

    def _ids_of(self, chunks: list[bytes]) -> pa.Array:
        if self.used_bytes > self.cache_bytes:
            # Evict the newer half of the cache, since frequent chunks tend to be inserted early.
            self.cache = dict(islice(self.cache.items(), len(self.cache) // 2))
            self.used_bytes = _estimate_cache_bytes(
                [*self.cache], [*self.cache.values()]
            )
        cache = self.cache
        misses = [chunk for chunk in chunks if chunk not in cache]
        encoded = self.encode_chunks(misses)
        cache.update(zip(misses, encoded, strict=True))
        self.used_bytes += _estimate_cache_bytes(misses, encoded)
        return pa.array([cache[chunk] for chunk in chunks], pa.large_binary())


def encode_in_chunks(text: Column | str, encode_chunks: EncodeChunks) -> Column:
    """Encode text to token ids with the given chunk encoder. Null is treated as empty."""
    return apply_blockwise(
        CachingEncoder(encode_chunks), sanitise_text(text), "binary", _BLOCK_BYTES
    )


def tokenize(text: Column | str, definition: bytes) -> Column:
    """Encode text to token ids with a ``tokenizers`` tokenizer loaded from its JSON definition.

    Special tokens are not added, and any that appear in the input are encoded as ordinary text.
    Truncation and padding are disabled. Null is treated as empty.
    """
    encoder = LibraryEncoder(definition)
    if encoder.is_plain_byte_level():
        return encode_in_chunks(text, encoder.encode_chunks)
    return apply_blockwise(
        lambda texts: pa.array(encoder.encode_texts(texts.to_pylist()), pa.binary()),
        sanitise_text(text),
        "binary",
    )


class LibraryEncoder:
    """Wraps a ``tokenizers`` tokenizer to return packed binary token ids."""

    def __init__(self, definition: bytes) -> None:
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A byte-level vocabulary represents each byte of a token as one character.
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.bincount([*vocab.values()], [*map(len, vocab)]).astype(
            np.int32
        )

    def is_plain_byte_level(self) -> bool:
        """Return whether the byte-level split pattern is the only preprocessing step."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids for each text."""
        # Disable parallelism because a task has one core. Set encode_special_tokens here because
        # the library does not pickle it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer.encode_special_tokens = True
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_ids(encoding.ids) for encoding in encodings]

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each chunk. Requires a plain byte-level tokenizer.

        Tokenizer calls are expensive, so chunks are concatenated wherever the split pattern is
        guaranteed to separate them again. Token byte lengths then map the ids back to their chunks.
        """
        joined = b"".join(chunks)
        chunk_bytes = Ragged.with_sizes(
            np.frombuffer(joined, np.uint8), [*map(len, chunks)]
        )
        offsets = _find_safe_split_offsets(
            Ragged.with_sizes(chunk_bytes.values, [len(joined)])
        )
        merge_with_prev = np.isin(chunk_bytes.bounds[:-1], offsets) & (
            chunk_bytes.sizes > 1
        )
        merge_with_prev[::_CHUNKS_PER_CALL] = False
        spans = pairwise(
            [*chunk_bytes.bounds[:-1][~merge_with_prev].tolist(), len(joined)]
        )
        encoded = self.encode_texts(
            [joined[start:end].decode() for start, end in spans]
        )
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        bounds = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), chunk_bytes.bounds, side="right"
        )
        return Ragged(ids, bounds).to_arrow().to_numpy(zero_copy_only=False).tolist()


def _estimate_cache_bytes(chunks: list[bytes], ids: list[bytes]) -> int:
    return sum(map(len, chunks + ids)) + _CACHE_ENTRY_OVERHEAD * len(chunks)


def _find_safe_split_offsets(texts: Ragged) -> np.ndarray:
    """Find byte offsets where a split pattern match must end, without decoding the text.

    A match never continues from a letter into a non-letter, and a space with a visible character
    on either side starts a new match.
    """
    data = texts.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary = texts.edges()
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    # These are the UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF) & is_space[2:]
    return np.flatnonzero(is_boundary)
