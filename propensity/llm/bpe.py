"""Byte-level BPE encoding and decoding from a table of merge ranks.

Each piece of text uses a segment tree over its byte positions. A leaf stores its position and the
rank of the pair starting there, so the root is the leftmost pair with the lowest rank. A merge
updates three leaves: those of the two merged tokens and their left neighbour. Encoding a piece of
``n`` bytes therefore takes ``O(n log n)``, even for very long pieces. No shuffle is required.
"""

import base64
import re
from collections import defaultdict
from collections.abc import Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from propensity.errors import InvalidInputError
from propensity.llm.arrays import Ragged, apply_blockwise
from propensity.llm.tokens import ID_TYPE, encode_in_chunks, pack_ids

# Pre-tokenization pattern used to build GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits that `regex` recognises beyond Unicode 16. tiktoken treats them as symbols.
_NEWER_UNICODE_CHARS = re.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U00016FF4-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)

# Sentinel greater than any valid rank. Marks empty positions and pairs that cannot be merged.
_NO_RANK = (1 << 31) - 1
# Minimum number of same-width pieces needed to justify NumPy's per-step overhead.
_MIN_SEGMENT_FOREST_SIZE = 16


def split_pieces(text: str) -> list[str]:
    """Pre-tokenize text with ``SPLIT_PATTERN``, classifying letters and digits as tiktoken does."""
    if text.isascii() or not _NEWER_UNICODE_CHARS.search(text):
        return SPLIT_PATTERN.findall(text)
    masked_text = _NEWER_UNICODE_CHARS.sub("?", text)
    return [
        text[match.start() : match.end()]
        for match in SPLIT_PATTERN.finditer(masked_text)
    ]


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = dict(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pairs, self.pair_ranks = map(
            np.array, zip(*pairs, (_NO_RANK << 32 | _NO_RANK, _NO_RANK))
        )

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode each text chunk as token ids, merging each pre-tokenized piece independently."""
        chunk_pieces = [split_pieces(chunk.decode()) for chunk in chunks]
        ids = iter(
            self.encode_pieces(
                [piece.encode() for pieces in chunk_pieces for piece in pieces]
            )
        )
        return [b"".join(islice(ids, len(pieces))) for pieces in chunk_pieces]

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode non-empty pieces as token ids. A piece in the vocabulary maps to a single id."""
        ids, by_width = {}, defaultdict(list)
        for piece in dict.fromkeys(pieces):
            if piece in self.ranks:
                ids[piece] = pack_ids([self.ranks[piece]])
            else:
                by_width[1 << len(piece).bit_length()].append(piece)
        for width, group in by_width.items():
            if len(group) < _MIN_SEGMENT_FOREST_SIZE:
                ids.update((piece, self.merge_one(piece)) for piece in group)
            else:
                ids.update(zip(group, self.merge_many(group, width)))
        return [ids[piece] for piece in pieces]

    def merge_one(self, piece: bytes) -> bytes:
        """Apply BPE merges to a single piece and return its packed token ids."""
        size = len(piece)
        width = 1 << len(piece).bit_length()
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [_NO_RANK * width] * (2 * width)

        def update_leaf(position: int, rank: int) -> None:
            node = width + position
            min_key = rank * width + position
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1

        def get_pair_rank(position: int) -> int:
            end = next_pos[next_pos[position]]
            return (
                self.ranks.get(piece[position:end], _NO_RANK)
                if end <= size
                else _NO_RANK
            )

        for position in range(size):
            update_leaf(position, get_pair_rank(position))
        while tree[1] < _NO_RANK * width:
            left = tree[1] % width
            right = next_pos[left]
            next_pos[left], next_pos[right] = next_pos[right], right
            prev_pos[next_pos[left]] = left
            update_leaf(right, _NO_RANK)
            update_leaf(left, get_pair_rank(left))
            if left:
                update_leaf(prev_pos[left], get_pair_rank(prev_pos[left]))
        spans = zip(range(size), next_pos)
        return pack_ids(
            [self.ranks[piece[start:end]] for start, end in spans if start < end]
        )

    def merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Apply vectorised BPE merges to a batch of pieces and return their packed token ids.

        ``width`` must be a power of two greater than the length of every piece. The last position
        of each row stays empty and acts as a sentinel neighbour for both ends of the piece.
        """
        text = Ragged.from_arrow(pa.array(pieces, pa.large_binary()))
        rows = np.arange(len(pieces))
        positions = np.arange(width)
        ids = np.full((len(pieces), width), _NO_RANK)
        ids[positions < text.sizes[:, None]] = self.byte_ids[text.values]
        next_pos = np.tile(np.roll(positions, -1), (len(pieces), 1))
        prev_pos = np.tile(np.roll(positions, 1), (len(pieces), 1))
        forest = _SegmentForest(self._rank_of(ids, np.roll(ids, -1, axis=1)))

        while len(rows := rows[forest.lowest(rows)[0] != _NO_RANK]):
            merged, left = forest.lowest(rows)
            before = prev_pos[rows, left]
            right = next_pos[rows, left]
            after = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = merged, _NO_RANK
            next_pos[rows, left], prev_pos[rows, after] = after, left
            forest.put(rows, right, _NO_RANK)
            forest.put(rows, left, self._rank_of(merged, ids[rows, after]))
            forest.put(rows, before, self._rank_of(ids[rows, before], merged))

        has_token = ids != _NO_RANK
        merged = Ragged.with_sizes(
            ids[has_token].astype(ID_TYPE), has_token.sum(axis=1)
        )
        return merged.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes."""
        ids = Ragged.from_arrow(column, ID_TYPE)
        tokens = self.tokens.take(
            pa.array(ids.values, mask=ids.values >= len(self.tokens))
        )
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        text = Ragged.from_arrow(tokens)
        return Ragged(text.values, text.bounds[ids.bounds]).to_arrow()

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        index = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[index] == pair, self.pair_ranks[index], _NO_RANK)


class _SegmentForest:
    """One segment tree of minimum ranks per row. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, ranks: np.ndarray) -> None:
        self.width = ranks.shape[1]
        levels = [ranks * self.width + np.arange(self.width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self.nodes = np.hstack([levels[0], *levels]).reshape(-1)

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's minimum rank and the leftmost position with that rank."""
        return np.divmod(self.nodes[2 * self.width * rows + 1], self.width)

    def put(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Update one leaf per row and propagate the change to the root."""
        base = 2 * self.width * rows
        node = self.width + positions
        min_key = ranks * self.width + positions
        for _ in range(self.width.bit_length()):
            index = base + node
            self.nodes[index] = min_key
            min_key = np.minimum(min_key, self.nodes[index ^ 1])
            node >>= 1


def parse_ranks(content: bytes) -> Vocabulary:
    """Parse a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidInputError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return Vocabulary(ranks)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, without special tokens. Null or empty text yields no ids.

    Rows are encoded independently and no other column is read, so duplicate rows get the same ids
    and an empty table yields an empty result.
    """
    return encode_in_chunks(text, vocabulary.encode_chunks)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null is treated as empty, and an unknown id fails the job.

    The result is binary because a slice of token ids may end inside a multi-byte character.
    """
    return apply_blockwise(vocabulary.decode, coalesce(ids, lit(b"")), "binary")
