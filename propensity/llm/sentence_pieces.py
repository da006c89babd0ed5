"""SentencePiece encoding and decoding for BPE models. Neither requires a shuffle.

Normalised text is split into chunks between any two bytes that are never adjacent in a vocabulary
piece, because no merge can cross such a boundary. Oversized chunks are split further at verified
split points. Each distinct chunk is encoded once, with merges applied in score order, and every
Arrow batch is then validated against the ``sentencepiece`` library.
"""

import re
from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit
from sentencepiece import SentencePieceProcessor

from propensity.errors import InvalidInputError
from propensity.llm.arrays import Ragged, apply_blockwise, concat_ranges
from propensity.llm.documents import sanitise_text
from propensity.llm.piece_agenda import PieceMerger
from propensity.llm.tokens import ID_TYPE, CachingEncoder

SPACE = "▁"

# Protobuf field numbers and enum values of the model file, grouped by message.
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_PIECE_TYPE_FIELD = 3
_MODEL_TYPE, _UNKNOWN_SURFACE, _MERGE_TYPE = 3, 44, 2
_CHARACTER_MAP, _ADDS_PREFIX, _SQUEEZES_SPACES = 2, 3, 4
# A normaliser spec with the three options above disabled. Appending it overrides a model's spec.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_INVALID_BYTE = re.compile("[\udc80-\udcff]")
# The library uses about 100 bytes per character, so validate long texts in segments of this size.
_BYTES_PER_CHECK = 1 << 16
# The merge queue uses twice as much memory per character, so longer chunks are split further.
_MAX_CHUNK_LENGTH = 4096


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class PieceModel:
    """A parsed ``.model`` file with its vocabulary and whitespace settings."""

    def __init__(self, content: bytes) -> None:
        self.content = content
        self.library = SentencePieceProcessor(model_proto=content)
        trainer = _parse_embedded_message(content, _TRAINER)
        normaliser = _parse_embedded_message(content, _NORMALISER)
        piece_specs = (
            dict(_fields(value)) for key, value in _fields(content) if key == _PIECES
        )
        self.kinds = np.array(
            [spec.get(_PIECE_TYPE_FIELD, PieceType.NORMAL) for spec in piece_specs]
        )
        if trainer.get(_MODEL_TYPE) != _MERGE_TYPE:
            raise InvalidInputError(
                "The SentencePiece model has to be of the merge type (BPE)."
            )
        if PieceType.UNUSED in self.kinds or _parse_embedded_message(
            content, _DENORMALISER
        ).get(_CHARACTER_MAP):
            raise InvalidInputError(
                "The model must have no unused pieces and no denormaliser."
            )
        self.pieces = self.library.id_to_piece([*range(len(self.kinds))])
        self.unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self.adds_prefix = bool(normaliser.get(_ADDS_PREFIX, True))
        self.squeezes_spaces = bool(normaliser.get(_SQUEEZES_SPACES, True))

    @property
    def has_short_ids(self) -> bool:
        """Whether ids can be serialised as int16. As int32 they are larger than the source text."""
        return len(self.pieces) <= 1 << 15

    def of_kind(self, *piece_types: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece types."""
        return {
            self.pieces[i]: i
            for i in np.flatnonzero(np.isin(self.kinds, piece_types)).tolist()
        }


def encode(
    text: Column | str,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = False,
    checked: bool = True,
) -> Column:
    """Encode each text as an array of token ids, matching the library's output without sampling.

    Null or empty text yields only the requested BOS and EOS ids. Control pieces that appear
    literally are treated as plain text. Rows are encoded independently and no other column is read,
    so duplicate rows get the same ids and an empty table stays empty. Text is never truncated; a
    task needs about 25 times the text's size in memory, even for a single repeated character. If
    ``checked`` is set, any mismatch with the library fails the job.
    """
    bos_ids = [model.library.bos_id()] * add_begin
    eos_ids = [model.library.eos_id()] * add_end
    if -1 in bos_ids + eos_ids:
        raise InvalidInputError("The model has no such begin or end id.")
    id_type = "smallint" if model.has_short_ids else "int"
    ids = apply_blockwise(
        PieceEncoder(model, checked), sanitise_text(text), f"array<{id_type}>"
    )
    return concat(
        *(part.cast("array<int>") for part in (lit(bos_ids), ids, lit(eos_ids)))
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode each array of token ids to text, matching the library's output.

    Control ids and null elements are skipped, a null array decodes to an empty string, and each
    invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary id fails the job.
    """
    decoder = PieceDecoder(model)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return arrow_udf(decode_batch, "string")(ids)


class PieceEncoder(CachingEncoder):
    """Encodes an Arrow column of texts as lists of token ids."""

    def __init__(self, model: PieceModel, checked: bool = True) -> None:
        super().__init__(_ChunkEncoder(model))
        self.library = model.library
        self.checker = SentencePieceProcessor(
            model_proto=model.content + _IDENTITY_NORMALIZER_SPEC
        )
        self.checked = checked
        self.id_type = np.int16 if model.has_short_ids else np.int32
        self.may_join = np.zeros((256, 256), bool)
        for piece in model.of_kind(PieceType.NORMAL, PieceType.USER_DEFINED):
            piece_bytes = np.frombuffer(piece.encode(), np.uint8)
            self.may_join[piece_bytes[:-1], piece_bytes[1:]] = True
        self.may_join[:, 0x80:0xC0] = True

    def __call__(self, column: pa.Array) -> pa.Array:
        normalised = pa.array(
            map(self.library.normalize, column.to_pylist()), pa.large_string()
        )
        texts = Ragged.from_arrow(normalised)
        offsets = self._cuts(texts)
        chunks = Ragged(texts.values, offsets).to_arrow().dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = Ragged.from_arrow(self._ids_of(unique_chunks).take(chunks.indices), "<i4")
        row_bounds = np.searchsorted(offsets, texts.bounds)
        if self.checked:
            segment_starts = np.searchsorted(
                offsets, np.arange(0, offsets[-1], _BYTES_PER_CHECK)
            )
            check_bounds = np.union1d(row_bounds, segment_starts)
            self._check(
                Ragged(texts.values, offsets[check_bounds]),
                self._rows(ids, check_bounds),
            )
        rows = self._rows(ids, row_bounds)
        return pa.ListArray.from_arrays(
            rows.bounds, rows.values.astype(self.id_type, copy=False)
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return byte offsets that no merge crosses, including the text boundaries."""
        is_boundary = texts.edges()
        is_boundary[1:-1] |= ~self.may_join[texts.values[:-1], texts.values[1:]]
        bounds = np.flatnonzero(is_boundary)
        splits = []
        for i in np.flatnonzero(np.diff(bounds) > _MAX_CHUNK_LENGTH):
            parts = self.encode_chunks.split(
                str(texts.values[bounds[i] : bounds[i + 1]], "utf-8")
            )
            splits.extend(
                bounds[i] + np.cumsum([len(part.encode()) for part in parts])[:-1]
            )
        return (
            np.insert(bounds, np.searchsorted(bounds, splits), splits)
            if splits
            else bounds
        )

    def _rows(self, ids: Ragged, row_bounds: np.ndarray) -> Ragged:
        """Concatenate per-chunk token ids into rows, collapsing each run of unknown ids to one."""
        rows = Ragged(ids.values, ids.bounds[row_bounds])
        is_unknown = rows.values == self.library.unk_id()
        duplicate_indices = np.flatnonzero(
            is_unknown & np.roll(is_unknown, 1) & ~rows.edges()[:-1]
        )
        bounds = rows.bounds - np.searchsorted(duplicate_indices, rows.bounds)
        return Ragged(np.delete(rows.values, duplicate_indices), bounds)

    def _check(self, texts: Ragged, ids: Ragged) -> None:
        for text, actual_ids in zip(texts, ids):
            if self.checker.encode(text.tobytes()) != actual_ids.tolist():
                raise ValueError(
                    f"The library encodes {text[:200].tobytes()!r} differently."
                )


class _ChunkEncoder:
    """Encodes chunks of normalised text as token ids in the cache's binary format."""

    def __init__(self, model: PieceModel) -> None:
        normal_pieces = model.of_kind(PieceType.NORMAL)
        vocab = {
            piece: (i, model.library.get_score(i)) for piece, i in normal_pieces.items()
        }
        self.merger = PieceMerger(vocab, len(model.pieces))
        self.fixed = model.of_kind(PieceType.USER_DEFINED)
        longest_first = sorted(self.fixed, key=len, reverse=True)
        self.fixed_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self.byte_ids = np.array(
            [model.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        )

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode() for chunk in chunks]
        symbols = (
            self._merge_around_fixed(texts) if self.fixed else self.merger.merge(texts)
        )
        return (
            self._with_fallback(symbols)
            .to_arrow()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def split(self, chunk: str) -> list[str]:
        """Split a long chunk into shorter parts without changing its encoding."""
        parts = []
        for segment in self.fixed_pattern.split(chunk) if self.fixed else [chunk]:
            is_user_defined = segment in self.fixed
            parts += (
                [segment]
                if is_user_defined
                else self.merger.split(segment, _MAX_CHUNK_LENGTH)
            )
        return parts

    def _merge_around_fixed(self, texts: list[str]) -> Ragged:
        """Match user-defined pieces first, then apply merges only to the text between them."""
        rows = [[] for _ in texts]
        for row, text in zip(rows, texts):
            for part in self.fixed_pattern.split(text):
                row += (
                    [self.fixed[part]]
                    if part in self.fixed
                    else self.merger.merge_one(part)
                )
        symbols = np.array([symbol for row in rows for symbol in row], np.int64)
        return Ragged.with_sizes(symbols, [*map(len, rows)])

    def _with_fallback(self, symbols: Ragged) -> Ragged:
        """Encode out-of-vocabulary characters as byte ids, or unknown ids if the model has none."""
        is_oov = symbols.values >= self.merger.n_ids
        code_points = (symbols.values[is_oov] - self.merger.n_ids).astype("<u4")
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        sizes = np.ones(len(is_oov), np.int64)
        sizes[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols.values, sizes).astype(ID_TYPE)
        ids[np.repeat(is_oov, sizes)] = self.byte_ids[utf8_bytes]
        return Ragged(ids, np.append(0, np.cumsum(sizes))[symbols.bounds])


class PieceDecoder:
    """Decodes an Arrow column of token id lists to texts."""

    def __init__(self, model: PieceModel) -> None:
        def decode_piece(piece: str, piece_type: PieceType) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
            special_surfaces = {
                PieceType.CONTROL: b"",
                PieceType.UNKNOWN: model.unknown_surface,
            }
            return special_surfaces.get(piece_type, piece.replace(SPACE, " ").encode())

        # The second half of the lookup table holds the start-of-text variant of each piece.
        prefix = SPACE if model.adds_prefix or model.squeezes_spaces else ""
        variants = [
            *model.pieces,
            *(piece.removeprefix(prefix) for piece in model.pieces),
        ]
        self.surfaces = pa.array(
            map(decode_piece, variants, [*model.kinds] * 2), pa.large_binary()
        )
        self.is_control = model.kinds == PieceType.CONTROL
        is_removable_space = [
            piece == SPACE and model.squeezes_spaces for piece in model.pieces
        ]
        self.ends_start = ~(self.is_control | is_removable_space)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten()
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        bounds = np.append(0, np.cumsum(sizes))
        bounds -= np.searchsorted(np.flatnonzero(flat_ids.is_null()), bounds)
        ids = flat_ids.drop_null().to_numpy().copy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.is_control):
            raise ValueError("An id is not in the vocabulary.")

        # Bytes on either side of a control id do not combine into a character.
        run_bounds = np.union1d(bounds, np.flatnonzero(self.is_control[ids]))
        content_idx = np.append(np.flatnonzero(self.ends_start[ids]), len(ids))
        starts = bounds[:-1]
        n_leading = (
            np.minimum(
                content_idx[np.searchsorted(content_idx, starts)] + 1, bounds[1:]
            )
            - starts
        )
        ids[np.repeat(starts, n_leading) + concat_ranges(n_leading)] += len(
            self.is_control
        )

        surfaces = Ragged.from_arrow(self.surfaces.take(ids))
        runs = map(_decode_utf8, Ragged(surfaces.values, surfaces.bounds[run_bounds]))
        texts = Ragged.from_arrow(pa.array(runs, pa.large_string()))
        rows = Ragged(texts.values, texts.bounds[np.searchsorted(run_bounds, bounds)])
        return rows.to_arrow().view(pa.string())


def _decode_utf8(run: np.ndarray) -> str:
    try:
        return str(run, "utf-8")
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", str(run, "utf-8", "surrogateescape"))


def _parse_embedded_message(
    content: bytes, field_number: int
) -> dict[int, int | bytes]:
    """Parse an embedded message's fields. If it is repeated, later values take precedence."""
    return dict(
        _fields(
            b"".join(value for key, value in _fields(content) if key == field_number)
        )
    )


def _fields(content: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs, which the library does not expose."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = content[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(content):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, content[offset - size : offset]
