"""Cost-balanced packing of tokenized documents into fixed-capacity sequences.

Attention does not cross document boundaries, so a sequence of a few long documents costs more than
one of many short ones. Pieces are assigned longest first to the lowest-cost sequence with enough
free space, which balances both cost and utilization.

The corpus is hash-partitioned into pools of bounded size that are packed independently. Each pool
is a random sample, so all have the same length distribution. Token ids are shuffled once, and a
task processes at most eight pools regardless of corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from propensity.errors import InvalidInputError
from propensity.llm.tokens import ID_BYTES, count_ids, pack_ids, tokenize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)
_SEQUENCES_PER_POOL = 1 << 32
# Each task rebuilds its word cache, so coalesce small splits as long as no core is left idle.
_TEXT_BYTES_PER_TASK = 128 << 20
_POOLS_PER_TASK = 8


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and cost model for packing.

    A piece of ``n`` tokens costs ``n + quadratic_cost * n**2``; for a transformer of width ``d``,
    ``quadratic_cost`` is about ``1 / 12d``. Pieces are never split to fill a gap of fewer than
    ``min_gap`` tokens.
    """

    capacity: int = 2048
    quadratic_cost: float = 1 / (12 * 1024)
    min_gap: int = 16

    def cost(self, n_tokens: int | np.ndarray) -> float | np.ndarray:
        """Return a piece's compute cost, in units of the linear-layer cost of one token."""
        return n_tokens + self.quadratic_cost * n_tokens * n_tokens


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign every token to exactly one sequence.

    ``tokenizer`` is a JSON definition for the ``tokenizers`` library. Returns one row per piece:
    ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` ids, ``sequence_id``
    (unique, not consecutive), ``offset`` in that sequence, ``cost`` and the binary ``ids``. A pool
    holds about ``pool_bytes`` of text, and the result does not depend on partitioning.

    A null or empty text yields only ``end_id``. Long texts span as many sequences and pools as
    needed. Every row is packed, and null or duplicate document ids are passed through. Ties in
    length are broken by ``doc_id``, and other columns are ignored. Empty input returns no pieces.
    """
    if (
        min(config.capacity, config.min_gap, pool_bytes) < 1
        or config.quadratic_cost < 0
    ):
        raise InvalidInputError(
            "Sizes must be positive and the quadratic cost not negative."
        )
    n_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 1
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * ceil(n_bytes / _TEXT_BYTES_PER_TASK / n_cores)
    ids = concat(tokenize("text", tokenizer), lit(pack_ids([end_id])))
    encoded = docs.coalesce(n_tasks).select(
        col("doc_id").cast("long"), ids.alias("all_ids")
    )
    pieces = encoded.select(
        "doc_id", inline(_split_into_pieces(col("all_ids"), config.capacity))
    )
    n_pools = ceil(n_bytes / pool_bytes)
    return (
        pieces.withColumn(
            "pool", pmod(xxhash64("doc_id", "start", "ids"), n_pools).cast("int")
        )
        .repartitionById(
            min(n_pools, n_cores * ceil(n_pools / _POOLS_PER_TASK / n_cores)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(lambda pieces: _pack_pool(pieces, config), _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, piece ``lengths`` and ``cost``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(repeat(lit(pack_ids([pad_id]).hex()), pad_length.cast("int")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        "cost",
    )


def place_pieces(
    lengths: Sequence[int], config: PackingConfig
) -> Iterator[tuple[int, ...]]:
    """Yield ``(piece, start in the piece, length, sequence, offset)`` for each placement.

    Piece lengths must not exceed the capacity. Packing starts with the minimum number of sequences
    that could hold all tokens. A piece that fits in none is split to fill the largest gap, and its
    remainder is requeued. A new sequence is opened only if that gap is smaller than ``min_gap``.
    """
    queue = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapify(queue)
    n_sequences = ceil(sum(lengths) / config.capacity)
    # Lengths are non-increasing, so a sequence with space for one piece also fits any later one.
    eligible_heap = [
        (0.0, sequence, config.capacity) for sequence in range(n_sequences)
    ]
    gap_heap: list[tuple[int, float, int]] = []

    def peek_largest_gap() -> int:
        return -gap_heap[0][0] if gap_heap else 0

    def promote_largest_gap() -> None:
        negated_gap, cost, sequence = heappop(gap_heap)
        heappush(eligible_heap, (cost, sequence, -negated_gap))

    while queue:
        negated_length, piece, start = heappop(queue)
        length = -negated_length
        while peek_largest_gap() >= length:
            promote_largest_gap()
        if not eligible_heap and peek_largest_gap() >= config.min_gap:
            length = peek_largest_gap()
            heappush(queue, (negated_length + length, piece, start + length))
            promote_largest_gap()
        elif not eligible_heap:
            eligible_heap.append((0.0, n_sequences, config.capacity))
            n_sequences += 1
        cost, sequence, gap = heappop(eligible_heap)
        yield piece, start, length, sequence, config.capacity - gap
        heappush(gap_heap, (length - gap, cost + config.cost(length), sequence))


def _split_into_pieces(ids: Column, capacity: int) -> Column:
    """Split a document into ``(start, doc_tokens, ids)`` pieces of at most ``capacity`` tokens."""
    return transform(
        F.sequence(lit(0), count_ids(ids) - 1, lit(capacity)),
        lambda start: struct(
            start.alias("start"),
            count_ids(ids).alias("doc_tokens"),
            substring(
                ids, (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
            ).alias("ids"),
        ),
    )


def _pack_pool(pieces: pa.Table, config: PackingConfig) -> pa.Table:
    pieces = pieces.sort_by([(name, "ascending") for name in pieces.column_names])
    ids = pieces["ids"].to_pylist()
    placements = list(place_pieces([len(piece) // ID_BYTES for piece in ids], config))
    piece_idx, start_in_piece, length, sequence, offset = map(
        np.array, zip(*placements)
    )
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "start": pieces["start"].to_numpy()[piece_idx] + start_in_piece,
            "length": length,
            "doc_tokens": pieces["doc_tokens"].take(piece_idx),
            "sequence_id": pieces["pool"][0].as_py() * _SEQUENCES_PER_POOL + sequence,
            "offset": offset,
            "cost": config.cost(length.astype(float)),
            "ids": [
                ids[i][ID_BYTES * pos : ID_BYTES * (pos + n)]
                for i, pos, n, _, _ in placements
            ],
        }
    )
