"""Embed fitted values as query literals so that a model can be applied without a join."""

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, crc32, from_json, lit

_LEVELS_PER_BUCKET = 32


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array column, possibly nested.

    The values are serialised as one JSON string that the optimizer constant-folds, so neither the
    query plan nor the generated code gains a node per element.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def position_in(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``levels``: 0 if absent, null for null input.

    Long lists are split into hash buckets, so lookup cost is independent of vocabulary size.
    """
    n_buckets = len(levels) // _LEVELS_PER_BUCKET
    if n_buckets <= 1:
        return array_position(array_literal(levels, "string"), value).cast("int")

    bucket_levels = [[] for _ in range(n_buckets)]
    bucket_positions = [[0] for _ in range(n_buckets)]
    for position, level in enumerate(levels, start=1):
        bucket_id = zlib.crc32(level.encode()) % n_buckets
        bucket_levels[bucket_id].append(level)
        bucket_positions[bucket_id].append(position)
    bucket = (crc32(value.cast("binary")) % n_buckets).cast("int")
    index = array_position(
        array_literal(bucket_levels, "array<string>")[bucket], value
    ).cast("int")
    return array_literal(bucket_positions, "array<int>")[bucket][index]
