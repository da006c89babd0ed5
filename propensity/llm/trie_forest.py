"""Union-find construction of the partial prefix trie for a block of sorted conversations.

Adjacent conversations are linked by an edge whose depth is their common prefix length in turns.
Edges are processed deepest first, each merging two components under a branching node at its depth.

A node on neither the block's first nor last path has all its members in the block and is finalised.
The rest of the forest is contracted into those two boundary paths as per-depth subtree statistics.
They have the same format as conversations, so the same procedure merges them across blocks.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa

# A path is the concatenation of one digest per turn. A node's key is the digest of its path.
DIGEST_BYTES = 16

_MIN_BLOCK_ROWS = 8


class NodeStats(NamedTuple):
    """Statistics accumulated for the conversations that end at or below a node."""

    conv_id: int
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int


_STATS_FIELDS = [(name, pa.int64()) for name in NodeStats._fields]
_NODE_TYPE = pa.struct(
    [
        ("node_key", pa.binary()),
        ("parent_key", pa.binary()),
        ("depth", pa.int64()),
        *_STATS_FIELDS,
    ]
    + [("parent_conv_id", pa.int64())]
)
_DEPTH_STATS_TYPE = pa.list_(pa.struct([("depth", pa.int64()), *_STATS_FIELDS]))
_PATH_TYPE = pa.struct(
    [
        ("path", pa.binary()),
        ("lengths", pa.list_(pa.int32())),
        ("tallies", _DEPTH_STATS_TYPE),
    ]
)
FOREST_SCHEMA = pa.schema([("node", _NODE_TYPE), ("contracted", _PATH_TYPE)])


@dataclass
class _Component:
    """Adjacent conversations that share their first ``depth`` turns.

    ``tallies`` holds statistics for each level up to ``depth`` where a conversation ends or a
    subtree is attached. ``children`` holds the finalised children of the deepest node. An open
    component includes the block's first or last conversation, so its nodes may span other blocks.
    """

    path: bytes
    lengths: list[int]
    tallies: dict[int, NodeStats]
    depth: int
    is_open: bool = False
    keys: list[bytes] | None = None
    children: list[list] = field(default_factory=list)

    def add(self, depth: int, stats: NodeStats) -> None:
        if existing := self.tallies.get(depth):
            counts = (count + delta for count, delta in zip(existing[1:], stats[1:]))
            stats = NodeStats(min(existing.conv_id, stats.conv_id), *counts)
        self.tallies[depth] = stats

    def climb(self, depth: int, finalised: list[list]) -> None:
        """Finalise the shared path's nodes deeper than ``depth``, unless the component is open."""
        while self.depth > depth and not self.is_open:
            self.keys = self.keys or _prefix_keys(self.path)
            conv_id, n_convs, n_children, n_leaves, saved_tokens = self.tallies.pop(
                self.depth
            )
            saved_tokens += (
                (n_convs - 1) * self.lengths[self.depth - 1] if self.depth else 0
            )
            stats = NodeStats(conv_id, n_convs, n_children, n_leaves or 1, saved_tokens)
            for child in self.children:
                child[-1] = conv_id
            parent_key = self.keys[self.depth - 1] if self.depth else None
            self.children = [
                [self.keys[self.depth], parent_key, self.depth, *stats, None]
            ]
            finalised += self.children
            self.depth -= 1
            self.add(self.depth, stats._replace(n_children=1))


def contract_blocks(
    batches: Iterator[pa.RecordBatch], n_turns: int
) -> Iterator[pa.RecordBatch]:
    """Yield a ``FOREST_SCHEMA`` batch per block of sorted paths with about ``n_turns`` turns."""
    block, size = [], 0
    for component in _read_components(batches):
        block.append(component)
        size += component.depth + 1
        if size >= n_turns and len(block) >= _MIN_BLOCK_ROWS:
            yield _build_forest_batch(block, is_whole=False)
            block, size = [], 0
    if block:
        yield _build_forest_batch(block, is_whole=False)


def finish_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all remaining paths into one ``FOREST_SCHEMA`` batch with every node finalised."""
    if block := list(_read_components(batches)):
        yield _build_forest_batch(block, is_whole=True)


def _build_forest_batch(block: list[_Component], is_whole: bool) -> pa.RecordBatch:
    block[0].is_open = block[-1].is_open = not is_whole
    parents, finalised = list(range(len(block))), []

    def find(member: int) -> int:
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    edges = [
        (_common_prefix_length(*pair), left)
        for left, pair in enumerate(pairwise(block))
    ]
    for depth, left in sorted(edges, reverse=True):
        roots = find(left), find(left + 1)
        # An open component must stay the root because its path is carried into the next round.
        # Otherwise, merge the smaller component into the larger.
        source, target = sorted(
            roots, key=lambda i: (block[i].is_open, len(block[i].children))
        )
        for root in roots:
            block[root].climb(depth, finalised)
        parents[source] = target
        if not block[source].is_open:
            block[target].children += block[source].children
            for entry in block[source].tallies.items():
                block[target].add(*entry)
    block[find(0)].climb(-1, finalised)

    contracted = [
        (
            comp.path,
            comp.lengths,
            [(depth, *stats) for depth, stats in comp.tallies.items()],
        )
        for comp in block
        if comp.is_open
    ]
    nodes = pa.array([*map(tuple, finalised), *[None] * len(contracted)], _NODE_TYPE)
    return pa.record_batch(
        [nodes, pa.array([None] * len(finalised) + contracted, _PATH_TYPE)],
        FOREST_SCHEMA,
    )


def _read_components(batches: Iterator[pa.RecordBatch]) -> Iterator[_Component]:
    for batch in batches:
        for path, lengths, entries in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            stats_by_depth = {
                entry.pop("depth"): NodeStats(**entry) for entry in entries
            }
            yield _Component(path, lengths, stats_by_depth, len(lengths))


def _common_prefix_length(left: _Component, right: _Component) -> int:
    length = 0
    max_length = min(left.depth, right.depth)
    while length < max_length:
        turn = slice(length * DIGEST_BYTES, (length + 1) * DIGEST_BYTES)
        if left.path[turn] != right.path[turn]:
            break
        length += 1
    return length


def _prefix_keys(path: bytes) -> list[bytes]:
    digest, keys = hashlib.sha256(), []
    for start in range(0, len(path) + 1, DIGEST_BYTES):
        keys.append(digest.digest()[:DIGEST_BYTES])
        digest.update(path[start : start + DIGEST_BYTES])
    return keys
