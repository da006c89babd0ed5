"""Build a trie of conversation prefixes to find branch points and measure prefix-sharing savings.

Turns are hashed map-side to 128-bit digests, so no text is shuffled, and identical conversations
are aggregated before sorting. Each task builds a forest for its range partition of the sorted paths
and contracts it to its boundary paths. These are sorted and merged in the same way until one task
can process the remainder. This avoids skew when most conversations share a prefix.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from propensity.concurrency import parallelism
from propensity.llm.documents import sanitise_text
from propensity.llm.skew import salted_join
from propensity.llm.trie_forest import (
    DIGEST_BYTES,
    FOREST_SCHEMA,
    contract_blocks,
    finish_trie,
)
from propensity.sources.storage import stored

TURNS_PER_BLOCK = 100_000

_BLOCKS_PER_TASK = 16
_MIN_PATHS_PER_TASK = 16
# Conversation ids are collected in parts of at most 2**_ID_BITS_PER_PART ids.
_ID_BITS_PER_PART = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames. ``ends`` maps each ``conv_id`` to its terminal ``node_key``.

    ``nodes`` has one row per distinct prefix of turns, starting with the root at ``depth`` 0:

    - ``node_key`` and ``parent_key``: the node and its parent (null for the root).
    - ``n_convs``: the number of conversations with this prefix.
    - ``conv_id``: the minimum id among them. The node represents its turn number ``depth``.
    - ``parent_conv_id``: the parent node's ``conv_id``.
    - ``n_children`` and ``n_leaves``: the number of direct children and of leaves in the subtree.
    - ``saved_tokens``: the code points saved by storing each turn in the subtree only once.

    A node's subtree includes the node itself.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build a trie from ``turns`` with an integer ``conv_id``, ``turn``, ``role`` and ``text``.

    Two turns are equal if their role and full text match, treating null as empty. Turns are ordered
    by ``turn`` with nulls first and ties broken by digest; duplicate rows count as repeated turns.
    Rows with a null ``conv_id`` are dropped, and other columns are ignored. An id found only in
    ``conversations`` is an empty conversation that ends at the root. Input with no conversations
    produces no nodes. Each conversation must fit in one row, at 20 bytes per turn regardless of
    text length.
    """
    paths = stored(_paths(turns, conversations))
    ends = paths.select("conv_id", _digest(col("path")).alias("node_key"))
    zero_counts = (
        lit(0).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")
    )
    initial_stats = struct(
        size("lengths").alias("depth"), "conv_id", "n_convs", *zero_counts
    )
    pending_paths = (
        paths.groupBy("path", "lengths")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
        .select("path", "lengths", array(initial_stats).alias("tallies"))
    )

    nodes_by_round = []
    n_tasks = _n_tasks(paths, turns_per_block)
    while True:
        build_forest = (
            partial(contract_blocks, n_turns=turns_per_block)
            if n_tasks
            else finish_trie
        )
        sorted_paths = pending_paths.repartitionByRange(
            n_tasks or 1, "path"
        ).sortWithinPartitions("path")
        forests = stored(
            sorted_paths.mapInArrow(build_forest, from_arrow_schema(FOREST_SCHEMA))
        )
        nodes_by_round.append(forests.where(isnotnull("node")).select("node.*"))
        if not n_tasks:
            return PrefixTrie(_with_parents(nodes_by_round), ends)
        pending_paths = forests.where(isnotnull("contracted")).select("contracted.*")
        n_tasks = _n_tasks(pending_paths, turns_per_block, may_finish=True)


def end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node_key`` from its ascending, comma-separated ids.

    Id ranges are serialized in parallel and then streamed through the hash one part at a time, so
    any number of conversations can end at the same node.
    """
    part_no = shiftright("conv_id", _ID_BITS_PER_PART).alias("part_no")
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy("node_key", part_no).agg(ids.cast("binary").alias("ids"))
    sorted_parts = parts.repartition("node_key").sortWithinPartitions(
        "node_key", "part_no"
    )
    return sorted_parts.mapInArrow(
        _hash_id_parts, "node_key binary, ends_sha256 string"
    )


def _hash_id_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(parts: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(parts)[1])
        for _, ids in parts:
            digest.update(b"," + ids)
        return digest.hexdigest()

    row_batches = (
        zip(batch["node_key"].to_pylist(), batch["ids"].to_pylist())
        for batch in batches
    )
    by_node = groupby((row for rows in row_batches for row in rows), itemgetter(0))
    digests = (
        {"node_key": key, "ends_sha256": compute_digest(parts)}
        for key, parts in by_node
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` of turn digests and the ``lengths`` of its texts."""
    conv_id = col("conv_id").cast("long")
    role = sanitise_text("role")
    text = sanitise_text()
    digest = _digest(concat(length(role).cast("string"), lit(":"), role, text))
    step = struct("turn", digest.alias("digest"), length(text).alias("length"))
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    sorted_steps = sort_array(collect_list("step")).alias("steps")
    grouped = steps.where(isnotnull("conv_id")).groupBy("conv_id").agg(sorted_steps)
    path = unhex(array_join(transform("steps.digest", lambda x: F.hex(x)), ""))
    return grouped.select(
        "conv_id", path.alias("path"), col("steps.length").alias("lengths")
    )


def _digest(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 2 * DIGEST_BYTES))


def _n_tasks(paths: DataFrame, turns_per_block: int, may_finish: bool = False) -> int:
    """Return the task count for contracting materialized paths, or 0 to run the final round."""
    n_paths, n_turns = paths.agg(
        count("*"), zeroifnull(F.sum(size("lengths") + 1))
    ).first()
    if may_finish and (n_turns <= turns_per_block or n_paths <= _MIN_PATHS_PER_TASK):
        return 0
    required_tasks = math.ceil(n_turns / turns_per_block / _BLOCKS_PER_TASK)
    return max(
        1,
        min(
            max(required_tasks, parallelism(paths.sparkSession)),
            n_paths // _MIN_PATHS_PER_TASK,
        ),
    )


def _with_parents(nodes_by_round: list[DataFrame]) -> DataFrame:
    """Union all nodes, filling ``parent_conv_id`` where a later round finalized the parent."""
    nodes = reduce(DataFrame.union, nodes_by_round)
    is_unresolved = isnull("parent_conv_id") & isnotnull("parent_key")
    later_nodes = reduce(DataFrame.union, nodes_by_round[1:]).select(
        "node_key", "conv_id", "n_children"
    )
    parents = later_nodes.toDF("parent_key", "parent_conv_id", "n_siblings")
    unresolved_nodes = nodes.where(is_unresolved).drop("parent_conv_id")
    resolved_nodes = salted_join(unresolved_nodes, parents, "parent_key", "n_siblings")
    return nodes.where(~is_unresolved).union(resolved_nodes.select(*nodes.columns))
