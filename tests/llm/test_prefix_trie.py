"""Test the prefix trie against a brute-force reference. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from propensity.llm import jobs
from propensity.llm.prefix_trie import build_prefix_trie
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(len, members):
        children[node[:-1]].add(node)

    def get_subtree(node: tuple) -> list[tuple]:
        return [node, *(n for child in children[node] for n in get_subtree(child))]

    rows = []
    for node, ids in members.items():
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(node)
        )
        n_leaves = sum(not children[n] for n in get_subtree(node))
        saved_chars = sum(
            (len(members[n]) - 1) * len(n[-1][1]) for n in get_subtree(node) if n
        )
        parent = members[node[:-1]][0] if node else None
        counts = len(ids), len(children[node]), n_leaves, saved_chars
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("turns_per_block", [100_000, 30])
def test_trie_matches_reference_for_any_number_of_merge_rounds(
    spark, many_partitions, turns_per_block
):
    rng = random.Random(turns_per_block)
    choices = [("user", "a"), ("user", "bb😀"), ("assistant", "a"), ("", "")]
    chain = [("user", f"step {n}") for n in range(60)]
    turn_lists = [rng.choices(choices, k=rng.randrange(8)) for _ in range(500)]
    turn_lists += [[choices[0], ("assistant", f"own {n}")] for n in range(400)] + [
        choices[:2]
    ] * 500
    turn_lists += [chain[:n] + choices[: n % 2] for n in range(61)]
    conversations = dict(
        zip(rng.sample(range(-20_000, 20_000), len(turn_lists)), turn_lists)
    )

    rows = [
        (key, i, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids = table(spark, zip(conversations), "conv_id long")
    trie = build_prefix_trie(table(spark, rows, SCHEMA), ids, turns_per_block)
    assert_same_rows(jobs.trie_report(trie), reference_trie_rows(conversations))
    nodes = {row.node_key: row for row in trie.nodes.collect()}
    assert all(
        nodes[row.parent_key].depth == row.depth - 1
        for row in nodes.values()
        if row.depth
    )


def test_handles_edge_case_rows(spark):
    long_text = "long " * 400_000
    rows = [(n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, 5, "a", "bc"), (21, 5, "ab", "c"), (None, 0, "user", "unfiled")]
    rows += [(22, 1, None, "x"), (22, 1, None, "x"), (22, None, "user", long_text)]
    rows += [(2**63 - 1, -1, "user", long_text), (-(2**63), 0, "user", long_text + ".")]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[1] is not None):
        conversations[conv_id].append((role or "", text or ""))
    del conversations[None]
    result = jobs.trie_report(build_prefix_trie(table(spark, rows, SCHEMA)))
    assert_same_rows(result, reference_trie_rows(conversations))


def test_tied_turns_sort_deterministically_regardless_of_input_order(spark):
    tied = [("user", "one"), ("user", "other")]
    rows = [(1, 0, *turn) for turn in tied] + [(2, 0, *turn) for turn in reversed(tied)]
    nodes = build_prefix_trie(table(spark, rows, SCHEMA)).nodes
    assert_same_rows(nodes.select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)])


def test_empty_input_returns_no_nodes(spark):
    assert jobs.trie_report(build_prefix_trie(table(spark, [], SCHEMA))).collect() == []


def test_job_covers_all_conversations(spark, data_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{data_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"] or "", row["text"] or ""))
    assert_same_rows(
        jobs.conversation_trie(spark, data_dir), reference_trie_rows(conversations)
    )
