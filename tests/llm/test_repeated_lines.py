import random

import pytest

from propensity.llm.repeated_lines import RunRule, remove_repeated_runs
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def reference_line_dedup(rows: list[tuple], rule: RunRule) -> dict:
    """Deduplicate by brute force, checking line runs of every length against all earlier runs."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start, len(non_blank)):
                run = tuple(line for _, line in non_blank[start : end + 1])
                is_long = (
                    len(run) >= rule.min_lines
                    or len(" ".join(run).split()) >= rule.min_words
                )
                if is_long and run in seen:
                    removed.update(range(non_blank[start][0], non_blank[end][0] + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = (deduped_text, sorted(removed))
    return result


@pytest.mark.parametrize("rule", [RunRule(), RunRule(1, 50), RunRule(5, 31)])
def test_line_dedup_matches_reference(spark, many_partitions, rule):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c d",
        "e",
        "f",
        generate_text(30, 1),
        generate_text(20, 2),
        generate_text(55, 3),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(80)]
    rows += [(100 + n, f"own {n}\nmenu\nof\nall\nthe\npages") for n in range(250)]
    result = remove_repeated_runs(documents(spark, rows), rule).collect()
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in result
    } == reference_line_dedup(rows, rule)


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"top\n{long_text}\nend"),
    ]
    rows += [
        (None, "p\nq\nr"),
        (22, "p\nq\nr"),
        (23, "x\ny\nz"),
        (23, "x\ny\nz"),
        (24, "k\n" * 9),
    ]
    docs = documents(spark, rows)
    result = remove_repeated_runs(docs).collect()
    deduped_texts = {21: "top\nend", 22: "", 24: "k\n"}
    expected = [(doc_id, deduped_texts.get(doc_id, text)) for doc_id, text in rows]
    assert sorted((row[:2] for row in result), key=repr) == sorted(expected, key=repr)
    assert {row[2:-1] for row in result} == {tuple(docs.columns[2:])}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
