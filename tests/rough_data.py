"""Build a dirty copy of the campaign tables. All injected data quality issues are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

N_FILES = 3

_UNCHANGED_TABLES = ("saved_models", "model_terms", "feature_dictionary")
_NON_NULL_COLUMNS = {
    "campaign_contacts": ("row_id",),
    "extended_contacts": ("row_id",),
    "contact_lines": ("line_id", "file_name", "line_no"),
    "score_requests": ("request_id", "received_at"),
    "form_entries": ("entry_id", "submitted_at"),
    "request_outcomes": ("outcome_id", "request_id", "recorded_at"),
    "logged_scores": ("score_id", "model_name", "split_name", "scored_at"),
}
_SKEWED_COLUMNS = {
    "campaign_contacts": ("branch_id", "client_id", "balance"),
    "contact_lines": ("file_name",),
    "score_requests": ("branch_id", "client_id"),
    "request_outcomes": ("request_id",),
    "logged_scores": ("row_id", "probability"),
}
_REDELIVERED_TABLES = ("score_requests", "form_entries", "request_outcomes")
_EDGE_CASE_JOB_VALUES = (
    "",
    " ",
    "UNKNOWN",
    "a'b`c\\d${e}",
    "two\nlines",
    "\U0001f600",
    "～",
    "x" * 3000,
)


def write_dirty_copy(source: Path, target: Path) -> None:
    rng = random.Random(7)
    table_names = (*_NON_NULL_COLUMNS, *_UNCHANGED_TABLES)
    tables = {name: pq.read_table(source / f"{name}.parquet") for name in table_names}
    rows = {
        name: _make_dirty_rows(name, tables[name], rng) for name in _NON_NULL_COLUMNS
    }
    _add_boundary_cases(rows["score_requests"], rows["request_outcomes"])
    for name in _REDELIVERED_TABLES:
        rows[name] += rng.choices(rows[name], k=40) + [rows[name][9]] * (
            len(rows[name]) // 2
        )
    for name, table in tables.items():
        if name in rows:
            rng.shuffle(rows[name])
            table = pa.Table.from_pylist(rows[name], table.schema)
        _write_part_files(table, target / f"{name}.parquet")


def _make_dirty_rows(
    table_name: str, table: pa.Table, rng: random.Random
) -> list[dict]:
    key_column = table.column_names[0]
    rows = list({row[key_column]: row for row in table.to_pylist()}.values())
    for column in _SKEWED_COLUMNS.get(table_name, ()):
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = rows[0][column]
    for column in table.column_names:
        if column not in _NON_NULL_COLUMNS[table_name]:
            for row in rng.sample(rows, len(rows) // 30):
                row[column] = None
    if "job" in table.column_names:
        _inject_values(rows, "job", _EDGE_CASE_JOB_VALUES * 3, rng)
    if "balance" in table.column_names:
        _inject_values(rows, "balance", (math.nan, -0.0, 0.0), rng)
    if table_name == "logged_scores":
        _inject_values(
            rows,
            "probability",
            (math.nan, 0.0, 1.0, 0.3, 0.5, 1e-200, -0.1, 1.5) * 3,
            rng,
        )
    if table_name == "score_requests":
        _inject_values(rows, "balance", (1e12, -1e12), rng)
    return rows


def _inject_values(
    rows: list[dict], column: str, values: Sequence, rng: random.Random
) -> None:
    for row, value in zip(rng.sample(rows, len(values)), values):
        row[column] = value


def _add_boundary_cases(requests: list[dict], outcomes: list[dict]) -> None:
    """Append requests with tied scores, with arrival and outcome times on both sides of each cutoff."""
    template = next(row for row in requests if None not in row.values())
    requested_at = template["requested_at"]
    epsilon = timedelta(microseconds=1)
    delays = (-epsilon, timedelta(0), timedelta(days=30), timedelta(days=30) + epsilon)
    for i in range(1, 41):
        received_at = requested_at + timedelta(hours=1) + epsilon * (i % 2)
        overrides = {
            "request_id": -i,
            "client_id": -(i // 2),
            "received_at": received_at,
        }
        requests.append(template | overrides | {"poutcome": "success"})
        outcome = {
            "recorded_at": requested_at + delays[i % 4],
            "y": "yes" if i % 3 else "no",
        }
        outcomes.append({"outcome_id": -i, "request_id": -1 - i // 8} | outcome)


def _write_part_files(table: pa.Table, output_dir: Path) -> None:
    output_dir.mkdir()
    rows_per_file = math.ceil(table.num_rows / N_FILES)
    for part in range(N_FILES):
        pq.write_table(
            table.slice(part * rows_per_file, rows_per_file),
            output_dir / f"part-{part}.parquet",
        )
