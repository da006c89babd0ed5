"""Helpers for comparing tables regardless of row order, with a tolerance for floats only."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB, with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).to_view(path.stem)
    return connection.sql(query)


def assert_matches_sql(
    result_df: DataFrame,
    data_dir: str,
    query: str,
    collected_rows: Iterable[Sequence] | None = None,
) -> None:
    expected = run_sql(data_dir, query)
    assert result_df.columns == expected.columns
    assert_same_rows(
        result_df if collected_rows is None else collected_rows, expected.fetchall()
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_is_close, left, right))
        assert rows_match, f"{left} is not {right}"


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [math.inf if math.isnan(value) else value for value in floats]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return left == right
