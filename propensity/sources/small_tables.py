"""Helpers for small model and report tables, the only data transferred between Spark and Python."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from propensity.concurrency import map_concurrently
from propensity.errors import TooLargeError

MAX_ROWS = 200_000


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_ROWS
) -> list[Row]:
    """Collect a DataFrame to the driver, raising an error if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"More than {max_rows:,} rows of {description}.")
    return rows


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, in a single partition so it is written as one file."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = [pa.array(values) for values in zip(*rows)]
    if not columns:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(columns, names=schema.names), schema
    ).coalesce(1)


def computed_once(report: DataFrame) -> DataFrame:
    """Materialise a small aggregate so downstream tables do not rescan its input."""
    return create_small_table(
        report.sparkSession, collect_small(report, "a report"), report.schema
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Eagerly evaluate a join input and broadcast it if it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged for a shuffle join.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return broadcast(create_small_table(df.sparkSession, rows, df.schema))


def concat_report_columns(*reports: DataFrame) -> DataFrame:
    """Concatenate the columns of several single-row reports into one row."""
    spark = reports[0].sparkSession
    rows = map_concurrently(
        spark, lambda report: collect_small(report, "a one-row report", 1), reports
    )
    schema = StructType([field for report in reports for field in report.schema])
    return create_small_table(
        spark, [[value for (row,) in rows for value in row]], schema
    )
