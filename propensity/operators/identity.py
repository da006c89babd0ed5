"""Deterministic content-based row ids for sources that have no id column.

A row is identified by its content hash and a sequence number among its duplicates. Neither depends
on row order, file layout or partitioning, so a split based on these ids is reproducible on any
cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    first,
    least,
    lit,
    md5,
    sequence,
    struct,
    substring_index,
    to_json,
)

from propensity.concurrency import parallelism
from propensity.functions.cells import column

DUPLICATES_PER_TASK = 100_000

# Set explicitly so that session configuration cannot change a row's key.
_JSON_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def number_duplicates(
    df: DataFrame, content: Column, copies_per_task: int = DUPLICATES_PER_TASK
) -> DataFrame:
    """Return each row as a ``record`` struct with its ``record_key`` and a 1-based ``copy_no``.

    The key is the MD5 of the ``content`` string; rows with the same content must be identical.
    Duplicates are counted before the shuffle and exploded after it, so a heavily duplicated record
    is shuffled once per task and then numbered in parallel.
    """
    counts_df = (
        df.select(md5(content).alias("record_key"), struct("*").alias("record"))
        .groupBy("record_key")
        .agg(first("record").alias("record"), count("*").alias("n_copies"))
    )
    n_copies = col("n_copies")
    first_copy = col("first_copy")
    unskewed_df = counts_df.where(n_copies <= copies_per_task).withColumn(
        "first_copy", lit(1)
    )
    skewed_df = (
        counts_df.where(n_copies > copies_per_task)
        .withColumn(
            "first_copy", explode(sequence(lit(1), n_copies, lit(copies_per_task)))
        )
        .repartition(parallelism(df.sparkSession), "record_key", "first_copy")
    )
    copy_numbers = sequence(
        first_copy, least(n_copies, first_copy + (copies_per_task - 1))
    )
    return unskewed_df.union(skewed_df).select(
        "record_key", explode(copy_numbers).alias("copy_no"), "record"
    )


def content_id() -> Column:
    """Build the unique id ``<record_key>:<copy_no>`` for a row from :func:`number_duplicates`."""
    return concat_ws(":", "record_key", "copy_no")


def parse_content_id(id_column: str) -> list[Column]:
    """Parse a :func:`content_id` into its ``record_key`` and ``copy_no``."""
    record_key, copy_no = (substring_index(id_column, ":", side) for side in (1, -1))
    return [record_key.alias("record_key"), copy_no.cast("long").alias("copy_no")]


def with_row_ids(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Add row ids derived from all column values, unless ``id_column`` already exists."""
    if id_column in df.columns:
        return df
    content = to_json(struct(*map(column, df.columns)), _JSON_FORMAT)
    return number_duplicates(df, content).select(
        content_id().alias(id_column), "record.*"
    )
