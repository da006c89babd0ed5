"""Document schema conventions and helpers for joining operator verdicts back to documents.

A document has an integer ``doc_id`` and a ``text`` column. Operators read only the columns they
need and pass the rest through in a struct, so extra column names cannot collide.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"

# Per-task memory limit for the build side of a hash join, which cannot spill to disk.
HASHED_BYTES_SETTING = "spark.propensity.hashedBytesPerTask"
_HASHED_BYTES = 64 << 20
_BYTES_PER_ROW, _BYTES_PER_ELEMENT = 128, 8


def sanitise_text(text: Column | str = "text") -> Column:
    """Return valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs and sorts by ``doc_id`` first."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash or sort-merge join hint based on the estimated size of ``df``.

    ``df`` is a materialised table of keys, numbers and numeric arrays to be joined to documents.
    It grows with the corpus, so it is never broadcast. If the size per partition is small enough,
    a shuffle hash join avoids sorting the texts. Otherwise a sort-merge join is used, which can
    spill to disk.
    """
    conf = df.sparkSession.conf
    max_task_bytes = int(conf.get(HASHED_BYTES_SETTING, str(_HASHED_BYTES)))
    array_sizes = (
        array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    )
    n_elements = sum(map(zeroifnull, array_sizes), lit(0).cast("long"))
    (estimated_bytes,) = df.agg(
        F.sum(_BYTES_PER_ROW + _BYTES_PER_ELEMENT * n_elements)
    ).first()
    fits_in_memory = (estimated_bytes or 0) <= max_task_bytes * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def join_verdicts(
    docs: DataFrame, verdicts: DataFrame, how: str, merge_repeats: bool = False
) -> DataFrame:
    """Join documents, each wrapped in a ``row`` struct, to a narrow verdict table on ``row_key``.

    If ``merge_repeats`` is set, rows with the same ID and text are deduplicated, keeping the one
    whose other columns sort first as JSON. The texts are shuffled once in either case.
    :func:`with_join_hint` scans ``verdicts`` to estimate its size, so it should be cheap to read
    twice.
    """
    # Spark reuses partitioning on plain columns, but not on structs or null-safe join keys.
    key_exprs = [
        zeroifnull("row_key.doc_id"),
        isnull("row_key.doc_id"),
        col("row_key.text_hash"),
    ]
    join_keys = dict(zip(["known_id", "lacks_id", "text_hash"], key_exprs))
    keyed_docs = (
        docs.select(row_key(), struct("*").alias("row"))
        .withColumns(join_keys)
        .drop("row_key")
    )
    if merge_repeats:
        tiebreaker = to_json(col("row").dropFields("text"))
        keyed_docs = keyed_docs.groupBy(*join_keys).agg(
            min_by("row", tiebreaker).alias("row")
        )
    return keyed_docs.join(
        with_join_hint(verdicts.withColumns(join_keys)), [*join_keys], how
    )


def without(
    docs: DataFrame, rejected: DataFrame, merge_repeats: bool = False
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``row_key``, preserving the input columns."""
    return join_verdicts(docs, rejected, "left_anti", merge_repeats).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), func)[0]
