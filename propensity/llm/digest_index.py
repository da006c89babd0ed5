"""Exact deduplication against a persistent index of previously accepted texts.

The index is a Parquet table bucketed and sorted by digest. Each batch is deduplicated by digest and
joined to the index bucket by bucket, and unmatched digests are appended. Neither the index nor the
document text is shuffled. Only built-in Spark expressions are used.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lower,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from propensity.concurrency import parallelism
from propensity.errors import InvalidInputError
from propensity.llm.documents import WHITE_SPACE_RUN, row_key, sanitise_text
from propensity.llm.skew import salted_join
from propensity.sources.storage import glob_paths, scratch_folder, stored, touch

# Parquet files do not store the bucket count, so it is the suffix of an empty marker file's name.
_LAYOUT_MARKER = "_BUCKETS_"


def text_digest(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 of the text without ASCII whitespace. Null is treated as empty."""
    return unhex(sha2(regexp_replace(sanitise_text(text), WHITE_SPACE_RUN, ""), 256))


@dataclass(frozen=True)
class DigestIndex:
    """An on-disk index that maps each distinct text's digest to its retained document.

    The directory is self-describing, so no persistent catalog is needed. Only one job may write to
    it at a time.
    """

    spark: SparkSession
    path: str
    n_buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, n_buckets: int | None = None
    ) -> "DigestIndex":
        """Open the index at ``path``, creating it if it does not exist.

        ``n_buckets`` sets the number of merge tasks and defaults to the session's parallelism. It
        is fixed at creation; to change it, ``absorb`` the index into a new one.
        """
        path = path.rstrip("/")
        if n_buckets is not None and n_buckets < 1:
            raise InvalidInputError("An index needs at least one bucket.")
        if markers := glob_paths(spark, f"{path}/{_LAYOUT_MARKER}*"):
            existing_buckets = int(markers[0].rpartition(_LAYOUT_MARKER)[2])
            if n_buckets not in (None, existing_buckets):
                raise InvalidInputError(
                    f"The index at {path} has {existing_buckets} buckets."
                )
            return cls(spark, path, existing_buckets)
        n_buckets = n_buckets or parallelism(spark)
        touch(spark, f"{path}/{_LAYOUT_MARKER}{n_buckets}")
        return cls(spark, path, n_buckets)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append new digests to the index and return a keep/drop verdict for every document.

        Texts that differ only in ASCII whitespace are duplicates. If a text is already indexed,
        its original document is retained. Otherwise the duplicate with the most code points is
        retained, with ties broken by the smallest ``doc_id``. The operation is idempotent:
        rerunning a completed or failed batch adds no duplicates and returns the same verdicts.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (matching texts in this batch), ``kept``,
        ``text_sha256`` and ``row_key`` for each row; other input columns are ignored. Null, empty
        and blank texts are all duplicates of each other. Null IDs sort last when breaking ties.
        Rows with the same ID and text each count towards ``group_size`` and share one verdict.
        Empty input returns no rows and appends none. Texts of any length are hashed in full,
        without being shuffled.
        """
        digests = docs.select(
            row_key(),
            text_digest().alias("digest"),
            length(sanitise_text()).alias("n_chars"),
        )
        with scratch_folder(
            self.spark, "digests"
        ) as scratch_dir, self._as_table() as index_table:
            digests = stored(digests, scratch_dir)
            digest_groups = stored(_deduplicate_digests(digests), scratch_dir)
            new_digests = self._merge(digest_groups, index_table, "left_anti")
            new_digests.select("digest", "best").write.insertInto(index_table)

            retained = self._merge(digest_groups.drop("best"), index_table, "inner")
            verdicts = salted_join(
                digests, stored(retained, scratch_dir), "digest", "group_size"
            ).select(
                "row_key.doc_id",
                col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (col("row_key") == col("keeper")).alias("kept"),
                lower(F.hex("digest")).alias("text_sha256"),
                "row_key",
            )
            return stored(verdicts)

    def absorb(self, other: "DigestIndex") -> None:
        """Append missing digests from another index, writing one sorted file per bucket.

        Every batch adds a file to each bucket. Merging an index into a new one compacts those
        files and can change the bucket count. ``other`` is not modified, digests present in both
        indexes keep this index's document, and the operation is idempotent.
        """
        with self._as_table() as target, other._as_table() as source:
            self._merge(self.spark.table(source), target, "left_anti").write.insertInto(
                target
            )

    def _merge(self, batch: DataFrame, index_table: str, how: str) -> DataFrame:
        """Sort-merge join a batch to the index, shuffling only the batch to match the buckets."""
        index = self.spark.table(index_table).hint("merge")
        return batch.repartition(self.n_buckets, "digest").join(index, "digest", how)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table so Spark can use its bucketing."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keeper STRUCT<doc_id BIGINT, text_hash BIGINT>) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            # Dropping an external table removes the catalog entry but keeps the data files.
            self.spark.sql(f"DROP TABLE {table_name}")


def _deduplicate_digests(digests: DataFrame) -> DataFrame:
    """Return each digest's ``group_size`` and ``best`` row key, using map-side aggregation."""
    sort_key = struct(-col("n_chars"), isnull("row_key.doc_id"), "row_key")
    return digests.groupBy("digest").agg(
        count("*").alias("group_size"), F.min(sort_key)["row_key"].alias("best")
    )
