"""Versioned output directories for publishing a job's tables atomically.

Each run writes its tables to a new numbered subdirectory, then commits by creating a marker file.
Readers only see committed subdirectories, so a new version replaces the previous one atomically
and partial output from a failed run is never visible. Nothing is ever deleted. Only one job may
write to a directory at a time.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity.concurrency import map_concurrently
from propensity.errors import NotFoundError
from propensity.sources import storage
from propensity.sources.small_tables import create_small_table

Schema = StructType | str

_log = logging.getLogger(__name__)

_PUBLISH_MARKER = "_PUBLISHED"
_MARKER_PATH_PATTERN = re.compile(
    rf"(?P<folder>.*/v(?P<number>\d+)-\w+)/{_PUBLISH_MARKER}"
)


def get_append_name(name: str) -> str:
    """Return the name a version uses to append rows to a table instead of overwriting it."""
    return f"{name}_added"


@dataclass(frozen=True)
class Version:
    """A numbered set of Parquet tables."""

    spark: SparkSession
    number: int
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether this version contains the table."""
        return storage.exists(self.spark, self.path(name))

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read a table from this version."""
        return read_parquet_paths(self.spark, [self.path(name)], schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name))
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently, since a single small report cannot saturate the cluster."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))


@dataclass(frozen=True)
class OutputFolder:
    """A directory of published versions."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, prefix: str) -> "OutputFolder":
        """Return the output folder at ``path``, or at a new shared-directory path if omitted."""
        return cls(
            spark, path.rstrip("/") if path else storage.make_unique_path(spark, prefix)
        )

    def versions(self) -> list[Version]:
        """List published versions, oldest first, deduplicated by version number."""
        markers = storage.glob_paths(self.spark, f"{self.path}/v*/{_PUBLISH_MARKER}")
        matches = filter(None, map(_MARKER_PATH_PATTERN.fullmatch, sorted(markers)))
        version_dirs = {int(match["number"]): match["folder"] for match in matches}
        return [
            Version(self.spark, number, version_dirs[number])
            for number in sorted(version_dirs)
        ]

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest published version, optionally among those numbered below ``before``."""
        candidates = [v for v in self.versions() if before is None or v.number < before]
        return candidates[-1] if candidates else None

    def holds(self, name: str) -> bool:
        """Return whether the latest version contains the table."""
        latest = self.latest()
        return latest is not None and latest.has(name)

    def next_number(self) -> int:
        """Return the next version number."""
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an error.

        ``number`` defaults to the next version number. Streaming jobs pass their batch ID instead,
        which makes batch replays idempotent.
        """
        number = self.next_number() if number is None else number
        version = Version(
            self.spark, number, f"{self.path}/v{number:06d}-{uuid.uuid4().hex[:8]}"
        )
        yield version
        storage.touch(self.spark, f"{version.folder}/{_PUBLISH_MARKER}")
        _log.info("Published %s", version.folder)

    def publish(
        self, tables: Mapping[str, DataFrame], number: int | None = None
    ) -> dict[str, DataFrame]:
        """Publish ``tables`` as a new version and return DataFrames backed by the written files."""
        with self.new_version(number) as version:
            return version.write_all(tables)

    def appended(self, name: str, schema: Schema | None) -> DataFrame:
        """Read an append-only table across all versions; empty if none has been published."""
        return read_parquet_paths(
            self.spark, [v.path(get_append_name(name)) for v in self.versions()], schema
        )

    def current(
        self, name: str, schema: Schema, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot of a table; empty if no version has been published."""
        latest = self.latest(before)
        return read_parquet_paths(
            self.spark, [latest.path(name)] if latest else [], schema
        )


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: Schema | None
) -> DataFrame:
    """Read Parquet tables that share a schema. ``paths`` may be empty if ``schema`` is given."""
    if paths:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(
            *paths
        )
    if schema is None:
        raise NotFoundError("No version of the table has been published yet.")
    return create_small_table(spark, [], schema)
