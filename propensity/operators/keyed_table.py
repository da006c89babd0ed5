"""A merge-on-read table with one current row per key, maintained by batch upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from propensity.operators.copies import latest_per_key
from propensity.sources.versions import OutputFolder, Schema, read_parquet_paths

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the greatest ``order`` values for each ``key``.

    The current row depends only on row values, so merges are idempotent and order-independent.
    A merge normally writes only the batch's latest rows, so its cost scales with the batch rather
    than the table. Every ``snapshot_every``-th merge compacts the table to one row per key, which
    bounds read amplification. ``removed`` names an optional tombstone column: a key is deleted if
    that column is true in its latest row.
    """

    folder: OutputFolder
    key: str
    order: Sequence[str]
    snapshot_every: int = 16
    removed: str | None = None

    def merge(
        self, batch_df: DataFrame, number: int | None = None, **extra_tables: DataFrame
    ) -> None:
        """Upsert a batch and publish any ``extra_tables`` in the same version."""
        paths = self._paths(before=number)
        if 0 < len(paths) < self.snapshot_every:
            tables = {_CHANGES: self._winners(batch_df)}
        else:
            existing_df = read_parquet_paths(self.folder.spark, paths, batch_df.schema)
            tables = {_SNAPSHOT: self._current(existing_df.unionByName(batch_df))}
        self.folder.publish(tables | extra_tables, number)

    def read(
        self, schema: Schema | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current row for each key. Given a ``schema``, the table need not exist yet."""
        paths = self._paths(before)
        df = read_parquet_paths(self.folder.spark, paths, schema)
        return self._current(df) if len(paths) > 1 else df

    def _current(self, df: DataFrame) -> DataFrame:
        latest_df = self._winners(df)
        return latest_df.where(~latest_df[self.removed]) if self.removed else latest_df

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.order)

    def _paths(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent changes."""
        paths = []
        for version in reversed(self.folder.versions()):
            if before is not None and version.number >= before:
                continue
            if version.has(_SNAPSHOT):
                return [version.path(_SNAPSHOT), *paths]
            paths.append(version.path(_CHANGES))
        return paths
