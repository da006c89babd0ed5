"""I/O for semicolon-delimited files with a header, and fallback between data sources."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propensity.errors import NotFoundError
from propensity.functions.cells import OUTCOME, Target
from propensity.sources import storage
from propensity.sources.tables import require_columns

# About 25 MB of exported call records.
ROWS_PER_FILE = 250_000

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a DataFrame in the format read by :class:`DelimitedFiles`.

    Multiline CSV files are not splittable and are each read by a single task, so the number of
    rows per file is capped.
    """
    df.write.option("maxRecordsPerFile", rows_per_file).csv(path, **_CSV_OPTIONS)


@dataclass(frozen=True)
class DelimitedFiles:
    """A file, directory or glob of semicolon-delimited files. Empty fields are read as null.

    Pass a ``schema`` to skip the schema inference pass. Set ``multiline`` only if quoted fields
    contain line breaks, because multiline files cannot be split across tasks.
    """

    name: str
    path: str
    schema: str | None = None
    multiline: bool = False

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.csv(
            self.path,
            schema=self.schema,
            inferSchema=self.schema is None,
            enforceSchema=False,
            multiLine=self.multiline,
            mode="FAILFAST",
            **_CSV_OPTIONS,
        )


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session's catalog."""

    name: str
    table: str

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)


def load_first_available(
    spark: SparkSession,
    sources: Sequence[DelimitedFiles | CatalogTable],
    target: Target = OUTCOME,
) -> tuple[str, DataFrame]:
    """Return the name and labelled data of the first source that exists.

    Only missing sources are skipped. A source that exists but is invalid raises an error, because
    silently training on a fallback would hide a failed upstream delivery.
    """
    for source in sources:
        if source.exists(spark):
            df = source.read(spark)
            require_columns(df, [target.name], f"source {source.name!r}")
            return source.name, df
    source_names = ", ".join(source.name for source in sources)
    raise NotFoundError(f"None of these sources exists: {source_names}.")
