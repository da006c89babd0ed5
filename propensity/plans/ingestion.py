"""Ingestion jobs for raw export files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.operators.identity import content_id, number_duplicates, with_row_ids
from propensity.plans.inputs import CONTACTS
from propensity.plans.reports import Tables, publish
from propensity.sources import export_lines
from propensity.sources.delimited import (
    DelimitedFiles,
    CatalogTable,
    load_first_available,
)
from propensity.sources.export_lines import validate_lines, rejected_lines
from propensity.sources.tables import EXPORT_COLUMNS, read_table


def ingest_contact_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse raw export lines into a typed labelled table, quarantining malformed lines.

    Reads ``contact_lines``, or the files in ``data_dir`` matching the ``files`` pattern if one is
    given. Publishes ``contacts`` and ``rejected_lines`` together; a rerun replaces both.
    """
    published_tables = publish(
        spark, "ingest", parse_export_lines(spark, data_dir, files), output_dir
    )
    return published_tables["contacts"].drop("file_name")


def import_contacts(
    spark: SparkSession,
    data_dir: str,
    *,
    files: Sequence[str] = ("*.csv",),
    catalog_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Import a labelled table with any schema from the first available source.

    The semicolon-separated ``files`` within ``data_dir`` are tried in order, then the catalog
    table. Rows without a ``row_id`` are assigned a content-based ID. ``output_dir`` can then serve
    as the ``data_dir`` of the other jobs.
    """
    sources = [DelimitedFiles(pattern, f"{data_dir}/{pattern}") for pattern in files]
    if catalog_table:
        sources.append(CatalogTable(catalog_table, catalog_table))
    _, contacts_df = load_first_available(spark, sources)
    return publish(spark, "import", {CONTACTS: with_row_ids(contacts_df)}, output_dir)[
        CONTACTS
    ]


def parse_export_lines(spark: SparkSession, data_dir: str, files: str | None) -> Tables:
    """Parse export lines into typed records and rejected lines, skipping headers."""
    validated_df = validate_lines(_load_lines(spark, data_dir, files))
    contacts_df = export_lines.parse_accepted_records(validated_df)
    return {"contacts": contacts_df, "rejected_lines": rejected_lines(validated_df)}


def parse_with_content_ids(
    spark: SparkSession, data_dir: str, files: str | None
) -> Tables:
    """Parse like :func:`parse_export_lines`, but infer file schemas and use content-based IDs.

    Lines that differ only in optional quoting are treated as duplicates.
    """
    lines_df = _load_lines(spark, data_dir, files)
    content_col = col("content")
    columns = export_lines.infer_columns(lines_df) if files else EXPORT_COLUMNS
    validated_df = validate_lines(lines_df, columns)
    accepted_df = export_lines.filter_accepted_lines(validated_df).select(content_col)
    numbered_df = number_duplicates(
        accepted_df, export_lines.quote_all_fields(content_col)
    )
    keyed_df = numbered_df.select(content_id().alias("_content_id"), "record.content")
    typed_df = export_lines.parse_typed_fields(keyed_df, columns, ["_content_id"])
    contacts_df = typed_df.drop("row_id").withColumnRenamed("_content_id", "row_id")
    return {"contacts": contacts_df, "rejected_lines": rejected_lines(validated_df)}


def _load_lines(spark: SparkSession, data_dir: str, files: str | None) -> DataFrame:
    if files:
        return export_lines.read_lines(spark, f"{data_dir}/{files}")
    return read_table(spark, data_dir, "contact_lines")
