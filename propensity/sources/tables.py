"""Schemas, path resolution and readers for the campaign tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from propensity.errors import InvalidInputError, NotFoundError
from propensity.sources import storage
from propensity.sources.versions import (
    OutputFolder,
    get_append_name,
    read_parquet_paths,
)

# Call features and their types, in the column order of the bank's exports.
CALL_FEATURES = {
    "age": "bigint",
    "job": "string",
    "marital": "string",
    "education": "string",
    "credit_default": "string",
    "balance": "double",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "contact_day": "bigint",
    "contact_month": "string",
    "duration": "bigint",
    "campaign": "bigint",
    "pdays": "bigint",
    "previous": "bigint",
    "poutcome": "string",
}
EXPORT_COLUMNS = {**CALL_FEATURES, "y": "string"}
# Identifier (non-feature) columns of labelled calls and scoring requests.
CONTACT_KEYS = ("row_id", "client_id", "branch_id", "contacted_at", "file_name")
REQUEST_KEYS = ("request_id", "client_id", "branch_id", "requested_at", "received_at")
# Sort keys for selecting a client's latest request: event time, with ties broken by highest ID.
REQUEST_ORDER = ("requested_at", "request_id")
# Only known after a call ends, so pre-call models must exclude it to avoid target leakage.
LEAKING_FEATURE = "duration"

_FEATURES_DDL = ", ".join(f"{name} {dtype}" for name, dtype in CALL_FEATURES.items())
# Streaming sources need explicit schemas, since their files may not have arrived yet.
STREAM_SCHEMAS = {
    "campaign_contacts": (
        "row_id bigint, client_id bigint, branch_id bigint, contacted_at timestamp_ntz, "
        f"{_FEATURES_DDL}, y string"
    ),
    "contact_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "score_requests": (
        "request_id bigint, client_id bigint, branch_id bigint, requested_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_FEATURES_DDL}"
    ),
    "request_outcomes": "outcome_id bigint, request_id bigint, recorded_at timestamp_ntz, y string",
    "logged_scores": (
        "score_id bigint, model_name string, row_id bigint, split_name string, "
        "scored_at timestamp_ntz, probability double, y string"
    ),
}


def resolve_table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Return the directory with ``<name>.parquet``: ``base_dir`` or its latest published version."""
    base_dir = base_dir.rstrip("/")
    if storage.exists(spark, f"{base_dir}/{name}.parquet"):
        return base_dir
    latest = OutputFolder(spark, base_dir).latest()
    if latest and latest.has(name):
        return latest.folder
    raise NotFoundError(f"There is no table {name!r} in {base_dir}.")


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table or job output, using the stored schema unless ``schema`` is given.

    For append-only streaming tables, rows from all published versions are returned.
    """
    output = OutputFolder(spark, base_dir)
    if output.holds(get_append_name(name)):
        return output.appended(name, schema)
    return read_parquet_paths(
        spark, [f"{resolve_table_path(spark, base_dir, name)}/{name}.parquet"], schema
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise an error listing any required columns that are missing from ``df``."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise InvalidInputError(f"Missing from {description}: {', '.join(missing)}.")
