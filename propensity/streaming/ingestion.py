"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession

from propensity.sources import export_lines
from propensity.sources.versions import OutputFolder, get_append_name
from propensity.streaming.runner import Pace, read_stream, run_stream

_FILE_COUNTS_SCHEMA = "file_name string, n_accepted bigint, n_rejected bigint, n_yes bigint, n_unknown bigint"


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace()
) -> DataFrame:
    """Append incoming export lines to a typed table and track data quality counts per file.

    Each micro-batch appends to ``contacts``, the ``rejected_lines`` quarantine table and
    ``tallies``. A file's lines may span any number of micro-batches.
    """
    output = OutputFolder.at(spark, output_dir, "stream-ingest")

    def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
        validated_df = export_lines.validate_lines(lines_df)
        tables = {
            get_append_name("contacts"): export_lines.parse_accepted_records(
                validated_df
            ),
            get_append_name("rejected_lines"): export_lines.rejected_lines(
                validated_df
            ),
        }
        with output.new_version(batch_id) as version:
            accepted_df, rejected_df = version.write_all(tables).values()
            version.write(
                get_append_name("tallies"),
                export_lines.compute_file_counts(lines_df, accepted_df, rejected_df),
            )

    run_stream(
        read_stream(spark, data_dir, "contact_lines", pace), ingest_batch, output, pace
    )
    return export_lines.merge_file_counts(
        output.appended("tallies", _FILE_COUNTS_SCHEMA)
    )
