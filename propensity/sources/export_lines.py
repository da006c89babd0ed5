"""Strict parsing of raw export lines. Malformed lines are quarantined rather than coerced.

Spark's CSV reader is lenient about stray quotes and number formats and does not report why a line
is malformed, so lines are validated with regular expressions. All repetition uses possessive
quantifiers to avoid backtracking, which keeps matching time linear in the line length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
    zeroifnull,
)

from propensity.errors import InvalidInputError
from propensity.functions.cells import OUTCOME, UNKNOWN, column
from propensity.sources.small_tables import broadcast_if_small
from propensity.sources.storage import checkpoint
from propensity.sources.tables import EXPORT_COLUMNS

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^";]*+)'
# A double only guarantees 15 digits of precision. ``number`` is a double in an inferred schema,
# and accepts any common numeric notation.
_NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,15}+",
    "double": r"-?[0-9]{1,15}+(?:\.[0-9]++)?+",
    "number": r"NaN|[-+]?+(?:[0-9]{1,30}+(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][-+]?+[0-9]{1,2}+)?+",
}


def _field_pattern(dtype: str) -> str:
    if dtype == "string":
        return _FIELD_PATTERN
    optional_number = f"(?:{_NUMBER_PATTERNS[dtype]})?+"
    return f'(?:"{optional_number}"|{optional_number})'


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(";")), lit(rf"\G({_FIELD_PATTERN});"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _rejection_reason(line: Column, column_types: Mapping[str, str]) -> Column:
    """Return the reason a line fails validation, or null if it is valid."""
    record_pattern = ";".join(_field_pattern(dtype) for dtype in column_types.values())
    return (
        when(line.rlike(rf"\A{record_pattern}\z"), lit(None))
        .when(line.isNull() | line.rlike(r"\A\s*+\z"), "blank line")
        .when(
            ~line.rlike(rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"),
            "misplaced quote",
        )
        .when(size(_fields(line)) != len(column_types), "wrong number of fields")
        .otherwise("invalid number")
    )


def _split_fields(line: Column, n_columns: int) -> Column:
    """Split a valid line into unquoted fields.

    Most lines have no embedded delimiters or quotes, so a simple split is used as the fast path.
    """
    simple_split = split(replace(line, lit('"')), ";")
    use_fast_path = (size(simple_split) == n_columns) & ~line.contains('""')
    return when(use_fast_path, simple_split).otherwise(
        transform(_fields(line), _unquote)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id``, ``file_name``, ``line_no`` and ``line_text`` columns.

    Large files are read in blocks by multiple tasks. Each task numbers its own lines, and the
    numbers are then offset by the line counts of the file's preceding blocks.
    """
    # The IDs depend on partitioning, so checkpoint to keep them stable across both reads below.
    lines_df = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            monotonically_increasing_id().alias("line_id"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line_text"),
        )
    )
    block_window = Window.partitionBy("file_name").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .withColumn("shift", F.sum("n_lines").over(block_window) - col("last_id"))
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    joined_df = lines_df.join(broadcast_if_small(offsets_df), ["file_name", "block"])
    return joined_df.select("line_id", "file_name", line_no, "line_text")


def infer_columns(lines_df: DataFrame) -> dict[str, str]:
    """Infer column names and types for :func:`validate_lines`. All files must share one header.

    The bank's standard header uses the declared export schema. Otherwise, a column is numeric if
    most of its non-empty values are numbers, so a few malformed values cause their lines to be
    rejected instead of making the whole column a string.
    """
    header = regexp_replace(_strip_carriage_return(col("line_text")), "\\A\ufeff", "")
    headers_df = lines_df.where(col("line_no") == 1).select(
        transform(_fields(header), _unquote)
    )
    headers = [names for (names,) in headers_df.distinct().take(2)]
    if len(headers) != 1 or not headers[0] or len(set(headers[0])) < len(headers[0]):
        raise InvalidInputError(
            f"The files need one header with distinct names, not {headers}."
        )
    if headers[0] == list(EXPORT_COLUMNS):
        return dict(EXPORT_COLUMNS)

    string_schema = dict.fromkeys(headers[0], "string")
    parsed_df = parse_typed_fields(
        filter_accepted_lines(validate_lines(lines_df, string_schema)), string_schema
    )
    is_number = [
        column(name).rlike(rf"\A(?:{_NUMBER_PATTERNS['number']})\z")
        for name in string_schema
    ]
    numeric_ratios = parsed_df.agg(
        *(zeroifnull(avg(flag.cast("int"))) for flag in is_number)
    ).first()
    return {
        name: "number" if ratio > 0.5 else "string"
        for name, ratio in zip(string_schema, numeric_ratios)
    }


def validate_lines(
    lines_df: DataFrame, column_types: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Add ``is_header``, the line's ``content`` and, for invalid lines, a rejection ``reason``.

    ``column_types`` maps each expected field, in order, to ``string`` or a numeric type.
    """
    content = _strip_carriage_return(col("line_text"))
    flagged_df = lines_df.withColumns(
        {"is_header": col("line_no") == 1, "content": content}
    )
    reason = when(~col("is_header"), _rejection_reason(col("content"), column_types))
    return flagged_df.withColumn("reason", reason)


def filter_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the non-header lines that passed validation."""
    return validated_df.where(~col("is_header") & col("reason").isNull())


def quote_all_fields(content: Column) -> Column:
    """Quote every field of a valid line, so lines differing only in optional quotes are equal."""

    def quote_field(field: Column) -> Column:
        return when(field.startswith('"'), field).otherwise(
            format_string('"%s"', field)
        )

    return array_join(transform(_fields(content), quote_field), ";")


def parse_typed_fields(
    lines_df: DataFrame,
    column_types: Mapping[str, str],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Parse valid ``content`` into typed columns, retaining ``keep``. Empty fields become null."""
    values, empty = col("values"), lit("")
    typed_cols = [
        nullif(values[i], empty)
        .cast("double" if dtype == "number" else dtype)
        .alias(name)
        for i, (name, dtype) in enumerate(column_types.items())
    ]
    return lines_df.withColumn(
        "values", _split_fields(col("content"), len(column_types))
    ).select(*keep, *typed_cols)


def parse_accepted_records(
    validated_df: DataFrame, column_types: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Parse valid lines into typed rows with ``row_id`` and ``file_name``.

    Empty fields become null.
    """
    metadata_cols = [col("line_id").alias("row_id"), "file_name"]
    return parse_typed_fields(
        filter_accepted_lines(validated_df), column_types, metadata_cols
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text, source location and rejection reason."""
    rejected_df = validated_df.where(col("reason").isNotNull())
    return rejected_df.select(
        "line_id", "file_name", "line_no", "line_text", "reason"
    ).hint("rebalance")


def compute_file_counts(
    lines_df: DataFrame,
    accepted_df: DataFrame,
    rejected_df: DataFrame,
    column_types: Mapping[str, str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Count accepted lines, rejected lines, positive labels and unknown values per file.

    Header-only files are included.
    """
    string_cols = [
        name
        for name, dtype in column_types.items()
        if dtype == "string" and name != OUTCOME.name
    ]
    unknown_flags = (
        column(name).eqNullSafe(UNKNOWN).cast("int") for name in string_cols
    )
    counts_df = accepted_df.select(
        "file_name",
        lit(1).alias("n_accepted"),
        lit(0).alias("n_rejected"),
        OUTCOME.label().alias("n_yes"),
        sum(unknown_flags, lit(0)).alias("n_unknown"),
    )
    rejected_counts_df = rejected_df.select("file_name", lit(1).alias("n_rejected"))
    headers_df = lines_df.where(col("line_no") == 1).select("file_name")
    for df in (rejected_counts_df, headers_df):
        counts_df = counts_df.unionByName(df, allowMissingColumns=True)
    return merge_file_counts(counts_df)


def merge_file_counts(counts_df: DataFrame) -> DataFrame:
    """Sum partial counts into one row per file."""
    count_cols = [name for name in counts_df.columns if name != "file_name"]
    return counts_df.groupBy("file_name").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )
