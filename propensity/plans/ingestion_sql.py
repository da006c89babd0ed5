"""Reference SQL for the ingestion job."""

from propensity.sources.tables import EXPORT_COLUMNS

_FIELD_PATTERN = '("([^"]|"")*"|[^";]*)'
_NUMBER_PATTERNS = {"bigint": "-?[0-9]{1,15}", "double": r"-?[0-9]{1,15}(\.[0-9]+)?"}
_INDEXED_COLUMNS = list(enumerate(EXPORT_COLUMNS.items(), start=1))
_VALID_NUMBERS_PREDICATE = " AND ".join(
    f"regexp_full_match(coalesce(fields[{index}], '0'), '{_NUMBER_PATTERNS[dtype]}')"
    for index, (_, dtype) in _INDEXED_COLUMNS
    if dtype != "string"
)
_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST(fields[{index}] AS {dtype}) AS {name}"
    for index, (name, dtype) in _INDEXED_COLUMNS
)

ACCEPTED_LINES_CTES = rf"""
lines AS (
  SELECT *, regexp_replace(line_text, '\r$', '') || ';' AS line FROM contact_lines
  WHERE line_no <> 1),
parsed AS (
  SELECT line_id, file_name,
    [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
     FOR field IN regexp_extract_all(line, '{_FIELD_PATTERN};', 1)] AS fields
  FROM lines WHERE regexp_full_match(line, '({_FIELD_PATTERN};){{17}}')),
accepted AS (SELECT line_id AS row_id, file_name, {_TYPED_COLUMNS} FROM parsed WHERE {_VALID_NUMBERS_PREDICATE})
"""

INGESTED_CONTACTS = (
    f"WITH {ACCEPTED_LINES_CTES} SELECT * EXCLUDE (file_name) FROM accepted"
)
