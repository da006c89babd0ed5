"""Deduplicate runs of lines across the corpus using winnowing, keeping the first occurrence.

Each minimal run is fingerprinted by its minimum line hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003), so duplicate runs are guaranteed to share a fingerprint. Matching positions are
extended in both directions, and identical extensions are grouped rather than joined pairwise. A
passage with a million copies thus takes only a million rows to compare each copy with all others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from propensity.errors import InvalidInputError
from propensity.llm.documents import (
    WHITE_SPACE,
    WHITE_SPACE_RUN,
    join_verdicts,
    bind_once,
    row_key,
    sanitise_text,
)
from propensity.llm.skew import salted_join
from propensity.sources.storage import scratch_folder, stored


@dataclass(frozen=True)
class RunRule:
    """Minimum size of a run: ``min_lines`` consecutive lines, or fewer with ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words) < 1:
            raise InvalidInputError("A run needs at least one line and one word.")

    def holds_for(self, lines: Column) -> Column:
        """Check whether an array of hashed lines qualifies as a run."""
        n_words = aggregate(
            lines["n_words"], lit(0), lambda total, count: total + count
        )
        return (F.size(lines) >= self.min_lines) | (n_words >= self.min_words)


def remove_repeated_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first by ``doc_id`` and then line number.

    Returns ``docs`` with ``text`` rewritten and ``removed_lines`` set to the zero-based numbers of
    the removed lines, overwriting any column of that name. Lines are trimmed for comparison. Blank
    lines are ignored when comparing and removed only if they fall inside a removed run. The first
    occurrence of any line is always kept, as are duplicates too short to form a run.

    Every row is returned, and null and empty texts are unchanged. Null ids sort first. Rows with
    the same id and text count as one document, so they get the same result and are not deduplicated
    against each other. Different texts with the same id are ordered by hash. Each text is processed
    in full by one task, regardless of length. Empty input returns no rows.
    """
    with scratch_folder(docs.sparkSession, "repeated-lines") as folder:
        hashed = stored(
            docs.select(row_key(), _hash_lines(rule).alias("lines")), folder
        )
        fingerprints = stored(hashed.select("row_key", inline(_winnow(rule))), folder)
        matches = (
            _with_first_occurrence(fingerprints, folder)
            .groupBy("row_key")
            .agg(collect_set("position").alias("matched"))
        )
        extended = hashed.join(matches, "row_key").select(
            "row_key", inline(_extend_matches(rule))
        )
        runs = _with_first_occurrence(stored(extended, folder), folder)
        deletions = stored(
            runs.where(struct("row_key", "position") > col("earliest"))
            .select(
                "row_key", explode(sequence("position", "last_line")).alias("line_no")
            )
            .groupBy("row_key")
            .agg(sort_array(collect_set("line_no")).alias("removed"))
        )
    return _delete_lines(docs, deletions)


def _hash_lines(rule: RunRule) -> Column:
    """Return ``(line_no, digest, n_words)`` per non-blank line, capping counts at ``min_words``."""

    def hash_line(line: Column, line_no: Column) -> Column:
        n_words = F.size(split(line, WHITE_SPACE_RUN, rule.min_words)).alias("n_words")
        fields = struct(
            line_no.alias("line_no"), _digest(line).alias("digest"), n_words
        )
        return when(line != "", fields)

    lines = transform(
        split(sanitise_text(), "\n"), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    return array_compact(transform(lines, hash_line))


def _digest(content: Column) -> Column:
    return substring(unhex(sha2(content, 256)), 1, 16)


def _winnow(rule: RunRule) -> Column:
    """Return ``(digest, position)`` of the minimum hash in the shortest run from each line."""

    def find_min_position(_: Column, start: Column) -> Column:
        windows = [
            F.slice("lines", start + 1, size) for size in range(1, rule.min_lines + 1)
        ]
        shortest_run = coalesce(
            *(when(rule.holds_for(window), window) for window in windows)
        )
        indexed = transform(
            shortest_run, lambda line, i: struct(line.digest, i.alias("offset"))
        )
        return start + array_min(indexed)["offset"]

    return transform(
        array_distinct(array_compact(transform("lines", find_min_position))),
        lambda pos: struct(
            col("lines")[pos]["digest"].alias("digest"), pos.alias("position")
        ),
    )


def _extend_matches(rule: RunRule) -> Column:
    """Return ``(digest, position, last_line)`` for each run extended from a matched position.

    Extending to ``min_lines`` lines is sufficient because a longer duplicate is a chain of
    overlapping runs of that length, each with its own matched fingerprint. Runs need at least two
    lines to overlap, so the maximum window size is never less than two.
    """

    def build_windows(size: int) -> Column:
        starts = flatten(
            transform("matched", lambda pos: sequence(pos - size + 1, pos))
        )
        valid_starts = F.filter(
            array_distinct(starts), lambda pos: pos.between(0, n_lines - size)
        )
        return transform(valid_starts, lambda pos: F.slice("lines", pos + 1, size))

    def hash_run(run: Column) -> Column:
        content = aggregate(run["digest"], lit(b""), lambda acc, x: concat(acc, x))
        return struct(
            _digest(content).alias("digest"),
            array_min(run["line_no"]).alias("position"),
            array_max(run["line_no"]).alias("last_line"),
        )

    n_lines = F.size("lines")
    windows = concat(*map(build_windows, range(1, max(rule.min_lines, 2) + 1)))
    return transform(F.filter(windows, rule.holds_for), hash_run)


def _with_first_occurrence(occurrences: DataFrame, folder: str) -> DataFrame:
    """Keep rows with a duplicated ``digest`` and add its first occurrence as ``earliest``."""
    duplicates = (
        occurrences.groupBy("digest")
        .agg(
            F.count("*").alias("n"),
            F.min(struct("row_key", "position")).alias("earliest"),
        )
        .where(col("n") > 1)
    )
    return salted_join(occurrences, stored(duplicates, folder), "digest", "n")


def _delete_lines(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    deduped_text = bind_once(split("row.text", "\n"), join_remaining_lines)
    row = (
        col("row")
        .withField(
            "text", when(isnull("removed"), col("row.text")).otherwise(deduped_text)
        )
        .withField("removed_lines", coalesce("removed", array().cast("array<int>")))
    )
    return (
        join_verdicts(docs, deletions, "left").select(row.alias("row")).select("row.*")
    )
