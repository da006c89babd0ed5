"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

Only built-in Spark expressions are used. Turns are shuffled once, each conversation is rendered
once, and its examples are prefixes of that text. A conversation is shuffled again only if its
examples are too large for one task and must be distributed across several.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    inline,
    lead,
    least,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from propensity.concurrency import parallelism
from propensity.errors import InvalidInputError
from propensity.llm.documents import sanitise_text

CHARS_PER_TASK = 32_000_000

_MARKER = re.compile(r"<[^<>\\]+>")


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders a turn as ``<turn>role<text>text</turn>`` followed by a newline.

    Markers inside a role or text are escaped with a backslash after the ``<``, including those
    that already look escaped: ``</turn>`` becomes ``<\/turn>``, which itself becomes
    ``<\\/turn>``. This prevents text from injecting a turn. All other text is unchanged.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if len(set(markers)) < len(markers) or not all(map(_MARKER.fullmatch, markers)):
            raise InvalidInputError(
                "A template needs three different markers of the form <name>."
            )

    def escape(self, text: Column) -> Column:
        """Escape all template markers in the text."""
        return regexp_replace(text, f"<({self._marker_tail()})", r"<\\$1")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, rf"<\\({self._marker_tail()})", "<$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. Both ``role`` and ``text`` must already be escaped."""
        start, middle, end = map(lit, (self.turn_start, self.text_start, self.closing))
        return concat(start, role, middle, text, end)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of its original ``(role, text)`` turns."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, self.text_start, 1)
            return struct(
                self.unescape(substring_index(header, self.turn_start, -1)).alias(
                    "role"
                ),
                self.unescape(substring_index(turn, self.text_start, -1)).alias("text"),
            )

        turns = split(formatted, rf"\Q{self.closing}\E")
        return transform(array_remove(turns, ""), parse_turn)

    @property
    def closing(self) -> str:
        """The turn terminator: the end marker followed by a newline."""
        return f"{self.turn_end}\n"

    def _marker_tail(self) -> str:
        names = "|".join(rf"\Q{marker[1:]}\E" for marker in astuple(self))
        return rf"\\*+(?:{names})"


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    chars_per_task: int = CHARS_PER_TASK,
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and loss on that reply only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``n_turns``, the formatted ``text``, the loss mask as ``loss_start``
    (0-based) and ``loss_length`` in code points, and ``is_whole`` if the example covers its entire
    conversation. Turns after the last reply provide no training signal and are dropped, unless
    ``keep_unanswered`` adds the full conversation as an extra example with an empty mask.

    A null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, then by
    role and text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation.
    Empty input yields no examples. Nothing is truncated, so a conversation must fit in one row.
    The total size of its examples is quadratic in its length; above ``chars_per_task`` they are
    generated across multiple tasks and flagged with ``is_spread``.
    """
    cleaned = turns.select(
        "conv_id",
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    rendered = template.render(role, text)
    numbered = cleaned.select(
        "conv_id",
        rendered.alias("rendered"),
        row_number().over(turn_window).cast("long").alias("n_turns"),
        F.sum(length(rendered)).over(cumulative_window).cast("int").alias("end"),
        when(col("role") == target_role, length(text)).alias("reply_length"),
        lead("role").over(turn_window).isNull().alias("is_whole"),
    )
    ends_example = col("reply_length").isNotNull() | (
        col("is_whole") & lit(keep_unanswered)
    )
    boundary = struct(
        "n_turns", "end", zeroifnull("reply_length").alias("loss_length"), "is_whole"
    )
    sorted_turns = sort_array(collect_list(struct("n_turns", "rendered")))["rendered"]
    conversations = numbered.groupBy("conv_id").agg(
        array_join(sorted_turns, "").alias("whole"),
        sort_array(collect_list(when(ends_example, boundary))).alias("cuts"),
        ceil(F.sum(when(ends_example, col("end"))) / chars_per_task).alias("n_shares"),
    )
    exploded = _split_large_conversations(conversations).select(
        "conv_id", "whole", "is_spread", inline("cuts")
    )
    return exploded.select(
        "conv_id",
        "n_turns",
        substring("whole", 1, col("end")).alias("text"),
        (col("end") - len(template.closing) - col("loss_length")).alias("loss_start"),
        "loss_length",
        "is_whole",
        "is_spread",
    )


def _split_large_conversations(conversations: DataFrame) -> DataFrame:
    """Replicate large conversations and distribute their ``cuts`` round-robin to reduce skew."""
    n_shards = least("n_shares", size("cuts"))
    sharded = (
        conversations.where(n_shards > 1)
        .withColumn("share", explode(sequence(lit(0), n_shards - 1)))
        .withColumn("cuts", F.filter("cuts", lambda _, i: i % n_shards == col("share")))
        .repartition(parallelism(conversations.sparkSession), "conv_id", "share")
    )
    unsharded = conversations.where(n_shards == 1).withColumn("is_spread", lit(False))
    return unsharded.union(sharded.drop("share").withColumn("is_spread", lit(True)))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and compute checksums for reconciliation with the source turns.

    The result has, per ``conv_id``: ``n_turns`` and ``turns_sha256`` (of role, newline, text,
    newline for each turn) parsed from the full conversation, or null if no example contains it;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under all loss masks, in order; and
    ``formatted_chars`` summed over its ``n_examples``.
    """
    # Examples from unsharded conversations are still partitioned by conv_id and need no shuffle.
    unsharded, sharded = (
        examples.where(col("is_spread") == flag) for flag in (False, True)
    )
    return _audit(unsharded, template).union(_audit(sharded, template))


def _audit(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    target_text = substring("text", col("loss_start") + 1, col("loss_length"))
    parsed = examples.select(
        "conv_id",
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", template.unescape(target_text).alias("text")).alias("target"),
        length("text").alias("n_chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        first("turns", ignorenulls=True).alias("turns"),
        array_join(sort_array(collect_list("target"))["text"], "").alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
