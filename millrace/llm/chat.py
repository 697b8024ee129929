"""Chat formatting by prefix-target expansion, using built-in Spark functions.

Each assistant turn becomes a separate example: all earlier turns are its context, and the loss mask
covers only the reply. Output size is therefore quadratic in conversation length, and each example
is as long as the conversation up to and including its reply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    get,
    isnull,
    least,
    lit,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from millrace.llm.corpus import text_or_empty
from millrace.operators.sizes import get_shuffle_partitions

# Escape sequences for reserved characters. "&" must come first because every sequence contains it.
TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
ROLE_ESCAPES = TEXT_ESCAPES | {"\n": "&#10;"}
# Conversations longer than TURNS_PER_TASK are expanded across multiple tasks, up to MAX_TASKS.
TURNS_PER_TASK = 32
MAX_TASKS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, a newline, the text and ``closing``.

    Each marker must start with "<" and contain no other "<". That character is escaped in roles
    and text, so message content cannot be mistaken for a marker.
    """

    opening: str = "<turn>"
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        if any(marker.rfind("<") != 0 for marker in (self.opening, self.closing)):
            raise ValueError('each marker must start with its only "<"')
        if self.opening.startswith(self.closing) or self.closing.startswith(
            self.opening
        ):
            raise ValueError("neither marker may start with the other")

    def header(self, role: Column) -> Column:
        return concat(lit(self.opening), _escape(role, ROLE_ESCAPES), lit("\n"))

    def render(self, role: Column, text: Column) -> Column:
        return concat(self.header(role), _escape(text, TEXT_ESCAPES), lit(self.closing))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = split(substr(raw_turn, lit(len(self.opening) + 1)), "\n", 2)
            role = _unescape(parts[0], ROLE_ESCAPES)
            text = _unescape(parts[1], TEXT_ESCAPES)
            return struct(role.alias("role"), text.alias("text"))

        raw_turns = split(formatted, rf"\Q{self.closing}\E")
        return transform(array_remove(raw_turns, ""), parse_turn)


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Create one training example for each turn of ``trained_role``.

    Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept. Null
    roles and text become empty strings, text is never truncated, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored; empty input returns no rows.

    Args:
        turns: DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.
        keep_unanswered: Emit an extra example with an empty loss mask for each conversation that
            ends with another role, so that the output contains every turn.

    Returns:
        A DataFrame with ``conv_id``, ``n_turns``, ``text``, the loss mask as the code point range
        [``loss_start``, ``loss_end``), and ``is_last``, which flags a conversation's last example.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    record = struct(isnull("turn"), "turn", role, text_or_empty().alias("text"))
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(record)).alias("all")
    )
    positions = transform(
        "all", lambda turn, index: when(turn.role == trained_role, index + 1)
    )
    ends = array_compact(positions)
    rendered = conversations.select(
        "conv_id",
        transform("all", lambda turn: template.render(turn.role, turn.text)).alias(
            "turns"
        ),
        (array_union(ends, array(size("all"))) if keep_unanswered else ends).alias(
            "ends"
        ),
        least(ceil(size("all") / TURNS_PER_TASK), lit(MAX_TASKS)).alias("tasks"),
    )
    examples = (
        _spread(rendered.withColumn("last", array_max("ends")))
        .withColumn("n_turns", explode("ends"))
        .withColumn("text", array_join(F.slice("turns", 1, "n_turns"), ""))
    )
    header = template.header(lit(trained_role))
    final_turn = get("turns", col("n_turns") - 1)
    reply_length = F.length(final_turn) - F.length(header) - len(template.closing)
    mask_length = when(final_turn.startswith(header), reply_length).otherwise(0)
    return examples.withColumn(
        "loss_end", F.length("text") - len(template.closing)
    ).select(
        "conv_id",
        "n_turns",
        "text",
        (col("loss_end") - mask_length).alias("loss_start"),
        "loss_end",
        (col("n_turns") == col("last")).alias("is_last"),
    )


def masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    length = col("loss_end") - col("loss_start")
    return _unescape(substr("text", col("loss_start") + 1, length), TEXT_ESCAPES)


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and checksum each conversation's turns and training targets.

    Returns:
        A DataFrame with ``conv_id``; ``n_turns`` and ``turns_sha256`` (role and text, each followed
        by a newline) of its last example; ``loss_chars`` and ``loss_sha256`` of all target text in
        order; and ``formatted_chars`` and ``n_examples`` across all its examples.
    """
    # Keep the full text only for the last example, so each turn is shuffled at most twice.
    projected = examples.select(
        "conv_id",
        when(col("is_last"), col("text")).alias("whole"),
        struct("n_turns", masked_text().alias("text")).alias("target"),
        F.length("text").alias("chars"),
    )
    totals = projected.groupBy("conv_id").agg(
        template.parse(first("whole", ignorenulls=True)).alias("turns"),
        array_join(sort_array(collect_list("target"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return totals.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _spread(conversations: DataFrame) -> DataFrame:
    """Replicate long conversations across ``tasks``, assigning example ``ends`` round-robin."""
    task_ends = F.filter("ends", lambda _, index: index % col("tasks") == col("task"))
    salted = (
        conversations.filter(col("tasks") > 1)
        .withColumn("task", explode(sequence(lit(0), col("tasks") - 1)))
        .withColumn("ends", task_ends)
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "task"
        )
    )
    return conversations.filter(col("tasks") == 1).unionByName(salted.drop("task"))


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for char, escaped in escapes.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for char, escaped in reversed(escapes.items()):
        text = replace(text, lit(escaped), lit(char))
    return text
