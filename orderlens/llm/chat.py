"""Chat formatting: conversations as one training text with a loss mask.

A declarative template says how a turn is written, which roles may follow each
other and whose words the model learns from. The turns pass through the finite
state machine of the roles, and each emits three segments: its opening, its
text and its closing, with a flag for the loss. Control strings inside a text
are escaped by one backslash, so no text can forge a turn, and reading back
removes it again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.raw import table_path


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written. All control strings start with ``<|``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: role -> roles that may follow; "" stands for the start and the end
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "")})


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|``, however many it already has."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid_order`` and ``segments``, an
    array of (text, loss) whose texts joined are the formatted conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows are taken by
    turn, ties by role and text, repeated rows as often as they occur. Null
    roles and texts count as empty; rows without ``conv_id`` form one
    conversation. A conversation whose roles break the order is formatted all
    the same, with ``valid_order`` false. A conversation must fit in a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    line_end = F.lit("<|line|>")  # a role is one line
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    steps = [F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after]
    path = F.concat(F.array(F.lit("")), F.col("turns.role"), F.array(F.lit("")))
    moves = F.zip_with(F.slice(path, 1, F.size(path) - 1), F.slice(path, 2, F.size(path) - 1),
                       lambda a, b: F.concat(a, F.lit(">"), b))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def segments(turn: Column) -> Column:
        opening = F.concat(F.lit(template.turn_start), F.replace(escape(turn.role), F.lit("\n"), line_end),
                           F.lit(template.role_end))
        return F.array(segment(opening, F.lit(False)),
                       segment(escape(turn.text), turn.role.isin(*template.loss_roles)),
                       segment(F.lit(template.turn_end), F.lit(False)))

    return ordered.select(
        "conv_id", F.forall(moves, lambda move: move.isin(*steps)).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``chats`` with what its segments say: ``formatted`` (the whole text),
    ``turns`` (role and text of each turn, parsed from it) and ``learned`` (the
    text under the loss mask, unescaped)."""
    formatted = F.array_join(F.col("segments.text"), "")
    pieces = F.split(F.col("formatted"), rf"\Q{template.turn_start}\E")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, template.role_end, 1)
        after = F.char_length(head) + len(template.role_end)
        body = F.substring(piece, after + 1, F.char_length(piece) - after - len(template.turn_end))
        return F.struct(unescape(F.replace(head, F.lit("<|line|>"), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    return (chats.withColumn("formatted", formatted)
            .withColumn("turns", F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn))
            .withColumn("learned", F.array_join(learned, "")))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats ``turns`` and describes each conversation as read back from the result."""
    line = F.lit("\n")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, line, t.text, line)), "")
    return read_chats(format_chats(turns, template), template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid_order")


def read_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All turns of the conversations table."""
    return spark.read.parquet(table_path(data_dir, "conversations")).select("conv_id", "turn", "role", "text")
