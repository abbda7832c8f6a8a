"""Chat formatting with loss spans.

A declarative template names the roles, their markers, which of them carry
loss, and which role may follow which.  The transitions form a finite-state
machine over the turns of a conversation.  Texts are escaped, so no text can
hold a marker, and the formatted string gives every turn back exactly.
Everything is a SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "<"
#: Escapes, in the order in which they apply; undone in reverse order.
ESCAPES = (("\\", "\\b"), (OPEN, "\\l"), (">", "\\g"))


@dataclass(frozen=True)
class ChatTemplate:
    """``<role>text<<end>>`` per turn; ``follows`` maps a state to the roles it accepts."""

    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final_roles: tuple[str, ...] = ("assistant",)
    end: str = "<<end>>\n"


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def next_state(template: ChatTemplate, state: Column, role: Column) -> Column:
    """The machine's state after a turn: the role, or 'invalid' for good."""
    allowed = F.lit(False)
    for source, roles in template.follows.items():
        allowed = allowed | ((state == source) & role.isin(*roles))
    return F.when(allowed, role).otherwise(F.lit("invalid"))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` string, ``segments`` (text and loss
    flag, which concatenate to it) and ``valid`` (the turn order is accepted).

    Turns are ordered by ``turn``; ties and repeated rows all stay, ordered by
    role and text.  A NULL text is an empty turn, a NULL role an empty name.
    Conversations with a wrong turn order are formatted too and carry
    ``valid = false``.  Rows with a NULL ``conv_id`` form one conversation.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    state = F.aggregate("turns", F.lit("start"), lambda s, t: next_state(template, s, t["role"]))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), escape(t["role"]), F.lit(">")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))))
    return grouped.select(
        "conv_id", segments.alias("segments"), state.isin(*template.final_roles).alias("valid"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The turns of each formatted string: ``turns`` array of role and text."""
    pieces = F.split("formatted", template.end, -1)
    bodies = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return formatted.withColumn("turns", F.transform(bodies, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(2)), ">", 1)).alias("role"),
        unescape(F.substr(p, F.locate(">", p) + F.lit(1))).alias("text"))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give digests of turns and loss text."""
    parsed = read_back(format_conversations(turns))
    lossy = F.filter("segments", lambda s: s["loss"])
    loss_text = F.array_join(F.transform(lossy, lambda s: unescape(s["text"])), "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
