"""Format conversations for training from a declarative template.

A finite-state machine over the roles checks the order of turns. The output is a list
of segments, each with a flag that says whether the model learns from it. Control
strings inside texts are escaped, so that the turns can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` holds ``{role}``. Every marker holds a ``|`` on each side of a turn's
    role and text, which is the one character that escaped texts never hold."""

    open: str = "<|{role}|>\n"
    close: str = "<|end|>\n"
    learn_from: tuple[str, ...] = ("assistant",)
    start: str = "start"
    # state > role: each role's state is named after it
    moves: tuple[str, ...] = ("start>system", "start>user", "system>user", "user>assistant",
                              "assistant>user")
    final: tuple[str, ...] = field(default=("assistant",))


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    """Replace ``\\`` by ``\\s`` and ``|`` by ``\\p``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("|"), F.lit("\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\s"), F.lit("\\"))


def _segment(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("learn"))


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: conv_id, n_turns, valid and segments.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, null first;
    turns of one number by role and text. A null role or text is empty; rows with a null
    conv_id form one conversation. ``valid`` says whether the roles follow the template;
    other conversations are formatted all the same. ``segments`` is an array of (text,
    learn). A conversation is one training example, so its turns meet in one row.
    """
    role = F.coalesce("role", F.lit(""))
    talk = (turns.select("conv_id", F.struct("turn", role.alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    before, after = template.open.split("{role}")
    parts = F.flatten(F.transform("turns", lambda t: F.array(
        _segment(F.concat(F.lit(before), escape(t["role"]), F.lit(after)), F.lit(False)),
        _segment(escape(t["text"]), t["role"].isin(*template.learn_from)),
        _segment(F.lit(template.close), F.lit(False)))))

    moves = F.array(*map(F.lit, template.moves))
    state = F.aggregate("turns", F.lit(template.start), lambda at, t: F.when(
        F.array_contains(moves, F.concat(at, F.lit(">"), t["role"])), t["role"]).otherwise(F.lit("invalid")))
    return talk.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       state.isin(*template.final).alias("valid"), parts.alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text that the model learns from, unescaped, with nothing between."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]),
                                             lambda s: s["text"]), ""))


def read_back(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    before, after = template.open.split("{role}")
    # each piece is one turn; the text after the last closing marker is empty
    pieces = F.filter(F.split(formatted, _literal(template.close)), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(before) + 1)), after, 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, after) + len(after))).alias("text")))


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and summarise what can be read back from the output."""
    out = format_chats(turns).withColumn("formatted", formatted_text(F.col("segments")))
    turns_text = F.array_join(F.transform(read_back(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    out = out.withColumns({"learned": learned_text(F.col("segments")), "back": turns_text,
                           "n_back": F.size(read_back(F.col("formatted"))).cast("long")})
    return out.select(
        "conv_id", F.col("n_back").alias("n_turns"), F.sha2("back", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")

