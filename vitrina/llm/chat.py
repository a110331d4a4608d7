"""Chat formatting: turn rows become one training text per conversation, and back.

A conversation's turns are collected as structs, sorted, and adjacent turns of one
role are merged into one message.  Everything is a Spark expression, so the work stays
in the JVM.

The output is ``segments``: pieces of text in order, each with a flag that says whether
the model is trained on it (only what an assistant said is).  Joined, they read::

    <|start|>user<|message|>Hello<|more|>Anyone there?<|end|><|start|>assistant<|message|>Yes.<|end|>

No role or text can forge a marker: ``<|`` inside one becomes ``<\\|`` and every run of
backslashes between ``<`` and ``|`` grows by one, so reading back removes exactly one and
gives the original text.  ``<|more|>`` keeps merged turns apart for the reader.

A conversation is one training text and so one row; conversations, not turns, are what
is spread over the cluster.  Defined cases: null role or text counts as empty; turns with
equal numbers are ordered by role, then text; repeated rows are repeated turns; a null turn
number comes first; rows with a null conversation id form one conversation; columns besides
the four named ones are ignored; no rows give no conversations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers of the format.  Each begins with ``<|``, which escaped text never holds."""

    start: str = "<|start|>"
    message: str = "<|message|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(not m.startswith("<|") or len(m) < 3 for m in (self.start, self.message, self.more, self.end)):
            raise ValueError("every marker must begin with '<|'")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: its id and ``segments``, an array of (text, trained)."""
    no = F.lit(False)
    collected = (turns.select(F.col(conversation), F.struct(
                     F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                     F.coalesce(F.col(text), F.lit("")).alias("text")).alias("_turn"))
                 .groupBy(conversation)
                 .agg(F.array_sort(F.collect_list("_turn")).alias("_turns")))
    # Where a message begins: the first turn and every change of role.
    begins = F.filter(F.sequence(F.lit(0), F.size("_turns") - 1), lambda i: (i == 0) | (
        F.get("_turns", i)["role"] != F.get("_turns", i - 1)["role"]))
    placed = collected.withColumn("_begins", begins)
    merged = placed.select(conversation, F.transform("_begins", lambda at, k: F.struct(
        F.get("_turns", at)["role"].alias("role"),
        F.slice("_turns", at + 1, F.coalesce(F.get("_begins", k + 1), F.size("_turns")) - at)["text"].alias("texts"),
    )).alias("_messages"))

    def pieces(message: Column) -> Column:
        trained = message["role"] == template.trained_role
        return F.concat(
            F.flatten(F.transform(message["texts"], lambda t, k: F.array(
                _segment(F.when(k > 0, template.more).otherwise(
                    F.concat(F.lit(template.start), escape(message["role"]), F.lit(template.message))), no),
                _segment(escape(t), trained)))),
            F.array(_segment(F.lit(template.end), no)))

    return merged.select(conversation, F.flatten(F.transform("_messages", pieces)).alias("segments"))


def joined(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """All text the model is trained on, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns a training text was made from: an array of (role, text) in order."""
    blocks = F.filter(F.split(formatted, re.escape(template.end)), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, template.message, 1)
        body = F.substring_index(block, template.message, -1)
        role = unescape(F.substring_index(head, template.start, -1))
        return F.transform(F.split(body, re.escape(template.more)),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))
