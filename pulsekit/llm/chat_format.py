"""Conversations as training text, with what the model is to learn marked, and back again.

The text of a conversation is ``<s>`` followed by its turns. What the user says
stands between ``[INST]`` and ``[/INST]``, what the assistant says ends with
``</s>``, and any other role is named: ``[ROLE]system[/ROLE]...[END]``. Turns
of one role in a row share these marks and are divided by ``[TURN]``. Marks
that occur in a text or role get a backslash after their first character (and
one more if they have some there already), so no text can pass for a mark and
reading gives back every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, USER, USER_END, ASSISTANT_END = "<s>", "[INST] ", " [/INST]", "</s>"
ROLE, ROLE_END, OTHER_END, NEXT_TURN = "[ROLE]", "[/ROLE]", "[END]", "[TURN]"

_MARK = r"(/?s>|/?INST\]|/?ROLE\]|END\]|TURN\])"
_BLOCK = r"(?s)\[INST\] .*? \[/INST\]|\[ROLE\].*?\[END\]|.*?</s>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _MARK, "$1$2$3")


def _segment(text: Column | str, loss: Column | bool = False) -> Column:
    return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"),
                    (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``turn``, ``role``, ``text``): its ``segments``.

    The segments' texts, joined, are the training text. ``loss`` is true for
    those that the model learns to write, which are the assistant's texts and
    nothing else. Turns are ordered by number, those without one first, and
    ties by role and text; repeated rows are turns of their own. A missing role
    or text is empty, and other columns are left out. A conversation is one
    example, so its turns meet in one row however many they are; the work grows
    in proportion to its length.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("_turns"))

    def role_at(i: Column) -> Column:
        return F.get("_turns", i)["role"]

    first = F.filter(F.sequence(F.lit(0), F.size("_turns") - 1), lambda i: (i == 0) | (role_at(i) != role_at(i - 1)))
    merged = collected.withColumn("_first", first).select("conv_id", F.transform("_first", lambda at, i: F.struct(
        role_at(at).alias("role"),
        F.slice("_turns", at + 1, F.coalesce(F.get("_first", i + 1), F.size("_turns")) - at)["text"].alias("texts"),
    )).alias("_blocks"))

    def block(b: Column) -> Column:
        user, assistant = b["role"] == "user", b["role"] == "assistant"
        opening = F.when(user, USER).when(assistant, "").otherwise(F.concat(F.lit(ROLE), escaped(b["role"]), F.lit(ROLE_END)))
        closing = F.when(user, USER_END).when(assistant, ASSISTANT_END).otherwise(OTHER_END)
        said = F.transform(b["texts"], lambda t, i: F.array(
            _segment(F.when(i == 0, opening).otherwise(NEXT_TURN)), _segment(escaped(t), assistant)))
        return F.concat(F.flatten(said), F.array(_segment(closing)))

    segments = F.concat(F.array(_segment(START)), F.flatten(F.transform("_blocks", block)))
    return merged.select("conv_id", F.filter(segments, lambda s: (s["text"] != "") | s["loss"]).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a training text, in order."""
    def turns(block: Column) -> Column:
        user, other = block.startswith(USER), block.startswith(ROLE)
        role = F.when(user, "user").when(other, unescaped(F.regexp_extract(block, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)))
        said = F.regexp_replace(block, r"(?s)^(?:\[INST\] |\[ROLE\].*?\[/ROLE\])|(?: \[/INST\]|\[END\]|</s>)$", "")
        return F.transform(F.split(said, r"\[TURN\]", -1), lambda t: F.struct(
            F.coalesce(role, F.lit("assistant")).alias("role"), unescaped(t).alias("text")))

    blocks = F.regexp_extract_all(F.substr(text, F.lit(len(START) + 1)), F.lit(_BLOCK), F.lit(0))
    return F.flatten(F.transform(blocks, turns))
