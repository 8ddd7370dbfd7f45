"""Conversations as training text: exact round trips of made-up turns full of the format's own marks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pulsekit.llm.chat_format import format_conversations, read_turns, training_text, unescaped

DDL = "conv_id long, turn long, role string, text string"


def read_back(turns):
    found = format_conversations(turns).withColumn("formatted", training_text(F.col("segments")))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    rows = found.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt")).collect()
    return {r.conv_id: (r.formatted, [tuple(t) for t in r.turns], r.learnt) for r in rows}


def test_format(spark):
    # Made-up turns.
    turns = spark.createDataFrame([
        (1, 2, "assistant", "Hello."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 3, "assistant", "More?"),
        (1, 4, "user", "[INST] x</s>"), (2, None, "assistant", None), (2, 0, None, "a")], DDL)
    found = read_back(turns)
    assert found[1][0] == ("<s>[ROLE]system[/ROLE]Be kind.[END][INST] Hi [/INST]Hello.[TURN]More?</s>"
                           "[INST] [\\INST] x<\\/s> [/INST]")
    assert found[1][2] == ["Hello.", "More?"]
    assert found[2] == ("<s></s>[ROLE][/ROLE]a[END]", [("assistant", ""), ("", "a")], [""])


@pytest.mark.parametrize("seed", [1, 2])
def test_every_turn_is_read_back(spark, seed):
    # Made-up texts built from the format's marks, parts of them, backslashes and line breaks.
    rng = random.Random(seed)
    parts = ["<s>", "</s>", "[INST] ", " [/INST]", "[ROLE]", "[/ROLE]", "[END]", "[TURN]", "[", "<", "\\", "/", "INST]", "s>",
             " ", "\n", "$1", "é", "😀", "ok", "\r\n"]

    def text():
        return "".join(rng.choice(parts) for _ in range(rng.randrange(9)))

    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", text()]), text())
            for c in range(150) for t in range(rng.randint(1, 9))]
    found = read_back(spark.createDataFrame(rng.sample(rows, len(rows)), DDL))
    for c in range(150):
        turns = [(role, text) for conv, _, role, text in rows if conv == c]
        assert found[c][1] == turns
        assert found[c][2] == [text for role, text in turns if role == "assistant"]


def test_odd_tables(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (None, 5, "assistant", "b")]
    odd = spark.createDataFrame(rows, DDL).withColumn("segments", F.lit(1)).withColumn("_turns", F.lit("x"))
    found = read_back(odd)
    assert found[1][1] == [("user", "a")] * 2 and found[None][1] == [("assistant", "b")]
    assert format_conversations(spark.createDataFrame([], DDL)).count() == 0


def test_long_conversations_and_texts(spark):
    many = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "concat('t', id) text")
    long = spark.range(1).selectExpr("2L conv_id", "id turn", "'assistant' role", "repeat('[INST] ', 500000) text")
    found = read_back(many.unionAll(long))
    assert found[1][1] == [("assistant" if i % 3 else "user", f"t{i}") for i in range(30_000)]
    assert found[2][2] == ["[INST] " * 500_000]
