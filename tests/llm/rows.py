"""Small tables of made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Columns that a table may bring along under names the operators use themselves.
EXTRA = "hash long, first string, start int, count int, features string, item int, prediction int"


def documents(spark: SparkSession, rows: list[tuple], extra: bool = False) -> DataFrame:
    """``doc_id`` and ``text``, with the columns of ``EXTRA`` if asked for."""
    if extra:
        return spark.createDataFrame([r + (1, "a", 2, 3, None, 4, 5) for r in rows], f"doc_id long, text string, {EXTRA}")
    return spark.createDataFrame(rows, "doc_id long, text string")


def prose(seed: int, words: int, vocabulary: int = 200, line: int = 9) -> str:
    """Lines of invented words."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("aeioubdgklmnprst") for _ in range(5)) for _ in range(words)] if vocabulary == 0 else [
        f"w{rng.randrange(vocabulary)}" for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) for i in range(0, words, line))
