"""Benchmark passages and nearest vectors, against comparisons of all with all."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.llm.decontamination import find_contamination
from pulsekit.llm.vector_search import quantised, search_block, search_blocks, top_k

from .rows import documents, prose


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_all_windows(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    items = [(1, "one two three"), (2, passage), (3, "!"), (3, "Été, four"), (None, "nine lives"), (10, None), (20, passage)]
    docs = [
        (1, "One two THREE four"), (2, "zero one-two three"), (3, None), (4, ""), (5, f"x {passage} y " + prose(3, 3000)),
        (6, "x " + " ".join(f"w{i}" for i in range(5, 15)) + " y"), (7, " ".join(f"w{i}" for i in range(5, 14))),
        (8, "été four nine lives"), (8, "été four nine lives"),
    ]
    found = find_contamination(documents(spark, docs, extra=True), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert len(rows) == len(docs)
    for row in rows:
        words = plain_words(dict(docs)[row["doc_id"]])
        hit, ids = set(), set()
        for item, text in items:
            other = plain_words(text)
            n = min(10, len(other))
            windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in windows]
            hit |= {i + k for i in at for k in range(n)}
            ids |= {str(item)} if at and item is not None else set()
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(ids))
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents(spark, docs), nothing).agg(F.sum("n_hit")).first()[0] == 0


def best(vectors: dict[int, list[int]], query: int, k: int) -> list[tuple[int, int]]:
    scores = [(-int(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("n, size", [(1, 3), (4, 8), (700, 16)])
def test_block_search_is_exact(n, size):
    rng = np.random.default_rng(n)
    rows = np.concatenate([rng.integers(-60, 60, (n, size)), np.ones((3, size), np.int64)])
    vectors = {i: row.tolist() for i, row in enumerate(rows)}
    found = search_block(rows, np.arange(len(rows)), rows[:20], np.arange(min(20, len(rows))), 5)
    for query, (_, ids, scores) in enumerate(found):
        assert list(zip(ids.tolist(), scores.tolist())) == best(vectors, query, 5)


def test_search_in_parts_is_exact():
    rng = np.random.default_rng(3)
    rows = np.concatenate([rng.integers(-9, 9, (300, 4)), np.ones((8, 4), np.int64)])
    vectors = {i: row.tolist() for i, row in enumerate(rows)}
    for query, ids, scores in search_blocks(rows, np.arange(308), rows[::9], np.arange(0, 308, 9), 5, step=40, query_step=10):
        assert list(zip(ids.tolist(), scores.tolist())) == best(vectors, query, 5)


def test_copies_of_blocks_are_not_gathered_on_the_driver(spark):
    vectors = spark.range(40).selectExpr("id as vec_id", "array(id, 1L) as vector")
    plan = top_k(vectors, vectors, 2, vector_block=4, query_block=4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_top_k_over_blocks(spark):
    values = np.random.default_rng(5).normal(size=(120, 6)).tolist()
    broken = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, [1.0])]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + broken, "vec_id long, v array<float>")
    vectors = table.select("vec_id", quantised(F.col("v"), 256).alias("vector"))
    found = top_k(vectors, vectors.where("vec_id % 10 = 0"), 3, vector_block=30, query_block=4).orderBy("query_id", "rank").collect()
    exact = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int).tolist() for i, v in enumerate(values)}
    assert [tuple(r) for r in found] == [
        (q, rank, i, s) for q in range(0, 120, 10) for rank, (i, s) in enumerate(best(exact, q, 3), 1)]
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0
