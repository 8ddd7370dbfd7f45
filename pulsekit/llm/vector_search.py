"""Exact top-k search by inner product with an impact-ordered index.

Vectors hold whole numbers. In each block of them, every dimension has posting
segments: the vectors whose value there has about the same size, its quantised
impact. A search adds up segments from the largest impact down. What a vector
can still gain is bounded by the length of its part not yet added (its inner
product with a query is at most the product of their lengths), so after each
step some vectors are proven to be out of reach of a query's best. Once few
are left, they are scored exactly.

Queries and vectors meet in blocks of bounded size, each pair of blocks in a
task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import stage


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                 levels: int = 8, least: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the positions, ids and scores of its ``k`` best vectors, ties to the smaller id.

    ``vectors`` and ``queries`` have a row each. A vector with the query's own id is passed over,
    and so may be those that score below the query's value in ``least``.
    """
    size = np.abs(vectors)
    impact = size * levels // (int(size.max(initial=0)) + 1)
    rest = (vectors.astype(np.float64) ** 2).sum(1)
    by_dimension = queries.astype(np.float64)
    reach = np.sqrt((by_dimension ** 2).sum(1))[:, None]
    gained = np.zeros((len(queries), len(vectors)))
    own = query_ids[:, None] == ids
    least = np.full(len(queries), -np.inf) if least is None else least
    possible = ~own
    few = 4 * k * len(queries)
    above = levels
    for level in range(levels // 2, -1, -1):
        segments = np.where((impact >= level) & (impact < above), vectors, 0).astype(np.float64)
        above = level
        gained += by_dimension @ segments.T
        rest -= (segments ** 2).sum(1)
        # One is added for what floating point may have lost of the bound.
        slack = reach * np.sqrt(np.maximum(rest, 0)) + 1
        bound = least
        if len(vectors) > k + 1 and np.isinf(least).any():
            bound = np.maximum(least, np.partition(np.where(own, -np.inf, gained - slack), -k, axis=1)[:, -k])
        possible = ~own & (gained + slack >= bound[:, None])
        if np.count_nonzero(possible) <= few:
            break
    for q in range(len(queries)):
        left = np.flatnonzero(possible[q])
        scores = vectors[left] @ queries[q]
        best = np.lexsort((ids[left], -scores))[:k]
        yield left[best], ids[left[best]], scores[best]


def search_blocks(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                  step: int = 2048, query_step: int = 512) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with the ids and scores of its ``k`` best vectors, found a part of the vectors at a time.

    What a query has found so far rules out most vectors of the later parts.
    """
    for first in range(0, len(queries), query_step):
        some, some_ids = queries[first:first + query_step], query_ids[first:first + query_step]
        best = [(ids[:0], np.zeros(0, np.int64))] * len(some)
        least = np.full(len(some), -np.inf)
        for at in range(0, len(vectors), step):
            part = search_block(vectors[at:at + step], ids[at:at + step], some, some_ids, k, least=least.copy())
            for q, (_, found, scores) in enumerate(part):
                if len(found):
                    found, scores = np.append(best[q][0], found), np.append(best[q][1], scores)
                    order = np.lexsort((found, -scores))[:k]
                    best[q] = found[order], scores[order]
                    if len(order) == k:
                        least[q] = scores[order[-1]]
        yield from ((query, *found) for query, found in zip(some_ids, best))


def _blocks(rows: DataFrame, block: int, prefix: str) -> tuple[DataFrame, int]:
    """Rows (``vec_id``, ``vector``) in blocks of about ``block``, and the number of blocks for each length."""
    number = max(1, -(-rows.count() // block))
    row = F.collect_list(F.struct("vec_id", "vector"))
    grouped = rows.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias(f"{prefix}_block"))
    flat = grouped.agg(row.alias("rows")).select(
        "size", f"{prefix}_block", F.col("rows.vec_id").alias(f"{prefix}_ids"),
        F.flatten("rows.vector").alias(f"{prefix}_vectors"))
    return flat, number


def quantised(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null, infinite or no number."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, vector_block: int = 4096,
          query_block: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.
    Rows without an id or vector take no part. Only vectors as long as the
    query are compared, and none with its own id; a query with fewer than
    ``k`` to compare gets them all. Scores must fit 53 bits. Ties go to the
    smaller id; repeated rows of a vector each take a rank.

    Every block of vectors meets every block of queries, so either table is
    copied as often as the other has blocks. The copies are shuffled: in one
    place they would take far more memory than the tables.
    """
    usable = "vec_id is not null and vector is not null"
    left, n_left = _blocks(stage(vectors.where(usable).select("vec_id", "vector"), "vectors"), vector_block, "v")
    right, n_right = _blocks(stage(queries.where(usable).select("vec_id", "vector"), "queries"), query_block, "q")
    pairs = left.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1)).cast("array<long>"))).join(
        right.withColumn("v_block", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1)).cast("array<long>"))).hint("merge"),
        ["size", "v_block", "q_block"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.asarray(row.v_ids), np.asarray(row.q_ids)
                found = search_blocks(np.asarray(row.v_vectors).reshape(len(ids), -1), ids,
                                      np.asarray(row.q_vectors).reshape(len(query_ids), -1), query_ids, k)
                parts = [(np.full(len(best), query), best, scores) for query, best, scores in found]
                query_id, vec_id, score = (np.concatenate(side) for side in zip(*parts))
                yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.select("v_ids", "v_vectors", "q_ids", "q_vectors")
        .mapInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
