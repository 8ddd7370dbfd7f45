"""Near duplicates by SimHash, searched with a hierarchical index in Gray order.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of the document's shingles, so that similar texts differ in few bits.
To find all pairs within a few bits without comparing all fingerprints, an
index factors out what groups of them share:

* The upper nodes are masked bit patterns. With ``d`` differing bits at most,
  ``8 - d`` of the eight bytes of two fingerprints are equal, so each pair
  meets under a pattern of ``8 - d`` bytes. These nodes are spread over the
  cluster. The bits left open bound their size: 65,536 different fingerprints
  for ``d = 2``, whatever the data.
* Below, fingerprints are sorted by Gray rank, which puts those next to each
  other that differ in few bits. Runs of them form nodes that hold the bits
  all their fingerprints share. Two nodes are compared by these bits alone,
  and dropped with all below them once they differ in more than ``d``.

Equal fingerprints are one entry of the index, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulsekit.llm.components import component_roots
from pulsekit.session import stage

_RUN = 16  # fingerprints in a lowest node, and children of a node


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of ``text``, as a signed 64-bit number.

    Words are what white space separates, with A to Z in lower case; each run
    of ``shingle_words`` of them is a shingle, counted as often as it occurs.
    A text with fewer words is one shingle, and one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs among the distinct ``codes`` that differ in ``max_bits`` or fewer bits."""
    order = np.argsort(_gray_rank(codes))
    codes = codes[order]
    # From the fingerprints up: the bits that each node's fingerprints share, and their values.
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        values, shared = levels[-1]
        starts = np.arange(0, len(values), _RUN)
        ones, either = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
        shared = np.bitwise_and.reduceat(shared, starts) & (ones | ~either)
        levels.append((ones & shared, shared))
    a = b = np.zeros(1, np.int64)
    child = np.arange(_RUN)
    for values, shared in reversed(levels[:-1]):
        kept = []
        for part in range(0, len(a), 4096):
            left = (a[part:part + 4096, None, None] * _RUN + child[:, None]) + 0 * child
            right = (b[part:part + 4096, None, None] * _RUN + child) + 0 * child[:, None]
            inside = (left <= right) & (right < len(values))
            x, y = left[inside], right[inside]
            near = np.bitwise_count((values[x] ^ values[y]) & shared[x] & shared[y]) <= max_bits
            kept.append((x[near], y[near]))
        a, b = (np.concatenate(side) for side in zip(*kept))
    return order[a[a != b]], order[b[a != b]]


def _masks(max_bits: int) -> np.ndarray:
    """A mask for each choice of bytes that two fingerprints may have in common."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    return np.array([sum(0xFF << 8 * byte for byte in same) for same in combinations(range(8), 8 - max_bits)],
                    np.uint64)


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``u``, ``v`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    Among the fingerprints under one upper node a pair is left out if others
    connect it, so their number stays in proportion to the fingerprints.
    """
    masks = _masks(max_bits)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, code = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            number = np.concatenate([number, batch["mask"].to_numpy(np.int64)])
            code = np.concatenate([code, batch["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            # The last node may go on in the next batch.
            starts = _node_starts(number, code)
            if len(starts) > 1:
                yield from links(code[:starts[-1]], starts)
                number, code = number[starts[-1]:], code[starts[-1]:]
        if len(code):
            yield from links(code, np.array([0, len(code)]))

    def _node_starts(number: np.ndarray, code: np.ndarray) -> np.ndarray:
        pattern = code & masks[number]
        return np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (pattern[1:] != pattern[:-1])][:len(code)])

    def links(code: np.ndarray, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        found = []
        for i in np.flatnonzero(np.diff(starts) > 1):
            node = code[starts[i]:starts[i + 1]]
            a, b = close_pairs(node, max_bits)
            root = _roots(len(node), a, b)
            joined = np.flatnonzero(root != np.arange(len(node)))
            found.append(np.stack([node[joined], node[root[joined]]]))
        if found:
            u, v = np.concatenate(found, axis=1).view(np.int64)
            yield pd.DataFrame({"u": u, "v": v})

    pattern = F.get(F.lit([int(m) for m in masks.view(np.int64)]), F.col("mask")).bitwiseAND(F.col("fingerprint"))
    nodes = codes.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("mask"))
    nodes = nodes.withColumn("pattern", pattern).repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
    return nodes.select("mask", "fingerprint").mapInPandas(search, "u long, v long").distinct()


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` is connected to by the pairs ``a``, ``b``."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    return root


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` for each row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are
    linked, and ``component_id`` is the smallest id that a document's links
    lead to, its own included. Null and empty texts have fingerprint 0 and
    are linked like any other. Repeated ids give as many rows. Other columns
    are not used.
    """
    code = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words)), "long")
    prints = stage(docs.select("doc_id", code(F.col("text")).alias("fingerprint")), "fingerprints")
    first = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near duplicates; rows without an id stay."""
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
