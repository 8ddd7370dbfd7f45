"""An order of training documents in which every stretch has the wanted share of each source.

Documents of a source are cut into blocks of equal size. A source whose share
of the weights is ``w`` is due one block in every ``1/w`` slots: its ``j``-th
block is released at slot ``j/w`` and has its deadline at slot ``(j+1)/w``.
Taking the released block with the earliest deadline in each slot meets all
deadlines, as the shares add up to one, so at any point the number of blocks
taken from a source differs from its share by less than one.

Whether a block is late depends on all blocks before it, so the slots are
worked out one after another, in whole numbers and therefore exactly. That
takes three numbers for each source and one step for each block; the
documents stay on the cluster and find their slot by source and block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import stage


def source_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``source`` and ``weight`` of every source: its number of documents to the power of ``exponent``.

    Below one, small sources get more than their share. Documents without a
    source count as one, null.
    """
    return docs.groupBy("source").count().select("source", F.pow("count", F.lit(exponent)).alias("weight"))


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> list[np.ndarray]:
    """For each source the slots of its blocks, in order; source ``i`` has ``blocks[i]`` of them.

    A slot in which no block is due, as its source has run out, stays empty.
    """
    if any(not w > 0 or math.isinf(w) for w in weights):
        raise ValueError("weights must be positive")
    # Floating-point numbers are whole multiples of a power of two, so the shares are exact fractions of their sum.
    ratios = [float(w).as_integer_ratio() for w in weights]
    unit = max((d for _, d in ratios), default=1)
    parts = [n * (unit // d) for n, d in ratios]
    total = sum(parts)
    slots = [np.zeros(n, np.int64) for n in blocks]
    taken, slot = [0] * len(parts), 0
    waiting, due = [(0, i) for i, n in enumerate(blocks) if n], []
    heapify(waiting)
    while waiting or due:
        if not due:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heappop(waiting)[1]
            heappush(due, (-(-(taken[i] + 1) * total // parts[i]), i))
        i = heappop(due)[1]
        slots[i][taken[i]] = slot
        taken[i] += 1
        if taken[i] < blocks[i]:
            heappush(waiting, (taken[i] * total // parts[i], i))
        slot += 1
    return slots


def mix_sources(docs: DataFrame, weights: DataFrame, block_docs: int = 64) -> DataFrame:
    """``docs`` sorted into the mixed order, with ``block``, its number within the source, and ``slot``, its place.

    ``weights`` has a ``source`` and its positive ``weight`` in each row.
    Documents without a source are mixed as a source of their own, null.
    Sources that the table lacks get the smallest weight in it, each for
    itself; those without documents take no slots. Within a source, documents
    are shuffled by a hash of their id. The last block of a source may be smaller.

    Every row is kept and used once. When a source runs out, its slots stay
    empty or are taken by blocks that are due anyway, and the others go on in
    their proportions. Columns named ``block`` and ``slot`` are replaced; an
    empty table stays empty.
    """
    # Within a structure, a null source equals another.
    source = F.struct("source").alias("_source")
    given = weights.groupBy(source).agg(F.max("weight").cast("double").alias("weight"))
    least = given.agg(F.min("weight")).first()[0] or 1.0
    # Numbered in the order of their names, so that ties are settled alike in every run.
    sources = stage(
        docs.groupBy(source).agg(F.count("*").alias("n")).join(given, "_source", "left").orderBy("_source")
        .select("_source", F.monotonically_increasing_id().alias("_number"), "n", F.coalesce("weight", F.lit(least)).alias("weight")),
        "sources")
    known = sources.drop("_source").toArrow().sort_by("_number")
    blocks = -(-known["n"].to_numpy() // block_docs)
    slots = schedule(known["weight"].to_pylist(), blocks.tolist())
    plan = stage(docs.sparkSession.createDataFrame(pa.table({
        "_number": np.repeat(known["_number"].to_numpy(), blocks),
        "block": np.concatenate([np.arange(n) for n in blocks] or [np.zeros(0, np.int64)]),
        "slot": np.concatenate(slots or [np.zeros(0, np.int64)]),
    })), "slots")

    # Ranking a source's documents in one task would not do for a large source. They are ranked within
    # hash ranges instead, about as many as a range has rows, and the ranges' sizes are added up.
    bits = max(1, math.ceil(math.log2(int(known["n"].to_numpy().sum()) + 1) / 2))
    rows = docs.drop("block", "slot").withColumns({"_source": source, "_order": F.xxhash64("doc_id")})
    rows = rows.withColumn("_range", F.shiftrightunsigned("_order", 64 - bits))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_source", "_range").count().select(
        "_source", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    ).join(sources.select("_source", "_number"), "_source")
    rank = F.row_number().over(Window.partitionBy("_source", "_range").orderBy("_order", "doc_id"))
    ranked = rows.withColumn("_rank", rank).join(ranges, ["_source", "_range"])
    block = F.floor((F.col("_before") + F.col("_rank") - 1) / block_docs)
    placed = ranked.withColumn("block", block).join(plan, ["_number", "block"])
    return placed.orderBy("slot", "_order").select(*[c for c in docs.columns if c not in ("block", "slot")], "block", "slot")
