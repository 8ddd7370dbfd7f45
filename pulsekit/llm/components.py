"""Connected components of an undirected graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import stage


def component_roots(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each node of ``pairs`` (``u``, ``v``) but the roots.

    Each round lets every node link its neighbours to the smallest of them,
    first the larger neighbours and then the smaller ones, until all links
    lead straight to a root. The number of rounds grows with the logarithm of
    the longest chain. No step gathers a node's neighbours: their minimum is
    combined before the shuffle, and the join that hands it back may split
    the rows of a node with very many links.
    """
    links = stage(_ordered(pairs), "components")
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stage(_ordered(small.union(least.withColumnRenamed("m", "v"))), "components")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of two different nodes, the larger first."""
    return pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
