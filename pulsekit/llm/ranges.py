"""Ranges of positions as arrays of (start, end), both inclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_ranges(ranges: Column) -> Column:
    """The same positions in as few ranges as possible, in order."""
    def add(done: Column, r: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        return F.when(r["start"] <= last["end"] + 1, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(r)))

    return F.aggregate(F.array_sort(ranges), F.array().cast("array<struct<start:int,end:int>>"), add)


def positions_in(merged: Column) -> Column:
    """How many positions merged ranges hold; none for null."""
    return F.coalesce(F.aggregate(merged, F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1), F.lit(0))
