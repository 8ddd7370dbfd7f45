"""Even samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def even_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``; the same ones each time.

    Hashes are first held against a limit that few more rows than wanted
    pass, so that only these are sorted and brought together.
    """
    total = df.count()
    order = F.xxhash64(key)
    if total > 2 * rows:
        df = df.where(order < int(-2 ** 63 + 2 ** 64 * 1.5 * rows / total))
    return df.orderBy(order, key).limit(rows)
