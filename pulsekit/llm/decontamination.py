"""Documents that hold passages of benchmark texts, found by winnowing.

Of each run of six neighbouring five-word hashes, winnowing keeps the
smallest. A passage of ten words has exactly six such hashes, so two texts
that share ten words in a row keep a common hash, however long they are and
wherever the passage stands. Documents and benchmark items are joined on
these fingerprints, about two for seven words, and the pairs that meet are
then compared word by word, which settles both chance hits and how far each
shared passage reaches.

Before the join, documents are held against a bitmap of the benchmark's
fingerprints. It has a fixed size and no false negatives: it spares most
documents the join, and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulsekit.llm.ranges import merge_ranges, positions_in
from pulsekit.session import stage

_BITMAP_BITS = 24
# Digits and lower-case letters stand for themselves, as does every byte of a non-ASCII letter.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 0x20
    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any non-ASCII characters, with A to Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _gram_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for each ``k`` words in a row; those of different ``k`` have nothing in common."""
    n = len(word_hashes) - k + 1
    h = np.full(max(n, 0), k, np.uint64)
    for i in range(k if n > 0 else 0):
        h = (h ^ word_hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def fingerprints(text_words: list[bytes], shared_words: int, k: int, short: tuple[int, ...] = ()) -> np.ndarray:
    """The winnowed ``k``-word hashes, and all hashes of the ``short`` lengths, for items of fewer words."""
    hashes = np.fromiter((xxh64_intdigest(w) for w in text_words), np.uint64, len(text_words))
    kept = [_gram_hashes(hashes, n) for n in short]
    if len(hashes) >= shared_words:
        runs = np.lib.stride_tricks.sliding_window_view(_gram_hashes(hashes, k), shared_words - k + 1)
        kept.append(runs.min(axis=1))
    return np.unique(np.concatenate(kept)) if kept else np.zeros(0, np.uint64)


def shared_ranges(text_words: list[bytes], item_words: list[bytes], shared_words: int) -> list[tuple[int, int]]:
    """First and last word of each stretch of the text made up of windows of ``shared_words`` words of the item."""
    n = min(shared_words, len(item_words))
    if not n:
        return []
    windows = {b" ".join(item_words[i:i + n]) for i in range(len(item_words) - n + 1)}
    ranges: list[tuple[int, int]] = []
    for i in range(len(text_words) - n + 1):
        if b" ".join(text_words[i:i + n]) in windows:
            if ranges and i <= ranges[-1][1] + 1:
                ranges[-1] = (ranges[-1][0], i + n - 1)
            else:
                ranges.append((i, i + n - 1))
    return ranges


def find_contamination(docs: DataFrame, benchmark: DataFrame, shared_words: int = 10, k: int = 5) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    A word is hit if it lies in ``shared_words`` words in a row that an item
    of ``benchmark`` (``item_id``, ``text``) also has; an item of fewer words
    must occur whole. ``items`` are the ids of the items that hit, as sorted
    strings; items without an id hit, but can't be listed. Null and empty
    texts have no words and neither hit nor are hit. Repeated rows are
    treated alike, and other columns are not used.
    """
    if not 0 < k <= shared_words:
        raise ValueError("k must be from 1 to shared_words")
    items = stage(benchmark.select("item_id", F.col("text").alias("item_text"),
                                   F.monotonically_increasing_id().alias("item")), "benchmark")

    def item_prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["item_text"]):
                found = words(text)
                short = len(found) if len(found) < shared_words else 0
                prints = fingerprints(found, shared_words, k, (short,) if short else ())
                yield pd.DataFrame({"item": item, "fingerprint": prints.view(np.int64), "short": short})

    known = stage(items.mapInPandas(item_prints, "item long, fingerprint long, short int"), "benchmark-fingerprints")
    short = tuple(r["short"] for r in known.where("short > 0").select("short").distinct().collect())
    bit = F.shiftrightunsigned("fingerprint", 64 - _BITMAP_BITS)
    bitmap = np.zeros(1 << _BITMAP_BITS - 3, np.uint8)
    # At most one row for each byte of the bitmap.
    for row in known.groupBy(F.shiftright(bit, 3).alias("byte")).agg(
            F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(fingerprint, {64 - _BITMAP_BITS}) & 7 as int))")
                     ).alias("bits")).toLocalIterator():
        bitmap[row["byte"]] = row["bits"]

    def doc_prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, prints = [], []
            for text in batch["text"]:
                found = words(text)
                own = fingerprints(found, shared_words, k, short)
                at = (own >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)
                sizes.append(len(found))
                prints.append(own[(bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0].view(np.int64))
            met = [len(p) > 0 for p in prints]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "fingerprints": prints,
                                "text": batch["text"].where(met, None)})

    key = docs.schema["doc_id"].dataType.simpleString()
    read = stage(
        docs.select("doc_id", "text")
        .mapInPandas(doc_prints, f"doc_id {key}, n_words long, fingerprints array<long>, text string")
        .withColumn("doc", F.monotonically_increasing_id()), "document-fingerprints")
    pairs = (
        read.select("doc", F.explode("fingerprints").alias("fingerprint"))
        .join(known.select("item", "fingerprint"), "fingerprint").select("doc", "item").distinct()
        .join(items, "item")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = [[{"start": a, "end": b} for a, b in shared_ranges(words(text), words(item), shared_words)]
                      for text, item in zip(batch["text"], batch["item_text"])]
            yield pd.DataFrame({"doc": batch["doc"], "item_id": batch["item_id"], "ranges": ranges})

    hits = (
        pairs.join(read.select("doc", "text"), "doc")
        .select("doc", "text", "item_text", F.col("item_id").cast("string").alias("item_id"))
        .mapInPandas(compare, "doc long, item_id string, ranges array<struct<start:int,end:int>>")
        .where(F.size("ranges") > 0).groupBy("doc")
        .agg(positions_in(merge_ranges(F.flatten(F.collect_set("ranges")))).alias("n_hit"),
             F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    return read.select("doc", "doc_id", "n_words").join(hits, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
