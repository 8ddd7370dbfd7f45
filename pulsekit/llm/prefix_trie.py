"""The trie of what conversations begin with, for sharing the work on common prefixes.

Turns are reduced to digests first, so texts are never shuffled. Conversations
are then dealt into shards by id. Within a shard an index holds, for each turn
at each position, the set of conversations that have it there as a bitmap. The
trie is walked depth first: the bitmap of a node, intersected with that of a
turn at the next position, is the bitmap of a child. Spark merges the nodes of
all shards by a digest of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import stage

# A shard holds so many conversations and turns at most; a longer conversation has one to itself.
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 1 << 15

_WORD = r"[^\x20\x09-\x0D]+"
_NODE = "key binary, parent binary, depth long, conv_id long, n_convs long, ends array<long>"


class Trie(NamedTuple):
    """``nodes`` has one row per distinct prefix, ``ends`` the conversations that are no longer than their prefix.

    The lists in ``ends`` are ascending, and one node's lists don't overlap, so
    in order of their first id they are one ascending list.
    """

    nodes: DataFrame
    ends: DataFrame


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def walk(turns: list[list[bytes]]) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
    """Each prefix of the given conversations: key, parent's key, depth, and bitmaps of its members and of those that end."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, conversation in enumerate(turns):
        ending[len(conversation)] = ending.get(len(conversation), 0) | 1 << i
        for posting in enumerate(conversation):
            postings[posting] = postings.get(posting, 0) | 1 << i
    found = [(b"", None, 0, (1 << len(turns)) - 1)]
    while found:
        key, parent, depth, members = found.pop()
        ends = members & ending.get(depth, 0)
        yield key, parent, depth, members, ends
        left = members ^ ends
        while left:
            turn = turns[(left & -left).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            found.append((blake2b(key + turn, digest_size=16).digest(), key, depth + 1, child))
            left ^= child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Some conversations after another, in the order in which they come."""
    for batch in batches:
        start = size = 0
        lengths = batch["turns"].value_lengths().to_pylist()
        for i, n in enumerate(lengths):
            if i > start and (i - start == SHARD_CONVERSATIONS or size + n > SHARD_TURNS):
                yield batch.slice(start, i - start).to_pydict()
                start, size = i, 0
            size += n
        if lengths:
            yield batch.slice(start).to_pydict()


def _find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        ids = shard["conv_id"]
        rows = [(key, parent, depth, ids[next(_bits(members))], members.bit_count(), [ids[i] for i in _bits(ends)])
                for key, parent, depth, members, ends in walk(shard["turns"])]
        types = pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                         ["key", "parent", "depth", "conv_id", "n_convs", "ends"])


def _sum_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a shard, its members' leaves and the words that they share with smaller conversations from it on."""
    for shard in _shards(batches):
        words = [[0] for _ in shard["words"]]  # up to each turn
        for total, own in zip(words, shard["words"]):
            for n in own:
                total.append(total[-1] + n)
        shared = [total[max(0, top - 1)] for total, top in zip(words, shard["top"])]
        keys, leaves, saved = [], [], []
        for key, _, depth, members, _ in walk(shard["turns"]):
            keys.append(key)
            leaves.append(sum(shard["leaf"][i] for i in _bits(members)))
            saved.append(sum(max(0, shared[i] - words[i][max(0, depth - 1)]) for i in _bits(members)))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(leaves, pa.int64()),
                                          pa.array(saved, pa.int64())], ["key", "n_leaves", "saved_tokens"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, from the root without any.
    ``conv_id`` is the smallest of its ``n_convs`` members and, with ``depth``,
    names it; ``parent_conv_id`` names its parent. ``n_leaves`` and
    ``saved_tokens`` cover its whole subtree: the nodes without children, and the
    words that need not be read again when each node is worked on once instead
    of for every member.

    Turns are ordered by number, those without one first, and ties by a digest
    of role and text, which are empty where missing. Repeated rows are turns of
    their own. Rows without a ``conv_id`` are left out. ``conversations`` names
    conversations (``conv_id``) that may have no turns. A text may be of any
    length; a conversation's digests are held in one row.

    Each node belongs to its smallest member, so a conversation owns the end of
    its own path from some depth on. That makes both sums additive over members:
    a conversation adds the words it has between the node and the first turn it
    owns, and a leaf if it owns one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16)
    turn = F.struct("turn", digest.alias("key"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    convs = stage(ordered.select("conv_id", F.col("_turns.key").alias("turns"), F.col("_turns.words").alias("words")),
                  "conversations")

    in_order = convs.select("conv_id", "turns").repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    parts = stage(in_order.mapInArrow(_find_nodes, _NODE), "trie-parts")
    merged = stage(parts.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs")), "trie-nodes")
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "key", "left").fillna(0, ["n_children"])

    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max(F.col("n_children") == 0).alias("leaf"))
    members = convs.join(owned, "conv_id", "left").select(
        "turns", "words", F.coalesce("top", F.size("turns") + 1).alias("top"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    sums = members.mapInArrow(_sum_members, "key binary, n_leaves long, saved_tokens long").groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(
        nodes.join(sums, "key").join(parents, "parent", "left").select(
            "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        parts.where("size(ends) > 0").select("key", "ends"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """For each ``key``, the SHA-256 of its conversations' ids, ascending and joined by commas.

    A digest takes its input in order, so a node's lists pass through one task,
    one list after another; none of them is held longer than it takes to read it.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, digest = None, sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"], batch["ends"]):
                if key != last:
                    if last is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = key, sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame([(last, digest.hexdigest())], columns=["key", "ends_sha256"])

    in_order = ends.select("key", "ends", F.get("ends", F.lit(0)).alias("_first")).repartition("key")
    return in_order.sortWithinPartitions("key", "_first").mapInPandas(digests, "key binary, ends_sha256 string")
