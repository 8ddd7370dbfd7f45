"""How the tokens of two tokenizers line up in the bytes of a text.

A is a byte-level BPE of the ``tokenizers`` library, B a ``sentencepiece``
model that puts a space before each text; A gets that space as well. Both then
cover the same bytes, and wherever a token of each ends at the same byte, the
two are linked and a group of tokens is complete.

Texts are worked on as Arrow columns, a few megabytes at a time: token lists are
flattened, running sums of token lengths give each token's end in its document,
and a hash join on document and end finds the links. Spark merges the counts of
linked ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import stage

# Characters of text tokenized at once; a longer text is worked on alone.
SLICE_CHARS = 1 << 20

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Words, numbers, marks and white space, as byte-level tokenizers of this kind split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{10000}")

_LINKS = pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "n": pa.int32()}))
_ALIGNED = ("_row long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "links array<struct<a: int, b: int, n: int>>")


class Vocabulary(NamedTuple):
    """A tokenizer: texts to lists of ids, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.BinaryArray


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache
def byte_level_vocabulary(path: str) -> Vocabulary:
    """The tokenizer in ``path``, run by ``tiktoken``, which gives the same ids in a quarter of the time.

    Ids of this kind of vocabulary rise in the order of its merges, which is
    all that ``tiktoken`` needs. It can't split very long stretches of white
    space; texts that hold one go to the ``tokenizers`` library.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    byte = _byte_of_character()
    tokens = [b"".join(bytes([byte[c]]) if c in byte else c.encode() for c in tokenizer.id_to_token(i) or "")
              for i in range(tokenizer.get_vocab_size())]
    special = tokenizer.get_added_tokens_decoder()
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens) if i not in special})

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return Vocabulary(lambda texts: [encode(" " + t) for t in texts], pa.array(tokens, pa.binary()))


@lru_cache
def piece_vocabulary(path: str) -> Vocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(pieces)]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pa.array(tokens, pa.binary()))


def _covers(ids: pa.ListArray, tokens: pa.BinaryArray, texts: list[bytes]) -> list[bool]:
    """Whether each document's tokens, joined, are its text."""
    written = tokens.take(ids.flatten())
    ends = np.frombuffer(written.buffers()[1], np.int32, len(written) + 1)[ids.offsets.to_numpy()]
    data = written.buffers()[2].to_pybytes() if len(written) else b""
    return [data[start:end] == text for start, end, text in zip(ends[:-1], ends[1:], texts)]


def _token_ends(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.Table:
    """One row per token: its id, its document, its place among all tokens, and where it ends in the document's bytes."""
    flat, doc = ids.flatten(), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.cast(pc.binary_length(tokens).take(flat), pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets.slice(0, len(ids)))
    return pa.table({"id": flat, "doc": doc, "place": np.arange(len(flat)), "end": pc.subtract(total, before.take(doc))})


@lru_cache
def _id_texts(n_a: int, n_b: int) -> pa.StringArray:
    """Each id followed by a comma, and as the last of its side in a group: A's before a bar, B's before a semicolon."""
    return pa.array([f"{i}{mark}" for n, last in ((n_a, "|"), (n_b, ";")) for i in range(n) for mark in (",", last)])


def _group_texts(a: pa.ListArray, b: pa.ListArray, last_a: np.ndarray, last_b: np.ndarray, sizes: tuple) -> pa.Array:
    """Each document's groups as text; ``last_a`` and ``last_b`` are the places of the tokens that end a group."""
    ids = np.empty(len(a.values) + len(b.values), np.int64)
    done_a, done_b = last_a + 1, last_b + 1  # tokens up to the end of each group
    for side, last, first_text, shift, per_group in (
            (a, last_a, 0, np.append(0, done_b)[:-1], np.diff(done_a, prepend=0)),
            (b, last_b, 2 * sizes[0], done_a, np.diff(done_b, prepend=0))):
        text = 2 * side.values.to_numpy().astype(np.int64) + first_text
        text[last] += 1
        ids[np.arange(len(text)) + np.repeat(shift, per_group)] = text
    written = _id_texts(*sizes).take(pa.array(ids))
    ends = np.frombuffer(written.buffers()[1], np.int32, len(written) + 1)
    ends = ends[a.offsets.to_numpy() + b.offsets.to_numpy()].copy()
    joined = pa.StringArray.from_buffers(len(a), pa.py_buffer(ends), written.buffers()[2])
    return pc.ascii_rtrim(joined, ";")


def align_batch(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> dict[str, pa.Array]:
    """The columns of ``align_tokens`` for some texts."""
    texts = [t or "" for t in texts]
    whole = [bool(t) for t in texts]
    lists = []
    for vocabulary in (a, b):
        ids = vocabulary.encode(texts)
        covered = _covers(pa.array(ids, pa.list_(pa.int32())), vocabulary.tokens, [b" " + t.encode() for t in texts])
        whole = [w and c for w, c in zip(whole, covered)]
        lists.append(ids)
    ids_a, ids_b = (pa.array([i if w else [] for i, w in zip(ids, whole)], pa.list_(pa.int32())) for ids in lists)
    links = _token_ends(ids_a, a.tokens).join(
        _token_ends(ids_b, b.tokens), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    links = links.sort_by("place")
    groups = _group_texts(ids_a, ids_b, links["place"].to_numpy(), links["place_b"].to_numpy(),
                          (len(a.tokens), len(b.tokens)))

    counts = links.group_by(["doc", "id", "id_b"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    rows = pa.StructArray.from_arrays(
        [pc.cast(counts[c].combine_chunks(), pa.int32()) for c in ("id", "id_b", "count_all")], fields=list(_LINKS.value_type))
    starts = np.searchsorted(counts["doc"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    n_links = pa.array(np.bincount(links["doc"].to_numpy(), minlength=len(texts)))
    return {"n_a": pc.cast(pc.list_value_length(ids_a), pa.int64()), "n_b": pc.cast(pc.list_value_length(ids_b), pa.int64()),
            "n_groups": n_links, "n_links": n_links, "groups": groups, "links": pa.ListArray.from_arrays(starts, rows)}


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): its tokens in both vocabularies and how they line up.

    ``groups`` lists the ids between common ends, A's before B's, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds each pair of ids that ends together,
    with how often it does. Texts that are null or empty, or that a vocabulary
    can't write back (such as those with U+2581), have no tokens: zeros, an
    empty text and no links. Repeated rows each have their row, and other
    columns of ``docs`` are left out. A text of any length is one unit of work
    for one task, which needs some hundred bytes of memory for each of its tokens.

    The tokenizers' files are read where the tasks run, from ``tokenizer_dir``
    or else the folder that the variable ``TOKENIZER_DIR`` names there.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        a = byte_level_vocabulary(os.path.join(folder, BYTE_LEVEL_FILE))
        b = piece_vocabulary(os.path.join(folder, PIECE_FILE))
        for batch in batches:
            chars = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(chars // SLICE_CHARS, prepend=0))
            for start, end in zip([0, *cuts], [*cuts, len(chars)]):
                if end > start:
                    part = batch.slice(start, end - start)
                    columns = align_batch(part["text"].to_pylist(), a, b)
                    yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "_row": part["_row"], **columns})

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    return rows.mapInArrow(align, f"doc_id {dict(docs.dtypes)['doc_id']}, {_ALIGNED}")


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokens`` with the corpus-wide counts of their links instead of the links.

    A link's count is how many links of all documents hold the same two ids.
    ``count_sum`` adds these up, and ``n_best`` is the number of links whose
    count is the highest that their B id has, ties included. Columns added to
    ``aligned`` are kept.
    """
    aligned = stage(aligned, "aligned-tokens")  # texts are tokenized once
    links = aligned.select("_row", F.inline("links"))
    counts = stage(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "link-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    found = aligned.drop("links").join(sums, "_row", "left").drop("_row")
    return found.fillna(0, ["n_best", "count_sum"])
