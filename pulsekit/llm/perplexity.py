"""Text quality by a Kneser-Ney language model of trusted documents.

The model predicts each word from the ones before it. Its orders are
interpolated with modified Kneser-Ney smoothing: three discounts an order,
and lower orders that count after how many words a sequence was seen instead
of how often. Text unlike the trusted documents (markup residue, shouting,
tables, shuffled or repeated words) gets a high perplexity. What counts as
high differs between languages, so the limit is a quantile of each language's
trusted documents.

The model has one weight for each sequence of words, made so that the log
probability of a text is the sum of the weights of all sequences in it. A
sequence that was never seen adds nothing. So documents are scored by one join
of their counted sequences with the weights, and nothing that grows with the
corpus has to fit one machine.

The sequences of a text take several times its own room. Both sides of the
join are therefore cut into pieces by key and packed, a row for each piece, and
the work is done in parts, each of which frees its shuffle files before the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.session import StageArea, stage

# Signs of scripts without spaces between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_SPACE, _SINGLE, _LETTER, _SIGN = range(4)
_END = 0x110000
_TURN = 21
_FACTOR = 0x9E3779B97F4A7C15
# Parts in which trusted texts are picked, sequences counted and documents scored.
_PICK_PARTS, _COUNT_PARTS, _SCORE_PARTS = 2, 3, 8
# Characters, or weights, that a task handles at once.
_AT_ONCE = 1 << 22
# Weights are stored as multiples of 1 / _UNIT, most of them in four bytes.
_UNIT = 1 << 28


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each query remove its shuffle files as it ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@cache
def character_kinds(spark: SparkSession) -> np.ndarray:
    """What each code point is to a word; the one after the last stands for the end of a text.

    Words are runs of letters or of other signs, and single digits; scripts
    without spaces between words count by the sign.
    """
    sign = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    kind = (F.when(sign.rlike(rf"[{_UNSPACED}\p{{N}}]"), _SINGLE).when(sign.rlike(r"[\p{L}\p{M}]"), _LETTER)
            .when(sign.rlike(r"\s"), _SPACE).otherwise(_SIGN))
    kinds = spark.range(_END).select(kind.cast("byte").alias("kind")).toArrow()["kind"].to_numpy()
    return np.append(kinds, np.int8(_SINGLE))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(texts: list[str], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts that have any, each text's end included, and the number of each word's text."""
    code = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    code[ends] = _END
    kind = kinds[code]
    first = np.flatnonzero(np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == _SINGLE)))
    place = np.arange(len(code)) - np.repeat(first, np.diff(np.append(first, len(code))))
    power = np.multiply.accumulate(np.full(place.max() + 1, _FACTOR, np.uint64))
    hashes = _mixed(np.add.reduceat(_mixed(code + np.uint64(1)) * power[place], first))
    text = np.searchsorted(ends, first)
    is_word = kind[first] != _SPACE
    is_word &= np.bincount(text[is_word], minlength=len(texts))[text] > 1
    return hashes[is_word], text[is_word]


def sequence_key(parts: list[Column]) -> Column:
    """The number that stands for a sequence of word hashes; 0 for the empty one."""
    key = F.lit(0).cast("long")
    for part in parts:
        key = F.shiftleft(key, _TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - _TURN)).bitwiseXOR(part)
    return key


def sequence_keys(hashes: np.ndarray, text: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``, the keys of all sequences within a text, as ``sequence_key`` makes them, and
    the place of each one's first word. The empty sequence counts once for each word."""
    found = [(np.zeros(len(hashes), np.uint64), np.arange(len(hashes)))]
    for length in range(1, order + 1):
        before, first = found[-1]
        inside = first + length <= len(hashes)
        before, first = before[inside], first[inside]
        inside = text[first] == text[first + length - 1]
        before, first = before[inside], first[inside]
        keys = (before << np.uint64(_TURN) | before >> np.uint64(64 - _TURN)) ^ hashes[first + length - 1]
        found.append((keys, first))
    return found


def _some_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield from (some for _, some in frame.groupby(frame["text"].str.len().cumsum() // _AT_ONCE))


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: small numbers leave long runs of zeros, which compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _cuts(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The pieces of sorted keys that share their first ``bits`` bits."""
    piece = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = [*np.flatnonzero(np.diff(piece, prepend=-1)), len(keys)]
    return ((int(piece[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:]))


def _discount(counts: DataFrame) -> Column:
    """The modified Kneser-Ney discount of a count ``n``, from how many sequences occur one to four times."""
    of = dict(counts.where("n <= 4").groupBy("n").count().collect())
    share = of.get(1, 0) / (of.get(1, 0) + 2 * of.get(2, 0)) if of.get(1) else 0.5
    one, two, more = (
        min(max(i - (i + 1) * share * of.get(i + 1, 0) / of[i], 0.05), i - 0.05) if of.get(i) else i / 2
        for i in (1, 2, 3))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def _count_sequences(texts: DataFrame, names: list[str], kinds: np.ndarray, part: int) -> DataFrame:
    """How often each sequence of as many words as ``names`` occurs, for one part of all sequences."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _some_texts(frames):
            hashes, text = word_hashes(list(some["text"]), kinds)
            keys, first = sequence_keys(hashes, text, len(names))[-1]
            mine = keys % np.uint64(_COUNT_PARTS) == part
            _, at, n = np.unique(keys[mine], return_index=True, return_counts=True)
            first = first[mine][at]
            yield pd.DataFrame({name: hashes[first + i].view(np.int64) for i, name in enumerate(names)} | {"n": n})

    rows = texts.mapInPandas(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    # Sorted, the first words take little room.
    return rows.groupBy(*names).agg(F.sum("n").alias("n")).sortWithinPartitions(*names)


def _packed(weights: DataFrame, bits: int) -> DataFrame:
    """Rows of ``key`` and ``weight`` as a row for each piece, with the weights in steps of one ``_UNIT``-th."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            key, weight = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(key)
            key, weight = key[order], weight[order]
            return pd.DataFrame([(bits, piece, _planes(np.diff(key[at], prepend=np.uint64(0))), _planes(weight[at]))
                                 for piece, at in _cuts(key, bits)], columns=["bits", "piece", "keys", "weights"])

        held, n = [], 0
        for frame in frames:
            held.append((frame["key"].to_numpy().view(np.uint64), np.rint(frame["weight"].to_numpy() * _UNIT).astype(np.int64)))
            n += len(frame)
            if n >= _AT_ONCE:
                yield rows()
                held, n = [], 0
        if n:
            yield rows()

    return weights.mapInPandas(pack, "bits int, piece long, keys binary, weights binary")


def fit_model(docs: DataFrame, order: int = 2, ids: DataFrame | None = None) -> DataFrame:
    """The weight of every sequence of up to ``order`` words in ``text``, packed for ``score_perplexity``.

    All rows of ``docs`` teach, or those whose ``doc_id`` is in ``ids``. The
    weight of a sequence holds what its last word gains over the model of
    the next lower order, and what is left to that order when the sequence is
    followed by a word not seen after it. The empty sequence has the log
    probability of an unknown word. Texts without words teach nothing; without
    any text the table is empty.
    """
    spark = docs.sparkSession
    with _freeing_shuffles(spark):
        return _fit(spark, docs, order, ids)


def _fit(spark: SparkSession, docs: DataFrame, order: int, ids: DataFrame | None) -> DataFrame:
    area, read = StageArea(spark), StageArea(spark)
    names = [f"w{i}" for i in range(order)]
    texts = docs.where("text is not null")
    if ids is not None:
        part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(_PICK_PARTS))
        texts = reduce(DataFrame.unionAll, [read.stage(
            texts.where(part == i).join(ids.where(part == i), "doc_id", "left_semi").select("text"), "texts")
            for i in range(_PICK_PARTS)])
    kinds = character_kinds(spark)
    areas = [StageArea(spark) for _ in range(_COUNT_PARTS)]
    counts = [[a.stage(_count_sequences(texts.select("text"), names, kinds, i), "sequences") for i, a in enumerate(areas)]]
    read.release()
    while len(names) > 1:
        # In how many contexts the last words were seen.
        shorter = reduce(DataFrame.unionAll, counts[0]).groupBy(*names[1:]).agg(F.count("*").alias("n"))
        counts.insert(0, [area.stage(shorter.toDF(*names[:-1], "n"), "sequences")])
        names.pop()

    words = reduce(DataFrame.unionAll, counts[0])
    total = words.agg(F.sum("n"), F.sum(_discount(words)), F.count("*")).first()
    n_sequences = reduce(DataFrame.unionAll, counts[-1]).count()
    bits = max(6, (n_sequences >> 20).bit_length())
    unknown = total[1] / total[0] / (total[2] + 1) if total[0] else 1.0
    weights = spark.createDataFrame([(0, float(np.log(unknown)))] if total[0] else [], "key long, weight double")
    model = []
    lower = None
    for length, parts in enumerate(counts, 1):
        names = [f"w{i}" for i in range(length)]
        seen = reduce(DataFrame.unionAll, parts)
        discount = _discount(seen)
        if length > 1:
            contexts = area.stage(seen.groupBy(*names[:-1]).agg(
                F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("left")), "contexts")
            weights = weights.unionAll(contexts.select(sequence_key([F.col(n) for n in names[:-1]]), F.log("left")))
        chances = []
        for i, part in enumerate(parts):
            if length == 1:
                part = part.withColumns({"total": F.lit(total[0]), "rest": F.lit(unknown)})
            else:
                part = part.join(contexts, names[:-1]).join(lower.toDF(*names[1:], "lower"), names[1:]).withColumn(
                    "rest", F.col("left") * F.col("lower"))
            chance = (F.col("n") - discount) / F.col("total") + F.col("rest")
            found = part.select(*names, chance.alias("chance"), F.log(chance / F.col("rest")).alias("gain"))
            if length < order:
                found = area.stage(found, "chances")
                chances.append(found.drop("gain"))
            model.append(stage(_packed(found.select(sequence_key([F.col(n) for n in names]).alias("key"),
                                                    F.col("gain").alias("weight")), bits), "model"))
            if length == order:
                areas[i].release()
        lower = reduce(DataFrame.unionAll, chances) if chances else None
    model.append(stage(_packed(weights, bits), "model"))
    area.release()
    return reduce(DataFrame.unionAll, model)


def _packed_texts(texts: DataFrame, order: int, kinds: np.ndarray, bits: int) -> DataFrame:
    """The counted sequences of ``texts``, as a row for each piece of some texts."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _some_texts(frames):
            some = some.drop_duplicates("text_key")
            text_keys = some["text_key"].to_numpy()
            hashes, text = word_hashes(list(some["text"]), kinds)
            found = sequence_keys(hashes, text, order)
            key, text = np.concatenate([k for k, _ in found]), np.concatenate([text[first] for _, first in found])
            by_key = np.argsort(key, kind="stable")
            key, text = key[by_key], text[by_key].astype(np.uint32)
            if not len(key):
                continue
            # A sequence's repeats within a text stand together.
            new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])))
            n = np.diff(np.append(new, len(key))).astype(np.uint32)
            key, text = key[new], text[new]
            rows = []
            for piece, at in _cuts(key, bits):
                own, times = np.unique(key[at], return_counts=True)
                held, of = np.unique(text[at], return_inverse=True)
                rows.append((piece, _planes(np.diff(own, prepend=np.uint64(0))), _planes(times.astype(np.uint32)),
                             _planes(of.astype(np.uint32)), _planes(n[at]), text_keys[held].tobytes()))
            yield pd.DataFrame(rows, columns=["piece", "keys", "times", "of", "n", "texts"])

    return texts.mapInPandas(pack, "piece long, keys binary, times binary, of binary, n binary, texts binary")


def _add_weights(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the weights of each text's sequences; the weights of a piece come before its texts."""
    piece, held, keys = None, [], None
    for frame in frames:
        sums = []
        for row in frame.itertuples():
            if row.piece != piece:
                piece, held, keys = row.piece, [], None
            own = np.cumsum(_from_planes(row.keys, np.uint64), dtype=np.uint64)
            if row.weights is not None:
                held.append((own, _from_planes(row.weights, np.int64) / _UNIT))
                continue
            if not held:
                continue
            if keys is None:
                keys, weights = (np.concatenate(c) for c in zip(*held))
                keys, same = np.unique(keys, return_inverse=True)
                weights = np.bincount(same, weights)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            times = _from_planes(row.times, np.uint32)
            n, of = _from_planes(row.n, np.uint32), _from_planes(row.of, np.uint32)
            total = np.bincount(of, np.repeat(np.where(keys[at] == own, weights[at], 0), times) * n)
            length = np.bincount(of, np.repeat(own == 0, times) * n)
            sums.append((np.frombuffer(row.texts, np.int64), total, length))
        if sums:
            yield pd.DataFrame(dict(zip(("text_key", "total", "length"), (np.concatenate(c) for c in zip(*sums)))))


def score_perplexity(docs: DataFrame, model: DataFrame, order: int = 2) -> DataFrame:
    """``text_key`` and ``perplexity`` for each word, end included, of every distinct ``text`` with words.

    ``text_key`` is the text's ``xxhash64``. Copies add to both sides of the
    mean, so they don't change it.
    """
    spark = docs.sparkSession
    bits = model.agg(F.max("bits")).first()[0]
    if bits is None:
        return spark.createDataFrame([], "text_key long, perplexity double")
    kinds = character_kinds(spark)
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    scores = []
    with _freeing_shuffles(spark):
        for part in range(_SCORE_PARTS):
            packed = _packed_texts(texts.where(F.pmod("text_key", F.lit(_SCORE_PARTS)) == part), order, kinds, bits)
            met = model.drop("bits").unionByName(packed, allowMissingColumns=True).repartition("piece")
            sums = met.sortWithinPartitions("piece", F.col("weights").isNull()).mapInPandas(
                _add_weights, "text_key long, total double, length double")
            scores.append(stage(sums.groupBy("text_key").agg(
                F.exp(-F.sum("total") / F.sum("length")).alias("perplexity")), "perplexity"))
    return reduce(DataFrame.unionAll, scores)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, order: int = 2) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``keep`` for each row of ``docs``.

    Trusted are the documents whose ``doc_id`` is in ``trusted_ids``. Four
    fifths of them teach the model. The last fifth, which it reads as it reads
    any new text, sets the limits: that ``quantile`` of the perplexity in each
    language. Languages without such a document, and a null language, use
    that of all languages. ``keep`` is true up to the limit, or if
    no trusted document sets one; a document without words is not kept and has no
    perplexity. Repeated rows are judged alike, texts of any length are read whole,
    and other columns are not used.
    """
    ids = trusted_ids.where("doc_id is not null").select("doc_id").distinct()
    taught = F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0
    model = fit_model(docs, order, ids.where(taught))
    rows = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)).alias("_has_words"))
    scored = stage(rows.join(score_perplexity(docs, model, order), "text_key", "left").drop("text_key"), "perplexity")
    trusted = scored.join(ids.where(~taught), "doc_id", "left_semi")
    # A group for each language, and one over all with a null language.
    limits = trusted.rollup("lang").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit"),
                                        F.grouping("lang").alias("all"))
    overall = limits.where("all = 1").select(F.max("limit")).first()[0]
    own = limits.where("all = 0 and lang is not null").select("lang", "limit")
    judged = scored.join(own, "lang", "left").withColumn("limit", F.coalesce("limit", F.lit(overall).cast("double")))
    keep = F.col("_has_words") & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))
    return judged.select("doc_id", "lang", "perplexity", "limit", keep.alias("keep"))
