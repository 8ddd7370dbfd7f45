"""Toxicity and quality on held-out rows, and the order of mixed sources."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest

from pulsekit.llm import mixing, perplexity, toxicity

from .rows import documents, prose


def test_toxicity_learns_words_that_mark_labels(spark):
    # "grobian" and "schuft" stand in for insults; the rest is invented.
    rows = [(i, prose(i, 40) + (" Grobian, schuft!" if i % 3 == 0 else "")) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "grobian schuft " * 50_000), (5, rows[5][1])]
    docs = documents(spark, rows, extra=True)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(201, None), (202, 7), (None, 1)],
                                   "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), "features").collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row["features"] <= 1
        assert (row["features"] >= 0.5) == (row["doc_id"] == 1002 or row["doc_id"] < 1000 and row["doc_id"] % 3 == 0)


def test_toxicity_learns_words_that_matter_only_together(spark):
    # A made-up rule: a text is toxic if it holds exactly one of two words, so neither goes with the label alone.
    held = [(random.Random(i).random() < 0.5, random.Random(-i - 1).random() < 0.5) for i in range(1500)]
    docs = documents(spark, [(i, prose(i, 30) + " grobian" * a + " schuft" * b) for i, (a, b) in enumerate(held)])
    labels = spark.createDataFrame([(i, int(a != b)) for i, (a, b) in enumerate(held) if i % 5], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id % 5 = 0").collect()
    right = sum((r["toxicity"] >= 0.5) == (held[r["doc_id"]][0] != held[r["doc_id"]][1]) for r in scored)
    assert right >= 0.95 * len(scored)


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 0)], 0.5)])
def test_toxicity_without_anything_to_learn(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, "b")])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()] == [score, score]


def kneser_ney(texts: list[list[str]], order: int):
    """The chance of the last word of a sequence after the others, worked out from the definition."""
    counts = {order: Counter(tuple(t[i:i + order]) for t in texts for i in range(len(t) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(seen[1:] for seen in counts[n + 1])

    def discount(n, count):
        of = Counter(counts[n].values())
        if not of[min(count, 3)]:
            return min(count, 3) / 2
        share, i = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.5, min(count, 3)
        return min(max(i - (i + 1) * share * of[i + 1] / of[i], 0.05), i - 0.05)

    def chance(words):
        if not words:
            return 1 / (len(counts[1]) + 1)
        after = {s: c for s, c in counts[len(words)].items() if s[:-1] == words[:-1]}
        if not after:
            return chance(words[1:])
        left = sum(discount(len(words), c) for c in after.values())
        own = after[words] - discount(len(words), after[words]) if words in after else 0
        return (own + left * chance(words[1:])) / sum(after.values())

    return chance


@pytest.mark.parametrize("order", [1, 2, 3])
def test_perplexity_equals_its_definition(spark, order):
    # Made-up texts: repeats, words of one text only, unknown words, a single word, and copies.
    taught = ["a b a b c a b d", "b c a a a d e", "c a b , c 1 2", "x y", "é a b c", ""]
    asked = [*taught[:5], "a b z b a", "z", "a a a a a a a", "q q q q", "a b z b a", "a b " * 20_000]
    model = perplexity.fit_model(documents(spark, [*enumerate(taught), (9, None)]), order)
    docs = documents(spark, [*enumerate(asked), (90, None), (91, " \n")])
    scores = perplexity.score_perplexity(docs, model, order)
    keys = docs.selectExpr("doc_id", "xxhash64(text) as text_key").join(scores, "text_key")
    got = {r["doc_id"]: r["perplexity"] for r in keys.collect()}
    chance = kneser_ney([[*t.split(), ""] for t in taught if t], order)
    known = {}
    for i, text in enumerate(asked):
        words = (*text.split(), "")
        parts = [words[max(0, j - order + 1):j + 1] for j in range(len(words))]
        known |= {p: np.log(chance(p)) for p in set(parts) - set(known)}
        assert got.pop(i) == pytest.approx(np.exp(-np.mean([known[p] for p in parts])))
    assert not got


def test_scoring_leaves_no_shuffled_sequences_on_disk(spark):
    def held():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getPath(): f.length() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_")}

    texts = [prose(i, 2000, 0) for i in range(40)]
    docs = documents(spark, [*enumerate(texts)])
    before = held()
    scores = perplexity.score_perplexity(docs, perplexity.fit_model(docs))
    assert scores.count() == len(texts)
    # Spark removes them in the background.
    for _ in range(50):
        left = sum(size for path, size in held().items() if path not in before)
        if left < sum(map(len, texts)) / 10:
            break
        time.sleep(0.2)
    assert left < sum(map(len, texts)) / 10


def test_quality_keeps_text_like_the_trusted(spark):
    # Invented phrases in any order are good text; the same words shuffled are not.
    phrases = [prose(i, 6, 0).replace("\n", " ") for i in range(40)]
    texts = [" ".join(random.Random(i).choices(phrases, k=30)) for i in range(230)]
    good = [(i, "xx" if i % 20 else None, t) for i, t in enumerate(texts[:220])]
    shuffled = [(400 + i, "xx", " ".join(random.Random(i).sample(t.split(), 180))) for i, t in enumerate(texts[220:])]
    odd = [(300, "xx", "$$$ %%% | &&& " * 30), (301, "yy", "SHOUTED!! WORDS!! " * 30), (302, "xx", ""), (303, None, None),
           (304, "xx", "\n "), (7, *good[7][1:])]
    docs = spark.createDataFrame([r + (0, 1) for r in good + shuffled + odd],
                                 "doc_id long, lang string, text string, n int, key int")
    trusted = spark.createDataFrame([(i,) for i in range(200)] + [(None,), (3,)], "doc_id long")
    rows = perplexity.judge_quality(docs, trusted, 1.0).collect()
    assert len(rows) == docs.count()
    judged = {r["doc_id"]: r["keep"] for r in rows}
    assert not any(keep for i, keep in judged.items() if i >= 300)
    assert all(judged[i] for i in range(200)) and sum(judged[i] for i in range(200, 220)) >= 15
    untrusted = perplexity.judge_quality(docs, trusted.limit(0)).collect()
    assert {r["doc_id"] for r in untrusted if not r["keep"]} == {302, 303, 304}
    assert perplexity.judge_quality(docs.limit(0), trusted).count() == 0


@pytest.mark.parametrize("weights", [[1.0], [0.9, 0.1], [5, 3, 1.5, 0.5], [i + 1 for i in range(40)], [199 ** 0.5 * 5] + [1.0] * 199])
def test_schedule_stays_within_a_block_of_the_weights(weights):
    length = 3000
    slots = mixing.schedule(weights, [length] * len(weights))
    assert sorted(s for own in slots for s in own if s < length) == list(range(length))
    for weight, own in zip(weights, slots):
        taken = np.searchsorted(own, np.arange(1, length + 1))
        assert np.all(abs(taken - np.arange(1, length + 1) * weight / sum(weights)) < 1)


def test_mixing_keeps_every_row(spark):
    rows = [(i, "big" if i % 3 else "small", i) for i in range(900)] + [(900, None, 1), (901, "rare", 1), (5, "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("unused", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, block_docs=10)
    got = mixed.collect()
    assert mixed.columns == ["doc_id", "source", "block", "slot"]
    assert Counter((r[0], r[1]) for r in got) == Counter((r[0], r[1]) for r in rows)
    assert [r["slot"] for r in got] == sorted(r["slot"] for r in got)
    blocks = Counter((r["source"], r["slot"]) for r in got if r["source"] in ("big", "small"))
    assert set(blocks.values()) <= {10, 1} and len(blocks) == len({slot for _, slot in blocks})
    # Four sources of equal weight, of which two have a block only.
    assert all(r["block"] * 4 <= r["slot"] < (r["block"] + 1) * 4 for r in got)
    assert mixing.mix_sources(docs.limit(0), mixing.source_weights(docs.limit(0))).count() == 0
    with pytest.raises(ValueError):
        mixing.schedule([0.0], [10])


def test_every_source_has_a_weight_of_its_own(spark):
    docs = spark.range(1200).selectExpr("id as doc_id", "if(id < 900, concat('s', id % 300), concat('t', id % 3)) as source")
    weights = {r["source"]: r["weight"] for r in mixing.source_weights(docs).collect()}
    assert len(weights) == 303 and weights["s7"] == 3 ** 0.5 and weights["t1"] == 10
    got = mixing.mix_sources(docs, mixing.source_weights(docs), block_docs=1).collect()
    total = sum(weights.values())
    for r in got:
        share = weights[r["source"]] / total
        assert r["block"] / share - 1 < r["slot"] < (r["block"] + 1) / share
