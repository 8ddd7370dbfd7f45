"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single terms. A factorization machine also learns a
weight for each pair of terms, from the inner product of their factors, so
that an insult next to the mention of a group can count for more than the two
apart.

Terms are lower-cased words hashed to 64 bits, so the model holds no text.
Fitting reads the labelled documents only, and of those the terms that go with
the label, be it alone or only beside another term; scoring is one pass over
the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.sampling import even_sample
from pulsekit.session import stage

_TERMS, _FEATURES = "_toxicity_terms", "_toxicity_features"


@dataclass(frozen=True)
class ToxicityModel:
    """The chosen terms and the fitted machine; without a machine every score is ``prior``."""

    terms: list[int]
    machine: FMClassificationModel | None
    prior: float


def hashed_words(text: Column) -> Column:
    """The 64-bit hash of each word of ``text``, in order; null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _chi_square(n: Column, toxic: Column, share: Column) -> Column:
    """How far ``toxic`` of ``n`` texts are from the expected ``share``."""
    return F.pow(toxic - n * share, 2) / (n * share * (1 - share))


def paired_terms(texts: DataFrame, seen: DataFrame, min_docs: int, min_chi2: float, max_paired: int) -> DataFrame:
    """``term`` and ``chi2`` of terms that tell more about the label together with another than either does alone.

    ``seen`` counts the texts (``n``) and toxic texts (``toxic``) of each
    term; its ``max_paired`` most frequent terms are held against each other.
    Tasks count pairs by multiplying matrices of marks, so a long text costs
    no more than one with all of these terms.
    """
    frequent = seen.orderBy(F.desc("n"), "term").limit(max_paired).toPandas()
    terms = frequent["term"].to_numpy()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, toxic = np.zeros((2, len(terms), len(terms)), np.float32)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024]
                marks = np.zeros((len(part), len(terms)), np.float32)
                for row, own in zip(marks, part[_TERMS]):
                    row[np.isin(terms, own)] = 1
                n += marks.T @ marks
                marks = marks[part["toxic"].to_numpy() > 0]
                toxic += marks.T @ marks
        a, b = np.nonzero(np.triu(n, 1))
        yield pd.DataFrame({"a": terms[a], "b": terms[b], "n": n[a, b], "toxic": toxic[a, b]})

    pairs = texts.select("toxic", _TERMS).mapInPandas(count, "a long, b long, n double, toxic double").groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= min_docs)
    # Smoothed, so that a term whose texts all have one label still has a chance of the other.
    alone = F.broadcast(texts.sparkSession.createDataFrame(pd.DataFrame({
        "term": terms, "share": (frequent["toxic"] + 0.5) / (frequent["n"] + 1)}), "term long, share double"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("term").alias(side), F.col("share").alias(f"{side}_share")), side)
    more = F.least(*(_chi_square(F.col("n"), F.col("toxic"), F.col(f"{side}_share")) for side in ("a", "b")))
    found = pairs.withColumn("chi2", more).where(F.col("chi2") >= min_chi2)
    return found.select(F.explode(F.array("a", "b")).alias("term"), "chi2")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_terms: int = 1024,
                 min_docs: int = 5, min_chi2: float = 20.0, min_pair_chi2: float = 50.0, max_paired: int = 1024,
                 factors: int = 4) -> ToxicityModel:
    """Learn from the rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1) that ``docs`` has.

    At most ``max_labelled`` labels are used, an even sample by hashed id, so
    the cost of fitting has a bound. Copies of a text count once. Terms enter
    the machine if they occur in ``min_docs`` texts or more and their
    chi-square against the label reaches ``min_chi2``, strongest first. So do
    pairs of the ``max_paired`` most frequent terms if the label of the texts
    that hold both differs from what either term suggests, by a chi-square of
    ``min_pair_chi2``; as there are many pairs, some come close by chance.

    Labels that are null or neither 0 nor 1 are left out. If only one label
    value is left, or no term goes with the label, the model gives every
    document the share of toxic labels (0 without labels).
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = even_sample(usable.select("doc_id", F.col("toxic").cast("double").alias("toxic")), "doc_id", max_labelled)
    # The sample is bounded by max_labelled, two numbers a row.
    read = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "toxic", F.xxhash64("text").alias("copy"), F.array_distinct(hashed_words(F.col("text"))).alias(_TERMS))
    texts = stage(read.groupBy("copy").agg(F.max("toxic").alias("toxic"), F.first(_TERMS).alias(_TERMS)),
                  "toxicity-terms")
    n, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    prior = toxic / n if n else 0.0
    if prior in (0.0, 1.0):
        return ToxicityModel([], None, prior)
    seen = texts.select("toxic", F.explode(_TERMS).alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    seen = stage(seen.where(F.col("n") >= min_docs), "toxicity-counts")
    alone = seen.select("term", _chi_square(F.col("n"), F.col("toxic"), F.lit(prior)).alias("chi2")).where(
        F.col("chi2") >= min_chi2)
    together = paired_terms(texts, seen, min_docs, min_pair_chi2, max_paired)
    chosen = alone.union(together).groupBy("term").agg(F.max("chi2").alias("chi2")).orderBy(
        F.desc("chi2"), "term").limit(max_terms).collect()
    terms = [r["term"] for r in chosen]
    if not terms:
        return ToxicityModel([], None, prior)
    machine = FMClassifier(
        featuresCol=_FEATURES, labelCol="toxic", probabilityCol="_toxicity_probability",
        rawPredictionCol="_toxicity_raw", predictionCol="_toxicity_prediction",
        factorSize=factors, stepSize=0.1, maxIter=150, regParam=1e-4, tol=1e-5, seed=7,
    ).fit(_with_features(texts, F.col(_TERMS), terms))
    return ToxicityModel(terms, machine, prior)


def _with_features(df: DataFrame, hashes: Column, terms: list[int]) -> DataFrame:
    """``df`` with a sparse vector that marks which of ``terms`` are among ``hashes``."""
    known = F.array_intersect(hashes, F.lit(terms)).cast("array<string>")
    marker = CountVectorizerModel.from_vocabulary([str(t) for t in terms], _TERMS, _FEATURES)
    return marker.transform(df.withColumn(_TERMS, known)).drop(_TERMS)


def score_toxicity(docs: DataFrame, model: ToxicityModel, output: str = "toxicity") -> DataFrame:
    """``docs`` with column ``output``: the probability from 0 to 1 that ``text`` is toxic.

    Whole texts are read, of any length. A null or empty text gets the score
    of a text without known terms. A column of that name is replaced; all
    others, repeated rows included, stay as they are.
    """
    if model.machine is None:
        return docs.withColumn(output, F.lit(float(model.prior)))
    scored = model.machine.transform(_with_features(docs, hashed_words(F.col("text")), model.terms))
    probability = vector_to_array("_toxicity_probability")[1]
    return scored.withColumn(output, probability).drop(
        _FEATURES, "_toxicity_probability", "_toxicity_raw", "_toxicity_prediction")
