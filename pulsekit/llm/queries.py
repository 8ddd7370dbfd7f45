"""The operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import (
    decontamination, line_dedup, mixing, perplexity, personal_data, secret_scan, simhash, token_alignment, toxicity,
    vector_search, warc,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id; none of them teaches the model that scores it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), "score")
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's e-mail and IP addresses, card and phone numbers: counts and positions."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    counts = [personal_data.count_kind(spans, i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    strict = personal_data.spans_text(F.filter(spans, lambda s: s["base"]))
    return found.select("doc_id", *counts, F.sha2(strict, 256).alias("base_sha256"),
                        personal_data.spans_text(spans).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: size, digest, record type and what it refers to."""
    pages = _table(spark, tables_dir, "pages")
    folder = warc.archive_folder(pages)
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's passwords, tokens and keys: counts and positions."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    counts = [personal_data.count_kind(spans, i).alias(f"n_{k}") for i, k in enumerate(secret_scan.KINDS)]
    strict = personal_data.spans_text(F.filter(spans, lambda s: s["base"]), secret_scan.KINDS)
    return found.select("doc_id", *counts, F.sha2(strict, 256).alias("base_sha256"),
                        personal_data.spans_text(spans, secret_scan.KINDS).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and its group, linked at two bits or fewer."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without passages that earlier documents hold."""
    return line_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def mixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a training order that mixes the sources by the root of their size."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.source_weights(docs))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in ten-word passages that benchmark items share."""
    found = decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five closest other vectors of every fiftieth one, by inner product in steps of 1/256."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.quantised(F.col("embedding"), 256).alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def quality_by_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under a model of the documents labelled good, and whether to keep it."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    return perplexity.judge_quality(_table(spark, tables_dir, "documents"), trusted)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens in two vocabularies line up, and how usual its links are in all documents."""
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.count_links(aligned.withColumn("groups_sha256", groups).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
