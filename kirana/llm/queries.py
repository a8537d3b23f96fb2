"""The document operators applied to stored tables with production settings; each takes (spark, location)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import (alignment, language_model, leaks, minhash, packing, phrases, quality, secret_scan, shards, simhash,
                        token_counts, toxicity, url_filter)
from kirana.llm.chains import id_remainder
from kirana.llm.text import documents

# (host, start of the path): verdict
URL_RULES = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
             ("com", "/fr/"): "allow", ("com", "/de/"): "block"}


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; token ids are reported as a checksum."""
    return packing.pack(documents(spark, location)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    found = secret_scan.find_secrets(documents(spark, location))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.span_list(known).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"), count("entropy"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = shards.assign_shards(documents(spark, location))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every page's address judged by the standing rules, else by its vocabulary."""
    return url_filter.judge_urls(spark.read.parquet(f"{location.rstrip('/')}/pages.parquet"), URL_RULES)


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, with their likeness."""
    return minhash.compare_with_edits(documents(spark, location))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(documents(spark, location)).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and a digest of the items found."""
    benchmark = spark.read.parquet(f"{location.rstrip('/')}/benchmark.parquet")
    found = leaks.find_leaks(documents(spark, location), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Every document's quality; a fifth of the labelled documents is held out of training."""
    docs = documents(spark, location)
    labels = spark.read.parquet(f"{location.rstrip('/')}/labels.parquet")
    model = quality.fit_quality(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity; a third of the labelled documents is held out of training."""
    docs = documents(spark, location)
    labels = spark.read.parquet(f"{location.rstrip('/')}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels.where(id_remainder("doc_id", 3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "entries")


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's probability under a language model; a fifth of the documents is held out of training."""
    remainder = id_remainder("doc_id", 5)
    return language_model.score_documents(documents(spark, location), remainder != 1).select(
        "doc_id", (remainder == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of two vocabularies that share bytes, counted in every document and over the corpus."""
    return alignment.align_tokens(documents(spark, location))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(documents(spark, location)).withColumn("over_limit", F.col("n_tokens") > 512)


def collocations(spark: SparkSession, location: str) -> DataFrame:
    """Each language's 2000 phrases whose words stand together most tightly."""
    return phrases.mine_phrases(documents(spark, location))
