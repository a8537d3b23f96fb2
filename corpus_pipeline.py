"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, location of the tables) and returns a
DataFrame. Stages are meant to be written and read again one after the other, so
each starts from a stored table; all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.llm import leaks, packing, quality, secret_scan, simhash
from kirana.llm.text import documents
from kirana.session import scratch_location


def keep_good_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents whose lines are mostly junk; the labelled documents teach what that is."""
    labels = spark.read.parquet(f"{location.rstrip('/')}/labels.parquet")
    return quality.good_documents(docs, quality.fit_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.one_of_each(docs, shingle=3, most_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{location.rstrip('/')}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 4096."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns in the shared checkpoint folder."""
    docs = documents(spark, location)
    for _, stage in STAGES:
        stored = scratch_location(spark, stage.__name__)
        stage(spark, docs, location).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
