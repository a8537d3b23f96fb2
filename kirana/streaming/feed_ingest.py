"""Ingesting the request feed as a stream, exactly once per request.

Redelivered copies share a seq; ``dropDuplicates`` on seq keeps the first
copy seen, across micro-batches and restarts (the seen seqs live in the
checkpointed state, with no watermark, so nothing is dropped as late).
Each micro-batch writes, under its epoch, the status row of every new
request, the parsed requests partitioned by kind, and the quarantine of
bodies that are not JSON objects; rewriting an epoch replaces it, so a
replayed micro-batch never duplicates a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.feed import is_json_object


def _write_epoch(out: str):
    base = out.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("parsed", is_json_object("body")).persist()
        try:
            rows.select("seq", "received_at", "kind", "parsed").write.mode("overwrite") \
                .parquet(f"{base}/status/epoch={epoch_id}")
            rows.where("parsed").select("seq", "received_at", "kind", "body").write.mode("overwrite") \
                .partitionBy("kind").parquet(f"{base}/requests/epoch={epoch_id}")
            rows.where(~F.col("parsed")).select("seq", "received_at", "kind", "body",
                                                F.lit("invalid_json").alias("reason")) \
                .write.mode("overwrite").parquet(f"{base}/quarantine/epoch={epoch_id}")
        finally:
            rows.unpersist()

    return write


def run_feed_ingest(feed_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Ingest every available feed row, then stop."""
    query = (feed_stream.dropDuplicates(["seq"]).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(_write_epoch(out)).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_feed_status(spark: SparkSession, out: str) -> DataFrame:
    """One row per ingested request: seq, received_at, kind, parsed."""
    return spark.read.parquet(f"{out.rstrip('/')}/status").select("seq", "received_at", "kind", "parsed") \
        .orderBy("seq")
