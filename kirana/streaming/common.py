"""Shared pieces of the streaming jobs: file sources, idempotent epoch sinks and result readers.

Every stream writes through ``foreachBatch`` into ``<sink>/epoch=<n>``,
overwriting that epoch's folder, so a micro-batch re-run after a failure
replaces its own output instead of adding to it: together with the
checkpoint this gives exactly-once results. Readers take, per key, the row
from the latest epoch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, location: str, table: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """A stored table (one Parquet file or a folder of them) read as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A one-name glob lets the same source read a single file or a folder.
    return reader.parquet(f"{location.rstrip('/')}/{{{table}.parquet}}")


def stream_folder(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Every Parquet file that lands in a folder, read as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def epoch_writer(sink: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each micro-batch to ``<sink>/epoch=<id>`` (overwrite)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/epoch={epoch_id}")

    return write


def start(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
          available_now: bool = True, prepare=None) -> StreamingQuery:
    """Start a stream into an epoch sink; ``available_now`` processes what exists, then stops."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(epoch_writer(sink, prepare)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_available(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
                  prepare=None) -> None:
    """Process all input available now, then return."""
    query = start(stream, sink, checkpoint, output_mode, True, prepare)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def latest_per_key(spark: SparkSession, sink: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Rows of the latest epoch per key from an epoch sink (empty when nothing was written)."""
    try:
        rows = spark.read.schema(T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "epoch")
