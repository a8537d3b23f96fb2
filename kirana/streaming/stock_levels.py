"""Current quantity of every stock batch under a stream of receipts and sales.

Each movement is applied in order of time and the level is floored at 0 after
every step, so overselling is forgotten and a later receipt starts from 0.
Movements may arrive late: the state of a batch is a short sum for each month, and
only months that a new movement falls in are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.text import strip_ws
from kirana.operators.folds import chunk_summaries, floored_final_level
from kirana.sources.tables import ShopTables
from kirana.streaming.common import latest_per_key

MOVEMENT = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("batch_no", T.StringType()),
    T.StructField("at", T.TimestampNTZType()), T.StructField("kind", T.IntegerType()),
    T.StructField("line_id", T.LongType()), T.StructField("qty", T.DecimalType(18, 3))])
MONTH, ORDER = ["item_id", "batch_no", "month"], ["at", "kind", "line_id"]
STORED = T.StructType([*MOVEMENT.fields, T.StructField("month", T.StringType()), T.StructField("epoch", T.LongType())])
SUMS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("batch_no", T.StringType()),
                     T.StructField("month", T.StringType()), T.StructField("a", T.DecimalType(18, 3)),
                     T.StructField("b", T.DecimalType(18, 3))])


def stock_movements(t: ShopTables) -> DataFrame:
    """Receipts (+qty + free, at the bill's entry time, kind 0) and sales (−qty, kind 1) per batch."""
    bills = t.purchase_bills.select(F.col("id").alias("purchase_id"), F.col("created_at").alias("at"))
    receipts = (t.purchase_lines.join(bills, "purchase_id", "inner")
                .select("item_id", strip_ws("batch_no").alias("batch_no"), "at", F.lit(0).alias("kind"),
                        F.col("id").alias("line_id"),
                        (F.col("qty") + F.coalesce("free_qty", F.lit(0))).cast("decimal(18,3)").alias("qty")))
    heads = t.invoices.select(F.col("id").alias("invoice_id"), F.col("created_at").alias("at"))
    sales = (t.invoice_lines.where(F.col("item_id").isNotNull() & (strip_ws("batch_no") != "") & (F.col("qty") > 0))
             .join(heads, "invoice_id", "inner")
             .select("item_id", strip_ws("batch_no").alias("batch_no"), "at", F.lit(1).alias("kind"),
                     F.col("id").alias("line_id"), (-F.col("qty")).cast("decimal(18,3)").alias("qty")))
    return receipts.unionByName(sales)


def stock_levels_batch(movements: DataFrame) -> DataFrame:
    """The final floored level per batch from a table of movements (the batch counterpart).

    Movements are summarised per (batch, day) in parallel and the day
    summaries folded per batch, so a batch with very many movements is not
    walked by one task.
    """
    final = floored_final_level(movements, ["item_id", "batch_no"], ["at", "kind", "line_id"],
                                F.to_date("at"), "qty")
    return final.select("item_id", "batch_no", F.col("level").alias("qty"))


def keep_movements(sink: str):
    """A foreachBatch function that stores movements by month and sums up anew the months of batches that they fall in.

    A sum tells what a month does to any level before it, so a late movement changes its own month's sum only. All
    that a micro-batch writes goes to folders of its own epoch, replaced if it runs again.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.withColumn("month", F.date_format("at", "yyyy-MM"))
        new.repartition("month").write.mode("overwrite").partitionBy("month").parquet(f"{sink}/movements/epoch={epoch}")
        touched = spark.read.schema(STORED).parquet(f"{sink}/movements/epoch={epoch}").select(*MONTH).distinct()
        stored = spark.read.option("basePath", f"{sink}/movements").schema(STORED).parquet(f"{sink}/movements") \
            .where((F.col("epoch") <= epoch) & F.col("month").isin([r["month"] for r in touched.select("month").distinct().collect()]))
        named = touched.select(*[F.col(c).alias(f"_{c}") for c in MONTH])
        same = F.col("item_id").eqNullSafe(F.col("_item_id")) & (F.col("batch_no") == F.col("_batch_no")) & (F.col("month") == F.col("_month"))
        chunk_summaries(stored.join(named, same, "left_semi"), MONTH, ORDER).write.mode("overwrite") \
            .parquet(f"{sink}/months/epoch={epoch}")

    return write


def run_stock_levels(movements_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Take in all movements available now, in any order of time."""
    query = (movements_stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(keep_movements(sink.rstrip("/"))).start())
    query.awaitTermination()


def read_stock_levels(spark: SparkSession, sink: str) -> DataFrame:
    """The current level of every batch: its months' latest sums, applied in order."""
    months = latest_per_key(spark, f"{sink.rstrip('/')}/months", SUMS, MONTH)
    applied = F.aggregate(F.array_sort(F.collect_list(F.struct("month", "a", "b"))), F.lit(0).cast("decimal(18,3)"),
                          lambda level, m: F.greatest(level + m["a"], m["b"]).cast("decimal(18,3)"))
    return months.groupBy("item_id", "batch_no").agg(applied.alias("qty")).orderBy("item_id", "batch_no")
