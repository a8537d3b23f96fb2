"""Running hourly sale counts and totals, kept current as invoices arrive.

Windows follow ``created_at`` (when the sale was entered), never
``invoice_date``, since sales can be back-dated. There is no watermark, so
no invoice is dropped as late; the state is one row per hour that has
sales, which grows by 24 rows a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.streaming.common import latest_per_key, run_available

RESULT = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                       T.StructField("bills", T.LongType()), T.StructField("total", T.DecimalType(18, 2))])


def hourly_totals(invoices: DataFrame) -> DataFrame:
    """Bills and total per one-hour window of created_at (works on a stream or a table)."""
    return (invoices.groupBy(F.window("created_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.coalesce(F.sum("rounded_final_total"), F.lit(0)).cast("decimal(18,2)").alias("total"))
            .select(F.col("w.start").alias("window_start"), "bills", "total"))


def run_sales_totals(invoices_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Fold every available invoice into the hourly totals, writing changed windows."""
    run_available(hourly_totals(invoices_stream), sink, checkpoint, "update")


def read_sales_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The current totals: the latest value of every window."""
    return latest_per_key(spark, sink, RESULT, ["window_start"]).orderBy("window_start")
