"""Every day's sale totals while requests stream in: new sales, edits, re-dated bills and deletions.

Requests may arrive out of order, yet take effect in the order of ``seq``. What each says is
stored as it comes. Whether a bill stands, and with which date and total, depends on the requests that
name it and on who had its number, so only bills that a micro-batch touches in this way are judged again. The
latest state of each bill counts, and days are summed from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.money import whole_number
from kirana.plans.claims import taken_invoice_numbers
from kirana.plans.intake import validate_sales
from kirana.plans.sale_changes import edit_verdicts
from kirana.sources.feed import requests_of
from kirana.sources.requests import parse_sale_requests, sale_documents
from kirana.sources.tables import ShopTables
from kirana.streaming.common import latest_per_key

COMMAND = "seq long, kind string, invoice_id long, invoice_no string, invoice_date date, total decimal(18,2), epoch long"
BILL = T.StructType([T.StructField("sale", T.BooleanType()), T.StructField("bill", T.LongType()),
                     T.StructField("invoice_date", T.DateType()), T.StructField("total", T.DecimalType(18, 2)),
                     T.StructField("present", T.BooleanType())])


def commands_of(t: ShopTables, feed: DataFrame) -> DataFrame:
    """The valid requests that change sale totals, in one shape."""
    told = ["seq", "invoice_no", "invoice_date", F.col("rounded_final_total").cast("decimal(18,2)").alias("total")]
    sales = validate_sales(parse_sale_requests(feed).headers).where("accepted").select(
        *told, F.lit("sale").alias("kind"), F.lit(None).cast("long").alias("invoice_id"))
    edits = edit_verdicts(t, sale_documents(requests_of(feed, "sale_edit")).headers).where("accepted").select(
        *told, F.lit("edit").alias("kind"), "invoice_id")
    deleted = requests_of(feed, "invoice_delete").select("seq", F.lit("delete").alias("kind"), whole_number("id").alias("invoice_id")) \
        .where(F.col("invoice_id").isNotNull())
    return sales.unionByName(edits).unionByName(deleted, allowMissingColumns=True)


def judged_bills(t: ShopTables, known: DataFrame, new: DataFrame) -> DataFrame:
    """The state of every bill that the ``new`` commands may change, from all ``known`` ones."""
    touched = new.where("kind <> 'sale'").select("invoice_id").distinct()
    of_stored = known.where("kind <> 'sale'")
    changes = of_stored.join(touched, "invoice_id", "left_semi")
    gone = changes.where("kind = 'delete'").groupBy("invoice_id").agg(F.min("seq").alias("gone"))
    edits = changes.where("kind = 'edit'").join(gone, "invoice_id", "left").where("gone IS NULL OR seq < gone") \
        .groupBy("invoice_id").agg(F.max_by(F.struct("invoice_date", "total"), "seq").alias("now"))
    stored = t.invoices.withColumnRenamed("id", "invoice_id").join(touched, "invoice_id", "left_semi")
    bills = stored.join(edits, "invoice_id", "left").join(gone, "invoice_id", "left").select(
        F.lit(False).alias("sale"), F.col("invoice_id").alias("bill"),
        F.when(F.col("now").isNotNull(), F.col("now.invoice_date")).otherwise(F.col("invoice_date")).alias("invoice_date"),
        F.coalesce("now.total", "rounded_final_total").cast("decimal(18,2)").alias("total"), F.col("gone").isNull().alias("present"))

    numbers = (new.select("invoice_no").unionByName(changes.select("invoice_no")).unionByName(stored.select("invoice_no"))
               .where(F.col("invoice_no").isNotNull()).distinct())
    claims = known.where("kind = 'sale'").join(numbers, "invoice_no", "left_semi")
    in_time = of_stored.join(of_stored.where("kind = 'delete'").groupBy("invoice_id").agg(F.min("seq").alias("gone")), "invoice_id", "left") \
        .where("gone IS NULL OR seq <= gone")
    taken = taken_invoice_numbers(t.invoices, claims.select("seq", "invoice_no"),
                                  in_time.where("kind = 'edit'").select("seq", "invoice_id", "invoice_no"),
                                  in_time.where("kind = 'delete'").select("seq", "invoice_id"))
    return bills.unionByName(claims.join(taken, "seq").select(
        F.lit(True).alias("sale"), F.col("seq").alias("bill"), "invoice_date", "total",
        (~F.col("taken") | F.col("invoice_no").rlike("^[0-9]+$")).alias("present")))


def run_current_sales(t: ShopTables, feed_stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Take in all requests available now; those delivered again change nothing."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        commands_of(t, batch).write.mode("overwrite").parquet(f"{sink}/commands/epoch={epoch}")
        known = spark.read.schema(COMMAND).parquet(f"{sink}/commands").where(F.col("epoch") <= epoch)
        new = known.where(F.col("epoch") == epoch)
        judged_bills(t, known.drop("epoch").distinct(), new).write.mode("overwrite").parquet(f"{sink}/bills/epoch={epoch}")

    query = (feed_stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(write).start())
    query.awaitTermination()


def read_current_sales(t: ShopTables, sink: str) -> DataFrame:
    """invoice_date, bills and total of every day with bills."""
    changed = latest_per_key(t.spark, f"{sink}/bills", BILL, ["sale", "bill"])
    same = t.invoices.join(changed.where("NOT sale").select(F.col("bill").alias("id")), "id", "left_anti") \
        .select("invoice_date", F.col("rounded_final_total").alias("total"))
    return (same.unionByName(changed.where("present").select("invoice_date", "total")).groupBy("invoice_date")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("total").cast("decimal(18,2)").alias("total")).orderBy("invoice_date"))
