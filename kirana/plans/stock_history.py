"""What stock each product had at the end of every month, worked out from recorded purchases and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import strip_ws
from kirana.operators.folds import chunk_summaries
from kirana.sources.tables import ShopTables

ORDER = ["at", "kind", "line_id"]


def line_products(t: ShopTables, lines: DataFrame) -> DataFrame:
    """Lines with their product: item_id, or where that is NULL the first product with their code; others are left out."""
    codes = t.products.groupBy(F.col("code").alias("item_code")).agg(F.min("id").alias("_by_code"))
    return (lines.join(codes, "item_code", "left").withColumn("item_id", F.coalesce("item_id", "_by_code"))
            .where(F.col("item_id").isNotNull()).drop("_by_code"))


def batch_movements(t: ShopTables) -> DataFrame:
    """Additions (kind 0) and sales (1) of every batch: item_id, batch_no, at, kind, line_id, qty, price."""
    bills = t.purchase_bills.select(F.col("id").alias("purchase_id"), F.col("created_at").alias("at"))
    batch = strip_ws("batch_no").alias("batch_no")
    bought = line_products(t, t.purchase_lines).select("*", F.col("id").alias("line_id")).select(
        "purchase_id", "item_id", batch, F.lit(0).alias("kind"), "line_id",
        (F.col("qty") + F.coalesce("free_qty", F.lit(0))).cast("decimal(18,3)").alias("qty"), F.col("purchase_price").alias("price"))
    heads = t.invoices.select(F.col("id").alias("invoice_id"), F.col("created_at").alias("at"))
    sold = line_products(t, t.invoice_lines.where("qty > 0")).join(heads, "invoice_id").select(
        "item_id", batch, "at", F.lit(1).alias("kind"), F.col("id").alias("line_id"), (-F.col("qty")).cast("decimal(18,3)").alias("qty"),
        F.lit(None).cast("decimal(14,2)").alias("price"))
    opened = t.stock_batches.select("item_id", batch, F.col("created_at").alias("at"), F.lit(0).alias("kind"), F.col("id").alias("line_id"),
                                    F.col("initial_qty").cast("decimal(18,3)").alias("qty"), F.col("purchase_price").alias("price")) \
        .join(bought.select("item_id", "batch_no"), ["item_id", "batch_no"], "left_anti")
    return bought.join(bills, "purchase_id").drop("purchase_id").unionByName(sold).unionByName(opened)


def month_end_stock(t: ShopTables) -> DataFrame:
    """month_end, item_id, qty and cost of every product with stock at the end of a month.

    A batch's level is floored at 0 after each movement; its stock costs what was paid for it last. Months without a
    movement keep the stock of the month before. Each month of a batch is summed up on its own, so
    a batch that sells every day isn't walked by one task in one go.
    """
    moves = batch_movements(t).withColumn("month", F.trunc("at", "month").cast("date"))
    keys = ["item_id", "batch_no"]
    months = chunk_summaries(moves, [*keys, "month"], ORDER)
    prices = moves.where("kind = 0").groupBy(*keys, "month").agg(F.max_by("price", F.struct(*ORDER)).alias("price"))
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("total") + F.max(F.col("b") - F.col("total")).over(so_far)
    before = Window.partitionBy(*keys).orderBy("month")
    batches = (months.join(prices, [*keys, "month"], "left").withColumn("total", F.sum("a").over(so_far))
               .select(*keys, "month", level.cast("decimal(18,3)").alias("level"), F.last("price", True).over(so_far).alias("price"))
               .withColumn("value", (F.col("level") * F.coalesce("price", F.lit(0))).cast("decimal(30,5)"))
               .select("item_id", "month", *[(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("level", "value")]))
    item = Window.partitionBy("item_id").orderBy("month")
    running = item.rowsBetween(Window.unboundedPreceding, 0)
    last = batches.agg(F.max("month").alias("last"))
    held = (batches.groupBy("item_id", "month").agg(F.sum("level").alias("level"), F.sum("value").alias("value"))
            .select("item_id", "month", F.lead("month").over(item).alias("next"), F.sum("level").over(running).alias("qty"),
                    F.sum("value").over(running).alias("cost")).where("qty > 0").crossJoin(last))
    until = F.coalesce(F.add_months("next", -1), "last")
    return (held.select("item_id", "qty", "cost", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"))
            .select(F.last_day("month").alias("month_end"), "item_id", F.col("qty").cast("decimal(18,3)").alias("qty"),
                    F.round("cost", 2).cast("decimal(18,2)").alias("cost")))
