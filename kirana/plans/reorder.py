"""Planning purchases: how long the stock of each selling product lasts, and where it was bought last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.plans.common import purchase_lines_in_period, qty_sum, sale_lines_in_period
from kirana.sources.tables import ShopTables

SELLING_DAYS = 30


def _with_product(t: ShopTables, lines: DataFrame) -> DataFrame:
    """Lines with the id of their product; one without an id gets that of the first product with its code."""
    by_code = t.products.groupBy(F.col("code").alias("_code")).agg(F.min("id").alias("_id"))
    code = F.when(F.col("item_id").isNull(), F.col("item_code"))
    return lines.join(by_code, code == F.col("_code"), "left").withColumn("item_id", F.coalesce("item_id", "_id"))


def reorder_plan(t: ShopTables, as_of: dt.date) -> DataFrame:
    """Products sold in the 30 days up to ``as_of``, those that run out first on top.

    ``days_left`` is how long unexpired stock lasts at the pace of those days.
    The last purchase is the one with the latest bill date, then bill, then line.
    """
    first_day = as_of - dt.timedelta(days=SELLING_DAYS - 1)
    sold = (_with_product(t, sale_lines_in_period(t, first_day, as_of)).groupBy("item_id")
            .agg(qty_sum("qty", "sold")).where("sold > 0"))
    usable = (t.stock_batches.where(F.col("exp_date").isNull() | (F.col("exp_date") >= F.lit(as_of)))
              .groupBy("item_id").agg(qty_sum("current_qty", "usable")))
    bought = (_with_product(t, purchase_lines_in_period(t, None, None, ("bill_date", "distributor_id")))
              .groupBy("item_id").agg(F.max(F.struct("bill_date", "purchase_id", "id", "distributor_id", "purchase_price"))
                                      .alias("last")))
    # Tenths of a day in whole numbers, so a half is always rounded up.
    tenths = F.expr(f"({20 * SELLING_DAYS} * usable + sold) div (2 * sold)")
    return (t.products.select(F.col("id").alias("item_id"), "name", "code").join(sold, "item_id")
            .join(usable, "item_id", "left").join(bought, "item_id", "left")
            .withColumn("usable", F.coalesce("usable", F.lit(0)).cast("decimal(18,3)"))
            .select("item_id", "name", "code", "sold", "usable",
                    (tenths.cast("decimal(17,0)") * F.lit(0.1).cast("decimal(1,1)")).cast("decimal(18,1)").alias("days_left"),
                    F.col("last.bill_date").alias("last_bought"), "last.distributor_id", "last.purchase_price")
            .orderBy("days_left", "item_id"))


# Reference SQL (DuckDB) for the plan as of 31 December 2026.
REORDER_PLAN_SQL = """
WITH s AS (SELECT coalesce(item_id, (SELECT min(p.id) FROM products p WHERE p.code = item_code)) AS item_id, sum(qty) AS sold
           FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id
           WHERE invoice_date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31' GROUP BY 1 HAVING sum(qty) > 0),
u AS (SELECT item_id, sum(current_qty) AS usable FROM stock_batches
      WHERE exp_date IS NULL OR exp_date >= DATE '2026-12-31' GROUP BY 1),
b AS (SELECT coalesce(item_id, (SELECT min(p.id) FROM products p WHERE p.code = item_code)) AS item_id,
             bill_date, distributor_id, purchase_price, h.id AS bill, l.id AS line
      FROM purchase_lines l JOIN purchase_bills h ON h.id = l.purchase_id),
k AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY bill_date DESC NULLS LAST, bill DESC, line DESC) = 1)
SELECT p.id, name, code, sold::DECIMAL(18,3), coalesce(usable, 0)::DECIMAL(18,3),
       (((coalesce(usable, 0) * 600000)::HUGEINT + (sold * 1000)::HUGEINT) // (sold * 2000)::HUGEINT)::DECIMAL(18,1) / 10,
       bill_date, distributor_id, k.purchase_price
FROM products p JOIN s ON s.item_id = p.id LEFT JOIN u ON u.item_id = p.id LEFT JOIN k ON k.item_id = p.id
"""
