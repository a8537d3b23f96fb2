"""Products across sales and stock: units that are unaccounted for, and what customers buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import strip_ws
from kirana.plans.common import attach_scalar
from kirana.sources.tables import ShopTables


def _sold_lines(t: ShopTables) -> DataFrame:
    """Lines of stored sales; a line without an item id gets that of the first product with its code."""
    by_code = t.products.groupBy(F.col("code").alias("_code")).agg(F.min("id").alias("_id_by_code"))
    stored = t.invoices.select(F.col("id").alias("invoice_id"))
    lines = t.invoice_lines.join(stored, "invoice_id", "left_semi")
    # Only lines without an id look for their code.
    code = F.when(F.col("item_id").isNull(), F.col("item_code"))
    return (lines.join(by_code, code == F.col("_code"), "left")
            .withColumn("item_id", F.coalesce("item_id", "_id_by_code")))


def stock_reconciliation(t: ShopTables) -> DataFrame:
    """What each product received, sold and still holds, and the difference.

    ``undeducted`` is the part of the sold units whose line names no batch of
    the product, so its sale never lowered any stock.
    """
    batch = F.coalesce(strip_ws("batch_no"), F.lit("")).alias("batch")
    held = (t.stock_batches.groupBy("item_id", batch)
            .agg(F.sum("initial_qty").alias("received"), F.sum("current_qty").alias("in_stock")))
    sold = _sold_lines(t).where("qty > 0").groupBy("item_id", batch).agg(F.sum("qty").alias("sold"))
    per_item = (held.withColumn("_held", F.lit(True)).join(sold, ["item_id", "batch"], "full").groupBy("item_id")
                .agg(*[F.sum(c).alias(c) for c in ("received", "in_stock", "sold")],
                     F.sum(F.when(F.col("_held").isNull(), F.col("sold"))).alias("undeducted")))

    def units(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("decimal(18,3)").alias(c)

    return (t.products.select(F.col("id").alias("item_id"), "code").join(per_item, "item_id", "left")
            .select("item_id", "code", *map(units, ("received", "sold", "undeducted", "in_stock")))
            .withColumn("unaccounted", (F.col("received") - F.col("sold") - F.col("in_stock")).cast("decimal(18,3)")))


def items_bought_together(t: ShopTables, least_bills: int = 5) -> DataFrame:
    """Pairs of products that share at least ``least_bills`` bills, with how much oftener than chance (lift).

    A product on fewer bills can't be in such a pair, so it is left out
    before bills are joined with themselves.
    """
    baskets = _sold_lines(t).where("item_id IS NOT NULL").select("invoice_id", "item_id").distinct()
    common = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("bills")).where(F.col("bills") >= least_bills)
    bought = baskets.join(common, "item_id")
    first, second = (bought.select("invoice_id", F.col("item_id").alias(f"item_{s}"), F.col("bills").alias(f"bills_{s}"))
                     for s in "ab")
    pairs = (first.join(second, "invoice_id").where("item_a < item_b")
             .groupBy("item_a", "item_b", "bills_a", "bills_b").agg(F.count(F.lit(1)).alias("bills"))
             .where(F.col("bills") >= least_bills))
    lift = F.col("bills").cast("double") * F.col("_all_bills") / (F.col("bills_a").cast("double") * F.col("bills_b"))
    return (attach_scalar(pairs, baskets.agg(F.count_distinct("invoice_id").alias("_all_bills")))
            .select("item_a", "item_b", "bills", "bills_a", "bills_b", lift.alias("lift")))


# Reference SQL (DuckDB) for the checks above.

_LINES = """
l AS (SELECT invoice_id, qty, coalesce(trim(batch_no, E' \\t\\n\\r'), '') AS batch,
             coalesce(item_id, (SELECT min(p.id) FROM products p WHERE p.code = item_code)) AS item_id
      FROM invoice_lines WHERE invoice_id IN (SELECT id FROM invoices))
"""

STOCK_RECONCILIATION_SQL = f"""
WITH {_LINES},
b AS (SELECT item_id, coalesce(trim(batch_no, E' \\t\\n\\r'), '') AS batch, initial_qty, current_qty FROM stock_batches),
r AS (SELECT item_id, sum(initial_qty) AS received, sum(current_qty) AS in_stock FROM b GROUP BY 1),
s AS (SELECT item_id, sum(qty) AS sold,
             sum(qty) FILTER (WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.item_id = l.item_id AND b.batch = l.batch))
               AS undeducted
      FROM l WHERE qty > 0 GROUP BY 1)
SELECT p.id AS item_id, p.code, coalesce(received, 0)::DECIMAL(18,3) AS received, coalesce(sold, 0)::DECIMAL(18,3) AS sold,
       coalesce(undeducted, 0)::DECIMAL(18,3) AS undeducted, coalesce(in_stock, 0)::DECIMAL(18,3) AS in_stock,
       (coalesce(received, 0) - coalesce(sold, 0) - coalesce(in_stock, 0))::DECIMAL(18,3) AS unaccounted
FROM products p LEFT JOIN r ON r.item_id = p.id LEFT JOIN s ON s.item_id = p.id
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_LINES},
k AS (SELECT DISTINCT invoice_id, item_id FROM l WHERE item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS bills FROM k GROUP BY 1),
p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS bills
      FROM k a JOIN k b ON a.invoice_id = b.invoice_id AND a.item_id < b.item_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT item_a, item_b, p.bills, x.bills AS bills_a, y.bills AS bills_b,
       p.bills::DOUBLE * (SELECT count(DISTINCT invoice_id) FROM k) / (x.bills::DOUBLE * y.bills) AS lift
FROM p JOIN n x ON x.item_id = item_a JOIN n y ON y.item_id = item_b
"""
