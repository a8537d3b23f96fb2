"""Checks of a stored version of the shop tables: repeated keys, broken links, impossible stock and cards.

The tables are plain files, so no database refuses such rows when they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import strip_ws
from kirana.operators.cards import STAMPS_PER_CARD
from kirana.sources.tables import ShopTables


def _repeated(df: DataFrame, **key: Column) -> DataFrame:
    """Every row whose key another row has too; a key with a NULL repeats nothing."""
    keyed = df.select("id", *[c.alias(name) for name, c in key.items()])
    twice = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return keyed.join(twice, list(key), "left_semi")


def _broken_cards(t: ShopTables) -> DataFrame:
    """Cards whose stamps aren't 1 to n, n unfit for the status, or whose phone has another unredeemed card."""
    cards = t.loyalty_cards.select("id", strip_ws("phone").alias("phone"), F.coalesce(strip_ws("status"), F.lit("")).alias("status"))
    stamps = t.card_stamps.groupBy(F.col("card_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("stamp_no").alias("different"),
        F.min("stamp_no").alias("first"), F.max("stamp_no").alias("last"))
    open_cards = (cards.where("status <> 'redeemed'").groupBy("phone").agg(F.count(F.lit(1)).alias("open_cards")))
    n = F.coalesce("n", F.lit(0))
    in_order = (n == 0) | ((F.col("different") == n) & (F.col("first") == 1) & (F.col("last") == n))
    fits = F.when(F.col("status") == "active", n < STAMPS_PER_CARD).otherwise(n == STAMPS_PER_CARD)
    alone = (F.col("status") == "redeemed") | (F.coalesce("open_cards", F.lit(1)) == 1)
    sound = F.coalesce(in_order & fits & alone, F.lit(False))
    return cards.join(stamps, "id", "left").join(open_cards, "phone", "left").where(~sound)


def broken_rows(t: ShopTables) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each rule, the table it checks and that table's rows that break it."""
    codes = t.products.select(strip_ws("code").alias("_code")).distinct()
    bills = t.purchase_bills.select(F.col("id").alias("purchase_id"), "distributor_id")
    in_range = F.col("current_qty").between(F.lit(0), F.col("initial_qty"))
    uncoded = t.invoice_lines.where("item_id IS NULL").withColumn("_code", strip_ws("item_code"))
    return {
        "product_code": (t.products, _repeated(t.products, code=strip_ws("code"))),
        "invoice_no": (t.invoices, _repeated(t.invoices, no=strip_ws("invoice_no"))),
        "bill_no": (t.purchase_bills, _repeated(t.purchase_bills, distributor=F.col("distributor_id"), no=strip_ws("bill_no"))),
        "stock_batch": (t.stock_batches, _repeated(t.stock_batches, item=F.col("item_id"), no=strip_ws("batch_no"))),
        "stock_qty": (t.stock_batches, t.stock_batches.where(~F.coalesce(in_range, F.lit(False)))),
        "sale_line": (t.invoice_lines, t.invoice_lines.join(
            t.invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_anti")),
        "sale_item": (t.invoice_lines, uncoded.join(codes, "_code", "left_semi")),
        "purchase_line": (t.purchase_lines, t.purchase_lines.join(bills, "purchase_id", "left_anti")),
        "payment_bill": (t.supplier_payments, t.supplier_payments.where("purchase_id IS NOT NULL")
                         .join(bills, ["purchase_id", "distributor_id"], "left_anti")),
        "card": (t.loyalty_cards, _broken_cards(t)),
    }


def audit_shop_tables(t: ShopTables, path: str) -> DataFrame:
    """Rows checked and rows that break the rule, for each rule; writes the (rule, id) of the latter to ``path``."""
    found = checked = None
    for rule, (table, broken) in broken_rows(t).items():
        ids = broken.select(F.lit(rule).alias("rule"), "id")
        count = table.agg(F.count(F.lit(1)).alias("checked")).select(F.lit(rule).alias("rule"), "checked")
        found = found.unionAll(ids) if found else ids
        checked = checked.unionAll(count) if checked else count
    found.write.parquet(path)
    violations = (t.spark.read.schema("rule string, id long").parquet(path)
                  .groupBy("rule").agg(F.count(F.lit(1)).alias("violations")))
    return checked.join(violations, "rule", "left").select("rule", "checked", F.coalesce("violations", F.lit(0)).alias("violations"))


# Reference SQL (DuckDB) for the audit.
AUDIT_SHOP_TABLES_SQL = r"""
WITH s AS (SELECT card_id, count(*) AS n, list(stamp_no ORDER BY stamp_no) = range(1, count(*) + 1) AS in_order
           FROM card_stamps GROUP BY 1),
c AS (SELECT k.*, coalesce(n, 0) AS n, coalesce(in_order, true) AS in_order,
             count(*) FILTER (status <> 'redeemed') OVER (PARTITION BY phone) AS open_cards
      FROM (SELECT id, status, trim(phone, E' \t\n\r') AS phone FROM loyalty_cards) k
      LEFT JOIN s ON s.card_id = k.id),
r AS (
SELECT 'product_code' AS rule, code IS NOT NULL AND count(*) OVER (PARTITION BY trim(code, E' \t\n\r')) > 1 AS bad FROM products
UNION ALL SELECT 'invoice_no', invoice_no IS NOT NULL AND count(*) OVER (PARTITION BY trim(invoice_no, E' \t\n\r')) > 1 FROM invoices
UNION ALL SELECT 'bill_no', bill_no IS NOT NULL AND distributor_id IS NOT NULL
                 AND count(*) OVER (PARTITION BY distributor_id, trim(bill_no, E' \t\n\r')) > 1 FROM purchase_bills
UNION ALL SELECT 'stock_batch', item_id IS NOT NULL AND batch_no IS NOT NULL
                 AND count(*) OVER (PARTITION BY item_id, trim(batch_no, E' \t\n\r')) > 1 FROM stock_batches
UNION ALL SELECT 'stock_qty', coalesce(NOT (current_qty >= 0 AND current_qty <= initial_qty), true) FROM stock_batches
UNION ALL SELECT 'sale_line', NOT EXISTS (FROM invoices i WHERE i.id = invoice_id) FROM invoice_lines
UNION ALL SELECT 'sale_item', item_id IS NULL AND EXISTS (
                 FROM products p WHERE trim(p.code, E' \t\n\r') = trim(item_code, E' \t\n\r')) FROM invoice_lines
UNION ALL SELECT 'purchase_line', NOT EXISTS (FROM purchase_bills b WHERE b.id = purchase_id) FROM purchase_lines
UNION ALL SELECT 'payment_bill', purchase_id IS NOT NULL AND NOT EXISTS (
                 FROM purchase_bills b WHERE b.id = p.purchase_id AND b.distributor_id = p.distributor_id) FROM supplier_payments p
UNION ALL SELECT 'card', NOT in_order OR CASE WHEN status = 'active' THEN n >= 5 ELSE n <> 5 END
                 OR (status <> 'redeemed' AND phone IS NOT NULL AND open_cards > 1) FROM c)
SELECT rule, count(*) AS checked, count(*) FILTER (bad) AS violations FROM r GROUP BY 1
"""
