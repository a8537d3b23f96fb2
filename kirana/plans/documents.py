"""Whole documents: each sale or purchase bill with its lines and payments nested.

Lines and payments per document are few (a bill has at most a few dozen
lines), so they are collected per document and sorted inside the array;
headers and their children meet on the document id, one shuffle each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.tax import is_taxed
from kirana.sources.tables import ShopTables


def _nested(children: DataFrame, key: str, order: list[str], fields: list[str], name: str) -> DataFrame:
    entry = F.struct(*[F.col(c) for c in order + [f for f in fields if f not in order]])
    return children.groupBy(key).agg(F.array_sort(F.collect_list(entry)).alias(name))


def invoice_documents(t: ShopTables) -> DataFrame:
    """Every sale header with its lines (by id) and tenders (by id)."""
    lines = _nested(t.invoice_lines, "invoice_id", ["id"],
                    ["item_id", "item_name", "item_code", "hsn", "batch_no", "exp_date", "mrp", "qty", "price",
                     "discount", "tax", "amount", "gst_flag"], "lines")
    tenders = _nested(t.invoice_tenders, "invoice_id", ["id"], ["pay_type", "amount"], "payments")
    heads = t.invoices.withColumnRenamed("id", "invoice_id")
    return (heads.join(lines, "invoice_id", "left").join(tenders, "invoice_id", "left")
            .withColumn("lines", F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)))
            .withColumn("payments", F.coalesce("payments", F.array().cast(tenders.schema["payments"].dataType))))


def purchase_documents(t: ShopTables) -> DataFrame:
    """Every purchase bill with its lines (by id) and linked payments (by date, then id)."""
    lines = _nested(t.purchase_lines, "purchase_id", ["id"],
                    ["item_id", "item_name", "item_code", "hsn", "batch_no", "exp_date", "mrp", "qty", "free_qty",
                     "purchase_price", "sale_price", "discount", "tax_pct", "amount", "gst_flag"], "lines")
    pays = _nested(t.supplier_payments.where(F.col("purchase_id").isNotNull()), "purchase_id", ["pay_date", "id"],
                   ["mode", "amount", "reference_no", "note"], "payments")
    heads = t.purchase_bills.withColumnRenamed("id", "purchase_id")
    return (heads.join(lines, "purchase_id", "left").join(pays, "purchase_id", "left")
            .withColumn("lines", F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)))
            .withColumn("payments", F.coalesce("payments", F.array().cast(pays.schema["payments"].dataType))))


def purchase_total_check(t: ShopTables) -> DataFrame:
    """Purchase bills whose stored totals disagree with the totals recomputed from their lines.

    sub_total = Σ line amount; tax_total = Σ per-line tax, each rounded to
    the paisa (taxed lines only); grand_total = sub + tax; the rounded total
    is the grand total rounded to the rupee when round-off is on.
    """
    line_tax = F.when(is_taxed("gst_flag", "tax_pct"), F.round(F.col("amount") * F.col("tax_pct") / 100, 2)) \
        .otherwise(F.lit(0))
    sums = t.purchase_lines.groupBy("purchase_id").agg(F.sum("amount").alias("_sub"), F.sum(line_tax).alias("_tax"))
    bills = t.purchase_bills.join(sums, t.purchase_bills.id == sums.purchase_id, "left")
    sub = F.coalesce("_sub", F.lit(0)).cast("decimal(18,2)")
    tax_total = F.coalesce("_tax", F.lit(0)).cast("decimal(18,2)")
    grand = (sub + tax_total).cast("decimal(18,2)")
    rounded = F.when(F.col("round_off_enabled") == 1, F.round(grand, 0)).otherwise(grand).cast("decimal(18,2)")
    out = bills.select(F.col("id").alias("purchase_id"), F.col("sub_total").alias("stored_sub_total"),
                       sub.alias("computed_sub_total"), F.col("tax_total").alias("stored_tax_total"),
                       tax_total.alias("computed_tax_total"),
                       F.col("rounded_grand_total").alias("stored_total"), rounded.alias("computed_total"))
    return out.where((F.col("stored_sub_total") != F.col("computed_sub_total"))
                     | (F.col("stored_tax_total") != F.col("computed_tax_total"))
                     | (F.col("stored_total") != F.col("computed_total"))).orderBy("purchase_id")


PURCHASE_TOTAL_CHECK_SQL = """
WITH s AS (SELECT purchase_id, sum(amount) AS sub,
                  sum(CASE WHEN gst_flag = 1 AND tax_pct > 0
                           THEN (2 * (amount * 100)::HUGEINT * (tax_pct * 100)::HUGEINT + 10000) // 20000
                           ELSE 0 END) AS tax_paise
           FROM purchase_lines GROUP BY 1),
c AS (SELECT b.id, b.sub_total, b.tax_total, b.rounded_grand_total, b.round_off_enabled,
             coalesce(s.sub, 0) AS sub, coalesce(s.tax_paise, 0) AS tp FROM purchase_bills b LEFT JOIN s ON s.purchase_id = b.id),
d AS (SELECT *, (sub * 100)::HUGEINT + tp AS gp FROM c),
e AS (SELECT *, CASE WHEN round_off_enabled = 1 THEN (gp + 50) // 100 * 100 ELSE gp END AS rp FROM d)
SELECT id AS purchase_id, sub_total AS stored_sub_total, sub::DECIMAL(18,2) AS computed_sub_total,
       tax_total AS stored_tax_total, (tp / 100.0)::DECIMAL(18,2) AS computed_tax_total,
       rounded_grand_total AS stored_total, (rp / 100.0)::DECIMAL(18,2) AS computed_total
FROM e WHERE sub_total <> sub OR tax_total * 100 <> tp OR rounded_grand_total * 100 <> rp
"""
