"""Stock reads: batch listing, valuation, expiry alerts, low stock and item histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import contains_pattern
from kirana.operators.allocation import allocate_first_expiry
from kirana.plans.common import searches_met
from kirana.sources.tables import ShopTables


def _expired(as_of: dt.date):
    return F.coalesce(F.col("exp_date") < F.lit(as_of), F.lit(False))


def _batches_with_product(t: ShopTables) -> DataFrame:
    products = t.products.select(F.col("id").alias("item_id"), "name", "code")
    return (t.stock_batches.where(F.col("current_qty") > 0)
            .withColumnRenamed("id", "batch_id")
            .join(products, "item_id", "inner"))


def _listed_batches(t: ShopTables, as_of: dt.date) -> DataFrame:
    products = t.products.select(F.col("id").alias("item_id"), "name", "code",
                                 F.col("sale_price").alias("_p_price"), F.col("tax_pct").alias("_p_tax"))
    bills = t.purchase_bills.select(F.col("id").alias("purchase_bill_id"), "bill_no")
    price = F.when(F.coalesce(F.col("sale_price") > 0, F.lit(False)), F.col("sale_price")).otherwise(F.col("_p_price"))
    rate = F.when(F.coalesce(F.col("tax_pct") > 0, F.lit(False)), F.col("tax_pct")).otherwise(F.col("_p_tax"))
    return (t.stock_batches.withColumnRenamed("id", "batch_id").join(products, "item_id", "inner")
            .join(bills, "purchase_bill_id", "left")
            .select("batch_id", "item_id", "name", "code", "batch_no", "exp_date", "current_qty",
                    price.alias("sale_price"), rate.alias("tax_pct"), _expired(as_of).alias("expired"),
                    "bill_no", "updated_by"))


def _batch_matches(item_id: int | None = None, q: str | None = None, include_zero: bool = False) -> Column:
    """Whether a listed batch passes every filter that is set."""
    met = F.lit(True) if include_zero else F.col("current_qty") > 0
    if item_id is not None:
        met = met & (F.col("item_id") == item_id)
    if q:
        pattern = contains_pattern(q)
        met = met & (F.col("name").ilike(pattern) | F.col("code").ilike(pattern))
    return met


def _by_quantity() -> list[Column]:
    return [F.desc("current_qty"), F.asc_nulls_first("exp_date"), F.col("name"), F.col("batch_id")]


def stock_listing(t: ShopTables, as_of: dt.date, limit: int | None = None, **filters) -> DataFrame:
    """Batches in stock with item, source bill and effective selling price and tax.

    A batch's own sale price and tax apply when above 0, otherwise the
    product's. Batches expiring before ``as_of`` are flagged. Optional filters: ``item_id``,
    ``q`` (text in the product's name or code) and ``include_zero`` (sold-out batches too).
    """
    out = _listed_batches(t, as_of).where(_batch_matches(**filters)).orderBy(*_by_quantity())
    return out.limit(limit) if limit else out


def search_stock(t: ShopTables, as_of: dt.date, searches: list[dict]) -> DataFrame:
    """The listing's rows for each of several searches, numbered from 1; each is a dict of the listing's filters."""
    return (_listed_batches(t, as_of).select(searches_met([_batch_matches(**s) for s in searches]).alias("search"), "*")
            .orderBy(F.col("search"), *_by_quantity()))


def stock_valuation(t: ShopTables, as_of: dt.date) -> DataFrame:
    """Stock value at cost and at MRP, the expired part of each, and total units (one row)."""
    b = t.stock_batches
    at_cost = F.col("current_qty") * F.col("purchase_price")
    at_mrp = F.col("current_qty") * F.col("mrp")

    def total(c):
        return F.round(F.coalesce(F.sum(c), F.lit(0)), 2).cast("decimal(18,2)")

    return b.agg(total(at_cost).alias("value_cost"), total(at_mrp).alias("value_mrp"),
                 total(F.when(_expired(as_of), at_cost)).alias("expired_cost"),
                 total(F.when(_expired(as_of), at_mrp)).alias("expired_mrp"),
                 F.coalesce(F.sum("current_qty"), F.lit(0)).cast("decimal(18,3)").alias("units"))


_ALERT_COLS = ["batch_id", "item_id", "name", "code", "batch_no", "exp_date", "current_qty"]


def expiring_stock(t: ShopTables, as_of: dt.date, days: int = 90, k: int = 20) -> DataFrame:
    """In-stock batches expiring from ``as_of`` through ``as_of + days``, soonest first."""
    until = as_of + dt.timedelta(days=days)
    return (_batches_with_product(t)
            .where((F.col("exp_date") >= F.lit(as_of)) & (F.col("exp_date") <= F.lit(until)))
            .select(*_ALERT_COLS).orderBy("exp_date", "batch_id").limit(k))


def expired_stock(t: ShopTables, as_of: dt.date, k: int = 20) -> DataFrame:
    """In-stock batches that expired before ``as_of``, most recent first."""
    return (_batches_with_product(t).where(F.col("exp_date") < F.lit(as_of))
            .select(*_ALERT_COLS).orderBy(F.col("exp_date").desc(), "batch_id").limit(k))


def low_stock(t: ShopTables, threshold: float = 5, k: int = 30) -> DataFrame:
    """Products whose total stock (expired included) is above 0 and at most the threshold."""
    limit_qty = max(threshold, 1)
    qty = t.stock_batches.groupBy("item_id").agg(F.sum("current_qty").alias("qty"))
    products = t.products.select(F.col("id").alias("item_id"), "name", "code")
    return (products.join(qty, "item_id", "inner")
            .where((F.col("qty") > 0) & (F.col("qty") <= F.lit(limit_qty)))
            .select("item_id", "name", "code", F.col("qty").cast("decimal(18,3)"))
            .orderBy("qty", "name", "item_id").limit(k))


def item_batches(t: ShopTables, item_ids: list[int] | None = None) -> DataFrame:
    """Every product with every one of its batches (empty ones too) and the batch's bill."""
    products = t.products.select(F.col("id").alias("item_id"), "name", "code")
    if item_ids is not None:
        products = products.where(F.col("item_id").isin(item_ids))
    batches = t.stock_batches.select(F.col("id").alias("batch_id"), "item_id", "purchase_bill_id",
                                     "batch_no", "exp_date", "initial_qty", "current_qty", "purchase_price")
    bills = t.purchase_bills.select(F.col("id").alias("purchase_bill_id"), "bill_no", "bill_date")
    return (products.join(batches, "item_id", "left").join(bills, "purchase_bill_id", "left")
            .select("item_id", "name", "code", "batch_id", "batch_no", "exp_date", "initial_qty",
                    "current_qty", "purchase_price", "bill_no", "bill_date")
            .orderBy("item_id", F.col("exp_date").asc_nulls_first(), "batch_id"))


def item_purchase_history(t: ShopTables, item_ids: list[int] | None = None, k: int = 100) -> DataFrame:
    """Each product's latest k purchase lines, newest bill first.

    The per-item rank is a row number limited to k, which Spark evaluates
    with a partial group limit before the shuffle, so a heavily bought item
    never sends more than k rows per task across the network.
    """
    lines = t.purchase_lines.where(F.col("item_id").isNotNull())
    if item_ids is not None:
        lines = lines.where(F.col("item_id").isin(item_ids))
    bills = t.purchase_bills.select(F.col("id").alias("purchase_id"), "bill_no", "bill_date",
                                    "distributor_name")
    w = Window.partitionBy("item_id").orderBy(F.col("bill_date").desc(), F.col("purchase_id").desc(),
                                              F.col("id").desc())
    return (lines.join(bills, "purchase_id", "inner")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.col("id").alias("line_id"), "purchase_id", "bill_no", "bill_date",
                    "distributor_name", "qty", "free_qty", "purchase_price", "amount"))


def item_sales_history(t: ShopTables, item_ids: list[int] | None = None, k: int = 200) -> DataFrame:
    """Each product's latest k sale lines matched by item id (tier 1), code (2) or name (3).

    The three matches are separate equi-joins (an OR condition would turn
    into a nested loop); a line matching a product at several tiers keeps
    its lowest tier. Each match keeps its own latest k first: a line among a
    product's latest k is also among the latest k of its lowest tier.
    """
    products = t.products.select(F.col("id").alias("product_id"), "code", "name")
    if item_ids is not None:
        products = products.where(F.col("product_id").isin(item_ids))
    heads = t.invoices.select(F.col("id").alias("invoice_id"), "invoice_date")
    lines = t.invoice_lines.select(F.col("id").alias("line_id"), "invoice_id", "item_id", "item_code",
                                   "item_name", "qty", "price", "amount").join(heads, "invoice_id", "inner")
    detail = ["invoice_id", "invoice_date", "qty", "price", "amount"]

    newest = Window.partitionBy("product_id").orderBy(F.col("invoice_date").desc(), F.col("invoice_id").desc(),
                                                      F.col("line_id").desc())

    def tier(cond, n):
        return (lines.join(products, cond, "inner").withColumn("_nth", F.dense_rank().over(newest)).where(F.col("_nth") <= k)
                .select("product_id", "line_id", F.lit(n).alias("tier"), *detail))

    matches = (tier(lines.item_id == products.product_id, 1)
               .unionByName(tier(lines.item_code == products.code, 2))
               .unionByName(tier(lines.item_name == products.name, 3))
               .groupBy("product_id", "line_id")
               .agg(F.min("tier").alias("tier"), *[F.first(c).alias(c) for c in detail]))
    w = Window.partitionBy("product_id").orderBy(F.col("invoice_date").desc(), F.col("tier").asc(),
                                                 F.col("invoice_id").desc(), F.col("line_id").desc())
    return (matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("product_id", "rank", "line_id", "tier", "invoice_id", "invoice_date", "qty", "price",
                    "amount"))


def allocate_sales_to_batches(t: ShopTables) -> DataFrame:
    """Allocate every sale line with an item and qty > 0 to a batch, first expiry first.

    Batches open at their initial quantity; lines are taken in the order
    their sales were entered (invoice created_at, then line id).
    """
    batches = t.stock_batches.select(F.col("id").alias("batch_id"), "item_id", "exp_date",
                                     F.col("initial_qty").alias("qty"))
    heads = t.invoices.select(F.col("id").alias("invoice_id"), F.col("created_at").alias("entered_at"))
    lines = (t.invoice_lines.where(F.col("item_id").isNotNull() & (F.col("qty") > 0))
             .join(heads, "invoice_id", "inner")
             .select(F.col("id").alias("line_id"), "item_id", "qty", "entered_at"))
    return allocate_first_expiry(batches, lines)


# Reference SQL (DuckDB) for the reads above, as of 2026-12-31.

STOCK_LISTING_SQL = """
SELECT s.id AS batch_id, s.item_id, p.name, p.code, s.batch_no, s.exp_date, s.current_qty,
       CASE WHEN s.sale_price > 0 THEN s.sale_price ELSE p.sale_price END AS sale_price,
       CASE WHEN s.tax_pct > 0 THEN s.tax_pct ELSE p.tax_pct END AS tax_pct,
       coalesce(s.exp_date < DATE '2026-12-31', false) AS expired, b.bill_no, s.updated_by
FROM stock_batches s JOIN products p ON p.id = s.item_id LEFT JOIN purchase_bills b ON b.id = s.purchase_bill_id
WHERE s.current_qty > 0
"""

STOCK_VALUATION_SQL = """
SELECT round(coalesce(sum(current_qty * purchase_price), 0), 2)::DECIMAL(18,2) AS value_cost,
       round(coalesce(sum(current_qty * mrp), 0), 2)::DECIMAL(18,2) AS value_mrp,
       round(coalesce(sum(CASE WHEN exp_date < DATE '2026-12-31' THEN current_qty * purchase_price END), 0), 2)
         ::DECIMAL(18,2) AS expired_cost,
       round(coalesce(sum(CASE WHEN exp_date < DATE '2026-12-31' THEN current_qty * mrp END), 0), 2)
         ::DECIMAL(18,2) AS expired_mrp,
       coalesce(sum(current_qty), 0)::DECIMAL(18,3) AS units
FROM stock_batches
"""

EXPIRING_STOCK_SQL = """
SELECT s.id AS batch_id, s.item_id, p.name, p.code, s.batch_no, s.exp_date, s.current_qty
FROM stock_batches s JOIN products p ON p.id = s.item_id
WHERE s.current_qty > 0 AND s.exp_date BETWEEN DATE '2026-12-31' AND DATE '2026-12-31' + INTERVAL 90 DAY
ORDER BY s.exp_date, s.id LIMIT 20
"""

EXPIRED_STOCK_SQL = """
SELECT s.id AS batch_id, s.item_id, p.name, p.code, s.batch_no, s.exp_date, s.current_qty
FROM stock_batches s JOIN products p ON p.id = s.item_id
WHERE s.current_qty > 0 AND s.exp_date < DATE '2026-12-31'
ORDER BY s.exp_date DESC, s.id LIMIT 20
"""

LOW_STOCK_SQL = """
SELECT p.id AS item_id, p.name, p.code, sum(s.current_qty)::DECIMAL(18,3) AS qty
FROM products p JOIN stock_batches s ON s.item_id = p.id GROUP BY 1, 2, 3
HAVING sum(s.current_qty) > 0 AND sum(s.current_qty) <= 5
ORDER BY qty, p.name, p.id LIMIT 30
"""

ITEM_BATCHES_SQL = """
SELECT p.id AS item_id, p.name, p.code, s.id AS batch_id, s.batch_no, s.exp_date, s.initial_qty, s.current_qty,
       s.purchase_price, b.bill_no, b.bill_date
FROM products p LEFT JOIN stock_batches s ON s.item_id = p.id LEFT JOIN purchase_bills b ON b.id = s.purchase_bill_id
"""

ITEM_PURCHASE_HISTORY_SQL = """
WITH r AS (SELECT l.item_id, row_number() OVER (PARTITION BY l.item_id ORDER BY b.bill_date DESC, b.id DESC,
                                                l.id DESC)::INT AS rank,
                  l.id AS line_id, l.purchase_id, b.bill_no, b.bill_date, b.distributor_name, l.qty, l.free_qty,
                  l.purchase_price, l.amount
           FROM purchase_lines l JOIN purchase_bills b ON b.id = l.purchase_id WHERE l.item_id IS NOT NULL)
SELECT item_id, rank, line_id, purchase_id, bill_no, bill_date, distributor_name, qty, coalesce(free_qty, 0) AS free_qty,
       purchase_price, amount FROM r WHERE rank <= 100
"""

ITEM_SALES_HISTORY_SQL = """
WITH l AS (SELECT l.*, i.invoice_date FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id),
m AS (SELECT p.id AS product_id, l.id AS line_id, 1 AS tier FROM products p JOIN l ON l.item_id = p.id
      UNION ALL SELECT p.id, l.id, 2 FROM products p JOIN l ON l.item_code = p.code
      UNION ALL SELECT p.id, l.id, 3 FROM products p JOIN l ON l.item_name = p.name),
t AS (SELECT product_id, line_id, min(tier) AS tier FROM m GROUP BY 1, 2),
r AS (SELECT t.product_id, row_number() OVER (PARTITION BY t.product_id ORDER BY l.invoice_date DESC, t.tier,
                                               l.invoice_id DESC, l.id DESC)::INT AS rank,
             t.line_id, t.tier::INT AS tier, l.invoice_id, l.invoice_date, l.qty, l.price, l.amount
      FROM t JOIN l ON l.id = t.line_id)
SELECT * FROM r WHERE rank <= 200
"""

# The standing searches: a product, a word, a pattern with sold-out batches, a word within a product.
SEARCH_STOCK_SQL = f"""
WITH r AS ({STOCK_LISTING_SQL.replace("WHERE s.current_qty > 0", "")}),
s AS (SELECT 1 AS search, * FROM r WHERE item_id = 1 AND current_qty > 0
      UNION ALL SELECT 2, * FROM r WHERE (name ILIKE '%rice%' OR code ILIKE '%rice%') AND current_qty > 0
      UNION ALL SELECT 3, * FROM r WHERE name ILIKE '%dal%5%' OR code ILIKE '%dal%5%'
      UNION ALL SELECT 4, * FROM r WHERE item_id = 2 AND (name ILIKE '%DAL%' OR code ILIKE '%DAL%'))
SELECT * FROM s
"""
