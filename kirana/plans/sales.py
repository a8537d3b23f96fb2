"""Sales reports, the sales register and receivables.

Header reports sum ``rounded_final_total`` (after bill discount and
round-off); item reports sum line amounts. The two need not agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.dates import in_period, period_rows, shop_week
from kirana.functions.text import contains_pattern, strip_ws
from kirana.plans.common import (attach_scalar, dealt_by_bill, money_sum, period_labels, qty_sum,
                                 sale_lines_in_period, searches_met, summed_by_bill, trimmed_name_groups)
from kirana.sources.tables import ShopTables

TOTAL = "rounded_final_total"


def _item_groups(t: ShopTables, start, end, with_price: bool) -> DataFrame:
    lines = trimmed_name_groups(sale_lines_in_period(t, start, end, ()))
    sums = [F.sum("qty").alias("qty"), F.sum("amount").alias("amount")]
    aggs = [qty_sum("qty", "qty"), money_sum("amount", "revenue"), F.count("invoice_id").alias("invoices")]
    if with_price:
        sums += [F.sum("price").alias("price"), F.count("price").alias("prices")]
        mean = F.sum("price").cast("decimal(24,2)") / F.sum("prices")
        aggs.append(F.round(mean, 2).cast("decimal(18,2)").alias("avg_price"))
    keys = ["item_code", "item_name"]
    return summed_by_bill(t, lines, keys, *sums).groupBy(*keys).agg(*aggs)


def sales_top_items(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None,
                    k: int = 50) -> DataFrame:
    """Best sellers by quantity per (trimmed code, trimmed name); lines without a name are skipped."""
    return (_item_groups(t, start, end, True)
            .orderBy(F.col("qty").desc(), F.col("revenue").desc(), F.col("item_code").asc_nulls_first(),
                     "item_name")
            .limit(k))


def sales_least_items(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None,
                      k: int = 20) -> DataFrame:
    """Slowest sellers by quantity; products never sold in the period do not appear."""
    return (_item_groups(t, start, end, False)
            .orderBy(F.col("qty").asc(), F.col("revenue").asc(), F.col("item_code").asc_nulls_first(),
                     "item_name")
            .limit(k))


def _invoices(t: ShopTables, start, end) -> DataFrame:
    return t.invoices.where(in_period("invoice_date", start, end))


def _bills_and_total(key: Column, name: str, df: DataFrame) -> DataFrame:
    return (df.groupBy(key.alias(name))
            .agg(F.count(F.lit(1)).alias("bills"), money_sum(TOTAL, "total"))
            .orderBy(name))


def sales_hourly(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Bills and total by the hour of day the sale was entered (created_at)."""
    return _bills_and_total(F.hour("created_at"), "hour", _invoices(t, start, end))


def sales_daily(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Bills and total per invoice date; days without sales are absent."""
    return _bills_and_total(F.col("invoice_date"), "invoice_date", _invoices(t, start, end))


def sales_weekly(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Bills, total and first and last sale date per (year, shop week)."""
    return (_invoices(t, start, end)
            .groupBy(F.year("invoice_date").alias("year"), shop_week("invoice_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("bills"), money_sum(TOTAL, "total"),
                 F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
            .orderBy("year", "week"))


def sales_monthly(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Bills, total and units per month; invoices without lines still count.

    Lines are summed per invoice before meeting their header, so a header
    total is counted once however many lines it has.
    """
    heads = dealt_by_bill(t, _invoices(t, start, end).select(F.col("id").alias("invoice_id"), "invoice_date", TOTAL))
    units = (dealt_by_bill(t, t.invoice_lines).join(heads.select("invoice_id"), "invoice_id", "left_semi")
             .groupBy("invoice_id").agg(F.sum("qty").alias("units")))
    return (heads.join(units, "invoice_id", "left")
            .groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("bills"), money_sum(TOTAL, "total"), qty_sum("units", "units"))
            .orderBy("month"))


def sales_summary(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row of header and line figures for the period; zeros when it has no invoice.

    Headers and lines are stacked and aggregated in one pass.
    """
    heads = _invoices(t, start, end)
    head_rows = heads.select(
        F.col("id").alias("bill"), F.col(TOTAL).alias("total"),
        F.greatest(F.col(TOTAL) - F.col("balance"), F.lit(0)).alias("recv"),
        F.greatest(F.col("balance"), F.lit(0)).alias("due"),
        strip_ws("customer_name").alias("customer"),
        F.lit(None).cast("decimal(12,3)").alias("qty"), F.lit(None).cast("string").alias("code"))
    billed = dealt_by_bill(t, heads.select(F.col("id").alias("invoice_id")))
    line_rows = (dealt_by_bill(t, t.invoice_lines).join(billed, "invoice_id", "left_semi")
                 .select(F.lit(None).cast("bigint").alias("bill"),
                         F.lit(None).cast("decimal(14,2)").alias("total"),
                         F.lit(None).cast("decimal(15,2)").alias("recv"),
                         F.lit(None).cast("decimal(14,2)").alias("due"),
                         F.lit(None).cast("string").alias("customer"), "qty",
                         F.col("item_code").alias("code")))
    agg = head_rows.unionByName(line_rows).agg(
        F.count("bill").alias("bills"), money_sum("total", "revenue"), money_sum("recv", "received"),
        money_sum("due", "due"), F.count_distinct("customer").alias("customers"),
        qty_sum("qty", "units"), F.count_distinct("code").alias("items"))
    avg_bill = F.when(F.col("bills") > 0, F.round(F.col("revenue") / F.col("bills"), 2)) \
        .otherwise(F.lit(0)).cast("decimal(18,2)")
    return agg.select("bills", "revenue", avg_bill.alias("avg_bill"), "received", "due",
                      "customers", "units", "items")


def sales_by_tax_slab(t: ShopTables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Line quantity, revenue and distinct items per (tax rate, GST flag)."""
    lines = sale_lines_in_period(t, start, end, ())
    return (lines.groupBy("tax", "gst_flag")
            .agg(qty_sum("qty", "qty"), money_sum("amount", "revenue"),
                 F.count_distinct("item_code").alias("items"))
            .orderBy(F.col("revenue").desc(), "tax", F.col("gst_flag").asc_nulls_first()))


def _dated_by_periods(df: DataFrame, date_col: str, periods: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """Repeat each row once per dashboard period its date falls in (at most five)."""
    lo = min(p[1] for p in periods)
    hi = max(p[2] for p in periods)
    return (df.where(in_period(date_col, lo, hi))
            .withColumn("period", F.explode(period_labels(F.col(date_col), periods))))


def _period_list(t: ShopTables, as_of: dt.date, custom) -> tuple[DataFrame, list]:
    rows = period_rows(as_of, custom)
    return t.spark.createDataFrame(rows, "period string, start_date date, end_date date"), rows


def period_totals(t: ShopTables, heads: DataFrame, date_col: str, total: Column,
                  as_of: dt.date, custom=None) -> DataFrame:
    """Totals and counts per dashboard period; every period appears, 0 when empty."""
    table, periods = _period_list(t, as_of, custom)
    sums = (_dated_by_periods(heads.select(date_col, total.alias("_total")), date_col, periods)
            .groupBy("period").agg(F.count(F.lit(1)).alias("bills"), money_sum("_total", "total")))
    return (table.join(sums, "period", "left")
            .select("period", "start_date", "end_date",
                    F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"),
                    F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("total"))
            .orderBy("start_date", "period"))


def sales_period_totals(t: ShopTables, as_of: dt.date, custom=None) -> DataFrame:
    """Dashboard sale totals for today, yesterday, last 7 and 30 days and a custom range."""
    return period_totals(t, t.invoices, "invoice_date", F.col(TOTAL), as_of, custom)


def sales_by_payment_mode(t: ShopTables, as_of: dt.date, custom=None) -> DataFrame:
    """Takings per period and lower-cased tender mode, plus what was sold on credit.

    Tenders are dated by their invoice. Each period always gets a 'credit'
    row (sum of positive balances) that replaces any tender of that name.
    """
    table, periods = _period_list(t, as_of, custom)
    heads = _dated_by_periods(t.invoices.select("id", "invoice_date", "balance"), "invoice_date", periods)
    tenders = (t.invoice_tenders.select(F.col("invoice_id").alias("id"), F.lower("pay_type").alias("mode"),
                                        "amount")
               .where(F.col("mode") != "credit"))
    by_mode = (heads.select("id", "period").join(tenders, "id", "inner")
               .groupBy("period", "mode").agg(money_sum("amount", "amount")))
    credit = heads.groupBy("period").agg(money_sum(F.greatest("balance", F.lit(0)), "credit"))
    credit_rows = (table.join(credit, "period", "left")
                   .select("period", F.lit("credit").alias("mode"),
                           F.coalesce("credit", F.lit(0)).cast("decimal(18,2)").alias("amount")))
    return by_mode.unionByName(credit_rows).orderBy("period", "mode")


def sale_status(total: Column, balance: Column) -> Column:
    """Paid at balance ≤ 0.01, Partial below total − 0.01, else Unpaid."""
    return (F.when(balance <= F.lit(0.01).cast("decimal(3,2)"), F.lit("Paid"))
            .when(balance < total - F.lit(0.01).cast("decimal(3,2)"), F.lit("Partial"))
            .otherwise(F.lit("Unpaid")))


STATUSES = ("Paid", "Partial", "Unpaid")
_REGISTER = ["id", "invoice_no", "invoice_date", "customer_name", "phone", "total", "received", "balance", "status", "tenders"]


def _sales_with_tenders(t: ShopTables) -> DataFrame:
    modes = (t.invoice_tenders.groupBy("invoice_id")
             .agg(F.array_join(F.array_sort(F.collect_set("pay_type")), "+").alias("tenders"),
                  F.collect_set(F.lower(F.rtrim("pay_type"))).alias("_modes")))
    return (t.invoices.join(modes, t.invoices.id == modes.invoice_id, "left")
            .withColumn("total", F.col(TOTAL)).withColumn("status", sale_status(F.col(TOTAL), F.col("balance")))
            .withColumn("tenders", F.coalesce("tenders", F.lit("Cash"))))


def _sale_matches(start: dt.date | None = None, end: dt.date | None = None, party: str | None = None,
                  pay_type: str | None = None, status: str | None = None) -> Column:
    """Whether a sale passes every filter that is set; a status that no sale can have filters nothing."""
    met = in_period("invoice_date", start, end)
    if party:
        pattern = contains_pattern(party)
        met = met & (F.col("customer_name").ilike(pattern) | F.col("phone").ilike(pattern)
                     | F.col("invoice_no").ilike(pattern))
    if pay_type:
        met = met & F.array_contains("_modes", pay_type.rstrip(" ").lower())
    if status in STATUSES:
        met = met & (F.col("status") == status)
    return met


def sales_register(t: ShopTables, limit: int | None = None, **filters) -> DataFrame:
    """Every sale, newest first, with status and its distinct tender modes joined by '+'.

    A sale without tenders shows 'Cash'. Optional filters: ``start``, ``end``,
    ``party`` (text in name, phone or number), ``pay_type`` (a tender mode used) and ``status``.
    """
    out = (_sales_with_tenders(t).where(_sale_matches(**filters)).select(*_REGISTER)
           .orderBy(F.col("invoice_date").desc(), F.col("id").desc()))
    return out.limit(limit) if limit else out


def search_sales(t: ShopTables, searches: list[dict]) -> DataFrame:
    """The register's rows for each of several searches, numbered from 1; each is a dict of the register's filters."""
    return (_sales_with_tenders(t).select(searches_met([_sale_matches(**s) for s in searches]).alias("search"), *_REGISTER)
            .orderBy("search", F.col("invoice_date").desc(), F.col("id").desc()))


def receivables(t: ShopTables, k: int = 30) -> DataFrame:
    """Customers who owe money, oldest debt first; all_due covers every customer."""
    owing = t.invoices.where(F.col("balance") > F.lit(0.01).cast("decimal(3,2)")) \
        .withColumn("customer_name", strip_ws("customer_name"))
    groups = owing.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("bills"), money_sum("balance", "balance"),
        F.min("invoice_date").alias("oldest_date"))
    all_due = owing.agg(money_sum("balance", "all_due"))
    top = (groups.orderBy("oldest_date", F.col("balance").desc(), "customer_name").limit(k))
    return attach_scalar(top, all_due).orderBy("oldest_date", F.col("balance").desc(), "customer_name")


# Reference SQL (DuckDB) stating independently what the reports above return
# for the standing window 2025-01-01..2026-12-31 and as-of day 2026-12-31.
# Half-up rounding of a division is done in integer paise: (2n + d) // (2d).

_IN_WINDOW = "invoice_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'"

SALES_DAILY_SQL = f"""
SELECT invoice_date, count(*)::BIGINT AS bills, sum(rounded_final_total)::DECIMAL(18,2) AS total
FROM invoices WHERE {_IN_WINDOW} GROUP BY invoice_date
"""

SALES_HOURLY_SQL = f"""
SELECT hour(created_at)::INT AS hour, count(*)::BIGINT AS bills, sum(rounded_final_total)::DECIMAL(18,2) AS total
FROM invoices WHERE {_IN_WINDOW} GROUP BY 1
"""

SALES_WEEKLY_SQL = f"""
WITH d AS (SELECT *, isodow(date_trunc('year', invoice_date)) - 1 AS w FROM invoices WHERE {_IN_WINDOW})
SELECT year(invoice_date)::INT AS year,
       ((dayofyear(invoice_date) - 1 + w) // 7 + CASE WHEN w <= 3 THEN 1 ELSE 0 END)::INT AS week,
       count(*)::BIGINT AS bills, sum(rounded_final_total)::DECIMAL(18,2) AS total,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM d GROUP BY 1, 2
"""

SALES_MONTHLY_SQL = f"""
WITH u AS (SELECT invoice_id, sum(qty) AS units FROM invoice_lines GROUP BY invoice_id)
SELECT strftime(i.invoice_date, '%Y-%m') AS month, count(*)::BIGINT AS bills,
       sum(i.rounded_final_total)::DECIMAL(18,2) AS total, coalesce(sum(u.units), 0)::DECIMAL(18,3) AS units
FROM invoices i LEFT JOIN u ON u.invoice_id = i.id WHERE {_IN_WINDOW} GROUP BY 1
"""

SALES_SUMMARY_SQL = f"""
WITH h AS (SELECT * FROM invoices WHERE {_IN_WINDOW}),
l AS (SELECT l.* FROM invoice_lines l WHERE l.invoice_id IN (SELECT id FROM h)),
hs AS (SELECT count(*) AS bills, coalesce(sum(rounded_final_total), 0) AS revenue,
              coalesce(sum(greatest(rounded_final_total - balance, 0)), 0) AS received,
              coalesce(sum(greatest(balance, 0)), 0) AS due,
              count(DISTINCT rtrim(customer_name)) AS customers FROM h),
ls AS (SELECT coalesce(sum(qty), 0) AS units, count(DISTINCT item_code) AS items FROM l)
SELECT bills::BIGINT AS bills, revenue::DECIMAL(18,2) AS revenue,
       CASE WHEN bills > 0 THEN ((2 * (revenue * 100)::HUGEINT + bills) // (2 * bills)) / 100.0 ELSE 0 END
         ::DECIMAL(18,2) AS avg_bill,
       received::DECIMAL(18,2) AS received, due::DECIMAL(18,2) AS due, customers::BIGINT AS customers,
       units::DECIMAL(18,3) AS units, items::BIGINT AS items
FROM hs, ls
"""

_ITEM_GROUPS = f"""
WITH l AS (SELECT rtrim(l.item_code) AS item_code, rtrim(l.item_name) AS item_name, l.qty, l.amount, l.price,
                  l.invoice_id
           FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id
           WHERE {_IN_WINDOW.replace('invoice_date', 'i.invoice_date')}
             AND l.item_name IS NOT NULL AND rtrim(l.item_name) <> ''),
g AS (SELECT item_code, item_name, sum(qty)::DECIMAL(18,3) AS qty, sum(amount)::DECIMAL(18,2) AS revenue,
             count(DISTINCT invoice_id)::BIGINT AS invoices,
             ((2 * sum(price * 100)::HUGEINT + count(*)) // (2 * count(*)) / 100.0)::DECIMAL(18,2) AS avg_price
      FROM l GROUP BY item_code, item_name)
"""

SALES_TOP_ITEMS_SQL = _ITEM_GROUPS + """
SELECT * FROM g ORDER BY qty DESC, revenue DESC, item_code ASC NULLS FIRST, item_name LIMIT 50
"""

SALES_LEAST_ITEMS_SQL = _ITEM_GROUPS + """
SELECT item_code, item_name, qty, revenue, invoices FROM g
ORDER BY qty ASC, revenue ASC, item_code ASC NULLS FIRST, item_name LIMIT 20
"""

SALES_BY_TAX_SLAB_SQL = f"""
SELECT l.tax, l.gst_flag, sum(l.qty)::DECIMAL(18,3) AS qty, sum(l.amount)::DECIMAL(18,2) AS revenue,
       count(DISTINCT l.item_code)::BIGINT AS items
FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id
WHERE {_IN_WINDOW.replace('invoice_date', 'i.invoice_date')} GROUP BY 1, 2
"""

_PERIODS = """
periods(period, start_date, end_date) AS (VALUES
  ('today', DATE '2026-12-31', DATE '2026-12-31'), ('yesterday', DATE '2026-12-30', DATE '2026-12-30'),
  ('last7', DATE '2026-12-25', DATE '2026-12-31'), ('last30', DATE '2026-12-02', DATE '2026-12-31'),
  ('custom', DATE '2026-10-01', DATE '2026-12-31'))
"""

SALES_PERIOD_TOTALS_SQL = f"""
WITH {_PERIODS}
SELECT p.period, p.start_date, p.end_date, count(i.id)::BIGINT AS bills,
       coalesce(sum(i.rounded_final_total), 0)::DECIMAL(18,2) AS total
FROM periods p LEFT JOIN invoices i ON i.invoice_date BETWEEN p.start_date AND p.end_date
GROUP BY 1, 2, 3
"""

SALES_BY_PAYMENT_MODE_SQL = f"""
WITH {_PERIODS},
h AS (SELECT p.period, i.id, i.balance FROM periods p JOIN invoices i ON i.invoice_date BETWEEN p.start_date AND p.end_date),
m AS (SELECT h.period, lower(t.pay_type) AS mode, sum(t.amount)::DECIMAL(18,2) AS amount
      FROM h JOIN invoice_tenders t ON t.invoice_id = h.id WHERE lower(t.pay_type) <> 'credit' GROUP BY 1, 2),
c AS (SELECT p.period, 'credit' AS mode, coalesce(sum(greatest(h.balance, 0)), 0)::DECIMAL(18,2) AS amount
      FROM periods p LEFT JOIN h ON h.period = p.period GROUP BY 1)
SELECT * FROM m UNION ALL SELECT * FROM c
"""

SALES_REGISTER_SQL = """
WITH t AS (SELECT invoice_id, string_agg(DISTINCT pay_type, '+' ORDER BY pay_type) AS tenders
           FROM invoice_tenders GROUP BY invoice_id)
SELECT i.id, i.invoice_no, i.invoice_date, i.customer_name, i.phone, i.rounded_final_total AS total, i.received,
       i.balance,
       CASE WHEN i.balance <= 0.01 THEN 'Paid' WHEN i.balance < i.rounded_final_total - 0.01 THEN 'Partial'
            ELSE 'Unpaid' END AS status,
       coalesce(t.tenders, 'Cash') AS tenders
FROM invoices i LEFT JOIN t ON t.invoice_id = i.id
"""

RECEIVABLES_SQL = """
WITH o AS (SELECT rtrim(customer_name) AS customer_name, balance, invoice_date FROM invoices WHERE balance > 0.01),
g AS (SELECT customer_name, count(*)::BIGINT AS bills, sum(balance)::DECIMAL(18,2) AS balance,
             min(invoice_date) AS oldest_date FROM o GROUP BY 1)
SELECT g.*, (SELECT sum(balance) FROM o)::DECIMAL(18,2) AS all_due FROM g
ORDER BY oldest_date, balance DESC, customer_name LIMIT 30
"""

# The standing searches: last quarter's unpaid sales, cash sales, a name's part-paid sales, a number paid by UPI.
SEARCH_SALES_SQL = f"""
WITH r AS ({SALES_REGISTER_SQL}),
m AS (SELECT DISTINCT invoice_id, lower(rtrim(pay_type)) AS mode FROM invoice_tenders),
s AS (SELECT 1 AS search, * FROM r WHERE invoice_date BETWEEN DATE '2026-10-01' AND DATE '2026-12-31' AND status = 'Unpaid'
      UNION ALL SELECT 2, * FROM r WHERE id IN (SELECT invoice_id FROM m WHERE mode = 'cash')
      UNION ALL SELECT 3, * FROM r WHERE status = 'Partial'
                   AND (customer_name ILIKE '%SHA%' OR phone ILIKE '%SHA%' OR invoice_no ILIKE '%SHA%')
      UNION ALL SELECT 4, * FROM r WHERE id IN (SELECT invoice_id FROM m WHERE mode = 'upi')
                   AND (customer_name ILIKE '%9%5%' OR phone ILIKE '%9%5%' OR invoice_no ILIKE '%9%5%'))
SELECT * FROM s
"""
