"""Accounts of the shop's partners: what suppliers are owed entry by entry, and customers by phone number."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.tax import effective_bill_total
from kirana.functions.text import digits_only, strip_ws
from kirana.plans.common import money_sum
from kirana.sources.tables import ShopTables


def supplier_statement(t: ShopTables) -> DataFrame:
    """Every distributor's bills and payments in date order, with the balance owed after each.

    Payments, advances included, count as negative amounts; bills come before
    payments on the same day. Positions and balances add a day's own entries to
    the totals of earlier days, so no task sorts a whole distributor.
    """
    bills = t.purchase_bills.select("distributor_id", F.lit("bill").alias("kind"), "id",
                                    F.col("bill_date").alias("entry_date"), effective_bill_total().alias("amount"))
    payments = t.supplier_payments.select("distributor_id", F.lit("payment").alias("kind"), "id",
                                          F.col("pay_date").alias("entry_date"), (-F.col("amount")).alias("amount"))
    entries = bills.unionByName(payments).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    earlier = Window.partitionBy("_distributor").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (entries.groupBy(F.col("distributor_id").alias("_distributor"), F.col("entry_date").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
            .select("_distributor", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_entries_before"),
                    F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_balance_before")))
    today = (Window.partitionBy("distributor_id", "entry_date").orderBy("kind", "id", "amount")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = F.col("distributor_id").eqNullSafe(F.col("_distributor")) & F.col("entry_date").eqNullSafe(F.col("_day"))
    return (entries.withColumn("_nth", F.count(F.lit(1)).over(today)).withColumn("_running", F.sum("amount").over(today))
            .join(days, same_day)
            .select("distributor_id", (F.col("_entries_before") + F.col("_nth")).alias("position"), "kind", "id",
                    "entry_date", "amount",
                    (F.col("_balance_before") + F.col("_running")).cast("decimal(18,2)").alias("balance")))


def settle_supplier_accounts(t: ShopTables, as_of: dt.date) -> DataFrame:
    """What is really still owed on each purchase bill: purchase_id, distributor_id, total, paid, credited, owed, days_overdue.

    A payment pays the bill that it names, if that is its own distributor's. Advances, payments naming any other
    bill and what was paid beyond a total are the distributor's credit, which pays its open bills by date, then id.
    Bills and payments of 0 or less are left out. Open amounts are summed by day first, so no task sorts
    a whole distributor.
    """
    bills = t.purchase_bills.select(F.col("id").alias("purchase_id"), "distributor_id", "bill_date", "due_date",
                                    effective_bill_total().cast("decimal(18,2)").alias("total")).where("total > 0")
    payments = t.supplier_payments.where("amount > 0")
    direct = payments.groupBy("purchase_id", "distributor_id").agg(F.sum("amount").alias("direct"))
    open_bills = (bills.join(direct, ["purchase_id", "distributor_id"], "left")
                  .withColumn("paid", F.least("total", F.coalesce("direct", F.lit(0))).cast("decimal(18,2)"))
                  .withColumn("open", F.col("total") - F.col("paid")))
    money = payments.groupBy("distributor_id").agg(F.sum("amount").alias("money"))
    used = open_bills.groupBy("distributor_id").agg(F.sum("paid").alias("used"))
    credit = used.join(money, "distributor_id").select("distributor_id", (F.col("money") - F.col("used")).alias("credit"))
    days = (open_bills.groupBy("distributor_id", "bill_date").agg(F.sum("open").alias("_open"))
            .select("distributor_id", "bill_date", F.coalesce(F.sum("_open").over(
                Window.partitionBy("distributor_id").orderBy("bill_date").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    today = Window.partitionBy("distributor_id", "bill_date").orderBy("purchase_id").rowsBetween(Window.unboundedPreceding, 0)
    left = F.coalesce("credit", F.lit(0)) - F.col("earlier") - F.col("today") + F.col("open")
    settled = (open_bills.withColumn("today", F.sum("open").over(today)).join(days, ["distributor_id", "bill_date"])
               .join(credit, "distributor_id", "left")
               .withColumn("credited", F.greatest(F.least(left, "open"), F.lit(0)).cast("decimal(18,2)"))
               .withColumn("owed", (F.col("open") - F.col("credited")).cast("decimal(18,2)")))
    late = F.when((F.col("owed") > 0) & (F.col("due_date") < F.lit(as_of)), F.datediff(F.lit(as_of), "due_date"))
    return settled.select("purchase_id", "distributor_id", "total", "paid", "credited", "owed",
                          F.coalesce(late, F.lit(0)).cast("int").alias("days_overdue"))


def customer_accounts(t: ShopTables) -> DataFrame:
    """One account for each ten-digit phone number on a sale or stamp card: spending, debt, visits and cards.

    The name is that of the latest sale, or of the latest card where there is no sale.
    """
    latest = F.struct("created_at", "id")
    sales = t.invoices.select(digits_only("phone").alias("phone"), "customer_name", latest.alias("sale"),
                              "rounded_final_total", "balance", "invoice_date")
    cards = t.loyalty_cards.select(digits_only("phone").alias("phone"), "customer_name", latest.alias("card"))
    name = F.when(F.col("bills") > 0, F.col("_sale_name")).otherwise(F.col("_card_name"))
    return (sales.unionByName(cards, allowMissingColumns=True).where(F.length("phone") == 10)
            .groupBy("phone")
            .agg(F.max_by("customer_name", "sale").alias("_sale_name"), F.max_by("customer_name", "card").alias("_card_name"),
                 F.count("sale").alias("bills"), money_sum("rounded_final_total", "revenue"),
                 money_sum(F.greatest("balance", F.lit(0)), "due"), F.min("invoice_date").alias("first_sale"),
                 F.max("invoice_date").alias("last_sale"), F.count("card").alias("cards"))
            .select("phone", strip_ws(name).alias("customer_name"), "bills", "revenue", "due", "first_sale", "last_sale",
                    "cards"))


# Reference SQL (DuckDB) for the accounts above.

SUPPLIER_STATEMENT_SQL = """
WITH e AS (SELECT distributor_id, 'bill' AS kind, id, bill_date AS entry_date,
                  (CASE WHEN round_off_enabled = 1 THEN rounded_grand_total ELSE grand_total END)::DECIMAL(18,2) AS amount
           FROM purchase_bills
           UNION ALL SELECT distributor_id, 'payment', id, pay_date, (-amount)::DECIMAL(18,2) FROM supplier_payments)
SELECT distributor_id, row_number() OVER w AS position, kind, id, entry_date, amount,
       (sum(amount) OVER w)::DECIMAL(18,2) AS balance
FROM e WINDOW w AS (PARTITION BY distributor_id ORDER BY entry_date NULLS FIRST, kind, id, amount NULLS FIRST
                    ROWS UNBOUNDED PRECEDING)
"""

CUSTOMER_ACCOUNTS_SQL = r"""
WITH s AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS p FROM invoices),
c AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS p FROM loyalty_cards),
names AS (SELECT p, customer_name FROM (SELECT p, customer_name, 0 AS card, created_at, id FROM s
                                        UNION ALL SELECT p, customer_name, 1, created_at, id FROM c)
          WHERE length(p) = 10
          QUALIFY row_number() OVER (PARTITION BY p ORDER BY card, created_at DESC NULLS LAST, id DESC) = 1),
sales AS (SELECT p, count(*) AS bills, sum(rounded_final_total) AS revenue, sum(greatest(balance, 0)) AS due,
                 min(invoice_date) AS first_sale, max(invoice_date) AS last_sale FROM s GROUP BY p),
cards AS (SELECT p, count(*) AS cards FROM c GROUP BY p)
SELECT n.p AS phone, trim(n.customer_name, E' \t\n\r') AS customer_name, coalesce(bills, 0) AS bills,
       coalesce(revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(due, 0)::DECIMAL(18,2) AS due, first_sale, last_sale,
       coalesce(cards, 0) AS cards
FROM names n LEFT JOIN sales ON sales.p = n.p LEFT JOIN cards ON cards.p = n.p
"""
