"""Stamp-card loyalty reads: card history, card profit, customer value, eligibility, roster.

A card collects five stamps (``active`` → ``completed``) and is then
redeemed for a reward. Customers are identified by phone. Stamps link to
their bill by invoice number, compared exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.plans.common import money_sum
from kirana.plans.profit import cost_lines
from kirana.sources.tables import ShopTables


def _invoice_by_no(t: ShopTables) -> DataFrame:
    return t.invoices.select("invoice_no", F.col("id").alias("resolved_id"), "invoice_date",
                             F.col("rounded_final_total").alias("invoice_total"))


def loyalty_card_history(t: ShopTables, phones: list[str] | None = None) -> DataFrame:
    """Every card with its stamps in order, each linked to its bill by number.

    A missing redemption invoice id is filled in from the redemption number.
    Stamps per card are bounded (at most five), so collecting them per card
    is safe.
    """
    cards = t.loyalty_cards
    if phones is not None:
        cards = cards.where(F.col("phone").isin(phones))
    by_no = _invoice_by_no(t)
    stamps = (t.card_stamps.drop("invoice_id").join(by_no, "invoice_no", "left")
              .groupBy("card_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "stamp_no", "invoice_no", "stamped_by", F.col("resolved_id").alias("invoice_id"),
                  "invoice_date", "invoice_total"))).alias("stamps")))
    redeemed = by_no.select(F.col("invoice_no").alias("redeemed_invoice_no"),
                            F.col("resolved_id").alias("_redeemed_id"))
    empty = F.array().cast(stamps.schema["stamps"].dataType)
    return (cards.join(stamps, cards.id == stamps.card_id, "left").drop("card_id")
            .join(redeemed, "redeemed_invoice_no", "left")
            .select(F.col("id").alias("card_id"), "phone", "customer_name", "card_number", "status",
                    "completed_at", "redeemed_at", "redeemed_invoice_no",
                    F.coalesce("redeemed_invoice_id", "_redeemed_id").alias("redeemed_invoice_id"),
                    F.coalesce("stamps", empty).alias("stamps"))
            .orderBy("phone", F.col("card_number").desc()))


def card_figures(t: ShopTables) -> DataFrame:
    """Revenue, cost and profit of the bills stamped on each card (all cards, zeros if none).

    Lines are costed and summed per invoice once; each stamp then picks up
    its invoice's figures, so a bill stamped twice counts twice.
    """
    stamped = (t.card_stamps.drop("invoice_id").join(t.invoices.select("invoice_no", F.col("id").alias("invoice_id")),
                                  "invoice_no", "inner")
               .select("card_id", "invoice_id"))
    wanted = stamped.select("invoice_id").distinct()
    lines = t.invoice_lines.join(wanted, "invoice_id", "left_semi")
    per_invoice = (cost_lines(t, lines).groupBy("invoice_id")
                   .agg(F.sum("amount").alias("revenue"), F.coalesce(F.sum("line_cost"), F.lit(0)).alias("cost")))
    per_card = (stamped.join(per_invoice, "invoice_id", "inner").groupBy("card_id")
                .agg(money_sum("revenue", "revenue"), money_sum("cost", "cost")))
    cards = t.loyalty_cards.select(F.col("id").alias("card_id"), "phone", "card_number", "status")
    return (cards.join(per_card, "card_id", "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)"))
            .withColumn("cost", F.coalesce("cost", F.lit(0)).cast("decimal(18,2)"))
            .withColumn("profit", (F.col("revenue") - F.col("cost")).cast("decimal(18,2)")))


def loyalty_card_profit(t: ShopTables) -> DataFrame:
    """Revenue, cost and profit of the bills stamped on each card."""
    return card_figures(t).select("card_id", "phone", "revenue", "cost", "profit").orderBy("card_id")


# Rupees given for a redeemed card, and the smallest bill that earns a stamp.
CARD_REWARD = 100
STAMP_MINIMUM = 200


def loyalty_customer_value(t: ShopTables, reward: float = CARD_REWARD) -> DataFrame:
    """Per phone: cards, current card, profit on stamped bills, rewards paid and net value."""
    cards = card_figures(t)
    reward_lit = F.lit(reward).cast("decimal(18,2)")
    grouped = cards.groupBy("phone").agg(
        F.count(F.lit(1)).alias("cards"),
        F.max(F.when(F.col("status") != "redeemed", F.col("card_number"))).alias("current_card"),
        money_sum("revenue", "revenue"), money_sum("cost", "cost"), money_sum("profit", "profit"),
        F.count_if(F.col("status") == "redeemed").alias("redeemed"))
    saved = (reward_lit * F.col("redeemed")).cast("decimal(18,2)")
    return (grouped.select("phone", "cards", "current_card", "revenue", "cost", "profit", "redeemed",
                           saved.alias("saved"), (F.col("profit") - saved).cast("decimal(18,2)").alias("net"))
            .orderBy("phone"))


def current_cards(t: ShopTables) -> DataFrame:
    """Each phone's current card: its highest-numbered card not yet redeemed."""
    open_cards = t.loyalty_cards.where(F.col("status") != "redeemed")
    return (open_cards.groupBy("phone")
            .agg(F.max_by(F.struct(F.col("id").alias("current_card_id"),
                                   F.col("card_number").alias("current_card_number"),
                                   F.col("status").alias("current_status")), "card_number").alias("c"))
            .select("phone", "c.*"))


def loyalty_eligible_invoices(t: ShopTables, as_of: dt.date, minimum: float = STAMP_MINIMUM, k: int = 10) -> DataFrame:
    """Per phone, the day's bills of at least ``minimum`` that could still earn a stamp.

    Bills already stamped on the phone's current card, and the bill named by
    its latest redemption, are skipped. No card is required.
    """
    bills = t.invoices.where((F.col("invoice_date") == F.lit(as_of)) & (F.col("phone") != "")
                             & (F.col("rounded_final_total") >= F.lit(minimum).cast("decimal(14,2)")))
    current = current_cards(t).select("phone", F.col("current_card_id").alias("card_id"))
    on_current = current.join(t.card_stamps.select("card_id", "invoice_no"), "card_id", "inner") \
        .select("phone", "invoice_no")
    last_redeemed = (t.loyalty_cards.where((F.col("status") == "redeemed")
                                           & (F.coalesce("redeemed_invoice_no", F.lit("")) != ""))
                     .groupBy("phone").agg(F.max_by("redeemed_invoice_no", "card_number").alias("invoice_no")))
    used = on_current.unionByName(last_redeemed).where(F.col("invoice_no").isNotNull())
    w = Window.partitionBy("phone").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (bills.join(used, ["phone", "invoice_no"], "left_anti")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("phone", F.col("rank").cast("int"), F.col("id").alias("invoice_id"), "invoice_no",
                    F.col("rounded_final_total").alias("total")))


def loyalty_roster(t: ShopTables) -> DataFrame:
    """Loyalty customers by phone: name, cards, last activity and the current card's stamps."""
    per_phone = t.loyalty_cards.groupBy("phone").agg(
        F.max("customer_name").alias("customer_name"), F.count(F.lit(1)).alias("cards_taken"),
        F.max("updated_at").alias("last_activity"))
    stamps = t.card_stamps.groupBy("card_id").agg(F.count(F.lit(1)).alias("current_stamps"))
    current = current_cards(t)
    return (per_phone.join(current, "phone", "left")
            .join(stamps, F.col("current_card_id") == F.col("card_id"), "left").drop("card_id")
            .select("phone", "customer_name", "cards_taken", "last_activity", "current_card_id",
                    "current_card_number", "current_status",
                    F.coalesce("current_stamps", F.lit(0)).cast("bigint").alias("current_stamps"))
            .orderBy(F.col("last_activity").desc_nulls_last(), "phone"))


# Reference SQL (DuckDB) for the reads above (as-of day 2026-12-31).

_CARD_FIGURES = """
wac AS (SELECT l.item_code,
               (2 * sum((l.purchase_price * 100)::HUGEINT * (l.qty * 1000)::HUGEINT *
                        ((100 + CASE WHEN b.bill_type = 'NON-GST' THEN coalesce(p.tax_pct, 0)
                                     WHEN b.gst_mode = 'exclusive' THEN l.tax_pct ELSE 0 END) * 100)::HUGEINT)
                + sum((l.qty * 1000)::HUGEINT)) // (2 * sum((l.qty * 1000)::HUGEINT)) AS u
        FROM purchase_lines l JOIN purchase_bills b ON b.id = l.purchase_id
        LEFT JOIN products p ON p.code = l.item_code
        WHERE l.purchase_price > 0 AND l.qty > 0 GROUP BY 1),
lc AS (SELECT l.invoice_id, (l.amount * 100)::HUGEINT AS a, l.qty,
              coalesce(w.u, (p.purchase_price * 1000000)::HUGEINT) AS u0,
              CASE WHEN lower(p.category) LIKE 'rice%' AND p.pack_size > 0 THEN (p.pack_size * 1000)::HUGEINT END AS pk
       FROM invoice_lines l LEFT JOIN wac w ON w.item_code = l.item_code LEFT JOIN products p ON p.id = l.item_id),
lc2 AS (SELECT invoice_id, a, CASE WHEN pk IS NULL THEN u0 ELSE (2 * u0 * 1000 + pk) // (2 * pk) END AS u, qty FROM lc),
inv AS (SELECT invoice_id, sum(a) AS rev,
               coalesce(sum(CASE WHEN u IS NOT NULL THEN (2 * u * (qty * 1000)::HUGEINT + 10000000) // 20000000 END), 0)
                 AS cost
        FROM lc2 GROUP BY 1),
st AS (SELECT s.card_id, i.id AS invoice_id FROM card_stamps s JOIN invoices i ON i.invoice_no = s.invoice_no),
pc AS (SELECT st.card_id, sum(inv.rev) AS rev, sum(inv.cost) AS cost FROM st JOIN inv USING (invoice_id) GROUP BY 1),
cf AS (SELECT c.id AS card_id, c.phone, c.card_number, c.status, coalesce(pc.rev, 0) AS rev, coalesce(pc.cost, 0) AS cost
       FROM loyalty_cards c LEFT JOIN pc ON pc.card_id = c.id)
"""

LOYALTY_CARD_PROFIT_SQL = "WITH " + _CARD_FIGURES + """
SELECT card_id, phone, (rev / 100.0)::DECIMAL(18,2) AS revenue, (cost / 100.0)::DECIMAL(18,2) AS cost,
       ((rev - cost) / 100.0)::DECIMAL(18,2) AS profit FROM cf
"""

LOYALTY_CUSTOMER_VALUE_SQL = "WITH " + _CARD_FIGURES + """
SELECT phone, count(*)::BIGINT AS cards, max(CASE WHEN status <> 'redeemed' THEN card_number END)::INT AS current_card,
       (sum(rev) / 100.0)::DECIMAL(18,2) AS revenue, (sum(cost) / 100.0)::DECIMAL(18,2) AS cost,
       (sum(rev - cost) / 100.0)::DECIMAL(18,2) AS profit, count(*) FILTER (WHERE status = 'redeemed')::BIGINT AS redeemed,
       (100 * count(*) FILTER (WHERE status = 'redeemed'))::DECIMAL(18,2) AS saved,
       ((sum(rev - cost) - 10000 * count(*) FILTER (WHERE status = 'redeemed')) / 100.0)::DECIMAL(18,2) AS net
FROM cf GROUP BY phone
"""

LOYALTY_ROSTER_SQL = """
WITH cur AS (SELECT phone, arg_max(id, card_number) AS id, max(card_number) AS n, arg_max(status, card_number) AS st
             FROM loyalty_cards WHERE status <> 'redeemed' GROUP BY phone),
sc AS (SELECT card_id, count(*) AS n FROM card_stamps GROUP BY 1),
g AS (SELECT phone, max(customer_name) AS customer_name, count(*)::BIGINT AS cards_taken, max(updated_at) AS last_activity
      FROM loyalty_cards GROUP BY phone)
SELECT g.phone, g.customer_name, g.cards_taken, g.last_activity, cur.id AS current_card_id,
       cur.n::INT AS current_card_number, cur.st AS current_status, coalesce(sc.n, 0)::BIGINT AS current_stamps
FROM g LEFT JOIN cur USING (phone) LEFT JOIN sc ON sc.card_id = cur.id
"""

LOYALTY_ELIGIBLE_INVOICES_SQL = """
WITH cur AS (SELECT phone, arg_max(id, card_number) AS card_id FROM loyalty_cards WHERE status <> 'redeemed' GROUP BY 1),
used AS (SELECT cur.phone, s.invoice_no FROM cur JOIN card_stamps s ON s.card_id = cur.card_id
         UNION ALL
         SELECT phone, arg_max(redeemed_invoice_no, card_number) FROM loyalty_cards
         WHERE status = 'redeemed' AND coalesce(redeemed_invoice_no, '') <> '' GROUP BY phone),
c AS (SELECT i.* FROM invoices i WHERE i.invoice_date = DATE '2026-12-31' AND i.phone <> ''
        AND i.rounded_final_total >= 200
        AND NOT EXISTS (SELECT 1 FROM used u WHERE u.phone = i.phone AND u.invoice_no = i.invoice_no)),
r AS (SELECT phone, row_number() OVER (PARTITION BY phone ORDER BY created_at DESC, id DESC)::INT AS rank,
             id AS invoice_id, invoice_no, rounded_final_total AS total FROM c)
SELECT * FROM r WHERE rank <= 10
"""
