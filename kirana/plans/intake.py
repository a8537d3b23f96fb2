"""Checks on incoming documents and on stored totals.

Validation reports the first rule a request breaks, so refused requests can
be quarantined with a reason. Posting jobs keep only accepted requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import all_digits, digits_only, strip_ws
from kirana.plans.common import by_sorting
from kirana.sources.tables import ShopTables


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def with_verdict(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def customer_rules(name: Column, phone: Column) -> list[tuple[str, Column]]:
    """The till's rules on a named customer: a real name, a phone, ten digits if any."""
    digits = digits_only(phone)
    return [
        ("name_required", (name == "") | F.lower(name).isin("cash", "cash sale")),
        ("phone_required", phone == ""),
        ("phone_digits", (F.length(digits) > 0) & (F.length(digits) != 10)),
    ]


def validate_sales(headers: DataFrame) -> DataFrame:
    """First broken rule per new-sale document (parsed sale headers).

    Needs number, date text, customer name and at least one row as sent;
    then a customer name other than cash, a phone, and a phone with digits
    must have exactly ten. Malformed dates are not checked here.
    """
    rules = [("missing_fields", (F.col("invoice_no") == "") | (F.col("invoice_date_text") == "")
              | (F.col("customer_name") == "") | (F.col("rows_sent") == 0))]
    rules += customer_rules(F.col("customer_name"), F.col("phone"))
    return with_verdict(headers, first_failure(rules))


def bill_rules() -> list[tuple[str, Column]]:
    """The rules on a new purchase bill that are checked before its number; ``_known`` marks a stored distributor."""
    return [("distributor_required", F.col("distributor_id") <= 0),
            ("bill_fields", (F.col("bill_no") == "") | (F.col("bill_date_text") == "")),
            ("rows_required", F.col("rows_sent") == 0),
            ("user_required", F.col("created_by") <= 0),
            ("unknown_distributor", F.col("_known").isNull())]


def validate_purchases(t: ShopTables, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """First broken rule per purchase document, checked against master data and stored bills.

    A (distributor, bill number) pair may be used once: by a stored bill, or
    by the earliest request that passes every other rule. One line with an
    unknown item code refuses the whole bill.
    """
    known_codes = t.products.select(F.col("code").alias("item_code")).distinct()
    bad_lines = (lines.join(by_sorting(known_codes), "item_code", "left_anti")
                 .select("seq").distinct().withColumn("_unknown_item", F.lit(True)))
    known_dist = t.distributors.select(F.col("id").alias("distributor_id")).withColumn("_known", F.lit(True))
    stored = (t.purchase_bills.select("distributor_id", strip_ws("bill_no").alias("bill_no"))
              .distinct().withColumn("_stored", F.lit(True)))
    docs = (headers.join(known_dist, "distributor_id", "left")
            .join(by_sorting(stored), ["distributor_id", "bill_no"], "left")
            .join(bad_lines, "seq", "left"))
    base_rules = bill_rules()
    clean = first_failure(base_rules + [("duplicate_bill", F.col("_stored")),
                                        ("unknown_item", F.col("_unknown_item"))]).isNull()
    first_clean = Window.partitionBy("distributor_id", "bill_no")
    docs = docs.withColumn("_first_clean", F.min(F.when(clean, F.col("seq"))).over(first_clean))
    reason = first_failure(base_rules + [
        ("duplicate_bill", F.col("_stored") | (F.col("_first_clean") < F.col("seq"))),
        ("unknown_item", F.col("_unknown_item"))])
    return with_verdict(docs, reason).drop("_known", "_stored", "_unknown_item", "_first_clean")


# The shop's first plain invoice number, proposed when no all-digit number is in use.
FIRST_INVOICE_NO = 2842


def plain_number(column: str) -> Column:
    """The value of an invoice number made of digits alone, else NULL.

    So are numbers of over 18 digits after leading zeros, as a typing error of that kind would end the numbering.
    """
    digits = F.regexp_replace(column, "^0+(?=.)", "")
    return F.when(all_digits(column) & (F.length(digits) <= 18), digits).cast("long")


def next_invoice_no(t: ShopTables, start: int = FIRST_INVOICE_NO) -> DataFrame:
    """One above the largest all-digit invoice number in use (see :func:`plain_number`), or ``start`` when none is positive."""
    top = t.invoices.agg(F.max(plain_number("invoice_no")).alias("n"))
    return top.select(F.when(F.coalesce(F.col("n"), F.lit(0)) > 0, F.col("n") + 1)
                      .otherwise(F.lit(start)).cast("bigint").alias("next_invoice_no"))


def bill_total_check(t: ShopTables) -> DataFrame:
    """Sales whose stored total or balance disagrees with the total recomputed from their lines.

    subtotal = Σ line amount; final = max(subtotal − bill discount, 0);
    total = final rounded to the rupee when round-off is on; balance =
    max(total − received, 0).
    """
    sums = t.invoice_lines.groupBy("invoice_id").agg(F.sum("amount").alias("_sub"))
    heads = t.invoices.join(sums, t.invoices.id == sums.invoice_id, "left")
    sub = F.coalesce(F.col("_sub"), F.lit(0))
    final = F.greatest(sub - F.col("bill_discount_value"), F.lit(0))
    total = F.when(F.col("round_off_enabled") == 1, F.round(final, 0)).otherwise(final).cast("decimal(18,2)")
    checked = heads.select(
        F.col("id").alias("invoice_id"), F.col("rounded_final_total").cast("decimal(18,2)").alias("stored_total"),
        total.alias("computed_total"), F.col("balance").cast("decimal(18,2)").alias("stored_balance"),
        F.greatest(total - F.col("received"), F.lit(0)).cast("decimal(18,2)").alias("computed_balance"))
    return checked.where((F.col("stored_total") != F.col("computed_total"))
                         | (F.col("stored_balance") != F.col("computed_balance"))).orderBy("invoice_id")


# Reference SQL (DuckDB) for the checks above.

NEXT_INVOICE_NO_SQL = """
SELECT CASE WHEN coalesce(max(invoice_no::HUGEINT), 0) > 0 THEN max(invoice_no::HUGEINT) + 1 ELSE 2842 END::BIGINT
       AS next_invoice_no
FROM invoices WHERE regexp_full_match(invoice_no, '[0-9]+')
"""

BILL_TOTAL_CHECK_SQL = """
WITH s AS (SELECT invoice_id, sum(amount) AS sub FROM invoice_lines GROUP BY 1),
c AS (SELECT i.id, i.rounded_final_total, i.balance, i.received, i.round_off_enabled,
             greatest(coalesce(s.sub, 0) - i.bill_discount_value, 0) AS final
      FROM invoices i LEFT JOIN s ON s.invoice_id = i.id),
d AS (SELECT id, rounded_final_total, balance, received,
             CASE WHEN round_off_enabled = 1 THEN ((final * 100)::HUGEINT + 50) // 100 ELSE final END AS total
      FROM c)
SELECT id AS invoice_id, rounded_final_total::DECIMAL(18,2) AS stored_total, total::DECIMAL(18,2) AS computed_total,
       balance::DECIMAL(18,2) AS stored_balance, greatest(total - received, 0)::DECIMAL(18,2) AS computed_balance
FROM d WHERE rounded_final_total <> total OR balance <> greatest(total - received, 0)
"""
