"""Typed sale and purchase documents from the till's JSON requests.

Each parser returns three DataFrames: one header row per request, and side
outputs of kept lines (and payments) carrying ``seq`` and the 1-based
``position`` of the row in the request body.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.dates import iso_date
from kirana.functions.money import clean_currency, leading_number
from kirana.functions.text import is_blank, strip_ws
from kirana.session import computed_once, side_by_side
from kirana.sources.feed import requests_of

MONEY, QTY, RATE = "decimal(14,2)", "decimal(12,3)", "decimal(5,2)"


class Documents(NamedTuple):
    headers: DataFrame
    lines: DataFrame
    payments: DataFrame | None

    def read_once(self, name: str) -> Documents:
        """The same documents, parsed once and written to a scratch folder, for jobs that derive several tables from them."""
        parts = {part: df for part, df in self._asdict().items() if df is not None}
        kept = side_by_side(self.headers.sparkSession, *[lambda part=part, df=df: computed_once(df, f"{name}_{part}") for part, df in parts.items()])
        return self._replace(**dict(zip(parts, kept)))


def truthy(c: Column) -> Column:
    """A JSON flag sent as true/false, 1/0 or text: 1 when set, else 0."""
    text = F.lower(strip_ws(c))
    return F.when(text.isin("true", "yes", "on"), 1) \
        .when(text.rlike(r"^[+-]?[0-9.]+$") & (text.try_cast("double") != 0), 1).otherwise(0)


def int_value(c: Column) -> Column:
    """The integer part of the leading number of a value (0 when there is none)."""
    return leading_number(c, "decimal(38,6)").cast("bigint")


def _text(c: Column, default: str = "") -> Column:
    return strip_ws(F.coalesce(c, F.lit(default)))


def _count_where(array_col: str, predicate) -> Column:
    """Number of elements of an array column meeting a condition (0 for NULL)."""
    arr = F.col(array_col)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, predicate))).cast("int")


def _exploded(df: DataFrame, array_col: str, alias: str) -> DataFrame:
    return df.select("seq", F.posexplode(F.col(array_col)).alias("_pos", alias)) \
        .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def sale_documents(requests: DataFrame) -> Documents:
    """Sale documents from parsed 'sale' (or 'sale_edit') requests.

    Text is trimmed; customer type defaults to Retail and customer name to
    Cash; numbers take the leading decimal number of their text, else 0.
    Lines without a name and payments of 0 or less are dropped; the count of
    rows as sent is kept in ``rows_sent``.
    """
    sale_num = leading_number
    rows = _exploded(requests.where(F.col("rows").isNotNull()), "rows", "r")
    lines = (rows.where(~is_blank("r.itemName"))
             .select("seq", "position",
                     strip_ws("r.itemName").alias("item_name"), _text(F.col("r.code")).alias("item_code"),
                     _text(F.col("r.hsn")).alias("hsn"), _text(F.col("r.batchNo")).alias("batch_no"),
                     iso_date("r.expDate").alias("exp_date"), sale_num("r.mrp", MONEY).alias("mrp"),
                     sale_num("r.qty", QTY).alias("qty"), sale_num("r.price", MONEY).alias("price"),
                     _text(F.col("r.discount")).alias("discount"), sale_num("r.tax", RATE).alias("tax"),
                     sale_num("r.amount", MONEY).alias("amount"), int_value(F.col("r.invId")).alias("inv_id")))
    pays = _exploded(requests.where(F.col("payments").isNotNull()), "payments", "p")
    pay_type = F.coalesce(F.nullif(strip_ws("p.type"), F.lit("")), F.nullif(strip_ws("p.payType"), F.lit("")),
                          F.lit("Cash"))
    payments = (pays.select("seq", "position", pay_type.alias("pay_type"),
                            sale_num("p.amount", MONEY).alias("amount"))
                .where(F.col("amount") > 0))
    n_lines = _count_where("rows", lambda r: ~is_blank(r["itemName"]))
    n_pays = _count_where("payments", lambda p: sale_num(p["amount"], MONEY) > 0)
    tot = "totals."
    headers = requests.select(
        "seq", "received_at",
        _text(F.col("invoiceNo")).alias("invoice_no"),
        _text(F.col("invoiceDate")).alias("invoice_date_text"),
        iso_date("invoiceDate").alias("invoice_date"),
        _text(F.col("customerType"), "Retail").alias("customer_type"),
        _text(F.col("customerName"), "Cash").alias("customer_name"),
        _text(F.col("phone")).alias("phone"),
        _text(F.col("customerGstin")).alias("customer_gstin"),
        sale_num(tot + "grandTotal", MONEY).alias("subtotal"),
        _text(F.col(tot + "billDiscount")).alias("bill_discount"),
        sale_num(tot + "billDiscountValue", MONEY).alias("bill_discount_value"),
        sale_num(tot + "finalTotal", MONEY).alias("final_total"),
        truthy(F.col(tot + "roundOffEnabled")).alias("round_off_enabled"),
        sale_num(tot + "roundedFinalTotal", MONEY).alias("rounded_final_total"),
        sale_num(tot + "roundOffDiff", MONEY).alias("round_off_diff"),
        sale_num(tot + "received", MONEY).alias("received"),
        sale_num(tot + "balance", MONEY).alias("balance"),
        int_value(F.col("createdBy")).alias("created_by"),
        F.coalesce(F.size("rows"), F.lit(0)).cast("int").alias("rows_sent"),
        F.coalesce(n_lines, F.lit(0)).cast("int").alias("n_lines"),
        F.coalesce(n_pays, F.lit(0)).cast("int").alias("n_payments"),
        *[c for c in ("invoiceId", "id", "updatedBy") if c in requests.columns])
    return Documents(headers, lines, payments)


def parse_sale_requests(feed: DataFrame) -> Documents:
    """Typed new-sale documents from the raw feed."""
    return sale_documents(requests_of(feed, "sale"))


def purchase_documents(requests: DataFrame) -> Documents:
    """Purchase documents from parsed 'purchase' (or 'purchase_edit') requests.

    Money is cleaned of currency text. Bill type is GST unless exactly
    NON-GST; tax mode defaults to exclusive; the rounded total defaults to
    the grand total only when it was not sent. Lines need a name and qty > 0.
    """
    money = clean_currency
    rows = _exploded(requests.where(F.col("rows").isNotNull()), "rows", "r")
    lines = (rows.select("seq", "position",
                         strip_ws("r.itemName").alias("item_name"), _text(F.col("r.code")).alias("item_code"),
                         _text(F.col("r.hsn")).alias("hsn"), _text(F.col("r.batchNo")).alias("batch_no"),
                         iso_date("r.expDate").alias("exp_date"), _text(F.col("r.discount")).alias("discount"),
                         F.coalesce(money("r.mrp", MONEY), F.lit(0)).cast(MONEY).alias("mrp"),
                         F.coalesce(money("r.qty", QTY), F.lit(0)).cast(QTY).alias("qty"),
                         F.coalesce(money("r.freeQty", QTY), F.lit(0)).cast(QTY).alias("free_qty"),
                         F.coalesce(money("r.purchasePrice", MONEY), F.lit(0)).cast(MONEY).alias("purchase_price"),
                         F.coalesce(money("r.salePrice", MONEY), F.lit(0)).cast(MONEY).alias("sale_price"),
                         F.coalesce(money("r.tax", RATE), F.lit(0)).cast(RATE).alias("tax_pct"),
                         F.coalesce(money("r.amount", MONEY), F.lit(0)).cast(MONEY).alias("amount"))
             .where(F.coalesce(F.col("item_name"), F.lit("")) != "").where(F.col("qty") > 0))
    kept = _count_where("rows", lambda r: ~is_blank(r["itemName"])
                        & (F.coalesce(money(r["qty"], QTY), F.lit(0)) > 0))
    bill_type = _text(F.col("billType"))
    tot = "totals."
    grand = F.coalesce(money(tot + "grandTotal", MONEY), F.lit(0)).cast(MONEY)
    headers = requests.select(
        "seq", "received_at",
        F.coalesce(int_value(F.col("distributorId")), F.lit(0)).alias("distributor_id"),
        _text(F.col("billNo")).alias("bill_no"),
        _text(F.col("billDate")).alias("bill_date_text"),
        iso_date("billDate").alias("bill_date"), iso_date("dueDate").alias("due_date"),
        F.when(bill_type.isin("GST", "NON-GST"), bill_type).otherwise(F.lit("GST")).alias("bill_type"),
        F.coalesce(strip_ws("gstMode"), F.lit("exclusive")).alias("gst_mode"),
        F.coalesce(money(tot + "subTotal", MONEY), F.lit(0)).cast(MONEY).alias("sub_total"),
        F.coalesce(money(tot + "taxTotal", MONEY), F.lit(0)).cast(MONEY).alias("tax_total"),
        grand.alias("grand_total"),
        truthy(F.col(tot + "roundOffEnabled")).alias("round_off_enabled"),
        F.coalesce(money(tot + "roundOffDiff", MONEY), F.lit(0)).cast(MONEY).alias("round_off_diff"),
        F.coalesce(money(tot + "roundedGrandTotal", MONEY), grand).cast(MONEY).alias("rounded_grand_total"),
        F.coalesce(int_value(F.col("createdBy")), F.lit(0)).alias("created_by"),
        F.coalesce(F.size("rows"), F.lit(0)).cast("int").alias("rows_sent"),
        kept.alias("n_lines"),
        *[c for c in ("purchaseId", "updatedBy", "payments") if c in requests.columns])
    return Documents(headers, lines, None)


def parse_purchase_requests(feed: DataFrame) -> Documents:
    """Typed purchase documents from the raw feed."""
    return purchase_documents(requests_of(feed, "purchase"))
