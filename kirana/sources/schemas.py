"""Declared schemas of the stored shop tables and the request feed.

Money is decimal(14,2) rupees, quantities decimal(12,3), tax rates
decimal(5,2) percent; timestamps are shop-local wall clock without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
QTY = T.DecimalType(12, 3)
RATE = T.DecimalType(5, 2)
SUM_MONEY = T.DecimalType(18, 2)
SUM_QTY = T.DecimalType(18, 3)
COST = T.DecimalType(18, 6)
PCT = T.DecimalType(9, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, I, D, TS = T.LongType(), T.StringType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("id", L), ("name", S), ("code", S), ("hsn", S), ("category", S), ("mrp", MONEY),
        ("sale_price", MONEY), ("pack_size", QTY), ("bag_sale_price", MONEY),
        ("purchase_price", MONEY), ("tax_pct", RATE), ("is_primary", I),
        ("created_at", TS), ("updated_at", TS)),
    "distributors": _schema(
        ("id", L), ("name", S), ("gstin", S), ("phone", S), ("created_at", TS)),
    "invoices": _schema(
        ("id", L), ("invoice_no", S), ("invoice_date", D), ("customer_type", S),
        ("customer_name", S), ("phone", S), ("customer_gstin", S), ("subtotal", MONEY),
        ("bill_discount", S), ("bill_discount_value", MONEY), ("final_total", MONEY),
        ("round_off_enabled", I), ("rounded_final_total", MONEY), ("round_off_diff", MONEY),
        ("received", MONEY), ("balance", MONEY), ("created_by", L), ("updated_by", L),
        ("created_at", TS), ("updated_at", TS)),
    "invoice_lines": _schema(
        ("id", L), ("invoice_id", L), ("item_id", L), ("item_name", S), ("item_code", S),
        ("hsn", S), ("batch_no", S), ("exp_date", D), ("mrp", MONEY), ("qty", QTY),
        ("price", MONEY), ("discount", S), ("tax", RATE), ("amount", MONEY), ("gst_flag", I)),
    "invoice_tenders": _schema(
        ("id", L), ("invoice_id", L), ("pay_type", S), ("amount", MONEY)),
    "purchase_bills": _schema(
        ("id", L), ("distributor_id", L), ("distributor_name", S), ("distributor_gstin", S),
        ("bill_no", S), ("bill_date", D), ("due_date", D), ("sub_total", MONEY),
        ("tax_total", MONEY), ("grand_total", MONEY), ("round_off_enabled", I),
        ("round_off_diff", MONEY), ("rounded_grand_total", MONEY), ("bill_type", S),
        ("gst_mode", S), ("created_by", L), ("updated_by", L), ("created_at", TS),
        ("updated_at", TS)),
    "purchase_lines": _schema(
        ("id", L), ("purchase_id", L), ("item_id", L), ("item_name", S), ("item_code", S),
        ("hsn", S), ("batch_no", S), ("exp_date", D), ("mrp", MONEY), ("qty", QTY),
        ("free_qty", QTY), ("purchase_price", MONEY), ("sale_price", MONEY), ("discount", S),
        ("tax_pct", RATE), ("amount", MONEY), ("gst_flag", I)),
    "supplier_payments": _schema(
        ("id", L), ("distributor_id", L), ("purchase_id", L), ("pay_date", D), ("mode", S),
        ("amount", MONEY), ("reference_no", S), ("note", S), ("created_at", TS)),
    "stock_batches": _schema(
        ("id", L), ("item_id", L), ("purchase_bill_id", L), ("batch_no", S), ("exp_date", D),
        ("mrp", MONEY), ("purchase_price", MONEY), ("sale_price", MONEY), ("tax_pct", RATE),
        ("gst_flag", I), ("initial_qty", QTY), ("current_qty", QTY), ("created_by", L),
        ("updated_by", L), ("created_at", TS), ("updated_at", TS)),
    "loyalty_cards": _schema(
        ("id", L), ("customer_name", S), ("phone", S), ("card_number", I), ("status", S),
        ("completed_at", TS), ("redeemed_at", TS), ("redeemed_invoice_id", L),
        ("redeemed_invoice_no", S), ("created_by", L), ("created_at", TS), ("updated_at", TS)),
    "card_stamps": _schema(
        ("id", L), ("card_id", L), ("stamp_no", I), ("invoice_id", L), ("invoice_no", S),
        ("invoice_amount", MONEY), ("stamped_by", L), ("created_at", TS)),
}

FEED_SCHEMA = _schema(("seq", L), ("received_at", TS), ("kind", S), ("body", S))

STORED_TABLES = tuple(TABLE_SCHEMAS)

# Columns that older files may lack; they read as NULL.
LEGACY_OPTIONAL = {
    "invoice_lines": ("item_id", "item_code", "gst_flag"),
    "purchase_lines": ("item_id", "gst_flag", "free_qty"),
}
