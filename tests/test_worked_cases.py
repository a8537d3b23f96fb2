"""Hand-worked cases of the shop's rules, each on a few rows built here."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

from kirana.functions.dates import shop_week
from kirana.functions.money import clean_currency, leading_number
from kirana.plans import intake, sales
from kirana.sources.requests import parse_sale_requests
from tests.helpers import feed, rows, shop

DAY = "2026-06-01"


def _sale_lines(amount, rate, flag=1, lid=1):
    return {"id": lid, "invoice_id": 1, "item_name": "Item", "item_code": "C1", "hsn": "1001", "batch_no": "",
            "qty": 1, "price": amount, "amount": amount, "tax": rate, "gst_flag": flag, "mrp": amount, "discount": ""}


def _invoice(**kw):
    base = {"id": 1, "invoice_no": "1", "invoice_date": DAY, "customer_type": "Retail", "customer_name": "A",
            "phone": "9876543210", "subtotal": 0, "bill_discount": "", "bill_discount_value": 0, "final_total": 0,
            "round_off_enabled": 0, "rounded_final_total": 0, "round_off_diff": 0, "received": 0, "balance": 0,
            "created_at": DAY + "T10:00:00"}
    base.update(kw)
    return base


def test_currency_text(spark):
    df = spark.createDataFrame([("Rs. 1,200.50",), ("-5",), ("₹-5",), ("rs. 50",), ("1.2.3",), ("n/a",)], "v string")
    got = [r[0] for r in df.select(clean_currency("v")).collect()]
    assert got == [D("1200.50"), D("-5.00"), D("5.00"), D("0.50"), D("0.00"), D("0.00")]
    lead = [r[0] for r in df.select(leading_number("v")).collect()]
    assert lead == [D("0.00"), D("-5.00"), D("0.00"), D("0.00"), D("1.20"), D("0.00")]


def test_shop_week_is_not_iso(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),), (dt.date(2026, 1, 1),)], "d date")
    assert [r[0] for r in df.select(shop_week("d")).collect()] == [0, 53, 1]


def _sale_body(name="Asha", phone="9876543210", number="100", rows_=1):
    # A made-up sale request; the customer and phone are invented for the test.
    return json.dumps({"invoiceNo": number, "invoiceDate": "2027-01-01", "customerName": name, "phone": phone,
                       "createdBy": 1, "rows": [{"itemName": "Item", "code": "C1", "qty": 1, "price": 10,
                                                 "amount": 10}] * rows_,
                       "payments": [{"type": "UPI", "amount": 10}, {"amount": 0}],
                       "totals": {"grandTotal": "10", "received": 10, "balance": 0}})


def test_sale_validation_phone_rules(spark):
    # Made-up customers and phones for the test.
    f = feed(spark, [(1, "sale", _sale_body(phone="98765-43210")), (2, "sale", _sale_body(phone="+91 9876543210")),
                     (3, "sale", _sale_body(phone="abc")), (4, "sale", _sale_body(name="CASH SALE")),
                     (5, "sale", _sale_body(rows_=0)), (6, "sale", _sale_body(phone=""))])
    got = {r["seq"]: r["reason"] for r in rows(intake.validate_sales(parse_sale_requests(f).headers))}
    assert got == {1: None, 2: "phone_digits", 3: None, 4: "name_required", 5: "missing_fields",
                   6: "phone_required"}


def test_next_invoice_number(spark):
    t = shop(spark, invoices=[_invoice(id=1, invoice_no="9"), _invoice(id=2, invoice_no="10"),
                              _invoice(id=3, invoice_no="INV-99")])
    assert rows(intake.next_invoice_no(t)) == [{"next_invoice_no": 11}]
    assert rows(intake.next_invoice_no(shop(spark, invoices=[]))) == [{"next_invoice_no": 2842}]


def test_sales_summary_is_zero_on_empty_period(spark):
    t = shop(spark, invoices=[_invoice()])
    r = rows(sales.sales_summary(t, dt.date(2030, 1, 1), dt.date(2030, 1, 31)))[0]
    assert r == {"bills": 0, "revenue": D("0.00"), "avg_bill": D("0.00"), "received": D("0.00"), "due": D("0.00"),
                 "customers": 0, "units": D("0.000"), "items": 0}
