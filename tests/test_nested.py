"""Nested outputs: card histories and whole documents keep their children in order."""

from __future__ import annotations

from decimal import Decimal as D

from kirana.plans import documents, loyalty
from tests.helpers import rows, shop


def test_card_history_links_stamps_by_exact_number(spark):
    # Made-up cards, phones and bills for the test.
    t = shop(spark,
             invoices=[{"id": 10, "invoice_no": "501", "invoice_date": "2026-05-01", "rounded_final_total": 250},
                       {"id": 11, "invoice_no": "502", "invoice_date": "2026-05-02", "rounded_final_total": 300}],
             loyalty_cards=[{"id": 1, "phone": "9000000001", "card_number": 1, "status": "redeemed",
                             "redeemed_invoice_no": "502", "customer_name": "R"},
                            {"id": 2, "phone": "9000000001", "card_number": 2, "status": "active",
                             "customer_name": "R"}],
             card_stamps=[{"id": 5, "card_id": 1, "stamp_no": 2, "invoice_no": "501 "},
                          {"id": 4, "card_id": 1, "stamp_no": 1, "invoice_no": "501", "stamped_by": 3}])
    got = {r["card_id"]: r for r in rows(loyalty.loyalty_card_history(t))}
    assert [s["stamp_no"] for s in got[1]["stamps"]] == [1, 2]
    assert got[1]["stamps"][0]["invoice_id"] == 10 and got[1]["stamps"][0]["invoice_total"] == D("250.00")
    assert got[1]["stamps"][1]["invoice_id"] is None
    assert got[1]["redeemed_invoice_id"] == 11
    assert got[2]["stamps"] == []
    assert [r["card_number"] for r in rows(loyalty.loyalty_card_history(t))] == [2, 1]


def test_documents_nest_children_in_id_order(spark):
    t = shop(spark,
             invoices=[{"id": 1, "invoice_no": "1"}, {"id": 2, "invoice_no": "2"}],
             invoice_lines=[{"id": 7, "invoice_id": 1, "item_name": "B"}, {"id": 3, "invoice_id": 1, "item_name": "A"}],
             invoice_tenders=[{"id": 9, "invoice_id": 1, "pay_type": "UPI", "amount": 5}],
             purchase_bills=[{"id": 4, "bill_no": "X"}],
             supplier_payments=[{"id": 2, "purchase_id": 4, "pay_date": "2026-02-01", "amount": 1},
                                {"id": 1, "purchase_id": 4, "pay_date": "2026-03-01", "amount": 2},
                                {"id": 3, "purchase_id": None, "pay_date": "2026-01-01", "amount": 3}])
    inv = {r["invoice_id"]: r for r in rows(documents.invoice_documents(t))}
    assert [line["id"] for line in inv[1]["lines"]] == [3, 7]
    assert inv[2]["lines"] == [] and inv[2]["payments"] == []
    bill = rows(documents.purchase_documents(t))[0]
    assert [p["id"] for p in bill["payments"]] == [2, 1]
