"""Requests numbered far apart: the rows made from them still get ids above the stored ones, each its own."""

import json

import pytest
from pyspark.sql import functions as F
from kirana.plans.feed_apply import apply_shop_feed
from tests.helpers import feed, shop

FIRST, SECOND = 3, 4_000_000_000_000_000
SALE = {"invoiceDate": "2027-01-02", "customerName": "Asha Rao", "phone": "9000000001", "rows": [{"itemName": "A", "code": "C", "batchNo": "B", "qty": 1}] * 2,
        "payments": [{"type": "Cash", "amount": 5}] * 2, "totals": {"balance": 0}}  # made up for the test
BILL = {"distributorId": 4, "billDate": "2027-01-02", "createdBy": 2, "updatedBy": 2, "payments": [{"type": "Cash", "amount": 5}] * 2,
        "rows": [{"itemName": "A", "code": "C", "batchNo": "N", "qty": 1, "purchasePrice": 10}] * 2}


def ids(spark, job, kind, first, second, *names):
    """The ids that the rows of ``names`` have after two requests."""
    t = shop(spark, products=[{"id": 5, "code": "C", "name": "A"}], distributors=[{"id": 4, "name": "D"}],
             invoices=[{"id": n, "invoice_no": f"{n}"} for n in (1, 2)], loyalty_cards=[
                 {"id": n, "phone": f"{n}", "card_number": 1, "status": "active"} for n in (1, 2)],
             purchase_bills=[{"id": n, "distributor_id": 4, "bill_no": f"{n}"} for n in (1, 2)])
    requests = feed(spark, [(1, kind, json.dumps(first)), (2, kind, json.dumps(second))])
    requests = requests.withColumn("seq", F.when(F.col("seq") == 1, FIRST).otherwise(SECOND).cast("long"))
    tables = job(t, requests).tables
    return [[r.id for r in tables[name].select("id").collect()] for name in names]


def test_whole_feed_gives_every_new_row_an_id(spark, scratch):
    t = shop(spark, products=[{"id": 5, "code": "C", "name": "A"}], distributors=[{"id": 4, "name": "D"}])
    receipt = {"itemId": 5, "batchNo": "M", "qty": 3, "userId": 1}
    requests = feed(spark, [(1, "purchase", json.dumps(BILL | {"billNo": "8"})), (2, "stock_receipt", json.dumps(receipt)),
                            (3, "sale", json.dumps(SALE | {"invoiceNo": "8"}))])
    report, _, tables, _ = apply_shop_feed(t, requests.withColumn("seq", F.col("seq") * SECOND), scratch)
    assert report.where("applied").count() == 3
    for name, n in {"purchase_lines": 2, "stock_batches": 2, "invoice_lines": 2, "invoice_tenders": 2}.items():
        found = {r.id for r in tables[name].select("id").collect()}
        assert len(found) == n and None not in found
