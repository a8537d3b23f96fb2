"""The audit finds made-up broken rows of every rule, and the report pack reads back as its reports."""

from __future__ import annotations

from kirana import jobs
from kirana.plans.table_audit import audit_shop_tables
from tests.helpers import rows, shop


def test_every_rule_finds_its_broken_rows(spark, scratch):
    t = shop(
        spark,
        products=[{"id": 1, "code": "A"}, {"id": 2, "code": " A "}, {"id": 3, "code": "a"}, {"id": 4}, {"id": 5}],
        invoices=[{"id": 1, "invoice_no": "7"}, {"id": 2, "invoice_no": "7"}, {"id": 3, "invoice_no": "8"}],
        invoice_lines=[{"id": 1, "invoice_id": 1, "item_code": "A "}, {"id": 2, "invoice_id": 9, "item_id": 1, "item_code": "A"},
                       {"id": 3, "invoice_id": 1, "item_code": "Z"}, {"id": 4}],
        purchase_bills=[{"id": 1, "distributor_id": 1, "bill_no": "B"}, {"id": 2, "distributor_id": 1, "bill_no": "B"},
                        {"id": 3, "distributor_id": 2, "bill_no": "B"}],
        purchase_lines=[{"id": 1, "purchase_id": 1}, {"id": 2, "purchase_id": 8}],
        supplier_payments=[{"id": 1, "distributor_id": 1}, {"id": 2, "distributor_id": 1, "purchase_id": 1},
                           {"id": 3, "distributor_id": 2, "purchase_id": 1}],
        stock_batches=[{"id": 1, "item_id": 1, "batch_no": "X", "initial_qty": 5, "current_qty": 5},
                       {"id": 2, "item_id": 1, "batch_no": "X", "initial_qty": 5, "current_qty": 6},
                       {"id": 3, "item_id": 2, "batch_no": "X", "initial_qty": 5, "current_qty": -1}],
        loyalty_cards=[{"id": 1, "phone": "1", "status": "active"}, {"id": 2, "phone": "2", "status": "active"},
                       {"id": 3, "phone": "3", "status": "completed"}, {"id": 4, "phone": "4", "status": "active"},
                       {"id": 5, "phone": "4", "status": "active"}, {"id": 6, "phone": "1", "status": "redeemed"}],
        card_stamps=[{"id": 1, "card_id": 1, "stamp_no": 1}, {"id": 2, "card_id": 2, "stamp_no": 2},
                     *[{"id": 10 + n, "card_id": 6, "stamp_no": n} for n in range(1, 6)]])
    counts = {r["rule"]: (r["checked"], r["violations"]) for r in rows(audit_shop_tables(t, f"{scratch}/broken"))}
    broken = {}
    for r in rows(spark.read.parquet(f"{scratch}/broken")):
        broken.setdefault(r["rule"], set()).add(r["id"])
    assert broken == {"product_code": {1, 2}, "invoice_no": {1, 2}, "sale_line": {2, 4}, "sale_item": {1}, "bill_no": {1, 2},
                      "purchase_line": {2}, "payment_bill": {3}, "stock_batch": {1, 2}, "stock_qty": {2, 3},
                      "card": {2, 3, 4, 5}}
    assert {rule: n for rule, (_, n) in counts.items()} == {rule: len(ids) for rule, ids in broken.items()}
    assert counts["card"][0] == 6


def test_report_pack_reads_back(spark, data_root, scratch):
    location = str(data_root / "sf0.001")
    manifest = {r["report"]: r["rows"] for r in rows(jobs.write_report_pack(spark, location, f"{scratch}/pack"))}
    assert set(manifest) == {job.__name__ for job in jobs.REPORT_PACK}
    for job in jobs.REPORT_PACK:
        report = job(spark, location)
        written = spark.read.schema(report.schema).json(f"{scratch}/pack/{job.__name__}")
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr), job.__name__
        assert written.count() == manifest[job.__name__]
