"""Change jobs: validation order, product rules, publishing versions and the whole feed."""

from __future__ import annotations

import os

import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from kirana import jobs
from kirana.plans import feed_apply, intake
from kirana.sources.feed import distinct_requests, quarantined, read_feed, write_request_tables
from kirana.sources.requests import parse_purchase_requests
from kirana.sources.sinks import open_version, publish_version
from kirana.sources.tables import current_paths, load_tables
from tests.helpers import feed, rows, shop


def _bill(seq_no, bill_no="B-1", dist=4, code="C1", user=2):
    return json.dumps({"distributorId": dist, "billNo": bill_no, "billDate": "2027-01-02", "createdBy": user,
                       "rows": [{"itemName": "Item", "code": code, "qty": 1, "purchasePrice": 10}]})


def test_purchase_validation_order_and_feed_duplicates(spark):
    t = shop(spark, products=[{"id": 5, "code": "C1", "name": "Item"}], distributors=[{"id": 4, "name": "D"}],
             purchase_bills=[{"id": 1, "distributor_id": 4, "bill_no": "OLD"}])
    f = feed(spark, [(1, "purchase", _bill(1, code="ZZ")), (2, "purchase", _bill(2)), (3, "purchase", _bill(3)),
                     (4, "purchase", _bill(4, bill_no="OLD")), (5, "purchase", _bill(5, dist=9, bill_no="X")),
                     (6, "purchase", _bill(6, bill_no="Y", user=0)), (7, "purchase", _bill(7, dist=0))])
    docs = parse_purchase_requests(f)
    got = {r["seq"]: r["reason"] for r in rows(intake.validate_purchases(t, docs.headers, docs.lines))}
    # seq 1 fails on its item, so seq 2 is the first clean claim of (4, B-1) and seq 3 repeats it.
    assert got == {1: "unknown_item", 2: None, 3: "duplicate_bill", 4: "duplicate_bill", 5: "unknown_distributor",
                   6: "user_required", 7: "distributor_required"}


def test_published_version_round_trip(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    changed = {"invoices": t.invoices.where(F.col("id") % 2 == 0)}
    version = publish_version(spark, changed, f"{scratch}/shop", current_paths(spark, sf001), version="v1")
    opened = open_version(spark, f"{scratch}/shop", version)
    assert opened.invoices.count() == changed["invoices"].count()
    assert opened.invoices.exceptAll(changed["invoices"]).count() == 0
    assert opened.products.count() == t.products.count()


def test_request_tables_hold_each_parsed_request_once(spark, sf001, scratch):
    raw = read_feed(spark, sf001)
    paths = write_request_tables(raw, f"{scratch}/requests")
    distinct = distinct_requests(raw)
    for kind in ("sale", "purchase", "card_stamp", "login"):
        table = spark.read.parquet(paths[kind])
        assert table.count() == table.select("seq").distinct().count()
    parsed = sum(spark.read.parquet(p).count() for k, p in paths.items() if k != "quarantine")
    quarantined = spark.read.parquet(paths["quarantine"]).count()
    assert parsed + quarantined == distinct.count()
    assert quarantined > 0


def test_whole_feed_counts_and_stock_never_negative(spark, data_root, scratch):
    location = str(data_root / "sf0.001")
    t = load_tables(spark, location)
    raw = read_feed(spark, location)
    report, refused, changed, layout = feed_apply.apply_shop_feed(t, raw, f"{scratch}/stage")
    assert sorted(r["seq"] for r in rows(report)) == sorted(r["seq"] for r in rows(distinct_requests(raw)))
    assert {r["seq"] for r in rows(refused.where("reason = 'invalid_json'"))} == {r["seq"] for r in rows(quarantined(raw))}
    stock = changed["stock_batches"]
    units = [df.agg(F.sum("current_qty")).first()[0] for df in (t.stock_batches, stock)]
    assert report.agg(F.sum("stock_change")).first()[0] == units[1] - units[0]
    assert stock.where(F.col("current_qty") < 0).count() == 0
    assert stock.count() == stock.select("item_id", "batch_no").distinct().count()
    # Sale lines only grew or were deleted from; the published version reads the same rows.
    version = publish_version(spark, changed, f"{scratch}/shop", current_paths(spark, location), layout=layout)
    opened = open_version(spark, f"{scratch}/shop", version)
    for name in ("invoices", "invoice_lines", "purchase_lines", "stock_batches"):
        assert opened.table(name).exceptAll(changed[name]).count() == 0
        assert opened.table(name).count() == changed[name].count()


def test_requests_after_the_deletion_of_their_document(spark):
    f = feed(spark, [(1, "sale_payment", '{"invoiceId": 7}'), (2, "invoice_delete", '{"id": "7"}'),
                     (3, "sale_payment", '{"invoiceId": 7}'), (4, "sale_edit", '{"id": 7}'),
                     (5, "purchase_edit", '{"purchaseId": 7}'), (6, "purchase_delete", '{"id": 7}'),
                     (7, "purchase_payment", '{"purchaseId": 7}'), (8, "purchase_payment", '{"distributorId": 1}')])
    assert {r["seq"] for r in rows(feed_apply.sent_after_deletion(feed_apply.named_documents(distinct_requests(f))))} == {3, 4, 7}


def test_published_feed_needs_no_other_folder(spark, data_root, scratch):
    location = str(data_root / "sf0.001")
    jobs.apply_shop_feed(spark, location, f"{scratch}/shop")
    version = os.listdir(f"{scratch}/shop/manifests")[0]
    files = [r["path"] for r in rows(spark.read.json(f"{scratch}/shop/manifests/{version}"))]
    assert all(path.startswith((f"{scratch}/shop/", location)) for path in files)
    assert open_version(spark, f"{scratch}/shop", version).loyalty_cards.where("id <= 0 OR created_at IS NULL").isEmpty()
