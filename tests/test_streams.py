"""Each stream equals its batch counterpart, across a stop and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json

from helpers import feed, shop
from pyspark.sql import functions as F
from kirana.sources.feed import feed_status, read_feed
from kirana.sources.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from kirana.sources.tables import load_tables
from kirana.streaming import current_sales, feed_ingest, loyalty_cards, sales_totals, stock_levels
from kirana.streaming.common import stream_folder


def _split(df, path, column, cut):
    """Write rows before ``cut`` and from ``cut`` on as two drops into a source folder."""
    df.where(F.col(column) < cut).coalesce(1).write.parquet(f"{path}/part1")
    return lambda: df.where(F.col(column) >= cut).coalesce(1).write.parquet(f"{path}/part2")


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sales_totals_stream_equals_batch(spark, sf001, scratch):
    invoices = load_tables(spark, sf001).invoices
    second = _split(invoices, f"{scratch}/src", "created_at", "2026-01-01")
    stream = stream_folder(spark, f"{scratch}/src/*", TABLE_SCHEMAS["invoices"], max_files=1)
    sales_totals.run_sales_totals(stream, f"{scratch}/sink", f"{scratch}/ck")
    second()
    stream = stream_folder(spark, f"{scratch}/src/*", TABLE_SCHEMAS["invoices"], max_files=1)
    sales_totals.run_sales_totals(stream, f"{scratch}/sink", f"{scratch}/ck")
    got = sales_totals.read_sales_totals(spark, f"{scratch}/sink")
    assert _bag(got) == _bag(sales_totals.hourly_totals(invoices))


def test_stock_levels_stream_equals_batch(spark, sf001, scratch):
    movements = stock_levels.stock_movements(load_tables(spark, sf001))
    # Every other movement comes late.
    movements = movements.withColumn("late", F.col("line_id") % 2)
    second = _split(movements, f"{scratch}/src", "late", 1)
    for _ in range(2):
        stream = stream_folder(spark, f"{scratch}/src/*", stock_levels.MOVEMENT, max_files=1)
        stock_levels.run_stock_levels(stream, f"{scratch}/sink", f"{scratch}/ck")
        if second:
            second()
            second = None
    got = stock_levels.read_stock_levels(spark, f"{scratch}/sink")
    want = stock_levels.stock_levels_batch(movements)
    assert _bag(got) == _bag(want)
    assert got.where(F.col("qty") < 0).count() == 0


def test_current_sales_whatever_the_cut_and_order(spark, scratch):
    def sale(no, date, total, **more):
        return json.dumps({"invoiceNo": no, "invoiceDate": date, "customerName": "Asha", "phone": "9876543210", "rows": [{"itemName": "x"}],
                           "totals": {"roundedFinalTotal": total}, **more})

    t = shop(spark, invoices=[{"id": i, "invoice_no": f"X-{i}", "invoice_date": "2026-12-31", "rounded_final_total": 100} for i in (1, 2, 3)])
    # Made-up requests: a freed number is taken again, a bill is re-dated, edited after its deletion, and deleted twice.
    requests = [(1, "sale", sale("X-1", "2027-01-01", 5)), (2, "sale_edit", sale("Y", "2027-01-01", 100, invoiceId=1)),
                (3, "sale", sale("X-1", "2027-01-01", 7)), (4, "invoice_delete", '{"id": 2}'), (5, "sale", sale("X-2", "bad date", 11)),
                (6, "sale_edit", sale("X-2", "2027-01-02", 1, invoiceId=2)), (7, "invoice_delete", '{"id": 2}'),
                (8, "sale", sale("7", "2027-01-02", 2)), (9, "sale", sale("7", "2027-01-02", 3)), (10, "sale", sale("X-1", "2027-01-03", 9))]
    expected = [(None, 1, 11), (dt.date(2026, 12, 31), 1, 100), (dt.date(2027, 1, 1), 2, 107), (dt.date(2027, 1, 2), 2, 5)]
    for name, drops in {"whole": [requests], "cut": [requests[5:] + requests[:1], requests[3:5], requests[:4]]}.items():
        for i, drop in enumerate(drops):
            feed(spark, drop).coalesce(1).write.parquet(f"{scratch}/{name}/src/part{i}")
            stream = stream_folder(spark, f"{scratch}/{name}/src/*", FEED_SCHEMA)
            current_sales.run_current_sales(t, stream, f"{scratch}/{name}/sink", f"{scratch}/{name}/ck")
        assert [tuple(r) for r in current_sales.read_current_sales(t, f"{scratch}/{name}/sink").collect()] == expected


def test_feed_ingest_stream_exactly_once(spark, sf001, scratch):
    feed = read_feed(spark, sf001)
    second = _split(feed, f"{scratch}/src", "seq", 250)
    # The first drop arrives twice: replayed files must not add rows.
    feed.where(F.col("seq") < 250).coalesce(1).write.parquet(f"{scratch}/src/part1-again")
    for _ in range(2):
        stream = stream_folder(spark, f"{scratch}/src/*", FEED_SCHEMA, max_files=1)
        feed_ingest.run_feed_ingest(stream, f"{scratch}/out", f"{scratch}/ck")
        if second:
            second()
            second = None
    got = feed_ingest.read_feed_status(spark, f"{scratch}/out")
    want = feed_status(feed).select("seq", "received_at", "kind", "parsed")
    assert _bag(got) == _bag(want)
    parsed = spark.read.parquet(f"{scratch}/out/requests").count()
    assert parsed == want.where("parsed").count()
