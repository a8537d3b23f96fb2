"""Jobs on published versions: reports and further changes go on from the last change."""

import datetime as dt

import pytest
from helpers import rows

from kirana import jobs
from kirana.sources.feed import read_feed
from kirana.sources.tables import load_tables, version_location


def publish(spark, job, location, root, feed_at):
    from pathlib import Path

    before = {p.name for p in Path(root).glob("manifests/*")}
    job(spark, location, publish_to=root, feed_at=feed_at)
    new, = {p.name for p in Path(root).glob("manifests/*")} - before
    return version_location(root, new)


@pytest.fixture()
def halves(spark, sf001, scratch):
    """The feed cut in two by seq, each half in a folder of its own."""
    feed = read_feed(spark, sf001)
    middle = feed.selectExpr("percentile(seq, 0.5)").first()[0]
    for name, part in (("early", feed.where(feed.seq <= middle)), ("late", feed.where(feed.seq > middle))):
        part.write.parquet(f"{scratch}/{name}/shop_feed.parquet")
    return f"{scratch}/early", f"{scratch}/late"


def test_two_feeds_one_after_the_other_equal_one(spark, sf001, scratch, halves):
    once = publish(spark, jobs.post_supplier_payments, sf001, f"{scratch}/once", sf001)
    first = publish(spark, jobs.post_supplier_payments, sf001, f"{scratch}/twice", halves[0])
    second = publish(spark, jobs.post_supplier_payments, first, f"{scratch}/twice", halves[1])
    columns = ("distributor_id", "purchase_id", "pay_date", "mode", "amount", "reference_no", "note")
    counts = [load_tables(spark, at).supplier_payments.groupBy(*columns).count() for at in (once, second)]
    assert counts[0].exceptAll(counts[1]).count() == counts[1].exceptAll(counts[0]).count() == 0
    stored = [load_tables(spark, at).supplier_payments.count() for at in (sf001, first, second)]
    assert stored[0] < stored[1] < stored[2]


def test_reports_see_the_last_change(spark, sf001, scratch):
    deleted = publish(spark, jobs.delete_invoices, sf001, scratch, sf001)
    left = load_tables(spark, deleted).invoices
    assert left.count() < load_tables(spark, sf001).invoices.count()
    always = (dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    assert {r["table"]: r["rows"] for r in rows(jobs.load_shop_tables(spark, deleted))}["invoices"] == left.count()
    daily = rows(jobs.sales_daily(spark, deleted, *always))
    assert len(daily) == left.select("invoice_date").distinct().count()
