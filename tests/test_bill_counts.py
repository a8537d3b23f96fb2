"""Counting the bills of a key: dealt to more tasks as the table of sale lines grows, each bill counted once."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from kirana.plans import common, sales
from tests.helpers import rows, shop


def test_bills_are_counted_once_in_as_many_tasks_as_the_table_is_large(spark, monkeypatch):
    lines = [{"id": n, "invoice_id": n % 20, "item_code": "C", "item_name": "A", "qty": 1, "price": 10, "amount": 10} for n in range(40)]
    t = shop(spark, invoices=[{"id": n, "invoice_date": "2026-12-01"} for n in range(20)], invoice_lines=lines)
    monkeypatch.setattr(common, "LINES_PER_TASK", 1)
    summed = common.summed_by_bill(t, t.invoice_lines, ["item_code"], F.count("qty").alias("n"))
    assert summed.rdd.getNumPartitions() >= 40
    assert rows(sales.sales_top_items(t)) == [{"item_code": "C", "item_name": "A", "qty": D(40), "revenue": D(400), "invoices": 20,
                                               "avg_price": D(10)}]


def test_lines_meet_their_bills_in_as_many_tasks_as_the_table_is_large(spark, monkeypatch):
    t = shop(spark, invoices=[{"id": n, "invoice_date": "2026-12-01"} for n in range(20)],
             invoice_lines=[{"id": n, "invoice_id": n % 25} for n in range(50)])
    monkeypatch.setattr(common, "LINES_PER_TASK", 1)
    met = common.sale_lines_in_period(t, None, None)
    assert met.rdd.getNumPartitions() >= 50
    assert sorted(r.id for r in met.collect()) == [n for n in range(50) if n % 25 < 20]


def test_monthly_sales_deal_lines_and_bills_alike(spark, monkeypatch):
    t = shop(spark, invoices=[{"id": n, "invoice_date": "2026-12-01", "rounded_final_total": 2} for n in range(20)],
             invoice_lines=[{"id": n, "invoice_id": n % 25, "qty": 1} for n in range(50)])
    monkeypatch.setattr(common, "LINES_PER_TASK", 1)
    monthly = sales.sales_monthly(t)
    assert monthly._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") >= 3
    assert rows(monthly) == [{"month": "2026-12", "bills": 20, "total": D(40), "units": D(40)}]
