"""Plan checks: filters reach the scan, reports stay in the JVM, no unbounded nested loops."""

from __future__ import annotations

import pytest

from kirana import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sales_daily", "profit_summary", "gstr1_register", "purchase_register",
                                  "stock_listing", "item_sales_history", "receivables", "payables",
                                  "sales_by_payment_mode", "gst_returns_by_month"])
def test_reports_have_no_python_and_no_nested_loops(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_period_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.sales_daily(spark, sf001))
    assert "PushedFilters" in plan and "invoice_date" in plan.split("PushedFilters")[1][:300]


def test_search_broadcasts_only_the_terms(spark, sf001):
    plan = _plan(jobs.search_products(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan
    assert "CartesianProduct" not in plan
