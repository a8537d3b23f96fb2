"""The owner's dashboard as of a date, every panel in one table.

Each panel is its own DataFrame (they share the scans Spark reuses within a
job); the snapshot stacks them as (panel, position, row) with the row as
JSON, ready to be written as one JSON report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.plans import purchases, sales, stock
from kirana.sources.tables import ShopTables


def dashboard_panels(t: ShopTables, as_of: dt.date, custom=None) -> dict[str, DataFrame]:
    """The dashboard's panels by name."""
    return {
        "sales_period_totals": sales.sales_period_totals(t, as_of, custom),
        "purchase_period_totals": purchases.purchase_period_totals(t, as_of, custom),
        "sales_by_payment_mode": sales.sales_by_payment_mode(t, as_of, custom),
        "stock_valuation": stock.stock_valuation(t, as_of),
        "expiring_stock": stock.expiring_stock(t, as_of),
        "expired_stock": stock.expired_stock(t, as_of),
        "low_stock": stock.low_stock(t),
        "receivables": sales.receivables(t),
        "payables": purchases.payables(t),
    }


def dashboard_snapshot(t: ShopTables, as_of: dt.date, custom=None) -> DataFrame:
    """All panels stacked: panel, position (1-based, in the panel's order) and the row as JSON.

    Every panel is a small, bounded result (period rows or a top-k), so the
    positions are numbered within each panel's few rows.
    """
    out = None
    for name, df in dashboard_panels(t, as_of, custom).items():
        cols = df.columns
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*cols)).alias("row"),
                         F.monotonically_increasing_id().alias("_o"))
        out = rows if out is None else out.unionByName(rows)
    w = Window.partitionBy("panel").orderBy("_o")
    return out.withColumn("position", F.row_number().over(w).cast("int")).select("panel", "position", "row")
