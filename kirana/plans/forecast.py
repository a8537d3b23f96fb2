"""Weekly sales forecasts from the whole history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.plans.stock_history import line_products
from kirana.sources.tables import ShopTables

RECENT, GROWTH, YEAR, BLOCK = 13, 26, 52, 4  # weeks


def forecast_block(sold: DataFrame, start: dt.date, known: bool) -> DataFrame:
    """Forecast the four weeks from ``start`` for products sold in the 13 weeks before: week_start, item_id, forecast, sold.

    One half of a forecast is the product's weekly mean. The other is its share of what the shop sold
    times what the shop sold in the same four weeks a year earlier, raised by its growth since: seasons
    such as festivals move most products together, and one product's own history is too noisy to show them. Without
    a year of history the mean stands alone. Only sales dated before the block are used.
    """
    week = F.floor(F.datediff("day", F.lit(start)) / 7)
    weeks = sold.select("item_id", week.alias("week"), "qty")
    past = weeks.where("week < 0")

    def total(first: int, last: int):
        return F.sum(F.when(F.col("week").between(first, last), F.col("qty"))).cast("double")

    shop = past.agg(total(-RECENT, -1).alias("recent"), total(-GROWTH, -1).alias("now"),
                    total(-GROWTH - YEAR, -1 - YEAR).alias("then"), total(-YEAR, BLOCK - 1 - YEAR).alias("season"))
    mean = F.col("own") / RECENT
    seasonal = F.try_divide(F.col("own"), F.col("recent")) * F.col("season") / BLOCK * F.try_divide(F.col("now"), F.col("then"))
    products = (past.where(F.col("week") >= -RECENT).groupBy("item_id").agg(F.sum("qty").cast("double").alias("own")).crossJoin(shop)
                .select("item_id", ((mean + F.coalesce(seasonal, mean)) / 2).alias("forecast"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BLOCK - 1).cast("long"))).alias("week")))
    actual = weeks.where(F.col("week").between(0, BLOCK - 1)).groupBy("item_id", "week").agg(F.sum("qty").alias("sold"))
    found = F.coalesce("sold", F.lit(0)) if known else F.lit(None)
    return products.join(actual, ["item_id", "week"], "left").select(
        F.date_add(F.lit(start), (F.col("week") * 7).cast("int")).alias("week_start"), "item_id", "forecast",
        found.cast("decimal(18,3)").alias("sold"))


def demand_forecast(t: ShopTables, test_start: dt.date, start: dt.date) -> DataFrame:
    """Forecasts of the four weeks from ``start``, and of those from ``test_start`` beside what was sold."""
    days = t.invoices.select(F.col("id").alias("invoice_id"), F.col("invoice_date").alias("day"))
    sold = (line_products(t, t.invoice_lines.where("qty > 0")).join(days, "invoice_id").groupBy("item_id", "day")
            .agg(F.sum("qty").alias("qty")))
    return forecast_block(sold, test_start, True).unionByName(forecast_block(sold, start, False))
