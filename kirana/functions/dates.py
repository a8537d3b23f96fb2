"""Date expressions: the shop's week numbering, ISO parsing and dashboard periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.text import col_of, strip_ws


def shop_week(d: Column | str) -> Column:
    """Monday-based week of the year that stays inside the calendar year (0 to 53).

    With w the weekday of 1 January (Monday 0 ... Sunday 6), the week of d is
    floor((day_of_year(d) - 1 + w) / 7), plus 1 when w <= 3. This is not the
    ISO week: 2021-01-01 is week 0, 2024-12-30 week 53, 2026-01-01 week 1.
    """
    d = col_of(d)
    w = F.weekday(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) - 1 + w) / 7) + F.when(w <= 3, 1).otherwise(0)).cast("int")


def iso_date(c: Column | str) -> Column:
    """An ISO yyyy-mm-dd date from text after trimming; NULL when malformed."""
    text = strip_ws(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def in_period(d: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """Inclusive date-range test; an open end does not filter."""
    d = col_of(d)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return cond


def period_rows(as_of: dt.date, custom: tuple[object, object] | None = None
                ) -> list[tuple[str, dt.date, dt.date]]:
    """The dashboard's periods as (period, start, end), at most five.

    today, yesterday, the last 7 and last 30 days (both including today), and
    an optional custom range kept only when both ends are dates in order.
    """
    rows = [
        ("today", as_of, as_of),
        ("yesterday", as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=1)),
        ("last7", as_of - dt.timedelta(days=6), as_of),
        ("last30", as_of - dt.timedelta(days=29), as_of),
    ]
    if custom is not None:
        start, end = (_as_date(v) for v in custom)
        if start is not None and end is not None and start <= end:
            rows.append(("custom", start, end))
    return rows


def dashboard_periods(spark: SparkSession, as_of: dt.date,
                      custom: tuple[object, object] | None = None) -> DataFrame:
    """The dashboard's periods as a small table (period, start_date, end_date)."""
    return spark.createDataFrame(period_rows(as_of, custom),
                                 "period string, start_date date, end_date date")


def _as_date(value: object) -> dt.date | None:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError:
            return None
    return None
