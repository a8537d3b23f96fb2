"""Building blocks shared by the report plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.dates import in_period
from kirana.functions.text import strip_ws
from kirana.sources.tables import ShopTables


# Sale lines that one task joins or sums by bill, so that its memory stays the same however many lines there are.
LINES_PER_TASK = 500_000


def dealt_by_bill(t: ShopTables, rows: DataFrame) -> DataFrame:
    """``rows`` dealt by invoice_id to as many tasks as the table of sale lines is large; a small table stays as it is."""
    tasks = t.sale_line_count // LINES_PER_TASK
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, int(t.spark.conf.get("spark.sql.shuffle.partitions"))), "invoice_id")


def sale_lines_in_period(t: ShopTables, start: dt.date | None, end: dt.date | None,
                         header_cols: tuple[str, ...] = ("invoice_date",)) -> DataFrame:
    """Sale lines whose invoice is dated in the period, with some header columns.

    Lines without a stored invoice are left out. The date filter sits on the
    header scan, so it reaches Parquet as a pushed filter. Lines and headers meet in as many tasks
    as the table is large, since a task sorts all that it joins.
    """
    heads = t.invoices.where(in_period("invoice_date", start, end)) \
        .select(F.col("id").alias("invoice_id"), *header_cols)
    return dealt_by_bill(t, t.invoice_lines).join(dealt_by_bill(t, heads), "invoice_id", "inner")


def purchase_lines_in_period(t: ShopTables, start: dt.date | None, end: dt.date | None,
                             header_cols: tuple[str, ...] = ("bill_date",)) -> DataFrame:
    """Purchase lines whose bill is dated in the period, with some header columns."""
    heads = t.purchase_bills.where(in_period("bill_date", start, end)) \
        .select(F.col("id").alias("purchase_id"), *header_cols)
    return t.purchase_lines.join(heads, "purchase_id", "inner")


def summed_by_bill(t: ShopTables, lines: DataFrame, keys: list[str], *sums: Column) -> DataFrame:
    """Sale lines summed per bill and ``keys``: the number of bills that a key is on is then its number of rows.

    Counting distinct bills directly keeps every bill of every key in the memory of a fixed number of tasks. Here
    the lines are dealt by bill to as many tasks as the table is large.
    """
    return dealt_by_bill(t, lines).groupBy("invoice_id", *keys).agg(*sums)


def by_sorting(rows: DataFrame) -> DataFrame:
    """``rows``, to be joined by sorting both sides, for stored tables and requests that are matched by key.

    Left alone, Spark judges rows by their compressed files and may gather millions of them
    in the driver's memory, to send them to every task.
    """
    return rows.hint("merge")


def searches_met(conditions: list[Column]) -> Column:
    """One row for each condition that holds, with its number from 1, so many searches read their rows once."""
    return F.explode(F.array_compact(F.array(*[F.when(met, F.lit(n)) for n, met in enumerate(conditions, 1)])))


def money_sum(c: Column | str, alias: str, dtype: str = "decimal(18,2)") -> Column:
    """Sum of a money column, 0 when there is nothing to add."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype).alias(alias)


def qty_sum(c: Column | str, alias: str) -> Column:
    return money_sum(c, alias, "decimal(18,3)")


def ratio_pct(num: Column, den: Column) -> Column:
    """num / den × 100 to two places, 0 unless den is positive."""
    return F.when(den > 0, F.round(num * 100 / den, 2)).otherwise(F.lit(0)).cast("decimal(9,2)")


def mean_2dp(c: str) -> Column:
    """Unweighted mean of a money column, half up to two places."""
    return F.round(F.sum(c) / F.count(c), 2).cast("decimal(18,2)")


def trimmed_name_groups(lines: DataFrame, code: str = "item_code", name: str = "item_name") -> DataFrame:
    """Trim the (code, name) grouping keys and drop lines without a name."""
    return (lines.withColumn(code, strip_ws(code)).withColumn(name, strip_ws(name))
            .where(F.col(name).isNotNull() & (F.col(name) != "")))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery: Spark evaluates the aggregate once
    and inlines the value, so no join is planned and nothing grows with the
    data.
    """
    out = df
    for name in one_row.columns:
        out = out.withColumn(name, one_row.select(name).scalar())
    return out


def period_labels(d: Column, periods: list[tuple[str, dt.date, dt.date]]) -> Column:
    """The names of the periods (from a short fixed list) that contain date ``d``."""
    tagged = F.array(*[F.when((d >= F.lit(lo)) & (d <= F.lit(hi)), F.lit(name))
                       for name, lo, hi in periods])
    return F.filter(tagged, lambda x: x.isNotNull())
