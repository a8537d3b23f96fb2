"""Shared pieces of the change jobs: results, refusals, new ids and request reading."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.money import whole_number
from kirana.plans.common import attach_scalar

# Payment modes the till accepts for later payments, exactly as typed.
PAY_MODES = ["Cash", "UPI", "Card", "Bank", "Cheque", "Other"]


class ChangeResult(NamedTuple):
    """What a change job produces.

    ``summary`` is the job's report, ``tables`` the new versions of the
    stored tables it changed (publish them together with
    :func:`kirana.sources.sinks.publish_version`), and ``refused`` one row
    per refused request with its reason. ``appended`` names the tables whose
    new version is the old one plus some rows, with just those rows, so a
    publisher can add files instead of rewriting the table. ``moves`` lists what
    the change does to stock batches (see :mod:`kirana.plans.stock_ledger`), for runs that apply several kinds
    of requests in one order.
    """
    summary: DataFrame
    tables: dict[str, DataFrame]
    refused: DataFrame
    appended: dict[str, DataFrame] | None = None
    moves: DataFrame | None = None


def refusals(verdicts: DataFrame, kind: str) -> DataFrame:
    """seq, kind and reason of the refused requests of a verdict table."""
    return (verdicts.where(~F.col("accepted"))
            .select("seq", F.lit(kind).alias("kind"), "reason"))


def new_ids(df: DataFrame, existing: DataFrame, order_col: str = "seq", tie_col: str | None = None,
            name: str = "id", among: DataFrame | None = None) -> DataFrame:
    """Ids for new rows above the largest stored id, increasing in (``order_col``, ``tie_col``).

    A row made from one request gets stored max + seq. A child row (a line or
    payment at ``tie_col`` position) gets stored max + (seq − first seq) × span + position + 1, where the
    span is one more than the largest position. Both are read from the new rows themselves, so ids stay
    small however large request numbers are; ``among`` is a table that holds these rows and is cheaper to read.
    Ids are unique and ordered without numbering rows in one global window;
    they are not dense, which the stored tables do not require.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    out, order = attach_scalar(df, top), F.col(order_col).cast("long")
    if tie_col is None:
        return out.withColumn(name, (F.col("_base") + order).cast("bigint")).drop("_base")
    position = F.coalesce(F.col(tie_col).cast("long"), F.lit(0))
    reach = (df if among is None else among).agg(F.struct(F.min(order).alias("first"), (F.max(position) + 1).alias("span")).alias("_reach"))
    offset = (order - F.col("_reach.first")) * F.col("_reach.span") + position + 1
    return attach_scalar(out, reach).withColumn(name, (F.col("_base") + offset).cast("bigint")).drop("_base", "_reach")


def ordinal_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """1-based ordinal of each row within its key (small groups such as the lines of a request)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def positive_int(c: Column) -> Column:
    """An id sent as number or text when it is a whole number above 0, else NULL."""
    v = whole_number(c)
    return F.when(v > 0, v)
