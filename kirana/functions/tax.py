"""GST arithmetic shared by the tax, profit and sales reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kirana.functions.text import col_of


def is_taxed(flag: Column | str, rate: Column | str) -> Column:
    """A line carries GST only when its flag is 1 and its rate is above 0."""
    return F.coalesce((col_of(flag) == 1) & (col_of(rate) > 0), F.lit(False))


def sale_taxable(amount: Column | str, rate: Column | str, flag: Column | str) -> Column:
    """Taxable value of a tax-inclusive sale amount, to the paisa (half up)."""
    amount, rate = col_of(amount), col_of(rate)
    return F.when(is_taxed(flag, rate),
                  F.round(amount * 100 / (rate + 100), 2)).otherwise(amount).cast("decimal(18,2)")


def half(tax: Column) -> Column:
    """One of the two equal GST halves (central or state), rounded half up."""
    return F.round(tax / 2, 2).cast("decimal(18,2)")


def purchase_tax_exact(amount: Column | str, rate: Column | str, flag: Column | str) -> Column:
    """Unrounded tax on a purchase amount taken as excluding tax (0 when untaxed)."""
    amount, rate = col_of(amount), col_of(rate)
    return F.when(is_taxed(flag, rate), amount * rate / 100).otherwise(F.lit(0)).cast("decimal(24,6)")


def effective_bill_total() -> Column:
    """A purchase bill's payable total: rounded when round-off is on, else the grand total."""
    return F.when(F.col("round_off_enabled") == 1, F.col("rounded_grand_total")) \
        .otherwise(F.col("grand_total"))
