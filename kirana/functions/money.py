"""Reading amounts typed or sent as text.

Two rules are in use. Purchase documents, products and supplier payments
clean currency text; sale documents take the leading number of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kirana.functions.text import col_of

# A complete decimal number with optional sign, exponent and surrounding
# white space: such text is taken at face value.
VALID_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Currency markers removed (case-sensitively) before stripping non-digits.
CURRENCY_MARKERS = r",|₹|Rs\.|INR"
# The leading decimal number of a text after leading white space (an
# exponent is part of it, as JSON numbers read back as text may carry one).
NUMBER_PREFIX = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def _to_decimal(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def clean_currency(c: Column | str, dtype: str = "decimal(14,2)") -> Column:
    """Currency text to a number: 'Rs. 1,200.50' is 1200.50, '₹-5' is 5, 'n/a' is 0.

    A valid number keeps its value and sign. Otherwise the currency markers
    are removed, then every character but digits and dots; text that still
    is not a number, or is one too large for ``dtype``, reads as 0. NULL stays NULL.
    """
    raw = col_of(c)
    stripped = F.regexp_replace(F.regexp_replace(raw, CURRENCY_MARKERS, ""), r"[^0-9.]", "")
    value = F.when(raw.rlike(VALID_NUMBER), _to_decimal(F.trim(raw), "decimal(38,10)")) \
        .otherwise(F.when(stripped.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                          _to_decimal(stripped, "decimal(38,10)")))
    return F.when(raw.isNull(), F.lit(None)).otherwise(
        F.coalesce(_to_decimal(value, dtype), F.lit(0).cast(dtype)))


def leading_number(c: Column | str, dtype: str = "decimal(14,2)") -> Column:
    """The longest leading decimal number of the text, else 0.

    'Rs. 5' is 0, '1,200.50' is 1 and 12.5 is 12.5; the result is rounded
    half up to the scale of ``dtype``. NULL reads as 0, and so does a number too large for ``dtype``.
    """
    prefix = F.regexp_extract(col_of(c), NUMBER_PREFIX, 1)
    value = _to_decimal(F.nullif(prefix, F.lit("")), "decimal(38,10)")
    return F.coalesce(_to_decimal(value, dtype), F.lit(0).cast(dtype))


def whole_number(c: Column | str) -> Column:
    """An integer sent as number or text ('12', 12, 12.0); NULL when it is not one or exceeds 64 bits."""
    raw = F.trim(col_of(c))
    return F.when(raw.rlike(r"^[+-]?[0-9]+(\.0*)?$"),
                  _to_decimal(_to_decimal(raw, "decimal(38,10)"), "bigint"))
