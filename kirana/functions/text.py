"""Text expressions: trimming and blank tests as the till applies them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the till strips from both ends of typed text: space, tab,
# newline, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim white space from both ends (NULL stays NULL)."""
    return F.trim(col_of(c), F.lit(TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]+$"), F.lit(False))


def digits_only(c: Column | str) -> Column:
    """The ASCII digits of the text, in order."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def contains_pattern(text: str) -> str:
    """A LIKE pattern for values that contain ``text``; '%' and '_' are wildcards, a backslash is itself."""
    return "%" + text.replace("\\", "\\\\") + "%"
