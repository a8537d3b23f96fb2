"""The sign-in audit log: built from login and logout requests, and read by date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.money import whole_number
from kirana.functions.text import strip_ws
from kirana.sources.feed import requests_of

AUDIT_COLUMNS = ["seq", "logged_at", "user_id", "user_name", "status", "ip", "user_agent"]


def utf8_prefix(c: Column, max_bytes: int = 255) -> Column:
    """The longest prefix of the text whose UTF-8 encoding fits in ``max_bytes``.

    The bytes are cut at the limit and, when that splits a character, at up
    to three bytes less, so the result is always whole characters.
    """
    raw = F.encode(c, "UTF-8")
    cuts = [F.substring(raw, 1, max_bytes - back).cast("string") for back in range(4)]
    fitted = F.coalesce(*[F.when(F.is_valid_utf8(cut), cut) for cut in cuts])
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(fitted)


def build_login_audit(feed: DataFrame) -> DataFrame:
    """Audit rows for every distinct login and logout request whose body parses.

    A user id that is not a positive integer becomes NULL; logins keep the
    status sent and logouts are 'logout'; the user agent is cut to 255 bytes.
    """
    def rows(kind: str, status: Column) -> DataFrame:
        req = requests_of(feed, kind)
        uid = whole_number(F.col("userId"))
        return req.select(
            "seq", F.col("received_at").alias("logged_at"),
            F.when(uid > 0, uid).cast("bigint").alias("user_id"),
            strip_ws("username").alias("user_name"), status.alias("status"), F.col("ip"),
            utf8_prefix(F.coalesce(F.col("userAgent"), F.lit(""))).alias("user_agent"))

    return rows("login", F.col("status")).unionByName(rows("logout", F.lit("logout")))


def login_audit(audit: DataFrame, start: dt.date | str | None, end: dt.date | str | None,
                user_id: int | None = None, status: str | None = None, limit: int = 500) -> DataFrame:
    """Audit events of a date range, newest first.

    Both days are included; a malformed date is ignored. Only 'success' and
    'failure' act as status filters. The limit is clamped to 1..5000.
    """
    limit = min(max(int(limit), 1), 5000)
    rows = audit
    day = F.to_date("logged_at")
    start_d, end_d = _date_or_none(start), _date_or_none(end)
    if start_d is not None:
        rows = rows.where(day >= F.lit(start_d))
    if end_d is not None:
        rows = rows.where(day <= F.lit(end_d))
    if user_id:
        rows = rows.where(F.col("user_id") == user_id)
    if status in ("success", "failure"):
        rows = rows.where(F.col("status") == status)
    return (rows.orderBy(F.col("logged_at").desc(), F.col("seq").desc()).limit(limit)
            .select("seq", "logged_at", "user_id", "user_name", "ip", "user_agent"))


def _date_or_none(value) -> dt.date | None:
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip()) if value is not None else None
    except ValueError:
        return None
