"""Feed parsing and validation against a plain-Python reading of the same requests (sf0.01)."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from kirana.plans import intake
from kirana.plans.audit import build_login_audit
from kirana.sources.feed import read_feed
from kirana.sources.requests import parse_purchase_requests, parse_sale_requests

PREFIX = re.compile(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)")
VALID = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
TRIM = " \t\n\r\x00\x0b"


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def lead(v, places="0.01"):
    m = PREFIX.match(_text(v) or "")
    return (Decimal(m.group(1)) if m else Decimal(0)).quantize(Decimal(places), ROUND_HALF_UP)


def money(v):
    s = _text(v)
    if s is None:
        return None
    if VALID.match(s):
        return Decimal(s.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    s = re.sub(r"[^0-9.]", "", re.sub(r",|₹|Rs\.|INR", "", s))
    try:
        return Decimal(s).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", s) \
            else Decimal("0.00")
    except ArithmeticError:
        return Decimal("0.00")


def trim(v):
    return None if v is None else str(v).strip(TRIM)


@pytest.fixture(scope="module")
def requests(sf001):
    rows = pq.read_table(f"{sf001}/shop_feed.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    out = {}
    for seq, r in seen.items():
        body = r["body"].lstrip()
        if not body.startswith("{"):
            continue
        try:
            out[seq] = (r["kind"], json.loads(r["body"]))
        except ValueError:
            continue
    return out


def test_sale_headers(spark, sf001, requests):
    got = {r["seq"]: r.asDict() for r in parse_sale_requests(read_feed(spark, sf001)).headers.collect()}
    want = {}
    for seq, (kind, b) in requests.items():
        if kind != "sale":
            continue
        totals = b.get("totals") or {}
        rows = b.get("rows") or []
        want[seq] = {"invoice_no": trim(_text(b.get("invoiceNo")) or ""),
                     "customer_type": trim(_text(b.get("customerType", "Retail")) or "Retail"),
                     "customer_name": trim(b["customerName"] if b.get("customerName") is not None else "Cash"),
                     "phone": trim(_text(b.get("phone")) or ""),
                     "subtotal": lead(totals.get("grandTotal")), "received": lead(totals.get("received")),
                     "balance": lead(totals.get("balance")), "rows_sent": len(rows),
                     "n_lines": sum(1 for x in rows if trim(_text(x.get("itemName")) or "")),
                     "n_payments": sum(1 for p in (b.get("payments") or []) if lead(p.get("amount")) > 0)}
    assert set(got) == set(want)
    for seq, w in want.items():
        g = {k: got[seq][k] for k in w}
        assert g == w, seq


def _sale_reason(b):
    name = trim(b["customerName"] if b.get("customerName") is not None else "Cash")
    phone = trim(_text(b.get("phone")) or "")
    if not trim(_text(b.get("invoiceNo")) or "") or not trim(_text(b.get("invoiceDate")) or "") or not name \
            or not (b.get("rows") or []):
        return "missing_fields"
    if name.lower() in ("cash", "cash sale"):
        return "name_required"
    if not phone:
        return "phone_required"
    digits = re.sub(r"[^0-9]", "", phone)
    if digits and len(digits) != 10:
        return "phone_digits"
    return None


def test_sale_validation(spark, sf001, requests):
    docs = parse_sale_requests(read_feed(spark, sf001))
    got = {r["seq"]: r["reason"] for r in intake.validate_sales(docs.headers).collect()}
    want = {seq: _sale_reason(b) for seq, (k, b) in requests.items() if k == "sale"}
    assert got == want


def test_purchase_headers(spark, sf001, requests):
    got = {r["seq"]: r.asDict() for r in parse_purchase_requests(read_feed(spark, sf001)).headers.collect()}
    want = {}
    for seq, (kind, b) in requests.items():
        if kind != "purchase":
            continue
        totals = b.get("totals") or {}
        grand = money(totals.get("grandTotal")) or Decimal("0.00")
        rounded = money(totals.get("roundedGrandTotal"))
        bill_type = trim(_text(b.get("billType")) or "")
        rows = b.get("rows") or []
        want[seq] = {"distributor_id": int(lead(b.get("distributorId"), "1")) if b.get("distributorId") is not None
                     else 0,
                     "bill_no": trim(_text(b.get("billNo")) or ""),
                     "bill_type": bill_type if bill_type in ("GST", "NON-GST") else "GST",
                     "gst_mode": trim(_text(b["gstMode"])) if b.get("gstMode") is not None else "exclusive",
                     "grand_total": grand, "rounded_grand_total": grand if rounded is None else rounded,
                     "n_lines": sum(1 for x in rows if trim(_text(x.get("itemName")) or "")
                                    and (money(x.get("qty")) or 0) > 0)}
    assert set(got) == set(want)
    for seq, w in want.items():
        assert {k: got[seq][k] for k in w} == w, seq


def test_login_audit_rows(spark, sf001, requests):
    got = {r["seq"]: r.asDict() for r in build_login_audit(read_feed(spark, sf001)).collect()}
    want = {}
    for seq, (kind, b) in requests.items():
        if kind not in ("login", "logout"):
            continue
        uid = b.get("userId")
        ok_uid = isinstance(uid, int) and not isinstance(uid, bool) and uid > 0
        ua = (b.get("userAgent") or "").encode("utf-8")[:255].decode("utf-8", "ignore")
        want[seq] = {"user_id": uid if ok_uid else None, "user_name": trim(b.get("username")),
                     "status": b.get("status") if kind == "login" else "logout", "ip": b.get("ip"),
                     "user_agent": ua}
    assert set(got) == set(want)
    for seq, w in want.items():
        assert {k: got[seq][k] for k in w} == w, seq
        assert len(got[seq]["user_agent"].encode("utf-8")) <= 255
