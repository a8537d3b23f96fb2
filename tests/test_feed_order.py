"""The whole feed compared with a plain loop that applies one request after the other."""

import json
import random
from decimal import Decimal

import pytest
from helpers import feed, shop

from kirana.plans.feed_apply import apply_shop_feed

BATCHES = ("A", "B", "C", "D")


def made_up_tables() -> dict[str, list[dict]]:
    """A small invented shop: four products, two suppliers, bills with their batches, a few sales."""
    lines = [(1, 1, 1, "A", 3), (2, 1, 2, "A", 2), (3, 2, 1, "B", 5), (4, 3, None, "C", 1)]
    return {
        "products": [{"id": i, "name": f"item {i}", "code": f"C{i}", "category": "", "mrp": 1, "sale_price": 1, "purchase_price": 1,
                      "tax_pct": 0, "is_primary": 0} for i in range(1, 5)],
        "distributors": [{"id": i, "name": f"supplier {i}", "phone": ""} for i in (1, 2)],
        "purchase_bills": [{"id": i, "distributor_id": 1 + i % 2, "bill_no": f"N{i}"} for i in range(1, 6)],
        "stock_batches": [{"id": 10 * item + n, "item_id": item, "purchase_bill_id": (1, 2, None, 4)[(item + n) % 4], "batch_no": b,
                           "initial_qty": 20, "current_qty": 5 + n, "mrp": 1, "purchase_price": 1, "tax_pct": 0, "gst_flag": 1}
                          for item in range(1, 4) for n, b in enumerate(BATCHES[:3])],
        "invoices": [{"id": i, "invoice_no": no, "phone": "", "balance": 10, "received": 0} for i, no in enumerate(("X-1", "X-2", "7"), 1)],
        "invoice_lines": [{"id": i, "invoice_id": v, "item_id": item, "item_name": "x", "item_code": "C2", "batch_no": b, "qty": q}
                          for i, v, item, b, q in lines],
    }


def made_up_feed(rng: random.Random, n: int) -> list[tuple]:
    """Invented requests that keep meeting on the same numbers, codes, batches and documents."""
    def rows(**more):
        return [{"itemName": "x", "code": f"C{rng.randint(1, 6)}", "batchNo": rng.choice(BATCHES), "qty": rng.randint(1, 9), **more}
                for _ in range(rng.randint(1, 3))]

    def sale():
        return {"invoiceNo": rng.choice(("X-1", "X-2", "X-3", "7", "8")), "invoiceDate": "2027-01-01", "customerName": "Asha",
                "phone": "9876543210", "rows": rows(), "payments": [], "totals": {"balance": 0}}

    def bill():
        return {"distributorId": rng.randint(1, 2), "billNo": f"N{rng.randint(1, 7)}", "billDate": "2027-01-01",
                "createdBy": 1, "updatedBy": 1, "rows": rows(freeQty=1, purchasePrice=2), "totals": {}}

    makers = {
        "sale": sale, "sale_edit": lambda: sale() | {"invoiceId": rng.randint(1, 4)},
        "invoice_delete": lambda: {"id": rng.randint(1, 9)}, "purchase": bill,
        "purchase_edit": lambda: bill() | {"purchaseId": rng.randint(1, 6)}, "purchase_delete": lambda: {"id": rng.randint(1, 12)},
        "item": lambda: {"id": rng.randint(1, 4), "name": "x", "code": f"C{rng.randint(1, 6)}"},
        "stock_receipt": lambda: {"itemId": rng.randint(1, 5), "batchNo": rng.choice(BATCHES), "qty": rng.randint(0, 5),
                                  "expDate": rng.choice(("", "", "2028-01-01"))},
        "batch_edit": lambda: {"inventoryId": 10 * rng.randint(1, 3) + rng.randint(0, 3), "batch_no": rng.choice(BATCHES),
                               "current_qty": rng.choice(("", 3, 30, -1))},
        "sale_payment": lambda: {"invoiceId": rng.randint(1, 4), "amount": 1}, "login": dict}
    kinds = rng.choices(list(makers), (6, 5, 1, 5, 5, 1, 3, 4, 4, 2, 1), k=n)
    return [(seq, kind, "{cut off" if rng.random() < 0.02 else json.dumps(makers[kind]())) for seq, kind in enumerate(kinds, 1)]


class Shop:
    """The same rules for one request at a time."""

    def __init__(self, tables):
        self.codes = {p["code"]: p["id"] for p in tables["products"]}
        self.bills = {b["id"]: (b["distributor_id"], b["bill_no"]) for b in tables["purchase_bills"]}
        self.sales = {i["id"]: i["invoice_no"] for i in tables["invoices"]}
        self.stock = {(b["item_id"], b["batch_no"]): [b["id"], b["purchase_bill_id"], None, b["initial_qty"], b["current_qty"]]
                      for b in tables["stock_batches"]}
        self.lines = {i: [(n["item_id"], n["item_code"], n["batch_no"], n["qty"]) for n in tables["invoice_lines"] if n["invoice_id"] == i]
                      for i in self.sales}

    def deduct(self, item, batch, qty):
        if (item, batch) in self.stock:
            self.stock[item, batch][4] = max(self.stock[item, batch][4] - qty, 0)

    def apply(self, seq, kind, b):
        return getattr(self, kind)(seq, b) is not False

    def login(self, seq, b):
        pass

    def item(self, seq, b):
        if self.codes.get(b["code"], b["id"]) != b["id"]:
            return False
        self.codes = {c: i for c, i in self.codes.items() if i != b["id"]} | {b["code"]: b["id"]}

    def sale(self, seq, b):
        number, taken = b["invoiceNo"], b["invoiceNo"] in self.sales.values()
        if taken and not number.isdigit():
            return False
        self.sales[f"new {seq}"] = f"renumbered {seq}" if taken else number
        for r in b["rows"]:
            self.deduct(self.codes.get(r["code"]), r["batchNo"], r["qty"])

    def sale_edit(self, seq, b):
        if b["invoiceId"] not in self.sales:
            return False
        change = {}
        for item, code, batch, qty in self.lines[b["invoiceId"]]:
            key = item or self.codes.get(code), batch
            change[key] = change.get(key, 0) - qty
        self.lines[b["invoiceId"]] = [(self.codes.get(r["code"]), r["code"], r["batchNo"], r["qty"]) for r in b["rows"]]
        for item, _, batch, qty in self.lines[b["invoiceId"]]:
            change[item, batch] = change.get((item, batch), 0) + qty
        for key, qty in change.items():
            self.deduct(*key, qty)
        self.sales[b["invoiceId"]] = b["invoiceNo"]

    def sale_payment(self, seq, b):
        return b["invoiceId"] in self.sales

    def invoice_delete(self, seq, b):
        return self.sales.pop(b["id"], None) is not None

    def bill_stands(self, bill, b):
        claimed = b["distributorId"], b["billNo"]
        return all(r["code"] in self.codes for r in b["rows"]) and claimed not in [v for k, v in self.bills.items() if k != bill]

    def purchase(self, seq, b):
        if not self.bill_stands(None, b):
            return False
        self.bills[f"new {seq}"] = b["distributorId"], b["billNo"]
        for r in b["rows"]:
            batch = self.stock.setdefault((self.codes[r["code"]], r["batchNo"]), [None, f"new {seq}", None, 0, 0])
            batch[3:] = [q + r["qty"] + 1 for q in batch[3:]]

    def purchase_edit(self, seq, b):
        bill = b["purchaseId"]
        if bill not in self.bills or self.bills[bill][0] != b["distributorId"] or not self.bill_stands(bill, b):
            return False
        self.bills[bill] = b["distributorId"], b["billNo"]
        lost = {k: v[3] - v[4] for k, v in self.stock.items() if v[1] == bill}
        self.stock = {k: v for k, v in self.stock.items() if v[1] != bill}
        for r in b["rows"]:
            key = self.codes[r["code"]], r["batchNo"]
            self.stock.setdefault(key, [None, bill, None, 0, 0])[3:] = [r["qty"] + 1, max(r["qty"] + 1 - lost.get(key, 0), 0)]

    def purchase_delete(self, seq, b):
        return self.bills.pop(b["id"], None) is not None

    def stock_receipt(self, seq, b):
        key, expiry = (b["itemId"], b["batchNo"]), b["expDate"] or None
        if b["itemId"] > 4 or b["qty"] <= 0 or self.stock.get(key, [0, 0, expiry])[2] != expiry:
            return False
        batch = self.stock.setdefault(key, [None, None, expiry, 0, 0])
        batch[3:] = [q + b["qty"] for q in batch[3:]]

    def batch_edit(self, seq, b):
        key = next((k for k, v in self.stock.items() if v[0] == b["inventoryId"]), None)
        qty = b["current_qty"]
        if key is None or qty == -1 or self.stock[key][1] is not None:
            return False
        if key[1] != b["batch_no"] and (key[0], b["batch_no"]) in self.stock:
            return False
        batch = self.stock[key[0], b["batch_no"]] = self.stock.pop(key)
        batch[2] = None
        if qty != "":
            batch[3:] = [max(batch[3], qty), qty]

    def units(self):
        return sum(v[4] for v in self.stock.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_feed_equals_a_plain_loop(spark, scratch, seed):
    tables, requests = made_up_tables(), made_up_feed(random.Random(seed), 300)
    plain, expected = Shop(tables), []
    for seq, kind, body in requests:
        before = plain.units()
        applied = body != "{cut off" and plain.apply(seq, kind, json.loads(body))
        expected.append((seq, kind, applied, Decimal(plain.units() - before)))
    report, _, changed, _ = apply_shop_feed(shop(spark, **tables), feed(spark, requests + requests[:5]), f"{scratch}/stage")
    assert sorted(map(tuple, report.collect())) == expected
    batches = {(r.item_id, r.batch_no): [r.initial_qty, r.current_qty] for r in changed["stock_batches"].collect()}
    assert batches == {k: v[3:] for k, v in plain.stock.items()}
    assert changed["purchase_bills"].count() == len(plain.bills)
    kept = sorted(r.invoice_no for r in changed["invoices"].collect() if not r.invoice_no.isdigit())
    assert kept == sorted(n for n in plain.sales.values() if n.startswith("X-"))
    assert changed["invoices"].count() == len(plain.sales)
