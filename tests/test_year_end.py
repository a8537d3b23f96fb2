"""Accounts, month-end stock, forecasts and repaired lines, compared with plain loops."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from helpers import rows, shop

from kirana.plans.accounts import settle_supplier_accounts
from kirana.plans.forecast import demand_forecast
from kirana.plans.line_repair import repair_sale_items
from kirana.plans.stock_history import batch_movements, month_end_stock
from kirana.sources.tables import load_tables


def test_settled_accounts_equal_a_loop(spark, sf001):
    t, as_of = load_tables(spark, sf001), dt.date(2026, 12, 31)
    bills = {b["id"]: b for b in rows(t.purchase_bills)}
    total = {i: b["rounded_grand_total"] if b["round_off_enabled"] == 1 else b["grand_total"] for i, b in bills.items()}
    direct, credit = defaultdict(Decimal), defaultdict(Decimal)
    for p in rows(t.supplier_payments.where("amount > 0")):
        bill = p["purchase_id"]
        if total.get(bill, 0) > 0 and bills[bill]["distributor_id"] == p["distributor_id"]:
            paid = min(p["amount"], total[bill] - direct[bill])
            direct[bill] += paid
            credit[p["distributor_id"]] += p["amount"] - paid
        else:
            credit[p["distributor_id"]] += p["amount"]
    expected = []
    for i, b in sorted(bills.items(), key=lambda x: (x[1]["bill_date"], x[0])):
        if total[i] > 0:
            given = min(credit[b["distributor_id"]], total[i] - direct[i])
            credit[b["distributor_id"]] -= given
            owed = total[i] - direct[i] - given
            late = (as_of - b["due_date"]).days if owed and b["due_date"] and b["due_date"] < as_of else 0
            expected.append((i, b["distributor_id"], total[i], direct[i], given, owed, late))
    assert sorted(map(tuple, settle_supplier_accounts(t, as_of).collect())) == sorted(expected)


def test_month_end_stock_equals_a_loop(spark, sf001):
    t = load_tables(spark, sf001)
    moves = sorted(rows(batch_movements(t)), key=lambda m: (m["at"], m["kind"], m["line_id"]))
    level, price, expected = defaultdict(Decimal), {}, {}
    for i, m in enumerate(moves):
        batch, month = (m["item_id"], m["batch_no"]), (m["at"].year, m["at"].month)
        level[batch] = max(level[batch] + m["qty"], Decimal(0))
        price[batch] = m["price"] if m["kind"] == 0 else price.get(batch, 0)
        later = moves[i + 1]["at"] if i + 1 < len(moves) else None
        if later is None or (later.year, later.month) != month:
            for (item, number), left in level.items():
                if left:
                    units, cost = expected.get((*month, item), (0, 0))
                    expected[*month, item] = units + left, cost + left * price[item, number]
    found = {(r.month_end.year, r.month_end.month, r.item_id): (r.qty, r.cost) for r in month_end_stock(t).collect()}
    assert found.keys() == expected.keys()
    assert all(q == expected[k][0] and abs(c - expected[k][1]) <= Decimal("0.005") for k, (q, c) in found.items())


def test_forecast_beats_the_mean_and_looks_only_back(spark, sf001):
    t, start, later = load_tables(spark, sf001), dt.date(2026, 12, 4), dt.date(2027, 1, 1)
    found = rows(demand_forecast(t, start, later))
    sold = defaultdict(float)
    for r in t.invoice_lines.where("qty > 0").join(t.invoices.selectExpr("id invoice_id", "invoice_date day"), "invoice_id") \
            .join(t.products.selectExpr("code item_code", "id by_code"), "item_code", "left") \
            .selectExpr("coalesce(item_id, by_code) item", "day", "qty").collect():
        if r.item is not None and start - dt.timedelta(91) <= r.day < start:
            sold[r.item] += float(r.qty) / 13
    test = [r for r in found if r["week_start"] < later]
    assert {r["item_id"] for r in test} == set(sold) and len(test) == 4 * len(sold)
    errors = [sum((f - float(r["sold"])) ** 2 for r, f in zip(test, forecasts))
              for forecasts in ([r["forecast"] for r in test], [sold[r["item_id"]] for r in test])]
    assert errors[0] < 1.05 * errors[1]
    before = t.replace(invoices=t.invoices.where(f"invoice_date < '{start}'"))
    again = {(r["week_start"], r["item_id"]): r["forecast"] for r in rows(demand_forecast(before, start, later)) if r["week_start"] < later}
    assert again == {(r["week_start"], r["item_id"]): r["forecast"] for r in test}


def test_lines_get_their_product_back(spark):
    names = ["Besan 2 KG", "Dal", "dal ", "Rice", "Salt"]
    t = shop(spark, products=[{"id": i, "name": n, "code": c} for i, (n, c) in enumerate(zip(names, ("A", "B", "C", "D", " D")), 1)],
             invoice_lines=[{"id": i, "item_id": item, "item_code": code, "item_name": name} for i, (item, code, name) in enumerate((
                 (1, "B", "x"), (None, " A ", "x"), (99, "a", "besan\u00a02kg"), (None, "", "DAL"), (None, "D", "Salt"), (None, None, "\u3000S alt")), 1)])
    result = repair_sale_items(t)
    assert sorted(map(tuple, result.summary.collect())) == [
        (2, 1, "code"), (3, 1, "name"), (4, None, None), (5, None, None), (6, 5, "name")]
    repaired = t.replace(**result.tables)
    assert {r.id: r.item_id for r in repaired.invoice_lines.collect()} == {1: 1, 2: 1, 3: 1, 4: None, 5: None, 6: 5}
    assert {r.line_id for r in repair_sale_items(repaired).summary.collect()} == {4, 5}
