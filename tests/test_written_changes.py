"""What the change jobs write: published versions, refusals and side outputs, read back."""

import pytest
from helpers import rows

from kirana import jobs
from kirana.functions.money import clean_currency, leading_number, whole_number
from kirana.operators.folds import keyed_fold
from kirana.sources.feed import is_json_object
from kirana.sources.sinks import open_version


def published(spark, root):
    from pathlib import Path

    version = next(Path(root, "manifests").iterdir()).name
    return open_version(spark, root, version), spark.read.parquet(f"{root}/refused/{version}")


@pytest.mark.parametrize("job, table, key", (
    (jobs.post_sales, "invoices", "invoice_no"), (jobs.add_distributors, "distributors", None),
    (jobs.post_supplier_payments, "supplier_payments", None)))
def test_added_rows_and_refusals_are_stored(spark, sf001, scratch, job, table, key):
    before = spark.read.parquet(f"{sf001}/{table}.parquet").count()
    report = rows(job(spark, sf001, publish_to=scratch))
    tables, refused = published(spark, scratch)
    accepted = [r for r in report if r.get("accepted", True)]
    assert accepted and tables.table(table).count() == before + len(accepted)
    if "accepted" in report[0]:
        assert refused.count() == len(report) - len(accepted)
    if key:
        stored = {r[0] for r in tables.table(table).select(key).collect()}
        assert {r[key] for r in accepted} <= stored


def test_deleted_documents_are_gone(spark, sf001, scratch):
    gone = {r["invoice_id"] for r in rows(jobs.delete_invoices(spark, sf001, publish_to=scratch)) if r["deleted"]}
    tables, _ = published(spark, scratch)
    assert gone
    for name, column in (("invoices", "id"), ("invoice_lines", "invoice_id"), ("invoice_tenders", "invoice_id")):
        assert not gone & {r[0] for r in tables.table(name).select(column).distinct().collect()}


def test_side_outputs(spark, sf001, scratch):
    report = jobs.parse_sale_requests(spark, sf001, out=scratch).selectExpr("sum(n_lines)", "sum(n_payments)").first()
    assert report[0] == spark.read.parquet(f"{scratch}/lines").count()
    assert report[1] == spark.read.parquet(f"{scratch}/payments").count()
    verdicts = jobs.validate_sales(spark, sf001, out=f"{scratch}/checks")
    assert spark.read.parquet(f"{scratch}/checks/refused").count() == verdicts.where("not accepted").count() > 0


def test_whole_json_objects_only(spark):
    cases = {'{"a":1}': True, '\n\t{"a":1}\r\n': True, '{"a":1,"a":2}': True, '{"a":"it\'s"}': True, '{}': True,
             '{"a":1} x': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1}] }': False,
             '[1]': False, '{"a":': False, "{'a':1}": False, '': False}
    bodies = spark.createDataFrame([(b,) for b in cases], "body string")
    assert {r.body: r.ok for r in bodies.select("body", is_json_object("body").alias("ok")).collect()} == cases


def test_numbers_too_large_do_not_stop_a_run(spark):
    text = spark.createDataFrame([("99999999999999",), ("12",)], "v string")
    assert [tuple(map(float, r)) for r in text.select(clean_currency("v"), leading_number("v")).collect()] == [(0, 0), (12, 12)]
    assert spark.createDataFrame([("9" * 20,)], "v string").select(whole_number("v")).first()[0] is None


def test_folds_keep_large_ids_exact(spark):
    ids = [9007199254740995, None, 9007199254740993]
    table = spark.createDataFrame([(1, n, i) for n, i in enumerate(ids)], "k int, n int, id long")
    out = keyed_fold(table, ["k"], ["n"], lambda key, group: ({"id": r["id"]} for r in group), "id long")
    assert [r.id for r in out.collect()] == ids
