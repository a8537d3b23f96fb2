"""Applying the whole request feed to the stored tables and publishing one new version.

Requests take effect in the order in which they came, whatever their kind. What
a request depends on is settled first, each by its own rule: which product has a code at that
moment, who holds an invoice or bill number, whether a document is still there. Stock
follows from one ledger over all kinds (see :mod:`kirana.plans.stock_ledger`). Then each kind's job writes
its documents. Where two kinds write the same row, the later request wins: an edit replaces
payments made before it, and a deletion everything.

Every step's results are written to a staging folder and read back, so a lost
executor costs that step, not the run. Steps that don't depend on each other run at the same time, as a
day's requests are few and most of a step is spent on planning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.money import whole_number
from kirana.plans import loyalty_changes, master_changes, purchase_changes, sale_changes
from kirana.plans.changes import ChangeResult
from kirana.plans.claims import taken_invoice_numbers
from kirana.plans.common import by_sorting
from kirana.plans.intake import first_failure, validate_sales, with_verdict
from kirana.plans.stock_ledger import run_ledger, steps
from kirana.session import side_by_side
from kirana.sources.feed import REQUEST_KINDS, distinct_requests, is_json_object, requests_of
from kirana.sources.requests import Documents, parse_purchase_requests, parse_sale_requests, purchase_documents, sale_documents
from kirana.sources.tables import ShopTables, read_path

REFUSED = "seq long, reason string"


class Staging:
    """A folder for a run's intermediate results."""

    def __init__(self, t: ShopTables, location: str):
        self.spark, self.location = t.spark, location.rstrip("/")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        df.write.mode("errorifexists").parquet(f"{self.location}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.location}/{name}")


def named_documents(distinct: DataFrame) -> DataFrame:
    """(seq, kind, purchase, document): the stored sale or purchase bill that an edit, payment or deletion names."""
    def field(name: str):
        return whole_number(F.get_json_object("body", f"$.{name}"))

    kind = F.col("kind")
    return distinct.where(kind.isin("sale_edit", "sale_payment", "invoice_delete", "purchase_edit", "purchase_payment",
                                    "purchase_delete") & is_json_object("body")).select(
        "seq", "kind", kind.startswith("purchase").alias("purchase"),
        F.when(kind.endswith("_delete"), field("id")).when(kind.startswith("purchase"), field("purchaseId"))
        .otherwise(F.coalesce(field("invoiceId"), field("id"))).alias("document"))


def of_unknown_documents(t: ShopTables, named: DataFrame) -> DataFrame:
    """The requests that name a document which wasn't stored before the feed; ids of new ones are not known to the till."""
    stored = t.invoices.select(F.lit(False).alias("purchase"), F.col("id").alias("document")).unionByName(
        t.purchase_bills.select(F.lit(True).alias("purchase"), F.col("id").alias("document")))
    return named.where("document > 0").join(by_sorting(stored), ["purchase", "document"], "left_anti")


def sent_after_deletion(named: DataFrame) -> DataFrame:
    """Edits and payments (seq, reason) whose document an earlier request deletes."""
    deletes = F.col("kind").endswith("_delete")
    gone = named.where(deletes & (F.col("document") > 0)).groupBy("purchase", "document").agg(F.min("seq").alias("gone_at"))
    return (named.where(~deletes).join(gone, ["purchase", "document"]).where("seq > gone_at")
            .select("seq", F.lit("deleted_document").alias("reason")))


def invoice_number_claims(t: ShopTables, feed: DataFrame, new: Documents, edited: Documents) -> DataFrame:
    """(seq, taken) of the feed's valid new sales, with numbers that edits and deletions free."""
    claims = validate_sales(new.headers).where("accepted").select("seq", "invoice_no")
    edits = sale_changes.edit_verdicts(t, edited.headers).where("accepted")
    deleted = requests_of(feed, "invoice_delete").select("seq", whole_number("id").alias("invoice_id"))
    return taken_invoice_numbers(t.invoices, claims, edits.select("seq", "invoice_id", "invoice_no"), deleted)


def manual_moves(t: ShopTables, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps of receipts without a bill and of batch corrections, and the requests refused before any."""
    receipts = with_verdict(master_changes.stock_receipts(t, feed), first_failure(
        [("unknown_item", F.col("_known").isNull()), ("qty_required", F.col("qty") <= 0)]))
    edits = master_changes.batch_edits(t, feed)
    moves = steps(receipts.where("accepted").withColumn("at", F.col("received_at")).withColumn("user", F.col("created_by")), "manual")
    moves = moves.unionByName(steps(edits.where("early IS NULL").select(
        "item_id", "seq", "exp_date", "user", F.col("batch_no").alias("new_no"), F.col("batch_id").alias("batch"),
        F.when(F.col("has_qty"), F.col("new_qty")).alias("qty"), F.col("received_at").alias("at")), "adjust"))
    refused = receipts.where("NOT accepted").select("seq", "reason").unionByName(
        edits.where("early IS NOT NULL").select("seq", F.col("early").alias("reason")))
    return moves, refused


def in_turn(stage: Staging, t: ShopTables, jobs: dict[str, Callable[[ShopTables], ChangeResult]]
            ) -> tuple[list[DataFrame], dict[str, DataFrame], dict[str, list[str | None]]]:
    """Run change jobs one after the other, each on the tables that the last one left, and stage what they write.

    Returns the refusals, the changed tables and the layout of their files. Stock is left out, as the ledger sets it.
    """
    refusals, changed, layout = [], {}, {}
    for step, job in jobs.items():
        result = job(t)
        added = result.appended or {}

        def write(name: str, result=result, added=added, folder=f"{stage.location}/step_{step}") -> str:
            path = f"{folder}/{name}.added.parquet" if name in added else f"{folder}/{name}.parquet"
            (added[name] if name in added else result.tables[name]).write.mode("errorifexists").parquet(path)
            return path

        names = [name for name in result.tables if name != "stock_batches"]
        for name, path in zip(names, side_by_side(stage.spark, *[lambda name=name: write(name) for name in names])):
            rows = read_path(stage.spark, path, name)
            layout[name] = layout.get(name, [None]) + [path] if name in added else [path]
            changed[name] = t.table(name).unionByName(rows) if name in added else rows
        t = t.replace(**changed)
        refusals.append(result.refused)
    return refusals, changed, layout


def apply_shop_feed(t: ShopTables, feed: DataFrame, stage_location: str
                    ) -> tuple[DataFrame, DataFrame, dict[str, DataFrame], dict[str, list[str | None]]]:
    """Apply every request in the order of ``seq``; returns (report, refused, changed tables, layout).

    The report has one row per request: seq, kind, applied (false if refused, unreadable or a deletion that finds
    nothing) and stock_change, by how much it changed the units in stock. ``refused``: seq and reason.

    A step that only adds rows to a table stages just those; the layout maps each changed table
    to the files that make it up (``None`` standing for the table as it was
    given), so publishing never rewrites a large table that only grew.
    Publish with :func:`kirana.sources.sinks.publish_version`.
    """
    stage = Staging(t, stage_location)
    t.items()  # opened before several threads read them
    distinct = stage.keep("distinct_feed", distinct_requests(feed))
    named = named_documents(distinct)
    unknown = stage.keep("unknown_documents", of_unknown_documents(t, named))
    late = stage.keep("refused_at_once", sent_after_deletion(named).unionByName(
        unknown.where(F.col("kind").endswith("_delete")).select("seq", F.lit("not_found").alias("reason"))))
    in_time = distinct.join(late, "seq", "left_anti")

    def products() -> tuple[DataFrame, DataFrame]:
        items = stage.keep("item_verdicts", master_changes.judge_products(t, in_time))
        return items, stage.keep("code_periods", master_changes.code_periods(t, items))

    (items, periods), new_sales, sale_edits, new_bills, bill_edits, cards = side_by_side(
        t.spark, products,
        lambda: parse_sale_requests(in_time).read_once("sales"),
        lambda: sale_documents(requests_of(in_time, "sale_edit")).read_once("sale_edits"),
        lambda: parse_purchase_requests(in_time).read_once("purchases"),
        lambda: purchase_documents(requests_of(in_time, "purchase_edit")).read_once("purchase_edits"),
        lambda: in_turn(stage, t, {"cards": lambda now: loyalty_changes.apply_loyalty_commands(now, in_time)}))
    t = t.with_code_periods(periods)
    bills, taken = side_by_side(
        t.spark, lambda: stage.keep("bill_verdicts", purchase_changes.judge_purchases(t, in_time, new_bills, bill_edits)),
        lambda: stage.keep("taken_numbers", invoice_number_claims(t, in_time, new_sales, sale_edits)))

    def post_purchases(now: ShopTables) -> ChangeResult:
        return purchase_changes.post_purchases(now, in_time, bills, new_bills)

    def amend_purchases(now: ShopTables) -> ChangeResult:
        return purchase_changes.amend_purchases(now, in_time, bills, bill_edits)

    def post_sales(now: ShopTables) -> ChangeResult:
        return sale_changes.post_sales(now, in_time, taken, new_sales)

    def amend_sales(now: ShopTables) -> ChangeResult:
        return sale_changes.amend_sales(now, in_time, sale_edits)

    *jobs, (moves, refused_manual) = side_by_side(
        t.spark, lambda: post_purchases(t), lambda: amend_purchases(t), lambda: post_sales(t), lambda: amend_sales(t),
        lambda: manual_moves(t, in_time))
    for job in jobs:
        moves = moves.unionByName(job.moves)
    effects, stock = run_ledger(t, stage.keep("stock_moves", moves))

    def replaced_payments() -> tuple[DataFrame, DataFrame]:
        refused = stage.keep("refused_edits", jobs[-1].refused.select("seq", "reason"))
        edited = (named.where(F.col("kind").endswith("_edit"))
                  .join(refused.unionByName(bills.where("reason IS NOT NULL")), "seq", "left_anti")
                  .groupBy("purchase", "document").agg(F.max("seq").alias("edited_at")))
        return refused, stage.keep("replaced_payments", named.where(F.col("kind").endswith("_payment"))
                                   .join(edited, ["purchase", "document"]).where("seq < edited_at").select("seq"))

    stock_at = f"{stage.location}/stock_batches.parquet"
    _, (refused, replaced) = side_by_side(t.spark, lambda: stock.write.mode("errorifexists").parquet(stock_at), replaced_payments)
    unreplaced = in_time.join(replaced.unionByName(unknown.select("seq")), "seq", "left_anti")
    layout: dict[str, list[str | None]] = {"stock_batches": [stock_at]}
    changed = {"stock_batches": read_path(t.spark, stock_at, "stock_batches")}
    current = t.replace(**changed)
    refusals = [late, refused, refused_manual, effects.where("reason IS NOT NULL").select(F.col("at_seq").alias("seq"), "reason")]
    for payments in (purchase_changes.post_supplier_payments, sale_changes.apply_sale_payments):
        refusals.append(payments(t, in_time).refused)
    bought, sold = side_by_side(t.spark, lambda: in_turn(stage, current, {
        "distributors": lambda now: master_changes.add_distributors(now, in_time),
        "products": lambda now: master_changes.upsert_products(now, in_time, items),
        "purchases": post_purchases, "purchase_edits": amend_purchases,
        "supplier_payments": lambda now: purchase_changes.post_supplier_payments(now, unreplaced),
        "purchase_deletions": lambda now: purchase_changes.delete_purchases(now, in_time)}), lambda: in_turn(stage, current, {
            "sales": post_sales, "sale_edits": amend_sales,
            "sale_payments": lambda now: sale_changes.apply_sale_payments(now, unreplaced),
            "sale_deletions": lambda now: sale_changes.delete_invoices(now, in_time)}))
    for more_refused, tables, files in (bought, sold, cards):
        refusals += more_refused
        changed.update(tables)
        layout.update(files)

    unread = distinct.where(~is_json_object("body")).select("seq", F.lit("invalid_json").alias("reason"))
    for part in refusals:
        unread = unread.unionByName(part.select("seq", "reason"))
    refused = stage.keep("refused", unread.groupBy("seq").agg(F.min("reason").alias("reason")))
    changes = effects.groupBy(F.col("at_seq").alias("seq")).agg(F.sum("change").alias("change"))
    report = (distinct.select("seq", "kind").join(refused, "seq", "left").join(changes, "seq", "left")
              .select("seq", "kind", (F.col("reason").isNull() & F.col("kind").isin(*REQUEST_KINDS)).alias("applied"),
                      F.coalesce("change", F.lit(0)).cast("decimal(18,3)").alias("stock_change")))
    return report, refused, changed, layout
