"""Ready-to-run jobs: each takes a session and the storage location of the shop tables.

These wrap the operators in :mod:`kirana.plans` and :mod:`kirana.streaming`
with the shop's standing report parameters, so a scheduler (or a person at a
notebook) can run ``job(spark, location)`` and get the report DataFrame.
Every parameter can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.plans import (accounts, audit, dashboard, day_close, documents, feed_apply, forecast, intake, line_repair, loyalty, loyalty_changes, lookup, master_changes,
                          product_checks, profit, purchase_changes, purchases, reorder, sale_changes, sales, stock, stock_history, table_audit, tax)
from kirana.plans.changes import ChangeResult
from kirana.session import scratch_location
from kirana.sources import feed, requests, sinks
from kirana.sources.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from kirana.sources.tables import current_paths, load_tables, table_row_counts
from kirana.streaming import current_sales, feed_ingest, loyalty_cards, sales_totals, stock_levels
from kirana.streaming.common import stream_folder, stream_table

# The standing reporting window of the books: both closed years of the
# stored history, and the day the dashboard and stock reports look from.
REPORT_START = dt.date(2025, 1, 1)
REPORT_END = dt.date(2026, 12, 31)
AS_OF = dt.date(2026, 12, 31)
# The dashboard's standing custom range: the last quarter of the history.
DASHBOARD_CUSTOM = (dt.date(2026, 10, 1), dt.date(2026, 12, 31))


def weighted_avg_cost(spark: SparkSession, location: str) -> DataFrame:
    """All-time weighted average purchase cost per item code."""
    return profit.weighted_avg_cost(load_tables(spark, location))


def costed_sale_lines(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                      end: dt.date = REPORT_END) -> DataFrame:
    """Sale lines of the window with unit and line cost."""
    return profit.costed_sale_lines(load_tables(spark, location), start, end)


def profit_summary(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END) -> DataFrame:
    """Profit summary of the window."""
    return profit.profit_summary(load_tables(spark, location), start, end)


def profit_by_item(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END) -> DataFrame:
    """Items ranked by profit over the window."""
    return profit.profit_by_item(load_tables(spark, location), start, end)


def profit_daily(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                 end: dt.date = REPORT_END) -> DataFrame:
    """Profit per invoice date over the window."""
    return profit.profit_daily(load_tables(spark, location), start, end)


def profit_monthly(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END) -> DataFrame:
    """Profit per month over the window."""
    return profit.profit_monthly(load_tables(spark, location), start, end)


# --- tax returns -----------------------------------------------------------

def gstr1_register(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END) -> DataFrame:
    """Outward GST register of the window, one row per sale line."""
    return tax.gstr1(load_tables(spark, location), start, end)


def gstr2a_register(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                    end: dt.date = REPORT_END) -> DataFrame:
    """Inward GST register of the window, one row per purchase line."""
    return tax.gstr2a(load_tables(spark, location), start, end)


def gstr3b_summary(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END) -> DataFrame:
    """Summary GST return of the window."""
    return tax.gstr3b(load_tables(spark, location), start, end)


def gst_returns_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Summary GST return of every month of the history."""
    return tax.gst_returns_by_month(load_tables(spark, location))


def hsn_sales_summary(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                      end: dt.date = REPORT_END) -> DataFrame:
    """Outward sales per HSN code and rate over the window."""
    return tax.hsn_sales(load_tables(spark, location), start, end)


def hsn_purchase_summary(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                         end: dt.date = REPORT_END) -> DataFrame:
    """Inward purchases per HSN code and rate over the window."""
    return tax.hsn_purchase(load_tables(spark, location), start, end)


# --- sales -----------------------------------------------------------------

def sales_top_items(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                    end: dt.date = REPORT_END, k: int = 50) -> DataFrame:
    """The window's best sellers by quantity."""
    return sales.sales_top_items(load_tables(spark, location), start, end, k)


def sales_least_items(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                      end: dt.date = REPORT_END, k: int = 20) -> DataFrame:
    """The window's slowest sellers by quantity."""
    return sales.sales_least_items(load_tables(spark, location), start, end, k)


def sales_hourly(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                 end: dt.date = REPORT_END) -> DataFrame:
    """Sales by hour of entry over the window."""
    return sales.sales_hourly(load_tables(spark, location), start, end)


def sales_daily(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                end: dt.date = REPORT_END) -> DataFrame:
    """Sales per invoice date over the window."""
    return sales.sales_daily(load_tables(spark, location), start, end)


def sales_weekly(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                 end: dt.date = REPORT_END) -> DataFrame:
    """Sales per shop week over the window."""
    return sales.sales_weekly(load_tables(spark, location), start, end)


def sales_monthly(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                  end: dt.date = REPORT_END) -> DataFrame:
    """Sales per month over the window."""
    return sales.sales_monthly(load_tables(spark, location), start, end)


def sales_summary(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                  end: dt.date = REPORT_END) -> DataFrame:
    """Sales summary of the window."""
    return sales.sales_summary(load_tables(spark, location), start, end)


def sales_by_tax_slab(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                      end: dt.date = REPORT_END) -> DataFrame:
    """Line sales per tax rate and GST flag over the window."""
    return sales.sales_by_tax_slab(load_tables(spark, location), start, end)


def sales_period_totals(spark: SparkSession, location: str, as_of: dt.date = AS_OF,
                        custom: tuple = DASHBOARD_CUSTOM) -> DataFrame:
    """Dashboard sale totals per period."""
    return sales.sales_period_totals(load_tables(spark, location), as_of, custom)


def sales_by_payment_mode(spark: SparkSession, location: str, as_of: dt.date = AS_OF,
                          custom: tuple = DASHBOARD_CUSTOM) -> DataFrame:
    """Dashboard takings per period and payment mode."""
    return sales.sales_by_payment_mode(load_tables(spark, location), as_of, custom)


def sales_register(spark: SparkSession, location: str) -> DataFrame:
    """Every sale, newest first, with status and tender modes."""
    return sales.sales_register(load_tables(spark, location))


def receivables(spark: SparkSession, location: str, k: int = 30) -> DataFrame:
    """Customers who owe money, oldest debt first."""
    return sales.receivables(load_tables(spark, location), k)


# --- purchases -------------------------------------------------------------

def purchase_summary(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                     end: dt.date = REPORT_END) -> DataFrame:
    """Purchase summary of the window."""
    return purchases.purchase_summary(load_tables(spark, location), start, end)


def purchase_top_items(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                       end: dt.date = REPORT_END, k: int = 50) -> DataFrame:
    """Items bought most by amount over the window."""
    return purchases.purchase_top_items(load_tables(spark, location), start, end, k)


def purchase_by_distributor(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                            end: dt.date = REPORT_END) -> DataFrame:
    """Purchases per distributor over the window."""
    return purchases.purchase_by_distributor(load_tables(spark, location), start, end)


def purchase_daily(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END) -> DataFrame:
    """Purchases per bill date over the window."""
    return purchases.purchase_daily(load_tables(spark, location), start, end)


def purchase_weekly(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                    end: dt.date = REPORT_END) -> DataFrame:
    """Purchases per shop week over the window."""
    return purchases.purchase_weekly(load_tables(spark, location), start, end)


def purchase_monthly(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                     end: dt.date = REPORT_END) -> DataFrame:
    """Purchases per month over the window."""
    return purchases.purchase_monthly(load_tables(spark, location), start, end)


def purchase_payment_modes(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                           end: dt.date = REPORT_END) -> DataFrame:
    """Payments on the window's bills per mode."""
    return purchases.purchase_payment_modes(load_tables(spark, location), start, end)


def purchase_period_totals(spark: SparkSession, location: str, as_of: dt.date = AS_OF,
                           custom: tuple = DASHBOARD_CUSTOM) -> DataFrame:
    """Dashboard purchase totals per period."""
    return purchases.purchase_period_totals(load_tables(spark, location), as_of, custom)


def purchase_register(spark: SparkSession, location: str) -> DataFrame:
    """Every purchase bill, newest first, with paid and status."""
    return purchases.purchase_register(load_tables(spark, location))


def purchase_payment_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Every distributor's payment ledger in date order."""
    return purchases.purchase_payment_ledger(load_tables(spark, location))


def payables(spark: SparkSession, location: str, k: int = 30) -> DataFrame:
    """Distributors still owed money, earliest due first."""
    return purchases.payables(load_tables(spark, location), k)


# --- stock -----------------------------------------------------------------

def stock_listing(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every in-stock batch with item, bill and effective price and tax."""
    return stock.stock_listing(load_tables(spark, location), as_of)


def stock_valuation(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stock value at cost and MRP, with the expired part."""
    return stock.stock_valuation(load_tables(spark, location), as_of)


def expiring_stock(spark: SparkSession, location: str, as_of: dt.date = AS_OF, days: int = 90,
                   k: int = 20) -> DataFrame:
    """The in-stock batches expiring soonest within the next days."""
    return stock.expiring_stock(load_tables(spark, location), as_of, days, k)


def expired_stock(spark: SparkSession, location: str, as_of: dt.date = AS_OF, k: int = 20) -> DataFrame:
    """The most recently expired batches that still hold stock."""
    return stock.expired_stock(load_tables(spark, location), as_of, k)


def low_stock(spark: SparkSession, location: str, threshold: float = 5, k: int = 30) -> DataFrame:
    """Items running lowest on stock."""
    return stock.low_stock(load_tables(spark, location), threshold, k)


def item_batches(spark: SparkSession, location: str) -> DataFrame:
    """Every product with all of its batches."""
    return stock.item_batches(load_tables(spark, location))


def item_purchase_history(spark: SparkSession, location: str, k: int = 100) -> DataFrame:
    """Each product's latest purchase lines."""
    return stock.item_purchase_history(load_tables(spark, location), None, k)


def item_sales_history(spark: SparkSession, location: str, k: int = 200) -> DataFrame:
    """Each product's latest sale lines, matched by id, code or name."""
    return stock.item_sales_history(load_tables(spark, location), None, k)


# --- loyalty ---------------------------------------------------------------

def loyalty_card_history(spark: SparkSession, location: str) -> DataFrame:
    """Every stamp card with its ordered stamps."""
    return loyalty.loyalty_card_history(load_tables(spark, location))


def loyalty_card_profit(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, cost and profit of each card's stamped bills."""
    return loyalty.loyalty_card_profit(load_tables(spark, location))


def loyalty_customer_value(spark: SparkSession, location: str, reward: float = loyalty.CARD_REWARD) -> DataFrame:
    """Each loyalty customer's net value."""
    return loyalty.loyalty_customer_value(load_tables(spark, location), reward)


def loyalty_eligible_invoices(spark: SparkSession, location: str, as_of: dt.date = AS_OF,
                              minimum: float = loyalty.STAMP_MINIMUM, k: int = 10) -> DataFrame:
    """Per phone, the day's bills that could still earn a stamp."""
    return loyalty.loyalty_eligible_invoices(load_tables(spark, location), as_of, minimum, k)


def loyalty_roster(spark: SparkSession, location: str) -> DataFrame:
    """Loyalty customers with their current card."""
    return loyalty.loyalty_roster(load_tables(spark, location))


# --- catalogue search ------------------------------------------------------

# The standing batches of search terms the catalogue screens are checked with.
PRODUCT_TERMS = ["rice", "DAL", "8900", "5%", "a_b", ""]
DISTRIBUTOR_TERMS = ["traders", "27", "98", "_", ""]


def search_products(spark: SparkSession, location: str, terms: list[str] | None = None,
                    k: int = 8) -> DataFrame:
    """Answer a batch of catalogue search terms."""
    return lookup.search_items(load_tables(spark, location), terms or PRODUCT_TERMS, k)


def product_catalog(spark: SparkSession, location: str) -> DataFrame:
    """The whole product catalogue by name."""
    return lookup.item_catalog(load_tables(spark, location))


def search_distributors(spark: SparkSession, location: str, terms: list[str] | None = None,
                        k: int = 8) -> DataFrame:
    """Answer a batch of distributor search terms."""
    return lookup.search_distributors(load_tables(spark, location), terms or DISTRIBUTOR_TERMS, k)


# --- intake checks and audit -----------------------------------------------

def next_invoice_no(spark: SparkSession, location: str, start: int = intake.FIRST_INVOICE_NO) -> DataFrame:
    """The next plain invoice number to propose."""
    return intake.next_invoice_no(load_tables(spark, location), start)


def bill_total_check(spark: SparkSession, location: str) -> DataFrame:
    """Sales whose stored totals disagree with their lines."""
    return intake.bill_total_check(load_tables(spark, location))


def load_shop_tables(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the eleven stored tables as loaded under their schemas."""
    return table_row_counts(load_tables(spark, location))


def ingest_shop_feed(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """One row per distinct request of the feed, with parse status and copies.

    The request tables, one for each kind, and the quarantine are written under
    ``out``, by default a fresh scratch folder.
    """
    raw = feed.read_feed(spark, location)
    feed.write_request_tables(raw, out or scratch_location(spark, "ingest_shop_feed"))
    return feed.feed_status(raw)


def parse_sale_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Typed headers of the feed's new-sale requests; their lines and payments are written under ``out``."""
    docs = requests.parse_sale_requests(feed.read_feed(spark, location))
    _stored(spark, "parse_sale_requests", out, lines=docs.lines, payments=docs.payments)
    return docs.headers.select("seq", "invoice_no", "invoice_date", "customer_type", "customer_name", "phone",
                               "subtotal", "received", "balance", "rows_sent", "n_lines", "n_payments")


def parse_purchase_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Typed headers of the feed's purchase requests; their lines are written under ``out``."""
    docs = requests.parse_purchase_requests(feed.read_feed(spark, location))
    _stored(spark, "parse_purchase_requests", out, lines=docs.lines)
    return docs.headers.select("seq", "distributor_id", "bill_no", "bill_date", "due_date", "bill_type",
                               "gst_mode", "grand_total", "rounded_grand_total", "n_lines")


def validate_sales(spark: SparkSession, location: str, out: str | None = None,
                   feed_at: str | None = None) -> DataFrame:
    """First broken rule of every new-sale request; refused requests are written under ``out``."""
    docs = requests.parse_sale_requests(feed.read_feed(spark, feed_at or location))
    verdicts = intake.validate_sales(docs.headers)
    _stored(spark, "validate_sales", out, refused=verdicts.where(~F.col("accepted")))
    return verdicts.select("seq", "accepted", "reason")


def validate_purchases(spark: SparkSession, location: str, out: str | None = None,
                       feed_at: str | None = None) -> DataFrame:
    """First broken rule of every purchase request; refused requests are written under ``out``."""
    docs = requests.parse_purchase_requests(feed.read_feed(spark, feed_at or location))
    verdicts = intake.validate_purchases(load_tables(spark, location), docs.headers, docs.lines)
    _stored(spark, "validate_purchases", out, refused=verdicts.where(~F.col("accepted")))
    return verdicts.select("seq", "accepted", "reason")


def build_login_audit(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """The sign-in audit log built from the feed, also appended to the log table under ``out``."""
    log = audit.build_login_audit(feed.read_feed(spark, location))
    log.write.mode("append").parquet(f"{out or scratch_location(spark, 'build_login_audit')}/login_audit")
    return log


# The audit screen's standing query: failed sign-ins over the feed's days.
AUDIT_START = dt.date(2027, 1, 1)
AUDIT_END = dt.date(2027, 1, 9)


def login_audit(spark: SparkSession, location: str, start: dt.date = AUDIT_START, end: dt.date = AUDIT_END,
                status: str = "failure", limit: int = 500) -> DataFrame:
    """Failed sign-in events of a date range, newest first."""
    log = audit.build_login_audit(feed.read_feed(spark, location))
    return audit.login_audit(log, start, end, None, status, limit)


# --- changes from the request feed -----------------------------------------
# Each publishes one new version of the stored tables under ``publish_to``, with
# the refused requests beside it, and returns the job's report. ``location`` may be a
# published version (see sources.tables.version_location); the folder ``feed_at`` then holds the feed.

def _published(spark: SparkSession, location: str, change: Callable[..., ChangeResult],
               publish_to: str | None, feed_at: str | None = None) -> DataFrame:
    """Apply ``change`` to the feed and publish what it produced."""
    return _publish(spark, location, change(load_tables(spark, location), feed.read_feed(spark, feed_at or location)), publish_to)


def _publish(spark: SparkSession, location: str, result: ChangeResult, publish_to: str | None) -> DataFrame:
    """Write all that a change of the tables at ``location`` produced; without a target, into a fresh scratch folder.

    Tables that only grew keep their files and get the new rows as added ones.
    The refused requests are written to ``refused/<version>`` before the version is published.
    """
    root = publish_to or scratch_location(spark, "changes")
    version = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    layout: dict[str, list[str | None]] = {}
    for name, rows in (result.appended or {}).items():
        added = f"{root}/versions/{version}/{name}-added.parquet"
        rows.write.parquet(added)
        layout[name] = [None, added]
    result.refused.write.parquet(f"{root}/refused/{version}")
    sinks.publish_version(spark, result.tables, root, current_paths(spark, location), version, layout)
    return result.summary


def _stored(spark: SparkSession, name: str, out: str | None, **parts: DataFrame | None) -> None:
    """Write a job's side outputs, one table each, under ``out`` or a fresh scratch folder."""
    root = out or scratch_location(spark, name)
    for part, rows in parts.items():
        if rows is not None:
            rows.write.parquet(f"{root}/{part}")


def post_sales(spark: SparkSession, location: str, publish_to: str | None = None,
               feed_at: str | None = None) -> DataFrame:
    """Post the feed's accepted new sales; one row per posted sale."""
    return _published(spark, location, sale_changes.post_sales, publish_to, feed_at)


def amend_sales(spark: SparkSession, location: str, publish_to: str | None = None,
                feed_at: str | None = None) -> DataFrame:
    """Apply the feed's sale edits; one row per edited invoice."""
    return _published(spark, location, sale_changes.amend_sales, publish_to, feed_at)


def apply_sale_payments(spark: SparkSession, location: str, publish_to: str | None = None,
                        feed_at: str | None = None) -> DataFrame:
    """Record the feed's later sale payments; one row per paid invoice."""
    return _published(spark, location, sale_changes.apply_sale_payments, publish_to, feed_at)


def delete_invoices(spark: SparkSession, location: str, publish_to: str | None = None,
                    feed_at: str | None = None) -> DataFrame:
    """Apply the feed's invoice deletions; one row per request."""
    return _published(spark, location, sale_changes.delete_invoices, publish_to, feed_at)


def post_purchases(spark: SparkSession, location: str, publish_to: str | None = None,
                   feed_at: str | None = None) -> DataFrame:
    """Post the feed's accepted purchase bills; one row per posted bill."""
    return _published(spark, location, purchase_changes.post_purchases, publish_to, feed_at)


def amend_purchases(spark: SparkSession, location: str, publish_to: str | None = None,
                    feed_at: str | None = None) -> DataFrame:
    """Apply the feed's purchase-bill edits; one row per edited bill."""
    return _published(spark, location, purchase_changes.amend_purchases, publish_to, feed_at)


def delete_purchases(spark: SparkSession, location: str, publish_to: str | None = None,
                     feed_at: str | None = None) -> DataFrame:
    """Apply the feed's purchase-bill deletions; one row per request."""
    return _published(spark, location, purchase_changes.delete_purchases, publish_to, feed_at)


def post_supplier_payments(spark: SparkSession, location: str, publish_to: str | None = None,
                           feed_at: str | None = None) -> DataFrame:
    """Validate and record the feed's supplier payments; one row per request."""
    return _published(spark, location, purchase_changes.post_supplier_payments, publish_to, feed_at)


def upsert_products(spark: SparkSession, location: str, publish_to: str | None = None,
                    feed_at: str | None = None) -> DataFrame:
    """Apply the feed's product requests; the catalogue afterwards."""
    return _published(spark, location, master_changes.upsert_products, publish_to, feed_at)


def add_distributors(spark: SparkSession, location: str, publish_to: str | None = None,
                     feed_at: str | None = None) -> DataFrame:
    """Apply the feed's new-distributor requests; one row per request."""
    return _published(spark, location, master_changes.add_distributors, publish_to, feed_at)


def add_manual_stock(spark: SparkSession, location: str, publish_to: str | None = None,
                     feed_at: str | None = None) -> DataFrame:
    """Apply the feed's stock receipts without a bill; one row per changed batch."""
    return _published(spark, location, master_changes.add_manual_stock, publish_to, feed_at)


def adjust_batches(spark: SparkSession, location: str, publish_to: str | None = None,
                   feed_at: str | None = None) -> DataFrame:
    """Apply the feed's batch corrections; one row per request."""
    return _published(spark, location, master_changes.adjust_batches, publish_to, feed_at)


def apply_loyalty_commands(spark: SparkSession, location: str, publish_to: str | None = None,
                           feed_at: str | None = None) -> DataFrame:
    """Apply the feed's card commands; one row per card afterwards."""
    return _published(spark, location, loyalty_changes.apply_loyalty_commands, publish_to, feed_at)


def allocate_first_expiry(spark: SparkSession, location: str) -> DataFrame:
    """Allocate every sale line to the earliest-expiring batch that covers it."""
    return stock.allocate_sales_to_batches(load_tables(spark, location))


def dashboard_snapshot(spark: SparkSession, location: str, as_of: dt.date = AS_OF,
                       custom: tuple = DASHBOARD_CUSTOM) -> DataFrame:
    """Every dashboard panel as of a date, stacked as (panel, position, row JSON)."""
    return dashboard.dashboard_snapshot(load_tables(spark, location), as_of, custom)


def apply_shop_feed(spark: SparkSession, location: str, publish_to: str | None = None,
                    feed_at: str | None = None) -> DataFrame:
    """Apply the whole feed in the order of its requests and publish one new version of the tables.

    All files of the version are written under ``publish_to`` (by default a fresh
    scratch folder), with refused and unreadable requests beside it, and sign-ins are added to the log table there. Returns one
    row per request: whether it was applied, and by how much it changed the units in stock.
    """
    root = publish_to or scratch_location(spark, "apply_shop_feed")
    version = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    requests_made = feed.read_feed(spark, feed_at or location)
    report, refused, changed, layout = feed_apply.apply_shop_feed(load_tables(spark, location), requests_made,
                                                                  f"{root}/versions/{version}")
    refused.write.parquet(f"{root}/refused/{version}")
    audit.build_login_audit(requests_made).write.mode("append").parquet(f"{root}/login_audit")
    sinks.publish_version(spark, changed, root, current_paths(spark, location), version, layout)
    return report


def close_shop_days(spark: SparkSession, location: str, publish_to: str | None = None,
                    feed_at: str | None = None) -> DataFrame:
    """Close each day of the feed on top of the version of the day before; one row per day with the position it leaves.

    Versions are published under ``publish_to`` (by default a fresh scratch folder). Days closed there before stay as they are.
    """
    return day_close.close_days(feed.read_feed(spark, feed_at or location), location, publish_to or scratch_location(spark, "close_shop_days"))


# --- streams ---------------------------------------------------------------
# Each runs its stream over everything available (checkpointed under the
# session's checkpoint folder) and returns the final result.

def stream_sales_totals(spark: SparkSession, location: str) -> DataFrame:
    """Hourly sale counts and totals kept by a stream over the invoices."""
    work = scratch_location(spark, "stream_sales_totals")
    stream = stream_table(spark, location, "invoices", TABLE_SCHEMAS["invoices"])
    sales_totals.run_sales_totals(stream, f"{work}/sink", f"{work}/checkpoint")
    return sales_totals.read_sales_totals(spark, f"{work}/sink")


def stream_stock_levels(spark: SparkSession, location: str) -> DataFrame:
    """Batch levels kept by a stream of receipts and sales built from the stored rows."""
    work = scratch_location(spark, "stream_stock_levels")
    stock_levels.stock_movements(load_tables(spark, location)).write.parquet(f"{work}/movements")
    stream = stream_folder(spark, f"{work}/movements", stock_levels.MOVEMENT)
    stock_levels.run_stock_levels(stream, f"{work}/sink", f"{work}/checkpoint")
    return stock_levels.read_stock_levels(spark, f"{work}/sink")


def stream_current_sales(spark: SparkSession, location: str) -> DataFrame:
    """Every day's sale totals kept by a stream of the feed's sales, edits and deletions."""
    work = scratch_location(spark, "stream_current_sales")
    t = load_tables(spark, location)
    current_sales.run_current_sales(t, stream_table(spark, location, "shop_feed", FEED_SCHEMA), f"{work}/sink", f"{work}/checkpoint")
    return current_sales.read_current_sales(t, f"{work}/sink")


def stream_loyalty_cards(spark: SparkSession, location: str) -> DataFrame:
    """Card state per phone kept by a stream of the feed's loyalty commands."""
    work = scratch_location(spark, "stream_loyalty_cards")
    t = load_tables(spark, location)
    stream = stream_table(spark, location, "shop_feed", FEED_SCHEMA)
    loyalty_cards.run_loyalty_stream(t, stream, f"{work}/sink", f"{work}/checkpoint")
    return loyalty_cards.read_loyalty_cards(spark, t, f"{work}/sink")


def stream_feed_ingest(spark: SparkSession, location: str) -> DataFrame:
    """The feed ingested as a stream: one row per distinct request."""
    work = scratch_location(spark, "stream_feed_ingest")
    stream = stream_table(spark, location, "shop_feed", FEED_SCHEMA)
    feed_ingest.run_feed_ingest(stream, f"{work}/out", f"{work}/checkpoint")
    return feed_ingest.read_feed_status(spark, f"{work}/out")


# --- whole documents and purchase total checks ------------------------------

def invoice_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every sale with its lines and tenders nested."""
    return documents.invoice_documents(load_tables(spark, location))


def purchase_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every purchase bill with its lines and linked payments nested."""
    return documents.purchase_documents(load_tables(spark, location))


def purchase_total_check(spark: SparkSession, location: str) -> DataFrame:
    """Purchase bills whose stored totals disagree with their lines."""
    return documents.purchase_total_check(load_tables(spark, location))


# --- searches, accounts and checks --------------------------------------------

# The standing searches that the register and stock screens are checked with.
SALE_SEARCHES = [{"start": dt.date(2026, 10, 1), "end": dt.date(2026, 12, 31), "status": "Unpaid"}, {"pay_type": "Cash"},
                 {"party": "SHA", "status": "Partial"}, {"party": "9%5", "pay_type": "UPI", "status": "paid"}]
PURCHASE_SEARCHES = [{"start": dt.date(2026, 10, 1), "end": dt.date(2026, 12, 31)}, {"q": "TRAD", "status": "Partial"},
                     {"q": "_/0%1", "status": "Paid"}, {"start": dt.date(2026, 1, 1), "q": "27", "status": "Unpaid"}]
STOCK_SEARCHES = [{"item_id": 1}, {"q": "rice"}, {"q": "dal%5", "include_zero": True},
                  {"item_id": 2, "q": "DAL", "include_zero": True}]


def search_sales(spark: SparkSession, location: str, searches: list[dict] | None = None) -> DataFrame:
    """Answer a batch of searches of the sales register."""
    return sales.search_sales(load_tables(spark, location), searches or SALE_SEARCHES)


def search_purchases(spark: SparkSession, location: str, searches: list[dict] | None = None) -> DataFrame:
    """Answer a batch of searches of the purchase register."""
    return purchases.search_purchases(load_tables(spark, location), searches or PURCHASE_SEARCHES)


def search_stock(spark: SparkSession, location: str, as_of: dt.date = AS_OF, searches: list[dict] | None = None) -> DataFrame:
    """Answer a batch of searches of the stock listing."""
    return stock.search_stock(load_tables(spark, location), as_of, searches or STOCK_SEARCHES)


def supplier_statement(spark: SparkSession, location: str) -> DataFrame:
    """Every distributor's bills and payments with the balance after each."""
    return accounts.supplier_statement(load_tables(spark, location))


def customer_accounts(spark: SparkSession, location: str) -> DataFrame:
    """One account for each customer's phone number."""
    return accounts.customer_accounts(load_tables(spark, location))


def stock_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Units received, sold and in stock of every product, and the difference."""
    return product_checks.stock_reconciliation(load_tables(spark, location))


def settle_supplier_accounts(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What is still owed on each purchase bill once all payments and advances are settled."""
    return accounts.settle_supplier_accounts(load_tables(spark, location), as_of)


def month_end_stock(spark: SparkSession, location: str) -> DataFrame:
    """Stock and its cost at every month end, for each product that had any."""
    return stock_history.month_end_stock(load_tables(spark, location))


# Blocks of four weeks that the standing forecast covers: one in the past to judge it by, and the coming one.
FORECAST_TEST, FORECAST_START = dt.date(2026, 12, 4), dt.date(2027, 1, 1)


def demand_forecast(spark: SparkSession, location: str, test_start: dt.date = FORECAST_TEST,
                    start: dt.date = FORECAST_START) -> DataFrame:
    """Weekly sales forecasts of the products selling now."""
    return forecast.demand_forecast(load_tables(spark, location), test_start, start)


def repair_sale_items(spark: SparkSession, location: str, publish_to: str | None = None) -> DataFrame:
    """Give sale lines without a product the one they belong to; one row per such line."""
    return _publish(spark, location, line_repair.repair_sale_items(load_tables(spark, location)), publish_to)


def items_bought_together(spark: SparkSession, location: str, least_bills: int = 5) -> DataFrame:
    """Pairs of products that customers buy on the same bill."""
    return product_checks.items_bought_together(load_tables(spark, location), least_bills)


def reorder_plan(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Selling products with the days that their stock lasts and their last purchase."""
    return reorder.reorder_plan(load_tables(spark, location), as_of)


def audit_shop_tables(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Rows that break the rules of the stored tables, counted by rule; their ids are written under ``out``."""
    root = out or scratch_location(spark, "audit_shop_tables")
    return table_audit.audit_shop_tables(load_tables(spark, location), f"{root}/broken_rows")


REPORT_PACK = (sales_top_items, sales_least_items, sales_hourly, sales_daily, sales_weekly, sales_monthly, sales_summary,
               sales_by_tax_slab, purchase_summary, purchase_top_items, purchase_by_distributor, purchase_daily,
               purchase_weekly, purchase_monthly, purchase_payment_modes, profit_summary, profit_by_item, profit_daily,
               profit_monthly, gstr1_register, gstr2a_register, gstr3b_summary, hsn_sales_summary, hsn_purchase_summary)


def write_report_pack(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write the shop's reports as JSON, each in its folder under ``out``; returns the manifest of their row counts.

    The manifest is written last, so a pack that has one is whole.
    """
    root = out or scratch_location(spark, "report_pack")
    written = None
    for report in REPORT_PACK:
        path = sinks.write_report(report(spark, location), f"{root}/{report.__name__}")
        rows = spark.read.text(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(report.__name__).alias("report"), "rows")
        written = written.unionAll(rows) if written else rows
    written.coalesce(1).write.json(f"{root}/manifest")
    return spark.read.schema("report string, rows long").json(f"{root}/manifest")
