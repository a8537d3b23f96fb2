"""The till's request feed: de-duplication, JSON validity and per-kind request tables.

Each feed row is one request to the till back end (``seq`` gives arrival
order, ``kind`` its type, ``body`` the JSON text sent). A request can be
delivered more than once; copies share a seq. Bodies are read with a
declared schema per kind in which every scalar is text, so each job decides
how to read numbers, and nested rows and payments stay arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.sources.schemas import FEED_SCHEMA

S = T.StringType()


def _obj(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


def _rows(*names: str) -> T.ArrayType:
    return T.ArrayType(_obj(*names))


SALE_ROW = _rows("itemName", "code", "invId", "hsn", "batchNo", "expDate", "mrp", "qty", "price",
                 "discount", "tax", "amount")
SALE_PAYMENTS = _rows("type", "payType", "amount")
SALE_TOTALS = _obj("grandTotal", "billDiscount", "billDiscountValue", "finalTotal", "roundOffEnabled",
                   "roundedFinalTotal", "roundOffDiff", "received", "balance")
PURCHASE_ROW = _rows("itemName", "code", "hsn", "batchNo", "expDate", "discount", "mrp", "qty", "freeQty",
                     "purchasePrice", "salePrice", "tax", "amount")
PURCHASE_TOTALS = _obj("subTotal", "taxTotal", "grandTotal", "roundOffEnabled", "roundOffDiff",
                       "roundedGrandTotal")


def _body(scalars: tuple[str, ...], **nested: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S, True) for n in scalars]
    fields += [T.StructField(n, dtype, True) for n, dtype in nested.items()]
    return T.StructType(fields)


_SALE_FIELDS = ("invoiceNo", "invoiceDate", "customerType", "customerName", "phone", "customerGstin",
                "createdBy")
_PURCHASE_FIELDS = ("distributorId", "billNo", "billDate", "dueDate", "billType", "gstMode", "createdBy")

# Body schema of every request kind the till sends.
BODY_SCHEMAS: dict[str, T.StructType] = {
    "sale": _body(_SALE_FIELDS, rows=SALE_ROW, payments=SALE_PAYMENTS, totals=SALE_TOTALS),
    "sale_edit": _body(_SALE_FIELDS + ("invoiceId", "id", "updatedBy"), rows=SALE_ROW,
                       payments=SALE_PAYMENTS, totals=SALE_TOTALS),
    "sale_payment": _body(("invoiceId", "payType", "mode", "amount")),
    "purchase": _body(_PURCHASE_FIELDS, rows=PURCHASE_ROW, totals=PURCHASE_TOTALS),
    "purchase_edit": _body(_PURCHASE_FIELDS + ("purchaseId", "updatedBy"), rows=PURCHASE_ROW,
                           totals=PURCHASE_TOTALS, payments=_rows("type", "mode", "amount")),
    "purchase_payment": _body(("distributorId", "purchaseId", "payDate", "mode", "amount", "referenceNo",
                               "note")),
    "item": _body(("id", "name", "code", "hsn", "category", "mrp", "salePrice", "purchasePrice", "tax",
                   "packSize", "bagSalePrice", "is_primary")),
    "distributor": _body(("name", "gstin", "phone")),
    "stock_receipt": _body(("itemId", "batchNo", "expDate", "qty", "mrp", "purchasePrice", "salePrice",
                            "taxPct", "gstFlag", "userId")),
    "batch_edit": _body(("inventoryId", "batch_no", "exp_date", "current_qty", "updatedBy")),
    "card_issue": _body(("phone", "customerName", "preFilledStamps", "createdBy")),
    "card_stamp": _body(("cardId", "invoiceId", "invoiceNo", "invoiceAmount", "stampedBy")),
    "card_unstamp": _body(("cardId", "fromStampNo")),
    "card_redeem": _body(("cardId", "invoiceId", "invoiceNo")),
    "card_delete": _body(("cardId",)),
    "invoice_delete": _body(("id",)),
    "purchase_delete": _body(("id",)),
    "login": _body(("username", "status", "ip", "userAgent", "userId")),
    "logout": _body(("userId", "username", "ip", "userAgent")),
}

REQUEST_KINDS = tuple(BODY_SCHEMAS)


def read_feed(spark: SparkSession, location: str) -> DataFrame:
    """The raw request feed stored at ``{location}/shop_feed.parquet``."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{location.rstrip('/')}/shop_feed.parquet")


def is_json_object(body: Column | str) -> Column:
    """True when the text is one well-formed JSON object and nothing else; its keys may repeat.

    The text is counted as an element of an array: it must be the only one there,
    and an element added after it must be the second. Cut-off text, trailing text
    and several values fail one of the two. The parser also takes single quotes,
    which JSON does not allow outside strings.
    """
    text = F.col(body) if isinstance(body, str) else body
    unquoted = F.regexp_replace(text, r'"([^"\\]|\\.)*+"', "")
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{") & ~unquoted.contains("'")
                      & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
                      & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2), F.lit(False))


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per seq with the number of copies delivered.

    Copies are identical rows, so any one of them stands for the request.
    """
    return (feed.groupBy("seq")
            .agg(F.any_value("received_at").alias("received_at"), F.any_value("kind").alias("kind"),
                 F.any_value("body").alias("body"), F.count(F.lit(1)).cast("int").alias("copies")))


def feed_status(feed: DataFrame) -> DataFrame:
    """seq, received_at, kind, parsed and copies for every distinct request."""
    return (distinct_requests(feed)
            .select("seq", "received_at", "kind", is_json_object("body").alias("parsed"), "copies"))


def quarantined(feed: DataFrame) -> DataFrame:
    """Requests whose body is not a JSON object, with reason 'invalid_json'."""
    return (distinct_requests(feed).where(~is_json_object("body"))
            .select("seq", "received_at", "kind", "body", F.lit("invalid_json").alias("reason")))


def requests_of(feed: DataFrame, kind: str, deduplicated: bool = False) -> DataFrame:
    """Parsed requests of one kind: seq, received_at and the body's fields.

    A feed that already holds one row per seq (the output of
    :func:`distinct_requests`, recognised by its ``copies`` column, or any
    feed passed with ``deduplicated=True``) is not de-duplicated again.
    """
    rows = feed.where(F.col("kind") == kind)
    if not deduplicated and "copies" not in feed.columns:
        rows = distinct_requests(rows)
    body = F.from_json(F.col("body"), BODY_SCHEMAS[kind])
    return (rows.where(is_json_object("body"))
            .select("seq", "received_at", body.alias("b")).select("seq", "received_at", "b.*"))


def write_request_tables(feed: DataFrame, location: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write one request table per kind plus the quarantine under ``location``.

    The de-duplicated feed is written once first, so every per-kind table
    reads a feed without copies instead of repeating the de-duplication.
    Returns the path of every table written.
    """
    base = location.rstrip("/")
    staged_path = f"{base}/distinct_feed"
    distinct_requests(feed).write.mode(mode).parquet(staged_path)
    staged = feed.sparkSession.read.parquet(staged_path)
    paths = {}
    for kind in REQUEST_KINDS:
        path = f"{base}/requests/{kind}"
        requests_of(staged, kind, deduplicated=True).write.mode(mode).parquet(path)
        paths[kind] = path
    paths["quarantine"] = f"{base}/quarantine"
    (staged.where(~is_json_object("body"))
     .select("seq", "received_at", "kind", "body", F.lit("invalid_json").alias("reason"))
     .write.mode(mode).parquet(paths["quarantine"]))
    return paths


# Reference SQL (DuckDB) for the feed status over the raw feed.
FEED_STATUS_SQL = """
SELECT seq, any_value(received_at) AS received_at, any_value(kind) AS kind,
       CASE WHEN json_valid(any_value(body)) THEN json_type(any_value(body)) = 'OBJECT' ELSE false END AS parsed,
       count(*)::INT AS copies
FROM shop_feed GROUP BY seq
"""
