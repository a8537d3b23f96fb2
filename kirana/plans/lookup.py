"""Catalogue and distributor search, and the catalogue export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.functions.text import contains_pattern
from kirana.sources.tables import ShopTables


def _terms(spark: SparkSession, terms: list[str]) -> DataFrame:
    """The batch of search terms as a small table, broadcast to the matching join."""
    return F.broadcast(spark.createDataFrame([(t,) for t in terms], "term string"))


def _search(rows: DataFrame, terms: DataFrame, fields: list[str], key: str, k: int) -> DataFrame:
    """Rows whose fields contain the term, ignoring case; '%' and '_' in a term are wildcards.

    The term table is a request's batch of terms (a handful), so the
    non-equi join broadcasts it and streams the catalogue once.
    """
    k = k if 1 <= k <= 20 else 8
    pattern = F.concat(F.lit("%"), F.replace(F.col("term"), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    cond = None
    for f in fields:
        hit = F.coalesce(F.ilike(F.col(f), pattern), F.lit(False))
        cond = hit if cond is None else cond | hit
    matched = terms.where(F.col("term") != "").join(rows, cond, "inner")
    w = Window.partitionBy("term").orderBy("name", key)
    return matched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def search_items(t: ShopTables, terms: list[str], k: int = 8) -> DataFrame:
    """Per term, the first k products by name whose name, code or HSN contains it."""
    products = t.products.select(F.col("id").alias("product_id"), "name", "code", "hsn")
    return (_search(products, _terms(t.spark, terms), ["name", "code", "hsn"], "product_id", k)
            .select("term", F.col("rank").cast("int"), "product_id", "name", "code"))


def search_distributors(t: ShopTables, terms: list[str], k: int = 8) -> DataFrame:
    """Per term, the first k distributors by name whose name, GSTIN or phone contains it."""
    rows = t.distributors.select(F.col("id").alias("distributor_id"), "name", "gstin", "phone")
    return (_search(rows, _terms(t.spark, terms), ["name", "gstin", "phone"], "distributor_id", k)
            .select("term", F.col("rank").cast("int"), "distributor_id", "name", "gstin", "phone"))


def item_catalog(t: ShopTables, q: str | None = None, limit: int | None = None) -> DataFrame:
    """The product catalogue by name; missing HSN and category read as ''."""
    rows = t.products
    if q:
        pattern = contains_pattern(q)
        rows = rows.where(F.col("name").ilike(pattern) | F.col("code").ilike(pattern)
                          | F.coalesce(F.col("hsn").ilike(pattern), F.lit(False)))
    out = (rows.select("id", "name", "code", F.coalesce("hsn", F.lit("")).alias("hsn"),
                       F.coalesce("category", F.lit("")).alias("category"), "mrp", "sale_price",
                       "purchase_price", "tax_pct", "pack_size", "bag_sale_price", "is_primary")
           .orderBy("name", "id"))
    return out.limit(limit) if limit else out


# Reference SQL (DuckDB) for the catalogue reads with the standing terms.

PRODUCT_CATALOG_SQL = """
SELECT id, name, code, coalesce(hsn, '') AS hsn, coalesce(category, '') AS category, mrp, sale_price, purchase_price,
       tax_pct, pack_size, bag_sale_price, is_primary FROM products
"""

SEARCH_PRODUCTS_SQL = """
WITH terms(term) AS (VALUES ('rice'), ('DAL'), ('8900'), ('5%'), ('a_b'), ('')),
m AS (SELECT t.term, p.id, p.name, p.code FROM terms t JOIN products p
      ON t.term <> '' AND (p.name ILIKE '%' || t.term || '%' OR p.code ILIKE '%' || t.term || '%'
                           OR coalesce(p.hsn ILIKE '%' || t.term || '%', false))),
r AS (SELECT term, row_number() OVER (PARTITION BY term ORDER BY name COLLATE C, id)::INT AS rank, id AS product_id,
             name, code FROM m)
SELECT * FROM r WHERE rank <= 8
"""

SEARCH_DISTRIBUTORS_SQL = """
WITH terms(term) AS (VALUES ('traders'), ('27'), ('98'), ('_'), ('')),
m AS (SELECT t.term, d.* FROM terms t JOIN distributors d
      ON t.term <> '' AND (coalesce(d.name ILIKE '%' || t.term || '%', false)
                           OR coalesce(d.gstin ILIKE '%' || t.term || '%', false)
                           OR coalesce(d.phone ILIKE '%' || t.term || '%', false))),
r AS (SELECT term, row_number() OVER (PARTITION BY term ORDER BY name COLLATE C, id)::INT AS rank, id AS distributor_id,
             name, gstin, phone FROM m)
SELECT * FROM r WHERE rank <= 8
"""
