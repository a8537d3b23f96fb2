"""Giving sale lines that lost their product link the product they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.text import strip_ws
from kirana.plans.changes import ChangeResult
from kirana.sources.tables import ShopTables, conform_to


def plain_name(column: str) -> Column:
    """A name without letter case and white space of any kind; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(column, r"(?U)[\s\p{Z}]+", "")), F.lit(""))


def repair_sale_items(t: ShopTables) -> ChangeResult:
    """Find the product of sale lines without one: by code, else by name. The summary has line_id, item_id, matched_by.

    Where several products match at the step that finds any, the line stays undecided: a wrong link is worse than none.
    The new ``invoice_lines`` differ only in the item_id of the lines matched here.
    """
    def known(key: Column, name: str) -> DataFrame:
        return (t.products.select(key.alias(name), "id").where(F.col(name).isNotNull()).groupBy(name)
                .agg(F.min("id").alias(f"{name}_id"), F.count(F.lit(1)).alias(f"{name}_n")))

    lost = t.invoice_lines.join(t.products.select(F.col("id").alias("item_id")), "item_id", "left_anti").select(
        F.col("id").alias("line_id"), F.nullif(strip_ws("item_code"), F.lit("")).alias("code"), plain_name("item_name").alias("name"))
    found = (lost.join(known(F.nullif(strip_ws("code"), F.lit("")), "code"), "code", "left")
             .join(known(plain_name("name"), "name"), "name", "left"))
    by = F.when(F.col("code_n") == 1, "code").when(F.col("code_n").isNull() & (F.col("name_n") == 1), "name")
    summary = found.select("line_id", F.when(by == "code", F.col("code_id")).when(by == "name", F.col("name_id")).alias("item_id"),
                           by.alias("matched_by"))
    linked = summary.where(F.col("item_id").isNotNull()).select(F.col("line_id").alias("id"), F.col("item_id").alias("_found"))
    lines = t.invoice_lines.join(linked, "id", "left").withColumn("item_id", F.coalesce("_found", "item_id"))
    refused = summary.limit(0).select(F.lit(None).cast("long").alias("seq"), F.lit("").alias("kind"), F.lit("").alias("reason"))
    return ChangeResult(summary, {"invoice_lines": conform_to(lines, "invoice_lines")}, refused)
