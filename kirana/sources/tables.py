"""Typed scans of the stored shop tables.

Tables live as Parquet under one location, ``{location}/{table}.parquet``
(a file or a folder of part files). Each is read under its declared schema,
so columns that older files lack come back as NULL and extra columns are
dropped; no row is filtered, trimmed or de-duplicated on the way in.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.schemas import STORED_TABLES, TABLE_SCHEMAS

# Tables that may be absent from an older installation; they read as empty.
OPTIONAL_TABLES = ("stock_batches",)

# The folder that holds one manifest for each published version: the files that make up its tables.
MANIFESTS = "manifests"


def conform_legacy(df: DataFrame, table: str) -> DataFrame:
    """Bring a table read under its schema into the one shape later jobs use.

    Missing legacy columns are already NULL after a schema-on-read scan; the
    only value rule is that an unknown free quantity on a purchase line means
    no free units.
    """
    if table == "purchase_lines":
        df = df.withColumn("free_qty", F.coalesce(F.col("free_qty"), F.lit(0).cast("decimal(12,3)")))
    return df


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one stored table under its declared schema and conform it."""
    return read_path(spark, f"{location.rstrip('/')}/{table}.parquet", table)


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table's files at ``path`` under the table's declared schema."""
    schema = TABLE_SCHEMAS[table]
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        if table not in OPTIONAL_TABLES:
            raise
        df = spark.createDataFrame([], schema)
    return conform_legacy(df, table)


class ShopTables:
    """The bundle of stored shop tables, read lazily on first use.

    Build it from a storage location with :func:`load_tables`, or from
    ready DataFrames with :meth:`from_frames` (tables not given are empty).
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, code_periods: DataFrame | None = None):
        self.spark = spark
        # Which product has a code while requests are applied in order: item_code, item_id, since and until (seq).
        self.code_periods = code_periods
        self.location = location
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> ShopTables:
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.location is None:
                df = self.spark.createDataFrame([], TABLE_SCHEMAS[name])
            else:
                df = read_table(self.spark, self.location, name)
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def sale_line_count(self) -> int:
        """How many sale lines are stored, counted on first use."""
        return self.invoice_lines.count()

    def replace(self, **frames: DataFrame) -> ShopTables:
        """A new bundle with some tables swapped for new versions."""
        merged = {n: self.table(n) for n in STORED_TABLES}
        merged.update(frames)
        return ShopTables(self.spark, None, merged, self.code_periods)

    def with_code_periods(self, code_periods: DataFrame) -> ShopTables:
        """The same tables, with lines resolved to the product that has their code when their request is applied."""
        return ShopTables(self.spark, self.location, self._frames, code_periods)

    def items(self):
        return [(n, self.table(n)) for n in STORED_TABLES]


def version_location(root: str, version: str) -> str:
    """The location of a version published under ``root``; every job accepts it in place of a folder of tables."""
    return f"{root.rstrip('/')}/{MANIFESTS}/{version}"


def current_paths(spark: SparkSession, location: str) -> dict[str, list[str]]:
    """The files of every stored table at a location: a folder of tables, or a published version."""
    if location.rstrip("/").split("/")[-2:-1] != [MANIFESTS]:
        return {n: [f"{location.rstrip('/')}/{n}.parquet"] for n in STORED_TABLES}
    files: dict[str, list[str]] = {}
    for r in spark.read.json(location).select("table", "path").collect():
        files.setdefault(r["table"], []).append(r["path"])
    return files


def load_tables(spark: SparkSession, location: str) -> ShopTables:
    """Open the stored shop tables at ``location``: a folder of tables, or a published version."""
    if location.rstrip("/").split("/")[-2:-1] != [MANIFESTS]:
        return ShopTables(spark, location)
    frames = {}
    for name, parts in current_paths(spark, location).items():
        frames[name] = read_path(spark, parts[0], name)
        for added in parts[1:]:
            frames[name] = frames[name].unionByName(read_path(spark, added, name))
    return ShopTables(spark, None, frames)


def table_row_counts(t: ShopTables) -> DataFrame:
    """One row per stored table with its row count as loaded.

    The counts of all eleven tables are computed in one job: each table
    contributes a single partial count, and the union is tiny.
    """
    parts = [t.table(name).select(F.lit(name).alias("table"), F.lit(1).alias("one"))
             .groupBy("table").agg(F.count("one").alias("rows")) for name in STORED_TABLES]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    names = t.spark.createDataFrame([(n,) for n in STORED_TABLES], "table string")
    return (names.join(counted, "table", "left")
            .select("table", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def conform_to(df: DataFrame, table: str) -> DataFrame:
    """Select ``df`` in the declared column order and types of ``table``; absent columns are NULL."""
    cols = []
    for field in TABLE_SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Reference SQL (DuckDB): the row count of every stored table.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*)::BIGINT AS rows FROM {name}" for name in STORED_TABLES)
