"""Building small shop tables inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kirana.sources.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from kirana.sources.tables import ShopTables


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A stored table from partial rows; missing columns are NULL."""
    schema = TABLE_SCHEMAS[name]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def shop(spark: SparkSession, **tables: list[dict]) -> ShopTables:
    return ShopTables.from_frames(spark, {n: table(spark, n, rows) for n, rows in tables.items()})


def feed(spark: SparkSession, requests: list[tuple]) -> DataFrame:
    """A request feed from (seq, kind, body) tuples, received a minute apart."""
    base = dt.datetime(2027, 1, 1, 9, 0)
    rows = [(seq, base + dt.timedelta(minutes=seq), kind, body) for seq, kind, body in requests]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
