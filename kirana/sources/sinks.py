"""Writing reports and publishing new versions of the stored tables.

A change run writes every table it changed into a new version folder and
publishes the version last, as a manifest naming the path of every table
(unchanged tables keep pointing at their current files). Readers open a
version through its manifest, so they see either the old or the new
tables, never a mix. One writer at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kirana.sources.schemas import STORED_TABLES
from kirana.sources.tables import ShopTables, load_tables, version_location


def write_report(df: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists") -> str:
    """Write one report as JSON lines (or Parquet/CSV) and return its path."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    return path


def publish_version(spark: SparkSession, changed: dict[str, DataFrame], root: str,
                    current: dict[str, list[str]], version: str | None = None,
                    layout: dict[str, list[str | None]] | None = None, replace: bool = False) -> str:
    """Publish a new version of the stored tables under ``root`` as a manifest.

    ``current`` maps every stored table to the paths of its current files.
    Tables in ``layout`` are already written: each is the list of files that
    make it up, ``None`` standing for its current files (a table that only
    grew is its old files plus the added ones). Other tables in ``changed``
    are written under ``root/versions/<version>``. The manifest, written
    last, names every file of every table. ``replace`` lets a run that was stopped publish its version again. Returns the version name.
    """
    version = version or dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    base = f"{root.rstrip('/')}/versions/{version}"
    paths: dict[str, list[str]] = {n: current[n] for n in STORED_TABLES}
    for name, files in (layout or {}).items():
        paths[name] = [p for f in files for p in (current[name] if f is None else [f])]
    for name, df in changed.items():
        if layout and name in layout:
            continue
        path = f"{base}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = [path]
    manifest = spark.createDataFrame([(n, p, version) for n in STORED_TABLES for p in paths[n]],
                                     "table string, path string, version string")
    manifest.coalesce(1).write.mode("overwrite" if replace else "errorifexists").json(version_location(root, version))
    return version


def open_version(spark: SparkSession, root: str, version: str) -> ShopTables:
    """The stored tables as published in one version."""
    return load_tables(spark, version_location(root, version))
