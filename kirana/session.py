"""Spark session settings and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution with skew
# handling, and timestamps read as shop-local wall clock without conversion.
SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kirana",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so spark-submit decides; locally pass
    e.g. ``"local[8]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A local session without one gets a fresh folder under /tmp;
    a cluster session without one is refused, since a machine-local folder
    would not be visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir() or base
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for it")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh scratch folder and read back, for a result that several tables derive from.

    What reads it then neither repeats the work nor depends on the executors that did it.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run functions that start Spark jobs at the same time, for jobs that don't depend on each other; gives their results."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]]
