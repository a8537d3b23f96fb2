"""Ordered per-key folds and the floored running stock level.

Some shop rules are a true sequence: a stamp card's state after each
command, the earliest-expiring batch that can still cover a sale line.
These run as a *keyed fold*: rows are hash-partitioned by key and sorted by
(key, order) inside each partition, then a partition's rows stream through
a Python step function in Arrow batches. Only the state of the key being
processed is held in memory, never a whole group, so a key holding a large
share of the rows costs time in one task but not memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

FoldFn = Callable[[tuple, Iterable[dict]], Iterable[dict]]


def ship_with_tasks() -> None:
    """Send this package's step functions to Python workers by value.

    Workers then need only pandas and pyarrow, not an installed copy of the
    package; a cluster that installs the package anyway loses nothing.
    """
    import kirana

    cloudpickle.register_pickle_by_value(kirana)


def keyed_fold(df: DataFrame, keys: list[str], order: list[str], fold: FoldFn,
               schema: T.StructType | str, partitions: int | None = None) -> DataFrame:
    """Apply ``fold(key, rows)`` to each key's rows in ``order``; it yields output dicts.

    ``rows`` is an iterator of dicts (one per input row, in order) that must
    be consumed before the next key starts.
    """
    ship_with_tasks()
    parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    arranged = df.repartition(int(parts), *keys).sortWithinPartitions(*keys, *order)
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = to_arrow_schema(out_schema)

        def rows() -> Iterator[dict]:
            for batch in batches:  # Python values: ids stay exact beside NULLs
                yield from batch.to_pylist()

        buffered: list[dict] = []
        for key, group in _group_stream(rows(), keys):
            for row in fold(key, group):
                buffered.append(row)
                if len(buffered) >= 10_000:
                    yield pa.RecordBatch.from_pylist(buffered, schema=made)
                    buffered = []
        if buffered:
            yield pa.RecordBatch.from_pylist(buffered, schema=made)

    return arranged.mapInArrow(run, out_schema)


def _group_stream(rows: Iterator[dict], keys: list[str]):
    """Split a key-sorted row stream into (key, iterator-of-rows) runs, lazily."""
    return itertools.groupby(rows, key=lambda r: tuple(r[k] for k in keys))


def floored_level(opening: Column, movement: Column, keys: list[str], order: list[str]) -> tuple[Column, Column]:
    """Running stock level when every movement is applied and then floored at 0.

    With S the running sum of the opening level and the movements, the level
    after each step is S − min(0, running minimum of S). Returns the column
    for the level after each movement and the running sum itself; both are
    windows over the key ordered by ``order``.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = opening + F.sum(movement).over(w)
    lowest = F.min(running).over(w)
    return running - F.least(F.lit(0), lowest), running


def chunk_summaries(movements: DataFrame, keys: list[str], order: list[str], movement: str = "qty",
                    dtype: str = "decimal(18,3)") -> DataFrame:
    """What each chunk of movements does to a level that is floored at 0 after every step: L becomes max(L + a, b).

    ``keys`` tell one chunk from another. Returns them with a (the chunk's total) and b (its level when started from 0).
    """
    level, _ = floored_level(F.lit(0), F.col(movement), keys, order)
    return (movements.withColumn("_level", level.cast(dtype)).groupBy(*keys)
            .agg(F.sum(movement).cast(dtype).alias("a"), F.max_by("_level", F.struct(*order)).alias("b")))


def floored_final_level(movements: DataFrame, keys: list[str], order: list[str], chunk: Column,
                        movement: str = "qty", opening: Column | None = None,
                        dtype: str = "decimal(18,3)") -> DataFrame:
    """Final level per key after every movement, floored at 0 after each, in parallel chunks.

    A run of movements maps a starting level L to max(L + a, b), where a is
    the run's total and b its level when started from 0; such maps compose
    into maps of the same form. Each key's movements are cut into chunks
    (``chunk``, e.g. the day), every chunk is summarised as (a, b) on its
    own, and each key then folds its chunk summaries in order. A key with a
    large share of the movements is spread over as many tasks as it has
    chunks. ``opening`` is a column of the movements (the same on every row
    of a key) giving the level before the first movement; 0 when omitted.
    Returns the key columns and ``level``.
    """
    start = opening if opening is not None else F.lit(0)
    level_from_zero, _ = floored_level(F.lit(0), F.col(movement), keys + ["_chunk"], order)
    order_key = F.struct(*[F.col(c) for c in order])
    per_chunk = (movements.withColumn("_chunk", chunk).withColumn("_open", start.cast(dtype))
                 .withColumn("_lvl", level_from_zero.cast(dtype))
                 .groupBy(*keys, "_chunk")
                 .agg(F.sum(movement).cast(dtype).alias("_a"), F.max_by("_lvl", order_key).alias("_b"),
                      F.first("_open").alias("_open")))
    per_key = per_chunk.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_chunk").alias("c"), "_a", "_b"))).alias("_segs"),
        F.first("_open").alias("_open"))
    fold = F.aggregate("_segs", F.col("_open"),
                       lambda acc, s: F.greatest(acc + s["_a"], s["_b"]).cast(dtype))
    return per_key.select(*keys, fold.cast(dtype).alias("level"))
