"""Placing documents into shards of equal bytes, tokens and rows.

Copies of a text stay together as a group. Groups are gathered into a fixed
number of bundles by hash, so what is planned centrally stays small however
many there are; a group with a large share of the table is split. Bundles are
placed largest first, each where its vector (bytes, tokens, rows) has the highest
dot product with the shard's remaining capacity. Small exchanges between the
fullest and the emptiest shard then even out the bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.text import saved


def place_bundles(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each bundle; ``sizes`` has a row (bytes, tokens, rows) for each.

    Sizes count as shares of the table's total. A shard whose bytes are used up
    takes a bundle only if all are.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    shard = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fit = room @ share[i]
        fits = (room >= share[i]).all(axis=1)
        shard[i] = np.where(fits, fit, -np.inf).argmax() if fits.any() else room[:, 0].argmax()
        room[shard[i]] -= share[i]
    return evened(sizes[:, 0], shard, shards)


def evened(size: np.ndarray, shard: np.ndarray, shards: int, steps: int = 2000) -> np.ndarray:
    """Move or swap bundles between the fullest and the emptiest shard while that brings their bytes closer."""
    load = np.bincount(shard, size, shards)
    for _ in range(steps):
        full, empty = int(load.argmax()), int(load.argmin())
        gap = load[full] - load[empty]
        ours, theirs = np.flatnonzero(shard == full), np.flatnonzero(shard == empty)
        ordered = theirs[np.argsort(size[theirs], kind="stable")]
        choices = np.r_[0, size[ordered]]  # what comes back for the bundle that goes; 0: nothing
        back = np.clip(np.searchsorted(choices, size[ours] - gap / 2), 0, len(choices) - 1)
        moved = size[ours] - choices[back]
        best = int(np.abs(moved - gap / 2).argmin()) if len(ours) else 0
        if not len(ours) or not 0 < moved[best] < gap:
            break
        shard[ours[best]] = empty
        if back[best]:
            shard[ordered[back[best] - 1]] = full
        load[full] -= moved[best]
        load[empty] += moved[best]
    return shard


def assign_shards(docs: DataFrame, shards: int = 8, bundles: int = 4096, most_share: float = 1 / 256,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size (UTF-8 bytes and one), text_crc32, shard and slot (0, 1, ... in each shard).

    Shards come out near equal in bytes, and as even in words and rows as that
    allows. Equal texts share a shard, unless they make up more than ``most_share``
    of all bytes or rows: then they are split by id into parts of about that share.
    Only the sizes of bundles reach the driver: ``bundles`` of them, and a few
    times 1 / ``most_share`` for the parts.

    A null text has no bytes and counts as a text of its own; repeated rows and
    null ids are placed like others; an empty table gives no rows.
    """
    text = F.col(text_col)
    raw = text.cast("binary")
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(raw), F.lit(0)) + 1).cast("long").alias("size"),
        (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).cast("long").alias("tokens"),
        F.crc32(F.coalesce(raw, F.lit(b""))).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    total = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not total[1]:
        return rows.select(F.col("id").alias(id_col), "size", "text_crc32", F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"))
    # Large groups, fewer than 2 / most_share of them, with the number of parts each is cut into.
    weight = F.greatest(F.sum("size") / F.lit(total[0]), F.count(F.lit(1)) / F.lit(total[1]))
    heavy = (rows.groupBy("text_hash").agg((weight / most_share).alias("parts")).where("parts > 1")
             .select("text_hash", F.ceil("parts").alias("parts")))
    part = F.when(F.col("parts").isNull(), F.pmod("text_hash", F.lit(bundles))).otherwise(
        F.xxhash64("text_hash", F.pmod(F.xxhash64("id"), "parts")))
    bundled = saved(rows.join(F.broadcast(heavy), "text_hash", "left").select(
        "id", "size", "tokens", "text_crc32", F.struct(F.col("parts").isNotNull().alias("alone"), part.alias("key"))
        .alias("bundle")))
    sizes = (bundled.groupBy("bundle").agg(F.sum("size"), F.sum(F.coalesce("tokens", F.lit(0))), F.count(F.lit(1)))
             .orderBy("bundle").collect())
    placed = place_bundles(np.array([r[1:] for r in sizes], np.float64), shards)
    filled = [0] * shards
    plan = []
    for row, shard in zip(sizes, placed.tolist()):
        plan.append((row[0], shard, filled[shard]))
        filled[shard] += row[3]
    plan_rows = docs.sparkSession.createDataFrame(
        plan, "bundle struct<alone:boolean,key:long>, shard int, first long")
    within = F.row_number().over(Window.partitionBy("bundle").orderBy("id", "text_crc32"))
    return (bundled.withColumn("within", within).join(F.broadcast(plan_rows), "bundle")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("within") - 1).cast("long").alias("slot")))
