"""First-expiry allocation of sale lines to stock batches.

Each sale line, in the order the sales were entered, goes to the batch of
its item that expires first (no expiry sorts after every date; ties by
batch id) among those whose remaining quantity can cover the whole line.
Lines are never split; a line no batch can cover stays unallocated and
changes nothing. The fold runs per item over the item's batches and lines,
sorted, so only one item's batches are held at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.folds import keyed_fold

_OUT = "line_id long, batch_id long"


class _Shelf:
    """One item's batches in expiry order, in a tree of the largest quantity left below each node.

    A line finds its batch in as many steps as the tree is deep, however many
    batches are spent.
    """

    def __init__(self, batches: list[tuple]):
        self.ids = [batch_id for batch_id, _ in batches]
        self.leaves = 1 << max(len(batches) - 1, 0).bit_length()
        self.most = [0] * self.leaves + [qty for _, qty in batches] + [0] * (self.leaves - len(batches))
        for at in range(self.leaves - 1, 0, -1):
            self.most[at] = max(self.most[2 * at], self.most[2 * at + 1])

    def take(self, need) -> int | None:
        """Take ``need`` (above 0) from the first batch that has as much; its id, or None."""
        if self.most[1] < need:
            return None
        at = 1
        while at < self.leaves:
            at = 2 * at if self.most[2 * at] >= need else 2 * at + 1
        batch_id = self.ids[at - self.leaves]
        self.most[at] -= need
        while at > 1:
            at //= 2
            self.most[at] = max(self.most[2 * at], self.most[2 * at + 1])
        return batch_id


def _allocate(key, rows):
    batches, shelf = [], None
    for r in rows:
        if r["_kind"] == 0:
            batches.append((r["batch_id"], r["qty"]))
            continue
        shelf = shelf or _Shelf(batches)
        yield {"line_id": r["line_id"], "batch_id": shelf.take(r["qty"])}


def allocate_first_expiry(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate lines to batches, earliest expiry first, never splitting a line.

    ``batches``: batch_id, item_id, exp_date, qty (opening quantity).
    ``lines``: line_id, item_id, qty (> 0) and the entry time ``entered_at``.
    Returns one row per line: line_id, batch_id (NULL when unallocated).
    """
    far = F.lit("9999-12-31").cast("date")
    b = batches.select("item_id", F.lit(0).alias("_kind"), F.coalesce("exp_date", far).alias("_o1"),
                       F.col("batch_id").cast("long").alias("_o2"), F.lit(None).cast("timestamp_ntz").alias("_o3"),
                       "batch_id", F.lit(None).cast("long").alias("line_id"), F.col("qty").cast("decimal(18,3)").alias("qty"))
    ln = lines.select("item_id", F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_o1"),
                      F.col("line_id").cast("long").alias("_o2"), F.col("entered_at").alias("_o3"),
                      F.lit(None).cast("long").alias("batch_id"), "line_id", F.col("qty").cast("decimal(18,3)").alias("qty"))
    # Batches (kind 0) come first in expiry order, then lines by entry time and id.
    return keyed_fold(b.unionByName(ln), ["item_id"], ["_kind", "_o1", "_o3", "_o2"], _allocate, _OUT)
