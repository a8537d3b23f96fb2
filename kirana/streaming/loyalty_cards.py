"""Stamp-card state per phone under a stream of loyalty commands.

Commands are de-duplicated by seq, routed to the phone of the card they
name (issue commands carry their phone), and folded per phone in seq order
through the same card rules as the batch job. The state per phone is its
card book, the stored cards it began with and the commands applied since.
A command that arrives after later ones of its phone makes the state start
over and apply all of them in seq order, so how the feed is cut into files
doesn't matter. Each micro-batch emits, for every phone it touched, the
phone's full card list and the verdict of each command applied; a later
verdict on a command replaces an earlier one. Commands that name no stored
card, or issue one without a phone, are refused without any state.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from kirana.operators.cards import CardBook
from kirana.operators.folds import ship_with_tasks
from kirana.plans.loyalty_changes import card_commands
from kirana.sources.tables import ShopTables
from kirana.streaming.common import run_available

OUTPUT = T.StructType([
    T.StructField("phone", T.StringType()), T.StructField("row_type", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("card_number", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("stamps", T.IntegerType())])
_STATE = "book string, baseline string, applied string"


def card_baseline(t: ShopTables) -> DataFrame:
    """Each phone's stored cards as one JSON card book (a static table joined to the stream)."""
    stamps = t.card_stamps.groupBy("card_id").agg(F.count(F.lit(1)).cast("int").alias("stamps"))
    cards = (t.loyalty_cards.join(stamps, F.col("id") == F.col("card_id"), "left")
             .select("phone", F.struct(F.col("id").alias("card_id"), "card_number", "status",
                                       F.coalesce("stamps", F.lit(0)).alias("stamps")).alias("c")))
    return cards.groupBy("phone").agg(F.to_json(F.collect_list("c")).alias("baseline"))


def _book(phone: str, baseline: str | None) -> CardBook:
    book = CardBook(phone)
    for c in json.loads(baseline or "[]"):
        book.load(c["card_id"], c["card_number"], c["status"], c["stamps"])
    return book


def _step(key, pdfs, state):
    phone, _ = key
    rows = pd.concat(list(pdfs), ignore_index=True).drop_duplicates("seq")
    if state.exists:
        book_text, baseline, applied_text = state.get
        book, applied = CardBook.from_json(book_text), json.loads(applied_text)
    else:
        given = rows["baseline"].dropna()
        baseline, applied = (given.iloc[0] if len(given) else None), []
        book = _book(phone, baseline)

    def num(v):
        return None if v is None or pd.isna(v) else int(v)

    seen = {c[1] for c in applied}
    new = sorted(([r.kind, int(r.seq), num(r.card_id), r.name, num(r.prefilled), num(r.from_no)]
                  for r in rows.itertuples(index=False) if int(r.seq) not in seen), key=lambda c: c[1])
    todo = new
    if new and applied and new[0][1] < applied[-1][1]:
        # An earlier command came late: go through all of them again, in order.
        book, todo = _book(phone, baseline), sorted(applied + new, key=lambda c: c[1])
        applied = []
    empty = dict.fromkeys(f.name for f in OUTPUT.fields)
    out = []
    for command in todo:
        reason = book.apply(*command)
        out.append(empty | {"phone": phone, "row_type": "verdict", "seq": command[1], "kind": command[0],
                            "accepted": reason is None, "reason": reason})
    if phone:
        cards = [{"row_type": "card", **{k: c[k] for k in ("card_number", "status", "stamps")}} for c in book.rows()]
        out += [empty | {"phone": phone} | c for c in cards or [{"row_type": "no_cards"}]]
        state.update((book.to_json(), baseline, json.dumps(applied + todo)))
    yield pd.DataFrame(out, columns=[f.name for f in OUTPUT.fields], dtype=object)


def loyalty_stream(t: ShopTables, feed_stream: DataFrame) -> DataFrame:
    """The keyed card state per phone over a stream of raw feed rows."""
    ship_with_tasks()
    # Repeats of a seq are skipped by the state.
    commands = card_commands(feed_stream, deduplicated=True)
    owners = t.loyalty_cards.select(F.col("id").alias("card_id"), F.col("phone").alias("_owner"))
    routed = (commands.join(owners, "card_id", "left")
              .withColumn("phone", F.when(F.col("kind") == "card_issue", F.col("phone"))
                          .otherwise(F.coalesce("_owner", F.lit(""))))
              .drop("_owner")
              .join(card_baseline(t), "phone", "left")
              # Commands without a phone are judged one by one, not as one large group.
              .withColumn("alone", F.when(F.col("phone") == "", F.col("seq")).otherwise(-1)))
    return routed.groupBy("phone", "alone").applyInPandasWithState(_step, OUTPUT, _STATE, "update",
                                                          GroupStateTimeout.NoTimeout)


def run_loyalty_stream(t: ShopTables, feed_stream: DataFrame, sink: str, checkpoint: str) -> None:
    run_available(loyalty_stream(t, feed_stream), sink, checkpoint, "update")


def read_loyalty_cards(spark: SparkSession, t: ShopTables, sink: str) -> DataFrame:
    """Every existing card: the latest card list of touched phones, stored cards for the rest."""
    try:
        rows = spark.read.parquet(sink)
    except AnalysisException:
        rows = None
    stamps = t.card_stamps.groupBy("card_id").agg(F.count(F.lit(1)).cast("int").alias("stamps"))
    stored = (t.loyalty_cards.join(stamps, F.col("id") == F.col("card_id"), "left")
              .select("phone", "card_number", "status", F.coalesce("stamps", F.lit(0)).cast("int").alias("stamps")))
    if rows is None:
        return stored.orderBy("phone", "card_number")
    snapshots = rows.where(F.col("row_type") != "verdict")
    latest = snapshots.withColumn("_top", F.max("epoch").over(Window.partitionBy("phone"))) \
        .where(F.col("epoch") == F.col("_top"))
    touched = latest.select("phone").distinct()
    current = latest.where(F.col("row_type") == "card").select("phone", "card_number", "status", "stamps")
    return current.unionByName(stored.join(touched, "phone", "left_anti")).orderBy("phone", "card_number")


def read_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    """Each command's latest verdict (seq, kind, accepted, reason)."""
    return (spark.read.parquet(sink).where(F.col("row_type") == "verdict")
            .groupBy("seq").agg(F.max_by(F.struct("kind", "accepted", "reason"), "epoch").alias("v"))
            .select("seq", "v.*"))
