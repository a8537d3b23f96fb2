"""Near-duplicates by SimHash: fingerprints that differ in few bits, and the groups they link.

A bit of a fingerprint is set where more than half of the text's shingle hashes
have it set. To find all pairs within two bits, the 64 bits are cut into two
segments: of two such fingerprints one segment differs in one bit at most, so the
two agree on that segment once the right bit is deleted. Each fingerprint is
listed under every segment with every single bit deleted; those under one key are
verified bit by bit. A key shared by very many fingerprints is not compared
pair by pair: its members are listed under themselves and all their one-bit
neighbours instead, and two are within two bits exactly if they share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.text import map_rows, saved, spaced_words
from kirana.operators.folds import ship_with_tasks

SEED = 42
BITS = 64
SEGMENTS = 2
# The scheme above finds all pairs up to this distance: two segments, one deleted bit.
MOST_BITS = 2
# Fingerprints under one key that are compared pair by pair.
COMPARED = 256


def simhash(text: str, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = spaced_words(text)
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.uint64, len(words) - size + 1)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(set_bits * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def simhashes(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text",
              also: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, the columns ``also`` and ``simhash``; a null text counts as empty."""
    def start():
        return lambda text: (simhash(text or "", shingle),)

    return map_rows(docs, [id_col, *also], [text_col], "simhash long", start)


def deleted_bit_keys() -> list[tuple[int, int]]:
    """(mask of the bits that a key keeps, number of the key), one for each segment and deleted bit."""
    width = BITS // SEGMENTS
    keys = []
    for segment in range(SEGMENTS):
        for bit in range(width):
            mask = (((1 << width) - 1) ^ (1 << bit)) << (segment * width)
            keys.append((mask - (1 << BITS) if mask >> (BITS - 1) else mask, len(keys)))
    return keys


def forest(values: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect all ``values`` which lie within ``most_bits`` of each other, directly or by way of others."""
    left, links = values[1:], []
    edge = values[:1]
    while len(edge):
        reached = []
        for value in edge:
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= most_bits
            links += [(int(value), int(v)) for v in left[near]]
            reached.append(left[near])
            left = left[~near]
        edge = np.concatenate(reached)
        if not len(edge):
            edge, left = left[:1], left[1:]
    return links


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``simhash`` values within ``most_bits`` of each other."""
    ship_with_tasks()
    keys = F.array(*[F.struct(F.lit(n).alias("key"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("part"))
                     for mask, n in deleted_bit_keys()])
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = (distinct.select("simhash", F.explode(keys).alias("k")).select("k.key", "k.part", "simhash")
              .repartition(partitions, "key", "part").sortWithinPartitions("key", "part"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each key; a member of a crowded key comes out alone, with no partner."""
        open_key, members, crowded = None, np.zeros(0, np.int64), False
        for batch in batches:
            if not batch.num_rows:
                continue
            key, part, value = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
            ends = np.r_[starts[1:], len(key)]
            out: list[tuple[int, int | None]] = []
            if open_key != (key[0], part[0]):
                out += finished(members, crowded)
                members, crowded = members[:0], False
            # Single members of a key, the usual case, are passed over at once.
            many = np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(key)))
            for run in many.tolist():
                first, last = int(starts[run]), int(ends[run])
                members = np.concatenate([members, value[first:last]]) if first == 0 else value[first:last]
                crowded = crowded and first == 0
                if len(members) > COMPARED or crowded:
                    out += [(int(v), None) for v in members]
                    members, crowded = members[:0], True
                if last < len(key):
                    out += finished(members, crowded)
                    members, crowded = members[:0], False
            open_key = key[-1], part[-1]
            yield rows(out)
        yield rows(finished(members, crowded))

    def finished(members: np.ndarray, crowded: bool) -> list:
        if crowded:
            return [(int(v), None) for v in members]
        return forest(members, most_bits) if len(members) > 1 else []

    def rows(links: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    found = saved(listed.mapInArrow(linked, "a long, b long").distinct())
    # Members of crowded keys: each stands under itself and its 64 one-bit neighbours, and links to the least there.
    balls = F.array(F.col("a"), *[F.col("a").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(BITS)])
    crowd = found.where("b IS NULL").select("a", F.explode(balls).alias("centre"))
    least = crowd.groupBy("centre").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = crowd.join(least, "centre").where("a <> b").select("a", "b").distinct()
    return found.where("b IS NOT NULL").unionByName(near)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the least node reachable from it.

    Each round links every node's larger neighbours, then its smaller ones, to
    the least node around it, until all links are stars. Rounds grow with the
    logarithm of a group's size, and no step gathers a group in one place.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges = saved(larger.join(smallest, "a")
                      .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                      .select("e.a", "e.b").where("a <> b").distinct())


def fingerprint_groups(docs: DataFrame, shingle: int, most_bits: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(``id, text_hash, simhash`` of every document; ``simhash, root, least`` of every fingerprint).

    Fingerprints of one group share their root; ``least`` is the least (id, text_hash)
    among a fingerprint's documents, null if none has an id.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    hashed = saved(simhashes(source, shingle, "id", "text", ("text_hash",)))
    named = F.when(F.col("id").isNotNull(), F.struct("id", "text_hash"))
    distinct = saved(hashed.groupBy("simhash").agg(F.min(named).alias("least")))
    roots = components(fingerprint_links(distinct.select("simhash"), most_bits))
    return hashed, distinct.join(roots, distinct["simhash"] == roots["node"], "left").select(
        "simhash", "least", F.coalesce("root", "simhash").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``simhash`` and ``component_id``, the least id of all that it is linked to.

    Documents link if their fingerprints differ in ``most_bits`` bits or fewer
    (two at most), and so do those linked by way of others. Texts are read once; after
    that only distinct fingerprints are compared, however many copies there are.

    Null and empty texts have the fingerprint 0, linked like any other. Repeated
    rows share a component; a null id is never the component's id unless all its ids are null.
    """
    hashed, rooted = fingerprint_groups(docs, shingle, most_bits, id_col, text_col)
    named = rooted.join(rooted.groupBy("root").agg(F.min("least")["id"].alias("component_id")), "root")
    return hashed.join(named.select("simhash", "component_id"), "simhash").select(
        F.col("id").alias(id_col), "simhash", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all columns, one of each group of near-duplicates: the one of the least id.

    Rows that repeat an id count as one document only if they are near-duplicates
    too. Rows without an id can't be told apart and all stay.
    """
    _, rooted = fingerprint_groups(docs, shingle, most_bits, id_col, text_col)
    kept = rooted.groupBy("root").agg(F.min("least").alias("least")).where("least IS NOT NULL").select(
        F.col("least.id").alias("_kept"), F.col("least.text_hash").alias("_kept_hash"))
    # Packed into one column each, so that no name can clash with a column of the documents.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[id_col].alias("id"),
                       F.xxhash64(docs[text_col]).alias("text_hash"))
    chosen = (rows.join(kept, (F.col("id") == F.col("_kept")) & (F.col("text_hash") == F.col("_kept_hash")), "left_semi")
              .dropDuplicates(["id", "text_hash"]).select("row.*"))
    return chosen.unionByName(docs.where(docs[id_col].isNull()))
