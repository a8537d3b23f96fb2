"""One-permutation MinHash fingerprints of texts, and how alike neighbouring texts are.

Every five-word shingle is hashed once. The hash's high bits choose a bin, and each
bin keeps its smallest hash. An empty bin borrows from a full one that a fixed
series of probes leads to (optimal densification), so equal sets fill alike. Of
each bin only the low bits are stored; two fingerprints agree in a bin by chance
with a known probability, which the likeness is corrected for.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kirana.llm.text import WordHashes, map_rows, mixed, shingle_hashes, spaced_words
from kirana.operators.folds import ship_with_tasks

SHINGLE = 5
BINS = 512
BITS = 4


def probes(block: int, bins: int) -> np.ndarray:
    """Which bin each bin asks in turn, in the given block of ``ASKED`` attempts: a row for each attempt."""
    attempts = np.arange(block * ASKED + 1, (block + 1) * ASKED + 1, dtype=np.uint64)[:, None]
    asked = mixed(np.arange(bins, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + attempts)
    return (asked & np.uint64(bins - 1)).astype(np.int64)


ASKED = 64
FIRST_PROBES = probes(0, BINS)


def bin_minima(hashes: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The smallest hash of each bin, empty bins filled; ``hashes`` must not be empty, ``bins`` is a power of two."""
    ordered = np.sort(hashes)
    of = (ordered >> np.uint64(64 - (bins.bit_length() - 1))).astype(np.int64)
    full, first = np.unique(of, return_index=True)
    minima = np.zeros(bins, np.uint64)
    minima[full] = ordered[first]
    if len(full) == 1:
        minima[:] = ordered[0]
        return minima
    filled = np.zeros(bins, bool)
    filled[full] = True
    empty = np.flatnonzero(~filled)
    block = 0
    while len(empty):
        asked = (FIRST_PROBES if block == 0 and bins == BINS else probes(block, bins))[:, empty]
        lends = filled[asked]
        lent = lends.any(axis=0)
        minima[empty[lent]] = minima[asked[lends.argmax(axis=0), np.arange(len(empty))][lent]]
        empty = empty[~lent]
        block += 1
    return minima


def fingerprint(text: str, hashes: WordHashes) -> np.ndarray:
    """The low bits of the bins of a text's shingles; a shorter text is one shingle, one without words an empty one."""
    shingles = shingle_hashes(hashes.of(spaced_words(text)), SHINGLE)
    return (bin_minima(shingles) & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def packed(bins: np.ndarray) -> str:
    """A fingerprint as hexadecimal text, one digit for each bin of four bits."""
    return ((bins[0::2] << BITS) | bins[1::2]).tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated Jaccard similarity: the share of equal bins less what chance explains, between 0 and 1."""
    chance = 1 / (1 << BITS)
    return max(0.0, (float((one == other).mean()) - chance) / (1 - chance))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and fingerprint. Null texts count as empty; null ids and repeated rows pass through."""
    def start():
        hashes = WordHashes()
        return lambda text: (packed(fingerprint(text or "", hashes)),)

    return map_rows(docs, [id_col], [text_col], "fingerprint string", start)


def with_borrowed_end(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters (or all) of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def range_ends(docs: DataFrame, id_col: str, rows: int, most: int) -> list:
    """Ids, ascending, that cut the table into ranges of about ``rows`` rows; the largest id is the last of them."""
    count, top = docs.agg(F.count(id_col), F.max(id_col)).first()
    ranges = min(most, count // rows)
    if ranges < 2:
        return [] if top is None else [top]
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx(id_col, shares, 20 * ranges)).first()[0]
    return sorted({*cuts, top})


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       range_rows: int = 500, most_ranges: int = 10_000) -> DataFrame:
    """Fingerprints of every text and of an edited copy, to see how well likeness survives an edit.

    The edited copy takes its last third from the next document by descending
    id (after the last comes the first). One row per document: id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, and the likeness of the text's
    fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``).

    Texts move once, into ranges of ids; the first document of a range is also
    sent to the range before it. The ends of the ranges are ids, at most
    ``most_ranges`` of them. Null texts count as empty; rows with a null id come
    last, repeated ids in the order of their texts; a table of one document is
    its own neighbour, an empty table gives no rows. Ids must be numbers.
    """
    ship_with_tasks()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ends = range_ends(source, "id", range_rows, most_ranges)
    count = max(1, len(ends))
    name = source.schema["id"].dataType
    dealt = T.StructType(T._parse_datatype_string("part int, borrowed boolean").fields + source.schema.fields)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = to_arrow_schema(dealt)
        for batch in batches:
            part, borrowed, rows = [], [], []
            for row, value in enumerate(batch.column(0).to_pylist()):
                at = 0 if value is None else bisect_left(ends, value)
                part.append(at)
                borrowed.append(False)
                rows.append(row)
                if (value is None and not ends) or (value is not None and ends[at] == value):
                    part.append((at + 1) % count)
                    borrowed.append(True)
                    rows.append(row)
            both = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(borrowed), both.column(0),
                                              both.column(1).cast(made.field("text").type)], schema=made)

    result = T.StructType([T.StructField(id_col, name)] + T._parse_datatype_string(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, hashes = to_arrow_schema(result), WordHashes()
        current, rows = None, []  # the document that waits for the next one: part, id, text, fingerprint
        for batch in batches:
            for part, borrowed, value, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = None
                if current and current[0] == part:
                    own = fingerprint(text, hashes)
                    _, doc, before, bins = current
                    edited = with_borrowed_end(before, text)
                    edited_bins = fingerprint(edited, hashes)
                    rows.append((doc, len(before), hashlib.sha256(edited.encode()).hexdigest(), packed(bins),
                                 packed(edited_bins), likeness(bins, edited_bins), likeness(bins, own)))
                if borrowed:
                    current = None
                else:
                    current = part, value, text, fingerprint(text, hashes) if own is None else own
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), f.type) for c, f in zip(zip(*rows), made)], schema=made)
                rows = []

    partitions = max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return (source.mapInArrow(deal, dealt).repartition(partitions, "part")
            .sortWithinPartitions("part", "borrowed", F.desc_nulls_last("id"), "text")
            .mapInArrow(compare, result))
