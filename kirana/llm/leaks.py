"""Benchmark passages inside documents, found by winnowing.

Of every run of k-word hashes in a sliding window the smallest is kept as a
fingerprint, by documents and benchmark items alike. Two texts that share a
passage of at least window + k - 1 words choose the same fingerprint inside it,
so joining fingerprints finds every such passage. Each hit is then extended to the windows of words
around it, which are compared with the items' windows. Items too short for that are compared
whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.text import WordHashes, alphanumeric_words, map_rows, saved, shingle_hashes

K = 5
# Size of the table that rules out most words at once.
MAYBE_BITS = 22


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash (the last of equal ones) in every window of ``hashes``."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    chosen = np.arange(len(rows)) + window - 1 - rows[:, ::-1].argmin(axis=1)
    return chosen[np.append(True, chosen[1:] != chosen[:-1])]  # never falls from one window to the next


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class LeakIndex:
    """Benchmark items by the fingerprints and hashes of their word windows."""

    def __init__(self, items: Iterable[tuple[object, str | None]], span: int):
        self.span, self.k = span, min(K, span)
        self.texts: list[tuple[object, list[bytes]]] = []
        prints, self.windows = [np.zeros(0, np.uint64)], {}  # by length: hashes in order, item and position of each
        places = defaultdict(list)
        hashes = WordHashes()
        for name, text in items:
            words = alphanumeric_words(text or "")
            if not words:
                continue
            coded, length = hashes.of(words), min(span, len(words))
            if length == span:
                grams = shingle_hashes(coded, self.k)
                prints.append(grams[fingerprints(grams, span - self.k + 1)])
            found, first = np.unique(shingle_hashes(coded, length), return_index=True)
            places[length].append((found, np.full(len(found), len(self.texts)), first))
            self.texts.append((name, words))
        self.prints = np.unique(np.concatenate(prints))
        self.maybe = np.zeros(1 << MAYBE_BITS, bool)  # by the low bits of a fingerprint
        self.maybe[self.prints & np.uint64(len(self.maybe) - 1)] = True
        for length, parts in places.items():
            found, item, at = map(np.concatenate, zip(*parts))
            order = np.argsort(found, kind="stable")
            self.windows[length] = found[order], item[order], at[order]

    def starts(self, coded: np.ndarray) -> np.ndarray:
        """Where windows of a document begin that hold a fingerprint which it shares with an item."""
        grams = shingle_hashes(coded, self.k)
        shared = np.flatnonzero(self.maybe[grams & np.uint64(len(self.maybe) - 1)])
        shared = shared[among(grams[shared], self.prints)]
        if not len(shared):  # most documents share none, and needn't choose fingerprints
            return shared
        shared = shared[among(shared, fingerprints(grams, self.span - self.k + 1))]
        near = (shared[:, None] - np.arange(self.span - self.k + 1)).ravel()
        begins = np.zeros(len(coded) - self.span + 1, bool)
        begins[near[(near >= 0) & (near < len(begins))]] = True
        return np.flatnonzero(begins)

    def hits(self, words: list[bytes], coded: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words of a document lie in a shared window, and the numbers of the items it shares them with.

        Each window is looked up once, and compared with the items once however often it recurs.
        """
        edges, found = np.zeros(len(words) + 1, np.int64), set()
        for length, (known, items, places) in self.windows.items():
            if len(words) < length:
                continue
            starts = self.starts(coded) if length == self.span else np.arange(len(words) - length + 1)
            hashes = shingle_hashes(coded, length)[starts] if len(starts) else np.zeros(0, np.uint64)
            held = among(hashes, known)
            starts, hashes = starts[held], hashes[held]
            distinct, first = np.unique(hashes, return_index=True)
            true = []
            for window, at in zip(distinct, starts[first].tolist()):
                low, high = np.searchsorted(known, window), np.searchsorted(known, window, "right")
                same = {n for n, place in zip(items[low:high].tolist(), places[low:high].tolist())
                        if self.texts[n][1][place:place + length] == words[at:at + length]}
                found |= same
                if same:
                    true.append(window)
            starts = starts[among(hashes, np.array(true, np.uint64))]
            edges[starts] += 1
            np.subtract.at(edges, starts + length, 1)
        return np.cumsum(edges[:-1]) > 0, found


def find_leaks(docs: DataFrame, benchmark: DataFrame, span: int = 10, block_chars: int = 50_000_000,
               keep: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: the ``keep`` columns (its id), ``n_words``, ``n_hit``, ``items`` (sorted ids as text).

    A word is hit if it lies in an occurrence of ``span`` consecutive words of
    an item, or of a whole item that has fewer. The benchmark is sent to the tasks in
    blocks of about ``block_chars`` characters. A usual benchmark is a single
    block and one pass over the documents, without a shuffle; a larger one takes
    a pass per block, and what was hit is carried along.

    Null and empty texts, and texts without words, have no words and no hits.
    Null ids, repeated rows and empty tables pass through; an item with a null id
    marks words but isn't listed.
    """
    keep = keep or [id_col]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("words"))
    size = items.agg(F.coalesce(F.sum(F.length("words")), F.lit(0))).first()[0]
    blocks = 1 + size // block_chars
    block_of = F.pmod(F.xxhash64("words"), F.lit(blocks))
    spark = docs.sparkSession
    state, fields = docs, "n_words long, n_hit long, items array<string>"
    for block in range(blocks):
        # A worker keeps the broadcast value between tasks, and with it the index.
        shared = spark.sparkContext.broadcast({"items": [tuple(r) for r in items.where(block_of == block).collect()]})
        last = block == blocks - 1

        def start(shared=shared, last=last):
            if "index" not in shared.value:
                shared.value["index"] = LeakIndex(shared.value.pop("items"), span)
            index, hashes = shared.value["index"], WordHashes()

            def look(text, before=None, listed=()):
                words = alphanumeric_words(text or "")
                hit, found = index.hits(words, hashes.of(words))
                if before:
                    hit |= np.unpackbits(np.frombuffer(before, np.uint8), count=len(words)).astype(bool)
                names = sorted({*(listed or ()), *(n for i in found if (n := index.texts[i][0]) is not None)})
                return (len(words), int(hit.sum()), names) if last else (np.packbits(hit).tobytes(), names)
            return look

        carried = [text_col] + (["_hit", "_items"] if block else [])
        if last:
            return map_rows(state, keep, carried, fields, start)
        rest = list(dict.fromkeys([*keep, text_col]))
        state = saved(map_rows(state, rest, carried, "_hit_next binary, _items_next array<string>", start)
                      .select(*rest, F.col("_hit_next").alias("_hit"), F.col("_items_next").alias("_items")))
    raise AssertionError("a benchmark has at least one block")


def without_leaks(docs: DataFrame, benchmark: DataFrame, most: float = 0.0, span: int = 10,
                  text_col: str = "text") -> DataFrame:
    """The documents, all columns as they were, of whose words at most the share ``most`` is hit by an item.

    Documents without words stay.
    """
    columns = docs.columns
    judged = find_leaks(docs.withColumnsRenamed({c: f"c{i}" for i, c in enumerate(columns)}), benchmark, span,
                        keep=[f"c{i}" for i in range(len(columns))], text_col=f"c{columns.index(text_col)}")
    return (judged.where(F.col("n_hit") <= F.col("n_words") * most)
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)]))
