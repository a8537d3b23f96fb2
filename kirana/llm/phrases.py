"""Phrases whose words stand together far more often than their own counts suggest.

Repeated passages are counted once. Every text is parsed into chunks that
begin where the hash of two neighbouring words says so, thus at the same words in
every copy of a passage, and that overlap by two words. Spark gathers
the distinct chunks with their frequencies. Phrases are then counted inside
distinct chunks, weighted by frequency. A phrase that begins in an overlap is counted in the later chunk
only.

Most phrases of a corpus are rare. A first count, by hash, finds
which words and pairs are frequent enough, and a bitmap of fixed size tells the
tasks. Only phrases that it lets through are counted by their text, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.text import WordHashes, map_rows, mixed
from kirana.session import computed_once

# A-Z lower-cased, the characters that end a piece as a line feed, tabs as spaces.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\x0A\x0B\x0C\x0D" else 32 if b == 9 else b for b in range(256))
END = b"\n"
OVERLAP = 2
# A chunk begins at one in so many pairs of words.
CHUNK_WORDS = 32
# Phrases that a task gathers before it adds them up.
GATHERED = 3_000_000
BITMAP_BITS = 32768  # of each part that Spark builds
STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """The words of a text in order, with a line feed as a word of its own between pieces."""
    return [w for w in text.encode().translate(PIECES).replace(END, b" \n ").split(b" ") if w]


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each word and the one after it."""
    return mixed(words[:-1] * STEP + words[1:])


def chunks_of(words: list[bytes], hashes: WordHashes) -> list[bytes]:
    """Overlapping chunks of a text; each begins at a trigger and ends two words after the next one."""
    words = [*words, END, END]
    starts = np.flatnonzero(pair_hashes(hashes.of(words)) % np.uint64(CHUNK_WORDS) == 0)
    cuts = [0, *(i for i in starts.tolist() if 0 < i < len(words) - OVERLAP), len(words) - OVERLAP]
    return [b" ".join(words[a:b + OVERLAP]) for a, b in zip(cuts, cuts[1:]) if a < b]


class Phrases:
    """The phrases of up to three words that begin in a batch of distinct chunks, with their weights."""

    def __init__(self, languages: list[str], chunks: list[bytes], weights: np.ndarray, hashes: WordHashes):
        split = [c.split(b" ") for c in chunks]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        self.words = [w for words in split for w in words]
        self.languages, self.chunk = languages, np.repeat(np.arange(len(split)), lengths)
        self.weight = weights[self.chunk]
        word = hashes.of(self.words)
        self.inside = word != hashes[END]
        last = np.cumsum(lengths)
        self.begins = self.inside.copy()
        for back in range(1, OVERLAP + 1):
            self.begins[last - back] = False
        # By size, then place. A language is mixed first, or "en" among German words would count as "de" among English ones.
        self.hashes = [mixed(word ^ mixed(hashes.of([n.encode() for n in languages]))[self.chunk])]
        for size in range(2, OVERLAP + 2):
            self.hashes.append(mixed(self.hashes[-1][:-1] * STEP + word[size - 1:]))

    def starts(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin that lie within one piece."""
        begins = self.begins[:len(self.begins) - size + 1].copy()
        for ahead in range(1, size):
            begins &= self.inside[ahead:len(self.inside) - size + 1 + ahead]
        return np.flatnonzero(begins)


def added_up(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place where each stands, and the sum of its weights."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], order[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def hashed_counts(chunks: DataFrame) -> DataFrame:
    """(phrase, n): partial counts of words and pairs by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, keys, weights, held = WordHashes(), [], [], 0

        def summed() -> pa.RecordBatch:
            distinct, _, n = added_up(np.concatenate(keys), np.concatenate(weights))
            return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], names=["phrase", "n"])

        for batch in batches:
            found = Phrases(batch["lang"].to_pylist(), batch["chunk"].to_pylist(), batch["copies"].to_numpy(), hashes)
            for size in (1, 2):
                at = found.starts(size)
                keys.append(found.hashes[size - 1][at])
                weights.append(found.weight[at])
                held += len(at)
            if held >= GATHERED:
                yield summed()
                keys, weights, held = [], [], 0
        if held:
            yield summed()

    return chunks.mapInArrow(run, "phrase long, n long")


def texts_of_frequent(chunks: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, phrase, words, n): partial counts by text of all phrases that the bitmap lets through.

    A phrase of three words passes if both its pairs do. A row without words has a language's number of words.
    """
    shared = chunks.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = WordHashes(), shared.value
        for batch in batches:
            found = Phrases(batch["lang"].to_pylist(), batch["chunk"].to_pylist(), batch["copies"].to_numpy(), hashes)
            passes = []
            for one in found.hashes[:2]:
                slot = one & np.uint64(len(bits) * 8 - 1)
                passes.append((bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool))
            passes.append(passes[1][:-1] & passes[1][1:] if len(passes[1]) else passes[1])
            rows: dict[tuple, int] = {}
            own = np.bincount(found.chunk[found.begins], minlength=len(found.languages)) * batch["copies"].to_numpy()
            for lang, n in zip(found.languages, own.tolist()):
                rows[lang, "", 0] = rows.get((lang, "", 0), 0) + n
            for size in (1, 2, 3):
                at = found.starts(size)
                at = at[passes[size - 1][at]]
                _, first, n = added_up(found.hashes[size - 1][at], found.weight[at])
                for i, count in zip(at[first].tolist(), n.tolist()):
                    rows[found.languages[found.chunk[i]], b" ".join(found.words[i:i + size]).decode(), size] = count
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in rows], pa.string()), pa.array([k[1] for k in rows], pa.string()),
                 pa.array([k[2] for k in rows], pa.int32()), pa.array(list(rows.values()), pa.int64())],
                names=["lang", "phrase", "words", "n"])

    return chunks.mapInArrow(run, "lang string, phrase string, words int, n long")


def frequent_bitmap(chunks: DataFrame, least: int, bits: int) -> np.ndarray:
    """A bitmap of 2^``bits`` bits, set for every word and pair found at least ``least`` times, by its hash."""
    slot = F.pmod("phrase", F.lit(1 << bits))
    parts = (hashed_counts(chunks).groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.floor(slot / BITMAP_BITS).alias("part"))
             .agg(F.bitmap_construct_agg(F.pmod(slot, F.lit(BITMAP_BITS))).alias("bitmap")))
    whole = np.zeros((1 << bits) // 8, np.uint8)
    for part, bitmap in parts.toLocalIterator():
        whole[part * BITMAP_BITS // 8:(part + 1) * BITMAP_BITS // 8] = np.frombuffer(bitmap, np.uint8)
    return whole


def count_phrases(docs: DataFrame, least: int = 10, bits: int = 27, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, phrase, words, n) of every phrase of one to three words found at least ``least`` times.

    The row with an empty phrase and 0 words has a language's number of words.
    """
    def start():
        hashes = WordHashes()
        return lambda text: (chunks_of(words_of(text or ""), hashes),)

    named = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    parsed = map_rows(named, ["lang"], ["text"], "chunks array<binary>", start)
    chunks = computed_once(parsed.select("lang", F.explode("chunks").alias("chunk")).groupBy("lang", "chunk")
                   .agg(F.count(F.lit(1)).alias("copies")), "phrase_chunks")
    found = texts_of_frequent(chunks, frequent_bitmap(chunks, least, bits))
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def mine_phrases(docs: DataFrame, least: int = 10, absorbed: int = 50, most: int = 2000, bits: int = 27,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's first ``most`` phrases of two or three words: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, which needs at least ``least``. It is cut in two
    where that gives the lowest score of a million times a^2 / (l r), with l
    and r the counts of its parts; n counts the language's words. A pair
    is left out if at least ``absorbed`` percent of it lies in one phrase of three words.

    A-Z are lower-cased; phrases don't reach across ``.,;:!?`` or line ends. A null
    language is ``und``. Null and empty texts have no words. Repeated rows count as often
    as they occur. An empty table gives no rows.
    """
    counts = computed_once(count_phrases(docs, least, bits, lang_col, text_col), "phrase_counts")
    word = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(word, F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice(word, k + 1, F.col("words") - k), " ").alias("rest")))
    parts = counts.where(F.col("words").between(1, OVERLAP))
    longer = (counts.where(F.col("words") == 3)
              .select("lang", "n", F.explode(F.array(F.array_join(F.slice(word, 1, 2), " "), F.array_join(F.slice(word, 2, 2), " ")))
                      .alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (counts.where(F.col("words") >= 2).join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * absorbed)))
    scored = (kept.select("lang", "phrase", F.col("n").cast("decimal(15,0)").alias("a"), F.explode(cuts).alias("cut"))
              .select("lang", "phrase", "a", "cut.*")
              .join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").cast("decimal(15,0)").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").cast("decimal(15,0)").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("1000000 * a * a div (l * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where(F.col("words") == 0).select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]))
