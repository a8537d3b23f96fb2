"""Which tokens of two vocabularies stand for the same bytes, over a whole corpus.

Both tokenizers split a text. Two tokens are linked where their bytes
overlap. An inverted index holds, for each pair of linked ids, the
documents that have it as compressed bitmaps: one for each binary digit of how often a document
has it, so the weighted sum of their set bits counts the links. Blocks of documents
build their own bitmaps. Their counts are merged over the corpus, and
each block then hands its documents the corpus-wide counts of their links.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kirana.llm.packing import byte_letters
from kirana.operators.folds import ship_with_tasks
from kirana.session import computed_once

# Neither tokenizer joins what stands on both sides of such a place.
CUTS = re.compile(r"(?<! )(?= \S)|(?<=[a-z])(?=[.,\n])")
# Words and bytes of them that a worker remembers before it starts over.
MOST_WORDS, MOST_BYTES = 700_000, 48_000_000

POSTINGS = """block long, slot int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
              pair long, digit int, n_docs long, n int, docs binary"""


def overlaps(first: list[int], second: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """From tokens' lengths in bytes: pairs of tokens that share bytes, and where both sides end, as token counts."""
    if len(first) == 1 or len(second) == 1:
        return [(i, j) for i in range(len(first)) for j in range(len(second))], [(len(first), len(second))]
    links, ends = [], []
    i = j = 0
    end_i, end_j = first[0], second[0]
    while True:
        links.append((i, j))
        if end_i == end_j:
            ends.append((i + 1, j + 1))
            if i + 1 == len(first):
                return links, ends
            i, j = i + 1, j + 1
            end_i, end_j = end_i + first[i], end_j + second[j]
        elif end_i < end_j:
            i += 1
            end_i += first[i]
        else:
            j += 1
            end_j += second[j]


class Grown:
    """Rows of whole numbers that can be added to."""

    def __init__(self, width: int):
        self.rows, self.length = np.zeros((1024, width), np.int64), 0

    def add(self, new: list[tuple]) -> None:
        if not new:
            return
        while self.length + len(new) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[self.length:self.length + len(new)] = new
        self.length += len(new)


class Words:
    """Links and groups of each word, looked up by number once a word has been seen."""

    def __init__(self, tokenizer: Tokenizer, pieces: SentencePieceProcessor):
        self.first, self.second = tokenizer, pieces
        self.first.encode_special_tokens = True  # their strings in a text are text
        letters = byte_letters()
        written = {letters.get(byte, byte): byte for byte in range(256)}
        self.first_bytes = {i: bytes(written[ord(c)] for c in t) for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.second_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
        self.first_sizes = {i: len(b) for i, b in self.first_bytes.items()}
        self.second_sizes = [*map(len, self.second_bytes)]
        self.names = [*map(str, range(max(len(self.first_bytes), len(self.second_bytes)) + 1))]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = Grown(5)  # tokens of both sides, groups, links and where these begin; no tokens if bytes differ
        self.pairs = Grown(1)
        self.held = 0

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of both sides, groups and links of a text from its words' numbers, and the pair of each link."""
        sizes = self.sizes.rows[numbers]
        if not len(sizes) or not sizes[:, 0].all():
            return np.zeros(4, np.int64), np.zeros(0, np.int64)
        links, starts = sizes[:, 3], sizes[:, 4]
        at = np.repeat(starts - np.cumsum(links) + links, links) + np.arange(links.sum())
        return sizes[:, :4].sum(axis=0), self.pairs.rows[at, 0]

    def learn(self, words: list[str]) -> None:
        if len(self.number) > MOST_WORDS or self.held > MOST_BYTES:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if not new:
            return
        encoded = self.first.encode_batch_fast(new, add_special_tokens=False)
        # The second side puts a space before each text. Where there is none, a letter stands in for what came before.
        pieces = self.second.encode([w[1:] if w[0] == " " else "a" + w for w in new], num_threads=1)
        names, one, two, sizes, pairs = self.names, self.first_bytes, self.second_bytes, [], []
        one_size, two_size = self.first_sizes, self.second_sizes
        for word, a, b in zip(new, [e.ids for e in encoded], pieces):
            self.number[word] = len(self.number)
            self.held += len(word) + 8 * len(a)
            if word[0] != " ":
                b = b[1:]
            if not (word.isascii() and word.isprintable()) and not (
                    b"".join([one[i] for i in a]) == b"".join([two[i] for i in b]) == word.encode()):
                sizes.append((0, 0, 0, 0, 0))
                self.groups.append("")
                continue
            links, ends = overlaps([one_size[i] for i in a], [two_size[i] for i in b])
            sizes.append((len(a), len(b), len(ends), len(links), self.pairs.length + len(pairs)))
            pairs += [(a[i] << 16 | b[j],) for i, j in links]
            groups, i, j = [], 0, 0
            for k, m in ends:
                groups.append(",".join([names[x] for x in a[i:k]]) + "|" + ",".join([names[x] for x in b[j:m]]))
                i, j = k, m
            self.groups.append(";".join(groups))
        self.sizes.add(sizes)
        self.pairs.add(pairs)


def bitmap(slots: np.ndarray, size: int) -> bytes:
    """A set of numbers below ``size`` in the shorter of two forms: a bit for each number, or the numbers (16-bit)."""
    bits = (size + 7) // 8
    if 2 * len(slots) < bits:
        return slots.astype("<u2").tobytes()
    dense = np.zeros(bits * 8, np.uint8)
    dense[slots] = 1
    return b"\0" + np.packbits(dense).tobytes() + b"\0" * (bits % 2)  # an odd length tells it apart


def members(packed: bytes) -> np.ndarray:
    """The numbers in a :func:`bitmap`."""
    if len(packed) % 2 == 0:
        return np.frombuffer(packed, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1)))


def postings(pairs: np.ndarray, slots: np.ndarray, size: int) -> dict[str, list | np.ndarray]:
    """The bitmaps of a block of ``size`` documents from its links: one for each pair and binary digit of its counts."""
    keys, times = np.unique(pairs << np.int64(16) | slots, return_counts=True)
    pair, slot = keys >> np.int64(16), keys & np.int64(0xFFFF)
    found = {"pair": [], "digit": [], "n_docs": [], "n": [], "docs": []}
    total = dict(zip(*(a.tolist() for a in np.unique(pair, return_counts=True))))
    for digit in range(int(times.max()).bit_length()):
        has = np.flatnonzero(times >> digit & 1)
        if not len(has):
            continue
        cuts = np.flatnonzero(np.append(True, pair[has][1:] != pair[has][:-1])).tolist() + [len(has)]
        packed, ids = slot[has], pair[has][cuts[:-1]].tolist()
        found["pair"] += ids
        found["digit"] += [digit] * len(ids)
        found["n_docs"] += [total.pop(p, 0) for p in ids]  # told once for each pair
        found["n"] += np.diff(cuts).tolist()
        found["docs"] += [bitmap(packed[a:b], size) for a, b in zip(cuts, cuts[1:])]
    return found


def index_links(docs: DataFrame, first_file: str, second_file: str, block_links: int, id_col: str, text_col: str) -> DataFrame:
    """Rows of two kinds: a document's sizes by (block, slot), and a block's bitmaps by (pair, digit).

    A pair is the first id shifted by 16 bits, plus the second.
    """
    ship_with_tasks()
    with open(first_file, encoding="utf-8") as one, open(second_file, "rb") as two:
        shared = docs.sparkSession.sparkContext.broadcast({"first": one.read(), "second": two.read()})
    source = docs.select(id_col, text_col)
    schema = T.StructType([T.StructField("id", source.schema[id_col].dataType)] + T._parse_datatype_string(POSTINGS).fields)
    made = to_arrow_schema(schema)

    def rows(**columns) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type)
                                           for f in made], schema=made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        if "words" not in known:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core; threads only cost time here
            known["words"] = Words(Tokenizer.from_str(known["first"]), SentencePieceProcessor(model_proto=known["second"]))
        words = known["words"]
        block, names, sizes, digests, links, held = TaskContext.get().partitionId() << 32, [], [], [], [], 0

        def block_rows() -> Iterator[pa.RecordBatch]:
            n_a, n_b, n_groups, n_links = np.array(sizes, np.int64).T
            yield rows(id=names, block=[block] * len(names), slot=range(len(names)), n_a=n_a, n_b=n_b, n_groups=n_groups,
                       n_links=n_links, groups_sha256=digests)
            if held:
                found = postings(np.concatenate(links), np.repeat(np.arange(len(names)), n_links), len(names))
                yield rows(block=[block] * len(found["pair"]), **found)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                split = CUTS.split(" " + text) if text else []
                if split and not split[0]:
                    split = split[1:]
                words.learn(split)
                number = np.fromiter(map(words.number.__getitem__, split), np.int64, len(split))
                names.append(name)
                whole, pairs = words.of(number)
                sizes.append(whole)
                digests.append(sha256(";".join([words.groups[i] for i in number.tolist()]).encode()).hexdigest() if whole[0] else "")
                links.append(pairs)
                held += len(pairs)
                if held >= block_links or len(names) == 1 << 16:
                    yield from block_rows()
                    block, names, sizes, digests, links, held = block + 1, [], [], [], [], 0
        if names:
            yield from block_rows()

    return source.mapInArrow(run, schema)


def count_pairs(index: DataFrame) -> DataFrame:
    """(pair, n_docs, n_links) over the corpus, from the set bits of all blocks."""
    return index.where(F.col("pair").isNotNull()).groupBy("pair").agg(
        F.sum("n_docs").alias("n_docs"), F.sum(F.expr("shiftleft(cast(n as long), digit)")).alias("n_links"))


def hand_out(bitmaps: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up for each document of a block the corpus-wide counts of its links, and those that are the best of their id."""
    pair, n_links, best = (counts[c].to_numpy() for c in ("pair", "n_links", "best"))
    order = np.argsort(pair)
    at = order[np.searchsorted(pair, bitmaps["pair"].to_numpy(), sorter=order)]
    slots = [members(d) for d in bitmaps["docs"].to_pylist()]
    length, digit = np.fromiter(map(len, slots), np.int64, len(slots)), bitmaps["digit"].to_numpy()
    slot, sums = np.concatenate(slots), np.zeros((2, 1 << 16), np.int64)
    for total, value in zip(sums, (best, n_links)):
        np.add.at(total, slot, np.repeat(value[at].astype(np.int64) << digit, length))
    there = np.unique(slot)
    return pa.table({"block": np.full(len(there), bitmaps["block"][0].as_py()), "slot": there.astype(np.int32),
                     "n_best": sums[0][there], "count_sum": sums[1][there]})


def align_tokens(docs: DataFrame, first_file: str | None = None, second_file: str | None = None,
                 block_links: int = 1_500_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A text, with a space before it, is encoded by a byte-level BPE (A) and by a
    piece vocabulary with byte fallback (B). Places where both have a token's end cut the tokens into groups,
    digested as ``a1,a2|b1;a3|b2``. ``count_sum`` adds up, over a document's links, how many links of the corpus
    have the same two ids, ``n_best`` counts links for which no other A id has more with that B id.

    Null and empty texts, and those that a vocabulary can't give back, have no tokens: zeros and an empty digest.
    Repeated rows count each; null ids and empty tables pass through. The files default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR. No piece of the latter may join the end of a word to a space, comma, full stop or line end.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    index = computed_once(index_links(docs, first_file or os.path.join(folder, "byte_bpe_50k.json"),
                                      second_file or os.path.join(folder, "piece_bpe_32k.model"), block_links, id_col, text_col),
                          "link_index")
    second_id = F.col("pair").bitwiseAND(0xFFFF)
    pairs = computed_once(count_pairs(index).select("pair", "n_links", second_id.alias("second_id")), "link_counts")
    most = pairs.groupBy("second_id").agg(F.max("n_links").alias("most"))
    scores = pairs.join(most, "second_id").select("pair", "n_links", (F.col("n_links") == F.col("most")).cast("int").alias("best"))
    bitmaps = index.where(F.col("pair").isNotNull())
    asked = bitmaps.where(F.col("n_docs") > 0).select("block", "pair").join(scores, "pair")
    sums = (bitmaps.select(*[F.col(c).alias(c) for c in ("block", "pair", "digit", "docs")]).groupBy("block").cogroup(asked.groupBy("block"))
            .applyInArrow(hand_out, "block long, slot int, n_best long, count_sum long"))
    return (index.where(F.col("slot").isNotNull()).join(sums, ["block", "slot"], "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
