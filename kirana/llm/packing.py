"""Packing tokenised documents into training sequences of equal length and balanced attention cost.

Attention over a packed sequence costs a linear and a quadratic term for each
piece in it. Pieces are placed in descending length, each into the sequence of
lowest cost so far that still has room. The sequences of a block of documents
are laid out so that their capacities add up to the block's tokens exactly: full
ones, and for the remainder a few whose lengths are powers of two. A piece that
fits nowhere whole is cut, so no sequence needs padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from kirana.llm.text import LONGEST_REMEMBERED
from kirana.operators.folds import ship_with_tasks

# Letters whose lower case and normal form are themselves: a run of them is one unit of the tokenizer.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
# Distinct words a worker remembers with their token ids.
REMEMBERED_WORDS = 400_000


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(rest)}


class TokenIds(dict):
    """Token ids (little-endian unsigned 32-bit) by word, a word being a run without spaces or newlines.

    The tokenizer drops white space and never joins across it, so a text's
    ids are those of its words in a row. Words recur, so most are looked up.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        low = word.lower()
        stem = low.rstrip(".,")
        if not PLAIN.fullmatch(stem):
            ids = self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif stem != word:
            ids = self[stem] + self[low[len(stem):]]
        else:
            written = stem.encode().decode("latin-1").translate(self.letters)
            ids = self.packed([t.id for t in self.tokenizer.model.tokenize(written)])
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def place(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts; gives (document, start, length, sequence, offset) of each piece.

    Every sequence is filled exactly. All but a few hold ``capacity`` tokens;
    the others' lengths are the powers of two that make up the remainder.
    """
    total = int(lengths.sum())
    rest = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    size = np.array(sizes, np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    pieces = []

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        pieces.append((doc, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += linear * length + quadratic * length * length

    tails = []
    sequence = 0
    for doc, length in enumerate(lengths.tolist()):
        whole = length // capacity
        for i in range(whole):
            put(doc, i * capacity, capacity, sequence)
            sequence += 1
        if length > whole * capacity:
            tails.append((whole * capacity - length, doc, whole * capacity))
    for negative, doc, start in sorted(tails):
        left = -negative
        while left:
            fits = np.where(room >= left, cost, np.inf)
            target = int(fits.argmin())
            if fits[target] == np.inf:  # fits nowhere whole: fill the roomiest sequence
                target = int(room.argmax())
            length = min(left, int(room[target]))
            put(doc, start, length, target)
            start, left = start + length, left - length
    return pieces


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 2,
         linear: float = 1.0, quadratic: float = 1 / 4096, block_tokens: int = 1 << 20,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset and its token ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Each task tokenises
    its documents in turn and places them in blocks of about ``block_tokens``
    tokens, so nothing is shuffled and memory stays bounded. Sequence ids are
    unique over the whole table, not dense. They follow the order of rows in a
    partition: pass a table as read from storage, where a task that runs again
    finds the same order.

    A null or empty text is a document of the end id alone. Repeated rows are
    packed each on its own, null ids are kept, an empty table gives no rows.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in TOKENIZER_DIR.
    """
    ship_with_tasks()
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    # A worker keeps the broadcast value between tasks, and with it the words it has learnt.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    source = docs.select(id_col, text_col)
    schema = T.StructType([source.schema[id_col]] + T._parse_datatype_string(
        "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary").fields)
    made = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        if "ids" not in known:
            known["ids"] = TokenIds(Tokenizer.from_str(known["definition"]))
        token_ids = known["ids"]
        names, tokens, held = [], [], 0
        next_sequence = TaskContext.get().partitionId() << 33

        def packed() -> pa.RecordBatch:
            lengths = np.array([len(t) // 4 for t in tokens], np.int64)
            pieces = place(lengths, capacity, linear, quadratic)
            doc, start, length, sequence, offset = np.array(pieces, np.int64).T
            ids = [tokens[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces]
            return pa.RecordBatch.from_arrays(
                [pa.array([names[d] for d in doc], made.field(0).type), pa.array(start), pa.array(length),
                 pa.array(lengths[doc]), pa.array(sequence + next_sequence), pa.array(offset),
                 pa.array(ids, pa.binary())], schema=made)

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                tokens.append(token_ids.of(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= block_tokens:
                    yield packed()
                    next_sequence += held // capacity + capacity.bit_length()
                    names, tokens, held = [], [], 0
        if names:
            yield packed()

    return source.mapInArrow(run, schema)
