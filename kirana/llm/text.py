"""Words of a text, and row functions that run in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kirana.operators.folds import ship_with_tasks
from kirana.session import checkpoint_root

# Byte tables: A-Z lower-cased; and the same with every ASCII byte but digits and letters made a space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

# Words whose hash a task remembers; rarer ones are hashed again each time.
REMEMBERED_WORDS = 200_000
# Longer runs without spaces rarely recur and aren't remembered, so the memory taken has a bound in bytes too.
LONGEST_REMEMBERED = 64


def spaced_words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased, as UTF-8."""
    return text.encode().translate(LOWER).split()


def alphanumeric_words(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return text.encode().translate(ALPHANUMERIC).split()


class WordHashes(dict):
    """64-bit hash by word; a plain lookup for words seen before."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words from the words' hashes; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if size == 0:
        return np.zeros(1, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i]
    return mixed(total)


def map_rows(df: DataFrame, keep: list[str], inputs: list[str], fields: str,
             start: Callable[[], Callable[..., list]]) -> DataFrame:
    """The ``keep`` columns of ``df`` followed by new ``fields`` computed from its ``inputs``.

    ``start()`` runs once in every task and returns the function that gets one
    row's inputs and gives the values of its new fields. One row is worked on at
    a time, so memory depends on the longest text, not on the table.
    """
    ship_with_tasks()
    source = df.select(*dict.fromkeys(keep + inputs))
    schema = T.StructType([source.schema[c] for c in keep] + T._parse_datatype_string(fields).fields)
    made = to_arrow_schema(schema)
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = [compute(*row) for row in zip(*(batch.column(c).to_pylist() for c in inputs))]
            new = zip(*rows) if rows else [[] for _ in range(len(made) - width)]
            arrays = [batch.column(c).cast(made.field(i).type) for i, c in enumerate(keep)]
            arrays += [pa.array(list(v), made.field(width + i).type) for i, v in enumerate(new)]
            yield pa.RecordBatch.from_arrays(arrays, schema=made)

    return source.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps read it instead of computing it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def documents(spark: SparkSession, location: str) -> DataFrame:
    """The ``documents`` table under ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/documents.parquet")
