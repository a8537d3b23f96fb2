"""A hidden Markov language model of words, and every document's probability under it.

A latent state moves from word to word and emits word classes: every word whose count
is sent to the tasks is a class, all others share one with words of the same ending.
What is known of a rare word's states is mixed with those of its ending. Within a
class, words are as likely as their smoothed corpus counts. The states are first set
apart by how often frequent classes follow each other in the training documents.
Baum-Welch expectations are then computed by the executors over all these documents
and added up; the scaled forward recursion gives each document's exact probability.

Words are known by a 64-bit hash whose last bits name the ending, so counts,
classes and joins need no strings. Counts of the most frequent words are sent to the
tasks; the rare ones of a document meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kirana.llm.chains import Chains
from kirana.llm.text import LONGEST_REMEMBERED, REMEMBERED_WORDS, saved, spaced_words
from kirana.operators.folds import ship_with_tasks
from kirana.session import computed_once

ENDING_BITS = 12
ENDINGS = 1 << ENDING_BITS
END = -1  # the token that closes every document; no word has this key
SMOOTHING = 0.5
# Occurrences of a word that weigh as much as what all words of its ending have shown.
ENDING_WEIGHT = 3.0


def word_key(word: bytes) -> int:
    """Signed 64-bit key of a word; its low bits are a hash of the last three bytes."""
    value = (xxhash.xxh3_64_intdigest(word) & ~(ENDINGS - 1)) | xxhash.xxh32_intdigest(word[-3:]) % (ENDINGS - 1)
    return value - (1 << 64) if value >> 63 else value


def count_words(texts: DataFrame, held: int = 300_000) -> DataFrame:
    """``word, n``: how often each word and the end token occur in the one text column of ``texts``."""
    ship_with_tasks()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        documents = 0

        def rows() -> pa.RecordBatch:
            keys = [*map(word_key, counts), END]
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()),
                                               pa.array([*counts.values(), documents], pa.int64())], ["word", "n"])
        for batch in batches:
            documents += batch.num_rows
            for text in batch.column(0):
                counts.update(spaced_words(text.as_py() or ""))
                if len(counts) > held:
                    yield rows()
                    documents = 0
                    counts.clear()
        if documents or counts:
            yield rows()

    return (texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"))


@dataclass
class Vocabulary:
    """Counts of frequent words (most frequent first) and totals of the rest by ending.

    The first ``own`` words are a class each; class ``own + e`` is ending ``e``.
    """

    keys: np.ndarray
    counts: np.ndarray
    own: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    tokens: int
    words: int

    @property
    def classes(self) -> int:
        return self.own + ENDINGS


def build_vocabulary(counts: DataFrame, listed: int, own: int) -> Vocabulary:
    """Gather at most ``listed`` frequent words; the table of counts itself stays where it is."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect()
    least, total = 10**9, 0
    for row in levels:
        total += row.words
        if total > listed:
            break
        least = row.level
    frequent = counts.where(level >= least).collect()
    frequent.sort(key=lambda r: (-r.n, r.word))
    first = frequent[:own]
    by_ending = counts.groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("ending")).agg(F.sum("n"), F.count(F.lit(1))).collect()
    tokens, words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for ending, n, distinct in by_ending:
        tokens[ending], words[ending] = n, distinct
    all_tokens, all_words = int(tokens.sum()), int(words.sum())
    keys = np.array([r.word for r in frequent], np.int64)
    seen = np.array([r.n for r in frequent], np.int64)
    np.subtract.at(tokens, keys[:len(first)] & (ENDINGS - 1), seen[:len(first)])
    np.subtract.at(words, keys[:len(first)] & (ENDINGS - 1), 1)
    return Vocabulary(keys, seen, len(first), tokens, words, all_tokens, all_words)


class WordCodes(dict):
    """Code by word: its rank if its count is listed, else the number of listed words plus its ending."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.ranks = dict(zip(vocabulary.keys.tolist(), range(len(vocabulary.keys))))
        self.end = self.ranks.get(END, len(self.ranks) + ENDINGS - 1)

    def __missing__(self, word: bytes) -> int:
        key = word_key(word)
        code = self.ranks.get(key, len(self.ranks) + (key & (ENDINGS - 1)))
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        codes = np.empty(len(words) + 1, np.int32)
        codes[:-1] = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        codes[-1] = self.end
        return codes


def class_of_code(vocabulary: Vocabulary) -> np.ndarray:
    ending = vocabulary.own + (vocabulary.keys & (ENDINGS - 1))
    return np.r_[np.where(np.arange(len(ending)) < vocabulary.own, np.arange(len(ending)), ending),
                 vocabulary.own + np.arange(ENDINGS)].astype(np.int32)


@dataclass
class Model:
    """State weights at a document's start, of moves between states, and of each class in each state (classes x states)."""

    first: np.ndarray
    moves: np.ndarray
    classes: np.ndarray


def re_estimated(first: np.ndarray, moves: np.ndarray, classes: np.ndarray, usual: np.ndarray) -> Model:
    """The model that expected counts give; ``usual`` (each class's share of all tokens) smooths the emissions."""
    classes = classes + usual[:, None]
    return Model(((first + 1) / (first + 1).sum()).astype(np.float32),
                 ((moves + 1) / (moves + 1).sum(axis=1, keepdims=True)).astype(np.float32),
                 (classes / classes.sum(axis=0)).astype(np.float32))


def with_endings(emitted: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Expected counts (classes x states) drawn towards those of each class's ending; a class keeps its total."""
    of_ending = np.stack([np.bincount(endings, column, ENDINGS) for column in emitted.T], axis=1)
    of_ending /= np.maximum(of_ending.sum(axis=1, keepdims=True), 1e-300)
    total = emitted.sum(axis=1, keepdims=True)
    return total * (emitted + ENDING_WEIGHT * of_ending[endings]) / (total + ENDING_WEIGHT)


def expectations(model: Model, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch expected counts of first states, moves and classes over some documents."""
    chains = Chains(lengths)
    ordered = chains.by_step(classes)
    state, moves, _ = chains.expected(model.first, model.moves, model.classes[ordered])
    count = len(model.classes)
    emitted = np.stack([np.bincount(ordered, state[:, k], count) for k in range(state.shape[1])], axis=1)
    return state[:len(lengths)].sum(axis=0), moves, emitted


def coded_documents(docs: DataFrame, learn: Column, vocabulary: Vocabulary, block_tokens: int, id_col: str, text_col: str) -> DataFrame:
    """``row, id, learnt, codes, rare`` of every document: codes of its words and the end, and the keys of those not listed.

    ``row`` tells documents apart, ``codes`` are 32-bit integers. The texts are split and looked up once here;
    each pass of the training and the scoring read the codes.
    """
    ship_with_tasks()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.__dict__)
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                         F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text_col).alias("text"))
    schema = T.StructType(source.schema.fields[:3] + T._parse_datatype_string("codes binary, rare array<long>").fields)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, made = WordCodes(Vocabulary(**shared.value)), to_arrow_schema(schema)
        listed = len(codes.ranks)
        for batch in batches:
            held, rare, size, start = [], [], 0, 0
            for i, text in enumerate(batch.column(3), 1):
                words = spaced_words(text.as_py() or "")
                found = codes.of(words)
                rare.append([word_key(words[k]) if k < len(words) else END for k in np.flatnonzero(found >= listed).tolist()])
                held.append(found.tobytes())
                size += len(found)
                if size >= block_tokens or i == batch.num_rows:
                    kept = [batch.column(c).slice(start, i - start).cast(made.field(c).type) for c in range(3)]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(held, made.field(3).type), pa.array(rare, made.field(4).type)],
                                                     schema=made)
                    held, rare, size, start = [], [], 0, i

    return computed_once(source.mapInArrow(code, schema), "coded_documents")


def code_blocks(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """(codes, tokens of each document, their rows) in blocks of about ``tokens`` tokens; the last column has the codes."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).to_pylist()
        lengths = np.array([len(t) // 4 for t in texts], np.int64)
        block = (np.cumsum(lengths) - lengths) // tokens
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield np.frombuffer(b"".join(texts[start:end]), np.int32), lengths[start:end], batch.slice(start, end - start)


def neighbour_counts(coded: DataFrame, vocabulary: Vocabulary, groups: np.ndarray, block_tokens: int) -> np.ndarray:
    """How often a class of one group is followed by one of another in all documents; ``groups`` has each class's group."""
    size = int(groups.max()) + 1
    shared = coded.sparkSession.sparkContext.broadcast(groups[class_of_code(vocabulary)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, pairs = shared.value, np.zeros(size * size, np.int64)
        for codes, lengths, _ in code_blocks(batches, block_tokens):
            group = of[codes]
            follows = np.ones(len(group), bool)
            follows[np.cumsum(lengths) - lengths] = False
            after = np.flatnonzero(follows)
            pairs += np.bincount(group[after - 1] * size + group[after], minlength=size * size)
        met = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(pairs[met])], ["pair", "n"])

    found = coded.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    shared.unpersist()
    return pairs.reshape(size, size)


def first_model(coded: DataFrame, vocabulary: Vocabulary, usual: np.ndarray, states: int, frequent: int, rounds: int,
                block_tokens: int) -> Model:
    """A starting point that sets the states apart: Baum-Welch over all pairs of neighbours in the documents.

    The ``frequent`` most frequent classes are told apart, all others count as one.
    """
    groups = np.full(len(usual), frequent)
    groups[np.argsort(-usual, kind="stable")[:frequent]] = np.arange(min(frequent, len(usual)))
    pairs = neighbour_counts(coded, vocabulary, groups, block_tokens)
    share = np.bincount(groups, usual, len(pairs))
    near = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    emitted = share[:, None] * np.random.default_rng(7).gamma(2.0, 0.5, (len(share), states)) + 1e-12
    model = Model(np.full(states, 1 / states), near, emitted / emitted.sum(axis=0))
    for _ in range(rounds):
        joint = model.first[:, None] * model.moves
        ratio = pairs / (model.classes @ joint @ model.classes.T)
        right, left = ratio @ model.classes, ratio.T @ model.classes
        moves = joint * (model.classes.T @ right)
        model = re_estimated(moves.sum(axis=1), moves, model.classes * (right @ joint.T + left @ joint), 20 * share)
    of_group = usual / np.maximum(share, 1e-300)[groups]
    return Model(model.first, model.moves, (model.classes[groups] * of_group[:, None]).astype(np.float32))


def train(coded: DataFrame, vocabulary: Vocabulary, states: int = 8, passes: int = 2, start_classes: int = 1000,
          start_rounds: int = 100, block_tokens: int = 500_000) -> Model | None:
    """Baum-Welch over documents, whose codes are the one column of ``coded``; None without any document.

    Each pass reads all of them. A task adds up the expectations of its documents
    and hands on one row for each class it has met, so the sums don't grow with the corpus.
    """
    if not vocabulary.tokens:
        return None
    of, classes = class_of_code(vocabulary), vocabulary.classes
    usual = np.r_[vocabulary.counts[:vocabulary.own], vocabulary.ending_tokens + SMOOTHING * (vocabulary.ending_words + 1)]
    usual = usual / usual.sum()
    endings = np.r_[vocabulary.keys[:vocabulary.own] & (ENDINGS - 1), np.arange(ENDINGS)]
    model = first_model(coded, vocabulary, usual, states, start_classes, start_rounds, block_tokens)
    spark = coded.sparkSession
    for _ in range(passes):
        shared = spark.sparkContext.broadcast((of, model.__dict__))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            of, weights = shared.value[0], Model(**shared.value[1])
            first, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((classes, states))
            for codes, lengths, _ in code_blocks(batches, block_tokens):
                found = expectations(weights, of[codes], lengths)
                first, moves, emitted = first + found[0], moves + found[1], emitted + found[2]
            met = np.flatnonzero(emitted.sum(axis=1))
            keys = np.r_[met, -1 - np.arange(states + 1)]  # classes, then moves out of each state, then first states
            sums = np.r_[emitted[met], moves, first[None]]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *map(pa.array, sums.T.copy())],
                                             ["key", *(f"s{k}" for k in range(states))])

        sums = coded.mapInArrow(expect, "key long, " + ", ".join(f"s{k} double" for k in range(states)))
        rows = np.array([tuple(r) for r in sums.groupBy("key").agg(*[F.sum(f"s{k}") for k in range(states)]).collect()])
        keys, values = rows[:, 0].astype(np.int64), rows[:, 1:]
        emitted, others = np.zeros((classes, states)), np.zeros((states + 1, states))
        emitted[keys[keys >= 0]] = values[keys >= 0]
        others[-1 - keys[keys < 0]] = values[keys < 0]
        model = re_estimated(others[-1], others[:-1], with_endings(emitted, endings), 20 * usual)
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, learn: Column, states: int = 8, passes: int = 2, listed: int = 200_000,
                    own: int = 200_000, block_tokens: int = 500_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents where ``learn`` is true and score all of them.

    One row per document: id, ``n_tokens`` (words and the end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability with
    smoothed word counts alone) and ``score`` (log10 probability under the model).

    Null and empty texts are the end token alone; repeated rows and null ids pass
    through. If nothing is learnt from, both scores treat every token as unknown.
    """
    counts = saved(count_words(docs.where(F.coalesce(learn, F.lit(False))).select(text_col)))
    vocabulary = build_vocabulary(counts, listed, own)
    coded = coded_documents(docs, learn, vocabulary, block_tokens, id_col, text_col)
    model = train(coded.where("learnt").select("codes"), vocabulary, states, passes, block_tokens=block_tokens)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.__dict__, model and model.__dict__))
    source = coded.select("row", "id", "codes")
    schema = T.StructType(source.schema.fields[:2] + T._parse_datatype_string(
        "n_tokens long, n_listed long, counted double, modelled double").fields)
    every = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(**shared.value[0])
        weights = shared.value[1] and Model(**shared.value[1])
        of, known, made = class_of_code(words), len(words.keys), to_arrow_schema(schema)
        # log10 of a listed word's smoothed count; what a class divides the counts of its words by.
        count_log = np.r_[np.log10(words.counts + SMOOTHING), np.zeros(ENDINGS)]
        class_log = np.log10(words.ending_tokens + SMOOTHING * (words.ending_words + 1))
        within = count_log - np.r_[np.zeros(words.own), class_log][of]
        within[:words.own] = 0
        for codes, lengths, rows in code_blocks(batches, block_tokens):
            chains = Chains(lengths)
            if weights:
                _, scale = chains.forward(weights.first, weights.moves, weights.classes[chains.by_step(of[codes])])
                modelled = np.add.reduceat(np.log10(chains.by_sequence(scale).astype(float)) + within[codes], chains.starts)
            else:
                modelled = np.full(len(lengths), 0.0) - lengths * every
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c).cast(made.field(c).type) for c in range(2)), pa.array(lengths),
                 pa.array(np.add.reduceat((codes < known).astype(np.int64), chains.starts)),
                 pa.array(np.add.reduceat(count_log[codes], chains.starts)), pa.array(modelled)], schema=made)

    scored = source.mapInArrow(score, schema)
    rare = coded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    looked_up = (rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_counted"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known")))
    extra = F.coalesce("rare_counted", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_listed") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + extra - F.col("n_tokens") * F.lit(float(every))).alias("base_score"),
        (F.col("modelled") + extra).alias("score"))
