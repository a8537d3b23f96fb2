"""Toxicity of documents from a weighted lexicon learnt from labelled ones.

Texts are folded first: letters of other scripts that look like Latin ones, and
digits or signs put in their place, become those letters. One automaton then finds
all lexicon entries: whole words, and beginnings of longer ones. An entry inside an exception phrase,
where its word is harmless, doesn't count. Weights add up, are set against the
text's length, and a logistic regression turns both into a score.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.chains import fit_logistic, labelled_sample, logistic
from kirana.llm.text import map_rows

# Characters and the Latin letters they pass for: Cyrillic, Greek, then digits and signs.
LOOKALIKES = "аеорсухіјѕһԁкмтвнԛԝ" "αεορυικντχ" "0134578@$"
LETTERS = "aeopcyxijshdkmtbhqw" "aeopuikvtx" "oieastbas"

# Harmless phrases with words that are often insults.
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "trash bins", "trash bag", "trash bags", "trash collection",
              "clown fish", "clownfish", "circus clown", "circus clowns", "pond scum", "sore loser award", "idiot proof")

# Letters in a beginning that stands for all words it starts. Whole words of any length are entries too.
SHORTEST, LONGEST = 4, 10


class Folding(dict):
    """Translation table: lookalikes to letters, letters to lower case, all else to a space.

    Vowel signs and accents stay in their word. Chinese characters and kana, written without spaces, are words of their own.
    """

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0x3041 <= code <= 0x9FFF and char.isalpha() or code >= 0x20000:
            self[code] = f" {char} "
        else:
            self[code] = char.lower() if char.isalpha() or unicodedata.category(char)[0] == "M" else " "
        return self[code]


def folding() -> Folding:
    table = Folding()
    for char, letter in zip(LOOKALIKES, LETTERS, strict=True):
        table[ord(char)] = table[ord(char.upper())] = letter
    return table


@dataclass
class ToxicityModel:
    """Weight by entry (a word's first letters, or a whole word with a space after it), exception phrases, and the weights of the final regression."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...]
    scale: np.ndarray


def entry_finder(lexicon: dict[str, float], exceptions: tuple[str, ...]):
    """A function from a text to (sum of entry weights, entries found, words).

    The heaviest entry of a word counts, unless the word begins inside an exception phrase, whose last word must be whole.
    """
    table = folding()
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        found.add_word(" " + entry, (len(entry), weight, False))
    for phrase in {p.translate(table) + " " for p in exceptions}:
        # A phrase may be an entry too.
        found.add_word(" " + phrase, (len(phrase), lexicon.get(phrase, 0.0), True))
    found.make_automaton()

    def find(text: str) -> tuple[float, int, int]:
        folded = f" {text.translate(table)} "
        best: dict[int, float] = {}  # word start: its heaviest entry
        harmless = []
        for end, (length, weight, excused) in (found.iter(folded) if len(found) else ()):
            start = end - length
            if excused:
                harmless.append((start, end))
            if weight:
                best[start] = max(best.get(start, 0.0), weight)
        harmless.sort(reverse=True)
        weights, harmless_to = [], 0
        for start in sorted(best):
            while harmless and harmless[-1][0] <= start:
                harmless_to = max(harmless_to, harmless.pop()[1])
            if start >= harmless_to:
                weights.append(best[start])
        return sum(weights), len(weights), folded.count(" ") - 1
    return find


def measures(weight: float, entries: int, words: int) -> list[float]:
    """What the regression sees: total weight, weight for each hundred words, and whether anything was found."""
    return [np.log1p(weight), np.log1p(100 * weight / max(words, 1)), float(entries > 0)]


def learn_lexicon(sample: DataFrame, most_entries: int) -> dict[str, float]:
    """Words and beginnings of words that toxic documents hold far more often than others, with their log odds.

    ``sample`` has text and label. An entry is kept if its count among toxic
    documents is too unlikely to be chance, given how many there are, and if no shorter one says as much.
    """
    def start():
        table = folding()

        def entries(text):
            words = set((text or "").translate(table).split(" ")) - {""}
            return ([*{w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}, *(w + " " for w in words)],)
        return entries

    totals = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    toxic = totals[1] or 0
    clean = totals[0] - toxic
    if not toxic or not clean:
        return {}
    counts = (map_rows(sample, ["label"], ["text"], "entries array<string>", start)
              .select("label", F.explode("entries").alias("entry"))
              .groupBy("entry").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")))
    share = toxic / (toxic + clean)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("all") - F.col("toxic") + 0.5) / (clean + 1)))
    surprise = (F.col("toxic") * F.log(F.col("toxic") / F.col("all") / share)
                + F.when(F.col("all") > F.col("toxic"), (F.col("all") - F.col("toxic"))
                         * F.log((1 - F.col("toxic") / F.col("all")) / (1 - share))).otherwise(0))
    kept = (counts.where("toxic > 2").withColumn("weight", odds).withColumn("surprise", surprise)
            .where((F.col("weight") > 2) & (F.col("surprise") > 10))
            .orderBy(F.desc("surprise"), "entry").limit(most_entries).collect())
    lexicon: dict[str, float] = {}
    for row in sorted(kept, key=lambda r: (len(r.entry), r.entry)):
        shorter = max((lexicon.get(row.entry[:n], 0.0) for n in range(SHORTEST, min(len(row.entry), LONGEST + 1))), default=0.0)
        if row.weight > shorter + 0.5:
            lexicon[row.entry] = row.weight
    return lexicon


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_rows: int = 10_000,
                 most_entries: int = 5000, exceptions: tuple[str, ...] = EXCEPTIONS,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn lexicon and scale from at most ``sample_rows`` labelled documents (label 1 is toxic).

    Without labels of both kinds the lexicon is empty and every document scores
    the labels' share (one half if there are none).
    """
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)
    lexicon = learn_lexicon(sample, most_entries)

    def start():
        find = entry_finder(lexicon, exceptions)
        return lambda text: find(text or "")

    rows = map_rows(sample, ["label"], ["text"], "weight double, entries long, words long", start).collect()
    truth = np.array([r.label for r in rows])
    if not lexicon:
        share = (truth.sum() + 0.5) / (len(truth) + 1)
        return ToxicityModel(lexicon, exceptions, np.r_[np.zeros(3), np.log(share / (1 - share))])
    return ToxicityModel(lexicon, exceptions,
                         fit_logistic(np.array([measures(r.weight, r.entries, r.words) for r in rows]), truth, 0.1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``score`` (0 to 1) and ``entries`` found.

    Null and empty texts have no entries. Repeated rows are scored each; null ids and empty tables pass through.
    """
    def start():
        find = entry_finder(model.lexicon, model.exceptions)

        def score(text):
            weight, entries, words = find(text or "")
            return float(logistic(np.dot(measures(weight, entries, words) + [1.0], model.scale))), entries
        return score

    return map_rows(docs, [id_col], [text_col], "score double, entries long", start)
