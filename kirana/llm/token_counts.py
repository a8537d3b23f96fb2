"""Token counts of texts by a tokenizer compiled to a finite-state transducer.

A byte-level BPE vocabulary becomes a deterministic transducer over
characters: each transition carries by how much it changes the number of
tokens. Transitions are compiled when a text first needs them. One pass over
a text gives its exact count, though later characters change how earlier ones are
split. The counts of words are remembered, as words recur.

A very long text is cut into chunks that Spark spreads over its tasks. A chunk
becomes a map from any state before it to the count and state after it. Such maps
compose in any grouping, and a scan over a text's maps gives its count.
"""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kirana.llm.packing import byte_letters
from kirana.llm.text import LONGEST_REMEMBERED, map_rows

# Transitions a worker keeps; beyond that it starts over, so memory stays bounded.
MOST_TRANSITIONS = 500_000
# Words whose count a worker remembers.
MOST_WORDS = 600_000

WORD_STARTS = re.compile(r"(?= \S)")


class Merges:
    """How byte pair encoding splits a growing string, one byte at a time.

    A split into tokens is the encoding exactly if every two neighbours in
    it, taken alone, are encoded as these two. So the last token of a
    prefix is the one that ends there and fits the last token before it. A state lists,
    for each place from which a vocabulary entry may still grow, its node in the
    vocabulary's tree, the token before it and the count there, less the count now.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        self.tree: list[dict[str, int]] = [{}]
        self.entry: list[str | None] = [None]
        for token in tokenizer.get_vocab(with_added_tokens=False):
            node = 0
            for letter in token:
                if letter not in self.tree[node]:
                    self.tree[node][letter] = len(self.tree)
                    self.tree.append({})
                    self.entry.append(None)
                node = self.tree[node][letter]
            self.entry[node] = token
        self.fits: dict[tuple[str, str], bool] = {}
        self.letters = byte_letters()

    def neighbours(self, first: str | None, second: str) -> bool:
        if first is None:
            return True
        known = self.fits.get((first, second))
        if known is None:
            known = [t.value for t in self.model.tokenize(first + second)] == [first, second]
            self.fits[first, second] = known
        return known

    def read(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The state after ``char`` and by how much it changes the count."""
        tree, entry, total = self.tree, self.entry, 0
        for letter in char.encode().decode("latin-1").translate(self.letters):
            grown, last, change = [], None, 0
            for node, before, count in state:
                if node := tree[node].get(letter):
                    token = entry[node]
                    if token and last is None and self.neighbours(before, token):
                        last, change = token, count + 1
                    if tree[node]:
                        grown.append((node, before, count))
            state = (*[(node, before, count - change) for node, before, count in grown], (0, last, 0))
            total += change
        return state, total


FRESH = ((0, None, 0),)
# Endings split off after an apostrophe that begins a piece; those of two letters by their first.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", {"r": "e", "v": "e", "l": "l"}


class State(dict):
    """Transitions by character: (next state, change of the count). Missing ones are compiled.

    ``kind`` tells what piece is open: none, a run of letters (L), numbers (N), other
    characters (O) or white space (W), an apostrophe that may begin an ending (A),
    or that and the ending's first letter (the letter itself).
    """
    __slots__ = ("counter", "kind", "merges", "undo", "alone")

    def __init__(self, counter: TokenCounter, kind: str, merges: tuple, undo: int = 0, alone: int | None = None):
        super().__init__()
        self.counter, self.kind, self.merges = counter, kind, merges
        self.undo = undo  # by how much the last white space changed the count
        self.alone = alone  # tokens of the last white space on its own; None for a space, which joins what follows

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.counter.compiled(self, char)
        return step


class TokenCounter:
    """Counts the tokens of texts as the tokenizer would list them."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = Merges(self.tokenizer)
        self.classes: dict[str, str] = {}
        added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        special = "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        self.special, self.longest = re.compile(special), max(map(len, added), default=0)
        self.restart = re.compile(rf" (?=\S)(?!{special})")
        self.words: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.transitions = 0
        self.start = self.state("", FRESH)

    def state(self, *key) -> State:
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key]

    def class_of(self, char: str) -> str:
        """L, N, O or W, as the tokenizer itself groups the character."""
        if char not in self.classes:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.classes[char] = next((k for k, like in (("L", "a"), ("N", "1"), ("O", "!")) if len(split(like + char)) == 1), "W")
        return self.classes[char]

    def compiled(self, state: State, char: str) -> tuple[State, int]:
        self.transitions += 1
        kind, group = state.kind, self.class_of(char)
        read = self.merges.read
        if kind == "A" and char in SHORT_ENDINGS:
            return self.start, read(state.merges, char)[1]
        if kind == "A" and char in LONG_ENDINGS:
            merges, change = read(FRESH, char)
            return self.state(char, merges), change
        if kind in LONG_ENDINGS:
            if char == LONG_ENDINGS[kind]:
                return self.start, self.pieces("'" + kind + char) - self.pieces("'") - self.pieces(kind)
            kind = "L"
        kind = "O" if kind == "A" else kind
        if group == "W":
            merges, change = read(state.merges if kind == "W" else FRESH, char)
            return self.state("W", merges, change, None if char == " " else read(FRESH, char)[1]), change
        if kind == group:
            merges, change = read(state.merges, char)
            return self.state(group, merges), change
        before, undone = FRESH, 0
        if kind == "W":  # its last character leaves the run: a space joins what follows, any other stands alone
            undone = (state.alone or 0) - state.undo
            if state.alone is None:
                before, space = read(FRESH, " ")
                undone += space
        merges, change = read(before, char)
        opened = "A" if char == "'" and before is FRESH else group
        return self.state(opened, merges), change + undone

    def pieces(self, text: str) -> int:
        """Tokens of a text that is not split before encoding."""
        merges, total = FRESH, 0
        for char in text:
            merges, change = self.merges.read(merges, char)
            total += change
        return total

    def run(self, text: str) -> int:
        """Tokens of a text without added tokens: the sum of the changes on its way through the transducer."""
        state, total = self.start, 0
        for char in text:
            state, change = state[char]
            total += change
        return total

    def word(self, text: str) -> int:
        total = self.run(text)
        if len(self.words) < MOST_WORDS and len(text) <= LONGEST_REMEMBERED:
            self.words[text] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's own text counts as that token."""
        if self.transitions > MOST_TRANSITIONS:
            self.forget()
        parts = self.special.split(text)
        total, known = len(parts) - 1, self.words
        for part in parts:
            for word in WORD_STARTS.split(part):  # whatever came before, a space before a word starts a piece
                n = known.get(word)
                total += self.word(word) if n is None else n
        return total

    def state_map(self, chunk: str) -> tuple[str, int, str | None]:
        """What a chunk does to any state before it, as (head, count, tail).

        The count after the head and the state there are the same whatever came
        before. The tail waits for what follows. A chunk without such a place is all head.
        """
        places = [m.start() for m in self.restart.finditer(chunk, 0, max(0, len(chunk) - self.longest))]
        if not places:
            return chunk, 0, None
        return chunk[:places[0]], self.count(chunk[places[0]:places[-1]]), chunk[places[-1]:]

    def composed(self, maps: list[tuple[str, int, str | None]]) -> int:
        """Tokens of a text from the maps of its chunks in order."""
        total, waiting = 0, []
        for head, count, tail in maps:
            waiting.append(head)
            if tail is not None:
                total += self.count("".join(waiting)) + count
                waiting = [tail]
        return total + self.count("".join(waiting))


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, chunk_chars: int = 1 << 20,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` as the tokenizer would list them.

    Texts of over ``chunk_chars`` characters are counted in chunks by several
    tasks. Null and empty texts have no bytes and no tokens. Repeated rows, null ids
    and empty tables pass through. ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in TOKENIZER_DIR; it has to be a byte-level BPE that splits texts in the same way.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        # A worker keeps the broadcast value between tasks, and with it the compiled transducer.
        shared = docs.sparkSession.sparkContext.broadcast({"definition": file.read()})

    def counter() -> TokenCounter:
        if "counter" not in shared.value:
            shared.value["counter"] = TokenCounter(shared.value["definition"])
        return shared.value["counter"]

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumn("n_bytes", F.octet_length("text").cast("long"))
    short = map_rows(source.where(F.length("text") <= chunk_chars), ["id", "n_bytes"], ["text"], "n_tokens long",
                     lambda: lambda text, count=counter().count: (count(text),))
    chunks = (source.where(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id())
              .select("row", "id", "n_bytes", F.posexplode(F.transform(
                  F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars)),
                  lambda i: F.substring("text", i * chunk_chars + 1, F.lit(chunk_chars)))).alias("position", "chunk"))
              .repartition("row", "position"))
    maps = map_rows(chunks, ["row", "id", "n_bytes", "position"], ["chunk"], "head string, count long, tail string",
                    lambda: counter().state_map)
    texts = maps.groupBy("row").agg(F.first("id").alias("id"), F.first("n_bytes").alias("n_bytes"), F.array_sort(
        F.collect_list(F.struct("position", "head", "count", "tail"))).alias("maps"))
    long = map_rows(texts, ["id", "n_bytes"], ["maps"], "n_tokens long", lambda: lambda found, composed=counter().composed: (
        composed([(m["head"], m["count"], m["tail"]) for m in found]),))
    return short.unionByName(long).withColumnRenamed("id", id_col)
