"""Lexicon matching against a plain search, and what the lexicon can learn."""

import random
import re
import time

from made_up import table

from kirana.llm.toxicity import EXCEPTIONS, entry_finder, fit_toxicity, folding, score_toxicity

# Made-up weights. An entry with a space at its end is a whole word.
LEXICON = {"trash": 2.0, "trashy ": 3.0, "ass ": 2.5, "clow": 1.0, "clown": 4.0, "can": 0.5, "मूर्ख ": 3.0}


def plain_find(text: str) -> tuple[float, int]:
    """Every word against every entry, and every phrase at every place."""
    folded = f" {text.translate(folding())} "
    excused = {at for p in EXCEPTIONS for m in re.finditer(f"(?= {p} )", folded) for at in range(m.start(), m.start() + len(p) + 1)}
    weights = []
    for m in re.finditer("(?<= )[^ ]+", folded):
        found = [w for e, w in LEXICON.items() if (m[0] + " ").startswith(e)]
        if found and m.start() - 1 not in excused:
            weights.append(max(found))
    return sum(weights), len(weights)


def test_against_a_plain_search():
    rng = random.Random(3)
    parts = ["trash", "can", "cans", "cannot", "Trashy", "ass", "asset", "clown", "clownfish", "circus", "fish", "bin", "मूर्ख", "मूर्खता", "tr4sh", "ra"]
    find = entry_finder(LEXICON, EXCEPTIONS)
    for _ in range(500):
        text = "".join(rng.choice(parts) + rng.choice((" ", " ", " ", ", ", "-", "\n")) for _ in range(rng.randrange(12)))
        assert find(text)[:2] == plain_find(text), text


def test_phrases_end_with_a_word():
    find = entry_finder(LEXICON, ("trash can",))
    assert [find(t)[1] for t in ("trash can", "trash cannot", "trash can trash", "")] == [0, 2, 1, 0]


def test_time_grows_with_the_text():
    started = time.process_time()
    assert entry_finder(LEXICON, EXCEPTIONS)("trash can " * 100_000)[:2] == (0, 0)
    assert time.process_time() - started < 2


def test_short_words_and_other_scripts_are_learnt(spark):
    """Made-up insults: a word of three letters, a Chinese word and a Hindi one, each in a third of the toxic documents."""
    rng = random.Random(6)
    insults = ("zok", "笨蛋", "मूर्ख")
    rows = []
    for i in range(600):
        words = [rng.choice(("ra", "motel", "zokri", "天气", "很好", "मूल", "vin")) for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = insults[i // 4 % 3]
        rows.append((i, " ".join(words)))
    docs = table(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows if i % 5], "doc_id long, toxic int")
    scores = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in scores)
