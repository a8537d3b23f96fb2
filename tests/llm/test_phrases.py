import re
from collections import Counter, defaultdict

import pytest

from kirana.llm.phrases import count_phrases, mine_phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def counted(rows) -> dict[str, Counter]:
    """How often each phrase of one to three words occurs, by language, told from the texts directly."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def mined(rows, least, most):
    result = []
    for lang, f in counted(rows).items():
        phrases = {p: n for p, n in f.items() if p.count(" ") in (1, 2) and n >= least}
        found = []
        for phrase, a in phrases.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * n >= 50 * a for longer, n in phrases.items()):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((-score, -a, phrase.encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, f[""], -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows(odd_rows):
    texts = [(text, ("en", "fr", None)[i % 3]) for i, (_, text) in enumerate(odd_rows)]
    return texts + [("The end\tof the  end. the END of; a a a a a a a a, a", "en")] * 9 + [("\x1d of the end  ", "en"), ("", "de")]


def test_phrases_equal_a_direct_count(spark, rows):
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string")
    found = {(r.lang, r.phrase): r.n for r in count_phrases(docs, 3, 16).collect() if r.n}
    assert found == {(lang, p): n for lang, f in counted(rows).items() for p, n in f.items() if n >= 3 or p == "" and n}
    for least, most in ((3, 10_000), (5, 4)):
        assert sorted(map(tuple, mine_phrases(docs, least, most=most, bits=16).collect())) == mined(rows, least, most)


def test_words_named_like_a_language(spark):
    rows = [("en en de la", "de")] * 3 + [("de de de la en", "en")] * 4
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    found = {(r.lang, r.phrase): r.n for r in count_phrases(docs, 3, 16).collect()}
    assert found == {(lang, p): n for lang, f in counted(rows).items() for p, n in f.items()}


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string"), bits=16).count() == 0
