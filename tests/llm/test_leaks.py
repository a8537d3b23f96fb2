import random
import re
import time

from made_up import invented_text, table

from kirana.llm.leaks import LeakIndex, find_leaks, without_leaks
from kirana.llm.text import WordHashes


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(text, items, span):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(span, len(item))
        for window in {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ():
            for at in range(len(doc) - size + 1):
                if tuple(doc[at:at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(name)
    return len(doc), len(hit), sorted(str(n) for n in found if n is not None)


def test_equals_comparing_every_window(spark, odd_rows):
    rng = random.Random(3)
    items = [(i, invented_text(rng, n)) for i, n in enumerate((30, 12, 10, 9, 4, 1, 25))] + [
        (20, None), (21, ""), (22, "a a a a a a a a a a a a a"), (None, "ka ka ka ka")]
    rows = [(i, t) for i, t in odd_rows if i != 103 and i != 104]
    for n in range(90):  # passages of items, cut anywhere, between other words
        item = (items[rng.randrange(7)][1]).split()
        first = rng.randrange(len(item))
        rows.append((300 + n, " ; ".join([invented_text(rng, 15), " ".join(item[first:first + rng.randint(5, 30)]).upper() if n % 4 == 0
                                         else " ".join(item[first:]), invented_text(rng, 5)])))
    rows.append((400, "b " + "a " * 30))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    wanted = sorted((i or -1, *brute(t, items, 10)) for i, t in rows)
    assert sum(w[2] > 0 for w in wanted) > 20
    for block_chars in (10**6, 150):
        found = find_leaks(table(spark, rows), benchmark, block_chars=block_chars).collect()
        assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in found) == wanted
    clean = without_leaks(table(spark, rows), benchmark)
    assert clean.columns == table(spark, []).columns
    assert sorted(r.doc_id or -1 for r in clean.collect()) == [w[0] for w in wanted if not w[2]]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert find_leaks(table(spark, []), benchmark).count() == 0
    assert find_leaks(table(spark, [(1, "a b")]), benchmark).first().n_hit == 0


def test_long_runs_of_one_word():
    index = LeakIndex([(1, "zero " * 1000), (2, "zero " * 12 + "one")], 10)
    words = [b"zero"] * 100_000
    started = time.process_time()
    hit, found = index.hits(words, WordHashes().of(words))
    assert hit.all() and found == {0, 1}
    assert time.process_time() - started < 2
