import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from made_up import table
from pyspark.sql import functions as F

from kirana.llm import language_model
from kirana.llm.chains import Chains


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</end>"]


def test_recursions_equal_summing_over_all_paths():
    rng = np.random.default_rng(1)
    first, step = rng.random(3), rng.random((3, 3))
    lengths = [2, 5, 1, 5, 3]
    fit = rng.random((sum(lengths), 3))
    chains = Chains(lengths)
    state, moves, scale = chains.expected(first, step, chains.by_step(fit))
    state, scale = chains.by_sequence(state), chains.by_sequence(scale)
    at, all_moves = 0, np.zeros((3, 3))
    for length in lengths:
        total, seen = 0.0, np.zeros((length, 3))
        for path in itertools.product(range(3), repeat=length):
            weight = first[path[0]] * math.prod(fit[at + i, s] for i, s in enumerate(path))
            weight *= math.prod(step[a, b] for a, b in itertools.pairwise(path))
            total += weight
            for i, s in enumerate(path):
                seen[i, s] += weight
        assert math.isclose(math.prod(scale[at:at + length]), total)
        assert np.allclose(state[at:at + length], seen / total)
        at += length
    assert math.isclose(moves.sum(), sum(lengths) - len(lengths))


@pytest.mark.parametrize("listed, own", ((10**6, 10**5), (40, 15), (0, 0)))
def test_counts_are_exact_and_unseen_documents_fit_better_than_by_counts(spark, odd_rows, listed, own):
    # Two made-up languages: which one a document is in shows only from its other words.
    rows = odd_rows + [(1000 + i, " ".join(f"{'ab'[i % 2]}{(i * 7 + n * n) % 23}" for n in range(40))) for i in range(200)]
    learnt = [(i, t) for i, t in rows if i is not None and i % 4]
    counts = Counter(w for _, t in learnt for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    scored = language_model.score_documents(table(spark, rows), F.col("doc_id") % 4 != 0, states=4, listed=listed, own=own).collect()
    assert len(scored) == len(rows)
    texts = dict(rows)
    for r in scored:
        if r.doc_id in (None, 105):
            continue
        own_words = words(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own_words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own_words), sum(w in counts for w in own_words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    if own > 100:
        unseen = [r for r in scored if r.doc_id and r.doc_id >= 1000 and r.doc_id % 4 == 0]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_sum_to_one(spark, monkeypatch):
    """Over all documents of up to 2 known words (or the unknown one) and the end, the rest being longer documents."""
    rows = [(i, t) for i, t in enumerate(("a b", "a", "b b a", "", "a b a b", "b"))]
    every = [" ".join(p) for n in range(9) for p in itertools.product("ab", repeat=n)]
    scored = language_model.score_documents(table(spark, rows + [(100 + i, t) for i, t in enumerate(every)]), F.col("doc_id") < 50, states=2)
    total = sum(10**r.score for r in scored.collect() if r.doc_id >= 100)
    assert 0.1 < total <= 1.0001  # unseen words take the rest


def test_scores_do_not_depend_on_the_order_of_the_table(spark):
    # Made-up sources, stored one after the other.
    rows = [(i, " ".join(f"{'abc'[i // 500]}{(i * 7 + n * n) % (11 + n % 2)}" for n in range(12))) for i in range(1500)]
    either = [{r.doc_id: r.score for r in language_model.score_documents(table(spark, t), F.lit(True), states=3).collect()}
              for t in (rows, rows[::-1])]
    assert all(math.isclose(score, either[1][i], rel_tol=1e-3) for i, score in either[0].items())


def test_every_listed_word_is_a_class(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_model, "train", lambda texts, vocabulary, *a, **k: seen.append(vocabulary))
    language_model.score_documents(table(spark, [(1, " ".join(f"w{n}" for n in range(25_000)))]), F.lit(True))
    assert seen[0].own == 25_001 and seen[0].ending_tokens.sum() == 0


def test_nothing_to_learn_from(spark):
    assert language_model.score_documents(table(spark, []), F.lit(True)).count() == 0
    row = language_model.score_documents(table(spark, [(1, "a b")]), F.lit(False)).first()
    assert row.n_known == 0 and math.isclose(row.score, row.base_score) and row.base_score == pytest.approx(0)


def test_training_reads_codes_and_no_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_model, "train", lambda coded, *a, **k: seen.append(coded))
    language_model.score_documents(table(spark, [(1, "b a b"), (2, None), (3, "c")]), F.col("doc_id") < 3, listed=3)
    assert seen[0].columns == ["codes"]
    # The end and "b" occur twice, "a" once.
    assert sorted(len(r.codes) // 4 for r in seen[0].collect()) == [1, 4]
