"""Held-out accuracy of the trained scores, on made-up documents and labels."""

import random

import pytest
from made_up import invented_text, table

from kirana.llm.quality import fit_quality, good_documents, score_quality
from kirana.llm.toxicity import fit_toxicity, score_toxicity

ODD = [(900, None), (901, ""), (902, "\n\n"), (None, "a b"), (903, "x " * 50_000)]


@pytest.fixture(scope="module")
def labelled():
    """Junk lines in bad documents and one of a few insults in toxic ones."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        lines = [invented_text(rng, 12).replace("\n", " ") for _ in range(rng.randint(1, 8))]
        bad, toxic = int(i % 5 == 0), int(i % 7 == 0)
        if bad:
            junk = rng.choice(("!!", "$$$", " |"))
            lines[len(lines) // 3:] = [" ".join(w + junk for w in line.split()) for line in lines[len(lines) // 3:]]
        if toxic:
            lines.insert(rng.randint(0, len(lines)), f"ka {rng.choice(('moronic', 'idiot', 'moron'))}, {rng.choice(('scum', 'idiots'))} lor")
        rows.append((i, "\n".join(lines), 1 - bad, toxic))
    return rows


def test_quality(spark, labelled):
    docs = table(spark, [r[:2] for r in labelled] + ODD)
    labels = spark.createDataFrame([(r[0], r[2]) for r in labelled if r[0] % 3] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == len(labelled) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] >= 0.3) == bool(good) for i, _, good, _ in labelled if i % 3 == 0]
    assert sum(held_out) > 0.97 * len(held_out)
    kept = good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}
    unlabelled = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}


def test_toxicity(spark, labelled):
    disguised = [(1001, "mo ID10TS ra"), (1002, "mo іdiоt ra"), (1003, "Idiot proof ra"), (1004, "kaidiot ra")]
    docs = table(spark, [r[:2] for r in labelled] + ODD + disguised)
    labels = spark.createDataFrame([(r[0], r[3]) for r in labelled if r[0] % 3], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    held_out = [(rows[i].score >= 0.7) == bool(toxic) for i, _, _, toxic in labelled if i % 3 == 0]
    assert sum(held_out) > 0.97 * len(held_out)
    assert [rows[i].entries for i in (1001, 1002, 1003, 1004)] == [1, 1, 0, 0]
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.5}
