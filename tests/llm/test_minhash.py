import hashlib

import pytest
from made_up import invented_text, table

from kirana.llm.minhash import bin_minima, compare_with_edits, fingerprint, likeness
from kirana.llm.text import WordHashes


@pytest.mark.parametrize("share", (0.0, 0.3, 0.6, 0.9, 1.0))
def test_likeness_estimates_the_jaccard_similarity(share):
    import random

    rng = random.Random(int(share * 10))
    kept = invented_text(rng, int(2000 * share)).split()
    one, other = (" ".join(kept + invented_text(rng, 2000 - len(kept)).split()) for _ in range(2))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (one.lower().split(), other.lower().split())]
    hashes = WordHashes()
    found = likeness(fingerprint(one, hashes), fingerprint(other, hashes))
    assert abs(found - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.08


def test_few_hashes_fill_every_bin():
    import numpy as np

    hashes = np.array([5, 1 << 62, 3 << 62], np.uint64)
    assert set(bin_minima(hashes).tolist()) == set(hashes.tolist())


@pytest.mark.parametrize("range_rows", (4, 10**6))
def test_edited_copies_follow_descending_ids(spark, odd_rows, range_rows):
    rows = sorted({(i, t or "") for i, t in odd_rows if i is not None}, reverse=True)
    found = {r.doc_id: r for r in compare_with_edits(table(spark, [(i, t or None) for i, t in rows]), range_rows=range_rows).collect()}
    assert len(found) == len(rows)
    for n, (i, text) in enumerate(rows):
        third, after = len(text) // 3, rows[(n + 1) % len(rows)][1]
        edited = text[:len(text) - third] + after[:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text)
        if text == after:
            assert found[i].near_next == 1


def test_odd_tables(spark, odd_rows):
    assert compare_with_edits(table(spark, odd_rows), range_rows=10).count() == len(odd_rows)
    assert compare_with_edits(table(spark, [(None, "a"), (None, "b")])).count() == 2
    assert compare_with_edits(table(spark, [(1, None)])).first().near_next == 1
    assert compare_with_edits(table(spark, [])).count() == 0
