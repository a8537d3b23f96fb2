import random
import re

import xxhash
from made_up import table

from kirana.llm import simhash as module
from kirana.llm.simhash import components, fingerprint_links, near_duplicates, one_of_each, simhash


def brute_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups(values):
    """Least member reachable over steps of two bits or fewer, by comparing all pairs."""
    values, root = sorted(values), {}
    for v in values:
        if v in root:
            continue
        edge, root[v] = [v], v
        while edge:
            u = edge.pop()
            for w in values:
                if w not in root and ((u ^ w) & (1 << 64) - 1).bit_count() <= 2:
                    root[w] = v
                    edge.append(w)
    return root


def test_fingerprints(odd_rows):
    for _, text in odd_rows:
        assert simhash(text or "", 3) == brute_simhash(text)


def test_links_and_components(spark, monkeypatch):
    rng = random.Random(4)
    values = {rng.getrandbits(64) - (1 << 63) for _ in range(50)}
    for start in list(values)[:6]:  # chains and clusters of flipped bits
        at = start
        for step in range(60):
            at ^= (1 << rng.randrange(63)) | (1 << rng.randrange(63) if step % 3 else 0)
            values.add(at)
            at = start if step % 5 == 0 else at
    wanted = groups(values)
    for compared in (256, 3):  # every key compared in pairs, and most of them too crowded for that
        monkeypatch.setattr(module, "COMPARED", compared)
        distinct = spark.createDataFrame([(v,) for v in values], "simhash long")
        found = {r.node: r.root for r in components(fingerprint_links(distinct)).collect()}
        assert {v: found.get(v, v) for v in values} == wanted


def test_documents(spark, odd_rows):
    found = near_duplicates(table(spark, odd_rows)).collect()
    assert len(found) == len(odd_rows)
    root = groups({brute_simhash(t) for _, t in odd_rows})
    least = {}
    for i, t in odd_rows:
        r = root[brute_simhash(t)]
        least[r] = min(least.get(r, 10**9), 10**9 if i is None else i)
    assert {(r.doc_id, r.simhash, r.component_id) for r in found} == {
        (i, brute_simhash(t), least[root[brute_simhash(t)]]) for i, t in odd_rows}
    kept = one_of_each(table(spark, odd_rows))
    assert kept.columns == table(spark, []).columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted([-1, -1, *least.values()])
    assert near_duplicates(table(spark, [])).count() == 0


def test_different_texts_of_one_id_all_stay(spark):
    # Made-up texts; the first two are copies under one id.
    texts = ["ra mo tel vin", "ra mo tel vin", "sto ka lor it qu", "Ben vin sto mo ra"]
    kept = one_of_each(table(spark, [(7, t) for t in texts] + [(8, texts[2])])).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted({(7, t) for t in texts})


def test_columns_of_any_name(spark):
    docs = table(spark, [(1, "ra mo tel vin"), (2, "ra mo tel vin")]).selectExpr(
        "*", "1 AS _text_hash", "2 AS text_hash", "3 AS id", "4 AS _kept", "5 AS `a.b`")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
