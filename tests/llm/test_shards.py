import random
import zlib
from collections import defaultdict

from made_up import invented_text, table

from kirana.llm.shards import assign_shards


def test_even_shards_with_one_text_on_a_third_of_the_rows(spark):
    rng = random.Random(6)
    copied, twice = invented_text(rng, 100), invented_text(rng, 20)
    rows = [(i, copied if i % 3 == 0 else None if i == 1 else invented_text(rng, rng.randint(0, 300))) for i in range(3000)]
    rows += [(5000, twice), (5001, twice), (None, twice), (None, "x"), (2, rows[2][1])]
    found = assign_shards(table(spark, rows)).collect()
    assert len(found) == len(rows)
    size, slots, by_text = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        by_text[r.text_crc32].add(r.shard)
    assert set(size) == set(range(8)) and max(size.values()) - min(size.values()) < 0.001 * sum(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(len(s) for s in slots.values()) < 1.1 * min(len(s) for s in slots.values())
    assert len(by_text[zlib.crc32(twice.encode())]) == 1
    texts = sorted((i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == texts


def test_small_tables(spark):
    assert assign_shards(table(spark, [])).count() == 0
    assert sorted(r.slot for r in assign_shards(table(spark, [(1, ""), (2, None)])).collect()) == [0, 0]
