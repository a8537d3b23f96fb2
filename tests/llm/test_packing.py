import os
import zlib
from collections import defaultdict

import numpy as np
from made_up import table
from tokenizers import Tokenizer

from kirana.llm.packing import pack, place


def test_every_token_lies_in_one_piece_and_sequences_are_full(spark, odd_rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack(table(spark, odd_rows), capacity=512, block_tokens=5000).collect()
    texts = defaultdict(list)
    sequences = defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids)
        texts[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    rebuilt = sorted(b"".join(p.ids for p in sorted(texts[i], key=lambda p: p.start)) for i in texts if i not in (None, 105))
    wanted = sorted(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
                    for i, t in odd_rows if i not in (None, 105))
    assert rebuilt == wanted
    assert sum(p.length for p in pieces if p.doc_id == 105) == 2 * next(p.doc_tokens for p in pieces if p.doc_id == 105)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 512 and at & (at - 1) == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).lognormal(5, 1, 3000).astype(int) % 1500 + 1

    def spread(linear, quadratic):
        cost = defaultdict(float)
        for _, _, length, sequence, _ in place(lengths, 4096, linear, quadratic):
            cost[sequence] += length + length * length / 4096
        return np.std([cost[s] for s in range(int(lengths.sum()) // 4096)])

    assert spread(1.0, 1 / 4096) < 0.6 * spread(0, 0)  # without costs: the first sequence with room


def test_empty_table(spark):
    assert pack(table(spark, [])).count() == 0


def test_checksum_column(spark):
    row = pack(table(spark, [(1, None)])).selectExpr("crc32(ids) c", "*").first()
    assert (row.c, row.doc_tokens, row.offset) == (zlib.crc32(b"\x02\0\0\0"), 1, 0)
