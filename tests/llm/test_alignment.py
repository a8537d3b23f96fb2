import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from made_up import table
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kirana.llm.alignment import align_tokens, bitmap, members
from kirana.llm.packing import byte_letters


@pytest.fixture(scope="module")
def rows(odd_rows):
    return odd_rows + [(200, "▁ is no space"), (201, "  two  spaces \n here  "), (202, " <s> </s> <0x0A> it's"), (203, "中文 字符" * 400),
                       (204, "a" * 3000), (205, "\x00 \x85 x \t y"), (206, "the the the the"), (207, " ")]


def token_bytes():
    """Both vocabularies' token bytes by id."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()
    byte = {chr(letters.get(b, b)): b for b in range(256)}
    return (lambda text: [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
                          for i in two.encode(text) for p in [two.id_to_piece(i)]])


def aligned(rows):
    """The same columns from whole texts, each pair of tokens compared."""
    encoders, linked, counts = token_bytes(), [], Counter()
    for _, text in rows:
        sides = []
        for encode in encoders if text else ():
            at, spans = 0, []
            for i, part in encode(text):
                spans.append((at, at + len(part), i))
                at += len(part)
            if b"".join(part for _, part in encode(text)) == f" {text}".encode():
                sides.append(spans)
        if len(sides) < 2:
            linked.append(None)
            continue
        a, b = sides
        pairs, low = [], 0
        for start, end, i in a:
            while b[low][1] <= start:
                low += 1
            k = low
            while k < len(b) and b[k][0] < end:
                pairs.append((i, b[k][2]))
                k += 1
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if first <= s and e <= last) for side in sides)
                          for first, last in zip([0, *ends], ends))
        linked.append((len(a), len(b), len(ends), pairs, groups))
        counts.update(pairs)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(i, 0, 0, 0, 0, 0, 0, "") if not x else
            (i, *x[:3], len(x[3]), sum(counts[p] == best[p[1]] for p in x[3]), sum(counts[p] for p in x[3]),
             sha256(x[4].encode()).hexdigest()) for (i, _), x in zip(rows, linked)]


def test_alignment_equals_comparing_all_tokens(spark, rows):
    short = [(i, t if t is None or len(t) < 20_000 else t[:20_000]) for i, t in rows]
    expected = sorted(aligned(short), key=str)
    for block_links in (4_000_000, 500):
        assert sorted(map(tuple, align_tokens(table(spark, short), block_links=block_links).collect()), key=str) == expected


def test_no_documents(spark):
    assert align_tokens(table(spark, []).limit(0)).count() == 0


def test_bitmaps_give_back_their_members():
    rng = np.random.default_rng(1)
    for size in (1, 8, 9, 1000, 1 << 16):
        for n in {1, size // 50 + 1, size}:
            slots = np.sort(rng.choice(size, n, replace=False))
            assert (members(bitmap(slots, size)) == slots).all()
