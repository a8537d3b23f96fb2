import os
import random

from made_up import invented_text, table
from tokenizers import Tokenizer

from kirana.llm.token_counts import TokenCounter, count_tokens

FILE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
LETTERS = "aábc'srevl tmdTH  \n\t\r.,!12½中　\u0085 -_=<|>\U0001F600́"


def strings() -> list[str]:
    """Made-up strings of endings, white space, added tokens and other characters that change how a text is split."""
    rng = random.Random(3)
    return ["it's 'sab 'rest 're 'r 'rx ''s '", "a  b\n\n c \n  d\t\te   ", "<|endoftext|> a  <|endoftext|>b <|endoftext|>",
            "中文字符没有空格" * 40, "a" * 1000, " " * 300, *("".join(rng.choices(LETTERS, k=rng.randint(1, 40))) for _ in range(5000))]


def test_transducer_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    for text in strings():
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == expected
        for size in (1, 7, 40):
            assert counter.composed([counter.state_map(text[i:i + size]) for i in range(0, len(text), size)]) == expected


def test_counts_of_documents(spark, odd_rows):
    tokenizer = Tokenizer.from_file(FILE)
    rows = [*odd_rows, (300, invented_text(random.Random(8), 3000) + "<|endoftext|>" * 90 + "中" * 3000)]
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    for chunk in (1 << 20, 1000):
        assert sorted(map(tuple, count_tokens(table(spark, rows), chunk_chars=chunk).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(table(spark, rows).limit(0)).count() == 0
