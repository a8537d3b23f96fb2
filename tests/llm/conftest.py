import random

import pytest
from made_up import invented_text


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Made-up documents: nulls, empty and blank texts, one long text, copies, repeated rows, near copies."""
    rng = random.Random(5)
    rows = [(i, invented_text(rng, rng.choice((1, 3, 40, 300)))) for i in range(60)]
    long = invented_text(rng, 9000)
    near = invented_text(rng, 400)
    rows += [(100, None), (101, ""), (102, " \n\t "), (103, long), (104, long), (105, near),
             (106, near.replace("ra", "ro", 1)), (107, near + "end"), (105, near), (None, near), (None, None),
             (108, "\x1c ΑΣ  İ<|endoftext|> a'sb 12 it's e\u0301 ...,\u00a0x.\u2028y \U0001F600"), (109, "."), (110, "., ., a.b")]
    return rows
