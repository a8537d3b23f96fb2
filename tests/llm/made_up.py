"""Made-up documents for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ra", "mo", "tel", "qu", "éa", "sto", "vin", "ka", "ß", "lor", "Ben", "it")


def invented_text(rng: random.Random, words: int) -> str:
    """Made-up prose for tests: random syllables, some punctuation and line ends."""
    made = ("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(("", "", "", ",", ".")) for _ in range(words))
    return "".join(w + rng.choice((" ", " ", " ", "\n")) for w in made)


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with an id that may be null, and extra columns named like those the operators add."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, score string, start int")
