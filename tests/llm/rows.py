"""Small made-up documents for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "data model tree river stone cloud paper light green seven under never about water".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, key string"


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark: SparkSession, texts: list[str | None], parts: int = 3) -> DataFrame:
    """Documents numbered from 0, with an extra column whose name steps might use."""
    rows = [(i, t, "en" if i % 2 else None, f"src{i % 3}" if i % 5 else None, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


# Nothing, blanks, one word, signs, a long word, a long text, repeated lines and a copy.
ODD = [None, "", " \n\t ", "one", "** || ##", "x" * 5000, sentence(1, 20_000), "same line\nsame line\n\nsame line", "one", "a\x1c b c\r\nÄÖ é\U0001f600 " + "z " * 40]
