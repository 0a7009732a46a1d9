"""Small document tables for the corpus tests. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark: SparkSession, texts: list, ids: list | None = None, sources: list | None = None) -> DataFrame:
    ids = ids or list(range(len(texts)))
    sources = sources or [f"site{i % 3}" for i in range(len(texts))]
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


# Null, empty, blank, without letters, repeated, one word, and very long.
ODD_TEXTS = [None, "", "  \n\t ", "123 456 !!", "same text here", "same text here", "word", "long text " * 30_000]
