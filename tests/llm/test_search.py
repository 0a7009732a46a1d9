"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

import pytest

from postscore.llm import search

from .rows import ODD_TEXTS, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, length = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c, n in counted:
            m = 10 + 90 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("index_bytes", [search.INDEX_BYTES, 400])
def test_ranks_equal_brute_force(spark, index_bytes):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randrange(1, 60), 120) for _ in range(400)]
    texts += texts[:50] + ODD_TEXTS + ["Élan ÉLAN élan", "naïve café au lait", "don't STOP w1 W1 w1"]
    queries = [sentence(rng, rng.randrange(1, 30), 150) for _ in range(25)] + ["Élan naïve", "", None, "nothing-matches-this", "word word"]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string").withColumnRenamed("text", "text")
    got = search.search(documents(spark, texts).repartition(6), items, k=5, index_bytes=index_bytes).collect()
    assert sorted(map(tuple, got)) == expected(list(enumerate(texts)), list(enumerate(queries)), 5)


def test_rows_of_an_item_and_repeated_documents(spark):
    items = spark.createDataFrame([("a", "red"), ("a", "red"), ("a", "blue"), (None, "red")], "item_id string, text string")
    docs = documents(spark, ["red blue", "red", "red", "green", "green", "green"], ids=[1, 2, 2, None, 4, 5])
    got = {(r.item_id, r["rank"]): r.doc_id for r in search.search(docs, items).collect()}
    assert got == {("a", 1): 1, ("a", 2): 2, ("a", 3): 2, (None, 1): 2, (None, 2): 2, (None, 3): 1}


def test_no_documents_or_items(spark):
    docs, items = documents(spark, ["a"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).collect() == []
    assert search.search(docs, items.limit(0)).collect() == []
    assert search.search(documents(spark, [None, "..."]), items).collect() == []
