import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postscore.llm import toxicity as tx

from .rows import ODD_TEXTS, documents, sentence

# Made-up insults, for the tests only.
BAD = ["vlarg", "snorb", "quimp", "zork"]


def labelled(rng, n):
    texts, toxic = [], []
    for _ in range(n):
        words = sentence(rng, rng.randrange(20, 80)).split()
        bad = rng.random() < 0.3
        for _ in range(rng.randrange(2, 7) if bad else rng.random() < 0.05):
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, np.array(toxic)


@pytest.fixture(scope="module")
def index():
    texts, toxic = labelled(random.Random(8), 900)
    return tx.build_index(texts, toxic, [str(i) for i in range(len(texts))], odds=1.0)


def index_texts(index):
    texts = labelled(random.Random(8), 900)[0]
    return [texts[int(i)] for i in index.ids]


def test_weights_are_tfidf_up_to_a_bounded_factor(index):
    texts = index_texts(index)
    for word in ["w1", "w77", *BAD]:
        plain = np.log((1 + len(texts)) / (1 + sum(word in t.split() for t in texts))) + 1
        assert 1 - 1e-9 <= index.idf[index.terms[word]] / plain <= tx.MOST_TELLING + 1e-9


def test_search_equals_comparison_with_every_example(index):
    assert set(BAD) <= set(index.terms)
    texts = labelled(random.Random(9), 200)[0]
    examples = [index.vector(t) for t in index_texts(index)]
    vectors = [index.vector(t) for t in texts]
    for query, (near, similarity) in zip(vectors, index.examples.nearest(vectors, k=9), strict=True):
        own = dict(zip(*(x.tolist() for x in query), strict=True))
        every = np.array([sum(own.get(t, 0) * w for t, w in zip(*(x.tolist() for x in e), strict=True)) for e in examples])
        least = np.sort(every)[-9]
        assert set(near) >= set(np.flatnonzero(every > least + 1e-5)) and set(near) <= set(np.flatnonzero(every > least - 1e-5))
        assert np.allclose(similarity, every[near], atol=1e-5)


def test_rare_insults_and_plain_texts_are_searched():
    rng = random.Random(11)
    texts, toxic = labelled(rng, 600)
    rare = [f"{sentence(rng, 12)} grelk" for _ in range(4)]  # made up, in four examples only
    found = tx.build_index(texts + rare, np.append(toxic, [1] * 4), [str(i) for i in range(604)], odds=1.0)
    score, evidence = next(found.scores(rare[:1]))
    assert score >= 0.3 and evidence[0][0] == "600" and evidence[0][1] > 0.99
    plain = next(i for i, t in enumerate(texts) if set(BAD).isdisjoint(t.split()))
    assert next(found.scores([texts[plain]]))[1][0][0] == str(plain)


def test_scores_of_held_out_rows(spark):
    texts, toxic = labelled(random.Random(10), 1500)
    docs = documents(spark, texts).withColumn("toxic", F.lit("own"))
    labels = spark.createDataFrame(list(enumerate(toxic.tolist())), "doc_id long, toxic int")
    found = docs.select("doc_id", tx.held_out(F.col("doc_id")).alias("h"), tx.toxicity_of(tx.fit(docs, labels), docs).alias("f"))
    rows = [r for r in found.collect() if r.h]
    assert np.mean([(r.f.score >= 0.3) == toxic[r.doc_id] for r in rows]) > 0.95
    learned = {r.doc_id for r in docs.filter(~tx.held_out(F.col("doc_id"))).collect()}
    assert {int(e.id) for r in rows for e in r.f.evidence} <= learned


def test_odd_rows_and_no_labels(spark, index):
    odd = documents(spark, ODD_TEXTS)
    assert {r.f.score for r in odd.select(tx.toxicity_of(index, odd).alias("f")).collect()} == {index.share}
    none = spark.createDataFrame([(None, None), (1, None)], "doc_id long, toxic int")
    empty = tx.fit(odd, none)
    assert all(0 <= r.f.score <= 1 for r in odd.select(tx.toxicity_of(empty, odd).alias("f")).collect())
