import random

import numpy as np
from pyspark.sql import functions as F

from postscore.llm import quality

from .rows import ODD_TEXTS, documents, sentence


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(11)
    good = rng.random(20_000) < 0.7
    right = [0.95, 0.9, 0.8, 0.7]
    votes = np.stack([np.where(rng.random(len(good)) < 0.2, -1, np.where(rng.random(len(good)) < r, good, ~good)) for r in right], axis=1)
    patterns, counts = np.unique(votes.astype(int), axis=0, return_counts=True)
    model = quality.fit_label_model(patterns, counts)
    assert abs(model.good - 0.7) < 0.05
    for k, r in enumerate(right):
        for side in (0, 1):
            assert abs(model.votes[k, side, side] - r) < 0.05


def test_junk_is_told_from_prose(spark):
    """Junk is made up for the test: stray signs, shouting and repetition."""
    rng = random.Random(12)
    letters = str.maketrans("0123456789", "aeiouslnrt")
    prose = lambda n: sentence(rng, n).translate(letters).capitalize() + "."
    texts, good = [], []
    for i in range(500):
        text = "\n".join(prose(12) for _ in range(5))
        kind = i % 10
        if kind == 0:
            text = " ".join(w + "###" for w in text.split())
        elif kind == 1:
            text = " ".join(w.upper() + "!!" for w in text.split())
        elif kind == 2:
            text = "\n".join(" ".join([w] * 30) for w in prose(4).split())
        texts.append(text)
        good.append(kind > 2)
    docs = documents(spark, texts + ODD_TEXTS).withColumn("votes", F.lit("own")).withColumn("score", F.lit(1))
    _, scorer = quality.train(docs, max_docs=300)
    found = {r.doc_id: r for r in quality.score(docs, scorer).collect()}
    assert len(found) == len(texts) + len(ODD_TEXTS)
    assert np.mean([found[i].keep == g for i, g in enumerate(good)]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_an_empty_table_gives_no_rows(spark):
    none = documents(spark, ["a"]).limit(0)
    model, scorer = quality.train(none)
    assert scorer is None and quality.score(none, scorer).collect() == []
