import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from postscore.llm import language as lg

from .rows import ODD_TEXTS, documents

SOUNDS = {"aa": ["ba", "ra", "ma", "tak"], "oo": ["so", "lo", "eno", "xor"], "uu": ["ûn", "tu", "ülb", "su"]}


def made_up_text(rng, lang, words):
    """Words of a made-up language, and some that all of them share."""
    return " ".join("di" if rng.random() < 0.2 else "".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(words))


def corpus(rng, n):
    langs = [rng.choice(list(SOUNDS)) for _ in range(n)]
    return [made_up_text(rng, x, rng.randrange(3, 60)) for x in langs], langs


def test_posteriors_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 4])
    scores, move = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    found = lg.posteriors(scores, lengths, move)
    at = 0
    for n in lengths:
        share = np.zeros((n, 2))
        for path in itertools.product(range(2), repeat=int(n)):
            weight = np.exp(sum(scores[at + t, y] for t, y in enumerate(path)) + sum(move[a, b] for a, b in itertools.pairwise(path)))
            for t, y in enumerate(path):
                share[t, y] += weight
        assert np.allclose(found[at : at + n], share / share.sum(axis=1, keepdims=True))
        at += n


def test_words_of_mixed_text_take_their_own_language():
    rng = random.Random(6)
    model = lg.train(*corpus(rng, 300))
    assert (np.diag(model.transitions) > model.transitions.mean(axis=1)).all()
    mixed = made_up_text(rng, "aa", 30) + " " + made_up_text(rng, "oo", 60)
    _, scores = lg.emissions(model, [mixed])
    best = lg.posteriors(scores, np.array([90]), model.transitions).argmax(axis=1)
    assert np.mean(best == np.repeat([0, 1], [30, 60])) > 0.95
    assert lg.predict(model, [mixed])[0] == ["oo"]


def test_held_out_accuracy_and_odd_rows(spark):
    texts, langs = corpus(random.Random(7), 400)
    frame = spark.createDataFrame(list(zip(range(400), texts, langs, strict=True)), "doc_id long, text string, lang string")
    model = lg.fit(frame, per_language=40)
    found = frame.withColumn("found", lg.language_of(model, frame)).collect()
    assert np.mean([r.found.lang == r.lang for r in found if r.found.score]) > 0.98
    odd = documents(spark, ODD_TEXTS).withColumn("_found", F.lit(1))
    rows = odd.select("doc_id", lg.language_of(model, odd).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang == lg.UNKNOWN for r in rows] == [True] * 4 + [False] * 4
    kept = lg.keep_known_languages(odd, model)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} <= {4, 5, 6, 7}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("lang", F.lit(None).cast("string"))
    model = lg.fit(docs)
    assert {r.f.lang for r in docs.select(lg.language_of(model, docs).alias("f")).collect()} == {lg.UNKNOWN}
