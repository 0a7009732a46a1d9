"""Hand-worked cases for the column functions, on small rows built here (odd ones included)."""

import math

import pytest
from pyspark.sql import functions as F

from postscore.functions import features, keys, scores, text


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col(schema.split()[0])).alias("r")).first().r


@pytest.mark.parametrize("raw, expected", [
    ("httpd HTTP://X http", "HTTPX http"),
    ("It’s 50% off: $5 #a @b", "Its 50 off 5 a b"),
    ("\t\nhi ", "hi"),
    ("[src](https://a.b/c) tail", "src tail"),
    (None, ""),
    ("café ½", "cafe ½"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, text.clean_text, raw) == expected


def test_clean_text_is_idempotent(spark):
    samples = ["[a](b) http://x  　y!!", "  [x](y)z http", "plain"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    once = df.select(text.clean_text(F.col("s")).alias("c"))
    twice = once.select(F.col("c"), text.clean_text(F.col("c")).alias("cc")).collect()
    assert all(r.c == r.cc for r in twice)


@pytest.mark.parametrize("raw, expected", [
    ("see https://a.b/c now", "see  now"),
    ("http", "http"),
    ("ahttpd b", "a b"),
    (None, None),
])
def test_strip_urls(spark, raw, expected):
    assert one(spark, text.strip_urls, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("[a] keep [b](c) end", " end"),
    ("[wiki](/r/x) tail", " tail"),
    ("[a\nb](c)", "[a\nb](c)"),
    ("[a\rb](c)x", "x"),
    ("[unmatched", "[unmatched"),
])
def test_strip_markdown_links(spark, raw, expected):
    assert one(spark, text.strip_markdown_links, raw) == expected


def test_long_bracket_runs_finish(spark):
    # Made-up junk: thousands of brackets and spaces in a row, as in pathological posts.
    junk = "[" * 4000 + "](" + " " * 4000 + "x"
    assert one(spark, text.strip_markdown_links, junk) == junk


@pytest.mark.parametrize("raw, expected", [("Wait?!! ...", "wait? ."), ("ÀB-c", "àb-c")])
def test_normalize_for_model(spark, raw, expected):
    assert one(spark, text.normalize_for_model, raw) == expected


def test_combine_text_keeps_the_space(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (None, "b")], "t string, x string")
    out = [r.c for r in df.select(text.combine_text(F.col("t"), F.col("x")).alias("c")).collect()]
    assert out == [" ", "a ", " b"]


def test_features(spark):
    df = spark.createDataFrame([("Hello World. Bye!",), (" \t",), ("日本 ABC",)], "s string")
    r = df.select(
        features.word_count(F.col("s")).alias("w"),
        features.capital_ratio(F.col("s")).alias("c"),
        features.readability(F.col("s")).alias("f"),
    ).collect()
    assert [x.w for x in r] == [3, 0, 2]
    assert r[0].c == pytest.approx(3 / 13)
    assert r[1].c == 0.0 and r[1].f is None
    assert r[2].c == pytest.approx(3 / 5)
    # 3 words, 2 sentences, 4 vowel runs (e, o, o, ye)
    assert r[0].f == pytest.approx(206.835 - 1.015 * 3 / 2 - 84.6 * 4 / 3)


@pytest.mark.parametrize("logits, expected", [
    ([0.0, 0.0], 0.5), ([0.0, 2.0], 0.880797), ([1000.0, 0.0], 0.0), ([0.0, 1000.0], 1.0),
    (None, None), ([1.0], None), ([float("nan"), 0.0], None),
])
def test_softmax(spark, logits, expected):
    got = one(spark, scores.softmax_fake, logits, "l array<double>")
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-6)


def test_label_compares_as_double(spark):
    df = spark.createDataFrame([(0.85,), (0.8500001,), (float("nan"),)], "p double")
    labels = [r.l for r in df.select(scores.label(F.col("p")).alias("l")).collect()]
    assert labels[:2] == ["True", "Fake"]
    assert not df.where(scores.is_valid(F.col("p"))).where(F.isnan("p")).count()


def test_post_id_has_no_separator(spark):
    df = spark.createDataFrame(
        [(None, "ab", "c"), (None, "a", "bc"), ("", "x", "y"), (None, None, "y")], "u string, t string, x string"
    )
    ids = [r.i for r in df.select(keys.post_id(F.col("u"), F.col("t"), F.col("x")).alias("i")).collect()]
    assert ids[0] == ids[1] and len(ids[0]) == 32
    assert ids[2] == "" and ids[3] is None


@pytest.mark.parametrize("published, expected", [
    (None, "2026-03-02T12:00:00"),
    ("2026-02-03T04:05:06Z", "2026-02-03T04:05:06"),
    ("2026-02-03T04:05:06.5Z", None),
    ("2026-02-03T04:05:06+01:00", None),
    ("", None),
    ("junk", None),
    ("2026-13-03T04:05:06Z", None),
])
def test_post_time(spark, published, expected):
    clock = F.timestamp_micros(F.lit(1772452800 * 1_000_000))
    df = spark.createDataFrame([(published,)], "p string")
    r = df.select(F.date_format(keys.post_time(F.col("p"), clock), "yyyy-MM-dd'T'HH:mm:ss").alias("t")).first()
    assert r.t == expected


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1772409600 * 1_000_000 + 1,)], "m long")  # 2026-03-02 00:00:00.000001 UTC
        d = df.select(keys.utc_date(F.timestamp_micros("m")).alias("d")).first().d
        assert str(d) == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_standin_model_matches_udf(spark):
    from postscore.operators import inference

    df = spark.createDataFrame([("a",), ("",), (" x é",)], "t string")
    jvm = [r.l for r in df.select(scores.standin_logits(F.col("t")).alias("l")).collect()]
    py = [r.l for r in df.select(inference.model_logits(F.col("t")).alias("l")).collect()]
    for a, b in zip(jvm, py):
        assert all(math.isclose(x, y) for x, y in zip(a, b))
