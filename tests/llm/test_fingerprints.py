import hashlib
import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from postscore.llm import fingerprints as fp

from .rows import ODD_TEXTS, documents


def brute_anchors(text):
    """Every run of four pieces whose least inner pair is at an edge."""
    pieces = re.findall(r"[^ \t\n\x0b\f\r]{1,4}", text or "")
    signed = lambda h: struct.unpack("<q", struct.pack("<Q", h))[0]
    one = lambda s: xxhash.xxh64_intdigest(s, 42)
    if len(pieces) < 4:
        return [(0, signed(one(" ".join(pieces).encode())))] if pieces else []
    pairs = [xxhash.xxh64_intdigest(b.encode(), one(a.encode())) for a, b in zip(pieces, pieces[1:])]
    out = []
    for i in range(len(pieces) - 3):
        inner = [signed(h) for h in pairs[i : i + 3]]
        if min(inner) in (inner[0], inner[2]):
            out.append((i, signed(xxhash.xxh64_intdigest(struct.pack("<Q", pairs[i + 2]), one(struct.pack("<Q", pairs[i]))))))
    return out or [(0, signed(one(" ".join(pieces).encode())))]


TEXTS = [*ODD_TEXTS, "a b c", "a b c d", "Ünbroken text of söme longer words, then more. " * 3, "中文没有空格所以按四个字符切分成片段再比较", "same text here"]


def test_anchors_equal_brute_force(spark):
    docs = documents(spark, TEXTS[:7] + TEXTS[8:])
    found = {}
    for r in fp.anchor_places(docs).collect():
        found.setdefault(r.doc_id, []).append((r.place, r.anchor))
    for r in docs.collect():
        assert sorted(found.get(r.doc_id, [])) == brute_anchors(r.text)


def test_edits_follow_the_order_of_ids(spark):
    ids = [40, 7, None, 12, 3, 3, 99, -5, 20, 21, 22, 23, 24]
    docs = documents(spark, TEXTS, ids=ids).withColumn("sketch", F.lit(1)).withColumn("range", F.lit("own"))
    rows = fp.compare_with_edits(docs).collect()
    assert len(rows) == len(TEXTS)
    texts = dict(zip(ids, [t or "" for t in TEXTS], strict=True))
    order = sorted(texts, key=lambda i: (i is not None, i))
    for r in rows:
        assert r.n_chars == len(texts[r.doc_id])
        own, after = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        n = len(own) // 4
        assert r.edited_sha256 == hashlib.sha256((own[: len(own) - n] + after[:n]).encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    prints = {}
    for r in rows:
        assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    assert fp.compare_with_edits(docs.limit(0)).count() == 0


def test_likeness_estimates_common_anchors(spark):
    words = [f"word{i * 7919 % 100_003}" for i in range(4000)]
    half = " ".join(words[:3000]), " ".join(words[1000:])
    rows = spark.createDataFrame([half], "a string, b string").select(fp.likeness(fp.sketch(F.col("a")), fp.sketch(F.col("b"))))
    assert abs(rows.first()[0] - 0.5) < 0.2


def test_repeated_rows_get_equal_results(spark):
    rows = fp.compare_with_edits(documents(spark, ["one two three"] * 3 + ["other"], ids=[1, 1, 1, 2])).collect()
    assert len(rows) == 4 and len({tuple(r) for r in rows}) == 2


def test_main_path_stays_in_the_jvm(spark, sf_small, capsys):
    fp.compare_with_edits(spark.read.parquet(f"{sf_small}/documents.parquet")).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("PythonUDF|EvalPython|InPandas|InArrow", plan)


def test_every_text_with_words_has_an_anchor(spark):
    rng = random.Random(12)
    texts = ["See you next week", *(" ".join(rng.choices("abcdefgh", k=4)) for _ in range(200))]
    rows = [r.s for r in documents(spark, texts).orderBy("doc_id").select(fp.sketch(F.col("text")).alias("s")).collect()]
    assert all(rows)
    assert len({tuple(s) for s in rows}) == len(set(texts))
