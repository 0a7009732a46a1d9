import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postscore.llm.packing import Bins, pack

from .rows import ODD_TEXTS, documents, sentence


def packed(docs, **limits):
    return pack(docs, "source", F.xxhash64("text"), **limits).collect()


def test_sequences_keep_all_limits_and_all_text(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([3, 10, 30, 90, 250])) for _ in range(150)]
    texts += [texts[0]] * 20 + ODD_TEXTS
    sources = [rng.choice(["hot", "hot", "hot", "a", "b", None]) for _ in texts]
    docs = documents(spark, texts, sources=sources).withColumn("shard", F.lit("own"))
    rows = packed(docs, capacity=100, per_source=3)
    pieces, bins = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r.text
        assert r.n_words == len(r.text.split()) and (r.bin_id is None) == (r.n_words == 0)
        if r.bin_id is not None:
            bins[r.bin_id].append(r)
    for i, text in enumerate(texts):
        assert "".join(pieces[i][k] for k in range(len(pieces[i]))) == (text or "")
    for members in bins.values():
        assert sum(r.n_words for r in members) <= 100
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert max((n for s, n in Counter(sources[r.doc_id] for r in members).items() if s), default=0) <= 3
        copies = Counter(texts[r.doc_id] for r in members if r.n_words < 100)
        assert max(copies.values(), default=0) <= 1


def test_tightest_compatible_bin_is_taken():
    bins = Bins(capacity=10, per_source=1)
    assert bins.place(4, 1, 0) == (0, 0)  # 6 left
    assert bins.place(7, 1, 0) == (1, 0)  # same source: a new bin, 3 left
    assert bins.place(3, 1, 0) == (2, 0)  # fits both, and both hold the source
    assert bins.place(3, 2, 0) == (1, 1)  # the tightest, now full
    assert bins.place(6, 4, 8) == (0, 1)
    assert bins.place(2, 8, 8) == (2, 1)


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b", None], ids=[2**60 + 1, None])
    assert {(r.doc_id, r.n_words) for r in packed(docs)} == {(2**60 + 1, 2), (None, 0)}
    assert packed(docs.limit(0)) == []


def test_bins_are_those_of_a_plain_search():
    """Each piece goes where a look at every open bin finds the least room that is enough."""
    rng = random.Random(8)
    for per_source in (1, 2):
        bins, plain = Bins(capacity=50, per_source=per_source), []
        for _ in range(600):
            size, source, cluster = rng.randint(1, 30), rng.choice([0, 1, 2, 4]), rng.choice([0, 0, 1, 2, 4])
            fits = [
                (room, b)
                for b, (room, held) in enumerate(plain)
                if room >= size
                and (not source or sum(s == source for s, _ in held) < per_source)
                and (not cluster or all(c != cluster for _, c in held))
            ]
            best = min(fits)[1] if fits else len(plain)
            if not fits:
                plain.append((50, []))
            room, held = plain[best]
            plain[best] = (room - size, [*held, (source, cluster)])
            assert bins.place(size, source, cluster) == (best, len(held))
