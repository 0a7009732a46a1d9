import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from postscore.llm import simhash_dedup as sd
from postscore.operators.components import connected_components

from .rows import ODD_TEXTS, documents, sentence


def brute_fingerprint(text):
    """Word by word and bit by bit, as the definition reads."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    """Smallest index reachable over all pairs within the distance."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b C d", "É x y\tz Ä b\x0bc d e " * 9])
def test_fingerprint_follows_its_definition(text):
    assert sd.fingerprint(text) & (2**64 - 1) == brute_fingerprint(text)


def near_documents(rng):
    texts = []
    for _ in range(40):
        words = sentence(rng, 120).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def test_groups_equal_brute_force(spark):
    texts = near_documents(random.Random(1)) + ODD_TEXTS
    found = sd.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [brute_fingerprint(t) for t in texts]
    assert [r.fingerprint & (2**64 - 1) for r in found] == prints
    assert [r.component_id for r in found] == brute_groups(prints, sd.MAX_DISTANCE)


@pytest.fixture(params=[7, 10_000])
def rows_at_once(spark, request):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(sd, "BLOCK", 16)
    rng = random.Random(2)
    prints, own = [rng.getrandbits(63)], set()
    while len(prints) < 150:  # a chain of fingerprints, each a few bits from an earlier one
        x = rng.choice(prints) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))
        if x not in own:
            own.add(x)
            prints.append(x)
    prints = list(dict.fromkeys(prints + [rng.getrandbits(63) for _ in range(30)]))
    links = sd.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    groups = {r.node: r.component for r in connected_components(links).collect()}
    expected = {}
    for p, label in zip(prints, brute_groups(prints, 4), strict=True):
        expected.setdefault(label, set()).add(p)
    found = {}
    for p in prints:
        found.setdefault(groups.get(p, p), set()).add(p)
    assert sorted(map(sorted, expected.values())) == sorted(map(sorted, found.values()))


@pytest.mark.parametrize("n", [10, 10**4, 10**6, 10**8])
def test_planned_parts_leave_no_pair_out(n):
    rng = np.random.default_rng(n)
    both = np.full((64, 64), n / 4) + np.eye(64) * n / 4
    plan = sd.plan_parts(n, both, 4)
    a = rng.integers(0, 2**63, 2000).astype(np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, 2000).astype(np.uint64)
    met = np.zeros(2000, bool)
    for bits, threshold in plan:
        keys = []
        for side in (a, b):
            rows, key = sd.bucket_keys(side, bits, threshold)
            keys.append({(r, k) for r, k in zip(rows.tolist(), key.tolist(), strict=True)})
        met[[r for r, _ in keys[0] & keys[1]]] = True
    assert met.all()


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    one, two = sentence(rng, 80), sentence(rng, 80)
    docs = documents(spark, [two, one, one, one, None, ""], ids=[9, 5, 7, 5, 3, 3])
    docs = docs.withColumn("component_id", F.lit("own")).withColumn("fingerprint", F.lit(1))
    kept = sd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 9]
    assert sd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(60)] + [(70, 71), (71, 72), (72, 70), (80, 80)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 70: 70, 71: 70, 72: 70}
