"""Exact duplicates against a plain dictionary of texts, and the trie itself."""

import hashlib
import random

import pytest

from postscore.llm import exact_dedup
from postscore.llm.exact_dedup import Trie

from .rows import ODD_TEXTS, documents, sentence


def expected(rows, pick):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = pick(i for i in ids if i is not None) if any(i is not None for i in ids) else None
        out.append((doc_id, keep, len(ids), hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("largest", [False, True])
def test_owner_of_each_text(spark, largest):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(1, 4), 9) for _ in range(300)] + ["the same"] * 200 + ODD_TEXTS * 2 + ["ab", "a", "abc", "Ab", "a b"]
    docs = documents(spark, texts).repartition(7)
    got = exact_dedup.owners(docs, largest).collect()
    rows = [(i, t) for i, t in enumerate(texts)]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows, max if largest else min)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    docs = documents(spark, ["a", "a", "a", "b", "b", None, ""], ids=[5, 5, None, None, None, 1, 2])
    got = exact_dedup.owners(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in got if r.kept) == [(0, 2), (1, 2), (5, 3)]


def test_finished_subtrees_leave_the_trie(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 0)
    texts = [f"text {i % 50}" for i in range(200)]
    got = exact_dedup.owners(documents(spark, texts).repartition(5)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(i, i % 50, 4) for i in range(200)}


def test_no_rows(spark):
    assert exact_dedup.owners(documents(spark, ["a"]).limit(0)).collect() == []


def test_trie_ends_differ_for_different_strings():
    rng = random.Random(5)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(40))) for _ in range(3000)]
    strings += [b"x" * n for n in range(100)]
    trie, ends = Trie(), {}
    for s in strings:
        assert ends.setdefault(s, trie.end_of(s)) is trie.end_of(s)
    assert len({id(n) for n in ends.values()}) == len(set(strings))
