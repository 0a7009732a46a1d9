"""Groups of copied texts against a comparison of every two posts. All posts are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from postscore.operators import ranking
from postscore.operators.repeats import copied_text_groups
from postscore.schemas import STORED

from .test_jobs_by_hand import stored


def expected(posts):
    """{post_id: (first post_id, posts, authors, subreddits)} from all pairs."""
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    sets = {}
    for p in posts:
        w = words(p["text"])
        if len(w) >= 3:
            sets[p["post_id"]] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    members = {}
    for p in posts:
        if p["post_id"] in sets:
            members.setdefault(root(p["post_id"]), []).append(p)
    count = lambda own, c: len({p[c] for p in own} - {None})
    return {
        p["post_id"]: (min((q["post_time"], q["post_id"]) for q in own)[1], len(own), count(own, "author"), count(own, "subreddit"))
        for own in members.values() if len(own) > 1 for p in own
    }


def found(rows):
    return {r.post_id: (r.first_post_id, r.posts, r.authors, r.subreddits) for r in copied_text_groups(rows).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(60)}"
    base = [[word() for _ in range(rng.randrange(3, 40))] for _ in range(12)]
    notice = "this notice stands in very many posts of all kinds".split()
    texts = [None, "", "two words", "Three, words; HERE", "three words here!"] + ["one text posted again and again"] * 40
    for _ in range(160):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 3, 8])):  # chains of edits, some too far apart to be copies directly
            text[rng.randrange(len(text))] = word()
        texts.append(" ".join(text + notice * (rng.random() < 0.4)))
    rows = [stored(i, text=t, author=rng.choice(["a", "b", None]), subreddit=rng.choice("xyz")) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, STORED)
    assert found(posts.repartition(5)) == expected([r.asDict() for r in posts.collect()])


def test_landed_posts_and_no_posts(spark, sf_small):
    posts = spark.read.parquet(f"{sf_small}/stored_posts.parquet").where(F.col("post_id") != "").dropDuplicates(["post_id"])
    assert found(posts) == expected([r.asDict() for r in posts.collect()])
    assert found(spark.createDataFrame([], STORED)) == {}


def test_running_totals_of_a_group_over_many_tasks(spark):
    rng = random.Random(4)
    rows = [("hot" if i % 3 else f"g{i % 7}", rng.randrange(200), i) for i in range(1500)]
    got = ranking.totals_before(spark.createDataFrame(rows, "g string, t long, v long").repartition(6), "g", "t", ["v"], "t").collect()
    assert len(got) == len(rows)
    for r in got[::17]:
        own = [(t, v) for g, t, v in rows if g == r.g and t < r.t]
        assert (r.before.v, r.before.t) == (sum(v for _, v in own), max((t for t, _ in own), default=None))
