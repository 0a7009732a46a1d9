"""Approximate reports stay within their stated error of the exact values."""

import os

import pytest

from postscore.plans import listing_jobs as lj
from postscore.plans import report_jobs as rj

from .compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors_within_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = dict(
        ((str(d), s), (r, a))
        for d, s, r, a in duck(path).sql(
            "SELECT CAST(to_timestamp(floor(created_utc / 86400) * 86400) AS DATE), subreddit, count(*), "
            "count(DISTINCT author) FROM post_listings GROUP BY 1, 2"
        ).fetchall()
    )
    got = lj.approx_distinct_authors_by_subreddit_day(spark, path).collect()
    assert len(got) == len(exact)
    for row in got:
        rows, authors = exact[(str(row.day), row.subreddit)]
        assert row.rows == rows
        if authors == 0:
            assert row.authors == 0
        else:
            assert abs(row.authors - authors) / authors <= 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    values = {}
    for s, p in duck(path).sql(
        "SELECT subreddit, CAST(prob_fake AS DOUBLE) FROM stored_posts WHERE CAST(prob_fake AS DOUBLE) >= 0"
    ).fetchall():
        values.setdefault(s, []).append(p)
    got = rj.score_quantiles_by_subreddit(spark, path).collect()
    assert len(got) == len(values)
    for row in got:
        vs = sorted(values[row.subreddit])
        n = len(vs)
        assert row.scored == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
