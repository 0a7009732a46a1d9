"""Posts that repeat known fakes, on hand-worked rows made up for the test."""

import datetime as dt

from postscore.operators.repeats import known_fake_matches

DAY = dt.date(2026, 2, 1)
AT = dt.datetime(2026, 2, 1, 12)
FAKE = "The moon will turn green on Friday, say experts"  # nine words, seven phrases


def test_known_fakes_are_found_within_longer_and_slightly_changed_posts(spark):
    labels = spark.createDataFrame(
        [
            (1, FAKE, 1),
            (2, FAKE.upper(), 1),
            (3, "green on friday say experts", 1),  # three phrases
            (4, "a true report about the harvest", 0),
            (5, "too short", 1),
            (6, None, 1),
        ],
        "sample_id long, text string, label int",
    )
    posts = {
        "whole": FAKE,
        "inside": f"Breaking: {FAKE.lower()}! Read more at http://news.example/x now.",
        "end_changed": "The moon will turn green on Friday, say experts' friends",
        "one_word_lost": "The moon will turn green on Friday, say",  # six of seven phrases
        "middle_changed": "The moon will turn blue on Friday, say experts",  # four of seven, and one of three
        "true": "a true report about the harvest",
        "short": "too short",
        "null": None,
    }
    rows = spark.createDataFrame([(DAY, AT, k, t) for k, t in posts.items()] + [(DAY, AT, "copy", FAKE)], "post_date date, post_time timestamp, post_id string, text string")
    found = {r.post_id: (r.fakes, r.best_sample_id, round(r.overlap, 3)) for r in known_fake_matches(rows, labels).collect()}
    assert found == {
        "whole": (3, 1, 1.0),
        "copy": (3, 1, 1.0),
        "inside": (3, 1, 1.0),
        "end_changed": (3, 1, 1.0),
        "one_word_lost": (2, 1, 0.857),
    }


def test_no_fakes_and_no_posts(spark):
    labels = spark.createDataFrame([], "sample_id long, text string, label int")
    posts = spark.createDataFrame([(DAY, AT, "a", FAKE)], "post_date date, post_time timestamp, post_id string, text string")
    assert known_fake_matches(posts, labels).count() == 0
    assert known_fake_matches(posts.limit(0), labels).count() == 0
