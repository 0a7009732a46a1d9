"""Hand-worked inputs and expected rows. All posts, messages and terms are made up for the tests."""

import datetime as dt
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postscore.functions.messages import decoded_struct
from postscore.operators import inference
from postscore.operators import listings as ls
from postscore.operators import table_jobs as tj
from postscore.plans import stream_jobs
from postscore.schemas import MESSAGE, STORED
from postscore.sources.post_table import PostTable, ranked_by_recency
from postscore.streaming import topic as stopic

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 1)


def stored(i, day=DAY, **values):
    row = {f.name: None for f in STORED.fields} | {"post_date": day, "post_id": f"p{i}", "prob_fake": -1.0, "upvotes": 0}
    row["post_time"] = dt.datetime.combine(day, dt.time(0, 0), UTC) + dt.timedelta(seconds=i)
    return tuple((row | values)[f.name] for f in STORED.fields)


def test_only_one_whole_json_object_is_a_message(spark):
    good = {
        '{"title":"a","upvotes":5,"created_utc":1.5}': ("a", 5, 1.5),
        ' {"title":"b","upvotes":"5","created_utc":"x"}\n': ("b", None, None),
        '{"title":"c","upvotes":5.5,"created_utc":7}': ("c", None, 7.0),
        "{}": (None, None, None),
    }
    bad = ["{'title':'x'}", '{"title":"x"} junk', '{"title":"a"}{"title":"b"}', '{"title":"a"},{"title":"b"}', '{"title":"x","upvotes":NaN}',
           '{"title":"a"}]', '{"title":"a"}]}', '{"title":"a"}]} junk', '{"title":"a"}],"x":[1', '{"title":"a"}}]', '{"title":"a"}},{"m":{"title":"b"}',
           "[1]", "5", "null", "", "{bad", '[{"title":"a"}]']
    rows = spark.createDataFrame([(t.encode(),) for t in [*good, *bad]] + [(None,), (b'{"title":"\xff"}',)], "value binary")
    found = rows.select("value", decoded_struct(F.col("value")).alias("m")).collect()
    for r in found:
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        assert r.m.corrupt == (text not in good), text
        assert (r.m.title, r.m.sent_upvotes, r.m.sent_created_utc) == good.get(text, (None, None, None))


def test_long_term_lists_match_like_short_ones(spark):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choices("abcdeéф ", k=n)).strip() or "a"
    terms = {word(rng.randrange(5, 9)) for _ in range(25_000)} | {"é", "ab", "no such term"}
    texts = [word(rng.randrange(1, 120)).upper() for _ in range(60)] + ["", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    frame = spark.createDataFrame([(t,) for t in terms], "term string")
    for r in ls.with_matched_terms(rows, F.col("t"), frame).collect():
        assert sorted(r.terms) == sorted(t for t in terms if t in (r.t or "").lower())


def test_keywords_are_searched_in_text_lowered_once(spark, capsys):
    rows = spark.range(3).select(F.col("id").cast("string"), F.lit(1).alias("poll_id"), F.lit("A Word").alias("title"), F.lit("x").alias("selftext"))
    ls.filter_keywords(rows.repartition(2), spark.createDataFrame([("word",), ("other",)], "term string")).explain("formatted")
    assert capsys.readouterr().out.count("lower(") <= 1


def test_latest_start_takes_only_what_comes_after_it(spark, tmp_path):
    def land(name, rows):
        sent = dt.datetime(2026, 3, 1, tzinfo=UTC)
        frame = spark.createDataFrame([(t, 0, o, sent, None, b"{}") for t, o in rows], "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    land("topic", [("mine", 1), ("other", 100)])
    source, current = f"{tmp_path}/topic", lambda: spark.read.schema(MESSAGE).parquet(f"{tmp_path}/topic").where("topic = 'mine'")
    for offsets, expected in (([], []), ([2, 3], [2, 3]), ([4], [2, 3, 4])):
        if offsets:
            land("topic", [("mine", o) for o in offsets])
        starts = stopic.start_offsets(spark, current(), f"{tmp_path}/start", "latest")
        stream = stopic.subscribe(spark.readStream.schema(MESSAGE).parquet(source), "mine", starts)
        stopic.deliver(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
        assert sorted(r.offset for r in stopic.delivered(spark, f"{tmp_path}/out").collect()) == expected


def test_a_day_in_many_files_is_read_in_rank_order(spark, tmp_path):
    table = PostTable(spark, str(tmp_path / "posts"))
    rows = [stored(i, DAY + dt.timedelta(days=i % 2)) for i in random.Random(2).sample(range(3000), 3000)]
    table.load(spark.createDataFrame(rows, STORED).repartition(7))
    table.read().repartition(12).write.mode("append").partitionBy("post_date").parquet(table.path)
    found = ranked_by_recency(table.read().dropDuplicates(["post_id"])).collect()
    for day in (0, 1):
        own = [r for r in found if r.post_date == DAY + dt.timedelta(days=day)]
        assert [r["rank"] for r in own] == list(range(1, 1501))
        assert [r.post_time for r in own] == sorted((r.post_time for r in own), reverse=True)


def test_model_outputs_are_all_accounted_for(spark, tmp_path):
    table = PostTable(spark, str(tmp_path / "posts"))
    other = DAY + dt.timedelta(days=1)
    table.load(spark.createDataFrame([stored(1), stored(2), stored(1, other)], STORED))
    before = set(os.listdir(f"{table.path}/post_date={other}"))
    at = lambda i, day=DAY: dt.datetime.combine(day, dt.time(0, 0), UTC) + dt.timedelta(seconds=i)
    outputs = [
        (1, DAY, at(1), "p1", [0.0, 9.0], "v", at(99)),
        (2, DAY, at(2), "p2", [0.0, float("nan")], "v", at(99)),
        (3, other, at(7, other), "unknown", [0.0, 9.0], "v", at(99)),
    ]
    schema = "score_id long, post_date date, post_time timestamp, post_id string, logits array<double>, model_version string, scored_at timestamp"
    report = tj.apply_model_outputs(table, spark.createDataFrame(outputs, schema), str(tmp_path / "rejected"))
    assert (report.attempted, report.written, report.rejected, report.dates) == (3, 1, 2, [DAY])
    assert set(os.listdir(f"{table.path}/post_date={other}")) == before
    assert {r.post_id: r.prediction for r in table.read_dates([DAY]).collect()} == {"p1": "Fake", "p2": None}
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "rejected")).collect()} == {"invalid_score", "unknown_key"}


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    def loader(name, value):
        def load():
            with open(f"{tmp_path}/{name}-{os.getpid()}", "a") as f:
                f.write("x")
            return lambda texts: np.full((len(texts), 2), value)
        return load

    rows = spark.range(400).select(F.col("id").cast("string").alias("t"))
    for _ in range(2):
        for name, value in (("one", 1.0), ("two", 2.0)):
            logits = inference.model_logits(F.col("t"), loader(name, value), model_id=f"{tmp_path}-{name}")
            assert {tuple(r[0]) for r in rows.repartition(16).select(logits).collect()} == {(value, value)}
    sizes = [os.path.getsize(f"{tmp_path}/{f}") for f in os.listdir(tmp_path)]
    assert sizes and set(sizes) == {1}


def test_named_table_is_created_kept_and_reset(spark, tmp_path):
    table = PostTable(spark, str(tmp_path / "posts"))
    table.create(database="postscore_test", table="posts_by_hand")
    assert spark.table(table.name).count() == 0
    table.replace_dates(spark.createDataFrame([stored(1), stored(2)], STORED))
    assert spark.table(table.name).count() == 2
    table.create(database="postscore_test", table="posts_by_hand")
    assert spark.table(table.name).count() == 2
    table.create(reset=True, database="postscore_test", table="posts_by_hand")
    assert table.read().count() == 0
    spark.sql(f"DROP TABLE {table.name}")


def test_registered_subscription_reads_all_topics(spark, sf_small):
    all_rows = spark.read.parquet(f"{sf_small}/post_messages.parquet").count()
    assert stream_jobs.source_message_stream(spark, sf_small).count() == all_rows


def test_a_change_that_a_crash_left_unpublished_is_recovered_once(spark, tmp_path, monkeypatch):
    table = PostTable(spark, str(tmp_path / "posts"))
    table.load(spark.createDataFrame([stored(1), stored(2)], STORED))

    def crash(self, change):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PostTable, "_publish", crash)
        table.replace_dates(spark.createDataFrame([stored(1), stored(2), stored(3)], STORED))
    again = PostTable(spark, table.path)
    assert {r.post_id for r in again.read().collect()} == {"p1", "p2"}
    again.recover()
    assert {r.post_id for r in again.read().collect()} == {"p1", "p2", "p3"}
    again.replace_dates(spark.createDataFrame([stored(4)], STORED))
    again.recover()
    assert {r.post_id for r in again.read().collect()} == {"p4"}


def test_batches_out_of_order_end_like_one_batch(spark, tmp_path):
    sent = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    # Messages made up for the test: one link sent three times with a new title, and another link.
    value = lambda url, title: json.dumps({"title": title, "url": url, "created_utc": 1772400000}).encode()
    rows = [(0, 1, sent, value("a", "first")), (0, 2, sent, value("a", "second")), (1, 0, sent + dt.timedelta(hours=1), value("a", "last")), (0, 3, sent, value("b", "other"))]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    results = []
    for name, batches in {"one": [rows], "mixed": [[rows[1]], [rows[2], rows[3]], [rows[0]], [rows[1]]]}.items():
        table = PostTable(spark, str(tmp_path / name)).create()
        for i, batch in enumerate(batches):
            tj.ingest_batch(table, spark.createDataFrame(batch, schema), sent, "event")
            if i == 1:  # a scoring pass in between keeps the positions
                tj.backfill(table, sent)
        results.append({(r.url, r.title) for r in table.read().collect()})
    assert results == [{("a", "last"), ("b", "other")}] * 2
