"""Post-table properties: upserts are idempotent, passes rewrite only their day, splits lose nothing."""

import datetime as dt

from pyspark.sql import functions as F

from postscore.operators import ingest as ing
from postscore.operators import table_jobs as tj
from postscore.plans.common import CHECKED_TS, DAY, INGEST_TS, table, working_copy
from postscore.schemas import KEY


def _files_by_date(spark, t):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(t.path)
    if not t.exists():
        return {}
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("post_date="):
            out[name] = sorted(f.getPath().getName() for f in fs.listStatus(st.getPath()))
    return out


def test_upsert_twice_equals_once(spark, sf_small):
    judged = ing.ingest_rows(table(spark, sf_small, "post_messages"), INGEST_TS, "event")
    batch = ing.latest_per_key(ing.valid_rows(judged))
    once = ing.upsert(table(spark, sf_small, "stored_posts"), batch).checkpoint(eager=True)
    twice = ing.upsert(once, batch)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy(*KEY).count().where("count > 1").count() == 0


def test_replayed_ingest_changes_nothing(spark, sf_small):
    t = working_copy(spark, sf_small, "replay")
    msgs = table(spark, sf_small, "post_messages")
    tj.ingest_batch(t, msgs, INGEST_TS, "clock")
    first = t.read().checkpoint(eager=True)
    tj.ingest_batch(t, msgs, INGEST_TS, "clock")
    again = t.read()
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_quarantine_split_loses_nothing(spark, sf_small):
    judged = ing.ingest_rows(table(spark, sf_small, "post_messages"), INGEST_TS, "clock").checkpoint(eager=True)
    total = table(spark, sf_small, "post_messages").count()
    assert ing.valid_rows(judged).count() + ing.rejected_rows(judged).count() == total


def test_scoring_pass_rewrites_only_its_day(spark, sf_small):
    t = working_copy(spark, sf_small, "one-day")
    before = _files_by_date(spark, t)
    report = tj.classify_pass(t, DAY, CHECKED_TS)
    after = _files_by_date(spark, t)
    day_dir = f"post_date={DAY.isoformat()}"
    assert report.attempted == report.written + report.rejected
    assert report.written and before == {} and list(after) == [day_dir]
    changed = t.read().exceptAll(table(spark, sf_small, "stored_posts"))
    assert changed.count() == report.written and t.read().count() == table(spark, sf_small, "stored_posts").count()


def test_drain_ends_with_an_empty_pass(spark, sf_small):
    t = working_copy(spark, sf_small, "drain-test")
    reports = tj.classify_until_drained(t, DAY, CHECKED_TS)
    assert reports[-1].written == 0
    day_rows = t.read_dates([DAY])
    window = day_rows.orderBy(F.col("post_time").desc(), "post_id").limit(150)
    pending_left = window.where(F.col("prob_fake").isNull() | (F.col("prob_fake") == -1.0)).count()
    assert pending_left == reports[-1].attempted


def test_backfill_twice_changes_nothing(spark, sf_small):
    t = working_copy(spark, sf_small, "backfill-twice")
    tj.backfill(t, CHECKED_TS)
    first = t.read().checkpoint(eager=True)
    second = tj.backfill(t, dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc))
    assert second.written == 0
    assert first.exceptAll(t.read()).count() == 0


def test_sweep_rerun_and_interrupted_sweep_publish_nothing_twice(spark, sf_small, tmp_path):
    from postscore.operators import producer as pr
    from postscore.sources import topic as tp

    seen, topic_dir = str(tmp_path / "seen"), str(tmp_path / "topic")
    table(spark, sf_small, "seen_ids").write.parquet(seen)
    listings, communities = table(spark, sf_small, "post_listings"), table(spark, sf_small, "communities")
    first = pr.sweep(listings, communities, seen, topic_dir, "posts-feed").count()
    assert pr.sweep(listings, communities, seen, topic_dir, "posts-feed").count() == 0
    # A sweep that published but stopped before recording its ids: publish the same values again.
    again = pr.new_messages(listings, communities, table(spark, sf_small, "seen_ids"))
    tp.publish(again, topic_dir, "posts-feed")
    sent = tp.read_messages(spark, topic_dir)
    assert sent.count() == first == sent.select("value").distinct().count()
    assert sent.groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_publish_sends_each_value_once_with_dense_offsets(spark, tmp_path):
    from postscore.sources import topic as tp

    path = str(tmp_path / "topic")
    rows = lambda *values: spark.createDataFrame([(v if v is None else v.encode(),) for v in values], "value binary").repartition(3)
    tp.publish(rows("a", "b", "b", None, "", *"cdefgh"), path, "posts")
    sent = tp.publish(rows("b", "x", "x", "y", "", None, "a"), path, "posts")
    assert sorted(bytes(r.value) for r in sent.collect()) == [b"x", b"y"]
    assert tp.publish(rows("x", "a"), path, "posts").count() == 0
    assert tp.publish(rows(), path, "posts").count() == 0
    log = tp.read_messages(spark, path).collect()
    assert sorted(bytes(r.value) for r in log) == sorted([b"", *(c.encode() for c in "abcdefghxy")])
    for part in {r.partition for r in log}:
        offsets = {bytes(r.value): r.offset for r in log if r.partition == part}
        assert sorted(offsets.values()) == list(range(len(offsets)))
        new = [offsets[v] for v in offsets if v in (b"x", b"y")]
        assert not new or min(new) == len(offsets) - len(new)
