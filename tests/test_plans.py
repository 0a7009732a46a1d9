"""Physical plans: one day's scan prunes partitions, text jobs stay in the JVM, the model runs once,
shuffles leave out what they need not move."""

import re

from pyspark.sql import functions as F

from postscore.operators import inference
from postscore.operators import listings as ls
from postscore.operators import scoring as sc
from postscore.operators.sizing import broadcast_if_small
from postscore.plans import listing_jobs as lj
from postscore.plans import text_jobs as tj
from postscore.plans.common import DAY, table, working_copy, written_copy
from postscore.sources import topic as tp


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled(df) -> list[set[str]]:
    """The columns that each shuffle of a plan moves."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [set(re.findall(r"(\w+)#", found)) for found in re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", text)]


def test_day_scan_prunes_partitions(spark, sf_small):
    t = written_copy(spark, sf_small, "plan-prune")
    plan = _plan(sc.scan_day(t.read(), DAY))
    assert "PartitionFilters: [isnotnull(post_date" in plan and DAY.isoformat() in plan


def test_text_jobs_have_no_python(spark, sf_small):
    for job in (tj.text_clean, tj.text_normalize_for_model, tj.post_text_features):
        plan = _plan(job(spark, sf_small))
        assert "EvalPython" not in plan, job.__name__


def test_model_runs_once_per_row(spark, sf_small):
    t = working_copy(spark, sf_small, "plan-model")
    scored = sc.score_texts(sc.pending(t.read()), inference.model_scorer())
    updates = sc.score_updates(scored, F.current_timestamp())
    plan = _plan(updates)
    assert plan.count("ArrowEvalPython") == 1


def test_long_keys_are_not_broadcast(spark):
    keys = spark.range(1000).select("id", F.repeat(F.lit("ü"), 500).alias("url"), F.array(F.lit("a")).alias("tags"))
    rows = spark.range(10).withColumn("n", F.lit(1))
    hinted = lambda **limits: "strategy=broadcast" in rows.join(broadcast_if_small(keys, **limits), "id")._jdf.queryExecution().logical().toString()
    assert hinted() and hinted(max_bytes=1_100_000)
    assert not hinted(max_bytes=900_000)
    assert not hinted(max_rows=999)


def test_publishing_shuffles_no_values(spark, tmp_path, monkeypatch):
    messages = spark.range(100).select(F.encode(F.concat(F.lit("message "), "id"), "utf-8").alias("value"))
    frame, steps = type(messages), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args, **options: steps.append(df) or checkpoint(df, *args, **options))
    for _ in range(2):
        steps.append(tp.publish(messages, str(tmp_path / "topic"), "posts"))
    moved = [columns for df in steps for columns in _shuffled(df)]
    assert moved and not any("value" in columns for columns in moved)


def test_contents_are_shuffled_once(spark, sf_small):
    short, contents = ls.without_content(table(spark, sf_small, "post_listings"))
    moved = _shuffled(ls.with_content(ls.first_sighting(short, "version"), contents.hint("merge")))
    assert len([columns for columns in moved if columns & {"first", *ls.CONTENT}]) == 1


def test_newest_posts_combine_equal_contents_before_the_shuffle(spark, sf_small):
    assert any("first" in columns for columns in _shuffled(lj.newest_per_subreddit(spark, sf_small)))
