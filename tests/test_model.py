"""The MLlib classifier: saved and reloaded it scores the same, and partitioning does not change scores."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postscore.operators import training as tr
from postscore.operators.sizing import deal_out
from postscore.plans.common import table


def test_save_load_and_partitioning(spark, sf_small, tmp_path):
    labels = table(spark, sf_small, "fake_labels")
    model = tr.fit(labels, max_iter=10)
    path = os.path.join(str(tmp_path), "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = tr.holdout_scores(model, labels).select("sample_id", "prob")
    b = tr.holdout_scores(loaded, labels.repartition(7)).select("sample_id", F.col("prob").alias("prob2"))
    rows = a.join(b, "sample_id").collect()
    assert rows and all(abs(r.prob - r.prob2) < 1e-12 for r in rows)
    assert all(0.0 <= r.prob <= 1.0 for r in rows)


def test_holdout_auc_meets_the_bar(spark, data_root):
    """AUC at least 0.65 from 250 held-out rows, and 0.75 from 2,000."""
    labels = table(spark, os.path.join(data_root, "sf0.1"), "fake_labels")
    model = tr.fit(labels)
    report = tr.evaluate(tr.holdout_scores(model, labels)).first()
    if report.rows >= 2000:
        assert report.auc >= 0.75
    elif report.rows >= 250:
        assert report.auc >= 0.65
    assert 0.0 <= report.accuracy <= 1.0


def _labels(spark, texts):
    """Made-up labelled posts; ids from 1, so that every fifth is held out."""
    rows = [(i, text, None, i % 2) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "sample_id long, title string, text string, label int")


def test_columns_do_not_name_each_feature(spark, sf_small):
    """Names of features would go to every task of every iteration, more of them with each new word pair."""
    labels = table(spark, sf_small, "fake_labels")
    model = tr.fit(labels, max_iter=1)
    assert model.stages[-1].numFeatures > 100
    out = model.transform(tr.labelled_rows(labels))
    assert all(len(str(field.metadata)) < 500 for field in out.schema)


def test_terms_of_several_texts_are_features(spark):
    texts = spark.createDataFrame(
        [(["b", "a", "a", "b a", "a a"],), (["a", "b", "c", "a b"],), (["c", "b", "a", "b a", "c b"],), (["c", "d"],)], "_terms array<string>"
    )
    chosen = lambda *bounds: sorted(r[0][0] for r in tr.frequent_terms(texts, *bounds).collect())
    assert chosen(2, 10) == ["a", "b", "b a", "c"]
    assert chosen(3, 10) == ["a", "b", "c"]
    assert chosen(1, 2) == ["a", "a a", "b", "b a"]


def test_rows_of_one_partition_are_dealt_out(spark):
    lopsided = spark.range(0, 800, 1, 1).union(spark.range(0, 0, 1, 7))
    sizes = [r["count"] for r in deal_out(lopsided).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 800 and max(sizes) <= 200


def test_rows_to_score_are_dealt_out(spark):
    """A file with one row group is read by one task; the model runs on all cores."""
    labels = _labels(spark, ["good news today", "bad news today"] * 20)
    scores = tr.predict(tr.fit(labels, max_iter=2), tr.labelled_rows(labels).coalesce(1))
    assert scores.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism


def test_small_set_without_frequent_terms(spark):
    """No word is in five texts, so each word counts."""
    labels = _labels(spark, ["one two", "three four", "five six", "seven eight", "one six", "nine ten"])
    rows = tr.holdout_scores(tr.fit(labels, max_iter=5), labels).collect()
    assert [r.sample_id for r in rows] == [5] and 0.0 <= rows[0].prob <= 1.0
