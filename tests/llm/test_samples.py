from pyspark.sql import Row

from postscore.llm.shared import texts_within


def test_the_longest_texts_of_a_class_are_left_out(spark):
    texts = {"a": ["x" * n for n in (10, 40, 20, 20, 30)], "b": ["é" * 40, ""], "c": ["y" * 500]}
    rows = spark.createDataFrame([Row(kind=k, text=t) for k, ts in texts.items() for t in ts])
    found = sorted((r.kind, len(r.text)) for r in texts_within(rows, "kind", max_bytes=80).collect())
    assert found == [("a", 10), ("a", 20), ("a", 20), ("a", 30), ("b", 0), ("b", 40)]
    assert texts_within(rows, "kind").count() == 8
    assert texts_within(rows.limit(0), "kind").count() == 0
