import random
import re

from pyspark.sql import functions as F

from postscore.llm import decontamination as dc

from .rows import ODD_TEXTS, documents, sentence


def brute_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(texts, items):
    """Every window at every place of every document."""
    out = {}
    for doc_id, text in enumerate(texts):
        words, hit, found = brute_words(text), set(), set()
        for item_id, item in items:
            w = brute_words(item)
            size = min(10, len(w))
            for i in range(len(w) - size + 1 if w else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == w[i : i + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item_id))
        if hit:
            out[doc_id] = (len(hit), sorted(found))
    return out


def test_leaks_equal_brute_force(spark):
    rng = random.Random(4)
    items = [(i, sentence(rng, n, 300)) for i, n in enumerate([30, 12, 10, 9, 4, 2, 1, 25])]
    items += [(8, items[0][1]), (9, None), (10, "..."), (11, "Ünter die É x" + " the" * 12), (12, "the the the")]
    texts = list(ODD_TEXTS[:-1]) + ["ÜNTER DIE é X the the the the"]
    for _ in range(60):
        own = sentence(rng, 40, 300).split()
        item = (rng.choice(items)[1] or "").split()
        cut = rng.randrange(len(item) + 1)
        own[20:20] = item[cut : cut + 15]
        texts.append(rng.choice([" ", ", ", "\n"]).join(own).title())
    texts += ["the " * 15, texts[-1]]
    docs = documents(spark, texts).withColumn("n_hit", F.lit("own")).withColumn("w", F.lit(0))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("w", F.lit(1))
    found = {int(r.id): (r.n_hit, r["items"]) for r in dc.contamination(docs, benchmark).collect()}
    expected = brute(texts, items)
    assert len(expected) > 20 and found == expected
    kept = dc.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - set(expected)


def test_many_windows_are_joined_by_shuffle(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, n, 40)) for i, n in enumerate([30, 12, 5, 2])]
    docs = documents(spark, [*ODD_TEXTS[:-1], items[0][1], items[0][1], *[sentence(rng, 60, 40) + " " + items[i % 4][1] for i in range(20)]])
    windows, _ = dc.benchmark_windows(spark.createDataFrame(items, "item_id long, text string"))
    few, many = (set(map(tuple, dc.find_windows(docs, windows, max_broadcast=n).collect())) for n in (1_000_000, 0))
    assert len(few) > 50 and few == many


def test_nothing_to_find(spark):
    docs = documents(spark, ODD_TEXTS)
    empty = spark.createDataFrame([], "item_id long, text string")
    assert dc.contamination(docs, empty).count() == 0
    assert dc.drop_contaminated(docs, empty).count() == len(ODD_TEXTS)
    some = spark.createDataFrame([(1, "no such words")], "item_id long, text string")
    assert dc.contamination(docs.limit(0), some).count() == 0


def test_main_path_stays_in_the_jvm(spark, sf_small, capsys):
    windows, _ = dc.benchmark_windows(spark.read.parquet(f"{sf_small}/benchmark.parquet"))
    dc.find_windows(spark.read.parquet(f"{sf_small}/documents.parquet"), windows).explain("formatted")
    assert not re.search("PythonUDF|EvalPython|InPandas|InArrow", capsys.readouterr().out)
