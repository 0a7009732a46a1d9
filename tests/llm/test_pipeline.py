"""The stages of the corpus pipeline, one after the other, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .rows import ODD_TEXTS, SCHEMA

WORDS = {
    "en": "the of and that with from this have which their would there been other about water people after first house".split(),
    "de": "der die und nicht eine auch werden haben zwischen durch gegen immer wieder schon wasser leute nach erste haus über".split(),
}
NOTICE = "All rights reserved by the made-up gazette"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean documents 0-159, copies 200-209 of document 0 with a word changed, leaks 300-304, odd texts from 400."""
    rng, folder = random.Random(7), tmp_path_factory.mktemp("corpus")
    # The numbered word keeps any two texts far apart.
    text = lambda lang, n=60: " ".join(w for _ in range(n) for w in (rng.choice(WORDS[lang]), f"{rng.choice(WORDS[lang])}{rng.choice('aeiou')}{rng.choice('nrst')}"))
    item = text("en", 15)
    rows = [(i, f"{text(lang)}\n{NOTICE}", lang, "gazette") for i in range(160) for lang in ["de" if i % 3 == 0 else "en"]]
    first = rows[0][1].split("\n")[0]
    rows += [(200 + i, f"{first} nochmals{i}", "de", f"copier{i}") for i in range(10)]
    rows += [(300 + i, f"{text('en')} {item} {text('en')}", "en", f"leaker{i}") for i in range(5)]
    rows += [(400 + i, odd, None, None) for i, odd in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), {r[0]: r[1] for r in rows}


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tables):
    folder, texts = tables
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] = found.get(r.doc_id, "") + r.text
    assert set(range(1, 160)) <= set(found)
    assert len(found.keys() & {0, *range(200, 210)}) == 1
    assert not found.keys() & set(range(300, 305))
    assert not found.keys() & {400, 401, 402, 403}
    for i in range(1, 160):
        assert found[i] == texts[i].removesuffix(f"\n{NOTICE}")
    assert all(r.n_words <= 2048 for r in packed)


def test_an_empty_table_passes_all_stages(spark, tables, tmp_path):
    folder, _ = tables
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
