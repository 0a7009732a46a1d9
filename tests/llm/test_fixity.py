from uuid import UUID

from pyspark.sql import Window
from pyspark.sql import functions as F

from postscore.llm import fixity


def pages(spark, n=300):
    rows = [(f"http://h{i % 7}.example/{i}", f"<p>page {i}</p>\r\n" * (i % 40)) for i in range(n)]
    return spark.createDataFrame([*rows, (None, None), ("x", "grüße"), ("x", "grüße")], "url string, html string")


def damage(records):
    """Corrupt some records on purpose: change a letter, cut the end off, lose the record."""
    kind = F.pmod(F.xxhash64("content"), F.lit(23))
    text = F.col("content")
    bad = F.when(kind == 0, F.regexp_replace(text, "page", "pagE")).when(kind == 1, F.substring(text, F.lit(1), F.length(text) - 9))
    return records.withColumn("content", F.when(kind > 2, text).when(kind < 2, bad))


def test_damage_is_located(spark):
    ours = fixity.lay_out(pages(spark), archive_bytes=40_000)
    theirs = damage(ours)
    found = {(r.archive, r.offset): r for r in fixity.audit(fixity.record_hashes(ours), fixity.record_hashes(theirs)).collect()}
    texts = [{(r.archive, r.offset): r.content for r in x.collect() if r.content is not None} for x in (ours, theirs)]
    assert len(texts[0]) == 303
    assert set(found) == {k for k in texts[0] if texts[0][k] != texts[1].get(k)} and len(found) > 10
    for k, r in found.items():
        assert r.problem == ("changed" if k in texts[1] else "missing")
        assert r.damaged == ("replica" if k in texts[1] else "unclear")
    back = fixity.audit(fixity.record_hashes(theirs), fixity.record_hashes(ours)).collect()
    assert {r.problem for r in back} == {"changed", "extra"} and {r.damaged for r in back} == {"ours", "unclear"}


def test_equal_and_empty_replicas(spark):
    ours = fixity.record_hashes(fixity.lay_out(pages(spark, 20)))
    assert ours.filter("not intact").count() == 0
    assert fixity.audit(ours, ours).count() == 0
    assert fixity.audit(ours.limit(0), ours.limit(0)).count() == 0
    assert fixity.audit(ours, ours.limit(0)).filter("problem = 'missing'").count() == 23


def test_only_differing_branches_are_followed(spark):
    rows = [(0, i * 3000, 3000, f"{i:064x}", True) for i in range(2000)]
    schema = "archive int, offset long, length int, hash string, intact boolean"
    ours = spark.createDataFrame(rows, schema)
    theirs = ours.withColumn("hash", F.when(F.col("offset") == 2_100_000, "other").otherwise(F.col("hash")))
    levels = fixity.levels_for(rows[-1][1])
    a, b = fixity.merkle_tree(ours, levels), fixity.merkle_tree(theirs, levels)
    assert a.join(b, ["archive", "level", "node", "hash"], "left_anti").count() == levels
    assert [r.offset for r in fixity.audit(ours, theirs).collect()] == [2_100_000]


def test_archives_are_read_back(spark, tmp_path):
    records = fixity.lay_out(pages(spark), archive_bytes=40_000)
    fixity.write_archives(records, str(tmp_path / "warc"))
    read = fixity.read_archives(spark, str(tmp_path / "warc"))
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, records.collect()))


def test_records_that_only_moved_are_not_damaged(spark):
    ours = fixity.lay_out(pages(spark), archive_bytes=40_000)
    damaged = damage(ours).filter("content is not null")
    before = Window.partitionBy("archive").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    theirs = damaged.withColumn("offset", F.coalesce(F.sum(F.octet_length("content").cast("long")).over(before), F.lit(0)))
    found = fixity.audit(fixity.record_hashes(ours), fixity.record_hashes(theirs)).collect()
    texts = {(r.archive, r.offset): r.content for r in ours.collect()}
    left = {r.content for r in theirs.collect()}
    assert {(r.archive, r.offset) for r in found} == {k for k, text in texts.items() if text not in left} and len(found) > 10
    assert {r.problem for r in found} == {"changed", "missing"}


def test_records_have_the_required_fields(spark):
    rows = pages(spark, 5).withColumn("seen", F.lit("2026-02-01 10:00:00")).withColumn("page_id", F.monotonically_increasing_id())
    heads = [r.content.split("\r\n\r\n")[0].split("\r\n") for r in fixity.lay_out(rows, date="seen").collect()]
    named = [dict(line.split(": ", 1) for line in head[1:]) for head in heads]
    assert all({"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(h) for h in named)
    assert {h["WARC-Date"] for h in named} == {"2026-02-01T10:00:00Z"}
    assert len({UUID(h["WARC-Record-ID"][1:-1]) for h in named}) == len(named) == 8


def test_running_totals_over_blocks(spark):
    rows = [(i % 2, i // 40, i, i * i) for i in range(200)]
    found = fixity.running_total(spark.createDataFrame(rows, "archive int, block long, at long, size long"), F.col("size"), "at", "before")
    assert {r.at: r.before for r in found.collect()} == {i: sum(j * j for j in range(i % 2, i, 2)) for i in range(200)}
