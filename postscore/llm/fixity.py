"""Fixity audit of web archives: find the damaged records of a replica by comparing Merkle trees.

A WARC file is a sequence of records. Each record is hashed, and a tree is built
over ordered ranges of offsets: a leaf covers the records that begin in one
range, a node the leaves or nodes of several neighbouring ranges. Because ranges
are cut by offset, damage in one place leaves the hashes of all others alone.

Two replicas with equal roots are equal. Where roots differ, only the branches
that differ are followed down, so the comparison reads little beside the damage.
A lost or shortened record moves all later ones of its archive; records that only moved are
recognised by their hashes.
Trees are tables: they can be stored with a replica and compared without its data.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from .shared import cut_lineage

VERSION = "WARC/1.1"
BREAK = "\r\n"
ARCHIVE_BYTES = 1 << 30
# Bytes of a leaf's range, and ranges joined by a node.
LEAF_BYTES, FAN_OUT = 1 << 16, 16
# About the bytes of an archive that one task adds up when offsets are worked out.
BLOCK_BYTES = 1 << 22


# Date of a record whose page has no date.
NO_DATE = "1970-01-01T00:00:00Z"


def warc_record(url: Column, body: Column, record_id: Column, date: Column) -> Column:
    """A WARC resource record with the digest of its body. Null counts as empty.

    ``record_id`` is a UUID in hexadecimal digits, ``date`` the time of capture as text (ISO 8601, UTC).
    """
    url, body = F.coalesce(F.regexp_replace(url, r"[\r\n]", ""), F.lit("")), F.coalesce(body, F.lit(""))
    head = [
        F.lit(VERSION),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), F.regexp_replace(record_id, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.coalesce(date, F.lit(NO_DATE))),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(body, 256)),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    return F.concat(F.concat_ws(BREAK, *head), F.lit(2 * BREAK), body, F.lit(2 * BREAK))


def is_intact(content: Column) -> Column:
    """Whether a record's body still has the digest that its head names; false if the head is damaged."""
    at = F.instr(content, 2 * BREAK)
    body = F.substring(content, at + 4, F.greatest(F.length(content) - at - 7, F.lit(0)))
    named = F.regexp_extract(F.substring(content, F.lit(1), at), r"(?i)\nWARC-Block-Digest: sha256:([0-9a-f]{64})", 1)
    return F.coalesce((at > 0) & (F.sha2(body, 256) == named), F.lit(False))


def running_total(rows: DataFrame, value: Column, order: str | list[str], name: str) -> DataFrame:
    """``rows`` (archive, block, ...) with a column ``name`` in place of ``block``: the sum of ``value`` over earlier rows of the archive.

    Blocks follow each other in their archive, and ``order`` is the order within a block. Each block
    is added up on its own and begins with the total of those before it, so no task holds a whole archive.
    """
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("archive", "block").agg(F.sum(value).alias("_whole"))
    start = F.coalesce(F.sum("_whole").over(earlier.partitionBy("archive").orderBy("block")), F.lit(0))
    starts = broadcast_if_small(cut_lineage(whole.select("archive", "block", start.alias("_start"))))
    order = [order] if isinstance(order, str) else order
    own = F.coalesce(F.sum(value).over(earlier.partitionBy("archive", "block").orderBy(*order)), F.lit(0))
    found = rows.withColumn("_own", own).join(starts, ["archive", "block"])
    return found.select(*[c for c in rows.columns if c not in ("block", name)], (F.col("_start") + F.col("_own")).alias(name))


def lay_out(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES, date: str | None = None) -> DataFrame:
    """Arrange ``pages`` (url, html, ...) as records (archive, offset, content) in archives of about the given size.

    ``date`` names a column with the time of capture. All columns together make the record's id and choose its place. So copies of one page spread over archives if an id tells them apart.
    """
    dealt, captured = F.xxhash64(*pages.columns), F.lit(None).cast("string")
    if date:
        captured = F.date_format(F.col(date).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record_id = F.lower(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in (dealt, F.xxhash64(F.lit("id"), *pages.columns))]))
    content = warc_record(F.col("url"), F.col("html"), record_id, captured).alias("content")
    records = pages.select(dealt.alias("dealt"), F.coalesce("url", F.lit("")).alias("url"), content)
    size = records.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    archive = F.pmod("dealt", F.lit(math.ceil(size / archive_bytes) or 1)).cast("int")
    block = F.pmod(F.xxhash64("dealt"), F.lit(math.ceil(min(size, archive_bytes) / BLOCK_BYTES) or 1))
    dealt_out = records.select(archive.alias("archive"), block.alias("block"), "url", F.xxhash64("content").alias("digest"), "content")
    placed = running_total(dealt_out, F.octet_length("content").cast("long"), ["url", "digest"], "offset")
    return placed.select("archive", "offset", "content")


def write_archives(records: DataFrame, path: str) -> None:
    """Write records (archive, offset, content) as WARC files, one folder for each archive."""
    lines = records.select("archive", "offset", F.regexp_replace("content", r"\r\n\r\n\z", "").alias("value"))
    lines = lines.repartition("archive").sortWithinPartitions("archive", "offset").drop("offset")
    lines.write.partitionBy("archive").option("lineSep", 2 * BREAK).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records (archive, offset, content) of WARC files written by ``write_archives``.

    Files are split at records, so a large one is read by many tasks.
    """
    between = f"{2 * BREAK}{VERSION}{BREAK}"
    rows = spark.read.option("lineSep", between).text(path).select(
        "archive",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", rf"\A{VERSION}{BREAK}", "").alias("value"),
    )
    # After a file's last record no other one follows, so its own end is still there.
    head = F.substring_index("value", 2 * BREAK, 1)
    named = F.regexp_extract(head, r"(?i)\nContent-Length: (\d+)", 1).try_cast("long")
    beyond = F.octet_length("value") - F.octet_length(head) - F.length(F.lit(2 * BREAK)) - named
    value = F.when(beyond == 4, F.regexp_replace("value", r"\r\n\r\n\z", "")).otherwise(F.col("value"))
    rows = rows.withColumn("content", F.concat(F.lit(f"{VERSION}{BREAK}"), value, F.lit(2 * BREAK)))
    placed = running_total(rows.drop("value"), F.octet_length("content").cast("long"), "row", "offset")
    return placed.select("archive", "offset", "content")


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, length, hash, intact) for each of ``records`` (archive, offset, content); null content is none."""
    return records.filter("content is not null").select(
        "archive",
        "offset",
        F.octet_length("content").alias("length"),
        F.sha2("content", 256).alias("hash"),
        is_intact(F.col("content")).alias("intact"),
    )


def levels_for(last_offset: int) -> int:
    """Number of levels until one node covers all offsets."""
    level = 0
    while last_offset >= LEAF_BYTES * FAN_OUT**level:
        level += 1
    return level + 1


def merkle_tree(hashes: DataFrame, levels: int) -> DataFrame:
    """(archive, level, node, hash) over ``record_hashes``; level 0 are leaves, the top level has one root for each archive."""

    def joined(rows: DataFrame, order: str) -> DataFrame:
        children = F.sort_array(F.collect_list(F.struct(order, "hash")))
        texts = F.transform(children, lambda c: F.concat_ws(":", c[order].cast("string"), c["hash"]))
        return rows.groupBy("archive", "parent").agg(F.sha2(F.array_join(texts, "\n"), 256).alias("hash"))

    leaves = joined(hashes.select("archive", "offset", "hash", F.floor(F.col("offset") / LEAF_BYTES).alias("parent")), "offset")
    level = cut_lineage(leaves.withColumnRenamed("parent", "node"))
    tree = level.select("archive", F.lit(0).alias("level"), "node", "hash")
    for i in range(1, levels):
        level = joined(level.withColumn("parent", F.floor(F.col("node") / FAN_OUT)), "node").withColumnRenamed("parent", "node")
        tree = tree.unionByName(level.select("archive", F.lit(i).alias("level"), "node", "hash"))
    return cut_lineage(tree)


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hash differs or that only one side has."""
    both = ours.select(*keys, F.col("hash").alias("a")).join(theirs.select(*keys, F.col("hash").alias("b")), keys, "full")
    return both.filter(~F.col("a").eqNullSafe(F.col("b"))).select(*keys)


def _left_over(rows: DataFrame, others: DataFrame, key: str, other_key: str) -> DataFrame:
    """``rows`` whose hash the same archive of ``others`` lacks, with ``gap``, the number of matched records before them.

    A hash that stands several times is matched as often as both sides have it.
    """
    nth = lambda k: F.row_number().over(Window.partitionBy("archive", k).orderBy("offset"))
    held = others.select("archive", F.col(other_key).alias(key), nth(other_key).alias("nth"), F.lit(1).alias("matched"))
    placed = rows.withColumn("nth", nth(key)).join(held, ["archive", key, "nth"], "left")
    placed = cut_lineage(placed.withColumn("block", F.floor(F.col("offset") / BLOCK_BYTES)))
    counted = running_total(placed, F.coalesce("matched", F.lit(0)), "offset", "gap")
    return counted.filter("matched is null").select(*rows.columns, "gap")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Damaged records between two replicas, given as ``record_hashes``.

    Returns (archive, offset, length, replica_length, problem, damaged). ``problem``
    is ``changed``, ``missing`` (only ours has it) or ``extra`` (only theirs; ``offset`` is then theirs).
    A record that stands elsewhere in the same archive, because an earlier one was lost or cut, is not damaged.
    ``damaged`` names the side whose record fails its own digest: ``ours``,
    ``replica``, ``both``, or ``unclear`` if neither does. Equal replicas give no rows.
    """
    ours, theirs = cut_lineage(ours), cut_lineage(theirs)
    last = max(x.agg(F.max("offset")).first()[0] or 0 for x in (ours, theirs))
    levels = levels_for(last)
    a, b = merkle_tree(ours, levels), merkle_tree(theirs, levels)
    top = F.col("level") == levels - 1
    open_nodes = cut_lineage(_differing(a.filter(top), b.filter(top), ["archive", "node"]))
    for level in range(levels - 2, -1, -1):
        parents = broadcast_if_small(open_nodes.withColumnRenamed("node", "parent"))
        sides = [
            x.filter(F.col("level") == level).withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(parents, ["archive", "parent"], "left_semi")
            for x in (a, b)
        ]
        open_nodes = cut_lineage(_differing(*sides, ["archive", "node"]))
    nodes = broadcast_if_small(open_nodes)
    held = lambda x: x.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)).join(nodes, ["archive", "node"], "left_semi")
    own = held(ours).select("archive", "offset", "length", F.col("hash").alias("a"), F.col("intact").alias("a_intact"))
    other = held(theirs).select("archive", "offset", F.col("length").alias("replica_length"), F.col("hash").alias("b"), F.col("intact").alias("b_intact"))
    own, other = _left_over(own, other, "a", "b"), _left_over(other, own, "b", "a")
    in_place = own.join(other.drop("gap"), ["archive", "offset"])
    # Others are paired in order between the same two undamaged records.
    nth = F.row_number().over(Window.partitionBy("archive", "gap").orderBy("offset"))
    own, other = (x.join(in_place.select("archive", "offset"), ["archive", "offset"], "left_anti").withColumn("nth", nth) for x in (own, other))
    moved = own.join(other.withColumnRenamed("offset", "their_offset"), ["archive", "gap", "nth"], "full")
    moved = moved.withColumn("offset", F.coalesce("offset", "their_offset"))
    found = in_place.select(*in_place.columns).unionByName(moved.select(*in_place.columns))
    bad_a, bad_b = ~F.coalesce("a_intact", F.lit(True)), ~F.coalesce("b_intact", F.lit(True))
    return found.select(
        "archive",
        "offset",
        "length",
        "replica_length",
        F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed").alias("problem"),
        F.when(bad_a & bad_b, "both").when(bad_a, "ours").when(bad_b, "replica").otherwise("unclear").alias("damaged"),
    )
