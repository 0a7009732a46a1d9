"""Benchmark passages in documents, by a prefix-filtered set join on word shingles.

A benchmark item is cut into windows of ten consecutive words. A document that
holds a window holds each of its shingles, so it is enough to look for one of
them (the prefix that full containment needs): the one that is rarest in the
documents. Where it occurs, the window's place follows from the shingle's
offset; it must lie within the document, and its words must be equal.

Everything runs as Spark SQL expressions inside the JVM.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small, is_small
from .shared import ascii_lower, cut_lineage, id_text, text_hash

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# What stands between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text, A to Z lower-cased: runs of ASCII letters and digits and of all other characters. Null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _shingle(all_words: Column, at: Column, n: int) -> Column:
    """Hash of the n words from the 0-based place ``at``; null where fewer are left."""
    taken = [F.get(all_words, at + i) for i in range(n)]
    return F.when(taken[-1].isNotNull(), F.xxhash64(F.lit(n), *taken))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window_id, content, length) of ``benchmark`` (item_id, text), and their (window_id, item_id).

    An item shorter than a window is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window_words + 1))
    cut = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window_words))).alias("content"))
    cut = cut.select("item_id", "content", F.sha2(F.array_join("content", " "), 256).alias("window_id"))
    windows = cut.groupBy("window_id").agg(F.first("content").alias("content")).withColumn("length", F.size("content"))
    return cut_lineage(windows), cut.select("window_id", "item_id").distinct()


def _occurrences(docs: DataFrame, keys: DataFrame, sizes: list[int], columns: list[str]) -> DataFrame:
    """Places ``at`` in ``docs`` (w, ...) where one of the shingles ``keys`` (shingle, ...) begins, with some ``columns`` of docs."""
    at = docs.select("*", F.posexplode("w").alias("at", "word"))
    hashes = [_shingle(F.col("w"), F.col("at"), n) for n in sizes]
    shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return at.select(*columns, "at", shingle.alias("shingle")).join(keys, "shingle")


def find_windows(
    docs: DataFrame, windows: DataFrame, shingle_words: int = SHINGLE_WORDS, max_broadcast: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """(id, text_key, start, length, window_id) for every place where a document holds a window.

    Up to ``max_broadcast`` windows are sent to the documents. More are joined by
    shuffle: then only hashes and places move, and the words to verify are looked
    up afterwards, in the documents that have any.
    """
    lengths = [r[0] for r in windows.select(F.least("length", F.lit(shingle_words))).distinct().collect()]
    tokens = docs.select(id_text(F.col("doc_id")).alias("id"), text_hash(F.col("text")).alias("text_key"), words(F.col("text")).alias("w"))
    if not lengths:
        return tokens.select("id", "text_key", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("window_id")).limit(0)
    offsets = windows.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - F.least("length", F.lit(shingle_words)))).alias("offset"))
    by_length = [F.when(F.least("length", F.lit(shingle_words)) == n, _shingle(F.col("content"), F.col("offset"), n)) for n in lengths]
    offsets = offsets.withColumn("shingle", reduce(lambda a, b: F.coalesce(a, b), by_length))
    shingles = broadcast_if_small(offsets.select("shingle").distinct(), max_broadcast)
    frequency = _occurrences(tokens, shingles, lengths, []).groupBy("shingle").agg(F.count("*").alias("n"))
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")
    prefix = offsets.join(frequency, "shingle", "left").groupBy("window_id", "content", "length").agg(F.min(order).alias("p"))
    prefix = cut_lineage(prefix.select("window_id", "content", "length", "p.offset", "p.shingle", "p.n"))
    # A window with a shingle that no document holds is in no document.
    prefix = prefix.filter("n > 0").drop("n")
    if is_small(prefix, max_broadcast):
        met = _occurrences(tokens, F.broadcast(prefix), lengths, ["id", "text_key", "w"])
    else:
        met = _occurrences(tokens, prefix, lengths, ["id", "text_key"]).join(tokens, ["id", "text_key"])
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("length") <= F.size("w"))
    same = F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("length")) == F.col("content")
    return met.filter(inside & same).select("id", "text_key", start.alias("start"), "length", "window_id")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """(id, text_key, n_hit, items) for the documents of ``docs`` (doc_id, text) that hold benchmark windows.

    ``n_hit`` counts the document's words inside any window, ``items`` lists the
    ids of items with a window in it, sorted as strings. Rows that repeat id and
    text have one row here. Clean documents, and those without words, have none.
    """
    windows, of_items = benchmark_windows(benchmark, window_words)
    found = find_windows(docs, windows, shingle_words)
    found = cut_lineage(found.distinct())
    by_place = found.groupBy("id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("places"))
    # Windows overlap: walk through them in order and count only the words beyond the last end.
    step = lambda seen, p: F.struct(
        (seen["n"] + F.greatest(F.lit(0), p["start"] + p["length"] - F.greatest(seen["end"], p["start"]))).alias("n"),
        F.greatest(seen["end"], p["start"] + p["length"]).alias("end"),
    )
    n_hit = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]
    # A passage may stand in a third of all documents: the list of items goes to them, or is at least written out,
    # so that Spark can split them.
    of_items = broadcast_if_small(cut_lineage(of_items))
    by_item = found.select("id", "text_key", "window_id").distinct().join(of_items, "window_id")
    by_item = by_item.groupBy("id", "text_key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return by_place.select("id", "text_key", n_hit.alias("n_hit")).join(by_item, ["id", "text_key"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    leaks = cut_lineage(contamination(docs, benchmark).select(F.col("id").alias("_id"), F.col("text_key").alias("_key")))
    rows = docs.select(F.struct("*").alias("_row"), id_text(F.col("doc_id")).alias("_id"), text_hash(F.col("text")).alias("_key"))
    return rows.join(broadcast_if_small(leaks), ["_id", "_key"], "left_anti").select("_row.*")
