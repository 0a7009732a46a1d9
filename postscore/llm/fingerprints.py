"""Document fingerprints from closed syncmers.

A text is read as pieces of up to four characters that start anew at each word.
Of all runs of four pieces, those are kept whose smallest inner pair (by hash)
is the first or the last of its three pairs. Whether a run is kept depends on
the run alone, so texts that share a passage share its anchors, wherever it
stands. About two thirds of the runs are kept, and no gap is longer than a run.

A fingerprint holds the 64 smallest anchor hashes of a text. The share of equal
ones among the smallest of two texts estimates how much they have in common.

Everything runs as Spark SQL expressions inside the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import computed_once, cut_lineage, id_text, text_hash

PIECE = r"\S{1,4}"
RUN_PIECES = 4
SKETCH = 64


def anchors(text: Column, item: Callable[[Column, Column], Column]) -> Column:
    """``item(place, hash)`` for each anchor of a text, in order; place counts pieces from 0.

    A text in which no run is kept, or with fewer pieces than a run, has one anchor, its whole; without pieces, and for null, none.
    """

    def of_pairs(pairs: Column) -> Column:
        def at(i: Column) -> Column:
            first, last = F.get(pairs, i), F.get(pairs, i + 2)
            return F.when(F.least(first, last) <= F.get(pairs, i + 1), item(i, F.xxhash64(first, last)))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(pairs) - 3), at), lambda x: x.isNotNull())

    def of_pieces(pieces: Column) -> Column:
        pairs = F.zip_with(F.slice(pieces, 1, F.size(pieces) - 1), F.slice(pieces, 2, F.size(pieces)), lambda a, b: F.xxhash64(a, b))
        whole = F.transform(F.slice(pieces, 1, 1), lambda _: item(F.lit(0), F.xxhash64(F.array_join(pieces, " "))))
        # Two runs in a row always keep one, so only a text of a single run can be left without.
        only = F.size(pieces) == RUN_PIECES
        kept = computed_once(computed_once(pairs, of_pairs), lambda found: F.when(only & (F.size(found) == 0), whole).otherwise(found))
        return F.when(F.size(pieces) < RUN_PIECES, whole).otherwise(kept)

    return computed_once(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), of_pieces)


def anchor_places(docs: DataFrame) -> DataFrame:
    """(doc_id, place, anchor) for every anchor of ``docs`` (doc_id, text), to match passages by position."""
    found = anchors(F.col("text"), lambda place, h: F.struct(place.alias("place"), h.alias("anchor")))
    return docs.select("doc_id", F.explode(found).alias("a")).select("doc_id", "a.place", "a.anchor")


def sketch(text: Column) -> Column:
    """The smallest distinct anchor hashes of a text, cut to 32 bits, in order."""
    hashes = anchors(text, lambda _, h: F.shiftright(h, 32).cast("int"))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)


def printed(a_sketch: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    digits = lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.lower(F.array_join(F.transform(a_sketch, digits), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors of two sketches: 1 for equal ones, 0 for nothing in common."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    both = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(a == b, F.lit(1.0)).otherwise(both / F.greatest(F.size(smallest), F.lit(1)))


def successors(keys: DataFrame) -> DataFrame:
    """Each row of ``keys`` (doc_id, id, text_key, ...) with the next row's (next_id, next_key), in order of doc_id.

    Rows with the same doc_id follow in order of text_key; the last is followed
    by the first. The order is found within ranges of ids, so no task holds all.
    """
    dealt = cut_lineage(keys.repartitionByRange("doc_id", "text_key").withColumn("range", F.spark_partition_id()))
    row = F.struct(F.col("id").alias("next_id"), F.col("text_key").alias("next_key"))
    first = dealt.groupBy("range").agg(F.min_by(row, F.struct("doc_id", "text_key")).alias("first"))
    # One row for each range: a bounded number.
    everything = Window.orderBy("range")
    after = F.coalesce(F.lead("first").over(everything), F.first("first").over(everything))
    first = first.select("range", after.alias("after"))
    inside = F.lead(row).over(Window.partitionBy("range").orderBy("doc_id", "text_key"))
    linked = dealt.withColumn("inside", inside).join(F.broadcast(first), "range")
    return linked.withColumn("next", F.coalesce("inside", "after")).select(*keys.columns, "next.*")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and an edited copy, and compare both.

    The edited copy has its last quarter replaced by the beginning of the next
    document's text (see ``successors``). Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next).

    A null text counts as empty. Rows that repeat both id and text count as one
    document for the order, and each gets the same result. A single document is
    its own successor. Other columns are ignored; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", id_text(F.col("doc_id")).alias("id"), text_hash(text).alias("text_key"), text.alias("text"))
    keys = rows.select("doc_id", "id", "text_key", F.length("text").alias("n")).distinct()
    links = successors(keys).select(
        F.col("next_id").alias("id"),
        F.col("next_key").alias("text_key"),
        F.col("id").alias("to_id"),
        F.col("text_key").alias("to_key"),
        F.floor(F.col("n") / 4).cast("int").alias("lent"),
    )
    # Both uses below read the same columns, so that Spark sketches and shuffles the texts once.
    own = rows.select("id", "text_key", "text", sketch(F.col("text")).alias("sketch"))
    lent = own.join(links, ["id", "text_key"]).dropDuplicates(["id", "text_key"])
    lent = lent.select(
        F.col("to_id").alias("id"),
        F.col("to_key").alias("text_key"),
        F.substring("text", F.lit(1), F.col("lent")).alias("end"),
        F.col("sketch").alias("next_sketch"),
    )
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 4).cast("int")), "end")
    both = own.join(lent, ["id", "text_key"]).select("id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    both = both.select("*", F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("edited")).alias("edited_sketch"))
    return both.select(
        F.when(F.col("id") != "", F.col("id")).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        printed(F.col("sketch")).alias("fingerprint"),
        printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
