"""Helpers shared by the corpus operators: table reading, text keys, samples."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_base

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Bytes of text that a model learns from, for each class.
SAMPLE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. ``lower`` is used where the text is pure ASCII, as it is far faster."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_hash(text: Column) -> Column:
    """64-bit hash of a text, null like an empty text. With an id it tells apart rows that repeat the id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def id_text(doc_id: Column) -> Column:
    """An id that can be joined on with plain equality: null is an empty string."""
    return F.coalesce(doc_id.cast("string"), F.lit(""))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and go on from there.

    For small results that several later steps read, so that they are computed
    once and survive the loss of an executor.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def sample_by_class(ids: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each class of (doc_id, label), chosen by a hash of the id; classes are few.

    A first filter on the hash leaves about twice the rows wanted, so that a
    class with most of the rows does not meet in one task to be ranked.
    """
    sizes = ids.groupBy(label).agg(F.count("*").alias("_size"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    few = ids.join(F.broadcast(sizes), label).filter(share * F.col("_size") <= 2 * per_class)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return few.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= per_class).drop("_place", "_size")


def texts_within(rows: DataFrame, label: str, max_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """The rows of a sample (``label``, text, ...) that a single machine can learn from.

    If the texts of a class have more than ``max_bytes`` bytes together, its longest are left out whole;
    none is left if even the shortest has more.
    Only sizes are compared, so no task holds the texts of a class.
    """
    rows = cut_lineage(rows.withColumn("_size", F.octet_length("text").cast("long")))
    sizes = rows.groupBy(label, "_size").agg(F.sum("_size").alias("_bytes"))
    upto = F.sum("_bytes").over(Window.partitionBy(label).orderBy("_size"))
    longest = sizes.withColumn("_upto", upto).filter(F.col("_upto") <= max_bytes).groupBy(label).agg(F.max("_size").alias("_longest"))
    return rows.join(F.broadcast(longest), label).filter("_size <= _longest").drop("_size", "_longest")
