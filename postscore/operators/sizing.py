"""Size checks before broadcasting or inlining a small side into a plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows and bytes above which a lookup side is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS, BROADCAST_MAX_BYTES = 1_000_000, 200 << 20


def row_bytes(df: DataFrame) -> Column:
    """About the bytes of a row of ``df``: its texts, nested values as JSON, and eight for any other value."""

    def of(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.lit(8)
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8

    return sum((of(field) for field in df.schema), F.lit(0)).cast("long")


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Adds up the sizes of at most ``max_rows + 1`` rows, so checking a large side stops early.
    """
    sizes = df.select(row_bytes(df).alias("size")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only if it is proven small (see ``is_small``).

    A side that is too large is returned as is and joined by shuffle (AQE may still
    convert it at run time).
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster before per-row heavy work (regex, JSON, models).

    A landed table written as a few large row groups scans as a few tasks; then
    every text expression runs on a few cores. When the scan has fewer
    partitions than the cluster's default parallelism, rows are redistributed
    round-robin; a large input that already scans as many tasks is left as is,
    so this costs nothing at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def deal_out(df: DataFrame) -> DataFrame:
    """Deal rows evenly over the whole cluster before work that costs far more than a shuffle.

    Unlike ``spread`` this does not go by the number of partitions: a file with
    one row group scans as many tasks of which one has all the rows.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))
