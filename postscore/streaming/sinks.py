"""Idempotent micro-batch sinks.

Each micro-batch writes into its own ``batch_id=N`` folder with overwrite, so a
batch that is replayed after a failure replaces its own output instead of
adding to it. Readers take the union of the batch folders.
"""

from pyspark.sql import DataFrame, SparkSession

from ..workspace import path_exists


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    """All rows written so far, with their ``batch_id`` (an int partition column)."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(full).parquet(base) if path_exists(spark, base) else spark.createDataFrame([], full)

