"""Batch and stream readers for the landed Parquet tables. Schemas are declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schemas import TABLES

# Most files that one micro-batch reads.
FILES_PER_TRIGGER = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source lists a directory; a single landed file is given as a
    glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A landed table as a file stream with its declared schema; a backlog is read in several micro-batches."""
    schema = TABLES[name]
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(spark, table_path(data_dir, name))).select(*schema.fieldNames())
