"""Where jobs write intermediate tables: the cluster's shared checkpoint folder.

Jobs never pick a machine-local folder. The base is the session's checkpoint
directory (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).
"""

import uuid

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run of one job."""
    return f"{checkpoint_base(spark)}/postscore/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made in this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    return [f.getPath().getName() for f in files]
