"""Writing outputs without ever deleting data.

Jobs only add files: a new output goes to a path that must not exist yet;
a repeated micro-batch is skipped once its first write committed; a dataset
that must be "replaced" on a re-run gets a new version folder, and readers
pick the latest version recorded in an append-only log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "versions"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_new(df: DataFrame, path: str, fmt: str = "parquet",
              partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, failing if something is already there."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_once(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless an earlier attempt already committed it
    (its ``_SUCCESS`` marker exists).  A failed attempt leaves only hidden
    temporary files, which readers ignore.  Returns whether it wrote."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        return False
    df.write.mode("append").parquet(path)
    return True


def next_version(spark: SparkSession, root: str) -> int:
    log = f"{root}/{VERSIONS}"
    if not path_exists(spark, log):
        return 1
    return (spark.read.parquet(log).agg(F.max("version")).first()[0] or 0) + 1


def record_version(spark: SparkSession, root: str, version: int) -> None:
    """Make ``version`` the current one (appends to the version log)."""
    spark.createDataFrame([(version,)], "version int").write.mode("append") \
        .parquet(f"{root}/{VERSIONS}")


def current_version(spark: SparkSession, root: str) -> int | None:
    log = f"{root}/{VERSIONS}"
    if not path_exists(spark, log):
        return None
    return spark.read.parquet(log).agg(F.max("version")).first()[0]


def versioned_path(root: str, name: str, version: int) -> str:
    return f"{root}/{name}/version={version}"
