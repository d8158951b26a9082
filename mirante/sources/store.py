"""Writing and reading layer tables: Parquet folders partitioned by a date column.

All paths are Hadoop URIs, so the same calls work on a local folder, HDFS or an S3-compatible
store (``s3a://``; see :mod:`mirante.sources.object_store`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned layer read with its declared schema (partition column typed as declared)."""
    return spark.read.schema(schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table read with its declared schema; a table that was never written reads as no rows."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def create_if_absent(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> bool:
    """Write an empty table with ``schema`` at ``path`` unless something is already there.

    Returns True when the table already existed. ``mode('ignore')`` leaves an existing table and
    its rows untouched.
    """
    existed = path_exists(spark, path)
    (spark.createDataFrame([], schema).write.mode("ignore")
     .partitionBy(partition_col).parquet(path))
    return existed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists: one Hadoop ``FileSystem.exists`` call (no listing, no job).

    Sessions without a JVM gateway (Spark Connect) fall back to asking Spark to resolve the path.
    """
    sc = getattr(spark, "sparkContext", None)
    jvm = getattr(sc, "_jvm", None) if sc is not None else None
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path))
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except Exception as err:  # an absent path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows grouped by the partition value before a partitioned write.

    Without it every task writes a file into every partition it holds (tasks × days files). The
    rebalance hint keeps a day's rows together and lets adaptive execution split a large day into
    advisory-size pieces and merge small ones, so files per day follow the day's size.
    """
    return df.hint("rebalance", partition_col)


def append(df: DataFrame, path: str, partition_col: str) -> None:
    by_partition(df, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def overwrite(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    if partition_col:
        by_partition(df, partition_col).write.mode("overwrite") \
            .partitionBy(partition_col).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (as opposed to a single file)."""
    sc = getattr(spark, "sparkContext", None)
    jvm = getattr(sc, "_jvm", None) if sc is not None else None
    if jvm is None:
        return not path.rstrip("/").endswith(".parquet")
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` that have a partition folder under ``path`` (one listing, no job)."""
    if not path_exists(spark, path):
        return set()
    sc = getattr(spark, "sparkContext", None)
    jvm = getattr(sc, "_jvm", None) if sc is not None else None
    if jvm is None:
        return {str(r[0]) for r in spark.read.parquet(path).select(column).distinct().collect()}
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    prefix = f"{column}="
    return {st.getPath().getName()[len(prefix):] for st in fs.listStatus(root)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)}


def partition_folders(spark: SparkSession, path: str, columns: list[str], first: set[str]) -> list[str]:
    """Stored partition folders, relative to ``path``, whose first column has one of the values ``first``."""
    found = [f"{columns[0]}={v}" for v in sorted(partition_values(spark, path, columns[0]) & first)]
    for column in columns[1:]:
        found = [f"{f}/{column}={v}" for f in found for v in sorted(partition_values(spark, f"{path}/{f}", column))]
    return found


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the data files directly in a folder (one listing, no job)."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return {st.getPath().getName() for st in fs.listStatus(hadoop_path)} if fs.exists(hadoop_path) else set()


def write_empty(df: DataFrame, path: str, folders: list[str], columns: list[str]) -> None:
    """Make each partition folder hold no rows, in ``df``'s layout."""
    empty = df.sparkSession.createDataFrame([], df.drop(*columns).schema)
    for folder in folders:
        empty.write.mode("overwrite").parquet(f"{path}/{folder}")


def replace_partitions(df: DataFrame, path: str, partition_cols: str | list[str], days: list[dt.date] | None = None) -> None:
    """Replace only the partitions that ``df`` has rows for (dynamic overwrite).

    ``days`` lists the values of the first partition column that the caller rewrites. New rows are written
    first; only then are stored partitions of those days emptied that this write did not touch. So a write that
    fails leaves the old rows, and ``df`` may read the partitions it replaces. With one partition column, a day
    without rows gets an empty partition.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    columns = [partition_cols] if isinstance(partition_cols, str) else partition_cols
    listed = {d.isoformat() for d in days or []}
    before = {f: file_names(spark, f"{path}/{f}") for f in partition_folders(spark, path, columns, listed)} if listed else {}
    (df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
    stale = [f for f, names in before.items() if names == file_names(spark, f"{path}/{f}")]
    if len(columns) == 1:
        stale += [f"{columns[0]}={v}" for v in sorted(listed - partition_values(spark, path, columns[0]))]
    write_empty(df, path, stale, columns)
