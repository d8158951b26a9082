"""Where jobs keep what they write: a run folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a folder every executor can reach). Only a local session without
    one gets a fresh temporary folder, which also becomes its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="mirante-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; nothing else writes there."""
    return f"{shared_dir(spark)}/mirante-runs/{job}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession, job: str) -> str:
    """The folder that holds every layer: the session setting ``mirante.store.root`` (such as ``s3a://lake``), or a new
    run folder of ``job`` where it is unset."""
    return (spark.conf.get("mirante.store.root", None) or run_dir(spark, job)).rstrip("/")


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself under its own :func:`run_dir`."""
    if "/mirante-runs/" not in path:
        raise ValueError(f"not a run folder: {path}")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
