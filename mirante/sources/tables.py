"""Reading the pipeline's tables from a folder of Parquet tables (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import PAGES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """The page captures, columns in archive order."""
    return read_table(spark, root, "page_captures").select(*PAGES.fieldNames())
