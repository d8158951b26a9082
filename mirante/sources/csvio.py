"""Header CSV export and read-back that round-trips the gold tables.

Quotes inside values are escaped by doubling (RFC 4180), on write and on read, so a title such as
``He said "hi", ok`` keeps its columns in Spark and in other CSV readers. Leading and trailing
spaces are kept, values may span lines, and an empty string is written as an empty field, so it
reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    if partition_col:
        df = df.hint("rebalance", partition_col)
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
        .option("mode", "PERMISSIVE").csv(path)
    )
