"""Every layer in one store: captured pages, extraction, bronze, silver, gold and CSV under one root.

The root is any Hadoop path, such as ``s3a://lake`` with the settings of :mod:`mirante.sources.object_store`. Each layer is
written there and the next one is built from what was read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES, bronze_schema, partition_last
from ..session import store_root
from ..sources import csvio, store
from ..sources.tables import read_captures
from . import extraction
from .daily import load_days
from .layers import archive_pages, gold_layout, read_archive


def fill_store(spark: SparkSession, pages: DataFrame, root: str) -> None:
    """Archive ``pages`` under ``root`` and carry all their days through every layer, each read from the store again."""
    archive_pages(pages, f"{root}/pages")
    nothing = {table: spark.createDataFrame([], schema) for table, schema in TABLES.items()}
    load_days(spark, read_archive(spark, f"{root}/pages"), root, nothing)


def stored_layers(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """Every stored table by layer and name, read with its declared schema."""
    tables = {("pages", "captures"): read_archive(spark, f"{root}/pages")}
    for t, schema in TABLES.items():
        tables |= {
            ("extract", t): store.read_or_empty(spark, f"{root}/extract/{t}", extraction.crawl_schema(t)),
            ("bronze", t): store.read_or_empty(spark, f"{root}/bronze/{t}", partition_last(bronze_schema(t), "day")),
            ("silver", t): store.read_or_empty(spark, f"{root}/silver/{t}", schema),
            ("gold", t): store.read_or_empty(spark, f"{root}/gold/{t}", gold_layout(t)),
            ("csv", t): csvio.read_csv(spark, f"{root}/gold/{t}_csv", gold_layout(t)),
        }
    return tables


def object_store_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``layer, table_name, rows, checksum`` of every layer after a round trip through the store.

    The root is the session setting ``mirante.store.root``; without it, the shared folder. The checksum does not depend on
    the order of rows or files, so it tells whether two stores hold the same table; gold and its CSV export have the same one."""
    root = store_root(spark, "store")
    fill_store(spark, read_captures(spark, tables_dir), root)
    reports = [rows.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)").alias("h"))
               .groupBy("layer", "table_name").agg(F.count(F.lit(1)).alias("rows"), F.sum("h").alias("checksum"))
               for (layer, table), rows in stored_layers(spark, root).items()]
    return reduce(DataFrame.unionByName, reports)
