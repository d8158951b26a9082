"""The repair of stored history: fill gaps from archived pages, rewriting only the dates that change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layers as L
from ..operators.repair import page_values, repaired
from ..schemas import TABLES, column_names
from ..session import materialize, run_dir, store_root
from ..sources import store
from ..sources.tables import read_captures
from .layers import history


def repair_table(spark: SparkSession, stored: DataFrame, pages: DataFrame, table: str, lake_dir: str) -> list[dt.date]:
    """Write the dates of ``stored`` in which a gap was filled to ``lake_dir/silver`` and refresh gold for them;
    returns those dates. ``stored`` may be that silver table itself: other dates keep their files. Pages are parsed
    once; what they say is kept as a table."""
    schema, silver_dir = TABLES[table], f"{lake_dir}/silver/{table}"
    store.create_if_absent(spark, silver_dir, schema, "extraction_date")
    values = materialize(spark, page_values(pages, table), f"{run_dir(spark, 'page-values')}/{table}")
    days = [r[0] for r in repaired(stored, values, table).where("_filled").select("extraction_date").distinct().collect()]
    if not days:
        return days
    changed = F.col("extraction_date").isin(days)
    same_days = repaired(stored.where(changed), values.where(changed), table).drop("_filled")
    store.replace_partitions(same_days, silver_dir, "extraction_date", days)
    silver = store.read_layer(spark, silver_dir, schema).where(changed)
    gold = L.gold_videos(silver) if table == "videos" else L.gold_channels(silver)
    store.replace_partitions(gold, f"{lake_dir}/gold/{table}", "extraction_date", days)
    return days


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel history with its gaps filled from archived pages; video history is repaired as a second output.

    The history tables stay as they are: repaired dates are written beside them and take their place in the result."""
    pages, lake_dir = read_captures(spark, tables_dir), store_root(spark, "history-repair")
    days = {t: repair_table(spark, history(spark, tables_dir, t), pages, t, lake_dir) for t in TABLES}
    kept = history(spark, tables_dir, "channels").where(~F.col("extraction_date").isin(days["channels"]))
    mended = store.read_layer(spark, f"{lake_dir}/silver/channels", TABLES["channels"]).where(
        F.col("extraction_date").isin(days["channels"]))
    return kept.unionByName(mended).select(*column_names(TABLES["channels"]))
