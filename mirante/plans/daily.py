"""The daily chain for one run date, as the scheduler runs it, step by step:

``daily_extract`` (make_day_folder, discover_trending, extract_videos, extract_channels) writes the
day's videos and channels as header CSV files; ``bronze_upload`` (land_files) lands them in bronze;
``silver_load`` (bootstrap_tables, load_channels, load_videos) types and appends the day to silver;
``gold_publish`` (publish_channels, publish_videos) refreshes the day in gold.

Every step reads what the previous one stored and rewrites only its own day, so a date can be
resumed from any step (see :func:`mirante.operators.tasks.resume_points`) and ends with the same
tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import layers as L
from ..operators.tasks import DAILY_CHAIN, resume_points
from ..schemas import GOLD_CHANNELS, TABLES, bronze_schema, column_names, partition_last
from ..session import store_root
from ..sources import csvio, store
from ..sources.tables import read_captures
from . import extraction
from .layers import bootstrap_silver, gold_layout, history, land, load_silver, publish_gold

log = logging.getLogger(__name__)

CSV_NAMES = {"videos": "videos.csv", "channels": "channels.csv"}


def day_folder(lake_dir: str, run_date: dt.date) -> str:
    return f"{lake_dir}/extract/day_{run_date.isoformat()}"


def write_day_file(spark: SparkSession, extract_dir: str, lake_dir: str, table: str, run_date: dt.date) -> None:
    """The day's extraction output of ``table`` as the header CSV file ``day_<date>/<table>.csv``."""
    rows = store.read_layer(spark, f"{extract_dir}/{table}", extraction.crawl_schema(table)).where(
        F.col("extraction_date") == F.lit(run_date)).select(*column_names(TABLES[table]))
    (rows.write.mode("overwrite").options(**csvio.CSV_OPTIONS).option("emptyValue", "")
     .csv(f"{day_folder(lake_dir, run_date)}/{CSV_NAMES[table]}"))


def read_day_files(spark: SparkSession, lake_dir: str, run_date: dt.date) -> dict[str, DataFrame | None]:
    """The day's CSV files as all-string rows with the landing ``day``; None for a missing file."""
    files = {}
    for table in TABLES:
        path = f"{day_folder(lake_dir, run_date)}/{CSV_NAMES[table]}"
        if not store.path_exists(spark, path):
            files[table] = None
            continue
        strings = bronze_schema(table)
        data = StructType([f for f in strings.fields if f.name != "day"])
        files[table] = (spark.read.schema(data).options(**csvio.CSV_OPTIONS).option("multiLine", "true")
                        .csv(path).select(F.lit(run_date).alias("day"), *data.fieldNames()))
    return files


def bronze_day(spark: SparkSession, lake_dir: str, table: str, run_date: dt.date) -> DataFrame:
    """One landing day of a bronze table (partition pruned)."""
    layout = partition_last(bronze_schema(table), "day")
    return store.read_layer(spark, f"{lake_dir}/bronze/{table}", layout).where(F.col("day") == F.lit(run_date))


def bronze_to_silver(spark: SparkSession, lake_dir: str, table: str, run_date: dt.date) -> None:
    """Load one landing day of bronze into silver; a day that was not landed is skipped."""
    batch = bronze_day(spark, lake_dir, table, run_date)
    load_silver(spark, batch if batch.limit(1).count() else None, f"{lake_dir}/silver", table)


def silver_to_gold(spark: SparkSession, lake_dir: str, table: str, days: list[dt.date] | None = None) -> None:
    """Publish gold from silver: the whole table when ``days`` is None, else only those dates."""
    silver = store.read_layer(spark, f"{lake_dir}/silver/{table}", TABLES[table])
    rows = L.gold_videos(silver) if table == "videos" else L.gold_channels(silver)
    path = f"{lake_dir}/gold/{table}"
    if days is None:
        publish_gold(spark, silver, table, f"{lake_dir}/gold")
        return
    store.replace_partitions(rows.where(F.col("extraction_date").isin(list(days))), path, "extraction_date",
                             list(days))
    for day in days:
        export_gold_day(spark, f"{lake_dir}/gold", table, day)


def export_gold_day(spark: SparkSession, gold_dir: str, table: str, day: dt.date) -> None:
    """One date of a gold table as header CSV in its own folder, so a refresh exports that date alone."""
    rows = store.read_layer(spark, f"{gold_dir}/{table}", gold_layout(table)).where(F.col("extraction_date") == F.lit(day))
    csvio.export_csv(rows, f"{gold_dir}/{table}_days_csv/day_{day.isoformat()}")


def run_daily_chain(spark: SparkSession, tables_dir: str, lake_dir: str, run_date: dt.date,
                    start_at: tuple[str, str] | None = None, pages: DataFrame | None = None) -> None:
    """Run the chain for ``run_date`` from task ``start_at`` (``(dag_id, task_id)``) to the end.

    ``pages`` are the captures to read, such as the archive of :func:`mirante.plans.live_crawl.crawl_days`; by default
    the ``page_captures`` table of ``tables_dir``."""
    if pages is None:
        pages = read_captures(spark, tables_dir)
    start = DAILY_CHAIN.index(start_at) if start_at else 0
    extract_dir = f"{lake_dir}/extract/tables"
    for dag_id, task_id in DAILY_CHAIN[start:]:
        log.info("%s.%s for %s", dag_id, task_id, run_date)
        if task_id == "discover_trending":
            continue  # the frontier is part of the video extraction plan
        if task_id == "extract_videos":
            extraction.extract_videos(spark, pages, extract_dir, [run_date])
            write_day_file(spark, extract_dir, lake_dir, "videos", run_date)
        elif task_id == "extract_channels":
            extraction.extract_channels(spark, pages, extract_dir, [run_date])
            write_day_file(spark, extract_dir, lake_dir, "channels", run_date)
        elif task_id == "land_files":
            land(spark, read_day_files(spark, lake_dir, run_date), f"{lake_dir}/bronze")
        elif task_id == "bootstrap_tables":
            bootstrap_silver(spark, f"{lake_dir}/silver")
        elif task_id == "load_channels":
            bronze_to_silver(spark, lake_dir, "channels", run_date)
        elif task_id == "load_videos":
            bronze_to_silver(spark, lake_dir, "videos", run_date)
        elif task_id == "publish_channels":
            silver_to_gold(spark, lake_dir, "channels", [run_date])
        elif task_id == "publish_videos":
            silver_to_gold(spark, lake_dir, "videos", [run_date])


def load_days(spark: SparkSession, pages: DataFrame, lake_dir: str, stored: dict[str, DataFrame],
              days: list[dt.date] | None = None) -> None:
    """The chain for many days at once: extract each day of ``pages``, land it as text, load it to silver, publish gold
    and export it as CSV. Every layer lies under ``lake_dir``.

    ``stored`` holds the silver history kept elsewhere, by table; it is read where it lies. Loading a day again adds
    nothing, and days without links only land empty.
    """
    if days is None:
        days = [r[0] for r in pages.select("extraction_date").distinct().collect()]
    extraction.extract_days(spark, pages, f"{lake_dir}/extract", days)
    extracted = {t: store.read_layer(spark, f"{lake_dir}/extract/{t}", extraction.crawl_schema(t)).where(
        F.col("extraction_date").isin(days)) for t in TABLES}
    land(spark, {t: rows.withColumn("day", F.col("extraction_date")) for t, rows in extracted.items()},
         f"{lake_dir}/bronze", days)
    for table, schema in TABLES.items():
        landed = store.read_layer(spark, f"{lake_dir}/bronze/{table}", partition_last(bronze_schema(table), "day"))
        load_silver(spark, landed.where(F.col("day").isin(days)), f"{lake_dir}/silver", table, base=stored[table])
        silver = L.history_union(stored[table], store.read_layer(spark, f"{lake_dir}/silver/{table}", schema), schema)
        publish_gold(spark, silver, table, f"{lake_dir}/gold")


def daily_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold channels after every captured day went through the chain on top of the stored history."""
    lake_dir = store_root(spark, "daily-chain")
    load_days(spark, read_captures(spark, tables_dir), lake_dir, {t: history(spark, tables_dir, t) for t in TABLES})
    layout = gold_layout("channels")
    return store.read_layer(spark, f"{lake_dir}/gold/channels", layout).select(*column_names(GOLD_CHANNELS))


def resume(spark: SparkSession, tables_dir: str, lake_dir: str, attempts: DataFrame) -> list[dt.date]:
    """Rerun every date that has a task without success from its first such task, oldest date
    first (see :func:`mirante.operators.tasks.resume_points`); returns the dates rerun.

    The list of dates is bounded by the calendar, so it is brought to the driver to drive the runs.
    """
    points = resume_points(attempts).orderBy("run_date").collect()
    for p in points:
        run_daily_chain(spark, tables_dir, lake_dir, p.run_date, start_at=(p.dag_id, p.task_id))
    return [p.run_date for p in points]
