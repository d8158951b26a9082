"""Layer jobs: landing (bronze), typed history (silver) and published tables (gold).

The folder given to each job holds the landed daily rows (``video_landing``, ``channel_landing``)
and the existing silver history (``video_history``, ``channel_history``). Jobs that write do so in
a new run folder under the cluster's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.conform import conform, unfit_cells
from ..operators import layers
from ..schemas import (
    GOLD_CHANNELS,
    PAGES,
    QUARANTINE,
    TABLES,
    bronze_schema,
    column_names,
    partition_last,
)
from ..session import run_dir
from ..sources import csvio, store
from ..sources.tables import read_captures, read_table, table_path

log = logging.getLogger(__name__)

LANDING = {"videos": "video_landing", "channels": "channel_landing"}
HISTORY = {"videos": "video_history", "channels": "channel_history"}


def landed(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING[table])


def history(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY[table]).select(*column_names(TABLES[table]))


def silver_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Every row silver holds once every landed day is loaded, as far as gold is concerned:
    history plus the conformed landing rows (gold keeps each distinct row once either way)."""
    return layers.history_union(
        history(spark, tables_dir, table),
        conform(landed(spark, tables_dir, table), TABLES[table]),
        TABLES[table],
    )


def gold_video_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold videos as a lazy DataFrame: distinct rows of history and conformed landings."""
    return layers.gold_videos(silver_rows(spark, tables_dir, "videos"))


def gold_channel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold channels as a lazy DataFrame, with tier flags."""
    return layers.gold_channels(silver_rows(spark, tables_dir, "channels"))


# --- conform ---------------------------------------------------------------------------------

def conform_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed video rows typed by column name into the silver schema."""
    return conform(landed(spark, tables_dir, "videos"), TABLES["videos"])


def conform_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed channel rows typed by column name into the silver schema."""
    return conform(landed(spark, tables_dir, "channels"), TABLES["channels"])


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed cells with text that cannot be typed, kept for review; written to their own table
    while the rows still load with NULL in those cells."""
    parts = []
    for table in ("videos", "channels"):
        rows = landed(spark, tables_dir, table)
        cells = unfit_cells(rows, TABLES[table], ["day", "extraction_date"])
        parts.append(cells.select(F.lit(table).alias("table_name"), "day", "extraction_date",
                                  "column_name", "raw_value"))
    quarantine = parts[0].unionByName(parts[1])
    out = f"{run_dir(spark, 'landing-quarantine')}/quarantine"
    store.overwrite(quarantine, out, "table_name")
    return store.read_or_empty(spark, out, partition_last(QUARANTINE, "table_name")).select(
        *QUARANTINE.fieldNames())


# --- bronze ----------------------------------------------------------------------------------

def land(spark: SparkSession, files: dict[str, DataFrame | None], bronze_dir: str,
         days: list[dt.date] | None = None) -> DataFrame:
    """Land daily files into all-string bronze tables partitioned by ``day``.

    ``files`` maps ``videos``/``channels`` to that table's landed rows (``day`` plus its columns),
    or None when the file is missing: that table is reported and skipped, the other still lands.
    Each landed day replaces the day's earlier landing; values land byte for byte. ``days`` lists days that are
    landed even if they hold no rows.
    Returns per ``(table_name, day)`` the rows landed and the number of data columns.
    """
    reports = []
    report_missing_days(files)
    for table, rows in files.items():
        if rows is None:
            log.warning("no %s file to land; skipped", table)
            continue
        schema = bronze_schema(table)
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = f"{bronze_dir}/{table}"
        store.replace_partitions(typed, path, "day", days)
        stored = store.read_layer(spark, path, partition_last(schema, "day"))
        reports.append(
            stored.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), "day", "rows",
                F.lit(len(schema.fields) - 1).alias("n_columns"),
            )
        )
    if not reports:
        return spark.createDataFrame([], "table_name string, day date, rows bigint, n_columns int")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def report_missing_days(files: dict[str, DataFrame | None]) -> dict[str, list[dt.date]]:
    """Landing days that one table has and another lacks, logged per table (days are few)."""
    days = {t: {r[0] for r in rows.select("day").distinct().collect()} for t, rows in files.items() if rows is not None}
    every = set().union(*days.values()) if days else set()
    missing = {t: sorted(every - d) for t, d in days.items() if every - d}
    for table, gone in missing.items():
        log.warning("no %s file for %s; skipped for that table", table, ", ".join(map(str, gone)))
    return missing


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day of both landing tables into bronze and report what each day holds."""
    bronze_dir = f"{run_dir(spark, 'bronze')}/bronze"
    files = {table: landed(spark, tables_dir, table) for table in ("videos", "channels")}
    return land(spark, files, bronze_dir)


# --- silver ----------------------------------------------------------------------------------

def bootstrap_silver(spark: SparkSession, silver_dir: str) -> dict[str, bool]:
    """Create each silver table empty when absent; tables are checked one by one and an existing
    table is never overwritten. Returns which tables already existed."""
    return {
        table: store.create_if_absent(spark, f"{silver_dir}/{table}", schema, "extraction_date")
        for table, schema in TABLES.items()
    }


def load_silver(spark: SparkSession, batch: DataFrame | None, silver_dir: str, table: str,
                base: DataFrame | None = None) -> None:
    """Append to silver the conformed rows of ``batch`` (landed rows with ``day``) not yet stored.

    ``base`` is an optional read-only part of silver kept elsewhere (such as an existing history
    table); its rows count as stored. Reruns and re-landings add nothing; a missing batch is
    reported and skipped.
    """
    if batch is None:
        log.warning("no landed %s to load; skipped", table)
        return
    schema = TABLES[table]
    path = f"{silver_dir}/{table}"
    store.create_if_absent(spark, path, schema, "extraction_date")
    conformed = layers.conformed_batch(batch, table)
    # The batch's dates (bounded by the calendar) prune silver to the partitions a row can match.
    days = [r[0] for r in conformed.select("extraction_date").distinct().collect()]
    dated = [d for d in days if d is not None]
    same_days = F.col("extraction_date").isin(dated) | F.col("extraction_date").isNull()
    stored = store.read_layer(spark, path, schema).where(same_days)
    if base is not None:
        stored = stored.unionByName(base.select(*column_names(schema)).where(same_days))
    # The files to read are fixed before the append writes new ones.
    store.append(layers.rows_to_append(conformed, stored, schema), path, "extraction_date")


def _silver_load(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Silver after loading every landed day: the existing history (kept where it is, read-only)
    plus the rows appended to a new silver folder."""
    silver_dir = f"{run_dir(spark, 'silver')}/silver"
    base = history(spark, tables_dir, table)
    load_silver(spark, landed(spark, tables_dir, table), silver_dir, table, base=base)
    return base.unionByName(store.read_layer(spark, f"{silver_dir}/{table}", TABLES[table]))


def silver_load_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver video history after loading every landed day into the existing history."""
    return _silver_load(spark, tables_dir, "videos")


def silver_load_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver channel history after loading every landed day into the existing history."""
    return _silver_load(spark, tables_dir, "channels")


def silver_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver tables checked and created when absent, described column by column with row counts.

    The history tables of ``tables_dir`` are the silver tables. Each is checked where it lies and neither copied nor
    changed; an absent one is created empty in the run folder.
    """
    folder, described = run_dir(spark, "silver-bootstrap"), []
    for table, schema in TABLES.items():
        path = table_path(tables_dir, HISTORY[table])
        if not store.path_exists(spark, path):
            path = f"{folder}/silver/{table}"
            store.create_if_absent(spark, path, schema, "extraction_date")
        rows = store.read_layer(spark, path, schema).count()
        described += [(table, i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        described, "table_name string, position int, column_name string, data_type string, rows bigint")


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing days whose conformed rows are not all in silver history yet."""
    parts = []
    for table, schema in TABLES.items():
        cols = column_names(schema)
        batch = layers.conformed_batch(landed(spark, tables_dir, table), table)
        per_day = batch.groupBy("day", *cols).agg(F.count(F.lit(1)).alias("b"))
        # A row includes its extraction_date, so only history of the landed dates can match; the
        # dates (bounded by the calendar) prune a partitioned history to those partitions.
        days = [r[0] for r in batch.select("extraction_date").distinct().collect()]
        stored = (history(spark, tables_dir, table)
                  .where(F.col("extraction_date").isin([d for d in days if d is not None])
                         | F.col("extraction_date").isNull())
                  .groupBy(*cols).agg(F.count(F.lit(1)).alias("h")))
        joined = per_day.join(stored, [per_day[c].eqNullSafe(stored[c]) for c in cols], "left")
        parts.append(
            joined.groupBy(per_day["day"]).agg(
                F.sum("b").alias("landed_rows"),
                F.sum(F.greatest(F.col("b") - F.coalesce(F.col("h"), F.lit(0)), F.lit(0))).alias("new_rows"),
            ).where(F.col("new_rows") > 0).select(F.lit(table).alias("table_name"), "day",
                                                   "landed_rows", "new_rows")
        )
    return parts[0].unionByName(parts[1])


# --- gold ------------------------------------------------------------------------------------

def publish_gold(spark: SparkSession, silver: DataFrame, table: str, gold_dir: str) -> str:
    """Replace the gold table with the distinct silver rows (partitioned by extraction_date) and
    export it as one folder of header CSV files; returns the gold table's path."""
    rows = layers.gold_videos(silver) if table == "videos" else layers.gold_channels(silver)
    path = f"{gold_dir}/{table}"
    store.overwrite(rows, path, "extraction_date")
    csvio.export_csv(store.read_layer(spark, path, gold_layout(table)), f"{gold_dir}/{table}_csv")
    return path


def gold_layout(table: str) -> StructType:
    """Columns of a stored gold table, its partition column last."""
    return TABLES["videos"] if table == "videos" else partition_last(GOLD_CHANNELS, "extraction_date")


def gold_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated videos published from the whole silver history."""
    gold_dir = f"{run_dir(spark, 'gold')}/gold"
    path = publish_gold(spark, silver_rows(spark, tables_dir, "videos"), "videos", gold_dir)
    return store.read_layer(spark, path, TABLES["videos"])


def gold_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated channel snapshots with subscriber-tier flags."""
    gold_dir = f"{run_dir(spark, 'gold')}/gold"
    path = publish_gold(spark, silver_rows(spark, tables_dir, "channels"), "channels", gold_dir)
    return store.read_layer(spark, path, gold_layout("channels")).select(*GOLD_CHANNELS.fieldNames())


def refresh_gold_day(spark: SparkSession, silver: DataFrame, gold_path: str, day: dt.date) -> None:
    """Rebuild one date of gold channels from that date's silver rows only; other dates are
    untouched and a date without silver rows is left empty."""
    rows = layers.gold_channels(silver.where(F.col("extraction_date") == F.lit(day)))
    store.replace_partitions(rows, gold_path, "extraction_date", [day])


def gold_day_refresh(spark: SparkSession, tables_dir: str, run_date: str = "2025-06-01") -> DataFrame:
    """Gold channels of one date, refreshed from silver without touching other dates."""
    day = dt.date.fromisoformat(run_date)
    gold_path = f"{run_dir(spark, 'gold-refresh')}/gold/channels"
    refresh_gold_day(spark, silver_rows(spark, tables_dir, "channels"), gold_path, day)
    gold = store.read_layer(spark, gold_path, gold_layout("channels"))
    return gold.where(F.col("extraction_date") == F.lit(day)).select(*GOLD_CHANNELS.fieldNames())


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold videos exported as header CSV and read back with the gold schema."""
    out = f"{run_dir(spark, 'csv-export')}/videos_csv"
    csvio.export_csv(gold_video_rows(spark, tables_dir), out, "extraction_date")
    return csvio.read_csv(spark, out, TABLES["videos"]).select(*column_names(TABLES["videos"]))


def preview_rows(silver: DataFrame, table: str, n: int) -> DataFrame:
    """``n`` rows of the gold table that ``silver`` gives, or all if it has fewer.

    A gold row belongs to one date, so duplicates are removed within the latest dates only, as many as it takes to
    fill the sample; the rest of the history is not compared.
    """
    gold = layers.gold_videos if table == "videos" else layers.gold_channels
    days = sorted((r[0] for r in silver.select("extraction_date").distinct().collect()), key=lambda d: (d is not None, d), reverse=True)
    taken = 1
    while taken < len(days) and len(gold(silver.where(_dated(days[:taken]))).take(n)) < n:
        taken *= 4
    return gold(silver.where(_dated(days[:taken]))).limit(n)


def _dated(days: list[dt.date | None]) -> Column:
    same = F.col("extraction_date").isin([d for d in days if d is not None])
    return F.coalesce(same, F.lit(False)) | (F.col("extraction_date").isNull() if None in days else F.lit(False))


def gold_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A quick look at gold videos: ``n`` rows of the published table, which lies under the session setting
    ``mirante.store.root``; where nothing is published yet, ``n`` rows of what would be."""
    root = spark.conf.get("mirante.store.root", None)
    path = f"{root.rstrip('/')}/gold/videos" if root else None
    if path and store.path_exists(spark, path):
        return store.read_layer(spark, path, gold_layout("videos")).limit(n)
    return preview_rows(silver_rows(spark, tables_dir, "videos"), "videos", n)


# --- page archive ----------------------------------------------------------------------------

def archive_pages(pages: DataFrame, archive_dir: str, days: list[dt.date] | None = None) -> None:
    """Store captures partitioned by day and kind; rewriting a day replaces all of that day's pages
    and nothing else.

    ``days`` are the days being rewritten (default: the days of ``pages``, found from the
    ``extraction_date`` column alone). The pages are read once and never cached.
    """
    if days is None:
        days = [r[0] for r in pages.select("extraction_date").distinct().collect()]
    store.replace_partitions(pages.select(*PAGES.fieldNames()), archive_dir, ["extraction_date", "kind"], days)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive with its declared schema; an empty or absent archive reads as zero rows."""
    if not store.path_exists(spark, archive_dir):
        return spark.createDataFrame([], PAGES)
    return spark.read.schema(PAGES).parquet(archive_dir).select(*PAGES.fieldNames())


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures stored in the day/kind-partitioned archive and read back."""
    archive_dir = f"{run_dir(spark, 'page-archive')}/pages"
    archive_pages(read_captures(spark, tables_dir), archive_dir)
    return read_archive(spark, archive_dir)
