"""Streaming jobs run over a folder's tables: the source table is read as a file stream, processed
to the end (available-now trigger), and the job's output table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import LongType, StructField, StructType

from ..schemas import CHANNELS, PAGES, VIDEOS, column_names
from ..session import run_dir
from ..operators.state import read_latest, state_schema
from ..sources.store import is_folder, read_or_empty
from ..sources.tables import table_path
from ..streaming import jobs, watches


def _source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """Where a table streams from: its own folder when it is one, else the tables folder with a
    file-name filter for the table's single file."""
    path = table_path(tables_dir, table)
    if is_folder(spark, path):
        return path, None
    return tables_dir, f"{table}.parquet"


def stream_video_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch pages parsed continuously as captures arrive; one record per capture_id."""
    folder = run_dir(spark, "stream-video-records")
    source, files = _source(spark, tables_dir, "page_captures")
    jobs.video_records_stream(spark, source, f"{folder}/records", f"{folder}/checkpoint", files=files)
    layout = StructType([PAGES["capture_id"]] + VIDEOS.fields)
    return read_or_empty(spark, f"{folder}/records", layout).select(
        "capture_id", "title", "channel_id", "channel_link", "likes", "views", "comments", "duration",
        "date", "thumb", "family_friend", "extraction_date")


def stream_channel_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every channel, upserted as landed channel rows stream in."""
    folder = run_dir(spark, "stream-channel-latest")
    source, files = _source(spark, tables_dir, "channel_landing")
    jobs.channel_latest_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint", files=files)
    return read_latest(spark, f"{folder}/state", column_names(CHANNELS), schema=state_schema(CHANNELS))


def stream_trending_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day counts of on-time watch and about pages, and of late captures left out."""
    folder = run_dir(spark, "stream-trending-counts")
    source, files = _source(spark, tables_dir, "page_captures")
    jobs.trending_counts_stream(spark, source, f"{folder}/out", f"{folder}/checkpoint", files=files)
    layout = StructType([StructField(c, LongType(), True) for c in ("video_urls", "channel_urls", "dropped")]
                        + [PAGES["extraction_date"]])
    return read_or_empty(spark, f"{folder}/out/counts", layout).select(
        "extraction_date", "video_urls", "channel_urls", "dropped")


def stream_link_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each listed video link waited for its watch page."""
    folder = run_dir(spark, "stream-link-delay")
    source, files = _source(spark, tables_dir, "page_captures")
    watches.link_delay_stream(spark, source, f"{folder}/waits", f"{folder}/checkpoint", files=files, finish=True)
    return watches.link_delays(spark, f"{folder}/waits")


def stream_fetch_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that still had no page an hour after their fetch first failed."""
    folder = run_dir(spark, "stream-fetch-alerts")
    source, files = _source(spark, tables_dir, "page_captures")
    watches.fetch_alerts_stream(spark, source, f"{folder}/alerts", f"{folder}/checkpoint", files=files, finish=True)
    return read_or_empty(spark, f"{folder}/alerts", spark.createDataFrame([], watches.ALERTS).schema)
