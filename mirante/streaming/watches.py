"""Watching the crawl while it runs: how long links wait for their pages, and which URLs fail for an hour.

Both jobs read captures as a stream in which rows may come up to ``LATENESS`` after newer ones. Links meet their pages in a
stream-to-stream join that gives up on a link when its time is over; failed URLs wait in keyed state for their timer. The
engine's watermark says when no earlier capture can come any more.

A stream ends only when its operator says so: ``finish=True`` moves the clock past every open wait, by a row in a second
small source, so that links and failures still open at the end of a table are reported too. Results go to a folder that each
batch adds to exactly once, also after a restart from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.markup import normalise_markup
from ..operators.trending import section_links, trending_section
from ..schemas import PAGES
from ..sources import store
from .jobs import read_stream

#: How late a capture may come (two days, and an hour to spare), how long a link may wait, and a failure before its alert.
LATENESS, LINK_WAIT, ALERT_AFTER = "49 hours", "48 hours", dt.timedelta(hours=1)
#: How long a URL's past failures and pages are remembered.
MEMORY = dt.timedelta(days=7)

CLOCK = "clock"
WAITS = "url string, extraction_date date, linked_at timestamp, page_at timestamp"
ALERTS = "url string, extraction_date date, failed_at timestamp, failures bigint"


def _captures(spark: SparkSession, source: str, clock_dir: str, kinds: list[str], files_per_batch: int | None, files: str | None) -> DataFrame:
    """Captures of some kinds, and the clock, with their watermark."""
    if not store.path_exists(spark, clock_dir):
        spark.createDataFrame([], PAGES).write.parquet(clock_dir)
    both = read_stream(spark, source, PAGES, files_per_batch, files).unionByName(read_stream(spark, clock_dir, PAGES))
    return both.where(F.col("kind").isin(*kinds, CLOCK)).withWatermark("fetched_at", LATENESS)


def _session(spark: SparkSession) -> SparkSession:
    """A session whose stateful queries keep one state partition per core; the caller's settings stay as they are."""
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    return own


def _run(rows: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    rows.writeStream.format("parquet").outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True).start().awaitTermination()


def _end_of_time(spark: SparkSession, clock_dir: str) -> None:
    row = (0, CLOCK, "", None, None, None, dt.date(2200, 1, 1), dt.datetime(2200, 1, 1))
    spark.createDataFrame([row], PAGES).coalesce(1).write.mode("append").parquet(clock_dir)


def link_delay_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                      files: str | None = None, finish: bool = False) -> None:
    """Append to ``out_dir`` each listed link with the pages fetched within its 48 hours, or without one once they are over."""
    spark, clock = _session(spark), f"{checkpoint_dir}-clock"

    def start() -> None:
        read = lambda *kinds: _captures(spark, source, clock, list(kinds), files_per_batch, files)
        listed = F.array_distinct(section_links(trending_section(normalise_markup("html"))))
        links = read("trending").select(F.explode(listed).alias("url"), "extraction_date", F.col("fetched_at").alias("linked_at"))
        pages = read("video").where(F.col("html").isNotNull() | (F.col("kind") == CLOCK)).select(
            F.col("url").alias("_url"), F.col("extraction_date").alias("_date"), F.col("fetched_at").alias("page_at"))
        in_time = F.col("page_at").between(F.col("linked_at"), F.col("linked_at") + F.expr(f"INTERVAL {LINK_WAIT}"))
        waits = links.join(pages, (F.col("url") == F.col("_url")) & (F.col("extraction_date") == F.col("_date")) & in_time, "left_outer")
        _run(waits.select("url", "extraction_date", "linked_at", "page_at"), out_dir, checkpoint_dir)

    start()
    if finish:
        _end_of_time(spark, clock)
        start()


def link_delays(spark: SparkSession, out_dir: str) -> DataFrame:
    """``url, extraction_date, linked_at, page_at, delay_seconds``: the first listing of each link and day, and its first page."""
    waits = store.read_or_empty(spark, out_dir, spark.createDataFrame([], WAITS).schema)
    never = F.lit("9999-01-01").cast("timestamp")
    first = waits.groupBy("url", "extraction_date").agg(F.min(F.struct("linked_at", F.coalesce("page_at", never).alias("page_at"))).alias("w")).select(
        "url", "extraction_date", "w.linked_at", F.nullif("w.page_at", never).alias("page_at"))
    waited = F.unix_micros("page_at") - F.unix_micros("linked_at")
    return first.withColumn("delay_seconds", F.floor(waited / 1_000_000).cast("bigint"))


def _micros(delta: dt.timedelta) -> int:
    return delta // dt.timedelta(microseconds=1)


def watch_failures(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a URL's failures and first page of a day; when the hour after the first failure has passed, report it once."""
    failures, page, done = state.get if state.exists else ([], None, False)
    failures = list(failures)
    if state.hasTimedOut:
        if done or not failures:
            state.remove()
            return
        first, until = min(failures), min(failures) + _micros(ALERT_AFTER)
        if page is None or page > until:
            yield pd.DataFrame({"url": [key[0]], "extraction_date": [key[1]], "failed_at": [pd.Timestamp(first, unit="us")],
                                "failures": [sum(t <= until for t in failures)]})
        failures, done = [first], True
    else:
        for batch in rows:
            pages = batch["at"][~batch["failed"]]
            page = min([int(pages.min()), *([page] if page is not None else [])]) if len(pages) else page
            if not done:
                failures += batch["at"][batch["failed"]].tolist()
    state.update((failures, page, done))
    wake = min(failures) + _micros(ALERT_AFTER) if failures and not done else max([*failures, page or 0]) + _micros(MEMORY)
    state.setTimeoutTimestamp(max(wake // 1000 + 1, state.getCurrentWatermarkMs() + 1))


def fetch_alerts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                        files: str | None = None, finish: bool = False) -> None:
    """Append to ``out_dir`` each URL and day that has no page an hour after its first failure."""
    spark, clock = _session(spark), f"{checkpoint_dir}-clock"

    def start() -> None:
        captures = _captures(spark, source, clock, ["trending", "video", "channel"], files_per_batch, files).select(
            "url", "extraction_date", "fetched_at", F.unix_micros("fetched_at").alias("at"), (F.col("html").isNull() & (F.col("kind") != CLOCK)).alias("failed"))
        alerts = captures.groupBy("url", "extraction_date").applyInPandasWithState(
            watch_failures, ALERTS, "failures array<bigint>, page bigint, done boolean", "append", GroupStateTimeout.EventTimeTimeout)
        _run(alerts, out_dir, checkpoint_dir)

    start()
    if finish:
        _end_of_time(spark, clock)
        start()
