"""Streaming jobs: Structured Streaming file sources with idempotent ``foreachBatch`` sinks.

Each job reads a folder of Parquet files as a stream, keeps its progress in a checkpoint folder
(so a restart resumes after the last committed batch) and writes every micro-batch so that
re-running a batch, or receiving a row twice, changes nothing:

* ``video_records``: parsed watch pages appended to a records table partitioned by
  extraction_date, skipping capture_ids already stored (checked only in the batch's dates);
* ``channel_latest``: conformed landed channel rows upserted into a current-state table keyed by
  channel_id (a later extraction_date replaces, an earlier one never does);
* ``trending_counts``: per extraction_date, distinct watch and about URLs fetched on time (before
  01:00 UTC the day after) with a body, and the number of late captures; state tables hold the
  on-time URLs (with whether a body was received) and the late capture ids, and a day's counts are
  emitted once the stream's event time has passed its close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..functions.conform import conform
from ..operators.captures import is_late
from ..operators.records import parse_videos
from ..operators.state import upsert_latest
from ..schemas import CHANNELS, PAGES, bronze_schema, column_names
from ..sources import store

GRACE_HOURS = 1


def _run(query_builder, checkpoint_dir: str, once: bool = True) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None,
                files: str | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; ``files`` is an optional glob over the file names.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files:
        reader = reader.option("pathGlobFilter", files)
    return reader.parquet(source)


def _in_dates(spark: SparkSession, path: str, schema: StructType, batch: DataFrame) -> DataFrame:
    stored = store.read_layer(spark, path, schema)
    dates = batch.select("extraction_date").distinct()
    return stored.join(F.broadcast(dates), "extraction_date", "left_semi")


def video_records_stream(spark: SparkSession, source: str, target: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, once: bool = True, files: str | None = None) -> None:
    """Parse watch-page captures arriving in ``source`` into the records table at ``target``."""
    parsed = parse_videos(read_stream(spark, source, PAGES, files_per_batch, files))
    schema = StructType([f for f in parsed.schema.fields])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["capture_id"])
        if store.path_exists(spark, target):
            known = _in_dates(spark, target, schema, batch).select("capture_id")
            batch = batch.join(known, "capture_id", "left_anti")
        store.append(batch, target, "extraction_date")

    _run(parsed.writeStream.foreachBatch(write_batch), checkpoint_dir, once)


def channel_latest_stream(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str,
                          files_per_batch: int | None = None, once: bool = True, files: str | None = None) -> None:
    """Upsert landed channel rows arriving in ``source`` into the current-state table."""
    cols = column_names(CHANNELS)
    rows = conform(read_stream(spark, source, bronze_schema("channels"), files_per_batch, files), CHANNELS).where(
        F.col("channel_id").isNotNull() & F.col("extraction_date").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, batch, state_dir, cols)

    _run(rows.writeStream.foreachBatch(write_batch), checkpoint_dir, once)


SEEN = StructType([PAGES["kind"], PAGES["url"], StructField("body", BooleanType(), True), PAGES["extraction_date"]])
LATE = StructType([PAGES["capture_id"], PAGES["extraction_date"]])
COUNTS = StructType([StructField(c, LongType(), True) for c in ("video_urls", "channel_urls", "dropped")]
                    + [PAGES["extraction_date"]])


PROGRESS = StructType([StructField("batch_id", LongType(), True), PAGES["fetched_at"]])


def trending_counts_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = None, once: bool = True, files: str | None = None,
                           now: dt.datetime | None = None) -> None:
    """Per-day counts of on-time watch and about pages, late captures counted as dropped.

    A day is emitted once the clock (``now``, by default the current time) or the stream's event time
    (the latest ``fetched_at`` seen) has passed 01:00 UTC of the following day; until then its captures are only kept in the state tables. A
    closed day is rewritten if more of its captures arrive later, so its counts stay complete.
    """
    pages = read_stream(spark, source, PAGES, files_per_batch, files).where(F.col("kind").isin("video", "channel"))
    seen_dir, late_dir = f"{out_dir}/seen", f"{out_dir}/late"
    progress_dir, counts_dir = f"{out_dir}/progress", f"{out_dir}/counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("capture_id", "kind", "url", "extraction_date", "fetched_at", F.col("html").isNotNull().alias("body"),
                             is_late("fetched_at", "extraction_date", GRACE_HOURS).alias("_late")).persist()
        seen = batch.where(~F.col("_late")).select(
            "kind", "url", "extraction_date", "body").distinct()
        late = batch.where(F.col("_late")).select("capture_id", "extraction_date").distinct()
        if store.path_exists(spark, seen_dir):
            seen = seen.join(_in_dates(spark, seen_dir, SEEN, seen), ["kind", "url", "extraction_date", "body"],
                             "left_anti")
        if store.path_exists(spark, late_dir):
            late = late.join(_in_dates(spark, late_dir, LATE, late).select("capture_id"), "capture_id", "left_anti")
        store.append(seen, seen_dir, "extraction_date")
        store.append(late, late_dir, "extraction_date")
        touched, newest = batch.agg(F.collect_set("extraction_date"), F.max("fetched_at")).first()
        batch.unpersist()
        if newest is not None:
            spark.createDataFrame([(batch_id, newest)], PROGRESS).write.mode("append").parquet(progress_dir)
        emit_closed(set(touched))

    def emit_closed(touched: set[dt.date]) -> None:
        """Emit the days that have closed and are not out yet, and closed days that new captures changed."""
        watermark = store.read_or_empty(spark, progress_dir, PROGRESS).agg(F.max(F.unix_micros("fetched_at"))).first()[0]
        clock = int((now or dt.datetime.now(dt.timezone.utc)).timestamp() * 1_000_000)
        dates = lambda path: {dt.date.fromisoformat(d) for d in store.partition_values(spark, path, "extraction_date")}
        emitted = dates(counts_dir)
        closed = [d for d in sorted(dates(seen_dir) | dates(late_dir))
                  if _close_micros(d) <= max(watermark or 0, clock) and (d in touched or d not in emitted)]
        if closed:
            store.replace_partitions(_day_counts(spark, seen_dir, late_dir, closed), counts_dir, "extraction_date")

    _run(pages.writeStream.foreachBatch(write_batch), checkpoint_dir, once)
    if once:
        emit_closed(set())  # a day may have closed although nothing new arrived


def _close_micros(day: dt.date) -> int:
    """When a day's grace ends, in microseconds since the epoch: GRACE_HOURS after the midnight
    (UTC) that ends it."""
    return ((day - dt.date(1970, 1, 1)).days + 1) * 86_400_000_000 + GRACE_HOURS * 3_600_000_000


def _day_counts(spark: SparkSession, seen_dir: str, late_dir: str, days: list) -> DataFrame:
    seen = store.read_layer(spark, seen_dir, SEEN).where(F.col("extraction_date").isin(days))
    late = store.read_layer(spark, late_dir, LATE).where(F.col("extraction_date").isin(days))
    with_body = seen.where(F.col("body")).select("extraction_date", "kind", "url").distinct()
    on_time = seen.select("extraction_date").distinct().join(
        with_body.groupBy("extraction_date").agg(
            F.count(F.when(F.col("kind") == "video", 1)).alias("video_urls"),
            F.count(F.when(F.col("kind") == "channel", 1)).alias("channel_urls")),
        "extraction_date", "left")
    dropped = late.groupBy("extraction_date").agg(F.count(F.lit(1)).alias("dropped"))
    return on_time.join(dropped, "extraction_date", "full").select(
        "extraction_date", F.coalesce("video_urls", F.lit(0)).alias("video_urls"),
        F.coalesce("channel_urls", F.lit(0)).alias("channel_urls"),
        F.coalesce("dropped", F.lit(0)).alias("dropped"))
