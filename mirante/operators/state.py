"""Current-state tables kept by merging new days into them.

The latest-row table is merge-on-read: Parquet partitioned by ``_bucket = pmod(xxhash64(key),
buckets)`` holding versions of rows. An upsert appends only rows newer than the stored version of
their key, so unchanged keys are never rewritten and applying the same update twice appends
nothing; reading takes the latest version per key (one aggregation with a map-side step).
An upsert reads only the buckets of its keys, and compacts those in which files have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..sources import store

STATE_BUCKETS = 64
# A bucket holding more files than this after an upsert is rewritten with one version per key.
MAX_BUCKET_FILES = 16


def bucket_of(key: str, buckets: int = STATE_BUCKETS):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def latest_rows(rows: DataFrame, cols: list[str], key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` (ties broken by the other values)."""
    others = [c for c in cols if c not in (key, order)]
    picked = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(order, *others)).alias("_last"))
    return picked.select(key, *[F.col(f"_last.{c}").alias(c) for c in [order, *others]]).select(*cols)


def upsert_latest(spark: SparkSession, updates: DataFrame, state_dir: str, cols: list[str],
                  key: str = "channel_id", order: str = "extraction_date",
                  buckets: int = STATE_BUCKETS) -> None:
    """Merge ``updates`` into the latest-row-per-key table at ``state_dir``.

    A later ``order`` replaces the stored row; an equal or earlier one never does, so merging days
    in any order gives the same ``order`` per key. Only the new versions are written.
    """
    updates = updates.select(*cols).where(F.col(key).isNotNull())
    touched = [r[0] for r in updates.select(bucket_of(key, buckets)).distinct().collect()]
    incoming = latest_rows(updates, cols, key, order)
    if store.path_exists(spark, state_dir):
        versions = store.read_layer(spark, state_dir, state_schema(incoming.schema)).where(F.col("_bucket").isin(touched))
        stored = latest_rows(versions.select(key, order), [key, order], key, order).withColumnRenamed(order, "_stored")
        incoming = incoming.join(stored, key, "left").where(
            F.col("_stored").isNull() | (F.col(order) > F.col("_stored"))).drop("_stored")
    store.append(incoming.withColumn("_bucket", bucket_of(key, buckets)), state_dir, "_bucket")
    crowded = [b for b in touched if len(store.file_names(spark, f"{state_dir}/_bucket={b}")) > MAX_BUCKET_FILES]
    if crowded:
        compact_latest(spark, state_dir, crowded, incoming.schema, key, order)


def read_latest(spark: SparkSession, state_dir: str, cols: list[str], key: str = "channel_id",
                order: str = "extraction_date", schema: StructType | None = None) -> DataFrame:
    """The current rows of a latest-row table: the newest stored version of each key."""
    versions = (store.read_or_empty(spark, state_dir, schema) if schema is not None
                else spark.read.parquet(state_dir))
    return latest_rows(versions.select(*cols), cols, key, order)


def compact_latest(spark: SparkSession, state_dir: str, crowded: list[int], rows: StructType,
                   key: str = "channel_id", order: str = "extraction_date") -> None:
    """Rewrite the ``crowded`` buckets of the table, whose rows look like ``rows``, with one version per key."""
    versions = store.read_layer(spark, state_dir, state_schema(rows)).where(F.col("_bucket").isin(crowded))
    current = latest_rows(versions, [*rows.fieldNames(), "_bucket"], key, order)
    store.replace_partitions(current, state_dir, "_bucket")


def video_day_state(rows: DataFrame) -> DataFrame:
    """State of each video over a batch of rows: the dates it was seen, and the largest views plus
    one title/channel pair of its last date (``_last``)."""
    daily = rows.groupBy("video_id", "extraction_date").agg(
        F.max("views").alias("views"), F.max(F.struct("title", "channel_id")).alias("_pick"))
    state = daily.groupBy("video_id").agg(
        F.array_sort(F.collect_set("extraction_date")).alias("_days"),
        F.max(F.struct(F.col("extraction_date").alias("last_seen"), "views",
                       F.col("_pick.title").alias("title"), F.col("_pick.channel_id").alias("channel_id")))
        .alias("_last"),
    )
    return _with_summary(state)


def _with_summary(state: DataFrame) -> DataFrame:
    return state.select(
        "video_id", F.array_min("_days").alias("first_seen"), F.col("_last.last_seen").alias("last_seen"),
        F.size("_days").cast("bigint").alias("days_seen"), F.col("_last.views").alias("views"),
        F.col("_last.title").alias("title"), F.col("_last.channel_id").alias("channel_id"), "_days", "_last")


VIDEO_STATE = ["video_id", "first_seen", "last_seen", "days_seen", "views", "title", "channel_id"]
VIDEO_STATE_SCHEMA = StructType([
    StructField("video_id", StringType()), StructField("first_seen", DateType()),
    StructField("last_seen", DateType()), StructField("days_seen", LongType()),
    StructField("views", LongType()), StructField("title", StringType()), StructField("channel_id", StringType()),
    StructField("_days", ArrayType(DateType())),
    StructField("_last", StructType([
        StructField("last_seen", DateType()), StructField("views", LongType()),
        StructField("title", StringType()), StructField("channel_id", StringType()),
    ])),
])


def state_schema(rows: StructType) -> StructType:
    """Layout of a bucketed state table holding rows of ``rows``."""
    return StructType(rows.fields + [StructField("_bucket", IntegerType(), True)])


def merge_video_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge the state of a batch of days into the current state, per video.

    The state keeps the set of dates each video was seen (bounded by the days it trends), so the
    merge is a union of date sets: days may be merged in any order, and merging a day twice
    changes nothing. The later last date supplies views, title and channel_id; on the same last
    date the larger views wins.
    """
    both = state.select("video_id", "_days", "_last").unionByName(batch.select("video_id", "_days", "_last"))
    merged = both.groupBy("video_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_days")))).alias("_days"),
        F.max("_last").alias("_last"),
    )
    return _with_summary(merged)
