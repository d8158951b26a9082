"""Each row with the latest snapshot known on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_channel_size(videos: DataFrame, gold_channels: DataFrame, channel: str = "resolved_channel_id") -> DataFrame:
    """Video rows with ``snapshot_date, subscriptions, channel_videos, channel_views`` of their channel's latest snapshot on
    or before their day; all NULL when there is none.

    The search runs once per channel and day, not per video: the distinct pairs are laid between the channel's snapshots and
    each takes the last one before it. Both joins are on equality, and a busy channel's rows spread over its days.
    """
    day = ["_channel", "extraction_date"]
    snapshots = gold_channels.where(F.col("channel_id").isNotNull() & F.col("extraction_date").isNotNull()).groupBy(
        F.col("channel_id").alias("_channel"), "extraction_date").agg(
        F.max("subscriptions").alias("subscriptions"), F.max("videos").alias("channel_videos"), F.max("views").alias("channel_views"))
    snapshots = snapshots.select(*day, F.struct(F.col("extraction_date").alias("snapshot_date"), "subscriptions", "channel_videos", "channel_views").alias("_last"))
    asked = videos.select(F.col(channel).alias("_channel"), "extraction_date").na.drop().distinct()
    until_now = Window.partitionBy("_channel").orderBy("extraction_date")
    known = asked.withColumn("_asked", F.lit(True)).join(snapshots, day, "full").withColumn(
        "_last", F.last("_last", ignorenulls=True).over(until_now)).where("_asked").select(*day, "_last")
    return videos.withColumn("_channel", F.col(channel)).join(known, day, "left").select(*[F.col(c) for c in videos.columns], "_last.*")
