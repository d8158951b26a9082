"""How long videos stay in trending, runs that were still going when observation stopped included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .analytics import channel_day_subscriptions, tier_name, trending_streaks, with_video_id


def trending_survival(gold_videos: DataFrame, gold_channels: DataFrame) -> DataFrame:
    """``tier, days, at_risk, ended, survival``: Kaplan-Meier curves of trending runs per subscriber tier and for ``all``.

    A run has ended if anything was observed on the day after it; otherwise it only counts as at risk. Streaks are counted
    per tier and length before the curve is computed, so the windows see one row per length.
    """
    streaks = trending_streaks(gold_videos)
    observed = gold_videos.where(F.col("extraction_date").isNotNull()).select(
        F.date_sub("extraction_date", 1).alias("streak_end"), F.lit(1).alias("_over")).distinct()
    sizes = with_video_id(gold_videos).where(F.col("channel_id").isNotNull()).select(
        "video_id", "extraction_date", "channel_id").distinct().join(channel_day_subscriptions(gold_channels), ["channel_id", "extraction_date"]).groupBy(
        "video_id", F.col("extraction_date").alias("streak_start")).agg(F.max("subscriptions").alias("subscriptions"))
    runs = streaks.join(observed, "streak_end", "left").join(sizes, ["video_id", "streak_start"], "left").select(
        "days", F.coalesce("_over", F.lit(0)).alias("_over"), F.explode(F.array(tier_name("subscriptions"), F.lit("all"))).alias("tier"))
    lengths = runs.groupBy("tier", "days").agg(F.count(F.lit(1)).alias("_runs"), F.sum("_over").alias("ended"))
    longest_first = Window.partitionBy("tier").orderBy(F.desc("days"))
    curve = lengths.withColumn("at_risk", F.sum("_runs").over(longest_first)).where(F.col("ended") > 0)
    so_far = Window.partitionBy("tier").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return curve.select("tier", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival"))
