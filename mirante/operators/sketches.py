"""Approximate answers computed in one pass with mergeable sketches (HyperLogLog++, GK quantiles)
and partially aggregated counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import video_day

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def url_video_id(url):
    """Text of a watch URL after ``v=`` up to the first ``&`` or the end."""
    return F.regexp_extract(url, r"v=([^&]*)", 1)


def approx_distinct_videos(pages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct videos fetched per day (watch-page captures, failed ones included)."""
    watch = pages.where((F.col("kind") == "video") & F.col("url").contains("v="))
    return watch.groupBy("extraction_date").agg(
        F.approx_count_distinct(url_video_id(F.col("url")), rsd).cast("bigint").alias("videos_est"))


def approx_view_quantiles(gold_videos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    per_video = video_day(gold_videos).where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return per_video.groupBy("extraction_date").agg(F.count(F.lit(1)).alias("videos"), q.alias("_q")).select(
        "extraction_date", "videos",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_channels(gold_videos: DataFrame, share: float = 0.01) -> DataFrame:
    """Channels holding at least ``share`` of all rows with a channel id.

    Counts are aggregated map-side before the shuffle, so the pass moves one partial count per
    channel and partition. The counts (one row per channel) are kept in memory and the total is
    their sum, so the rows themselves are scanned once.
    """
    rows = gold_videos.where(F.col("channel_id").isNotNull())
    counts = rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("rows_est")).persist()
    total = counts.agg(F.sum("rows_est")).first()[0] or 0
    return counts.where(F.col("rows_est") >= F.lit(total * share))
