"""The crawl as joins over captured pages.

A live crawl fetches the trending feed, then every watch URL listed in its trending section, then
the about page of every channel linked from those watch pages. Over an archive of captures, each of
those steps is an equi-join on ``(url, extraction_date)`` between a frontier and the picked capture
of each URL, so any number of days runs as one plan.

Plan shape: pages are parsed where they are read (a narrow projection), then the small parsed
records are picked and joined; page bodies never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import DEFAULT_SITE, Site
from .captures import KEY, pick_captures
from .records import CHANNEL_FIELDS, VIDEO_FIELDS, parse_channels, parse_videos
from .trending import frontier_from_sections, trending_section
from .markup import normalise_markup

_PICK_COLUMNS = ["url", "capture_id", "kind", "fetched_at"]


def _of_kind(pages: DataFrame, kind: str, days: list | None) -> DataFrame:
    pages = pages.where(F.col("kind") == kind)
    if days is not None:
        pages = pages.where(F.col("extraction_date").isin(list(days)))
    return pages


def trending_urls(pages: DataFrame, days: list | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct ``(url, extraction_date)`` watch URLs in the trending sections of each day's
    picked trending captures: the frontier of the day's video fetches."""
    feeds = _of_kind(pages, "trending", days).select(
        *_PICK_COLUMNS, "extraction_date",
        F.col("html").isNotNull().alias("_body"),
        trending_section(normalise_markup("html")).alias("section"),
    )
    picked = pick_captures(feeds, ["section"], has_body=F.col("_body"))
    return frontier_from_sections(picked, site)


def feed_sections(pages: DataFrame) -> DataFrame:
    """The trending section of every feed and day whose picked capture is a trending page.

    A URL may also have captures of another kind, which then decide the pick; only URLs that were captured as a
    feed are looked at."""
    feeds = pages.where(F.col("kind") == "trending").select(*KEY).distinct()
    captures = pages.select(*_PICK_COLUMNS, "extraction_date", "html").join(feeds, KEY, "left_semi").select(
        *_PICK_COLUMNS, "extraction_date", F.col("html").isNotNull().alias("_body"),
        F.when(F.col("kind") == "trending", trending_section(normalise_markup("html"))).alias("section"))
    return pick_captures(captures, ["section"], has_body=F.col("_body")).where(F.col("kind") == "trending")


def picked_video_records(pages: DataFrame, days: list | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    """Parsed record of the picked watch capture of every ``(url, extraction_date)``."""
    parsed = parse_videos(
        _of_kind(pages, "video", days), keep=_PICK_COLUMNS + ["_body"], site=site,
        kind=None, bodies_only=False,
    )
    return pick_captures(parsed, VIDEO_FIELDS, has_body=F.col("_body"))


def picked_channel_records(pages: DataFrame, days: list | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    parsed = parse_channels(
        _of_kind(pages, "channel", days), keep=_PICK_COLUMNS + ["_body"], site=site,
        kind=None, bodies_only=False,
    )
    return pick_captures(parsed, CHANNEL_FIELDS, has_body=F.col("_body"))


def follow(frontier: DataFrame, picked: DataFrame, fields: list[str]) -> DataFrame:
    """Frontier URLs that have a picked capture, with that capture's parsed fields."""
    return frontier.select(*KEY).join(picked, KEY, "inner").select(
        "url", *fields, "extraction_date"
    )


def trending_videos(pages: DataFrame, days: list | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    """Video records of each day's trending frontier, keeping the watch URL."""
    return follow(trending_urls(pages, days, site), picked_video_records(pages, days, site), VIDEO_FIELDS)


def channel_frontier(videos: DataFrame) -> DataFrame:
    """Distinct about-page URLs of the day's videos: one per channel link and day."""
    return (
        videos.where(F.col("channel_link").isNotNull())
        .select(F.concat("channel_link", F.lit("/about")).alias("url"), "extraction_date")
        .distinct()
    )


def trending_channels(pages: DataFrame, videos: DataFrame | None = None, days: list | None = None,
                      site: Site = DEFAULT_SITE) -> DataFrame:
    """Channel records of each day's channel frontier, keeping the about URL."""
    if videos is None:
        videos = trending_videos(pages, days, site)
    return follow(channel_frontier(videos), picked_channel_records(pages, days, site), CHANNEL_FIELDS)


def frontier_coverage(pages: DataFrame, days: list | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and page kind: frontier URLs, how many have no usable capture, and their share.

    The video frontier is the day's trending links; the channel frontier comes from the video
    records of the captured watch pages. Counting is a left join of each frontier to the picked
    captures on ``(url, extraction_date)``, aggregated per day.
    """
    video_frontier = trending_urls(pages, days, site)
    picked_videos = picked_video_records(pages, days, site)
    videos = video_frontier.join(picked_videos.select(*KEY, F.lit(True).alias("_got")), KEY, "left")
    channel_urls = channel_frontier(follow(video_frontier, picked_videos, VIDEO_FIELDS))
    picked_channels = pick_captures(_of_kind(pages, "channel", days).select(
        *_PICK_COLUMNS, "extraction_date", F.col("html").isNotNull().alias("_body")), has_body=F.col("_body"))
    channels = channel_urls.join(picked_channels.select(*KEY, F.lit(True).alias("_got")), KEY, "left")
    both = videos.select("extraction_date", F.lit("video").alias("kind"), "_got").unionByName(
        channels.select("extraction_date", F.lit("channel").alias("kind"), "_got"))
    return both.groupBy("extraction_date", "kind").agg(
        F.count(F.lit(1)).alias("frontier_urls"),
        F.count(F.when(F.col("_got").isNull(), 1)).alias("missing_urls"),
    ).withColumn("missing_share", (F.col("missing_urls") / F.col("frontier_urls")).cast("double"))
