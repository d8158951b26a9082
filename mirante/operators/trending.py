"""Trending feed: the trending section of a page and the watch links inside it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.patterns import DEFAULT_SITE, TRENDING_SECTION, WATCH_LINK, Site, compile_pattern
from .markup import normalise_markup


def trending_section(html: Column | str) -> Column:
    """Text from the first to the last ``FEtrending`` of the first line that holds two of them,
    markers included; NULL when no line does. Lines break at line feeds only."""
    html = F.col(html) if isinstance(html, str) else html
    return F.nullif(F.regexp_extract(html, compile_pattern(TRENDING_SECTION), 0), F.lit(""))


def section_links(section: Column | str, site: Site = DEFAULT_SITE) -> Column:
    """Array of watch URLs listed in a section, in page order, repeats kept."""
    section = F.col(section) if isinstance(section, str) else section
    codes = F.regexp_extract_all(section, F.lit(compile_pattern(WATCH_LINK)), 1)
    return F.transform(codes, lambda code: F.concat(F.lit(site.watch_prefix), code))


def trending_sections(pages: DataFrame) -> DataFrame:
    """``(capture_id, extraction_date, section)`` for every trending capture with a body."""
    return pages.where((F.col("kind") == "trending") & F.col("html").isNotNull()).select(
        "capture_id",
        "extraction_date",
        trending_section(normalise_markup("html")).alias("section"),
    )


def frontier_from_sections(sections: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct ``(url, extraction_date)`` watch URLs of a set of trending sections."""
    return (
        sections.where(F.col("section").isNotNull())
        .select(F.explode(section_links("section", site)).alias("url"), "extraction_date")
        .distinct()
    )


def listed_videos(section: Column | str) -> Column:
    """Array of the different video ids a section lists, in page order; link parameters do not count."""
    section = F.col(section) if isinstance(section, str) else section
    codes = F.regexp_extract_all(section, F.lit(compile_pattern(WATCH_LINK)), 1)
    return F.array_distinct(F.transform(codes, lambda code: F.substring_index(code, "&", 1)))


def positions(feeds: DataFrame) -> DataFrame:
    """Where each video stands in each feed and day, from 1, and where it stood on the feed's last earlier day.

    ``feeds`` has one row per ``url`` and ``extraction_date`` with its ``section``. Days on which a feed listed
    nothing do not count as earlier days. The window sees one short list per feed and day, not one row per video.
    """
    per_feed = Window.partitionBy("url").orderBy("extraction_date")
    lists = feeds.select("url", "extraction_date", listed_videos("section").alias("_ids")).where(F.size("_ids") > 0)
    ranked = lists.withColumn("_before", F.lag("_ids").over(per_feed)).select(
        F.col("url").alias("feed"), "extraction_date", "_before", F.posexplode("_ids").alias("_pos", "video_id"))
    return ranked.select(
        "feed", "extraction_date", "video_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.nullif(F.array_position("_before", F.col("video_id")), F.lit(0)).cast("int").alias("prev_position"))
