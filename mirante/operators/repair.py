"""Filling gaps of stored history from archived pages, once a pattern that missed a field is mended.

A stored row is matched to the one page it came from by its own identity (channel id, or thumbnail) and day; the page
must name that identity itself. Only NULL columns take the page's value, so repairing twice equals repairing once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.conform import trimmed
from ..functions.ids import video_id
from ..functions.patterns import DEFAULT_SITE, Site
from ..schemas import TABLES, column_names
from .captures import pick_captures
from .records import parse_channels, parse_videos

# The column that names a row's page; with the day it is the key of the match.
IDENTITY = {"videos": "thumb", "channels": "channel_id"}


def page_values(pages: DataFrame, table: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """What the picked page of each video or channel and day says, text trimmed and empty text NULL: one row per
    identity and ``extraction_date``. Pages that do not name the identity in their URL are left out."""
    prefix, parse = ((site.watch_prefix, parse_videos) if table == "videos" else (site.channel_prefix, parse_channels))
    keep = ["url", "capture_id", "kind", "fetched_at", "_body"]
    schema = TABLES[table]
    fields = [c for c in column_names(schema) if c != "extraction_date"]
    parsed = parse(pages.where(F.col("url").startswith(prefix)), keep=keep, site=site, kind=None, bodies_only=False)
    picked = pick_captures(parsed, fields, has_body=F.col("_body")).select("url", "extraction_date", *[
        trimmed(c).alias(c) if schema[c].dataType.simpleString() == "string" else F.col(c) for c in fields])
    own = (F.concat(F.lit(prefix), video_id("thumb")) if table == "videos"
           else F.concat(F.lit(prefix), F.col("channel_id"), F.lit("/about")))
    return picked.where(F.col("url") == own).drop("url")


def repaired(history: DataFrame, values: DataFrame, table: str) -> DataFrame:
    """Every stored row, its NULL columns filled from its page's :func:`page_values`, and ``_filled``: whether any was.

    A video's ``channel_link`` is filled only if row and page then agree on the channel.
    """
    names, key = column_names(TABLES[table]), IDENTITY[table]
    page = values.select(
        F.struct(*[c for c in names if c != "extraction_date"]).alias("_page"), F.col(key).alias("_key"),
        F.col("extraction_date").alias("_day"))
    joined = history.select(*names).join(
        page, (F.col(key) == F.col("_key")) & (F.col("extraction_date") == F.col("_day")), "left")

    def value(name: str) -> Column:
        found = F.col(f"_page.{name}")
        if name == "channel_link":
            found = F.when(F.coalesce("channel_id", "_page.channel_id") == F.col("_page.channel_id"), found)
        return F.coalesce(F.col(name), found)

    values = {c: F.col(c) if c == "extraction_date" else value(c) for c in names}
    filled = [F.col(c).isNull() & v.isNotNull() for c, v in values.items()]
    return joined.select(*[v.alias(c) for c, v in values.items()], F.greatest(*filled).alias("_filled"))
