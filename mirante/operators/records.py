"""Typed video and channel records parsed from captured pages.

Each parser is one projection over the pages table: the page is normalised once, every field is
captured as text in a first ``select`` and converted in a second, so Spark keeps the normalised page
as one value per row instead of re-running the rewrite for every field. A page that matches nothing
still yields a row, NULL in every parsed column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import DEFAULT_SITE, Site, field_patterns
from ..functions.text import (
    bool_token,
    clock_from_ms,
    compact_number,
    first_match,
    grouped_int,
    pt_date,
    strict_bigint,
    strict_date,
)
from ..schemas import CHANNELS, VIDEOS, column_names
from .markup import normalise_markup

VIDEO_FIELDS = [c for c in column_names(VIDEOS) if c != "extraction_date"]
CHANNEL_FIELDS = [c for c in column_names(CHANNELS) if c != "extraction_date"]


def _normalised(pages: DataFrame, kind: str | None, keep: list[str], bodies_only: bool) -> DataFrame:
    if kind is not None:
        pages = pages.where(F.col("kind") == kind)
    if bodies_only:
        pages = pages.where(F.col("html").isNotNull())
    if "_body" in keep:
        pages = pages.withColumn("_body", F.col("html").isNotNull())
    return pages.select(*keep, normalise_markup("html").alias("_page"))


def video_fields(page: Column, site: Site = DEFAULT_SITE) -> dict[str, Column]:
    """Raw text captures of a watch page, one per field; fallback patterns whose use depends on a
    converted value are applied in :func:`video_values`, only when the first pattern misses."""
    p = field_patterns("videos", site)
    return {
        "title": first_match(page, p["title"]),
        "_external_id": first_match(page, p["channel_id"][:1]),
        "likes": first_match(page, p["likes"]),
        "views": first_match(page, p["views"]),
        "comments": first_match(page, p["comments"]),
        "_duration_a": first_match(page, p["duration"][:1]),
        "date": first_match(page, p["date"]),
        "_thumb_id": first_match(page, p["thumb"]),
        "family_friend": first_match(page, p["family_friend"]),
    }


def video_values(site: Site = DEFAULT_SITE) -> dict[str, Column]:
    """Typed video columns computed from the captures of :func:`video_fields` (and the page, for
    the fallbacks: the author-link handle and the all-digit duration)."""
    p = field_patterns("videos", site)
    page = F.col("_page")
    ms = F.coalesce(strict_bigint("_duration_a"), strict_bigint(first_match(page, p["duration"][1:])))
    return {
        "title": F.col("title"),
        "channel_id": F.coalesce(F.col("_external_id"), first_match(page, p["channel_id"][1:])),
        "channel_link": F.concat(F.lit(site.channel_prefix), F.col("_external_id")),
        "likes": grouped_int("likes"),
        "views": grouped_int("views"),
        "comments": compact_number("comments"),
        "duration": F.when(ms.isNotNull(), clock_from_ms(ms)),
        "date": strict_date("date"),
        "thumb": F.concat(F.lit(site.thumb_prefix), F.col("_thumb_id"), F.lit("/maxresdefault.jpg")),
        "family_friend": bool_token("family_friend"),
    }


def channel_fields(page: Column, site: Site = DEFAULT_SITE) -> dict[str, Column]:
    p = field_patterns("channels", site)
    return {name: first_match(page, pats) for name, pats in p.items()}


def channel_values() -> dict[str, Column]:
    return {
        "channel_id": F.col("channel_id"),
        "channel_name": F.col("channel_name"),
        "icon": F.col("icon"),
        "banner": F.col("banner"),
        "subscriptions": compact_number("subscriptions"),
        "videos": grouped_int("videos"),
        "views": grouped_int("views"),
        "date_creation": pt_date("date_creation"),
        "channel_location": F.col("channel_location"),
    }


def parse_videos(
    pages: DataFrame,
    keep: list[str] | None = None,
    site: Site = DEFAULT_SITE,
    kind: str | None = "video",
    bodies_only: bool = True,
) -> DataFrame:
    """One typed video row per watch capture with a body.

    ``keep`` lists page columns carried through (default ``capture_id``; ``_body`` adds
    ``html IS NOT NULL``); ``extraction_date`` is always last, matching the videos schema. With
    ``bodies_only=False`` failed captures stay, NULL in every parsed column.
    """
    keep = list(keep or ["capture_id"])
    base = _normalised(pages, kind, keep + ["extraction_date"], bodies_only)
    raw = base.select(
        *keep, "extraction_date", "_page", *[c.alias(n) for n, c in video_fields(F.col("_page"), site).items()]
    )
    values = video_values(site)
    return raw.select(*keep, *[values[n].alias(n) for n in VIDEO_FIELDS], "extraction_date")


def parse_channels(
    pages: DataFrame,
    keep: list[str] | None = None,
    site: Site = DEFAULT_SITE,
    kind: str | None = "channel",
    bodies_only: bool = True,
) -> DataFrame:
    """One typed channel row per about-page capture with a body."""
    keep = list(keep or ["capture_id"])
    base = _normalised(pages, kind, keep + ["extraction_date"], bodies_only)
    raw = base.select(
        *keep, "extraction_date", *[c.alias(n) for n, c in channel_fields(F.col("_page"), site).items()]
    )
    values = channel_values()
    return raw.select(*keep, *[values[n].alias(n) for n in CHANNEL_FIELDS], "extraction_date")
