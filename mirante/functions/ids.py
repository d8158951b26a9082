"""Identifiers recovered from stored values, and title terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIDEO_ID_LENGTH = 11

# HTML entities decoded in titles before splitting them into terms.
TITLE_ENTITIES = ["&amp;", "&quot;", "&#39;", "&lt;", "&gt;"]


def video_id(thumb: Column | str) -> Column:
    """The 11 characters after the first ``/vi/`` of a thumbnail link; NULL when absent."""
    thumb = F.col(thumb) if isinstance(thumb, str) else thumb
    start = F.instr(thumb, "/vi/") + 4
    return F.when(
        (start > 4) & (F.length(thumb) >= start + VIDEO_ID_LENGTH - 1),
        thumb.substr(start, F.lit(VIDEO_ID_LENGTH)),
    )


def channel_from_link(link: Column | str) -> Column:
    """The channel id after ``/channel/`` in a channel link (text up to the next ``/``)."""
    link = F.col(link) if isinstance(link, str) else link
    return F.nullif(F.regexp_extract(link, r"/channel/([^/]*)", 1), F.lit(""))


def title_terms(title: Column | str, min_length: int = 3) -> Column:
    """Distinct terms of a title: the listed entities decoded, lower-cased with Unicode rules,
    split at every character that is not a Unicode letter or digit, short terms dropped.

    Every decoded entity is a separator, so decoding amounts to splitting at the entity.
    """
    title = F.col(title) if isinstance(title, str) else title
    entity = "|".join(TITLE_ENTITIES)
    text = F.lower(F.regexp_replace(title, entity, " "))
    parts = F.split(text, r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(parts, lambda t: F.length(t) >= min_length))
