"""Markup normalisation of captured pages.

Pages arrive in two spellings: raw (``<meta name="title" content="x">``) and serialised by an HTML
library (``<meta content="x" name="title"/>``). The field patterns expect the second, so every
two-attribute ``meta`` or ``link`` tag whose key attribute comes first is rewritten with its value
attribute first and a ``/>`` close. Nothing else changes, and applying it twice equals applying it
once, because a rewritten tag no longer starts with its key attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.patterns import TAG_ORDER, TAG_ORDER_REPLACEMENT, compile_pattern


def normalise_markup(html: Column | str) -> Column:
    html = F.col(html) if isinstance(html, str) else html
    return F.regexp_replace(html, compile_pattern(TAG_ORDER), TAG_ORDER_REPLACEMENT)


def normalise_pages(pages: DataFrame) -> DataFrame:
    """``(capture_id, html)`` of every capture with a body, html normalised."""
    return pages.where(F.col("html").isNotNull()).select(
        "capture_id", normalise_markup("html").alias("html")
    )
