"""Capture bookkeeping: which fetch of a URL counts, and how the crawl went.

A URL may be fetched several times on one crawl day (retries after a failure, repeats). Every
extraction reads one capture per ``(url, extraction_date)``: the latest that received a body, ties
going to the larger ``capture_id``. Picking is one aggregation keyed by ``(url, extraction_date)``
with a partial (map-side) step, so a URL fetched a million times is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["url", "extraction_date"]


def pick_captures(captures: DataFrame, payload: list[str] | None = None,
                  has_body: Column | None = None) -> DataFrame:
    """One row per ``(url, extraction_date)`` that has a capture with a body.

    Columns: ``url, extraction_date, capture_id, kind, fetched_at, attempts`` and then the
    ``payload`` columns of the picked capture. ``attempts`` counts every capture of the URL that
    day, failed ones included. ``has_body`` defaults to ``html IS NOT NULL``.
    """
    payload = list(payload or [])
    has_body = F.col("html").isNotNull() if has_body is None else has_body
    candidate = F.struct("fetched_at", "capture_id", "kind", *payload)
    picked = captures.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(has_body, candidate)).alias("_pick"),
    )
    return picked.where(F.col("_pick").isNotNull()).select(
        *KEY,
        F.col("_pick.capture_id").alias("capture_id"),
        F.col("_pick.kind").alias("kind"),
        F.col("_pick.fetched_at").alias("fetched_at"),
        "attempts",
        *[F.col(f"_pick.{c}").alias(c) for c in payload],
    )


def _day_end_micros(day: Column, hours_after: int = 0) -> Column:
    """Microseconds since the epoch of midnight UTC ending ``day``, plus some hours.

    Computed from the date's day number, so the session time zone plays no part."""
    return (F.unix_date(day).cast("bigint") + 1) * 86_400_000_000 + hours_after * 3_600_000_000


def is_late(fetched_at: Column | str, day: Column | str, grace_hours: int = 0) -> Column:
    fetched_at = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    day = F.col(day) if isinstance(day, str) else day
    return F.unix_micros(fetched_at) >= _day_end_micros(day, grace_hours)


def late_captures(pages: DataFrame) -> DataFrame:
    """Captures fetched at or after the midnight (UTC) that ends their crawl day."""
    late_by = F.unix_micros("fetched_at") - _day_end_micros(F.col("extraction_date"))
    return pages.where(is_late("fetched_at", "extraction_date")).select(
        "capture_id", "kind", "url", "extraction_date", "fetched_at",
        F.floor(late_by / F.lit(60_000_000)).cast("bigint").alias("minutes_late"),
    )


def outcome(status: Column | str) -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status == 200, F.lit("ok"))
        .otherwise(F.concat(F.lit("http_"), status.cast("string")))
    )


def capture_errors_daily(pages: DataFrame) -> DataFrame:
    """Fetch health per day, page kind and outcome.

    Counts are taken per URL first (partially aggregated, so a URL fetched very often is one row),
    then per day, kind and outcome, where the distinct URLs are simply the per-URL rows."""
    per_url = (
        pages.select("extraction_date", "kind", "url", outcome("status").alias("outcome"),
                     F.col("html").isNotNull().alias("_body"))
        .groupBy("extraction_date", "kind", "outcome", "url")
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_body"), 1)).alias("_with_html"))
    )
    return per_url.groupBy("extraction_date", "kind", "outcome").agg(
        F.sum("_n").alias("attempts"),
        F.count(F.lit(1)).alias("urls"),
        F.sum("_with_html").alias("with_html"),
    )


def fetch_redundancy(pages: DataFrame) -> DataFrame:
    """Fetches spent on already-fetched URLs per day and kind, and the most re-fetched URL.

    URL counts are aggregated first (partially, map-side), so a URL fetched very often is one row
    before the per-day step; the top URL is the minimum of ``(-count, url)``: the most fetched,
    ties going to the smallest URL.
    """
    per_url = pages.groupBy("extraction_date", "kind", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("extraction_date", "kind").agg(
        F.sum("n").alias("fetches"),
        F.count(F.lit(1)).alias("urls"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("url"))).alias("_top"),
    ).select(
        "extraction_date", "kind", "fetches", "urls",
        (F.col("fetches") - F.col("urls")).alias("redundant"),
        F.col("_top.url").alias("top_url"),
        (-F.col("_top.neg_n")).alias("top_fetches"),
    )


def crawl_window(pages: DataFrame) -> DataFrame:
    """How long each day's crawl of each page kind took: first and last fetch, the minutes between
    them, the fetch rate over that window, and how many fetches ran after the day had ended."""
    window = (F.unix_micros(F.col("last_fetch")) - F.unix_micros(F.col("first_fetch"))) / F.lit(60_000_000)
    return pages.groupBy("extraction_date", "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count(F.when(is_late("fetched_at", "extraction_date"), 1)).alias("late_fetches"),
    ).select(
        "extraction_date", "kind", "fetches", "first_fetch", "last_fetch",
        window.cast("double").alias("window_minutes"),
        F.when(window > 0, F.col("fetches") / window).cast("double").alias("fetches_per_minute"),
        "late_fetches",
    )
