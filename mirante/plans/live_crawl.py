"""The daily crawl: trending feeds, the watch pages they list, the about pages of those videos' channels.

Each stage's pages are archived before the next stage reads its links from the archive, so a crawl that stops
keeps what it fetched and no page is fetched twice. All days given are crawled together, one Spark job a stage.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.patterns import DEFAULT_SITE, Site
from ..operators.crawl import channel_frontier
from ..operators.records import parse_videos
from ..operators.trending import frontier_from_sections, trending_sections
from ..schemas import column_names
from ..sources import store
from ..sources.fetch import ATTEMPTS, fetch_attempts

log = logging.getLogger(__name__)

#: How often a URL is requested again when nothing was received.
RETRIES = 2


def archived(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every request of the crawl archive: the page columns and ``attempt``."""
    return store.read_layer(spark, archive_dir, ATTEMPTS).select(*column_names(ATTEMPTS))


def crawl_days(spark: SparkSession, feeds: DataFrame, archive_dir: str,
               fetch: Callable[[DataFrame], DataFrame] | None = None, site: Site = DEFAULT_SITE) -> list[dt.date]:
    """Crawl every day of ``feeds`` (``url, extraction_date`` of trending pages) into the archive at
    ``archive_dir``, partitioned by kind and day; a day crawled before is replaced.

    ``fetch`` turns requests (``kind, url, extraction_date``) into one row per attempt; by default HTTP with two
    retries. Returns the failed days, on which no trending page was received: they are not days without videos.
    """
    fetch = fetch or partial(fetch_attempts, attempts=RETRIES + 1, run=uuid.uuid4().hex)
    days = [r[0] for r in feeds.select("extraction_date").distinct().collect()]
    def stage(kind: str, frontier: DataFrame) -> DataFrame:
        requests = frontier.select(F.lit(kind).alias("kind"), "url", "extraction_date").distinct()
        store.replace_partitions(fetch(requests).drop("kind"), f"{archive_dir}/kind={kind}", "extraction_date", days)
        return archived(spark, archive_dir).where((F.col("kind") == kind) & F.col("extraction_date").isin(days))

    pages = stage("trending", feeds)
    failed = [r[0] for r in pages.groupBy("extraction_date").agg(F.count("html").alias("received"))
              .where("received = 0").select("extraction_date").collect()]
    for day in sorted(failed):
        log.error("no trending page received for %s: the day's crawl failed", day)
    pages = stage("video", frontier_from_sections(trending_sections(pages), site))
    stage("channel", channel_frontier(parse_videos(pages, site=site)))
    return failed


def crawl_results(requests: DataFrame, attempts: int = RETRIES + 1) -> DataFrame:
    """One row per day, kind and URL requested: the number of attempts and the page received, NULL if all failed.

    The request that counts brought a page or was the last of ``attempts``, so this is a filter without a shuffle.
    """
    return requests.where(F.col("html").isNotNull() | (F.col("attempt") == attempts)).select(
        "extraction_date", "kind", "url", F.col("attempt").alias("attempts"), "html")
