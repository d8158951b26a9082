"""Extraction jobs over the page-capture archive.

Every job takes ``(spark, tables_dir)`` and reads the ``page_captures`` table of that folder. They
are lazy: each returns a DataFrame whose plan reads the archive once per page kind it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crawl
from ..operators.captures import pick_captures
from ..operators.layers import with_tiers
from ..operators.markup import normalise_pages
from ..operators.parts import archive_parts, read_parts
from ..operators.records import CHANNEL_FIELDS, VIDEO_FIELDS, parse_channels, parse_videos
from ..operators.refetch import change_rates, schedule
from ..operators.trending import positions, trending_sections
from ..schemas import TABLES, column_names, with_url
from ..session import materialize, run_dir
from ..sources import store
from ..sources.tables import read_captures


def markup_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture with a body, its markup normalised for the field patterns."""
    return normalise_pages(read_captures(spark, tables_dir))


def trending_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trending section of every trending capture with a body (NULL when it has none)."""
    return trending_sections(read_captures(spark, tables_dir))


def capture_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture every extraction reads for each URL and day, with its number of attempts."""
    pages = read_captures(spark, tables_dir).select(
        "url", "extraction_date", "capture_id", "kind", "fetched_at",
        F.col("html").isNotNull().alias("_body"),
    )
    return pick_captures(pages, has_body=F.col("_body"))


def trending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct watch URLs listed in each day's trending sections."""
    return crawl.trending_urls(read_captures(spark, tables_dir))


def trending_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each video stood in each trending feed and day, and where it stood before."""
    return positions(crawl.feed_sections(read_captures(spark, tables_dir)))


def video_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured watch page parsed into the typed video columns, one row per capture."""
    return parse_videos(read_captures(spark, tables_dir))


def channel_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured about page parsed into the typed channel columns, one row per capture."""
    return parse_channels(read_captures(spark, tables_dir))


def trending_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's trending watch URLs joined to their picked capture and parsed."""
    return crawl.trending_videos(read_captures(spark, tables_dir))


def channel_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About-page URLs to fetch each day, one per channel of the day's trending videos."""
    return crawl.channel_frontier(crawl.trending_videos(read_captures(spark, tables_dir)))


def trending_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's channel frontier joined to its picked about-page capture and parsed."""
    return crawl.trending_channels(read_captures(spark, tables_dir))


def extract_videos(spark: SparkSession, pages: DataFrame, out_dir: str, days: list | None = None) -> list:
    """Write the trending video records of each day (all days of ``pages`` when ``days`` is None)
    to ``out_dir/videos``, partitioned by extraction_date, replacing only those days; a day
    without links gets an empty output. Returns the days written."""
    videos = crawl.trending_videos(pages, days)
    if days is None:
        days = [r[0] for r in pages.select("extraction_date").distinct().collect()]
    store.replace_partitions(videos, f"{out_dir}/videos", "extraction_date", days)
    return days


def extract_channels(spark: SparkSession, pages: DataFrame, out_dir: str, days: list) -> None:
    """Write the channel records of the days' channel frontier, derived from the stored videos
    output of those days, to ``out_dir/channels``, replacing only those days."""
    stored = store.read_layer(spark, f"{out_dir}/videos", crawl_schema("videos")).where(
        F.col("extraction_date").isin(days))
    channels = crawl.trending_channels(pages, stored.drop("url"), days)
    store.replace_partitions(channels, f"{out_dir}/channels", "extraction_date", days)


def extract_days(spark: SparkSession, pages: DataFrame, out_dir: str, days: list | None = None) -> None:
    """The daily extraction job: for each day, follow the trending links to watch pages and the
    channel links to about pages, and write the day's ``videos`` and ``channels`` outputs. The
    channel frontier comes from the stored videos output, so both outputs of a day agree, and a
    rerun writes the same rows."""
    days = extract_videos(spark, pages, out_dir, days)
    extract_channels(spark, pages, out_dir, days)


def crawl_schema(table: str):
    """Layout of a stored crawl output: the URL, then the table's columns."""
    return with_url(TABLES[table])


def daily_extraction(spark: SparkSession, tables_dir: str, days: list | None = None) -> DataFrame:
    """Video records of every day's trending frontier, written day by day with the day's channel
    records as a second output; returns the videos output read back."""
    out_dir = f"{run_dir(spark, 'daily-extraction')}/extract"
    extract_days(spark, read_captures(spark, tables_dir), out_dir, days)
    return store.read_layer(spark, f"{out_dir}/videos", crawl_schema("videos")).select(
        *column_names(TABLES["videos"]))


def trending_channel_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which channels trended each day, and which subscriber tiers they had reached: the day's
    channel records from the crawl (trending feed → watch pages → about pages) with the tier flags
    of gold channels."""
    return with_tiers(crawl.trending_channels(read_captures(spark, tables_dir)))


def page_parts_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture archived as shared parts and read back, with the bytes stored because of it."""
    archive_dir = f"{run_dir(spark, 'page-parts')}/archive"
    archive_parts(spark, read_captures(spark, tables_dir), archive_dir)
    return read_parts(spark, archive_dir)


def refetch_schedule(spark: SparkSession, tables_dir: str, budget: float | None = None) -> DataFrame:
    """How often to fetch each known page again with ``budget`` fetches a day (default: half the number of pages)."""
    pages, keep = read_captures(spark, tables_dir), ["kind", "url", "fetched_at", "capture_id"]
    rates = change_rates(parse_videos(pages, keep), VIDEO_FIELDS).unionByName(change_rates(parse_channels(pages, keep), CHANNEL_FIELDS))
    rates = materialize(spark, rates, f"{run_dir(spark, 'refetch')}/rates")
    return schedule(rates, rates.count() / 2 if budget is None else budget)
