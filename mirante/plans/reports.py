"""Report jobs over the gold tables, the capture archive and the scheduler history.

Each takes ``(spark, tables_dir)``. Gold tables are built lazily from the folder's silver history
and landed rows (:mod:`mirante.plans.layers`), so a report's plan reads the source tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.conform import conform
from ..functions.ids import channel_from_link
from ..operators import analytics as A
from ..operators import asof
from ..operators import captures as C
from ..operators import crawl as CR
from ..operators import entry_orders as E
from ..operators import graph as G
from ..operators import models as M
from ..operators import phases
from ..operators import reach
from ..operators import similarity as S
from ..operators import sketches as K
from ..operators import state as ST
from ..operators import survival
from ..operators import tasks as T
from ..schemas import CHANNELS, SCD2_SCHEMA, VIDEOS, column_names
from ..session import materialize, run_dir
from ..sources import store
from ..sources.tables import read_captures, read_table
from .layers import gold_channel_rows, gold_video_rows, history, landed


def _videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_video_rows(spark, tables_dir)


def _channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_channel_rows(spark, tables_dir)


# --- daily video reports ---------------------------------------------------------------------

def top_channels_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten channels with the most trending videos, ties at the cutoff kept."""
    return A.top_channels_daily(_videos(spark, tables_dir))


def top_videos_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten most viewed trending videos, ties at the cutoff kept."""
    return A.top_videos_by_views(_videos(spark, tables_dir))


def engagement_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes and comments per view of each channel's trending videos, per day."""
    return A.engagement_ratios(_videos(spark, tables_dir))


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trending videos per day and duration band."""
    return A.duration_distribution(_videos(spark, tables_dir))


def family_safe_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's trending videos flagged family-safe."""
    return A.family_safe_share(_videos(spark, tables_dir))


def title_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of trending titles per day, as the number of distinct videos using them."""
    return A.title_term_counts(_videos(spark, tables_dir))


def channel_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day: trending videos and their combined views."""
    return A.channel_day_summary(_videos(spark, tables_dir))


def recapture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos captured more than once on a day with differing values."""
    return A.recapture_changes(_videos(spark, tables_dir))


def video_daily_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of views, likes and comments between a video's consecutive observed days."""
    return A.video_daily_deltas(_videos(spark, tables_dir))


def trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days on which each video stayed trending."""
    return A.trending_streaks(_videos(spark, tables_dir))


def channel_trending_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How steadily each channel trends: its share of the observed days and its longest run of days."""
    return A.channel_trending_share(_videos(spark, tables_dir))


def tier_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who reaches trending: videos, channels and views per month and subscriber tier, with subtotals."""
    return A.tier_reach(_videos(spark, tables_dir), _channels(spark, tables_dir))


def trending_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a video is to stay in trending for more than a given number of days, by subscriber tier."""
    return survival.trending_survival(_videos(spark, tables_dir), _channels(spark, tables_dir))


def channel_entry_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in which channels repeatedly enter trending one after another within a week."""
    return E.entry_orders(spark, _videos(spark, tables_dir))


def growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's time in trending, split into phases of steady growth."""
    return phases.growth_phases(_videos(spark, tables_dir))


def reach_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different videos and channels trended in any period, from stored daily summaries."""
    path = f"{run_dir(spark, 'reach')}/daily"
    reach.store_daily_reach(_videos(spark, tables_dir), path)
    return reach.reach_of_periods(spark, path)


def first_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each video first trended, and how long after publication."""
    return A.first_trending(_videos(spark, tables_dir))


def video_latest(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Current state of each trending video, kept as a table keyed by video_id and merged day by
    day: gold is cut into ``batches`` groups of days, merged one after another (in any order)."""
    rows = A.with_video_id(_videos(spark, tables_dir))
    bounds = rows.agg(F.min("extraction_date"), F.max("extraction_date")).first()
    state_dir = f"{run_dir(spark, 'video-latest')}/state"
    store.overwrite(spark.createDataFrame([], ST.VIDEO_STATE_SCHEMA), state_dir)
    if bounds[0] is not None:
        span = (bounds[1] - bounds[0]).days + 1
        for i in reversed(range(batches)):
            lo = bounds[0] + dt.timedelta(days=span * i // batches)
            hi = bounds[0] + dt.timedelta(days=span * (i + 1) // batches)
            batch = ST.video_day_state(rows.where((F.col("extraction_date") >= lo) & (F.col("extraction_date") < hi)))
            merged = ST.merge_video_state(store.read_or_empty(spark, state_dir, ST.VIDEO_STATE_SCHEMA), batch)
            state_dir = f"{run_dir(spark, 'video-latest')}/state"
            store.overwrite(merged, state_dir)
    return store.read_or_empty(spark, state_dir, ST.VIDEO_STATE_SCHEMA).select(*ST.VIDEO_STATE)


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trending views per day."""
    return K.approx_view_quantiles(_videos(spark, tables_dir))


def approx_top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels holding a large share of all trending rows, in one pass."""
    return K.heavy_channels(_videos(spark, tables_dir))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different videos with nearly the same title."""
    return S.near_duplicate_titles(_videos(spark, tables_dir))


def views_growth_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares model of next-day views from today's views, likes, comments and age."""
    return M.views_growth_model(spark, _videos(spark, tables_dir))


def co_trending_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of channels in the graph of channels trending on the same days."""
    rows = _videos(spark, tables_dir).where(F.col("channel_link").isNotNull())
    membership = rows.select(channel_from_link("channel_link").alias("node"),
                             F.col("extraction_date").alias("day")).where(F.col("node").isNotNull()).distinct()
    return G.pagerank_co_trending(spark, membership).select(
        F.col("node").alias("channel_id"), "score")


# --- channel reports -------------------------------------------------------------------------

def tier_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a channel moved into another subscriber tier."""
    return A.tier_crossings(_channels(spark, tables_dir))


def location_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each day's trending channels are based."""
    return A.location_share(_channels(spark, tables_dir))


def channel_age_at_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old each channel was, and its subscribers, when it first trended."""
    return A.channel_age_at_trending(_channels(spark, tables_dir))


def channel_daily_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber growth between a channel's consecutive observed days."""
    return A.channel_daily_growth(_channels(spark, tables_dir))


def channel_scd2(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Type-2 history of channel names, icons, banners and locations, maintained by merge: gold is
    split into ``batches`` consecutive date ranges and each is merged into the stored table, closing
    open periods whose attributes change."""
    rows = _channels(spark, tables_dir).where(F.col("channel_id").isNotNull())
    bounds = rows.agg(F.min("extraction_date"), F.max("extraction_date")).first()
    if bounds[0] is None:
        return A.channel_scd2(rows)
    span = (bounds[1] - bounds[0]).days + 1
    table = None
    for i in range(batches):
        lo = bounds[0] + dt.timedelta(days=span * i // batches)
        hi = bounds[0] + dt.timedelta(days=span * (i + 1) // batches)
        batch = rows.where((F.col("extraction_date") >= lo) & (F.col("extraction_date") < hi))
        merged = A.channel_scd2(batch) if table is None else A.merge_scd2(table, batch)
        path = f"{run_dir(spark, 'channel-scd2')}/periods"
        store.overwrite(merged, path)
        table = store.read_or_empty(spark, path, SCD2_SCHEMA)
    return table


def channel_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each channel, kept as an upsert target keyed by channel_id: the history's
    latest rows first, then the landed days upserted into it (only newer rows are written)."""
    cols = column_names(CHANNELS)
    state_dir = f"{run_dir(spark, 'channel-latest')}/state"
    ST.upsert_latest(spark, history(spark, tables_dir, "channels"), state_dir, cols)
    ST.upsert_latest(spark, conform(landed(spark, tables_dir, "channels"), CHANNELS), state_dir, cols)
    return ST.read_latest(spark, state_dir, cols, schema=ST.state_schema(CHANNELS))


def channel_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels grouped by size, output and reach (k-means of their latest snapshot)."""
    return M.channel_segments(_channels(spark, tables_dir))


def tier_promotion_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each channel reaches its next subscriber tier within seven days."""
    return M.tier_promotion(spark, _channels(spark, tables_dir), _videos(spark, tables_dir))


def null_profile_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and column, how many gold rows lack a value."""
    videos = A.null_profile(_videos(spark, tables_dir), "videos")
    channels = A.null_profile(_channels(spark, tables_dir).select(*column_names(CHANNELS)), "channels")
    return videos.unionByName(channels)


def video_channel_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold video row with its channel's same-day snapshot."""
    return A.video_channel_enrich(_videos(spark, tables_dir), _channels(spark, tables_dir))


# --- identity graph --------------------------------------------------------------------------

def channel_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel handles linked to channel ids through watch pages that carry both."""
    nodes, edges = G.identity_edges(read_captures(spark, tables_dir))
    return G.canonical_identifiers(G.connected_components(spark, nodes, edges))


def channel_handle_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a channel's handle changed, from watch pages carrying both id and handle."""
    return G.handle_changes(G.id_handle_pairs(read_captures(spark, tables_dir)))


def handle_resolved_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold video rows with handle-only channels credited to their channel id."""
    ids = channel_identity_components(spark, tables_dir)
    videos = _videos(spark, tables_dir)
    lookup = ids.select(F.col("identifier").alias("_ident"), F.col("canonical").alias("_canon"))
    joined = videos.join(
        lookup,
        (F.col("channel_link").isNull()) & (F.concat(F.lit("@"), F.col("channel_id")) == F.col("_ident")),
        "left",
    )
    resolved = (
        F.when(F.col("channel_id").isNull(), F.lit(None))
        .when(F.col("channel_link").isNotNull(), F.col("channel_id"))
        .when(F.col("_canon").startswith("UC"), F.col("_canon"))
    )
    return joined.select(*column_names(VIDEOS), resolved.alias("resolved_channel_id"))


def video_channel_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trending video row with its channel's size as last known on that day."""
    videos = materialize(spark, handle_resolved_videos(spark, tables_dir), f"{run_dir(spark, 'channel-asof')}/videos")
    return asof.with_last_channel_size(videos, _channels(spark, tables_dir))


# --- crawl health ----------------------------------------------------------------------------

def capture_errors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetch health per page kind and outcome."""
    return C.capture_errors_daily(read_captures(spark, tables_dir))


def late_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures fetched after their extraction day had ended, and how late."""
    return C.late_captures(read_captures(spark, tables_dir))


def fetch_redundancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches spent on already-fetched URLs per day and kind, and the most re-fetched URL."""
    return C.fetch_redundancy(read_captures(spark, tables_dir))


def frontier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and page kind: frontier URLs without a usable capture, and their share."""
    return CR.frontier_coverage(read_captures(spark, tables_dir))


def crawl_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each day's crawl of each page kind took, and its late fetches."""
    return C.crawl_window(read_captures(spark, tables_dir))


def approx_distinct_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct videos fetched per day."""
    return K.approx_distinct_videos(read_captures(spark, tables_dir))


# --- scheduler -------------------------------------------------------------------------------

def failed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of every scheduled task run that did not end in success."""
    return T.failed_tasks(read_table(spark, tables_dir, "task_attempts"))


def schedule_overruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and job: how long its attempts ran and whether they overran the next job's slot."""
    return T.schedule_overruns(read_table(spark, tables_dir, "task_attempts"))


def resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, the first task of the daily chain that has not succeeded."""
    return T.resume_points(read_table(spark, tables_dir, "task_attempts"))
