"""Every job with a SQL statement of its result returns the statement's rows (DuckDB)."""

import pytest

from mirante.plans import extraction, layers, reports
from mirante.plans.result_sql import ORACLES

from .conftest import assert_same_rows, duck_for, tables_dir

JOBS = {
    "conform_videos": layers.conform_videos,
    "conform_channels": layers.conform_channels,
    "gold_videos": layers.gold_videos,
    "gold_channels": layers.gold_channels,
    "gold_day_refresh": layers.gold_day_refresh,
    "csv_export": layers.csv_export,
    "capture_pick": extraction.capture_pick,
    "late_captures": reports.late_captures,
    "capture_errors_daily": reports.capture_errors_daily,
    "fetch_redundancy": reports.fetch_redundancy,
    "failed_tasks": reports.failed_tasks,
    "resume_points": reports.resume_points,
    "top_channels_daily": reports.top_channels_daily,
    "engagement_ratios": reports.engagement_ratios,
    "duration_distribution": reports.duration_distribution,
    "family_safe_share": reports.family_safe_share,
    "location_share": reports.location_share,
    "channel_age_at_trending": reports.channel_age_at_trending,
    "channel_day_summary": reports.channel_day_summary,
    "recapture_changes": reports.recapture_changes,
    "channel_daily_growth": reports.channel_daily_growth,
    "tier_crossings": reports.tier_crossings,
    "video_daily_deltas": reports.video_daily_deltas,
    "trending_streaks": reports.trending_streaks,
    "first_trending": reports.first_trending,
    "title_terms": reports.title_terms,
    "null_profile_daily": reports.null_profile_daily,
    "video_channel_enrich": reports.video_channel_enrich,
    "pending_days": layers.pending_days,
    "silver_load_videos": layers.silver_load_videos,
    "silver_load_channels": layers.silver_load_channels,
    "bronze_landing": layers.bronze_landing,
    "landing_quarantine": layers.landing_quarantine,
    "silver_bootstrap": layers.silver_bootstrap,
    "page_archive": layers.page_archive,
    "crawl_window": reports.crawl_window,
    "schedule_overruns": reports.schedule_overruns,
}


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    root = tables_dir(folder)
    df = JOBS[name](spark, root)
    want = duck_for(root).execute(ORACLES[name]).fetchall()
    assert_same_rows(df, want)
