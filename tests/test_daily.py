"""The daily chain end to end on the captures of two days: outputs in every layer, rerunning a
date from any resume point leaves the same tables, and a JSON page corpus reads as captures."""

import datetime as dt
import json

from pyspark.sql import functions as F

from mirante.plans import daily, extraction
from mirante.schemas import TABLES
from mirante.sources.corpus import read_page_corpus

from .conftest import tables_dir


def _snapshot(spark, lake):
    out = {}
    for layer in ("silver", "gold"):
        for table, schema in TABLES.items():
            rows = spark.read.parquet(f"{lake}/{layer}/{table}")
            out[(layer, table)] = sorted(map(repr, rows.select(*sorted(rows.columns)).collect()))
    return out


def test_chain_runs_and_resumes(spark, tmp_path):
    root = tables_dir("sf0.01")
    days = sorted(r[0] for r in spark.read.parquet(f"{root}/page_captures.parquet")
                  .where("kind = 'trending'").select("extraction_date").distinct().collect())
    lake = str(tmp_path / "lake")
    for day in days:
        daily.run_daily_chain(spark, root, lake, day)
    first = _snapshot(spark, lake)
    videos = extraction.trending_videos(spark, root)
    assert len(first[("silver", "videos")]) == videos.count()
    assert len(first[("gold", "videos")]) == videos.drop("url").distinct().count()
    daily.run_daily_chain(spark, root, lake, days[0], start_at=("silver_load", "load_channels"))
    daily.run_daily_chain(spark, root, lake, days[-1], start_at=("daily_extract", "extract_videos"))
    assert _snapshot(spark, lake) == first
    landed = daily.bronze_day(spark, lake, "videos", days[0])
    assert landed.count() == videos.where(F.col("extraction_date") == days[0]).count()


def test_page_corpus_reads_as_captures(spark, tmp_path):
    pages = ['<html>"country":"Brasil"</html>', "<html>\n x</html>"]
    path = tmp_path / "html.json"
    path.write_text(json.dumps(pages, ensure_ascii=False), encoding="utf-8")
    rows = read_page_corpus(spark, str(path), "channel", dt.date(2025, 5, 1)).collect()
    assert sorted(r.html for r in rows) == sorted(pages)
    assert {r.kind for r in rows} == {"channel"} and len({r.capture_id for r in rows}) == 2


def test_resume_reruns_listed_dates(spark, tmp_path):
    root = tables_dir("sf0.01")
    day = sorted(r[0] for r in spark.read.parquet(f"{root}/page_captures.parquet")
                 .where("kind = 'trending'").select("extraction_date").distinct().collect())[0]
    # Made-up scheduler history: the chain stopped at load_videos on that day.
    attempts = spark.createDataFrame(
        [(i, dag, task, day, 1, "success" if (dag, task) != ("silver_load", "load_videos") else "failed", None, None)
         for i, (dag, task) in enumerate(daily.DAILY_CHAIN)],
        "attempt_id long, dag_id string, task_id string, run_date date, try_number int, state string, "
        "started_at timestamp, ended_at timestamp")
    lake = str(tmp_path / "lake")
    daily.run_daily_chain(spark, root, lake, day)
    before = _snapshot(spark, lake)
    assert daily.resume(spark, root, lake, attempts) == [day]
    assert _snapshot(spark, lake) == before
