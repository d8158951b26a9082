"""Streaming jobs: any delivery order and batching, repeated deliveries and a restart from the
checkpoint give the same result as the batch job over the whole table."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from mirante.functions.conform import conform
from mirante.operators.records import parse_videos
from mirante.schemas import CHANNELS
from mirante.operators import state as state_table
from mirante.operators.state import read_latest, upsert_latest
from mirante.streaming import jobs

from .conftest import tables_dir


def _deliveries(spark, table, tmp_path, parts=4):
    """The table cut into ``parts`` files written in shuffled order, plus one file repeating rows."""
    rows = spark.read.parquet(f"{tables_dir('sf0.01')}/{table}.parquet")
    staging = tmp_path / f"{table}-staging"
    rows.orderBy(F.rand(seed=3)).repartition(parts).write.parquet(str(staging))
    rows.limit(5).write.mode("append").parquet(str(staging))
    return sorted(p for p in os.listdir(staging) if p.endswith(".parquet")), staging, rows


def _deliver(files, staging, source):
    os.makedirs(source, exist_ok=True)
    for name in files:
        shutil.copy(staging / name, source / name)


def test_video_records_stream_survives_restart(spark, tmp_path):
    files, staging, pages = _deliveries(spark, "page_captures", tmp_path)
    source, target, ckpt = tmp_path / "src", str(tmp_path / "records"), str(tmp_path / "ckpt")
    _deliver(files[:2], staging, source)
    jobs.video_records_stream(spark, str(source), target, ckpt)
    _deliver(files[2:], staging, source)
    jobs.video_records_stream(spark, str(source), target, ckpt)
    jobs.video_records_stream(spark, str(source), target, ckpt)
    got = spark.read.parquet(target)
    want = parse_videos(pages)
    assert got.count() == want.count() == got.select("capture_id").distinct().count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_channel_latest_stream_keeps_latest_date(spark, tmp_path):
    files, staging, landed = _deliveries(spark, "channel_landing", tmp_path)
    source, state, ckpt = tmp_path / "src", str(tmp_path / "state"), str(tmp_path / "ckpt")
    _deliver(list(reversed(files))[:3], staging, source)
    jobs.channel_latest_stream(spark, str(source), state, ckpt)
    _deliver(files, staging, source)
    jobs.channel_latest_stream(spark, str(source), state, ckpt)
    conformed = conform(landed, CHANNELS).where(F.col("channel_id").isNotNull() & F.col("extraction_date").isNotNull())
    latest = {r.channel_id: r[1] for r in conformed.groupBy("channel_id").agg(F.max("extraction_date")).collect()}
    got = read_latest(spark, state, list(CHANNELS.fieldNames()))
    assert {r.channel_id: r.extraction_date for r in got.collect()} == latest
    assert got.select(*conformed.columns).exceptAll(conformed).count() == 0


def test_trending_counts_stream_matches_brute_force(spark, tmp_path):
    files, staging, pages = _deliveries(spark, "page_captures", tmp_path)
    source, out, ckpt = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(files[::2], staging, source)
    jobs.trending_counts_stream(spark, str(source), out, ckpt)
    _deliver(files, staging, source)
    jobs.trending_counts_stream(spark, str(source), out, ckpt)
    want = {}
    for r in pages.collect():
        if r.kind not in ("video", "channel"):
            continue
        close = dt.datetime.combine(r.extraction_date + dt.timedelta(days=1), dt.time(1))
        day = want.setdefault(r.extraction_date, {"video": set(), "channel": set(), "dropped": 0})
        if r.fetched_at >= close:
            day["dropped"] += 1
        elif r.html is not None:
            day[r.kind].add(r.url)
    got = {r.extraction_date: (r.video_urls, r.channel_urls, r.dropped)
           for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got == {d: (len(v["video"]), len(v["channel"]), v["dropped"]) for d, v in want.items()}


def test_trending_counts_wait_for_the_close(spark, tmp_path):
    day = dt.date(2025, 5, 1)
    source, out, ckpt = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.read.parquet(f"{tables_dir('sf0.01')}/page_captures.parquet").schema

    def deliver(name, rows):
        staging = tmp_path / f"staging-{name}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(staging))
        for part in os.listdir(staging):
            if part.endswith(".parquet"):
                shutil.copy(staging / part, source / f"{name}-{part}")

    def at(hours):
        return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)

    os.makedirs(source)
    clock = at(24.5).replace(tzinfo=dt.timezone.utc)  # before the day's close
    deliver("a", [(1, "video", "u1", "<p/>", 200, None, day, at(10)),
                  (2, "video", "u2", None, None, "ReadTimeout", day, at(24.5))])
    jobs.trending_counts_stream(spark, str(source), out, ckpt, now=clock)
    assert not os.path.exists(f"{out}/counts") or spark.read.parquet(f"{out}/counts").count() == 0
    deliver("b", [(3, "channel", "u3", "<p/>", 200, None, day, at(25.5)),
                  (4, "video", "u4", "<p/>", 200, None, day + dt.timedelta(days=1), at(26))])
    jobs.trending_counts_stream(spark, str(source), out, ckpt, now=clock)
    got = {r.extraction_date: (r.video_urls, r.channel_urls, r.dropped)
           for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got == {day: (1, 0, 1)}
    # A later run emits the day that has closed since, although no new file came.
    jobs.trending_counts_stream(spark, str(source), out, ckpt, now=clock + dt.timedelta(days=2))
    assert spark.read.parquet(f"{out}/counts").count() == 2
    # By the clock both days are over, although no later fetch says so.
    jobs.trending_counts_stream(spark, str(source), str(tmp_path / "all"), str(tmp_path / "ckpt-all"))
    got = {r.extraction_date: (r.video_urls, r.channel_urls, r.dropped)
           for r in spark.read.parquet(str(tmp_path / "all" / "counts")).collect()}
    assert got == {day: (1, 0, 1), day + dt.timedelta(days=1): (1, 0, 0)}


def test_latest_state_starts_with_an_empty_update(spark, tmp_path):
    cols, state = ["channel_id", "extraction_date"], str(tmp_path / "state")
    rows = spark.createDataFrame([("UC1", dt.date(2025, 5, 1))], "channel_id string, extraction_date date")
    upsert_latest(spark, rows.where("false"), state, cols)
    upsert_latest(spark, rows, state, cols)
    assert [tuple(r) for r in read_latest(spark, state, cols).collect()] == [("UC1", dt.date(2025, 5, 1))]


def test_upsert_writes_only_newer_versions(spark, tmp_path):
    cols = ["channel_id", "name", "extraction_date"]
    state = str(tmp_path / "state")
    d1, d2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
    first = spark.createDataFrame([("a", "A1", d1), ("b", "B1", d1)], "channel_id string, name string, extraction_date date")
    upsert_latest(spark, first, state, cols)
    upsert_latest(spark, first, state, cols)
    assert spark.read.parquet(state).count() == 2
    later = spark.createDataFrame([("a", "A2", d2), ("b", "B0", dt.date(2025, 4, 30))],
                                  "channel_id string, name string, extraction_date date")
    upsert_latest(spark, later, state, cols)
    assert spark.read.parquet(state).count() == 3
    assert sorted(map(tuple, read_latest(spark, state, cols).collect())) == [("a", "A2", d2), ("b", "B1", d1)]


def test_stream_queries_read_folder_tables(spark, tmp_path):
    from mirante.plans import streams
    from mirante.operators.records import parse_videos

    # The same tables stored as folders of part files instead of single files.
    root = tmp_path / "tables"
    for table in ("page_captures", "channel_landing"):
        spark.read.parquet(f"{tables_dir('sf0.01')}/{table}.parquet").repartition(3).write.parquet(
            str(root / f"{table}.parquet"))
    got = streams.stream_video_records(spark, str(root))
    want = parse_videos(spark.read.parquet(str(root / "page_captures.parquet")))
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    assert streams.stream_channel_latest(spark, str(root)).count() > 0


def test_crowded_buckets_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state_table, "MAX_BUCKET_FILES", 2)
    path, cols = str(tmp_path / "state"), ["channel_id", "channel_name", "extraction_date"]
    for day in range(1, 7):
        rows = spark.createDataFrame([("a", f"A{day}", dt.date(2025, 5, day))] + [("b", "B", dt.date(2025, 5, 1))] * (day == 1),
                                     "channel_id string, channel_name string, extraction_date date")
        state_table.upsert_latest(spark, rows, path, cols)
    assert spark.read.parquet(path).where("channel_id = 'a'").count() <= 2
    assert sorted(r.channel_name for r in read_latest(spark, path, cols).collect()) == ["A6", "B"]
