"""The live crawl on a made-up site, trending positions, the chain over many days, and history repair."""

import datetime as dt
from functools import partial

from pyspark.sql import functions as F

from mirante.operators.repair import repaired
from mirante.operators.trending import positions
from mirante.plans import daily, extraction, layers, repair
from mirante.plans.live_crawl import archived, crawl_days, crawl_results
from mirante.schemas import CHANNELS, TABLES, VIDEOS
from mirante.sources.fetch import fetch_attempts

from .conftest import tables_dir

D1, D2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
FEED = "https://www.vidtube.example/feed/trending?bp=x"
WATCH = "https://www.vidtube.example/watch?v="


def site(request):
    """A made-up site: the second day's feed never answers, one watch page answers on its second request."""
    url, attempt = request["url"], request["attempt"]
    if url.startswith("https://www.vidtube.example/feed"):
        if request["extraction_date"].day == 2:
            return None, None, "ReadTimeout: read timed out"
        return 200, 'FEtrending "url":"/watch?v=aaaaaaaaaaa" "url":"/watch?v=bbbbbbbbbbb" FEtrending', None
    if url.endswith("aaaaaaaaaaa"):
        return (200, '<meta itemprop="channelId" content="UCx">"externalChannelId":"UCx"', None) if attempt == 2 else (
            None, None, "ConnectionError: reset")
    if url.endswith("/about"):
        return 200, "about", None
    return None, None, "ReadTimeout: read timed out"


def test_crawl_retries_and_reports_failed_days(spark, tmp_path):
    feeds = spark.createDataFrame([(FEED, D1), (FEED, D1), (FEED, D2)], "url string, extraction_date date")
    path = str(tmp_path / "pages")
    assert crawl_days(spark, feeds, path, partial(fetch_attempts, transport=site, run="first")) == [D2]
    rows = {(r.extraction_date, r.kind, r.url.rsplit("/", 1)[1]): (r.attempts, r.html is not None)
            for r in crawl_results(archived(spark, path)).collect()}
    assert rows[(D1, "trending", "trending?bp=x")] == (1, True)
    assert rows[(D2, "trending", "trending?bp=x")] == (3, False)
    assert rows[(D1, "video", "watch?v=aaaaaaaaaaa")] == (2, True)
    assert rows[(D1, "video", "watch?v=bbbbbbbbbbb")] == (3, False)
    assert {k: v for k, v in rows.items() if k[1] == "channel"} == {(D1, "channel", "about"): (1, True)}
    requests = archived(spark, path).collect()
    first = {r.capture_id for r in requests}
    assert len(first) == len(requests)
    assert all((r.html is None) == (r.error is not None) for r in requests)
    crawl_days(spark, feeds, path, partial(fetch_attempts, transport=site, run="second"))
    again = {r.capture_id for r in archived(spark, path).collect()}
    assert len(again) == len(first) and not again & first


def test_positions_skip_repeats_and_empty_days(spark):
    def section(*codes):
        return "".join(f'"url":"/watch?v={c}"' for c in codes)
    feeds = spark.createDataFrame(
        [("f", D1, section("a", "b&t=5s", "a", "c")), ("f", D2, None), ("f", dt.date(2025, 5, 3), section("c", "b", "d")),
         ("g", D2, section("a"))], "url string, extraction_date date, section string")
    got = {(r.feed, r.extraction_date.day, r.video_id): (r.position, r.prev_position) for r in positions(feeds).collect()}
    assert got == {("f", 1, "a"): (1, None), ("f", 1, "b"): (2, None), ("f", 1, "c"): (3, None),
                   ("f", 3, "c"): (1, 3), ("f", 3, "b"): (2, 2), ("f", 3, "d"): (3, None), ("g", 2, "a"): (1, None)}


def test_trending_positions_cover_the_frontier(spark):
    root = tables_dir("sf0.01")
    got = {(r.extraction_date, r.video_id) for r in extraction.trending_positions(spark, root).collect()}
    want = {(r.extraction_date, r.url.removeprefix(WATCH).split("&")[0])
            for r in extraction.trending_urls(spark, root).collect()}
    assert got == want


def test_chain_over_all_days_adds_each_row_once(spark, tmp_path):
    root, lake = tables_dir("sf0.01"), str(tmp_path / "lake")
    stored = {t: layers.history(spark, root, t) for t in TABLES}
    pages = spark.read.parquet(f"{root}/page_captures.parquet")
    spark.conf.set("mirante.store.root", lake)
    try:
        gold = daily.daily_chain(spark, root)
        rows = sorted(map(repr, gold.collect()))
    finally:
        spark.conf.unset("mirante.store.root")
    crawled = extraction.trending_channels(spark, root).drop("url")
    want = {tuple(r) for r in stored["channels"].collect()} | {tuple(r) for r in crawled.collect()}
    assert {tuple(r)[:10] for r in gold.collect()} == want and len(rows) == len(want)
    silver = {t: spark.read.parquet(f"{lake}/silver/{t}").count() for t in TABLES}
    daily.load_days(spark, pages, lake, stored)
    assert {t: spark.read.parquet(f"{lake}/silver/{t}").count() for t in TABLES} == silver
    for table in TABLES:
        for folder in (f"extract/{table}", f"bronze/{table}", f"gold/{table}"):
            assert spark.read.parquet(f"{lake}/{folder}").count() > 0
        exported = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{lake}/gold/{table}_csv")
        assert exported.count() == spark.read.parquet(f"{lake}/gold/{table}").count()


def test_repair_fills_only_gaps(spark):
    gap = ("UCa", None, "old", None, None, 1, 2, None, None, D1)
    stored = spark.createDataFrame([gap, gap, ("UCb", None, None, None, None, None, None, None, None, D1),
                                    (None, None, None, None, None, None, None, None, None, D1)], CHANNELS)
    values = spark.createDataFrame([("UCa", "name", "new", None, 5, 9, 9, D1, "Brasil", D1)], CHANNELS)
    once = repaired(stored, values, "channels")
    rows = once.collect()
    assert [tuple(r) for r in rows if r.channel_id == "UCa"] == [
        ("UCa", "name", "old", None, 5, 1, 2, D1, "Brasil", D1, True)] * 2
    assert len(rows) == 4 and sum(r._filled for r in rows) == 2
    assert not repaired(once.drop("_filled"), values, "channels").where("_filled").count()


def test_repaired_channel_link_needs_the_same_channel(spark):
    def video(channel, link, thumb):
        return ("t", channel, link, 1, 1, 1, "00:00:01", D1, thumb, True, D1)
    stored = spark.createDataFrame([video("@handle", None, "x"), video(None, None, "x"), video("UCa", None, "x")], VIDEOS)
    page = spark.createDataFrame([video("UCa", "link", "x")], VIDEOS)
    got = sorted((r.channel_id, r.channel_link) for r in repaired(stored, page, "videos").select(
        "channel_id", F.coalesce("channel_link", F.lit("")).alias("channel_link")).collect())
    assert got == [("@handle", ""), ("UCa", "link"), ("UCa", "link")]


def test_history_repair_matches_lookup_by_row(spark):
    root = tables_dir("sf0.1")
    parsed = extraction.capture_pick(spark, root).join(
        extraction.channel_records(spark, root).drop("extraction_date"), "capture_id").collect()
    pages = {(r.url, r.extraction_date): r for r in parsed}
    names = CHANNELS.fieldNames()

    def fill(row):
        page = pages.get((f"http://www.vidtube.example/channel/{row.channel_id}/about", row.extraction_date))
        if page is None or page.channel_id != row.channel_id:
            return tuple(row)
        return tuple(page[c] if row[c] is None else row[c] for c in names)

    stored = layers.history(spark, root, "channels").collect()
    want = sorted((fill(r) for r in stored), key=repr)
    got = sorted((tuple(r) for r in repair.history_repair(spark, root).collect()), key=repr)
    assert got == want and got != sorted((tuple(r) for r in stored), key=repr)
