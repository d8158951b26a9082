"""Link delays and fetch alerts: batches in late order and restarts give what one look at the whole table gives."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirante.operators.markup import normalise_markup
from mirante.operators.trending import section_links, trending_section
from mirante.sources.tables import read_captures
from mirante.streaming import watches

from .conftest import tables_dir

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def captures(spark):
    rows = read_captures(spark, tables_dir("sf0.01")).select(
        "kind", "url", "extraction_date", "fetched_at", F.col("html").isNotNull().alias("body"),
        F.when(F.col("kind") == "trending", section_links(trending_section(normalise_markup("html")))).alias("links"))
    return [r.asDict() for r in rows.collect()]


def deliver(spark, folder, part):
    """Every third day's captures come two days late."""
    rows = read_captures(spark, tables_dir("sf0.01"))
    day = F.datediff("fetched_at", F.lit("2025-03-01"))
    arrives = day + F.when(day % 3 == 0, 2).otherwise(0)
    half = arrives < 60 if part == 0 else arrives >= 60
    rows.where(half).coalesce(1).write.mode("append").parquet(folder)


def run(spark, tmp_path, job):
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    deliver(spark, source, 0)
    job(spark, source, out, checkpoint)
    early = spark.read.schema("url string").parquet(out).count()
    deliver(spark, source, 1)
    job(spark, source, out, checkpoint)
    job(spark, source, out, checkpoint, finish=True)
    return out, early


def test_link_delays(spark, tmp_path, captures):
    linked = {}
    for c in captures:
        for url in set(c["links"] or ()):
            key = url, c["extraction_date"]
            linked[key] = min(c["fetched_at"], linked.get(key, c["fetched_at"]))
    want = {}
    for key, at in linked.items():
        pages = [c["fetched_at"] for c in captures if c["kind"] == "video" and c["body"] and (c["url"], c["extraction_date"]) == key and at <= c["fetched_at"] <= at + 48 * HOUR]
        page = min(pages, default=None)
        want[key] = (at, page, page and (page - at) // dt.timedelta(seconds=1))
    out, early = run(spark, tmp_path, watches.link_delay_stream)
    assert early and {(r.url, r.extraction_date): tuple(r)[2:] for r in watches.link_delays(spark, out).collect()} == want


def test_fetch_alerts(spark, tmp_path, captures):
    by_key, want = collections.defaultdict(list), []
    for c in captures:
        by_key[c["url"], c["extraction_date"]].append(c)
    for key, own in by_key.items():
        failed = sorted(c["fetched_at"] for c in own if not c["body"])
        if failed and not any(c["body"] and c["fetched_at"] <= failed[0] + HOUR for c in own):
            want.append((*key, failed[0], sum(t <= failed[0] + HOUR for t in failed)))
    out, _ = run(spark, tmp_path, watches.fetch_alerts_stream)
    assert want and sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(want)
