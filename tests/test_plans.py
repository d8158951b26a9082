"""Physical plans: parsing stays a narrow JVM projection, page bodies are not shuffled, day reads
prune partitions, and a hot URL is reduced before the shuffle."""

import contextlib
import io

from pyspark.sql import functions as F

from mirante.operators.captures import pick_captures
from mirante.plans import extraction
from mirante.schemas import VIDEOS
from mirante.sources import store

from .conftest import tables_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_parsing_is_one_narrow_jvm_projection(spark):
    for job in (extraction.video_records, extraction.channel_records, extraction.markup_normalise):
        plan = plan_of(job(spark, tables_dir("sf0.01")))
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "PushedFilters: [IsNotNull(kind), EqualTo(kind," in plan or job is extraction.markup_normalise


def test_crawl_joins_do_not_shuffle_pages(spark):
    plan = plan_of(extraction.trending_videos(spark, tables_dir("sf0.01")))
    sections = plan.split("\n\n")
    exchanges = [sec for sec in sections if sec.lstrip().startswith("(") and "Exchange" in sec.splitlines()[0]]
    assert exchanges
    for section in exchanges:
        inputs = [line for line in section.splitlines() if line.startswith("Input")]
        assert inputs and all("html" not in line for line in inputs), section
    assert "EvalPython" not in plan


def test_day_reads_prune_partitions(spark, tmp_path):
    rows = spark.read.parquet(f"{tables_dir('sf0.01')}/video_history.parquet").select(*VIDEOS.fieldNames())
    store.overwrite(rows, str(tmp_path / "videos"), "extraction_date")
    day = rows.agg(F.min("extraction_date")).first()[0]
    plan = plan_of(store.read_layer(spark, str(tmp_path / "videos"), VIDEOS).where(F.col("extraction_date") == day))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "extraction_date" in filters[0]


def test_hot_url_is_reduced_before_the_shuffle(spark):
    # A made-up crawl where one URL holds almost all fetches.
    captures = spark.range(200_000).select(
        F.when(F.col("id") < 199_990, F.lit("https://www.vidtube.example/watch?v=hot")).otherwise(
            F.concat(F.lit("https://www.vidtube.example/watch?v=c"), F.col("id").cast("string"))).alias("url"),
        F.lit("2025-05-01").cast("date").alias("extraction_date"),
        F.col("id").alias("capture_id"),
        F.lit("video").alias("kind"),
        F.timestamp_seconds(F.lit(1_746_057_600) + F.col("id") % 1000).alias("fetched_at"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lit("<html/>")).alias("html"),
    )
    picked = pick_captures(captures)
    plan = plan_of(picked)
    assert "partial_max" in plan
    hot = picked.where(F.col("url").endswith("=hot")).first()
    assert hot.attempts == 199_990
    # Latest fetch with a body; ties go to the larger capture id.
    want = (captures.where(F.col("url").endswith("=hot") & F.col("html").isNotNull())
            .orderBy(F.desc("fetched_at"), F.desc("capture_id")).first())
    assert hot.capture_id == want.capture_id
    assert picked.count() == 1 + sum(1 for i in range(199_990, 200_000) if i % 3)
