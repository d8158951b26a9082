"""Layer semantics on small tables built here: silver loads add only missing rows, gold is the
distinct union with tier flags, CSV round-trips, bootstrap never overwrites, one-day refresh equals
a full rebuild."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from mirante.operators import layers
from mirante.plans import layers as jobs
from mirante.schemas import CHANNELS, TABLES, VIDEOS, bronze_schema, column_names
from mirante.sources import csvio, store

D1, D2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)


def _landed(spark, rows):
    """Landing rows of the channels table: (day, channel_id, channel_name, subscriptions, extraction_date)."""
    full = []
    for day, cid, name, subs, ext in rows:
        full.append((day, cid, name, None, None, subs, "10", "1.000" if cid == "b" else "5", "2012-3-5", "BR", ext))
    return spark.createDataFrame(full, bronze_schema("channels"))


def test_silver_and_gold_counts_over_reruns(spark, tmp_path):
    silver_dir = str(tmp_path / "silver")
    jobs.bootstrap_silver(spark, silver_dir)
    a = (D1, "a", "A", "100", "2025-05-01")
    b = (D1, "b", "B", "200", "2025-05-01")
    c = (D2, "c", "C", "300", "2025-05-02")
    d = (D2, "d", None, None, "2025-05-02")  # NULL fields must compare equal
    c2 = (D2, "c", "C", "301", "2025-05-02")
    counts = []
    for batch in ([a, a, b], [c, d], [c, d], [c2, d]):
        jobs.load_silver(spark, _landed(spark, batch), silver_dir, "channels")
        silver = store.read_layer(spark, f"{silver_dir}/channels", CHANNELS)
        counts.append((silver.count(), layers.gold_channels(silver).count()))
    assert counts == [(3, 2), (5, 4), (5, 4), (6, 5)]


def test_multi_day_batch_keeps_largest_day_multiplicity(spark, tmp_path):
    silver_dir = str(tmp_path / "silver")
    a1 = (D1, "a", "A", "100", "2025-05-01")
    a2 = (D2, "a", "A", "100", "2025-05-01")
    jobs.load_silver(spark, _landed(spark, [a1, a1, a2, a2, a2]), silver_dir, "channels")
    jobs.load_silver(spark, _landed(spark, [a1, a1]), silver_dir, "channels")
    assert store.read_layer(spark, f"{silver_dir}/channels", CHANNELS).count() == 3


def test_hot_row_copies_are_spread(spark):
    rows = spark.createDataFrame([("hot", layers.COPY_CHUNK * 3 + 7), ("cold", 2)], "k string, n bigint")
    out = layers.replicate(rows, "n")
    assert {r.k: r[1] for r in out.groupBy("k").count().collect()} == {"hot": layers.COPY_CHUNK * 3 + 7, "cold": 2}


@pytest.mark.parametrize("subs,flags", [
    (None, (None, None, None)), (99_999, (False, False, False)), (100_000, (True, False, False)),
    (999_999, (True, False, False)), (1_000_000, (True, True, False)), (9_999_999, (True, True, False)),
    (10_000_000, (True, True, True)),
])
def test_tier_flags(spark, subs, flags):
    row = (None, None, None, None, subs, None, None, None, None, D1)
    out = layers.gold_channels(spark.createDataFrame([row], CHANNELS)).first()
    assert (out.silver_play_button, out.gold_play_button, out.diamond_play_button) == flags


def test_conform_rules(spark):
    # Made-up landed values covering each rule.
    landed = spark.createDataFrame([
        (D1, "  Olá  ", "", " 12 ", "1.234", "-5", "2012-3-5", "2012-02-31", " yes ", "2025-05-01T10:00"),
        (D1, None, "x", "N/D", "9223372036854775808", "+7", "2012-03-05 x", "20120305", "0", "2025-5-1"),
        (D1, "\tTab", "y", "1,5 mi", "", "12\n", "2012-3-5\n", "2012-13-01", "maybe", "2025-05-01"),
    ], "day date, title string, channel_id string, likes string, views string, comments string, "
       "date string, extraction_date_alt string, family_friend string, extraction_date string")
    landed = landed.select(
        "day", "title", "channel_id", F.lit(None).cast("string").alias("channel_link"), "likes", "views",
        "comments", F.col("title").alias("duration"), "date", F.lit(None).cast("string").alias("thumb"),
        "family_friend", "extraction_date")
    got = [r.asDict() for r in jobs.conform(landed, VIDEOS).collect()]
    assert [r["title"] for r in got] == ["Olá", None, "\tTab"]
    assert [r["channel_id"] for r in got] == [None, "x", "y"]
    assert [r["likes"] for r in got] == [12, None, None]
    assert [r["views"] for r in got] == [None, None, None]
    assert [r["comments"] for r in got] == [-5, 7, None]
    assert [r["date"] for r in got] == [dt.date(2012, 3, 5), dt.date(2012, 3, 5), None]
    assert [r["family_friend"] for r in got] == [True, False, None]
    assert [r["extraction_date"] for r in got] == [D1, D1, D1]


def test_conform_missing_column_is_an_error(spark):
    landed = spark.createDataFrame([(D1, "t")], "day date, title string")
    with pytest.raises(Exception):
        jobs.conform(landed, VIDEOS).collect()


def test_csv_round_trip(spark, tmp_path):
    # A made-up title with quotes, commas, a line break and surrounding spaces.
    rows = [(' He said "hi", ok\nbye ', "UC1", None, 1, 3_000_000_000, None, "00:01:00", D1, "", True, D1),
            ("plain", None, "", None, None, 2, None, None, "t", False, D2)]
    df = spark.createDataFrame(rows, VIDEOS)
    csvio.export_csv(df, str(tmp_path / "csv"), "extraction_date")
    back = csvio.read_csv(spark, str(tmp_path / "csv"), VIDEOS).select(*column_names(VIDEOS))
    want = df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in VIDEOS.fields])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_bootstrap_never_overwrites(spark, tmp_path):
    silver_dir = str(tmp_path / "silver")
    row = spark.createDataFrame([("v",) + (None,) * 9 + (D1,)], VIDEOS)
    store.overwrite(row, f"{silver_dir}/videos", "extraction_date")
    assert jobs.bootstrap_silver(spark, silver_dir) == {"videos": True, "channels": False}
    assert jobs.bootstrap_silver(spark, silver_dir) == {"videos": True, "channels": True}
    assert store.read_layer(spark, f"{silver_dir}/videos", VIDEOS).count() == 1
    assert store.read_layer(spark, f"{silver_dir}/channels", CHANNELS).count() == 0


def test_day_refresh_equals_rebuild(spark, tmp_path):
    from .conftest import tables_dir

    root = tables_dir("sf0.01")
    silver = jobs.silver_rows(spark, root, "channels")
    full = layers.gold_channels(silver)
    gold_path = str(tmp_path / "gold")
    store.overwrite(full.where(F.lit(False)), gold_path, "extraction_date")
    days = [r[0] for r in silver.select("extraction_date").distinct().collect()]
    for day in days + [dt.date(1999, 1, 1)]:
        jobs.refresh_gold_day(spark, silver, gold_path, day)
    refreshed = store.read_layer(spark, gold_path, full.select(
        *[c for c in full.columns if c != "extraction_date"], "extraction_date").schema)
    assert refreshed.select(*full.columns).exceptAll(full).count() == 0
    assert full.exceptAll(refreshed.select(*full.columns)).count() == 0


def test_gold_flags_are_nested(spark):
    from .conftest import tables_dir

    gold = jobs.gold_channel_rows(spark, tables_dir("sf0.01"))
    bad = gold.where((F.col("diamond_play_button") & ~F.col("gold_play_button"))
                     | (F.col("gold_play_button") & ~F.col("silver_play_button")))
    assert bad.count() == 0


def test_bronze_keeps_values_and_replaces_day(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    rows = [(D1, "", " padded ", None) + (None,) * 7 + ("2025-05-01",)]
    day1 = spark.createDataFrame(rows, bronze_schema("videos"))
    jobs.land(spark, {"videos": day1, "channels": None}, bronze)
    report = jobs.land(spark, {"videos": day1, "channels": None}, bronze).collect()
    assert [(r.table_name, r.day, r.rows, r.n_columns) for r in report] == [("videos", D1, 1, 11)]
    back = spark.read.parquet(f"{bronze}/videos").first()
    assert (back.title, back.channel_id, back.channel_link) == ("", " padded ", None)
    stored = spark.read.parquet(f"{bronze}/videos").schema
    assert {f.name: f.dataType.simpleString() for f in stored.fields} == {
        **{c: "string" for c in column_names(TABLES["videos"])}, "day": "date"}


def test_missing_day_is_reported(spark):
    v = spark.createDataFrame([(D1,) + (None,) * 10 + ("2025-05-01",), (D2,) + (None,) * 10 + ("2025-05-02",)],
                              bronze_schema("videos"))
    c = spark.createDataFrame([(D1,) + (None,) * 9 + ("2025-05-01",)], bronze_schema("channels"))
    assert jobs.report_missing_days({"videos": v, "channels": c}) == {"channels": [D2]}


def test_page_archive_rewrites_one_day_and_prunes(spark, tmp_path):
    from mirante.schemas import PAGES
    from .conftest import tables_dir

    pages = spark.read.parquet(f"{tables_dir('sf0.01')}/page_captures.parquet").select(*PAGES.fieldNames())
    archive = str(tmp_path / "pages")
    assert jobs.read_archive(spark, archive).count() == 0
    jobs.archive_pages(pages, archive)
    day = pages.agg(F.min("extraction_date")).first()[0]
    jobs.archive_pages(pages.where(F.col("extraction_date") == day).limit(1), archive)
    back = jobs.read_archive(spark, archive)
    assert back.where(F.col("extraction_date") == day).count() == 1
    assert back.where(F.col("extraction_date") != day).exceptAll(pages.where(F.col("extraction_date") != day)).count() == 0
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        back.where((F.col("extraction_date") == day) & (F.col("kind") == "video")).explain("formatted")
    filters = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert filters and "extraction_date" in filters[0] and "kind" in filters[0]


def test_load_order_does_not_matter(spark, tmp_path):
    from .conftest import tables_dir

    root = tables_dir("sf0.01")
    landed = jobs.landed(spark, root, "videos")
    days = sorted(r[0] for r in landed.select("day").distinct().collect())
    groups = [days[i::3] for i in range(3)]
    results = []
    for order in ([0, 1, 2], [2, 0, 1, 2]):
        silver_dir = str(tmp_path / f"silver-{len(results)}")
        store.overwrite(jobs.history(spark, root, "videos"), f"{silver_dir}/videos", "extraction_date")
        for g in order:
            jobs.load_silver(spark, landed.where(F.col("day").isin(groups[g])), silver_dir, "videos")
        silver = store.read_layer(spark, f"{silver_dir}/videos", VIDEOS)
        results.append((sorted(map(repr, silver.collect())), sorted(map(repr, layers.gold_videos(silver).collect()))))
    assert results[0] == results[1]
    one_shot = jobs.silver_load_videos(spark, root)
    assert results[0][0] == sorted(map(repr, one_shot.collect()))
    assert results[0][1] == sorted(map(repr, jobs.gold_video_rows(spark, root).collect()))


def test_partition_rewrites_are_safe(spark, tmp_path):
    path, day = str(tmp_path / "table"), dt.date(2025, 5, 1)
    rows = spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=1))], "x int, d date")
    store.replace_partitions(rows, path, "d")
    stored = lambda: sorted(r.x for r in spark.read.schema(rows.schema).parquet(path).collect())
    # A day rewritten from itself keeps its rows.
    store.replace_partitions(spark.read.schema(rows.schema).parquet(path).where(F.col("d") == F.lit(day)), path, "d", [day])
    assert stored() == [1, 2]
    # A write that fails leaves the old day.
    with pytest.raises(Exception):
        store.replace_partitions(rows.withColumn("x", F.raise_error(F.lit("stop")).cast("int")), path, "d", [day])
    assert stored() == [1, 2]
    # A day that has no rows any more loses its old ones; one that never had any gets an empty partition.
    store.replace_partitions(rows.where("false"), path, "d", [day, dt.date(2025, 6, 1)])
    assert stored() == [2] and store.partition_values(spark, path, "d") == {"2025-05-01", "2025-05-02", "2025-06-01"}


def test_bootstrap_creates_an_absent_table(spark, tmp_path):
    rows = {r.table_name: r.rows for r in jobs.silver_bootstrap(spark, str(tmp_path)).collect()}
    assert rows == {"videos": 0, "channels": 0}
