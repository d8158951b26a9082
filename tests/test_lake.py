"""Every layer written to one store and read back; the gold preview."""

from mirante.operators.layers import gold_channels, gold_videos
from mirante.plans import extraction, lake, layers
from mirante.schemas import TABLES, column_names
from mirante.sources.tables import read_captures

from .conftest import tables_dir


def same(a, b):
    columns = sorted(b.columns)
    a, b = a.select(*columns), b.select(*columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_layer_round_trips_through_the_store(spark, tmp_path):
    folder, root = tables_dir("sf0.001"), str(tmp_path / "store")
    spark.conf.set("mirante.store.root", root)
    try:
        report = {(r.layer, r.table_name): (r.rows, r.checksum) for r in lake.object_store_io(spark, folder).collect()}
        preview = layers.gold_preview(spark, folder).collect()
    finally:
        spark.conf.unset("mirante.store.root")
    stored = lake.stored_layers(spark, root)
    assert same(stored["pages", "captures"], read_captures(spark, folder))
    for table, crawl in (("videos", extraction.trending_videos), ("channels", extraction.trending_channels)):
        rows = crawl(spark, folder)
        assert same(stored["extract", table], rows)
        rows = rows.select(*column_names(TABLES[table]))
        assert same(stored["bronze", table].drop("day"), rows.select(*[rows[c].cast("string") for c in rows.columns]))
        assert same(stored["silver", table], rows)
        gold = gold_videos(rows) if table == "videos" else gold_channels(rows)
        assert same(stored["gold", table], gold) and same(stored["csv", table], gold)
        assert report["gold", table] == report["csv", table] and report["silver", table][0] == rows.count() > 0
    published = [tuple(r) for r in stored["gold", "videos"].collect()]
    assert len(preview) == min(20, len(published)) and all(tuple(r) in published for r in preview)


def test_preview_rows_are_distinct_gold_rows(spark):
    for folder in ("sf0.01", "odd"):
        gold = layers.gold_video_rows(spark, tables_dir(folder))
        for n in (20, 10**6):
            rows = layers.gold_preview(spark, tables_dir(folder), n)
            assert rows.columns == gold.columns and rows.count() == min(n, gold.count()) and rows.exceptAll(gold).isEmpty()
