"""Patterns learned from examples read the other pages as well as the written ones do."""

import collections

from mirante.operators import wrappers
from mirante.operators.records import parse_channels, parse_videos
from mirante.plans import relearn
from mirante.sources.tables import read_captures

from .conftest import tables_dir


def test_learned_patterns_read_other_pages(spark):
    folder = tables_dir("sf0.1")
    pages = read_captures(spark, folder)
    truth = {}
    for kind, parse in (("video", parse_videos), ("channel", parse_channels)):
        for r in parse(pages.where("capture_id % 2 != 0")).collect():
            truth |= {(r.capture_id, kind, f): None if r[f] is None else str(r[f]).lower() if isinstance(r[f], bool) else str(r[f]) for f in relearn.FORMS[kind]}
    got = {(r.capture_id, r.kind, r.field): r.value for r in relearn.pattern_relearn(spark, folder).collect()}
    assert set(got) == set(truth)
    tally = collections.defaultdict(lambda: [0, 0])
    for key, value in truth.items():
        seen = tally[key[1], key[2], value is None]
        seen[0] += got[key] == value
        seen[1] += 1
    shares = {k: (round(a / b, 3), b) for k, (a, b) in tally.items()}
    assert not {k: v for k, v in shares.items() if v[0] < 0.95}


def test_two_layouts_get_two_patterns_and_rare_fields_are_reported(spark):
    rows = []
    for i in range(60):  # made-up pages: the count moved to another element on a third of them
        old, new = f'<i>x</i><b class="n">{i}.000</b>', f'<p>count: {i}.000 items</p>'
        rows.append((i, "page", f"<html>{i * 7} {old if i % 3 else new}</html>", [("count", "grouped", str(i * 1000)), ("rare", "text", "r" if i < 3 else None)]))
    examples = spark.createDataFrame(rows, "id long, kind string, page string, values array<struct<field:string,form:string,value:string>>")
    patterns, missing = wrappers.learn_patterns(spark, examples)
    assert [(r.field, r.place) for r in patterns.orderBy("place").collect()] == [("count", 1), ("count", 2)]
    assert [(r.field, r.examples) for r in missing.collect()] == [("rare", 3)]
    other = spark.createDataFrame([(1, "page", '<b class="n">77.123</b>'), (2, "page", "<p>count: 5 items</p>"), (3, "page", "none 5")], "id long, kind string, page string")
    got = {r.id: r.value for r in wrappers.read_fields(other, patterns, {"page": {"count": "grouped"}}).collect()}
    assert got == {1: "77123", 2: "5", 3: None}
