"""Column functions against an independent Python implementation, on generated text."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from mirante.functions.conform import conform_value
from mirante.functions.ids import title_terms, video_id
from mirante.functions.text import clock_from_ms, compact_number, pt_date

NB = " "

pieces = st.sampled_from(["", " ", "  ", "+", "-", "0", "7", "12", "2012", "9223372036854775807",
                          "9223372036854775808", "-9223372036854775808", ".", ",", "1.234", "N/D", "T", "t",
                          "yes", "NO", "y", "1", "false", "True", "2025-05-01", "2012-3-5", "2012-02-31",
                          "2012-13-01", "T10:00", " x", "\n", "\t", "é", "٣", NB])
texts = st.one_of(st.none(), st.lists(pieces, max_size=4).map("".join), st.text(max_size=12))


def py_trim(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def py_bigint(v):
    v = py_trim(v)
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -2 ** 63 <= n < 2 ** 63 else None


def py_date(v):
    v = py_trim(v)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?", v or "", re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def py_bool(v):
    v = py_trim(v)
    if v is None:
        return None
    low = v.lower()
    return True if low in ("true", "t", "yes", "y", "1") else False if low in ("false", "f", "no", "n", "0") else None


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_conform_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(
        conform_value("v", StringType()).alias("s"), conform_value("v", LongType()).alias("i"),
        conform_value("v", DateType()).alias("d"), conform_value("v", BooleanType()).alias("b"),
    ).collect()
    for v, row in zip(values, out):
        assert (row.s, row.i, row.d, row.b) == (py_trim(v), py_bigint(v), py_date(v), py_bool(v)), repr(v)


def py_compact(v):
    parts = v.replace(NB, " ").replace(",", ".").split(" ") + [""]
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", parts[0]):
        return None
    value = float(parts[0]) * {"mil": 1000, "mi": 1000000}.get(parts[1], 1)
    return int(value) if math.isfinite(value) and abs(value) < 2 ** 63 else None


def test_compact_numbers(spark):
    cases = ["1,5" + NB + "mil", "4,1" + NB + "mi de", "2" + NB + "bi de", "1.234", "987", "muitos", "",
             "1e3 mil", "1,5  mil", "-2 mil", ".5 mi", "1e400", "1,5" + NB + "MIL", " 12"]
    got = spark.createDataFrame([(c,) for c in cases], "v string").select(compact_number("v").alias("n")).collect()
    assert [r.n for r in got] == [py_compact(c) for c in cases]


def test_clock_and_dates(spark):
    rows = spark.createDataFrame([(212999, "5 de mar. de 2012"), (90061000, "31 de DEZ. de 1999 x"),
                                  (-1500, "5 de maio de 2012"), (0, "29 de fev. de 2023")], "ms long, d string")
    got = rows.select(clock_from_ms("ms").alias("c"), pt_date("d").alias("d")).collect()
    assert [r.c for r in got] == ["00:03:32", "01:01:01", "23:59:58", "00:00:00"]
    assert [r.d for r in got] == [dt.date(2012, 3, 5), dt.date(1999, 12, 31), None, None]


def test_video_id_and_terms(spark):
    rows = spark.createDataFrame([
        ("http://img.vidtube.example/vi/abc-DEF_123/maxresdefault.jpg", "Pão &amp; CAFÉ, já! &#39;x&#39; &lt;b&gt;"),
        ("http://img.vidtube.example/vi/short", "ação e acao 2025"),
        (None, None),
    ], "thumb string, title string")
    got = rows.select(video_id("thumb").alias("v"), F.array_sort(title_terms("title")).alias("t")).collect()
    assert [r.v for r in got] == ["abc-DEF_123", None, None]
    assert got[0].t == ["café", "pão"]
    assert got[1].t == sorted(["ação", "acao", "2025"])
    assert got[2].t is None


TAG = re.compile(r'<(meta|link) ((?:name|itemprop|property|rel)="[^"]*") ((?:content|href)="[^"]*")\s*/?>')
fragments = st.sampled_from([
    '<meta name="title" content="A &amp; B">', '<meta content="x" name="title"/>', '<link rel="x" href="h" />',
    '<link itemprop="url" href="http://www.vidtube.example/@h">', '<META name="t" content="u">',
    '<meta  name="a" content="b">', '<meta name="a" content="b"\n/>', '<meta property="og:title" content="">',
    '<meta charset="utf-8">', "text ", "\n", " ", '"q"', "<p>", '<meta name="a" content="b" >',
])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(fragments, max_size=8).map("".join), min_size=1, max_size=20))
def test_markup_normalise_matches_python(spark, pages):
    from mirante.operators.markup import normalise_markup

    df = spark.createDataFrame([(p,) for p in pages], "html string")
    once = df.select(normalise_markup("html").alias("h"))
    twice = once.select(normalise_markup("h").alias("h"))
    for page, a, b in zip(pages, once.collect(), twice.collect()):
        assert a.h == TAG.sub(r"<\1 \3 \2/>", page) == b.h
