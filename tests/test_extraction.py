"""Page parsing and the crawl joins, checked against hand-derived cases and against a brute-force
implementation in plain Python (``re`` module) over whole test tables."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from mirante.operators.markup import normalise_markup
from mirante.operators.records import parse_channels, parse_videos
from mirante.operators.trending import section_links, trending_section
from mirante.plans import extraction

from .conftest import tables_dir

NB = " "

VIDEO_CASES = [
    ("title", '<title>x</title><meta content="Pão &amp; café" name="title"/>', "Pão &amp; café"),
    ("title", '<title>x</title><meta name="title" content="Bolo">', "Bolo"),
    ("title", '<title>x</title> <meta content="Bolo" name="title"/>', None),
    ("channel_id", '"externalChannelId":"UC01",', "UC01"),
    ("channel_id", '<link itemprop="url" href="http://www.vidtube.example/@cozinha">', "cozinha"),
    ("channel_id", '<link href="http://www.vidtube.example/@cozinha"/>"externalChannelId":"UC01"', "UC01"),
    ("channel_link", '"externalChannelId":"UC01",', "http://www.vidtube.example/channel/UC01"),
    ("channel_link", '<link href="http://www.vidtube.example/@cozinha"/>', None),
    ("likes", '"Marcar como \\"Gostei\\" com mais 12.345 pessoas",', 12345),
    ("likes", '"Gostei" com mais 12 pessoas', None),
    ("views", '"views":{"simpleText":"3.000.000.000 visualizações"},', 3000000000),
    ("views", '"views":{"simpleText":"1 visualização"}', None),
    ("comments", '"Comentários"}]},"contextualInfo":{"runs":[{"text":"1,5' + NB + 'mil"}]},', 1500),
    ("comments", '"Comentários"}]},"contextualInfo":{"runs":[{"text":"987"}]}', 987),
    ("comments", '"Comentários"}]},"contextualInfo":{"runs":[{"text":"1.234"}]}', 1),
    ("comments", '"Comentários"}]},"contextualInfo":{"runs":[{"text":"muitos"}]}', None),
    ("duration", '{"a":1,"approxDurationMs":"212999"},', "00:03:32"),
    ("duration", '{"approxDurationMs":"61000","a":1}', "00:01:01"),
    ("duration", '{"a":1,"approxDurationMs":"90061000"}', "01:01:01"),
    ("duration", '{"a":1,"approxDurationMs":"1000","b":"c"}', "00:00:01"),
    ("date", '<meta content="2020-01-01" itemprop="datePublished"/>'
             '<meta content="2024-08-23T21:30:00-07:00" itemprop="uploadDate"/>', dt.date(2024, 8, 23)),
    ("date", '<meta itemprop="datePublished" content="2020-01-01">'
             '<meta itemprop="uploadDate" content="2024-08-23">', dt.date(2024, 8, 23)),
    ("thumb", '"thumbnails":[{"url":"https://img.vidtube.example/vi/abc-DEF_123/hqdefault.jpg"}],',
     "http://img.vidtube.example/vi/abc-DEF_123/maxresdefault.jpg"),
    ("thumb", '"thumbnails":[{"url":"https://img.vidtube.example/vi/short/hqdefault.jpg"}]', None),
    ("family_friend", '"isFamilySafe":true,', True),
    ("family_friend", '"isFamilySafe": FALSE,', False),
    ("family_friend", '"isFamilySafe":true},', None),
]

CHANNEL_CASES = [
    ("channel_id", '"iosAppArguments":"https://www.vidtube.example/channel/UC01",', "UC01"),
    ("channel_name", "<title>Cozinha - VidTube</title>", "Cozinha"),
    ("channel_name", "<title>12345678901234567890123456789012345678901 - VidTube</title>", None),
    ("channel_name", '<meta content="Canal Cozinha"/>', "Cozinha"),
    ("channel_name", '<meta content="Canal Cozinha" name="description"/>', 'Cozinha" name="description'),
    ("icon", '"width":88,"height":88},{"url":"https://img.example/i","width":176},', "https://img.example/i"),
    ("icon", '<meta property="og:title" content="x"><link rel="image_src" href="https://img.example/j">',
     "https://img.example/j"),
    ("banner", '"banner":{"thumbnails":[{"url":"https://img.example/b","width":1060}]},', "https://img.example/b"),
    ("banner", '"banner":{"imageBannerViewModel":{"image":{"sources":[{"url":"https://img.example/c"}]}}}',
     "https://img.example/c"),
    ("subscriptions", '"subscriberCountText":"1,5' + NB + 'mi de inscritos",', 1500000),
    ("subscriptions", '"simpleText":"100' + NB + 'mil inscritos"', 100000),
    ("subscriptions", '"subscriberCountText":"4,1' + NB + 'mi de inscritos"', 4099999),
    ("subscriptions", '"subscriberCountText":"2' + NB + 'bi de inscritos"', 2),
    ("videos", '"videosCountText":{"runs":[{"text":"1.234"}]},', 1234),
    ("videos", '"videoCountText":"2.345 vídeos"', 2345),
    ("videos", '"text":{"content":"56 vídeos"}', 56),
    ("videos", '"text":{"content":"1,2' + NB + 'mil vídeos"}', None),
    ("views", '"viewCountText":"9.876.543.210 visualizações",', 9876543210),
    ("date_creation", '"joinedDateText":{"content":"Inscreveu-se em 5 de mar. de 2012"},', dt.date(2012, 3, 5)),
    ("date_creation", '"joinedDateText":{"content":"Inscreveu-se em 25 de DEZ. de 2020"}', dt.date(2020, 12, 25)),
    ("date_creation", '"joinedDateText":{"content":"Inscreveu-se em 5 de maio de 2012"}', None),
    ("date_creation", '"joinedDateText":{"content":"Inscreveu-se em 31 de fev. de 2012"}', None),
    ("channel_location", '"country":"Brasil","country":"Portugal",', "Brasil"),
]


def _pages(spark, htmls, kind):
    rows = [(i, kind, h, dt.date(2025, 1, 1)) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "capture_id long, kind string, html string, extraction_date date")


@pytest.mark.parametrize("cases,parser,kind", [(VIDEO_CASES, parse_videos, "video"),
                                               (CHANNEL_CASES, parse_channels, "channel")])
def test_column_cases(spark, cases, parser, kind):
    out = {r.capture_id: r for r in parser(_pages(spark, [h for _, h, _ in cases], kind)).collect()}
    for i, (col, html, want) in enumerate(cases):
        assert out[i][col] == want, (col, html)


def test_page_matching_nothing_gives_null_row(spark):
    for parser, kind in ((parse_videos, "video"), (parse_channels, "channel")):
        row = parser(_pages(spark, ["<html></html>"], kind)).first().asDict()
        assert row.pop("capture_id") == 0 and row.pop("extraction_date") == dt.date(2025, 1, 1)
        assert set(row.values()) == {None}


TRENDING_CASES = [
    ('"url":"/watch?v=x" FEtrending "url":"/watch?v=a" FEtrending "url":"/watch?v=b" "url":"/watch?v=a" '
     'FEtrending "url":"/watch?v=y"', {"a", "b"}),
    ('FEtrending "url":"/watch?v=a" "url":"/watch?v=a&t=5" "url":"/shorts/c" FEtrending', {"a", "a&t=5"}),
    ('FEtrending "url":"/watch?v=a"\nFEtrending', set()),
    ('FEtrending x "url":"/watch?v=q"\rFEtrending', {"q"}),
]


def test_trending_cases(spark):
    df = spark.createDataFrame([(h,) for h, _ in TRENDING_CASES], "html string")
    got = df.select(F.array_distinct(F.coalesce(section_links(trending_section("html")),
                                                F.array().cast("array<string>"))).alias("links")).collect()
    prefix = "https://www.vidtube.example/watch?v="
    for row, (_, want) in zip(got, TRENDING_CASES):
        assert {u.removeprefix(prefix) for u in row.links} == want


def test_markup_normalise_is_idempotent(spark):
    html = ('<meta name="title" content="A"> <link rel="x" href="h" /> '
            '<META name="t" content="u"> <meta content="k" name="n"/>')
    df = spark.createDataFrame([(html,)], "html string")
    once = df.select(normalise_markup("html").alias("html"))
    twice = once.select(normalise_markup("html").alias("html"))
    assert once.first().html == ('<meta content="A" name="title"/> <link href="h" rel="x"/> '
                                 '<META name="t" content="u"> <meta content="k" name="n"/>')
    assert twice.first().html == once.first().html


# --- brute force over whole tables -----------------------------------------------------------

SITE = re.escape("www.vidtube.example")
IMG = re.escape("img.vidtube.example")
TAG = re.compile(r'<(meta|link) ((?:name|itemprop|property|rel)="[^"]*") ((?:content|href)="[^"]*")\s*/?>')


def py_normalise(html):
    return TAG.sub(r"<\1 \3 \2/>", html)


def first(html, *patterns):
    for p in patterns:
        m = re.search(p, html)
        if m:
            return m.group(1) or None
    return None


def py_int(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) and abs(int(s)) < 2 ** 63 else None


def py_compact(s):
    if s is None:
        return None
    parts = s.replace(NB, " ").replace(",", ".").split(" ") + [""]
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", parts[0]):
        return None
    value = float(parts[0]) * {"mil": 1000, "mi": 1000000}.get(parts[1], 1)
    return int(value) if math.isfinite(value) and abs(value) < 2 ** 63 else None


def py_date(s):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?", s or "", re.S)
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None
    except ValueError:
        return None


def py_video(html):
    h = py_normalise(html)
    ext = first(h, r'"externalChannelId":"([^"]{1,50})"')
    ms = py_int(first(h, r',"approxDurationMs":"(.{1,30}?)"}'))
    if ms is None:
        ms = py_int(first(h, r'"approxDurationMs":"(\d+?)"'))
    thumb = first(h, r'"thumbnails":\[{"url":"https://' + IMG + r'/vi/([\w-]{11})/hqdefault\.jpg')
    fam = first(h, r'"isFamilySafe":\s*([^,]+)')
    secs = (ms % 86400000) // 1000 if ms is not None else None
    likes = first(h, r'\\"Gostei\\" com mais (.*?) pessoas')
    views = first(h, r'"views":{"simpleText":"(.{1,50}?) visualizações')
    return {
        "title": first(h, r'</title><meta content="(.*?)"'),
        "channel_id": ext or first(h, r'<link href="http://' + SITE + r'/@(.{1,30}?)"'),
        "channel_link": "http://www.vidtube.example/channel/" + ext if ext else None,
        "likes": py_int(likes.replace(".", "")) if likes else None,
        "views": py_int(views.replace(".", "")) if views else None,
        "comments": py_compact(first(h, r'Comentários"}]},"contextualInfo":{"runs":\[{"text":"(.{1,20}?)"')),
        "duration": f"{secs // 3600:02d}:{secs % 3600 // 60:02d}:{secs % 60:02d}" if secs is not None else None,
        "date": py_date(first(h, r'itemprop="datePublished"/><meta content="(.{1,30}?)"')),
        "thumb": f"http://img.vidtube.example/vi/{thumb}/maxresdefault.jpg" if thumb else None,
        "family_friend": {"true": True, "false": False}.get(fam.lower()) if fam else None,
    }


MONTHS = ["jan.", "fev.", "mar.", "abr.", "mai.", "jun.", "jul.", "ago.", "set.", "out.", "nov.", "dez."]


def py_channel(html):
    h = py_normalise(html)
    joined = first(h, r'"joinedDateText":{"content":"Inscreveu-se em (.{1,30}?)"')
    created = None
    if joined:
        m = re.match(r"(\d{1,2}) de (\w{3}\.) de (\d{4})", joined)
        if m and m.group(2).lower() in MONTHS:
            created = py_date(f"{m.group(3)}-{MONTHS.index(m.group(2).lower()) + 1}-{m.group(1)}")
    videos = first(h, r'"videosCountText":{"runs":\[{"text":"([\d,. ]{1,20})"', r'"videoCountText":"([\d,.]+) vídeos"',
                   r'"text":{"content":"([\d,.]+) vídeos"')
    views = first(h, r'"viewCountText":"(.{1,30}?) visualizações')
    return {
        "channel_id": first(h, r'"iosAppArguments":"https://' + SITE + r'/channel/(.{1,30}?)"'),
        "channel_name": first(h, r"<title>(.{1,40}?) - VidTube", r'<meta content="Canal (.{1,40})"'),
        "icon": first(h, r'"width":88,"height":88},{"url":"(https://.+?)",',
                      r'property="og:title"/><link href="(https://.+?)"'),
        "banner": first(h, r'"banner":{"thumbnails":\[{"url":"(https://.+?)","',
                        r'"banner":{"imageBannerViewModel":{"image":{"sources":\[{"url":"(https://[^"]+?)"'),
        "subscriptions": py_compact(first(h, r'"subscriberCountText":"(.{1,20}?) inscritos',
                                          r'"simpleText":"(.{1,20}?) inscritos')),
        "videos": py_int(videos.replace(".", "")) if videos else None,
        "views": py_int(views.replace(".", "")) if views else None,
        "date_creation": created,
        "channel_location": first(h, r'"country":"(.{1,30}?)"'),
    }


def captures(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{tables_dir(folder)}/page_captures.parquet").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_brute_force(spark, folder):
    rows = captures(spark, folder)
    for job, kind, parse in ((extraction.video_records, "video", py_video),
                             (extraction.channel_records, "channel", py_channel)):
        got = {r.capture_id: r.asDict() for r in job(spark, tables_dir(folder)).collect()}
        want = {r["capture_id"]: {**parse(r["html"]), "extraction_date": r["extraction_date"]}
                for r in rows if r["kind"] == kind and r["html"] is not None}
        assert got.keys() == want.keys()
        for cid, w in want.items():
            g = dict(got[cid])
            g.pop("capture_id")
            assert g == w, cid


def py_picks(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault((r["url"], r["extraction_date"]), []).append(r)
    picks = {}
    for key, group in by_key.items():
        usable = [r for r in group if r["html"] is not None]
        if usable:
            picks[key] = max(usable, key=lambda r: (r["fetched_at"], r["capture_id"]))
    return picks


def py_frontier(rows):
    frontier = set()
    for (url, day), r in py_picks([r for r in rows if r["kind"] == "trending"]).items():
        m = re.search(r"FEtrending.*FEtrending", py_normalise(r["html"]))
        if m:
            for code in re.findall(r'"url":"/watch\?v=([^"]*)"', m.group(0)):
                frontier.add(("https://www.vidtube.example/watch?v=" + code, day))
    return frontier


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_matches_brute_force(spark, folder):
    rows = captures(spark, folder)
    root = tables_dir(folder)
    frontier = py_frontier(rows)
    assert {(r.url, r.extraction_date) for r in extraction.trending_urls(spark, root).collect()} == frontier

    picks = py_picks(rows)
    videos = {(u, d): {**py_video(picks[(u, d)]["html"]), "extraction_date": d}
              for (u, d) in frontier if (u, d) in picks and picks[(u, d)]["kind"] == "video"}
    got = {(r.url, r.extraction_date): r.asDict() for r in extraction.trending_videos(spark, root).collect()}
    assert got.keys() == videos.keys()
    for key, v in videos.items():
        g = dict(got[key])
        g.pop("url")
        assert g == v

    about = {(v["channel_link"] + "/about", d) for (u, d), v in videos.items() if v["channel_link"]}
    got_frontier = {(r.url, r.extraction_date) for r in extraction.channel_frontier(spark, root).collect()}
    assert got_frontier == about
    channels = {(u, d): {**py_channel(picks[(u, d)]["html"]), "extraction_date": d}
                for (u, d) in about if (u, d) in picks and picks[(u, d)]["kind"] == "channel"}
    got = {(r.url, r.extraction_date): r.asDict() for r in extraction.trending_channels(spark, root).collect()}
    assert got.keys() == channels.keys()
    for key, c in channels.items():
        g = dict(got[key])
        g.pop("url")
        assert g == c


def test_markup_and_sections_match_brute_force(spark):
    root = tables_dir("sf0.01")
    rows = {r["capture_id"]: r for r in captures(spark, "sf0.01")}
    for r in extraction.markup_normalise(spark, root).collect():
        assert r.html == py_normalise(rows[r.capture_id]["html"])
    for r in extraction.trending_section(spark, root).collect():
        m = re.search(r"FEtrending.*FEtrending", py_normalise(rows[r.capture_id]["html"]))
        assert r.section == (m.group(0) if m else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frontier_coverage_matches_brute_force(spark, folder):
    from mirante.plans import reports

    rows = captures(spark, folder)
    frontier = py_frontier(rows)
    picks = py_picks(rows)
    video_pick = {k: v for k, v in picks.items() if v["kind"] == "video"}
    channel_pick = {k for k, v in picks.items() if v["kind"] == "channel"}
    about = set()
    for (url, day) in frontier:
        if (url, day) in video_pick:
            link = py_video(video_pick[(url, day)]["html"])["channel_link"]
            if link:
                about.add((link + "/about", day))
    want = {}
    for kind, urls, have in (("video", frontier, video_pick.keys()), ("channel", about, channel_pick)):
        for url, day in urls:
            total, missing = want.get((day, kind), (0, 0))
            want[(day, kind)] = (total + 1, missing + ((url, day) not in have))
    got = {(r.extraction_date, r.kind): (r.frontier_urls, r.missing_urls)
           for r in reports.frontier_coverage(spark, tables_dir(folder)).collect()}
    assert got == want
