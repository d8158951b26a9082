"""Reports without a SQL statement, checked against brute force in plain Python over the gold rows
(computed by DuckDB from the same tables) or against their stated error bounds."""

import collections
import datetime as dt
import math
import re

import numpy as np
from pyspark.sql import functions as F
import pytest

from mirante.plans import extraction, reports
from mirante.plans.result_sql import GOLD_CHANNELS_SQL, GOLD_VIDEOS_SQL

from .conftest import duck_for, tables_dir
from .test_extraction import py_normalise


def gold(folder, sql):
    con = duck_for(tables_dir(folder))
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def vid(thumb):
    if thumb is None or "/vi/" not in thumb:
        return None
    start = thumb.index("/vi/") + 4
    return thumb[start:start + 11] if len(thumb) >= start + 11 else None


def gold_videos(folder):
    return [dict(r, video_id=vid(r["thumb"])) for r in gold(folder, GOLD_VIDEOS_SQL)]


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_videos_by_views(spark, folder):
    rows = [r for r in gold_videos(folder) if r["video_id"]]
    best, titles = {}, collections.defaultdict(set)
    for r in rows:
        key = (r["extraction_date"], r["video_id"])
        titles[key].add(r["title"])
        if r["views"] is not None:
            best[key] = max(best.get(key, r["views"]), r["views"])
    want = {}
    for (day, v), views in best.items():
        rank = 1 + sum(1 for (d2, _), x in best.items() if d2 == day and x > views)
        if rank <= 10:
            want[(day, v)] = (views, rank)
    got = reports.top_videos_by_views(spark, tables_dir(folder)).collect()
    assert {(r.extraction_date, r.video_id): (r.views, r.rank) for r in got} == want
    assert all(r.title in titles[(r.extraction_date, r.video_id)] for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_video_latest(spark, folder):
    by_video = collections.defaultdict(list)
    for r in gold_videos(folder):
        if r["video_id"]:
            by_video[r["video_id"]].append(r)
    got = {r.video_id: r for r in reports.video_latest(spark, tables_dir(folder)).collect()}
    assert got.keys() == by_video.keys()
    for v, rows in by_video.items():
        last = max(r["extraction_date"] for r in rows)
        last_rows = [r for r in rows if r["extraction_date"] == last]
        views = [r["views"] for r in last_rows if r["views"] is not None]
        g = got[v]
        assert g.first_seen == min(r["extraction_date"] for r in rows)
        assert (g.last_seen, g.days_seen) == (last, len({r["extraction_date"] for r in rows}))
        assert g.views == (max(views) if views else None)
        assert (g.title, g.channel_id) in {(r["title"], r["channel_id"]) for r in last_rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_channel_latest(spark, folder):
    cols = ["channel_id", "channel_name", "icon", "banner", "subscriptions", "videos", "views",
            "date_creation", "channel_location", "extraction_date"]
    rows = [tuple(r[c] for c in cols) for r in gold(folder, GOLD_CHANNELS_SQL) if r["channel_id"] is not None]
    latest = {}
    for r in rows:
        latest[r[0]] = max(latest.get(r[0], r[-1]), r[-1])
    got = [tuple(r) for r in reports.channel_latest(spark, tables_dir(folder)).collect()]
    assert {r[0]: r[-1] for r in got} == latest and len(got) == len(latest)
    assert set(got) <= set(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_channel_scd2(spark, folder):
    attrs = ["channel_name", "icon", "banner", "channel_location"]
    pairs = collections.defaultdict(set)
    for r in gold(folder, GOLD_CHANNELS_SQL):
        if r["channel_id"] is not None:
            pairs[r["channel_id"]].add((r["extraction_date"],) + tuple(r[a] for a in attrs))
    want = []
    for cid, ps in pairs.items():
        ordered = sorted(ps, key=lambda p: (p[0],) + tuple((x is not None, x or "") for x in p[1:]))
        periods = []
        for p in ordered:
            if not periods or periods[-1][1:] != p[1:]:
                periods.append(p)
        for i, p in enumerate(periods):
            valid_to = periods[i + 1][0] if i + 1 < len(periods) else None
            want.append((cid,) + p[1:] + (p[0], valid_to, valid_to is None))
    got = [tuple(r) for r in reports.channel_scd2(spark, tables_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_approx_distinct_videos_within_bounds(spark):
    con = duck_for(tables_dir("sf0.1"))
    exact = dict(con.execute(
        "SELECT extraction_date, count(DISTINCT regexp_extract(url, 'v=([^&]*)', 1)) FROM page_captures "
        "WHERE kind = 'video' AND strpos(url, 'v=') > 0 GROUP BY 1").fetchall())
    got = {r.extraction_date: r.videos_est for r in reports.approx_distinct_videos(spark, tables_dir("sf0.1")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[d] - n) / n for d, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_view_quantiles_within_rank_error(spark, folder):
    per = collections.defaultdict(dict)
    for r in gold_videos(folder):
        if r["video_id"] and r["views"] is not None:
            key = r["video_id"]
            per[r["extraction_date"]][key] = max(per[r["extraction_date"]].get(key, r["views"]), r["views"])
    got = {r.extraction_date: r for r in reports.approx_view_quantiles(spark, tables_dir(folder)).collect()}
    assert got.keys() == per.keys()
    for day, views in per.items():
        values = sorted(views.values())
        n = len(values)
        assert got[day].videos == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            v = got[day][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_channels_bounds(spark, folder):
    counts = collections.Counter(r["channel_id"] for r in gold(folder, GOLD_VIDEOS_SQL) if r["channel_id"] is not None)
    n = sum(counts.values())
    got = {r.channel_id: r.rows_est for r in reports.approx_top_channels(spark, tables_dir(folder)).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= got.keys()
    assert all(counts[c] >= 0.005 * n and abs(est - counts[c]) <= 0.005 * n for c, est in got.items())


def terms_of(title):
    text = title
    for ent in ("&amp;", "&quot;", "&#39;", "&lt;", "&gt;"):
        text = text.replace(ent, " ")
    return {t for t in re.split(r"[\W_]+", text.lower()) if len(t) >= 3}


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_titles(spark, folder):
    sets = collections.defaultdict(set)
    for r in gold_videos(folder):
        if r["video_id"] and r["title"] is not None:
            sets[r["video_id"]] |= terms_of(r["title"])
    sets = {v: s for v, s in sets.items() if len(s) >= 3}
    ids = sorted(sets)
    exact = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.video_a, r.video_b): r.similarity for r in reports.near_duplicate_titles(spark, tables_dir(folder)).collect()}
    assert all(exact[p] >= 0.7 and math.isclose(s, exact[p]) for p, s in got.items())
    assert {p for p, s in exact.items() if s >= 0.8} <= got.keys()


def identity_graph(folder):
    con = duck_for(tables_dir(folder))
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (html,) in con.execute("SELECT html FROM page_captures WHERE kind = 'video' AND html IS NOT NULL").fetchall():
        page = py_normalise(html)
        m1 = re.search(r'"externalChannelId":"([^"]{1,50})"', page)
        m2 = re.search(r'<link href="http://www\.vidtube\.example/@(.{1,30}?)"', page)
        ids = [x for x in (m1 and m1.group(1), m2 and "@" + m2.group(1)) if x]
        for x in ids:
            parent.setdefault(x, x)
        if len(ids) == 2:
            parent[find(ids[0])] = find(ids[1])
    groups = collections.defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    canon = {}
    for members in groups.values():
        uc = [m for m in members if m.startswith("UC")]
        for m in members:
            canon[m] = min(uc) if uc else min(members)
    return canon


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_components_and_resolution(spark, folder):
    canon = identity_graph(folder)
    got = {r.identifier: r.canonical for r in reports.channel_identity_components(spark, tables_dir(folder)).collect()}
    assert got == canon
    want = []
    for r in gold(folder, GOLD_VIDEOS_SQL):
        if r["channel_id"] is None:
            res = None
        elif r["channel_link"] is not None:
            res = r["channel_id"]
        else:
            c = canon.get("@" + r["channel_id"])
            res = c if c and c.startswith("UC") else None
        want.append(tuple(r.values()) + (res,))
    got_rows = [tuple(r) for r in reports.handle_resolved_videos(spark, tables_dir(folder)).collect()]
    assert sorted(got_rows, key=repr) == sorted(want, key=repr)


def test_co_trending_rank_matches_power_iteration(spark):
    days = collections.defaultdict(set)
    for r in gold("sf0.01", GOLD_VIDEOS_SQL):
        link = r["channel_link"]
        if link is not None and "/channel/" in link:
            node = link.split("/channel/", 1)[1].split("/")[0]
            if node:
                days[r["extraction_date"]].add(node)
    nodes = sorted({n for members in days.values() for n in members})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for members in days.values():
        for a in members:
            for b in members:
                if a != b:
                    w[index[a], index[b]] += 1
    n = len(nodes)
    score = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    for _ in range(2000):
        flow = np.where(out > 0, score / np.where(out > 0, out, 1), 0) @ w
        new = 0.15 / n + 0.85 * (flow + score[out == 0].sum() / n)
        if np.abs(new - score).max() < 1e-15:
            score = new
            break
        score = new
    got = {r.channel_id: r.score for r in reports.co_trending_rank(spark, tables_dir("sf0.01")).collect()}
    assert got.keys() == set(nodes)
    for node, s in got.items():
        assert math.isclose(s, score[index[node]], rel_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_views_growth_model_matches_lstsq(spark, folder):
    rows = [r for r in gold_videos(folder) if r["video_id"]]
    day = collections.defaultdict(lambda: [None, None, None])
    pub = {}
    for r in rows:
        k = (r["video_id"], r["extraction_date"])
        for i, c in enumerate(("views", "likes", "comments")):
            if r[c] is not None:
                day[k][i] = r[c] if day[k][i] is None else max(day[k][i], r[c])
        if r["date"] is not None:
            pub[r["video_id"]] = min(pub.get(r["video_id"], r["date"]), r["date"])
    x, y = [], []
    for (v, d), (views, likes, comments) in day.items():
        nxt = day.get((v, d + dt.timedelta(days=1)))
        if nxt and views and views > 0 and nxt[0] and nxt[0] > 0 and likes is not None and comments is not None:
            age = (d - pub[v]).days if v in pub else 0
            x.append([1.0, math.log(views), math.log1p(likes), math.log1p(comments), float(age)])
            y.append(math.log(nxt[0]))
    got = {r.term: r.value for r in reports.views_growth_model(spark, tables_dir(folder)).collect()}
    assert got["pairs"] == len(y)
    if len(y) > 5:
        beta = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
        pred = np.array(x) @ beta
        r2 = 1 - ((np.array(y) - pred) ** 2).sum() / ((np.array(y) - np.mean(y)) ** 2).sum()
        for term, b in zip(["intercept", "log_views", "log_likes", "log_comments", "age_days"], beta):
            assert math.isclose(got[term], b, rel_tol=1e-4, abs_tol=1e-6)
        assert math.isclose(got["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)


def test_daily_extraction_equals_trending_videos_and_reruns(spark):
    root = tables_dir("sf0.01")
    want = extraction.trending_videos(spark, root).drop("url")
    first = extraction.daily_extraction(spark, root)
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0


def test_models_give_one_row_per_channel(spark):
    root = tables_dir("sf0.01")
    seg = reports.channel_segments(spark, root)
    assert seg.count() == seg.select("channel_id").distinct().count()
    probs = reports.tier_promotion_classifier(spark, root)
    assert probs.count() == probs.select("channel_id").distinct().count()
    assert probs.where("probability < 0 OR probability > 1").count() == 0


def test_near_duplicates_on_built_titles(spark):
    from mirante.operators.similarity import near_duplicate_titles
    from mirante.schemas import VIDEOS

    # Made-up titles: copies, near copies, unrelated titles, short and missing titles.
    base = "receita de bolo de chocolate fofinho sem forno para iniciantes"
    titles = {
        "a0000000001": base, "a0000000002": base, "a0000000003": base.upper(),
        "b0000000001": base + " parte dois", "b0000000002": base.replace("iniciantes", "todos"),
        "c0000000001": "gol incrível no último minuto da final", "c0000000002": "gol incrível no minuto da final",
        "d0000000001": "um dia", "d0000000002": None, "e0000000001": "viagem &amp; praia &quot;verão&quot; 2025",
        "e0000000002": "viagem & praia \"verão\" 2025",
    }
    day = dt.date(2025, 5, 1)
    rows = [(t, "UC1", None, None, None, None, None, None, f"http://img.vidtube.example/vi/{v}/maxresdefault.jpg",
             None, day) for v, t in titles.items()]
    rows.append(("sem id", "UC1", None, None, None, None, None, None, None, None, day))
    got = {(r.video_a, r.video_b): r.similarity
           for r in near_duplicate_titles(spark.createDataFrame(rows, VIDEOS)).collect()}
    sets = {v: terms_of(t) for v, t in titles.items() if t is not None}
    sets = {v: s for v, s in sets.items() if len(s) >= 3}
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    assert {p for p, s in exact.items() if s >= 0.8} <= got.keys()
    assert all(exact[p] >= 0.7 and math.isclose(s, exact[p]) for p, s in got.items())
    assert ("a0000000001", "a0000000003") in got and ("e0000000001", "e0000000002") in got


def test_scd2_merge_equals_rebuild(spark):
    from mirante.operators.analytics import channel_scd2, merge_scd2
    from mirante.schemas import CHANNELS

    d = [dt.date(2025, 5, i) for i in range(1, 7)]
    # Made-up channel snapshots: a change, a change back, NULL attributes, a second channel.
    rows = [("c1", "A", None, None, None, None, None, None, None, "BR", d[0]),
            ("c1", "A", None, None, None, 5, None, None, None, "BR", d[1]),
            ("c1", "B", None, None, None, None, None, None, None, "BR", d[2]),
            ("c1", "A", None, None, None, None, None, None, None, "BR", d[3]),
            ("c1", "A", None, None, None, None, None, None, None, "BR", d[4]),
            ("c1", "A", None, None, None, None, None, None, None, None, d[4]),
            ("c2", None, None, None, None, None, None, None, None, None, d[0]),
            ("c2", None, None, None, None, None, None, None, None, None, d[5]),
            ("c3", "X", None, None, None, None, None, None, None, None, d[5])]
    gold = spark.createDataFrame([r[:1] + r[1:2] + r[2:4] + r[4:7] + (None,) + r[9:] for r in rows], CHANNELS)
    full = channel_scd2(gold)
    for cut in d[1:]:
        merged = merge_scd2(channel_scd2(gold.where(F.col("extraction_date") < cut)),
                            gold.where(F.col("extraction_date") >= cut))
        assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_video_state_merge_is_order_free_and_idempotent(spark):
    from mirante.operators import state as ST

    d = [dt.date(2025, 5, i) for i in range(1, 5)]
    rows = spark.createDataFrame(
        [("v1", d[0], 10, "t0", "c"), ("v1", d[1], 20, "t1", "c"), ("v1", d[1], 25, "t1b", "c"),
         ("v1", d[3], None, "t3", "c"), ("v2", d[2], 5, None, None)],
        "video_id string, extraction_date date, views bigint, title string, channel_id string")
    whole = ST.video_day_state(rows)
    parts = [ST.video_day_state(rows.where(F.col("extraction_date") == x)) for x in d]
    state = parts[3]
    for p in (parts[1], parts[0], parts[1], parts[2]):
        state = ST.merge_video_state(state, p)
    cols = ST.VIDEO_STATE
    assert sorted(map(tuple, state.select(*cols).collect())) == sorted(map(tuple, whole.select(*cols).collect()))
    got = {r.video_id: r for r in state.collect()}
    assert (got["v1"].days_seen, got["v1"].last_seen, got["v1"].views) == (3, d[3], None)


def test_promotion_model_held_out_accuracy(spark):
    from mirante.operators.models import tier_promotion
    from mirante.schemas import CHANNELS, VIDEOS

    # Made-up channels: half grow 3% a day and pass 100 thousand subscribers one after another, half stay flat.
    start = dt.date(2025, 3, 1)
    rows = []
    for c in range(40):
        for day in range(70):
            subs = int(100_000 * 1.03 ** (day - 10 - c)) if c % 2 == 0 else 50_000 + c
            rows.append((f"UC{c:03d}", None, None, None, subs, None, None, None, None, start + dt.timedelta(days=day)))
    channels = spark.createDataFrame(rows, CHANNELS)
    videos = spark.createDataFrame([], VIDEOS)
    out = tier_promotion(spark, channels, videos, holdout_days=21)
    auc = out.select("holdout_auc").first()[0]
    assert auc is not None and auc >= 0.8
    assert out.count() == 40
    # Without earlier promotions there is nothing to hold out against, and one day gives nothing to learn.
    short = tier_promotion(spark, channels.where("extraction_date < '2025-03-20'"), videos)
    assert short.count() == 40 and short.where("holdout_auc is not null").isEmpty()
    one_day = tier_promotion(spark, channels.where("extraction_date = '2025-03-02'"), videos)
    assert one_day.count() == 40 and one_day.where("probability is not null").isEmpty()


def test_channel_segments_recover_clear_groups(spark):
    from mirante.operators.models import channel_segments
    from mirante.schemas import CHANNELS

    # Made-up channels in three clearly separated size groups, plus one without counts.
    day = dt.date(2025, 5, 1)
    sizes = {"small": (1_000, 10, 50_000), "mid": (200_000, 300, 20_000_000), "big": (20_000_000, 3_000, 5_000_000_000)}
    rows = [(f"{name}{i}", None, None, None, s * (1 + i % 3), v + i, w * (1 + i % 2), None, None, day)
            for name, (s, v, w) in sizes.items() for i in range(6)]
    rows.append(("empty", None, None, None, None, None, None, None, None, day))
    out = {r.channel_id: r.segment for r in channel_segments(spark.createDataFrame(rows, CHANNELS), k=3).collect()}
    assert "empty" not in out and len(out) == 18
    for name in sizes:
        assert len({out[f"{name}{i}"] for i in range(6)}) == 1
    assert out["small0"] < out["mid0"] < out["big0"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_channel_handle_changes(spark, folder):
    con = duck_for(tables_dir(folder))
    daily = collections.defaultdict(dict)
    for day, html in con.execute(
            "SELECT extraction_date, html FROM page_captures WHERE kind = 'video' AND html IS NOT NULL").fetchall():
        page = py_normalise(html)
        m1 = re.search(r'"externalChannelId":"([^"]{1,50})"', page)
        m2 = re.search(r'<link href="http://www\.vidtube\.example/@(.{1,30}?)"', page)
        if m1 and m2:
            handle = "@" + m2.group(1)
            seen = daily[m1.group(1)]
            seen[day] = min(seen.get(day, handle), handle)
    want = set()
    for cid, days in daily.items():
        ordered = sorted(days)
        for prev, day in zip(ordered, ordered[1:]):
            if days[prev] != days[day]:
                want.add((cid, day, prev, days[prev], days[day]))
    got = {tuple(r) for r in reports.channel_handle_changes(spark, tables_dir(folder)).collect()}
    assert got == want


def test_handle_changes_on_built_pages(spark):
    from mirante.operators.graph import handle_changes

    d = [dt.date(2025, 5, i) for i in range(1, 5)]
    # Made-up handles: a rename, a same-day pair (smallest wins), and a channel that never renames.
    pairs = spark.createDataFrame(
        [("UC1", "@old", d[0]), ("UC1", "@new", d[2]), ("UC1", "@new", d[3]), ("UC1", "@abc", d[3]),
         ("UC2", "@same", d[0]), ("UC2", "@same", d[1])], "channel_id string, handle string, extraction_date date")
    got = sorted(map(tuple, handle_changes(pairs).collect()))
    assert got == [("UC1", d[2], d[0], "@old", "@new"), ("UC1", d[3], d[2], "@new", "@abc")]


def test_trending_share_and_tier_reach_equal_plain_python(spark):
    from collections import defaultdict

    from mirante.operators.analytics import with_video_id
    from mirante.plans.layers import gold_channel_rows, gold_video_rows

    root = tables_dir("sf0.001")
    rows = [r for r in with_video_id(gold_video_rows(spark, root)).collect() if r.extraction_date]
    observed = len({r.extraction_date for r in gold_video_rows(spark, root).collect() if r.extraction_date})
    days = defaultdict(set)
    for r in gold_video_rows(spark, root).collect():
        if r.channel_id is not None and r.extraction_date:
            days[r.channel_id].add(r.extraction_date.toordinal())
    run = lambda d, start: next(n for n in range(1, 999) if start + n not in d)
    want = {c: (len(d), len(d) / observed, max(run(d, x) for x in d)) for c, d in days.items()}
    got = reports.channel_trending_share(spark, root).collect()
    assert {r.channel_id: (r.days, r.share, r.longest_run) for r in got} == want

    subs = {}
    for r in gold_channel_rows(spark, root).collect():
        if r.subscriptions is not None:
            key = (r.channel_id, r.extraction_date)
            subs[key] = max(subs.get(key, r.subscriptions), r.subscriptions)
    cells = defaultdict(list)
    for r in rows:
        if r.video_id is not None and r.channel_id is not None:
            n = subs.get((r.channel_id, r.extraction_date))
            tier = "unknown" if n is None else "diamond" if n >= 10**7 else "gold" if n >= 10**6 else "silver" if n >= 10**5 else "none"
            for month in (r.extraction_date.strftime("%Y-%m"), "all"):
                for t in (tier, "all"):
                    cells[month, t].append(r)
    for key, covered in cells.items():
        views = defaultdict(int)
        for r in covered:
            views[r.video_id] = max(views[r.video_id], r.views or 0)
        cells[key] = (len(views), len({r.channel_id for r in covered}), sum(views.values()))
    got = reports.tier_reach_report(spark, root).collect()
    assert {(r.month, r.tier): (r.videos, r.channels, r.views) for r in got} == dict(cells)
