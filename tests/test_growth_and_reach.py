"""Growth phases, reach of periods, survival in trending and last known channel sizes against plain Python."""

import collections
import datetime as dt
import itertools
import math
import random

import pytest

from mirante.operators import asof, phases, reach, survival
from mirante.plans import reports
from mirante.schemas import CHANNELS, VIDEOS

from .conftest import tables_dir

DAY = dt.timedelta(days=1)


def made_up_videos(spark, n=400, seed=1):
    """Random video rows, with repeated, undated and id-less ones."""
    rng = random.Random(seed)
    start, rows = dt.date(2025, 3, 1), []
    for _ in range(n):
        thumb = f"http://img.vidtube.example/vi/{rng.randint(0, 30):011d}/maxresdefault.jpg" if rng.random() < 0.95 else None
        day = start + rng.choice([0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 14]) * DAY if rng.random() < 0.97 else None
        rows.append(("t", rng.choice(["a", "b", "c", "d", None]), None, 1, rng.choice([None, 0, rng.randint(1, 10**6)]), 1, None, None, thumb, True, day))
    return spark.createDataFrame(rows + rows[:20], VIDEOS), rows


def ids(rows):
    return [(r[8].split("/")[4], r[1], r[4], r[10]) for r in rows if r[8] and r[10]]


def test_best_phases_equal_every_way_to_cut():
    rng = random.Random(3)
    for _ in range(300):
        growth = [rng.choice([0.0, 0.5, 1.0, rng.random()]) for _ in range(rng.randint(1, 8))]
        ways = []
        for cuts in itertools.product([0, 1], repeat=len(growth) - 1):
            starts = [0, *(i + 1 for i, c in enumerate(cuts) if c)]
            parts = [growth[a:b] for a, b in zip(starts, [*starts[1:], len(growth)])]
            cost = sum(0.1 + sum((x - sum(p) / len(p))**2 for x in p) for p in parts)
            ways.append((round(cost, 8), len(parts), starts))
        assert [a for a, _ in phases.best_phases(growth)] == min(ways)[2]


def test_growth_phases_follow_daily_views(spark):
    videos, rows = made_up_videos(spark)
    views = collections.defaultdict(dict)
    for video, _, v, day in ids(rows):
        if v:
            views[video][day] = max(v, views[video].get(day, 0))
    want = []
    for video, by_day in views.items():
        days = sorted(by_day)
        growth = [(math.log(by_day[b]) - math.log(by_day[a])) / (b - a).days for a, b in zip(days, days[1:])]
        want += [(video, i, days[a + 1], days[b], round(sum(growth[a:b]) / (b - a), 9)) for i, (a, b) in enumerate(phases.best_phases(growth), 1)]
    assert sorted((r[0], r[1], r[2], r[3], round(r[4], 9)) for r in phases.growth_phases(videos).collect()) == sorted(want)


def test_reach_of_every_period_from_daily_summaries(spark, tmp_path):
    videos, rows = made_up_videos(spark)
    path = str(tmp_path / "daily")
    reach.store_daily_reach(videos, path)
    found = ids(rows)
    days = sorted({r[3] for r in found})
    want = {(a, b): (len({r[0] for r in found if a <= r[3] <= b}), len({r[1] for r in found if r[1] and a <= r[3] <= b})) for a in days for b in days if a <= b}
    assert {(r[0], r[1]): (r[2], r[3]) for r in reach.reach_of_periods(spark, path).collect()} == want  # small sets are exact
    reach.store_daily_reach(videos.where("extraction_date != '2025-03-02' and channel_id = 'a'"), path, [days[0], days[1]])
    again = {(r[0], r[1]): r[3] for r in reach.reach_of_periods(spark, path).collect()}
    assert again[days[0], days[0]] == 1 and (days[1], days[1]) not in again and len(again) < len(want)
    assert reach.reach_of_periods(spark, str(tmp_path / "none")).isEmpty()


def channels(spark, rows):
    return spark.createDataFrame([(c, None, None, None, s, v, w, None, None, day) for c, day, s, v, w in rows], CHANNELS)


def test_survival_curves_count_unfinished_runs(spark):
    videos, rows = made_up_videos(spark, 250)
    size = {"a": 50, "b": 200_000, "c": 2_000_000}
    days = sorted({r[3] for r in ids(rows)})
    snapshots = channels(spark, [(c, day, s, 1, 1) for c, s in size.items() for day in days[::2]])
    seen = collections.defaultdict(lambda: collections.defaultdict(set))
    for video, channel, _, day in ids(rows):
        seen[video][day].add(channel)
    observed = {r[10] for r in rows}
    runs = []
    for by_day in seen.values():
        for day in by_day:
            if day - DAY not in by_day:
                end = day
                while end + DAY in by_day:
                    end += DAY
                known = [size[c] for c in by_day[day] if c in size and day in days[::2]]
                tier = "unknown" if not known else "gold" if max(known) >= 10**6 else "silver" if max(known) >= 10**5 else "none"
                runs += [(t, (end - day).days + 1, end + DAY in observed) for t in (tier, "all")]
    want = []
    for tier in {r[0] for r in runs}:
        share = 1.0
        for t in sorted({n for k, n, over in runs if k == tier and over}):
            risk, ended = sum(k == tier and n >= t for k, n, _ in runs), sum(k == tier and n == t and over for k, n, over in runs)
            share *= 1 - ended / risk
            want.append((tier, t, risk, ended, round(share, 9)))
    assert sorted((*r[:4], round(r[4], 9)) for r in survival.trending_survival(videos, snapshots).collect()) == sorted(want)


def test_last_known_channel_size(spark):
    videos, rows = made_up_videos(spark, 120)
    first = dt.date(2025, 3, 1)
    snapshots = [("a", first + 2 * DAY, 5, None, 7), ("a", first + 2 * DAY, 6, None, None), ("a", first + 5 * DAY, None, 3, None), ("b", first + 30 * DAY, 1, 1, 1),
                 ("A", first, 9, 9, 9), (None, first, 9, 9, 9), ("c", None, 9, 9, 9), ("d", first, 4, 4, 4)]
    def size(channel, day):
        own = [s for s in snapshots if channel and s[0] == channel and s[1] and day and s[1] <= day]
        last = [s for s in own if s[1] == max(o[1] for o in own)]
        top = lambda k: max((s[k] for s in last if s[k] is not None), default=None)
        return (last[0][1], top(2), top(3), top(4)) if last else (None,) * 4
    got = asof.with_last_channel_size(videos, channels(spark, snapshots), "channel_id")
    want = [(*r, *size(r[1], r[10])) for r in rows + rows[:20]]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [reports.video_channel_asof, reports.trending_survival, reports.growth_phases, reports.reach_any_period])
def test_jobs_run_over_the_tables(spark, folder, job):
    assert not job(spark, tables_dir(folder)).isEmpty()
