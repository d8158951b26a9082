"""Refetch schedules against plain Python and other schedules; page archives of shared parts against the pages."""

import collections
import math
import random

import numpy as np
import pytest

from mirante.operators import parts, refetch
from mirante.operators.records import CHANNEL_FIELDS, VIDEO_FIELDS, parse_channels, parse_videos
from mirante.plans import extraction
from mirante.sources.tables import read_captures

from .conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refetch_schedule(spark, folder):
    pages = read_captures(spark, tables_dir(folder))
    seen = collections.defaultdict(list)
    for parse, fields in ((parse_videos, VIDEO_FIELDS), (parse_channels, CHANNEL_FIELDS)):
        for r in parse(pages, ["kind", "url", "fetched_at", "capture_id"]).collect():
            seen[r.kind, r.url].append((r.fetched_at, r.capture_id, [r[f] for f in fields]))
    counts = {}
    for key, rows in seen.items():
        rows.sort(key=lambda r: r[:2])
        counts[key] = np.array([len(rows) - 1, sum(a[2] != b[2] for a, b in zip(rows, rows[1:])), (rows[-1][0] - rows[0][0]).total_seconds() / 86400])
    want = {}
    for key, (n, x, t) in counts.items():
        if not t:
            n, x, t = sum(c for k, c in counts.items() if k[0] == key[0] and c[2] > 0) + np.zeros(3)
        if t:
            want[key] = -math.log((n - x + 0.5) / (n + 0.5)) * n / t
    got = {(r.kind, r.url): (r.change_rate, r.fetches_per_day) for r in extraction.refetch_schedule(spark, tables_dir(folder)).collect()}
    assert set(got) == set(want) and all(math.isclose(got[k][0], r, rel_tol=1e-9, abs_tol=1e-12) for k, r in want.items())
    rate, f = (np.array(x) for x in zip(*got.values()))
    budget = len(got) / 2
    assert f[rate == 0].sum() == 0 and budget * (1 - 1e-6) <= f.sum() <= budget * (1 + 1e-12)
    fresh = lambda f: np.where(f > 0, f / np.maximum(rate, 1e-300) * -np.expm1(-rate / np.maximum(f, 1e-300)), 0)[rate > 0].sum()
    rng = np.random.default_rng(0)
    for _ in range(200):  # no other schedule of the same size does better
        other = f * rng.uniform(0.8, 1.25, len(f))
        assert fresh(other * f.sum() / other.sum()) <= fresh(f) + 1e-9


def test_parts_of_changed_pages_are_mostly_shared():
    rng = random.Random(1)
    pages = ["".join(rng.choices("abcdefgh <>\"é=", k=60_000)), '<div class="row">same</div>\n' * 3000, " " * 50_000, "<td>é</td>" * 4000 + "x" * 30_000]
    for page in pages:
        assert "".join(parts.cut(page)) == page and max(len(p.encode()) for p in parts.cut(page)) <= parts.LONGEST
        known = set(parts.cut(page))
        for _ in range(40):
            a = rng.randrange(len(page))
            b, new = min(len(page), a + rng.choice([0, 1, 50, 5000])), "".join(rng.choices("xyzé", k=rng.choice([0, 1, 30, 4000])))
            added = set(parts.cut(page[:a] + new + page[b:])) - known
            assert sum(len(p.encode()) for p in added) <= len(new.encode()) + 16384
    assert parts.cut("") == []


def test_archive_stores_equal_parts_once_and_reads_back(spark, tmp_path):
    for folder in ("sf0.01", "odd"):
        pages, archive = read_captures(spark, tables_dir(folder)), str(tmp_path / folder)
        html = {r.capture_id: r.html for r in pages.collect()}
        parts.archive_parts(spark, pages.where("capture_id % 3 = 0"), archive)
        parts.archive_parts(spark, pages, archive)
        first = sorted(map(tuple, parts.read_parts(spark, archive).collect()))
        assert {i: text for i, text, _ in first} == html and len(first) == pages.count()
        stored = [r.part for r in spark.read.parquet(f"{archive}/parts").collect()]
        assert len(stored) == len(set(stored)) and sum(n for *_, n in first) == sum(len(p.encode()) for p in stored)
        parts.archive_parts(spark, pages, archive)
        assert sorted(map(tuple, parts.read_parts(spark, archive).collect())) == first
