"""Hard negatives against scoring every pair, on small made-up vectors with odd ones among them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirante.llm import hard_negatives as module
from mirante.llm.hard_negatives import hard_negatives


def plain(rows, anchor, scale=256):
    """All pairs in Python integers."""
    use = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows
           if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, label, v in use:
        if not anchor(a):
            continue
        near = sorted((-score(v, u), i) for i, other, u in use if other == label and i != a and len(u) == len(v))[:5]
        far = sorted((-score(v, u), i) for i, other, u in use if other != label and len(u) == len(v))
        for s, p in near:
            fit = [(n, i) for n, i in far if 30 * -s <= 100 * -n <= 90 * -s][:10]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(module, "PIECE_ROWS", 200)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(module, "WINDOW_ROWS", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    x = (centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 12)) * 0.5) * size
    x[100:160] = x[100]  # ties
    rows = [(i, [float(c) for c in v], None if i % 50 == 7 else int(i % 3 and i % 4)) for i, v in enumerate(x)]
    rows += [(1000, None, 1), (1010, [], 1), (1020, [None] * 12, 1), (1030, [math.nan] * 12, 1), (1040, [math.inf] * 12, 2), (1050, [0.0] * 12, 1),
             (1060, [1.0, 2.0], 1), (1070, [2.0, 2.0], 1), (1080, [1.0, 0.5], 2), (None, [1.0] * 12, 1), (1090, [1.0] * 12, 99)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, row int, piece string").repartition(3)
    got = hard_negatives(spark, table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)
    assert hard_negatives(spark, table.where("false"), F.lit(True)).isEmpty()


def test_windows_out_of_reach_are_not_scored(monkeypatch):
    rng = np.random.default_rng(3)
    x = np.floor(np.repeat(np.eye(8), 64, axis=0) * 2560 + rng.normal(size=(512, 8)) * 20)
    references = module.reference_directions(x)
    windows = module.Windows(x, module.angles_to(x, references), np.arange(512))
    low, high = windows.bounds(x[:5], module.angles_to(x[:5], references))
    for w in range(len(windows.starts)):
        score = windows.score(x[:5], w)
        assert (score >= low[:, [w]]).all() and (score <= high[:, [w]]).all()
    assert (high < 0.5 * high.max(axis=1, keepdims=True)).mean() > 0.5
