"""Mined URL rules against every token combination tried in plain Python, and on long URLs that repeat."""

import itertools
import random
import time

from mirante.llm.url_rules import MIN_CONFIDENCE, MIN_ROWS, mine_rules


def brute_force(rows):
    """All rules over ``(tokens, bad)`` rows, by trying every combination of tokens."""
    tokens = sorted(set().union(*(t for t, _ in rows)))
    where = {t: frozenset(i for i, (u, _) in enumerate(rows) if t in u) for t in tokens}
    bad = {i for i, (_, b) in enumerate(rows) if b}
    confidence = lambda at: len(at & bad) / len(at) if len(at & bad) >= MIN_ROWS else 0
    useful = [t for t in tokens if len(where[t]) < len(rows)]
    rules = {(t,): confidence(where[t]) for t in useful}
    first = {where[t]: t for t in reversed(useful) if not where[t] <= bad}
    sets = {s: confidence(frozenset.intersection(*(where[t] for t in s)))
            for n in range(1, len(first) + 1) for s in itertools.combinations(sorted(first.values()), n)}
    for s, sure in sets.items():
        if len(s) > 1 and all(sets[tuple(t for t in s if t != left)] < sure or sets[tuple(t for t in s if t != left)] < MIN_CONFIDENCE for left in s):
            rules[s] = sure
    return {s: round(sure, 9) for s, sure in rules.items() if sure >= MIN_CONFIDENCE}


def test_rules_equal_every_combination_tried(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(900):
        tokens = {t for t in "abcdefg" if rng.random() < 0.5} | {"x"}
        tokens |= {"a2"} if "a" in tokens else set()
        rows.append((tokens, rng.random() < (0.97 if {"a", "b"} <= tokens or {"c", "d", "e"} <= tokens else 0.2)))
    want = brute_force(rows)
    labelled = spark.createDataFrame([("http://" + "/".join(sorted(t)), b) for t, b in rows] + [(None, None), ("http://a/b", None)], "url string, bad boolean")
    got = {tuple(sorted(r.tokens)): round(r.confidence, 9) for r in mine_rules(labelled).collect()}
    assert got == want and any(len(s) > 1 for s in want)


def test_long_url_rejected_often_is_mined_quickly(spark):
    url = "http://" + "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(30))
    labelled = spark.createDataFrame([(url, True)] * 1000 + [(url, False)] + [("http://other/page", False)] * 50, "url string, bad boolean")
    start = time.monotonic()
    assert len(mine_rules(labelled).collect()) == 30
    assert time.monotonic() - start < 60
