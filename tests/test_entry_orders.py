"""Entry orders against trying every order in every week."""

import collections
import datetime as dt
import itertools
import random

from mirante.operators.entry_orders import entry_orders
from mirante.plans import reports
from mirante.schemas import VIDEOS

from .conftest import tables_dir

DAY = dt.timedelta(days=1)


def test_orders_equal_every_order_tried(spark):
    rng, start = random.Random(2), dt.date(2025, 3, 5)
    rows = [(rng.choice("abcde"), start + rng.randrange(50) * DAY) for _ in range(90)] + [(None, start), ("a", None)]
    seen = {r for r in rows if all(r)}
    weeks = collections.defaultdict(lambda: collections.defaultdict(list))
    for channel, day in seen:
        if (channel, day - DAY) not in seen:
            weeks[day - day.weekday() * DAY][channel].append(day)
    want = {}
    for size in range(2, 6):
        for order in itertools.permutations("abcde", size):
            n = sum(any(all(a < b for a, b in zip(days, days[1:])) for days in itertools.product(*(w.get(c, []) for c in order))) for w in weeks.values())
            if n >= 3:
                want[order] = n
    videos = spark.createDataFrame([(None, c, None, 1, 1, 1, None, None, None, None, d) for c, d in rows + rows[:9]], VIDEOS)
    assert {tuple(r.channels): r.weeks for r in entry_orders(spark, videos).collect()} == want and max(map(len, want)) > 2
    assert entry_orders(spark, videos.where("false")).isEmpty()


def test_orders_of_the_tables_hold_their_parts(spark):
    found = {tuple(r.channels): r.weeks for r in reports.channel_entry_orders(spark, tables_dir("sf0.1")).collect()}
    for order, weeks in found.items():
        assert len(order) == 2 or all(found[order[:i] + order[i + 1:]] >= weeks for i in range(len(order)))
