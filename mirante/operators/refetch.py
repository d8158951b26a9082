"""How often to fetch each page again under a fixed number of fetches a day.

Each page's change rate comes from how often its fields differed between captures. A page with rate ``r`` fetched ``f`` times
a day is up to date for the share ``(f / r) (1 - exp(-r / f))`` of the time. The sum over all pages is largest when one more
fetch gains the same everywhere, so the whole schedule follows from that one gain. It is searched on a grid that each pass
over the rates narrows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Gains tried in one pass, and passes; each narrows the range of the gain by the size of the grid.
GRID, PASSES = 256, 6


def change_rates(records: DataFrame, fields: list[str]) -> DataFrame:
    """``kind, url, change_rate`` a day of every URL; ``records`` has ``kind, url, fetched_at, capture_id`` and the fields.

    Captures are compared day by day and the days with one another, so no task sorts all captures of a busy URL. URLs seen at
    a single moment take their kind's average; without one they are left out.
    """
    url, order = ["kind", "url"], F.struct("fetched_at", "capture_id")
    rows = records.select(*url, F.to_date("fetched_at").alias("_day"), order.alias("_at"), F.struct(*fields).alias("_page"))
    within = Window.partitionBy(*url, "_day").orderBy("_at")
    changed = lambda before: F.when(before.isNotNull() & ~before["_page"].eqNullSafe(F.col("_page")), 1).otherwise(0)
    days = rows.withColumn("_x", changed(F.lag(F.struct("_page")).over(within))).groupBy(*url, "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_x").alias("_x"), F.min(F.struct("_at", "_page")).alias("_first"), F.max(F.struct("_at", "_page")).alias("_last"))
    before = F.lag(F.struct(F.col("_last._page").alias("_page"))).over(Window.partitionBy(*url).orderBy("_day"))
    days = days.withColumn("_before", before).withColumn(
        "_x", F.col("_x") + F.when(F.col("_before").isNotNull() & ~F.col("_before._page").eqNullSafe(F.col("_first._page")), 1).otherwise(0))
    micros = lambda c: F.unix_micros(f"{c}._at.fetched_at")
    seen = days.groupBy(*url).agg((F.sum("_n") - 1).alias("n"), F.sum("_x").alias("x"), ((F.max(micros("_last")) - F.min(micros("_first"))) / 86_400_000_000).alias("t"))
    usual = seen.where(F.col("t") > 0).groupBy("kind").agg(*[F.sum(c).alias(f"_{c}") for c in "nxt"])
    own = lambda c: F.when(F.col("t") > 0, F.col(c)).otherwise(F.col(f"_{c}"))
    n, x, t = own("n"), own("x"), own("t")
    rate = -F.log((n - x + 0.5) / (n + 0.5)) * n / t
    return seen.join(usual, "kind", "left").select(*url, rate.alias("change_rate")).where(F.col("change_rate").isNotNull()).withColumn(
        "change_rate", F.greatest(F.lit(0.0), "change_rate"))


def fetches(rates: np.ndarray, gain: float) -> np.ndarray:
    """Fetches a day at which one more would raise freshness by ``gain``; 0 where even the first would not."""
    share = gain * rates  # 1 - (1 + u) exp(-u) at u = rate / fetches
    out = np.zeros(len(rates))
    some = (rates > 0) & (share < 1)
    low, high = np.zeros(some.sum()), np.full(some.sum(), 800.0)
    for _ in range(70):
        middle = (low + high) / 2
        under = -np.expm1(-middle) - middle * np.exp(-middle) < share[some]
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    out[some] = rates[some] / high
    return out


def schedule(rates: DataFrame, budget: float) -> DataFrame:
    """``rates`` (stored) with ``fetches_per_day``, which add up to at most ``budget``."""

    def totals(gains: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(gains))
            for batch in batches:
                found, times = np.unique(batch.column("change_rate").to_numpy(), return_counts=True)
                sums += [float((fetches(found, g) * times).sum()) for g in gains]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(gains))), pa.array(sums)], names=["i", "total"])

        found = rates.select("change_rate").mapInArrow(add, "i long, total double").groupBy("i").agg(F.sum("total").alias("total")).collect()
        out = np.zeros(len(gains))
        for r in found:
            out[r.i] = r.total
        return out

    slowest = rates.where(F.col("change_rate") > 0).agg(F.min("change_rate")).first()[0]
    gain = None
    if slowest is not None and budget > 0:
        low, high = 1e-18 / slowest, 1 / slowest  # above the highest gain no page is fetched at all
        for _ in range(PASSES):
            grid = np.geomspace(low, high, GRID)
            fits = int(np.argmax(totals(grid) <= budget))  # totals fall as the gain rises
            low, high = grid[max(0, fits - 1)], grid[fits]
        gain = float(high)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            r = batch.column("change_rate").to_numpy()
            yield batch.append_column("fetches_per_day", pa.array(fetches(r, gain) if gain else np.zeros(len(r))))

    return rates.mapInArrow(plan, "kind string, url string, change_rate double, fetches_per_day double")
