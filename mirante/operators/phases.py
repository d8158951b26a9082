"""Phases of steady growth: each video's daily growth rates cut where their level changes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import with_video_id

#: What a further phase costs, in squared growth; ties between costs this close count as equal.
PHASE_COST, TIE = 0.1, 1e-9


def best_phases(growth: list[float], phase_cost: float = PHASE_COST) -> list[tuple[int, int]]:
    """``(start, end)`` of the consecutive phases with the lowest total cost (end exclusive).

    A phase costs ``phase_cost`` plus its squared deviations from its mean. Equal costs go to fewer phases, then to the
    earlier next start. The search runs backwards over the starts and takes quadratic time in the number of days.
    """
    n = len(growth)
    best = [(0.0, 0, n)] * (n + 1)  # cost and number of the phases from here on, and where the first of them ends
    for start in range(n - 1, -1, -1):
        mean = spread = 0.0
        chosen = None
        for end in range(start + 1, n + 1):
            step = growth[end - 1] - mean
            mean += step / (end - start)
            spread += step * (growth[end - 1] - mean)
            cost, phases = phase_cost + spread + best[end][0], 1 + best[end][1]
            if chosen is None or cost < chosen[0] - TIE or (cost <= chosen[0] + TIE and phases < chosen[1]):
                chosen = (cost, phases, end)
        best[start] = chosen
    found, start = [], 0
    while start < n:
        found.append((start, best[start][2]))
        start = best[start][2]
    return found


def growth_phases(gold_videos: DataFrame, phase_cost: float = PHASE_COST) -> DataFrame:
    """``video_id, phase, from_date, to_date, growth``: each video's growth of ``ln(views)`` a day, cut into steady phases.

    Rows without a date or with no views are left out; a video seen on one date has no growth. A video's series has one
    value per day, so it is bounded by the calendar.
    """
    daily = with_video_id(gold_videos).where(F.col("extraction_date").isNotNull() & (F.col("views") > 0)).groupBy(
        "video_id", "extraction_date").agg(F.max("views").alias("views"))
    series = daily.groupBy("video_id").agg(F.array_sort(F.collect_list(F.struct("extraction_date", "views"))).alias("days")).where(F.size("days") > 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for video, days in zip(batch.column("video_id").to_pylist(), batch.column("days").to_pylist()):
                dates = [d["extraction_date"] for d in days]
                levels = [math.log(d["views"]) for d in days]
                growth = [(b - a) / (y - x).days for a, b, x, y in zip(levels, levels[1:], dates, dates[1:])]
                out += [(video, i, dates[a + 1], dates[b], math.fsum(growth[a:b]) / (b - a)) for i, (a, b) in enumerate(best_phases(growth, phase_cost), 1)]
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["video_id", "phase", "from_date", "to_date", "growth"])

    return series.mapInArrow(cut, "video_id string, phase int, from_date date, to_date date, growth double")
