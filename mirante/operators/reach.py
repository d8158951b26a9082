"""Distinct videos and channels of any period, from one small stored summary per day.

A summary is a HyperLogLog sketch: it has a fixed size, whatever the day held, and two of them merge into the sketch of both
days together. Merging a day twice changes nothing, so a period of any length is covered by two overlapping runs of days
whose length is a power of two, and those runs are prepared by doubling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from ..sources import store
from .analytics import with_video_id

#: A sketch has ``2 ** PRECISION`` registers: a standard error of about 1 % and at most some 16 KB.
PRECISION = 14
SUMMARY = StructType([StructField("videos", BinaryType()), StructField("channels", BinaryType()), StructField("extraction_date", DateType())])


def store_daily_reach(gold_videos: DataFrame, path: str, days: list[dt.date] | None = None) -> None:
    """Write the summary of each day of ``gold_videos``; a day loaded again replaces its own summary only.

    ``days`` are the days being loaded, so that one that lost all its rows loses its summary too."""
    rows = with_video_id(gold_videos).where(F.col("extraction_date").isNotNull())
    daily = rows.groupBy("extraction_date").agg(F.hll_sketch_agg("video_id", PRECISION).alias("videos"), F.hll_sketch_agg("channel_id", PRECISION).alias("channels"))
    store.replace_partitions(daily.select(*SUMMARY.fieldNames()), path, "extraction_date", days)


def reach_of_periods(spark: SparkSession, path: str) -> DataFrame:
    """``from_date, to_date, videos_est, channels_est`` of every period between two stored days, from the summaries alone."""
    daily = store.read_or_empty(spark, path, SUMMARY)
    days = sorted(r[0] for r in daily.select("extraction_date").distinct().collect())  # bounded by the calendar
    numbers = spark.createDataFrame(list(enumerate(days)), "i int, extraction_date date")
    runs = daily.join(F.broadcast(numbers), "extraction_date").select("i", "videos", "channels")
    answers, length = None, 1
    while length <= len(days):
        # Periods of length .. 2 * length - 1 days: a run from their first day and one up to their last.
        periods = numbers.select("i", F.col("extraction_date").alias("from_date"), F.explode(F.sequence(F.lit(length), F.lit(2 * length - 1))).alias("n")).select(
            "i", "from_date", (F.col("i") + F.col("n") - length).alias("_second"), (F.col("i") + F.col("n") - 1).alias("_last"))
        last = numbers.select(F.col("i").alias("_last"), F.col("extraction_date").alias("to_date"))
        second = runs.select(F.col("i").alias("_second"), F.col("videos").alias("_videos"), F.col("channels").alias("_channels"))
        union = lambda a: F.hll_sketch_estimate(F.hll_union(a, f"_{a}")).alias(f"{a}_est")
        found = periods.join(last, "_last").join(runs, "i").join(second, "_second").select("from_date", "to_date", union("videos"), union("channels"))
        answers = found if answers is None else answers.unionByName(found)
        ahead = runs.select((F.col("i") - length).alias("i"), F.col("videos").alias("_videos"), F.col("channels").alias("_channels"))
        runs = runs.join(ahead, "i").select("i", F.hll_union("videos", "_videos").alias("videos"), F.hll_union("channels", "_channels").alias("channels"))
        length *= 2
    return answers if answers is not None else spark.createDataFrame([], "from_date date, to_date date, videos_est bigint, channels_est bigint")
