"""Orders in which channels repeatedly enter trending one after another within a week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir


def weekly_entries(gold_videos: DataFrame) -> DataFrame:
    """``week, channel_id, dates``: the days of each week (from Monday) on which a channel enters trending after a day without it."""
    days = gold_videos.where(F.col("channel_id").isNotNull() & F.col("extraction_date").isNotNull()).select("channel_id", "extraction_date").distinct()
    before = F.lag("extraction_date").over(Window.partitionBy("channel_id").orderBy("extraction_date"))
    entered = days.withColumn("_before", before).where(F.col("_before").isNull() | (F.datediff("extraction_date", "_before") > 1))
    return entered.groupBy(F.date_trunc("week", "extraction_date").cast("date").alias("week"), "channel_id").agg(
        F.array_sort(F.collect_list("extraction_date")).alias("dates"))


def entry_orders(spark: SparkSession, gold_videos: DataFrame, least_weeks: int = 3) -> DataFrame:
    """``channels, weeks``: every order of two or more channels that occurs in at least ``least_weeks`` weeks.

    Orders grow by one channel at a time. An order can only be frequent if its channels are, and if the new channel follows
    the last one often enough, so only such pairs are tried. Within a week each order is known by the earliest day on
    which it can be complete; a week has seven days, and so no order has more channels.
    """
    folder = run_dir(spark, "entry-orders")
    entries = weekly_entries(gold_videos)
    often = lambda rows, what: rows.groupBy(what).agg(F.count(F.lit(1)).alias("weeks")).where(F.col("weeks") >= least_weeks)
    entries = materialize(spark, entries.join(often(entries, "channel_id").select("channel_id"), "channel_id", "left_semi"), f"{folder}/entries")
    following = entries.select("week", F.col("channel_id").alias("_next"), "dates")
    orders = entries.select("week", F.array("channel_id").alias("channels"), F.col("channel_id").alias("_tail"), F.col("dates")[0].alias("_day"))
    found, pairs = [], None
    for size in range(2, 8):
        if pairs is None:
            grown = orders.join(following, "week")
        else:
            grown = orders.join(pairs, "_tail").join(following, ["week", "_next"])
        grown = grown.where(~F.array_contains("channels", F.col("_next"))).select(
            "week", F.concat("channels", F.array("_next")).alias("channels"), F.col("_next").alias("_tail"),
            F.get(F.filter("dates", lambda d: d > F.col("_day")), F.lit(0)).alias("_day")).where(F.col("_day").isNotNull())
        grown = materialize(spark, grown, f"{folder}/grown-{size}")
        frequent = materialize(spark, often(grown, "channels"), f"{folder}/orders-{size}")
        if frequent.isEmpty():
            break
        found.append(frequent)
        orders = grown.join(frequent.select("channels"), "channels", "left_semi")
        if pairs is None:
            pairs = frequent.select(F.col("channels")[0].alias("_tail"), F.col("channels")[1].alias("_next"))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "channels array<string>, weeks bigint")
