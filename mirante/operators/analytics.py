"""Reports over the gold tables.

Every report first reduces gold to one row per entity and day (partial aggregation happens before
the shuffle, so a channel holding a large share of all rows arrives as one row per day), and only
then applies windows or rankings, whose partitions are bounded by the number of days or by the
handful of distinct values of a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import title_terms, video_id
from ..schemas import TIER_FLAGS


def with_video_id(gold_videos: DataFrame) -> DataFrame:
    """Gold video rows that carry a video id in their thumbnail link, with ``video_id`` added."""
    return gold_videos.withColumn("video_id", video_id("thumb")).where(F.col("video_id").isNotNull())


def tier(subscriptions: Column | str) -> Column:
    """0 below the first threshold, then 1, 2, 3 (inclusive thresholds)."""
    s = F.col(subscriptions) if isinstance(subscriptions, str) else subscriptions
    out = F.lit(0)
    for level, (_, threshold) in enumerate(TIER_FLAGS, start=1):
        out = F.when(s >= threshold, F.lit(level)).otherwise(out)
    return out.cast("int")


def top_k_with_ties(scores: DataFrame, group: list[str], value: str, k: int) -> DataFrame:
    """Rows whose ``rank = 1 + #rows of the group with a larger value`` is at most ``k``.

    Spark drops rows beyond the ``k``-th rank in every task before the shuffle, so a large group sends
    few rows to the task that ranks it. Adds an INT ``rank`` column.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return scores.where(F.col(value).isNotNull()).withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


# --- videos ----------------------------------------------------------------------------------

def video_day(gold_videos: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per video and day: largest non-null views, likes and comments."""
    keys = ["video_id", "extraction_date", *(extra_keys or [])]
    return with_video_id(gold_videos).groupBy(*keys).agg(
        F.max("views").alias("views"), F.max("likes").alias("likes"), F.max("comments").alias("comments")
    )


def top_channels_daily(gold_videos: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        with_video_id(gold_videos).where(F.col("channel_id").isNotNull())
        .groupBy("extraction_date", "channel_id").agg(F.countDistinct("video_id").alias("videos"))
    )
    return top_k_with_ties(counts, ["extraction_date"], "videos", k).select(
        "extraction_date", "channel_id", "videos", "rank")


def top_videos_by_views(gold_videos: DataFrame, k: int = 10) -> DataFrame:
    per_video = (
        with_video_id(gold_videos).groupBy("extraction_date", "video_id")
        .agg(F.max("views").alias("views"), F.max("title").alias("title"))
        .where(F.col("views").isNotNull())
    )
    return top_k_with_ties(per_video, ["extraction_date"], "views", k).select(
        "extraction_date", "video_id", "views", "rank", "title")


def engagement_ratios(gold_videos: DataFrame) -> DataFrame:
    per_video = video_day(gold_videos.where(F.col("channel_id").isNotNull()), ["channel_id"]).where(
        F.col("views").isNotNull() & (F.col("views") != 0))
    sums = per_video.groupBy("channel_id", "extraction_date").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("views_sum"),
        F.sum(F.coalesce("likes", F.lit(0))).alias("likes_sum"),
        F.sum(F.coalesce("comments", F.lit(0))).alias("comments_sum"),
    )
    return sums.select(
        "channel_id", "extraction_date", "videos", "views_sum", "likes_sum", "comments_sum",
        (F.col("likes_sum") / F.col("views_sum")).cast("double").alias("like_rate"),
        (F.col("comments_sum") / F.col("views_sum")).cast("double").alias("comment_rate"),
    )


# Duration bands: name and lower bound in seconds, ascending.
DURATION_BANDS = [
    ("under_1m", 0), ("1_4m", 60), ("4_10m", 240), ("10_20m", 600), ("20_60m", 1200), ("60m_plus", 3600),
]


def duration_seconds(duration: Column | str) -> Column:
    d = F.col(duration) if isinstance(duration, str) else duration
    pattern = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
    hours, minutes, secs = (F.regexp_extract(d, pattern, i).cast("int") for i in (1, 2, 3))
    return F.when(d.rlike(pattern), hours * 3600 + minutes * 60 + secs)


def duration_band(seconds: Column) -> Column:
    out = F.lit(DURATION_BANDS[0][0])
    for name, low in DURATION_BANDS[1:]:
        out = F.when(seconds >= low, F.lit(name)).otherwise(out)
    return out


def duration_distribution(gold_videos: DataFrame) -> DataFrame:
    per_video = (
        with_video_id(gold_videos).withColumn("_s", duration_seconds("duration"))
        .where(F.col("_s").isNotNull())
        .groupBy("extraction_date", "video_id").agg(F.min("_s").alias("_s"))
    )
    return per_video.groupBy("extraction_date", duration_band(F.col("_s")).alias("band")).agg(
        F.count(F.lit(1)).alias("videos"))


def family_safe_share(gold_videos: DataFrame) -> DataFrame:
    per_video = with_video_id(gold_videos).groupBy("extraction_date", "video_id").agg(
        F.bool_or("family_friend").alias("flag"))
    counts = per_video.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count(F.when(F.col("flag"), 1)).alias("safe"),
        F.count(F.when(~F.col("flag"), 1)).alias("unsafe"),
        F.count(F.when(F.col("flag").isNull(), 1)).alias("unknown"),
    )
    known = F.col("safe") + F.col("unsafe")
    return counts.withColumn(
        "safe_share", F.when(known > 0, (F.col("safe") / known).cast("double")))


def title_term_counts(gold_videos: DataFrame) -> DataFrame:
    terms = (
        with_video_id(gold_videos).where(F.col("title").isNotNull())
        .select("extraction_date", "video_id", F.explode(title_terms("title")).alias("term"))
    )
    return terms.groupBy("extraction_date", "term").agg(F.countDistinct("video_id").alias("videos"))


def channel_day_summary(gold_videos: DataFrame) -> DataFrame:
    rows = with_video_id(gold_videos).where(F.col("channel_id").isNotNull())
    per_video = rows.groupBy("channel_id", "extraction_date", "video_id").agg(
        F.max("views").alias("v"), F.bool_and(F.col("channel_link").isNull()).alias("_no_link"))
    return per_video.groupBy("channel_id", "extraction_date").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum(F.coalesce("v", F.lit(0))).alias("total_views"),
        F.max("v").alias("max_views"),
        F.bool_and("_no_link").alias("handle_only"),
    )


def recapture_changes(gold_videos: DataFrame) -> DataFrame:
    return (
        with_video_id(gold_videos).groupBy("video_id", "extraction_date").agg(
            F.count(F.lit(1)).alias("versions"), F.min("views").alias("min_views"),
            F.max("views").alias("max_views"))
        .where(F.col("versions") >= 2)
    )


def video_daily_deltas(gold_videos: DataFrame) -> DataFrame:
    daily = video_day(gold_videos)
    w = Window.partitionBy("video_id").orderBy("extraction_date")
    out = daily.withColumn("prev_date", F.lag("extraction_date").over(w))
    for c in ("views", "likes", "comments"):
        out = out.withColumn(f"{c}_delta", F.col(c) - F.lag(c).over(w))
    return out.select("video_id", "extraction_date", "views", "likes", "comments", "prev_date",
                      "views_delta", "likes_delta", "comments_delta")


def trending_streaks(gold_videos: DataFrame) -> DataFrame:
    days = with_video_id(gold_videos).select("video_id", "extraction_date").distinct()
    w = Window.partitionBy("video_id").orderBy("extraction_date")
    islands = days.withColumn(
        "_island", F.date_sub("extraction_date", F.row_number().over(w).cast("int")))
    return islands.groupBy("video_id", "_island").agg(
        F.min("extraction_date").alias("streak_start"), F.max("extraction_date").alias("streak_end"),
    ).select("video_id", "streak_start", "streak_end",
             (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"))


def channel_trending_share(gold_videos: DataFrame) -> DataFrame:
    """Per channel: days on which it trended, their share of all observed days, and its longest run of them.

    A missing calendar day ends a run. Rows are reduced to one per channel and day before any window.
    """
    rows = gold_videos.where(F.col("extraction_date").isNotNull())
    observed = rows.agg(F.count_distinct("extraction_date").alias("_observed"))  # one row
    days = rows.where(F.col("channel_id").isNotNull()).select("channel_id", "extraction_date").distinct()
    w = Window.partitionBy("channel_id").orderBy("extraction_date")
    runs = days.withColumn("_run", F.date_sub("extraction_date", F.row_number().over(w).cast("int"))).groupBy(
        "channel_id", "_run").agg(F.count(F.lit(1)).alias("_length"))
    return runs.groupBy("channel_id").agg(F.sum("_length").alias("days"), F.max("_length").cast("int").alias("longest_run")).join(
        F.broadcast(observed)).select("channel_id", "days", (F.col("days") / F.col("_observed")).alias("share"), "longest_run")


def tier_name(subscriptions: str) -> Column:
    """Name of the highest subscriber tier reached, ``none`` below the first and ``unknown`` without a count."""
    s = F.col(subscriptions)
    return F.when(s >= 10_000_000, "diamond").when(s >= 1_000_000, "gold").when(s >= 100_000, "silver").when(s.isNotNull(), "none").otherwise("unknown")


def tier_reach(gold_videos: DataFrame, gold_channels: DataFrame) -> DataFrame:
    """Videos, channels and views per month and subscriber tier, with subtotals under ``all``.

    A video counts once in every row that covers it, with its largest views there. Rows are first reduced to one per
    month, tier, channel and video; only those are repeated for the four kinds of row.
    """
    rows = with_video_id(gold_videos).where(
        F.col("video_id").isNotNull() & F.col("channel_id").isNotNull() & F.col("extraction_date").isNotNull())
    reduced = rows.join(channel_day_subscriptions(gold_channels), ["channel_id", "extraction_date"], "left").groupBy(
        F.date_format("extraction_date", "yyyy-MM").alias("month"), tier_name("subscriptions").alias("tier"), "channel_id", "video_id").agg(F.max("views").alias("views"))
    covered = reduced.select("channel_id", "video_id", "views", F.explode(F.array(*[
        F.struct(m.alias("month"), t.alias("tier")) for m in (F.col("month"), F.lit("all")) for t in (F.col("tier"), F.lit("all"))])).alias("g")
    ).select("g.*", "channel_id", "video_id", "views")
    videos = covered.groupBy("month", "tier", "video_id").agg(F.max("views").alias("views")).groupBy("month", "tier").agg(
        F.count(F.lit(1)).alias("videos"), F.coalesce(F.sum("views"), F.lit(0)).alias("views"))
    channels = covered.select("month", "tier", "channel_id").distinct().groupBy("month", "tier").agg(F.count(F.lit(1)).alias("channels"))
    return videos.join(channels, ["month", "tier"]).select("month", "tier", "videos", "channels", "views")


def first_trending(gold_videos: DataFrame) -> DataFrame:
    per_day = with_video_id(gold_videos).groupBy("video_id", "extraction_date").agg(
        F.min("date").alias("_pub"), F.min("channel_id").alias("_ch"))
    return per_day.groupBy("video_id").agg(
        F.min("extraction_date").alias("first_seen"),
        F.min("_pub").alias("publish_date"),
        F.min_by("_ch", "extraction_date").alias("channel_id"),
    ).select("video_id", "first_seen", "publish_date",
             F.datediff("first_seen", "publish_date").cast("int").alias("lag_days"), "channel_id")


# --- channels --------------------------------------------------------------------------------

def channel_day_subscriptions(gold_channels: DataFrame) -> DataFrame:
    return (
        gold_channels.where(F.col("channel_id").isNotNull() & F.col("subscriptions").isNotNull())
        .groupBy("channel_id", "extraction_date").agg(F.max("subscriptions").alias("subscriptions"))
    )


def tier_crossings(gold_channels: DataFrame) -> DataFrame:
    daily = channel_day_subscriptions(gold_channels).withColumn("to_tier", tier("subscriptions"))
    w = Window.partitionBy("channel_id").orderBy("extraction_date")
    return (
        daily.withColumn("prev_date", F.lag("extraction_date").over(w))
        .withColumn("from_tier", F.lag("to_tier").over(w))
        .where(F.col("prev_date").isNotNull() & (F.col("from_tier") != F.col("to_tier")))
        .select("channel_id", "extraction_date", "prev_date", "from_tier", "to_tier")
    )


def channel_daily_growth(gold_channels: DataFrame) -> DataFrame:
    daily = channel_day_subscriptions(gold_channels)
    w = Window.partitionBy("channel_id").orderBy("extraction_date")
    out = daily.withColumn("prev_date", F.lag("extraction_date").over(w)).withColumn(
        "delta", F.col("subscriptions") - F.lag("subscriptions").over(w))
    return out.withColumn(
        "daily_rate",
        (F.col("delta") / F.datediff("extraction_date", "prev_date")).cast("double"),
    ).select("channel_id", "extraction_date", "subscriptions", "prev_date", "delta", "daily_rate")


def location_share(gold_channels: DataFrame) -> DataFrame:
    rows = gold_channels.where(F.col("channel_id").isNotNull())
    per_location = rows.groupBy("extraction_date", "channel_location").agg(
        F.countDistinct("channel_id").alias("channels"))
    per_day = rows.groupBy("extraction_date").agg(F.countDistinct("channel_id").alias("_all"))
    return per_location.join(per_day, "extraction_date").select(
        "extraction_date", "channel_location", "channels",
        (F.col("channels") / F.col("_all")).cast("double").alias("share"))


def channel_age_at_trending(gold_channels: DataFrame) -> DataFrame:
    per_day = gold_channels.where(F.col("channel_id").isNotNull()).groupBy(
        "channel_id", "extraction_date").agg(
        F.max("subscriptions").alias("_s"), F.min("date_creation").alias("_created"))
    return per_day.groupBy("channel_id").agg(
        F.min("extraction_date").alias("first_seen"),
        F.min("_created").alias("created"),
        F.min_by("_s", "extraction_date").alias("subscriptions"),
    ).select("channel_id", "first_seen", "created",
             F.datediff("first_seen", "created").cast("int").alias("age_days"), "subscriptions")


def channel_state(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Latest row per ``channel_id``: the row of its largest ``extraction_date`` (ties broken by
    the other values, so the result is deterministic). One aggregation with a map-side step."""
    others = [c for c in columns if c not in ("channel_id", "extraction_date")]
    picked = rows.where(F.col("channel_id").isNotNull()).groupBy("channel_id").agg(
        F.max(F.struct("extraction_date", *others)).alias("_last"))
    return picked.select("channel_id", *[F.col(f"_last.{c}").alias(c) for c in others],
                         F.col("_last.extraction_date").alias("extraction_date")).select(*columns)


SCD2_ATTRIBUTES = ["channel_name", "icon", "banner", "channel_location"]


def scd2_pairs(gold_channels: DataFrame) -> DataFrame:
    """Distinct ``(channel_id, extraction_date, attributes)`` of channels with an id."""
    return gold_channels.where(F.col("channel_id").isNotNull()).select(
        "channel_id", "extraction_date", *SCD2_ATTRIBUTES).distinct()


def scd2_periods(pairs: DataFrame) -> DataFrame:
    """Type-2 periods from ``(channel_id, extraction_date, attributes)`` pairs.

    Pairs are ordered by date and then by attribute values (NULL first); consecutive pairs with
    equal attributes (NULL equal to NULL) form one period, which is valid from its first date to
    the next period's first date. The window per channel holds its distinct pairs only.
    """
    attrs = SCD2_ATTRIBUTES
    w = Window.partitionBy("channel_id").orderBy("extraction_date", *attrs)
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = pairs.withColumn("_new", F.when(F.row_number().over(w) == 1, True).otherwise(changed))
    periods = starts.withColumn("_period", F.sum(F.col("_new").cast("int")).over(w))
    spans = periods.groupBy("channel_id", "_period").agg(
        F.min("extraction_date").alias("valid_from"),
        *[F.first(a).alias(a) for a in attrs],
    )
    wp = Window.partitionBy("channel_id").orderBy("_period")
    return spans.withColumn("valid_to", F.lead("valid_from").over(wp)).select(
        "channel_id", *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def channel_scd2(gold_channels: DataFrame) -> DataFrame:
    return scd2_periods(scd2_pairs(gold_channels))


def merge_scd2(periods: DataFrame, later_rows: DataFrame) -> DataFrame:
    """Merge gold channel rows of later dates into a type-2 table.

    Each stored period stands for its first pair, which keeps the sequence of attribute changes,
    so rebuilding the periods of the touched channels from those starts plus the new pairs closes
    an open period and opens a new one exactly where the attributes change; a change-free update
    only extends the open period. Every date of ``later_rows`` must come after the stored dates of
    its channel. Channels without new rows keep their periods unchanged.
    """
    new_pairs = scd2_pairs(later_rows)
    touched = new_pairs.select("channel_id").distinct()
    kept = periods.join(touched, "channel_id", "left_anti")
    starts = periods.join(touched, "channel_id", "left_semi").select(
        "channel_id", F.col("valid_from").alias("extraction_date"), *SCD2_ATTRIBUTES)
    return kept.unionByName(scd2_periods(starts.unionByName(new_pairs)))


def null_profile(gold: DataFrame, table_name: str) -> DataFrame:
    """Per day and column: gold rows and how many lack a value. One aggregation per day with a
    count per column, unpivoted afterwards."""
    cols = [c for c in gold.columns if c != "extraction_date"]
    per_day = gold.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in cols])
    long = per_day.unpivot(["extraction_date", "rows"], cols, "column_name", "filled")
    return long.select(
        F.lit(table_name).alias("table_name"), "extraction_date", "column_name", "rows",
        (F.col("rows") - F.col("filled")).alias("nulls"),
        ((F.col("rows") - F.col("filled")) / F.col("rows")).cast("double").alias("null_share"))


def video_channel_enrich(gold_videos: DataFrame, gold_channels: DataFrame) -> DataFrame:
    snap = gold_channels.select(
        F.col("channel_id").alias("_cid"), F.col("extraction_date").alias("_day"),
        "channel_name", "subscriptions", "channel_location")
    cond = (F.col("channel_id") == F.col("_cid")) & (F.col("extraction_date") == F.col("_day"))
    return gold_videos.join(snap, cond, "left").drop("_cid", "_day")
