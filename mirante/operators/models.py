"""Models fitted on the gold tables.

* next-day views: ordinary least squares from sufficient statistics (``XᵀX``, ``Xᵀy``), summed by
  one distributed aggregation; only the small matrix reaches the driver to be solved;
* tier promotion: logistic regression (Spark ML) on per-channel, per-day growth features;
* channel segments: k-means (Spark ML) on log-scaled subscribers, videos and views.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import TIER_FLAGS
from .analytics import channel_state, tier, video_day, with_video_id

GROWTH_TERMS = ["intercept", "log_views", "log_likes", "log_comments", "age_days"]


def growth_pairs(gold_videos: DataFrame) -> DataFrame:
    """``(y, features…)`` for each video seen on consecutive dates ``d`` and ``d+1``."""
    daily = video_day(gold_videos)
    published = with_video_id(gold_videos).groupBy("video_id").agg(F.min("date").alias("_pub"))
    today = daily.where((F.col("views") > 0) & F.col("likes").isNotNull() & F.col("comments").isNotNull())
    tomorrow = daily.where(F.col("views") > 0).select(
        "video_id", F.date_sub("extraction_date", 1).alias("extraction_date"), F.col("views").alias("_next"))
    pairs = today.join(tomorrow, ["video_id", "extraction_date"]).join(published, "video_id", "left")
    return pairs.select(
        F.log(F.col("_next")).alias("y"),
        F.lit(1.0).alias("intercept"),
        F.log(F.col("views")).alias("log_views"),
        F.log1p(F.col("likes")).alias("log_likes"),
        F.log1p(F.col("comments")).alias("log_comments"),
        F.coalesce(F.datediff("extraction_date", "_pub"), F.lit(0)).cast("double").alias("age_days"),
    )


def fit_least_squares(spark: SparkSession, rows: DataFrame, terms: list[str], target: str = "y") -> DataFrame:
    """OLS coefficients, training R² and row count as ``(term, value)`` rows."""
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(terms) for b in terms[i:]]
    sums += [F.sum(F.col(a) * F.col(target)).alias(f"{a}*y") for a in terms]
    sums += [F.sum(F.col(target) * F.col(target)).alias("y*y"), F.sum(target).alias("y"),
             F.count(F.lit(1)).alias("n")]
    s = rows.agg(*sums).first().asDict()
    k, n = len(terms), s["n"]
    if not n:
        return spark.createDataFrame([(t, None) for t in terms] + [("r2", None), ("pairs", 0.0)],
                                     "term string, value double")
    xtx = np.zeros((k, k))
    for i, a in enumerate(terms):
        for j, b in enumerate(terms[i:], start=i):
            xtx[i, j] = xtx[j, i] = s[f"{a}*{b}"]
    xty = np.array([s[f"{a}*y"] for a in terms])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    sse = s["y*y"] - 2 * beta @ xty + beta @ xtx @ beta
    sst = s["y*y"] - s["y"] ** 2 / n
    r2 = float(1 - sse / sst) if sst > 0 else None
    out = [(t, float(b)) for t, b in zip(terms, beta)] + [("r2", r2), ("pairs", float(n))]
    return spark.createDataFrame(out, "term string, value double")


def views_growth_model(spark: SparkSession, gold_videos: DataFrame) -> DataFrame:
    return fit_least_squares(spark, growth_pairs(gold_videos), GROWTH_TERMS)


# --- tier promotion --------------------------------------------------------------------------

PROMOTION_HORIZON_DAYS = 7
PROMOTION_FEATURES = ["log_gap", "growth_7d", "share_of_way", "days_seen_7d", "trending_videos"]


def promotion_features(gold_channels: DataFrame, gold_videos: DataFrame) -> DataFrame:
    """Per channel and day: features from the past week and whether a higher tier is reached within
    the next seven days (label, NULL when those days are not observed yet).

    Features read the same in every tier: ``log_gap`` is the log distance to the next threshold,
    ``growth_7d`` the log growth over the past week, ``share_of_way`` the past week's growth
    as a share of itself and the gap (0.5 and more when another such week suffices), plus how often the
    channel was seen and how many videos trended."""
    daily = (
        gold_channels.where(F.col("channel_id").isNotNull() & F.col("subscriptions").isNotNull())
        .groupBy("channel_id", "extraction_date").agg(F.max("subscriptions").alias("subs"))
        .withColumn("tier", tier("subs"))
        .withColumn("_t", F.unix_date("extraction_date"))
    )
    videos = (
        with_video_id(gold_videos).where(F.col("channel_id").isNotNull())
        .groupBy("channel_id", "extraction_date").agg(F.countDistinct("video_id").alias("trending_videos"))
    )
    past = Window.partitionBy("channel_id").orderBy("_t").rangeBetween(-PROMOTION_HORIZON_DAYS, -1)
    thresholds = [n for _, n in TIER_FLAGS]
    next_threshold = F.coalesce(*[F.when(F.col("tier") == i, F.lit(float(n))) for i, n in enumerate(thresholds)],
                                F.lit(float(thresholds[-1])))
    future = Window.partitionBy("channel_id").orderBy("_t").rangeBetween(1, PROMOTION_HORIZON_DAYS)
    last_day = daily.agg(F.max("_t")).scalar()
    feats = (
        daily.join(videos, ["channel_id", "extraction_date"], "left")
        .withColumn("trending_videos", F.coalesce("trending_videos", F.lit(0)).cast("double"))
        .withColumn("growth_7d", F.coalesce(F.log1p("subs") - F.log1p(F.min("subs").over(past)), F.lit(0.0)))
        .withColumn("log_gap", F.log(next_threshold) - F.log1p("subs"))
        .withColumn("share_of_way", F.coalesce(
            F.greatest("growth_7d", F.lit(0.0)) / F.nullif(F.greatest("growth_7d", F.lit(0.0)) + F.col("log_gap"), F.lit(0.0)), F.lit(0.0)))
        .withColumn("days_seen_7d", F.count(F.lit(1)).over(past).cast("double"))
        .withColumn("_future_tier", F.max("tier").over(future))
        .withColumn("label", F.when(F.col("_t") + PROMOTION_HORIZON_DAYS <= last_day,
                                    (F.coalesce("_future_tier", F.col("tier")) > F.col("tier")).cast("double")))
        .withColumn("tier", F.col("tier").cast("double"))
    )
    return feats.where(F.col("tier") < 3)


def tier_promotion(spark: SparkSession, gold_channels: DataFrame, gold_videos: DataFrame,
                   holdout_days: int = 21) -> DataFrame:
    """Probability that each channel reaches its next tier within seven days of its latest day.

    Trains a class-weighted logistic regression on labelled days before a time cut and reports
    held-out AUC on the labelled days after it (NULL when those days hold only one class). One row per channel (its latest observed day): ``channel_id``,
    ``extraction_date``, ``tier``, ``probability``, ``predicted`` and the model's ``holdout_auc``.
    """
    feats = VectorAssembler(inputCols=PROMOTION_FEATURES, outputCol="features").transform(
        promotion_features(gold_channels, gold_videos))
    labelled = feats.where(F.col("label").isNotNull())
    last = labelled.agg(F.max("_t")).first()[0] or 0
    # Labels look a promotion horizon ahead, so training ends that long before the held-out days begin.
    train = labelled.where(F.col("_t") <= last - holdout_days - PROMOTION_HORIZON_DAYS)
    test = labelled.where(F.col("_t") > last - holdout_days)
    held_out = train.select("label").distinct().count() == 2
    if not held_out:  # too little history for both: fit on all of it and report no held-out figure
        train = labelled
    latest = channel_state(feats, ["channel_id", "extraction_date", "_t"]).select("channel_id", "_t")
    if train.select("label").distinct().count() < 2:  # nothing to learn from yet
        return feats.join(latest, ["channel_id", "_t"]).select(
            "channel_id", "extraction_date", F.col("tier").cast("int").alias("tier"), F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("boolean").alias("predicted"), F.lit(None).cast("double").alias("holdout_auc"))
    # Promotions are rare: weight each class by the inverse of its share so both count equally.
    positives, total = train.agg(F.sum("label"), F.count(F.lit(1))).first()
    positives = positives or 0.0
    weight = F.when(F.col("label") == 1, F.lit(total / (2.0 * positives) if positives else 1.0)).otherwise(
        F.lit(total / (2.0 * (total - positives)) if total > positives else 1.0))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="_weight", maxIter=50,
                               regParam=0.01).fit(train.withColumn("_weight", weight))
    auc = None
    if held_out and test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    scored = model.transform(feats.join(latest, ["channel_id", "_t"]))
    return scored.select(
        "channel_id", "extraction_date", F.col("tier").cast("int").alias("tier"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


# --- segments --------------------------------------------------------------------------------

SEGMENT_FEATURES = ["log_subscriptions", "log_videos", "log_views"]


def channel_segments(gold_channels: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Each channel's latest snapshot assigned to one of ``k`` segments of size, output and reach.

    Segments are k-means clusters of standardised log counts, numbered by ascending mean
    subscribers; each row carries its segment's mean subscribers, videos and views.
    """
    cols = ["channel_id", "subscriptions", "videos", "views", "extraction_date"]
    latest = channel_state(gold_channels.select(*cols), cols).where(
        F.col("subscriptions").isNotNull() & F.col("videos").isNotNull() & F.col("views").isNotNull())
    logs = latest.select(
        "channel_id", "extraction_date", "subscriptions", "videos", "views",
        F.log1p("subscriptions").alias("log_subscriptions"), F.log1p("videos").alias("log_videos"),
        F.log1p("views").alias("log_views"))
    points = logs.select(*SEGMENT_FEATURES).distinct().count()
    if points == 0:
        return logs.select("channel_id", "extraction_date", F.lit(None).cast("int").alias("segment"),
                           "subscriptions", "videos", "views",
                           *[F.lit(None).cast("double").alias(f"segment_{c}") for c in ("subscriptions", "videos", "views")])
    k = min(k, points)
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw").transform(logs)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster").fit(scaled)
    clustered = model.transform(scaled)
    profile = clustered.groupBy("_cluster").agg(
        F.avg("subscriptions").alias("segment_subscriptions"), F.avg("videos").alias("segment_videos"),
        F.avg("views").alias("segment_views"))
    order = Window.orderBy("segment_subscriptions")
    named = profile.withColumn("segment", F.row_number().over(order).cast("int"))
    return clustered.join(F.broadcast(named), "_cluster").select(
        "channel_id", "extraction_date", "segment", "subscriptions", "videos", "views",
        "segment_subscriptions", "segment_videos", "segment_views")
