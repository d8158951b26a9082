"""Near-duplicate titles: pairs of videos whose title term sets have a high Jaccard index.

Candidates come from banded MinHash (locality-sensitive hashing) computed with built-in hash
functions: ``BANDS`` bands of ``ROWS`` min-hashes each. Two sets with Jaccard index ``s`` share a
band with probability ``1 - (1 - s^ROWS)^BANDS`` (0.9996 at ``s = 0.8``, 0.02 at ``s = 0.3``), so
dissimilar pairs rarely meet. Videos with identical term sets are first collapsed into one set, so
a title copied thousands of times is one candidate, not thousands; every candidate's exact Jaccard
index is then computed from the term sets and only pairs at or above ``threshold`` are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import title_terms
from .analytics import with_video_id

BANDS = 16
ROWS = 4
MIN_TERMS = 3


def video_term_sets(gold_videos: DataFrame) -> DataFrame:
    """``(video_id, terms)``: union of the terms of all of a video's titles, sorted."""
    terms = with_video_id(gold_videos).where(F.col("title").isNotNull()).select(
        "video_id", F.explode(title_terms("title")).alias("term"))
    return terms.groupBy("video_id").agg(F.array_sort(F.collect_set("term")).alias("terms")).where(
        F.size("terms") >= MIN_TERMS)


def near_duplicate_titles(gold_videos: DataFrame, threshold: float = 0.8) -> DataFrame:
    sets = video_term_sets(gold_videos).withColumn("set_id", F.xxhash64("terms"))
    # One row per distinct term set.
    distinct_sets = sets.groupBy("set_id").agg(F.first("terms").alias("terms"))
    hashes = distinct_sets.select("set_id", F.explode("terms").alias("term")).select(
        "set_id", *[F.xxhash64(F.lit(i), "term").alias(f"h{i}") for i in range(BANDS * ROWS)])
    signatures = hashes.groupBy("set_id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(BANDS * ROWS)])
    bands = signatures.select("set_id", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"h{b * ROWS + r}") for r in range(ROWS)]).alias("bucket"))
        for b in range(BANDS)
    ])).alias("_b")).select("set_id", "_b.band", "_b.bucket")
    left, right = bands.alias("l"), bands.alias("r")
    candidates = left.join(
        right, (F.col("l.band") == F.col("r.band")) & (F.col("l.bucket") == F.col("r.bucket"))
        & (F.col("l.set_id") < F.col("r.set_id"))
    ).select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b")).distinct()
    ta = distinct_sets.select(F.col("set_id").alias("a"), F.col("terms").alias("ta"))
    tb = distinct_sets.select(F.col("set_id").alias("b"), F.col("terms").alias("tb"))
    scored = candidates.join(ta, "a").join(tb, "b").select(
        "a", "b",
        (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).alias("similarity"))
    similar_sets = scored.where(F.col("similarity") >= threshold)
    # Pairs of videos: across similar sets, and within one set (identical terms, similarity 1).
    va = sets.select(F.col("set_id").alias("a"), F.col("video_id").alias("va"))
    vb = sets.select(F.col("set_id").alias("b"), F.col("video_id").alias("vb"))
    across = similar_sets.join(va, "a").join(vb, "b").select("va", "vb", "similarity")
    same = va.join(vb, va["a"] == vb["b"]).where(F.col("va") != F.col("vb")).select(
        "va", "vb", F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(same)
    return pairs.select(
        F.least("va", "vb").alias("video_a"), F.greatest("va", "vb").alias("video_b"), "similarity"
    ).distinct()
