"""Graph jobs as iterated joins: connected components of channel identifiers, and PageRank over
the graph of channels that trend on the same days.

Both iterate DataFrame steps until a fixed point. Every round is written as a table in a run folder
under the cluster's shared folder and read back: that cuts the lineage (a lost executor recomputes
at most one round) and gives the next round's planner the table's real size, where a checkpoint
would carry the joined plan's size estimate forward and let it grow round after round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.patterns import DEFAULT_SITE, Site, field_patterns
from ..functions.text import first_match
from ..session import drop_dir, materialize, run_dir
from .markup import normalise_markup


def identity_edges(pages: DataFrame, site: Site = DEFAULT_SITE) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of the channel-identity graph from watch pages.

    A page may name a channel id (``externalChannelId``) and a handle (the author link, written
    ``@handle``); a page naming both joins them with an edge. Returns ``(nodes(id), edges(src,dst))``.
    """
    p = field_patterns("videos", site)["channel_id"]
    found = (
        pages.where((F.col("kind") == "video") & F.col("html").isNotNull())
        .select(normalise_markup("html").alias("_page"))
        .select(first_match("_page", p[:1]).alias("ident"), first_match("_page", p[1:]).alias("handle"))
        .select("ident", F.concat(F.lit("@"), "handle").alias("handle"))
    )
    nodes = (
        found.select(F.explode(F.array("ident", "handle")).alias("id")).where(F.col("id").isNotNull()).distinct()
    )
    edges = found.where(F.col("ident").isNotNull() & F.col("handle").isNotNull()).select(
        F.col("ident").alias("src"), F.col("handle").alias("dst")).distinct()
    return nodes, edges


def id_handle_pairs(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct ``(channel_id, handle, extraction_date)`` from watch pages naming both the channel
    id and the author-link handle (written ``@handle``)."""
    p = field_patterns("videos", site)["channel_id"]
    found = (
        pages.where((F.col("kind") == "video") & F.col("html").isNotNull())
        .select("extraction_date", normalise_markup("html").alias("_page"))
        .select("extraction_date", first_match("_page", p[:1]).alias("channel_id"),
                first_match("_page", p[1:]).alias("_handle"))
    )
    return found.where(F.col("channel_id").isNotNull() & F.col("_handle").isNotNull()).select(
        "channel_id", F.concat(F.lit("@"), "_handle").alias("handle"), "extraction_date").distinct()


def handle_changes(pairs: DataFrame) -> DataFrame:
    """Days on which a channel's handle differs from its previous observed day.

    A channel's handle on a day is the smallest handle its pages gave that day. One row per change:
    ``channel_id, extraction_date, prev_date, old_handle, new_handle``. The window per channel holds
    one row per day it was seen.
    """
    daily = pairs.groupBy("channel_id", "extraction_date").agg(F.min("handle").alias("new_handle"))
    w = Window.partitionBy("channel_id").orderBy("extraction_date")
    return (
        daily.withColumn("prev_date", F.lag("extraction_date").over(w))
        .withColumn("old_handle", F.lag("new_handle").over(w))
        .where(F.col("prev_date").isNotNull() & (F.col("old_handle") != F.col("new_handle")))
        .select("channel_id", "extraction_date", "prev_date", "old_handle", "new_handle")
    )


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: each node labelled with the smallest id of its component."""
    stars = component_stars(spark, edges.select("src", "dst"))
    return nodes.select("id").join(stars, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def component_stars(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node that has an edge and is not its component's smallest id.

    Alternating star steps: a *large star* links every larger neighbour of a node to the smallest id
    around it, a *small star* does the same with its smaller neighbours. The edges of a component
    shrink to one star around its smallest id in about log(n) rounds, whatever the length of its
    longest chain; the loop ends only when a round changes nothing. Both steps are aggregations and
    equi-joins, so a node with very many edges is split by adaptive execution.
    """
    folder = run_dir(spark, "components")
    current = materialize(spark, edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), f"{folder}/0")
    seen, round_no = _edge_digest(current), 0
    while seen[0]:
        round_no += 1
        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("_low")).select(
            "src", F.least("src", "_low").alias("_low"))
        large = both.join(low, "src").where(F.col("dst") > F.col("src")).select(
            F.col("dst").alias("src"), F.col("_low").alias("dst")).distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("_low"))
        small = large.join(low, "src").select(F.explode(F.array(
            F.struct("src", F.col("_low").alias("dst")), F.struct(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        )).alias("e")).select("e.src", "e.dst").where(F.col("src") != F.col("dst")).distinct()
        current = materialize(spark, small, f"{folder}/{round_no}")
        drop_dir(spark, f"{folder}/{round_no - 1}")
        digest = _edge_digest(current)
        if digest == seen:
            break
        seen = digest
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def _edge_digest(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())


def canonical_identifiers(components: DataFrame) -> DataFrame:
    """``(identifier, canonical)``: the smallest ``UC…`` id of the component, else its smallest id."""
    canon = components.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col("id").startswith("UC"), F.col("id"))), F.min("id")).alias("canonical"))
    return components.join(canon, "component").select(F.col("id").alias("identifier"), "canonical")


def pagerank_co_trending(spark: SparkSession, membership: DataFrame, damping: float = 0.85,
                         rel_tol: float = 1e-7) -> DataFrame:
    """PageRank over channels linked by the days they trend together.

    ``membership`` holds distinct ``(node, day)`` pairs. The weight of ``a—b`` is the number of
    days both appear. Instead of listing pairs, each round routes score through day nodes:
    ``x(a) = score(a) / W(a)`` with ``W(a) = Σ_{d∋a} (|d| − 1)``, ``S_d = Σ_{a∈d} x(a)``, and ``b``
    receives ``Σ_{d∋b} (S_d − x(b))``. Nodes with ``W = 0`` spread their score evenly; teleport is
    uniform.

    Stopping rule: changes shrink by about ``damping`` a round, so what is still to come is about
    ``damping / (1 - damping)`` times the last change. The loop ends when that is within ``rel_tol`` of every
    channel's own score; the test does not depend on how many channels there are.
    """
    folder = run_dir(spark, "pagerank")
    sizes = membership.groupBy("day").agg(F.count(F.lit(1)).alias("_size"))
    member = materialize(spark, membership.join(sizes, "day"), f"{folder}/membership")
    weights = member.groupBy("node").agg(
        F.sum(F.col("_size") - 1).alias("w"), F.count(F.lit(1)).alias("days"))
    n = weights.count()
    if n == 0:
        return weights.select("node", F.lit(0.0).alias("score"))
    # Start near the fixed point: for symmetric weights the walk without teleport settles in
    # proportion to weighted degree, so mix that with the uniform teleport share.
    total_w = weights.agg(F.sum("w")).first()[0] or 0
    start = F.lit((1.0 - damping) / n) + (F.lit(damping) * F.col("w") / F.lit(total_w) if total_w else F.lit(damping / n))
    start_sum = weights.select(F.sum(start)).first()[0]
    score = materialize(spark, weights.select("node", "w", "days", (start / F.lit(start_sum)).alias("score")),
                        f"{folder}/score-0")
    dangling = score.agg(F.sum(F.when(F.col("w") == 0, F.col("score")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    stop_at = rel_tol * (1.0 - damping) / damping
    for round_no in itertools.count(1):
        x = F.when(F.col("w") > 0, F.col("score") / F.col("w")).otherwise(F.lit(0.0))
        per_day = member.join(score.select("node", x.alias("x")), "node").groupBy("day").agg(F.sum("x").alias("s"))
        reached = member.join(per_day, "day").groupBy("node").agg(F.sum("s").alias("_sum_s"))
        inflow = F.coalesce(F.col("_sum_s"), F.lit(0.0)) - F.col("days") * x
        new_score = F.lit(base) + F.lit(damping) * (inflow + F.lit(dangling / n))
        new = materialize(spark, score.join(reached, "node", "left").select(
            "node", "w", "days", new_score.alias("score"), F.abs(new_score / F.col("score") - 1).alias("_delta")),
            f"{folder}/score-{round_no}")
        delta, dangling = new.agg(F.max("_delta"), F.sum(F.when(F.col("w") == 0, F.col("score")))).first()
        dangling = dangling or 0.0
        score = new.select("node", "w", "days", "score")
        drop_dir(spark, f"{folder}/score-{round_no - 1}")
        if delta is None or delta <= stop_at:
            break
    return score.select("node", "score")
