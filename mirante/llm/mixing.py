"""Mixing a corpus to target weights through a tree such as domain, language, source.

A token budget flows from the root to the leaves by weight. A branch cannot take more than its documents
offer in ``max_epochs`` passes; what it leaves over goes to its siblings first, and reaches other branches
only through their common ancestor. Each leaf then takes whole passes over its documents and, for the
rest of its budget, the first documents of one more pass in a seeded order.

Only numbers per leaf are sorted or kept together. A leaf's documents are never ordered as a whole: the
seeded order is a hash, so the end of the last pass is one threshold, found through a histogram of hashes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_dir

#: The histogram of a leaf's hashes has 2**BUCKET_BITS bars.
BUCKET_BITS = 12
#: Leaves up to this number are sent to all executors with their budgets; more are joined by shuffle.
BROADCAST_LEAVES = 200_000


def count_tokens(text: Column) -> Column:
    """Words and single marks of punctuation; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")


def _fill(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Shares each parent's ``budget`` among its children by ``weight``, up to their ``capacity``.

    Children are filled in the order of capacity per weight. One is full if its parent's budget suffices to raise
    everyone not yet full to its level; the others share what is left by weight.
    """
    need = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    by_need = Window.partitionBy(*parent).orderBy("_need", "_name")
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*parent)
    full = F.col("_need") * F.col("_rest") + F.col("_before") <= F.col("budget")
    return (
        nodes.withColumn("_need", need)
        .withColumn("_rest", F.sum("weight").over(rest))
        .withColumn("_before", F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
        .withColumn("_full", F.col("weight").isNotNull() & (F.col("weight") > 0) & full)
        .withColumn("_left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("capacity"))).over(every), F.lit(0.0)))
        .withColumn("_open", F.sum(F.when(~F.col("_full"), F.col("weight"))).over(every))
        .withColumn("budget", F.when(F.col("_full"), F.col("capacity")).when(
            F.col("_open") > 0, F.least("capacity", F.col("weight") * F.col("_left") / F.col("_open"))).otherwise(F.lit(0.0)))
        .drop("_need", "_rest", "_before", "_full", "_left", "_open")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float,
                 max_epochs: int) -> DataFrame:
    """``leaves`` (one row per combination of ``levels``, with its ``tokens``) with the ``budget`` of each.

    ``weights[level][value]`` weighs a value among its siblings; a level without weights, or a value not listed in
    them, has weight 1 or the level's ``"*"``. Weight 0 takes nothing.
    """

    def weight(level: str) -> Column:
        known = weights.get(level, {})
        found = F.lit(float(known.get("*", 1.0)))
        for value, w in known.items():
            found = F.when(F.col(level) == value, F.lit(float(w))).otherwise(found)
        return found

    usable = F.lit(True)
    for level in levels:
        usable = usable & (weight(level) > 0)
    rows = leaves.withColumn("capacity", F.when(usable, F.col("tokens") * float(max_epochs)).otherwise(F.lit(0.0)))
    above = None
    for depth, level in enumerate(levels):
        nodes = rows.groupBy(*levels[:depth + 1]).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight(level))
        nodes = nodes.withColumn("_name", F.col(level))
        if above is None:
            nodes = nodes.withColumn("_root", F.lit(0)).withColumn("budget", F.lit(float(budget)))
            above = _fill(nodes, ["_root"]).select(*levels[:1], "budget")
        else:
            above = _fill(nodes.join(above, levels[:depth]), levels[:depth]).select(*levels[:depth + 1], "budget")
    return leaves.join(above, levels)


def mix_documents(spark: SparkSession, docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                  budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", epoch_col: str = "epoch") -> DataFrame:
    """The chosen documents with all their columns, a row for each pass (``epoch_col``, from 1) that takes them.

    ``levels`` names the tree's levels from the top and says how to read each off a document; a null there is a
    value of its own, ``(none)``. The budget is ``budget_share`` of the tokens that the documents have. A leaf never
    exceeds its budget; rows with one id stand at the same place in the order and are taken together. Documents
    without tokens cost nothing and come with every pass of their leaf. A column of ``docs`` already named ``epoch_col`` is replaced.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    places = [F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in zip(names, levels.values())]
    order = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 1)
    sized = materialize(spark, docs.select(*places, count_tokens(F.col(text_col)).alias("tokens"), order.alias("_order")),
                        f"{run_dir(spark, 'mixing')}/sized")
    leaves = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = sized.agg(F.sum("tokens")).first()[0] or 0
    by_level = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    plan = leaf_budgets(leaves, names, by_level, total * budget_share, max_epochs).withColumn(
        "_passes", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(0)).cast("int")
    ).withColumn("_rest", F.col("budget") - F.col("_passes") * F.col("tokens")).select(*names, "_passes", "_rest")
    plan = materialize(spark, plan, f"{run_dir(spark, 'mixing')}/plan")
    leaf_table = (lambda x: F.broadcast(x)) if plan.count() <= BROADCAST_LEAVES else (lambda x: x)

    # Where the last pass ends: the bar of the histogram first, then the place within that bar.
    bar = F.shiftright("_order", 63 - BUCKET_BITS)
    bars = sized.groupBy(*names, bar.alias("_bar")).agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("_bar"))
    cut_bar = bars.withColumn("_upto", upto).join(leaf_table(plan), names).where("_upto > _rest").groupBy(*names).agg(
        F.min(F.struct("_bar", (F.col("_upto") - F.col("tokens")).alias("_before"), "_rest")).alias("c")).select(*names, "c.*")
    within = sized.withColumn("_bar", bar).join(leaf_table(cut_bar), [*names, "_bar"])
    reached = F.col("_before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("_order"))
    cut = within.withColumn("_reached", reached).where("_reached > _rest").groupBy(*names).agg(F.min("_order").alias("_cut"))

    chosen = materialize(spark, plan.join(cut, names, "left").select(*names, "_passes", "_cut"), f"{run_dir(spark, 'mixing')}/cuts")
    placed = docs.select("*", *places, order.alias("_order")).join(leaf_table(chosen), names)
    partly = F.coalesce((F.col("_order") < F.col("_cut")).cast("int"), F.lit(0))
    placed = placed.withColumn("_copies", F.col("_passes") + partly).where("_copies > 0")
    return placed.withColumn(epoch_col, F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop(
        *names, "_order", "_passes", "_cut", "_copies")
