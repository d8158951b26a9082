"""Bronze, silver and gold as DataFrame operations.

* **bronze**: landed daily files, all strings, partitioned by landing ``day``;
* **silver**: typed history partitioned by ``extraction_date``. A load appends only rows not yet
  stored, counting multiplicity, so reruns and re-landings add nothing and history grows linearly;
* **gold**: every distinct silver row once; channels also get subscriber-tier flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.conform import conform_value
from ..schemas import TABLES, TIER_FLAGS, column_names

# Copies of one row emitted per generated record when a load appends many copies of it; bounds the
# work of one task when a single row must be appended very many times.
COPY_CHUNK = 10_000


def history_union(silver: DataFrame, batch: DataFrame, schema: StructType) -> DataFrame:
    """History plus a new batch, matched by column name, in schema order."""
    cols = column_names(schema)
    return silver.select(*cols).unionByName(batch.select(*cols))


def gold_rows(silver: DataFrame, schema: StructType) -> DataFrame:
    """Every distinct row once; equality over all columns, NULL equal to NULL."""
    return silver.select(*column_names(schema)).distinct()


def with_tiers(channels: DataFrame) -> DataFrame:
    """Adds the inclusive, cumulative subscriber-tier flags (NULL when subscriptions is NULL)."""
    return channels.withColumns({name: F.col("subscriptions") >= F.lit(n) for name, n in TIER_FLAGS})


def gold_videos(silver_videos: DataFrame) -> DataFrame:
    return gold_rows(silver_videos, TABLES["videos"])


def gold_channels(silver_channels: DataFrame) -> DataFrame:
    return with_tiers(gold_rows(silver_channels, TABLES["channels"]))


def conformed_batch(landed: DataFrame, table: str) -> DataFrame:
    """Landed rows typed into the silver schema, keeping the landing ``day`` first."""
    schema = TABLES[table]
    return landed.select("day", *[conform_value(f.name, f.dataType).alias(f.name) for f in schema.fields])


def rows_to_append(batch: DataFrame, stored: DataFrame, schema: StructType) -> DataFrame:
    """Rows of a (possibly multi-day) batch that silver lacks, with multiplicity.

    ``batch`` has a landing ``day`` column. Each distinct row ``r`` must end with
    ``max(stored(r), max_d batch_d(r))`` copies, so ``max(0, max_d batch_d(r) - stored(r))`` copies
    are appended. Counting is one aggregation over the union of the batch's per-day counts and the
    stored counts of the batch's dates only (partition pruning keeps the rest of silver unread).
    Rows compare on every column, NULL equal to NULL.
    """
    cols = column_names(schema)
    need = (
        batch.groupBy("day", *cols).agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*cols).agg(F.max("n").alias("need"), F.lit(0).cast("bigint").alias("have"))
    )
    # Stored rows of the batch's dates only: a broadcast semi-join on the partition column lets
    # Spark prune the other dates' files (dates are bounded by the calendar); rows without a date
    # sit in their own partition and are read by a static filter.
    dates = batch.select("extraction_date").where(F.col("extraction_date").isNotNull()).distinct()
    same_days = stored.select(*cols).join(F.broadcast(dates), "extraction_date", "left_semi")
    undated = stored.select(*cols).where(F.col("extraction_date").isNull())
    have = (
        same_days.unionByName(undated)
        .groupBy(*cols).agg(F.lit(0).cast("bigint").alias("need"), F.count(F.lit(1)).alias("have"))
    )
    missing = (
        need.unionByName(have)
        .groupBy(*cols).agg((F.max("need") - F.sum("have")).alias("copies"))
        .where(F.col("copies") > 0)
    )
    return replicate(missing, "copies").select(*cols)


def replicate(rows: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times, without loading one task with a hot row.

    Rows needing at most ``COPY_CHUNK`` copies expand where they are. A row needing more first
    becomes ``ceil(n / COPY_CHUNK)`` chunk records, which are hash-distributed by chunk number, and
    each chunk then expands to at most ``COPY_CHUNK`` copies. Both branches read the same shuffle
    output of ``rows`` (Spark reuses the exchange), so ``rows`` is computed once.
    """
    n = F.col(count_col)
    cols = [c for c in rows.columns if c != count_col]
    one = F.lit(1).cast("bigint")
    small = rows.where(n <= COPY_CHUNK).withColumn("_copy", F.explode(F.sequence(one, n)))
    chunks = (
        rows.where(n > COPY_CHUNK)
        .withColumn("_chunk", F.explode(F.sequence(one, F.ceil(n / COPY_CHUNK))))
        .withColumn("_size", F.least(F.lit(COPY_CHUNK).cast("bigint"), n - (F.col("_chunk") - 1) * COPY_CHUNK))
        .repartition("_chunk")
        .withColumn("_copy", F.explode(F.sequence(one, F.col("_size"))))
    )
    return small.select(*cols).unionByName(chunks.select(*cols))
