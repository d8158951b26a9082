"""Pages as shared parts: equal stretches of text are stored once, whatever page they come from.

A page is cut where the text itself says so: after a character at which a hash of the last bytes meets a condition. Text that
is inserted or removed shifts the rest, but the cuts move along with it, so only the parts around a change are new. A stretch
without a cut is divided where the hash is lowest, which text that repeats itself reaches at the same place each time.

``parts`` holds each distinct part under its hash with the capture it was stored for; ``recipes`` lists the parts of each
capture's page. New days add to both and rewrite neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, run_dir
from ..sources import store

#: Bytes that decide on a cut, the mean length of a part, and the longest.
WINDOW, MEAN_BYTES, LONGEST = 32, 1024, 6144
#: Folders that the parts are dealt into by hash, so that a load looks only for hashes of their own folder.
BUCKETS = 16

_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
PARTS = "hash string, part string, stored_for bigint, bucket int"
RECIPES = "capture_id bigint, parts array<string>, extraction_date date"


def cut(page: str) -> list[str]:
    """The parts of a page; joined they are the page again."""
    data = np.frombuffer(page.encode(), np.uint8)
    hashes, ends = np.zeros(0, np.uint64), []
    if len(data) >= WINDOW:
        hashes, size = _CODES[data], 1
        while size < WINDOW:  # the hash of 2n bytes from those of n bytes
            hashes = hashes[:-size] * np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64)) + hashes[size:]
            size *= 2
        hashes ^= hashes >> np.uint64(32)
        ends = (np.flatnonzero(hashes % np.uint64(MEAN_BYTES) == 0) + WINDOW).tolist()

    def whole(end: int) -> int:
        """The end of the character that ``end`` lies in."""
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        return end

    out, start = [], 0
    for end in [*map(whole, ends), len(data)]:
        while start < end:
            stop = end
            if end - start > LONGEST:
                low = start + LONGEST // 2
                stop = whole(low + int(hashes[low - WINDOW:start + LONGEST - WINDOW - 3].argmin()))
            out.append(data[start:stop].tobytes().decode())
            start = stop
    return out


def archive_parts(spark: SparkSession, pages: DataFrame, archive_dir: str) -> None:
    """Add captures (``capture_id, html, extraction_date``) to the archive; those already there, and parts it has, are skipped.

    Every recipe is written after its parts, so a load that was stopped can simply run again.
    """
    parts_dir, recipes_dir, folder = f"{archive_dir}/parts", f"{archive_dir}/recipes", run_dir(spark, "page-parts")
    known = store.read_or_empty(spark, recipes_dir, spark.createDataFrame([], RECIPES).schema).select("capture_id")
    new = pages.select("capture_id", "html", "extraction_date").join(known, "capture_id", "left_anti")

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64)
                parts = [None if page is None else cut(page) for page in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("capture_id"), rows.column("extraction_date"), pa.array(parts, pa.list_(pa.string()))],
                                                 names=["capture_id", "extraction_date", "parts"])

    divided = materialize(spark, new.mapInArrow(divide, "capture_id bigint, extraction_date date, parts array<string>"), f"{folder}/divided")
    name = lambda part: F.sha2(part, 256)
    each = divided.select(F.col("capture_id").alias("stored_for"), F.explode("parts").alias("part")).withColumn("hash", name(F.col("part")))
    stored = store.read_or_empty(spark, parts_dir, spark.createDataFrame([], PARTS).schema).select("hash")
    fresh = each.groupBy("hash").agg(F.min("stored_for").alias("stored_for"), F.min("part").alias("part")).join(stored, "hash", "left_anti")
    store.append(fresh.select("hash", "part", "stored_for", F.pmod(F.xxhash64("hash"), F.lit(BUCKETS)).cast("int").alias("bucket")), parts_dir, "bucket")
    store.append(divided.select("capture_id", F.transform("parts", name).alias("parts"), "extraction_date"), recipes_dir, "extraction_date")


def read_parts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """``capture_id, html, new_bytes`` of every archived capture; ``new_bytes`` are those of the parts stored for it."""
    parts = store.read_or_empty(spark, f"{archive_dir}/parts", spark.createDataFrame([], PARTS).schema)
    recipes = store.read_or_empty(spark, f"{archive_dir}/recipes", spark.createDataFrame([], RECIPES).schema)
    placed = recipes.select("capture_id", F.posexplode("parts").alias("at", "hash")).join(parts.select("hash", "part"), "hash")
    pages = placed.groupBy("capture_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "part"))), lambda p: p["part"]), "").alias("html"))
    sizes = parts.groupBy(F.col("stored_for").alias("capture_id")).agg(F.sum(F.octet_length("part")).alias("new_bytes"))
    html = F.when(F.size("parts") == 0, F.lit("")).otherwise(F.col("html"))
    return recipes.join(pages, "capture_id", "left").join(sizes, "capture_id", "left").select(
        "capture_id", F.when(F.col("parts").isNotNull(), html).alias("html"), F.coalesce("new_bytes", F.lit(0)).alias("new_bytes"))
