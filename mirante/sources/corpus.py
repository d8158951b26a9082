"""Page corpora stored as JSON arrays of HTML strings (one file per crawl run and page kind).

A file holds no URL, status or time, so each page gets its position in the file; ``kind`` and
``extraction_date`` come from the caller. A JSON file is one value and cannot be split, so each
file is read by one task; many files read in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_corpus(spark: SparkSession, path: str, kind: str, extraction_date: dt.date) -> DataFrame:
    """Pages of JSON-array files at ``path`` as capture rows: ``capture_id`` derived from the file
    and position, ``kind``, ``html``, ``extraction_date``; ``url``, ``status``, ``error`` and
    ``fetched_at`` are unknown (NULL)."""
    files = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    pages = files.select("_file", F.posexplode(F.from_json("value", "array<string>")).alias("_pos", "html"))
    return pages.select(
        F.abs(F.xxhash64("_file", "_pos")).alias("capture_id"),
        F.lit(kind).alias("kind"),
        F.lit(None).cast("string").alias("url"),
        "html",
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.lit(extraction_date).alias("extraction_date"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
    )
