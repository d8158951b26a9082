"""Schemas of every table the pipeline reads or writes.

Column names and order of ``videos`` and ``channels`` are the daily snapshot layout: one row is an
observation of a video or channel on ``extraction_date``. Counters are BIGINT because view counts
pass 2^31; ``duration`` stays text (``HH:MM:SS``) because it is a clock reading, not an instant.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B = StringType(), LongType(), DateType(), BooleanType()

VIDEOS = _struct(
    ("title", S),
    ("channel_id", S),
    ("channel_link", S),
    ("likes", L),
    ("views", L),
    ("comments", L),
    ("duration", S),
    ("date", D),
    ("thumb", S),
    ("family_friend", B),
    ("extraction_date", D),
)

CHANNELS = _struct(
    ("channel_id", S),
    ("channel_name", S),
    ("icon", S),
    ("banner", S),
    ("subscriptions", L),
    ("videos", L),
    ("views", L),
    ("date_creation", D),
    ("channel_location", S),
    ("extraction_date", D),
)

# Subscriber tiers published on gold channels: flag name and inclusive threshold.
TIER_FLAGS = (
    ("silver_play_button", 100_000),
    ("gold_play_button", 1_000_000),
    ("diamond_play_button", 10_000_000),
)

GOLD_CHANNELS = StructType(CHANNELS.fields + [StructField(n, B, True) for n, _ in TIER_FLAGS])

# One fetch attempt of a page: html is NULL when nothing was received.
PAGES = _struct(
    ("capture_id", L),
    ("kind", S),
    ("url", S),
    ("html", S),
    ("status", IntegerType()),
    ("error", S),
    ("extraction_date", D),
    ("fetched_at", TimestampType()),
)

FRONTIER = _struct(("url", S), ("extraction_date", D))

TASK_ATTEMPTS = _struct(
    ("attempt_id", L),
    ("dag_id", S),
    ("task_id", S),
    ("run_date", D),
    ("try_number", IntegerType()),
    ("state", S),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
)

TABLES = {"videos": VIDEOS, "channels": CHANNELS}


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def bronze_schema(table: str) -> StructType:
    """All-string landing layout of a table, with the landing ``day`` first."""
    return StructType(
        [StructField("day", D, True)]
        + [StructField(f.name, S, True) for f in TABLES[table].fields]
    )


def partition_last(schema: StructType, column: str) -> StructType:
    """Column order of a table partitioned by ``column`` as Spark reads it back (partition last)."""
    return StructType([f for f in schema.fields if f.name != column] + [schema[column]])


def with_url(schema: StructType) -> StructType:
    """A crawl output: the fetched URL first, then the table's columns."""
    return StructType([StructField("url", S, True)] + schema.fields)


# Landed cells that could not be typed, kept for review.
QUARANTINE = _struct(
    ("table_name", S), ("day", D), ("extraction_date", S), ("column_name", S), ("raw_value", S),
)

# Type-2 history of channel attributes: one row per period with unchanged attributes.
SCD2_SCHEMA = _struct(
    ("channel_id", S), ("channel_name", S), ("icon", S), ("banner", S), ("channel_location", S),
    ("valid_from", D), ("valid_to", D), ("is_current", B),
)
