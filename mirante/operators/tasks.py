"""Scheduler history: failed task runs and where a stopped daily chain resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The daily chain, in run order: (dag_id, task_id).
DAILY_CHAIN = [
    ("daily_extract", "make_day_folder"),
    ("daily_extract", "discover_trending"),
    ("daily_extract", "extract_videos"),
    ("daily_extract", "extract_channels"),
    ("bronze_upload", "land_files"),
    ("silver_load", "bootstrap_tables"),
    ("silver_load", "load_channels"),
    ("silver_load", "load_videos"),
    ("gold_publish", "publish_channels"),
    ("gold_publish", "publish_videos"),
]

RUN_KEY = ["dag_id", "task_id", "run_date"]


def failed_tasks(attempts: DataFrame) -> DataFrame:
    """Task runs whose final attempt (largest try_number, then largest attempt_id) did not end
    in ``success``, with their number of attempts and latest end time."""
    runs = attempts.groupBy(*RUN_KEY).agg(
        F.max(F.struct("try_number", "attempt_id", "state")).alias("_final"),
        F.count(F.lit(1)).alias("tries"),
        F.max("ended_at").alias("last_end"),
    )
    return runs.where(~F.col("_final.state").eqNullSafe(F.lit("success"))).select(
        "run_date", "dag_id", "task_id", F.col("_final.state").alias("final_state"), "tries", "last_end")


def resume_points(attempts: DataFrame, chain: list[tuple[str, str]] = DAILY_CHAIN) -> DataFrame:
    """For each calendar day between the first and last run date, the first task of the chain
    that has not succeeded, and its number of attempts that day (0 if none)."""
    per_task = attempts.groupBy(*RUN_KEY).agg(
        F.bool_or(F.col("state") == "success").alias("ok"), F.count(F.lit(1)).alias("attempts"))
    days = attempts.groupBy().agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("run_date"))
    steps = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(d).alias("dag_id"), F.lit(t).alias("task_id"))
        for i, (d, t) in enumerate(chain)
    ])
    expected = days.select("run_date", F.explode(steps).alias("_s")).select(
        "run_date", "_s.pos", "_s.dag_id", "_s.task_id")
    status = expected.join(per_task, RUN_KEY, "left").where(~F.coalesce("ok", F.lit(False)))
    first = status.groupBy("run_date").agg(
        F.min(F.struct("pos", "dag_id", "task_id", F.coalesce("attempts", F.lit(0)).alias("n"))).alias("_f"))
    return first.select("run_date", F.col("_f.dag_id").alias("dag_id"), F.col("_f.task_id").alias("task_id"),
                        F.col("_f.n").cast("bigint").alias("attempts"))


# Daily start of each job, in minutes after midnight UTC of the day after its run date, in run order.
DAG_SCHEDULE = [("daily_extract", 0), ("bronze_upload", 15), ("silver_load", 30), ("gold_publish", 45)]


def schedule_overruns(attempts: DataFrame) -> DataFrame:
    """Per run date and job: when its attempts started and ended, and whether they ran past the
    scheduled start of the next job of the chain (the next day's extraction for the last job).

    Attempts that never started (no ``started_at``) are left out of the times.
    """
    starts = dict(DAG_SCHEDULE)
    following = {d: (DAG_SCHEDULE[i + 1][1] if i + 1 < len(DAG_SCHEDULE) else 24 * 60 + DAG_SCHEDULE[0][1])
                 for i, (d, _) in enumerate(DAG_SCHEDULE)}
    minute = F.lit(60_000_000)
    day_start = (F.unix_date("run_date").cast("bigint") + 1) * F.lit(86_400_000_000)
    scheduled = F.coalesce(*[F.when(F.col("dag_id") == d, F.lit(m)) for d, m in starts.items()])
    deadline = F.coalesce(*[F.when(F.col("dag_id") == d, F.lit(m)) for d, m in following.items()])
    runs = attempts.where(F.col("started_at").isNotNull()).groupBy("run_date", "dag_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )
    return runs.select(
        "run_date", "dag_id", "attempts", "first_start", "last_end",
        ((F.unix_micros("last_end") - F.unix_micros("first_start")) / minute).cast("double").alias("minutes"),
        ((F.unix_micros("first_start") - day_start) / minute - scheduled).cast("double").alias("start_delay_minutes"),
        ((F.unix_micros("last_end") - day_start) / minute > deadline).alias("overran"),
    )
