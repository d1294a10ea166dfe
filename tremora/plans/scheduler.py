"""The daily scheduler run, as one distributed job over every scheduled job.

Jobs whose latest status is ``JOB_SCHEDULED`` are planned together: each
job's patterns select the fetch rows of the archive's backfill plan from its
resume day (or start) up to its end, its byte limit decides which of those
days run today, and the union of all running channel-days is fetched from
the source into the archive in one write (a channel-day wanted by several
jobs is fetched once).  Every job then gets its new state: completed when
nothing is left, otherwise scheduled again with ``resume_ts`` at the first
day that did not run.  ``run_order`` is the order a serial fetcher would
take them in: priority descending (null means 1), then submission order.
New log events are written under a folder named for the run, so rerunning
the same run replaces them instead of appending twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions.timeutil import to_timestamp
from tremora.operators import epochs
from tremora.operators import jobs as job_ops
from tremora.plans import sync

RESULT_COLUMNS = ["job_id", "user_name", "priority", "run_order", "days_planned", "days_run",
                  "bytes", "new_status", "resume_ts"]


def scheduled_jobs(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Jobs whose latest status is ``JOB_SCHEDULED``, with priority and last seq."""
    flags = job_ops.state_flags(events).where(F.col("status") == "JOB_SCHEDULED")
    last_seq = events.groupBy("job_id").agg(F.max("seq").alias("_last_seq"))
    return (jobs.join(flags.select("job_id"), "job_id", "left_semi")
            .join(last_seq, "job_id", "left")
            .withColumn("priority", F.coalesce("priority", F.lit(1)).cast("int")))


def run_scheduled_jobs(jobs: DataFrame, events: DataFrame, source: DataFrame, root: str,
                       channels: DataFrame, status: DataFrame, run_ts, events_out: str,
                       threshold_s: float | None = 300.0, qc: bool = True) -> DataFrame:
    """Run every scheduled job once; write new log events; one result row per job."""
    run_at = to_timestamp(run_ts)
    todo_jobs = scheduled_jobs(jobs, events).checkpoint()
    bounds = todo_jobs.agg(F.min(F.to_date(F.coalesce("resume_ts", "start_ts"))).alias("lo"),
                           F.max(F.to_date("end_ts")).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi is None or hi <= lo:
        lo = hi = run_at.date()
    expected = epochs.expected_channel_days(channels, lo, hi - _dt.timedelta(days=1)
                                            if hi > lo else hi).checkpoint()
    plan = sync.plan_archive(source, root, expected, status, threshold_s, qc)
    rows = job_ops.job_plan_rows(todo_jobs, plan.where("fetch"), from_resume=True)
    est = F.col("rate") * (F.lit(86400.0) - F.col("local_s"))
    day_bytes = (rows.groupBy("job_id", "day")
                 .agg(F.round(F.lit(8.0) * F.sum(est)).cast("long").alias("bytes")))
    budget = job_ops.apply_budget(day_bytes, todo_jobs).checkpoint()
    running = budget.where("runs").select("job_id", "day")
    todo = (rows.join(running, ["job_id", "day"], "left_semi")
            .select(*sync.CHANNEL_DAY).distinct().checkpoint())
    sync.fetch_into_archive(source, root, todo, plan)

    per_job = budget.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("days_planned"),
        F.sum(F.col("runs").cast("long")).alias("days_run"),
        F.sum(F.when(F.col("runs"), F.col("bytes")).otherwise(0)).alias("bytes"),
        F.min(F.when(~F.col("runs"), F.col("day"))).alias("_next_day"))
    order = [F.col("priority").desc(), F.col("seq").asc(), F.col("job_id").asc()]
    ranked = job_ops.global_rank(todo_jobs.join(per_job, "job_id", "left"), order, "run_order")
    result = (ranked
              .select("job_id", "user_name", "priority", "_last_seq", "run_order",
                      F.coalesce("days_planned", F.lit(0)).alias("days_planned"),
                      F.coalesce("days_run", F.lit(0)).cast("long").alias("days_run"),
                      F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                      F.when(F.col("_next_day").isNull(), "JOB_COMPLETED")
                      .otherwise("JOB_SCHEDULED").alias("new_status"),
                      F.to_timestamp(F.col("_next_day")).alias("resume_ts"))
              .checkpoint())
    run_at_lit = F.lit(run_at)
    new_events = (result.select("job_id", (F.col("_last_seq") + 1).cast("int").alias("seq"),
                                run_at_lit.alias("ts"), F.lit("JOB_PROCESSING").alias("status"))
                  .unionByName(result.select("job_id",
                                             (F.col("_last_seq") + 2).cast("int").alias("seq"),
                                             run_at_lit.alias("ts"),
                                             F.col("new_status").alias("status"))))
    folder = f"{events_out.rstrip('/')}/run={run_at.strftime('%Y%m%dT%H%M%S')}"
    new_events.write.mode("overwrite").parquet(folder)
    return result.select(*RESULT_COLUMNS)
