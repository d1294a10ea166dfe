"""Backfill jobs: state roll-ups, run summaries, byte budgets and priorities.

A job asks for the channel-days matching its station and channel patterns
over ``[start_ts, end_ts)``.  Its status log is append-only and ordered by
``seq`` (timestamps may be skewed).  Everything here is per job or per job
and day, so groups stay as small as one job's date range.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremora.functions.codes import resolve_patterns
from tremora.session import checkpoint_root

JOB_STATES = ("JOB_PENDING", "JOB_CHECK", "JOB_READY", "JOB_SCHEDULED", "JOB_PROCESSING",
              "JOB_ERROR", "JOB_CANCELLED", "JOB_COMPLETED")


def state_flags(events: DataFrame) -> DataFrame:
    """Per job: latest status by ``seq`` and the any-event flags; copies count once."""
    ev = events.dropDuplicates(["job_id", "seq"])
    s = F.col("status")
    return (ev.groupBy("job_id")
            .agg(F.max_by("status", "seq").alias("status"),
                 F.bool_or(s == "JOB_READY").alias("ready"),
                 F.bool_or(s == "JOB_COMPLETED").alias("completed"),
                 F.bool_or(s == "JOB_ERROR").alias("ever_failed"),
                 (~F.bool_or(s.isin("JOB_ERROR", "JOB_CANCELLED", "JOB_COMPLETED")))
                 .alias("active")))


def job_states(jobs: DataFrame, events: DataFrame, users=None, statuses=None) -> DataFrame:
    """Current state and flags of every job, filtered by user and by latest status.

    ``statuses`` are given without the ``JOB_`` prefix, in any case.  Jobs
    without events have a null status and false flags.
    """
    flags = state_flags(events)
    out = (jobs.select("job_id", "user_name", "start_ts", "end_ts", "resume_ts")
           .join(flags, "job_id", "left"))
    for c in ("ready", "completed", "ever_failed", "active"):
        out = out.withColumn(c, F.coalesce(c, F.lit(False)))
    paused = F.coalesce((F.col("start_ts") < F.col("resume_ts"))
                        & (F.col("resume_ts") < F.col("end_ts")), F.lit(False))
    out = out.withColumn("paused", paused)
    if users is not None:
        out = out.where(F.col("user_name").isin(list(users)))
    if statuses is not None:
        wanted = [s.lower().removeprefix("job_") for s in statuses]
        out = out.where(F.lower(F.regexp_replace("status", "^JOB_", "")).isin(wanted))
    return out.select("job_id", "user_name", "status", "ready", "completed", "ever_failed",
                      "active", "paused")


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per job: bytes, stop day, quota flag and ``error`` / ``paused`` / ``completed``.

    The stop day is the earliest day whose request was refused, failed or hit
    the quota; the first such outcome that day (by log id) decides between a
    paused run (quota, a successful stop) and an error.  Both resume there.
    """
    rows = outcomes.where(F.col("job_id").isNotNull())
    bad = F.col("outcome").isin("quota", "failed", "rejected")
    summary = (rows.groupBy("job_id")
               .agg(F.sum("bytes").alias("bytes"),
                    F.min(F.when(bad, F.col("day"))).alias("_stop_day"),
                    F.min_by(F.when(bad, F.col("outcome")),
                             F.when(bad, F.struct("day", "log_id"))).alias("_stop_outcome")))
    status = (F.when(F.col("_stop_outcome").isin("failed", "rejected"), "error")
              .when(F.col("_stop_outcome") == "quota", "paused").otherwise("completed"))
    return summary.select(
        "job_id", F.col("bytes").cast("long").alias("bytes"),
        F.coalesce(F.col("_stop_outcome") == "quota", F.lit(False)).alias("quota"),
        status.alias("run_status"),
        F.when(status != "completed", F.col("_stop_day")).alias("resume_day"))


def bytes_retrieved_daily(outcomes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Bytes retrieved per user and day, with quota hits and the users' byte limits."""
    return (outcomes.where(F.col("job_id").isNotNull())
            .join(jobs.select("job_id", "user_name", "limit_bytes"), "job_id")
            .groupBy("user_name", "day")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum("bytes").cast("long").alias("bytes"),
                 F.sum((F.col("outcome") == "quota").cast("long")).alias("n_quota"),
                 F.max("limit_bytes").alias("max_limit_bytes")))


def job_plan_rows(jobs: DataFrame, plan: DataFrame, from_resume: bool = False) -> DataFrame:
    """Plan rows each job selects: pattern matches on days in its range.

    Patterns resolve against the distinct stations and channels of the plan
    by prefix equi-joins; the plan is then joined on (station, channel).
    """
    stations = resolve_patterns(jobs, ["job_id"], "station", plan, "station")
    channels = resolve_patterns(jobs, ["job_id"], "channel", plan, "channel")
    pairs = stations.join(channels, "job_id")
    first = F.coalesce("resume_ts", "start_ts") if from_resume else F.col("start_ts")
    ranges = jobs.select("job_id", F.to_date(first).alias("_from"),
                         F.to_date("end_ts").alias("_to"))
    return (pairs.join(ranges, "job_id")
            .join(plan, ["station", "channel"])
            .where((F.col("day") >= F.col("_from")) & (F.col("day") < F.col("_to")))
            .drop("_from", "_to"))


def job_day_bytes(jobs: DataFrame, plan: DataFrame) -> DataFrame:
    """Per job and day: estimated download bytes of its fetch rows (8 bytes a sample)."""
    rows = job_plan_rows(jobs, plan.where("fetch"))
    est = F.col("rate") * (F.lit(86400.0) - F.col("local_s"))
    return (rows.groupBy("job_id", "day")
            .agg(F.round(F.lit(8.0) * F.sum(est)).cast("long").alias("bytes"))
            .where(F.col("bytes") > 0))


def apply_budget(day_bytes: DataFrame, jobs: DataFrame, spent_bytes: int = 0) -> DataFrame:
    """Mark which days of each job run within its byte limit.

    A day runs when the bytes spent before it are below the limit, so the day
    that crosses the limit still runs; a limit of 0 is unlimited.
    """
    w = Window.partitionBy("job_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("bytes").over(w), F.lit(0)) + F.lit(spent_bytes)
    return (day_bytes.join(jobs.select("job_id", "limit_bytes"), "job_id")
            .withColumn("spent_before", spent.cast("long"))
            .withColumn("runs", (F.col("limit_bytes") == 0)
                        | (F.col("spent_before") < F.col("limit_bytes")))
            .select("job_id", "day", "bytes", "spent_before", "runs"))


_SCHEDULE_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("run", T.IntegerType()), T.StructField("spent_before", T.LongType())])


def _schedule_one_job(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    limit = int(pdf["limit_bytes"].iloc[0] or 0)
    run, spent, runs, befores = 1, 0, [], []
    for b in pdf["bytes"].astype("int64"):
        if limit > 0 and spent >= limit:
            run, spent = run + 1, 0
        runs.append(run)
        befores.append(spent)
        spent += int(b)
    return pd.DataFrame({"job_id": pdf["job_id"].astype("int64"), "day": pdf["day"],
                         "run": runs, "spent_before": befores})


def backfill_run_schedule(day_bytes: DataFrame, jobs: DataFrame) -> DataFrame:
    """The run on which each outstanding day of a budgeted job gets fetched.

    Each run takes days in order while the bytes it has spent before a day
    are below the limit, then stops; the next run resumes at the next day.
    The fold is sequential within a job, so it runs per job in pandas; a
    job's group holds one row per day of its range.
    """
    return (day_bytes.join(jobs.select("job_id", "limit_bytes"), "job_id")
            .groupBy("job_id").applyInPandas(_schedule_one_job, _SCHEDULE_SCHEMA))


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Consecutive 1-based ranks over a total order, without a single-partition window.

    Rows are range-partitioned on the order and stored once with the number of
    their partition, because a second evaluation may draw other ranges.  Partition
    sizes (one number per partition) give each partition's offset, and a window per
    partition numbers its rows.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    numbered = tagged.withColumn("_n", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.col("_offset") + F.col("_n")).cast("long"))
            .drop("_pid", "_n", "_offset"))


def prioritize_backfill(jobs: DataFrame, events: DataFrame, plan: DataFrame,
                        k: int | None = None) -> DataFrame:
    """Outstanding channel-days of scheduled jobs in the order they should be fetched.

    Priority descending (null means 1), submission order, day, station,
    channel, from each job's resume day.  With ``k`` only the first ``k``
    rows are kept, via a distributed top-k.
    """
    latest = state_flags(events).where(F.col("status") == "JOB_SCHEDULED").select("job_id")
    scheduled = jobs.join(latest, "job_id", "left_semi").withColumn(
        "priority", F.coalesce("priority", F.lit(1)).cast("int"))
    rows = (job_plan_rows(scheduled, plan.where("fetch"), from_resume=True)
            .join(scheduled.select("job_id", "priority", F.col("seq").alias("_seq")), "job_id")
            .select("job_id", "priority", "_seq", "day", "station", "channel", "reason"))
    order = [F.col("priority").desc(), F.col("_seq").asc(), F.col("day").asc(),
             F.col("station").asc(), F.col("channel").asc(), F.col("job_id").asc()]
    if k is not None:
        top = rows.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        ranked = global_rank(rows, order)
    return ranked.select("rank", "job_id", "priority", "day", "station", "channel", "reason")


def job_progress(jobs: DataFrame, plan: DataFrame) -> DataFrame:
    """Per job: how many of its channel-days are done, still to fetch, and the next one."""
    rows = job_plan_rows(jobs, plan).join(
        jobs.select("job_id", F.to_date(F.coalesce("resume_ts", "start_ts")).alias("_resume")),
        "job_id")
    agg = (rows.groupBy("job_id")
           .agg(F.count(F.lit(1)).alias("n_days"),
                F.sum((~F.col("fetch")).cast("long")).alias("n_done"),
                F.sum(F.col("fetch").cast("long")).alias("n_todo"),
                F.min(F.when(F.col("fetch") & (F.col("day") >= F.col("_resume")), F.col("day")))
                .alias("next_day")))
    return (jobs.select("job_id").join(agg, "job_id", "left")
            .select("job_id", F.coalesce("n_days", F.lit(0)).alias("n_days"),
                    F.coalesce("n_done", F.lit(0)).alias("n_done"),
                    F.coalesce("n_todo", F.lit(0)).alias("n_todo"),
                    F.when(F.col("n_days") > 0, F.col("n_done") / F.col("n_days"))
                    .alias("done_share"),
                    "next_day"))


# DuckDB statement of job_states with no user or status filter, used as a test oracle.
JOB_STATES_SQL = """
WITH e AS (SELECT DISTINCT job_id, seq, status FROM job_status_log),
f AS (
  SELECT job_id, arg_max(status, seq) AS status, bool_or(status = 'JOB_READY') AS ready,
         bool_or(status = 'JOB_COMPLETED') AS completed,
         bool_or(status = 'JOB_ERROR') AS ever_failed,
         NOT bool_or(status IN ('JOB_ERROR', 'JOB_CANCELLED', 'JOB_COMPLETED')) AS active
  FROM e GROUP BY job_id)
SELECT j.job_id, j.user_name, f.status, coalesce(f.ready, false) AS ready,
       coalesce(f.completed, false) AS completed, coalesce(f.ever_failed, false) AS ever_failed,
       coalesce(f.active, false) AS active,
       coalesce(j.start_ts < j.resume_ts AND j.resume_ts < j.end_ts, false) AS paused
FROM fetch_jobs j LEFT JOIN f USING (job_id)
"""


def _job_rows_sql() -> str:
    """DuckDB CTEs: the backfill plan with rates, and the plan rows each job selects."""
    from tremora.functions.codes import duck_items, duck_matches
    from tremora.operators.epochs import EXPECTED_CHANNEL_DAYS_SQL
    from tremora.plans.backfill import PLAN_BACKFILL_SQL
    return f"""
WITH plan AS ({PLAN_BACKFILL_SQL}),
ex AS ({EXPECTED_CHANNEL_DAYS_SQL}),
pr AS (SELECT p.*, e.rate FROM plan p JOIN ex e USING (network, station, channel, day)),
jp AS (SELECT job_id, limit_bytes, CAST(start_ts AS DATE) AS d0, CAST(end_ts AS DATE) AS d1,
              CAST(coalesce(resume_ts, start_ts) AS DATE) AS dr,
              {duck_items('station')} AS sp, {duck_items('channel')} AS cp
       FROM fetch_jobs),
jr AS (SELECT jp.job_id, jp.limit_bytes, jp.dr, pr.*
       FROM jp JOIN pr ON pr.day >= jp.d0 AND pr.day < jp.d1
       WHERE {duck_matches('pr.station', 'jp.sp')} AND {duck_matches('pr.channel', 'jp.cp')})
"""


# DuckDB statements of the job budget and progress reports, used as test oracles.
APPLY_BUDGET_SQL = _job_rows_sql() + """,
b AS (SELECT job_id, max(limit_bytes) AS limit_bytes, day,
             CAST(round(8.0 * sum(rate * (86400.0 - local_s))) AS BIGINT) AS bytes
      FROM jr WHERE "fetch" GROUP BY job_id, day),
s AS (SELECT *, coalesce(sum(bytes) OVER (PARTITION BY job_id ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS spent_before
      FROM b WHERE bytes > 0)
SELECT job_id, day, bytes, CAST(spent_before AS BIGINT) AS spent_before,
       limit_bytes = 0 OR spent_before < limit_bytes AS runs
FROM s
"""

JOB_PROGRESS_SQL = _job_rows_sql() + """
SELECT j.job_id, count(r.day) AS n_days, count(r.day) FILTER (WHERE NOT r."fetch") AS n_done,
       count(r.day) FILTER (WHERE r."fetch") AS n_todo,
       CASE WHEN count(r.day) > 0
            THEN (count(r.day) FILTER (WHERE NOT r."fetch")) / count(r.day) END AS done_share,
       min(r.day) FILTER (WHERE r."fetch" AND r.day >= r.dr) AS next_day
FROM fetch_jobs j LEFT JOIN jr r USING (job_id)
GROUP BY j.job_id
"""


def _outcomes_sql() -> str:
    from tremora.operators.logs import REQUEST_OUTCOMES_SQL
    return "WITH o AS (" + REQUEST_OUTCOMES_SQL + ")"


RUN_SUMMARY_SQL = _outcomes_sql() + """,
g AS (
  SELECT job_id, sum(bytes) AS bytes,
         min(day) FILTER (WHERE outcome IN ('quota', 'failed', 'rejected')) AS stop_day,
         first(outcome ORDER BY day, log_id)
           FILTER (WHERE outcome IN ('quota', 'failed', 'rejected')) AS stop_outcome
  FROM o WHERE job_id IS NOT NULL GROUP BY job_id)
SELECT job_id, CAST(bytes AS BIGINT) AS bytes, coalesce(stop_outcome = 'quota', false) AS quota,
       CASE WHEN stop_outcome IN ('failed', 'rejected') THEN 'error'
            WHEN stop_outcome = 'quota' THEN 'paused' ELSE 'completed' END AS run_status,
       CASE WHEN stop_outcome IS NOT NULL THEN stop_day END AS resume_day
FROM g
"""

BYTES_RETRIEVED_DAILY_SQL = _outcomes_sql() + """
SELECT j.user_name, o.day, count(*) AS n_requests, CAST(sum(o.bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE o.outcome = 'quota') AS n_quota,
       max(j.limit_bytes) AS max_limit_bytes
FROM o JOIN fetch_jobs j USING (job_id)
GROUP BY j.user_name, o.day
"""


def _prioritize_sql() -> str:
    from tremora.functions.codes import duck_items, duck_matches
    from tremora.plans.backfill import PLAN_BACKFILL_SQL
    return f"""
WITH plan AS ({PLAN_BACKFILL_SQL}),
ev AS (SELECT DISTINCT job_id, seq, status FROM job_status_log),
sched AS (SELECT job_id FROM ev GROUP BY job_id HAVING arg_max(status, seq) = 'JOB_SCHEDULED'),
jp AS (SELECT job_id, coalesce(priority, 1) AS priority, seq,
              CAST(coalesce(resume_ts, start_ts) AS DATE) AS d0, CAST(end_ts AS DATE) AS d1,
              {duck_items('station')} AS sp, {duck_items('channel')} AS cp
       FROM fetch_jobs WHERE job_id IN (SELECT job_id FROM sched)),
r AS (SELECT jp.job_id, jp.priority, jp.seq, pr.day, pr.station, pr.channel, pr.reason
      FROM jp JOIN plan pr ON pr.day >= jp.d0 AND pr.day < jp.d1
      WHERE pr."fetch" AND {duck_matches('pr.station', 'jp.sp')}
        AND {duck_matches('pr.channel', 'jp.cp')})
SELECT row_number() OVER (ORDER BY priority DESC, seq, day, station, channel, job_id) AS rank,
       job_id, CAST(priority AS INTEGER) AS priority, day, station, channel, reason
FROM r
"""


# DuckDB statement of prioritize_backfill with no k, used as a test oracle.
PRIORITIZE_BACKFILL_SQL = _prioritize_sql()

# DuckDB statement of backfill_run_schedule as a recursive fold over each job's days.
BACKFILL_RUN_SCHEDULE_SQL = "WITH RECURSIVE " + _job_rows_sql().strip()[len("WITH "):] + """,
d AS (SELECT job_id, max(limit_bytes) AS lim, day,
             CAST(round(8.0 * sum(rate * (86400.0 - local_s))) AS BIGINT) AS bytes
      FROM jr WHERE "fetch" GROUP BY job_id, day),
b AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY day) AS k FROM d WHERE bytes > 0),
f(job_id, k, day, run, spent_before, spent_after, lim) AS (
  SELECT job_id, k, day, 1, 0, bytes, lim FROM b WHERE k = 1
  UNION ALL
  SELECT b.job_id, b.k, b.day,
         CASE WHEN f.lim > 0 AND f.spent_after >= f.lim THEN f.run + 1 ELSE f.run END,
         CASE WHEN f.lim > 0 AND f.spent_after >= f.lim THEN 0 ELSE f.spent_after END,
         CASE WHEN f.lim > 0 AND f.spent_after >= f.lim THEN 0 ELSE f.spent_after END + b.bytes,
         f.lim
  FROM f JOIN b ON b.job_id = f.job_id AND b.k = f.k + 1)
SELECT job_id, day, CAST(run AS INTEGER) AS run, CAST(spent_before AS BIGINT) AS spent_before
FROM f
"""
