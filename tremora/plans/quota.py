"""What a scheduled run would fetch under one byte quota that all jobs share.

Jobs run one after another, and what one fetches the next no longer wants.  A job
that stops at its own limit leaves its later days to the others.  So where a job
stops depends on all jobs before it.  All jobs are worked out at once, again and
again, until no stop moves.  Each round settles at least one more job in order, and
most runs are settled after a few.

Channels that the same jobs select are summed per day first, so a round's work
grows with jobs and days, not with channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.functions.codes import resolve_patterns
from tremora.functions.timeutil import DAY_S
from tremora.operators.jobs import global_rank

BYTES_PER_SAMPLE = 8.0
_ROWS_BEFORE = (Window.unboundedPreceding, -1)


def _wishes(jobs: DataFrame, plan: DataFrame) -> DataFrame:
    """``turn`` and ``limit`` of each job with the ``bytes`` that it would fetch per ``day`` and ``group`` of channels."""
    fetch = plan.where("fetch").withColumn("bytes", F.col("rate") * (DAY_S - F.col("local_s")) * BYTES_PER_SAMPLE)
    pairs = resolve_patterns(jobs, ["job_id"], "station", fetch, "station").join(
        resolve_patterns(jobs, ["job_id"], "channel", fetch, "channel"), "job_id")
    groups = pairs.groupBy("station", "channel").agg(F.array_sort(F.collect_set("job_id")).alias("job_ids"))
    sums = (fetch.join(groups, ["station", "channel"]).groupBy("job_ids", "day").agg(F.sum("bytes").alias("bytes"))
            .select(F.sha2(F.array_join("job_ids", ","), 256).alias("group"), "day", "bytes", F.explode("job_ids").alias("job_id")))
    return (sums.join(jobs.select("job_id", "turn", "first_day", "end_day", F.col("limit_bytes").alias("limit")), "job_id")
            .where("day >= first_day AND day < end_day").select("turn", "limit", "day", "group", "bytes"))


def _days(wishes: DataFrame, stops: DataFrame) -> DataFrame:
    """Per job and day the ``bytes`` still wanted, and what the job has ``spent`` before, if the others stop at ``stops``."""
    reached = F.when(F.col("stop").isNull() | (F.col("day") < F.col("stop")), F.col("turn"))
    taker = F.min(reached).over(Window.partitionBy("group", "day"))
    left = wishes.join(stops, "turn", "left").withColumn("taker", taker).where("taker IS NULL OR turn <= taker")
    return left.groupBy("turn", "limit", "day").agg(F.sum("bytes").alias("bytes")).withColumn(
        "spent", F.coalesce(F.sum("bytes").over(Window.partitionBy("turn").orderBy("day").rowsBetween(*_ROWS_BEFORE)), F.lit(0.0)))


def quota_run(jobs: DataFrame, plan: DataFrame, quota_bytes: int) -> DataFrame:
    """``days``, ``bytes``, ``result`` and ``resume_day`` of each job in a run that shares ``quota_bytes``.

    ``jobs`` are those to run, by priority descending (null means 1), ``seq`` and
    ``job_id``.  ``plan`` is a backfill plan with ``rate``.  A day is fetched whole if the
    run has spent less than the quota and the job less than its own limit before it.
    ``result`` is ``quota`` where the run ends, ``waiting`` for the jobs after that,
    ``limit`` for a job that stopped earlier, and else ``completed``.
    """
    order = [F.coalesce("priority", F.lit(1)).desc(), F.col("seq").asc(), F.col("job_id").asc()]
    jobs = global_rank(jobs, order, "turn").select(
        "job_id", "turn", "station", "channel", "limit_bytes", F.to_date(F.coalesce("resume_ts", "start_ts")).alias("first_day"),
        F.to_date("end_ts").alias("end_day")).checkpoint()
    wishes = _wishes(jobs, plan).checkpoint()
    stops, moved = wishes.sparkSession.createDataFrame([], "turn long, stop date"), True
    while moved:
        days = _days(wishes, stops).checkpoint()
        now = days.where("limit > 0 AND spent >= limit").groupBy("turn").agg(F.min("day").alias("stop")).checkpoint()
        moved = not (now.exceptAll(stops).isEmpty() and stops.exceptAll(now).isEmpty())
        stops = now

    tried = days.join(stops, "turn", "left").where("stop IS NULL OR day <= stop").withColumn("fetched", F.expr("stop IS NULL OR day < stop"))
    totals = tried.groupBy("turn").agg(F.sum(F.when(F.col("fetched"), F.col("bytes"))).alias("total"))
    # one row per job, so one task can sum them in order
    earlier = totals.select("turn", F.coalesce(F.sum("total").over(Window.orderBy("turn").rowsBetween(*_ROWS_BEFORE)), F.lit(0.0)).alias("earlier"))
    over = F.col("earlier") + F.col("spent") >= F.lit(float(quota_bytes))
    end = tried.join(earlier, "turn").where(over).agg(F.min(F.struct("turn", "day")).alias("end")).first()["end"]
    end_turn, end_day = (F.lit(end and end[name]) for name in ("turn", "day"))
    happens = F.lit(True) if end is None else (F.col("turn") < end_turn) | (F.col("turn") == end_turn) & (F.col("day") < end_day)
    fetched = tried.where(F.col("fetched") & happens).groupBy("turn").agg(F.count("*").alias("days"), F.sum("bytes").alias("bytes"))
    result = F.when(F.col("turn") == end_turn, "quota").when(F.col("turn") > end_turn, "waiting").when(
        F.col("stop").isNotNull(), "limit").otherwise("completed")
    return (jobs.join(fetched, "turn", "left").join(stops, "turn", "left").withColumn("result", result)
            .select("job_id", F.coalesce("days", F.lit(0)).alias("days"), F.coalesce("bytes", F.lit(0.0)).alias("bytes"), "result",
                    F.when(F.col("result") == "quota", end_day.cast("date")).when(F.col("result") == "limit", F.col("stop")).alias("resume_day")))
