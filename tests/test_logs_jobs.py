import datetime as dt

import pytest
from pyspark.sql import functions as F

from tremora.operators import jobs, logs
from tremora.tables import SCHEMAS

D = dt.date
UTC = dt.timezone.utc


def lines_df(spark, texts, log_id=1):
    return spark.createDataFrame([(log_id, None, None, i, t) for i, t in enumerate(texts)],
                                 SCHEMAS["transcript_lines"])


def results(df):
    return [r.result for r in df.orderBy("line_no").collect()]


@pytest.mark.parametrize("needle,split,offset,cs,expected", [
    ("foo", False, 0, True, ["foo"]),
    ("bar", False, 0, True, ["bar", "Foo bar"]),
    ("Bar", False, 0, True, []),
    ("Bar", False, 0, False, ["bar", "Foo bar"]),
    ("Foo", True, 0, True, ["bar"]),
    ("foo", True, 1, True, ["bar"]),
    ("foo", True, 2, True, ["Foo bar"]),
    ("foo", True, -2, False, ["foo"]),
])
def test_search_vectors(spark, needle, split, offset, cs, expected):
    df = lines_df(spark, ["foo", "bar", "Foo bar"])
    got = logs.search_lines(df, needle, split=split, offset=offset, case_sensitive=cs)
    assert results(got) == expected


def test_contains_vectors(spark):
    df = lines_df(spark, ["foo", "bar", "Hello world"])
    assert logs.lines_contain(df, "foo").first().contains
    assert not logs.lines_contain(df, "hello").first().contains
    assert logs.lines_contain(df, "hello", case_sensitive=False).first().contains
    assert logs.search_lines(df, None).count() == 0


def _outcome(spark, texts):
    return logs.request_outcomes(lines_df(spark, texts)).first()


# transcript lines below are made up for the test
def test_outcomes(spark):
    ok = _outcome(spark, ["t - INFO - job status has changed to: RUNNING",
                          "t - INFO - job status has changed to: COMPLETED",
                          "t - INFO - Retrieved 100 bytes",
                          "t - INFO - Save retrieved data in /x/a.msg .",
                          "t - INFO - Retrieved 50 bytes"])
    assert (ok.status, ok.outcome, ok.error, ok.bytes, ok.files) == (
        "completed", "ok", None, 150, ["/x/a.msg"])
    empty = _outcome(spark, ["t - INFO - job status has changed to: COMPLETED",
                             "t - INFO - Your request did not return any results."])
    assert empty.outcome == "empty" and empty.bytes == 0
    quota = _outcome(spark, ["t - INFO - job status has changed to: FAILED",
                             "t - ERROR - daily quota exceeded", "t - ERROR - other",
                             "t - INFO - Retrieved 10 bytes"])
    assert (quota.outcome, quota.error, quota.bytes) == ("quota", "daily quota exceeded", 0)
    failed = _outcome(spark, ["t - INFO - job status has changed to: FAILED",
                              "t - ERROR - Data service timeout"])
    assert (failed.outcome, failed.error) == ("failed", "Data service timeout")
    marked = _outcome(spark, ["t - ERROR - Login refused", "ERROR_LOG",
                              "t - ERROR - Request rejected", "t - ERROR - Session closed"])
    assert (marked.outcome, marked.error, marked.status) == ("rejected", "Request rejected", None)
    unmarked = _outcome(spark, ["t - ERROR - first", "t - ERROR - second", "t - ERROR - third"])
    assert (unmarked.outcome, unmarked.error) == ("rejected", "second")


def test_job_states_and_run_summary(spark):
    jobs_df = spark.createDataFrame([
        (1, "u1", "A*", "*", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 5, tzinfo=UTC),
         dt.datetime(2024, 1, 3, tzinfo=UTC), None, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 1),
        (2, "u2", "B*", "*", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 5, tzinfo=UTC),
         None, 3, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 2),
        (3, "u2", "C*", "*", dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 5, tzinfo=UTC),
         None, None, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 3),
    ], SCHEMAS["fetch_jobs"])
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    events = spark.createDataFrame([
        (1, 0, t, "JOB_PENDING"), (1, 1, t, "JOB_READY"), (1, 2, t - dt.timedelta(days=1),
                                                          "JOB_SCHEDULED"),
        (1, 2, t - dt.timedelta(days=1), "JOB_SCHEDULED"),
        (2, 0, t, "JOB_PENDING"), (2, 1, t, "JOB_ERROR"), (2, 2, t, "JOB_SCHEDULED"),
    ], SCHEMAS["job_status_log"])
    st = {r.job_id: r for r in jobs.job_states(jobs_df, events).collect()}
    assert st[1].status == "JOB_SCHEDULED" and st[1].ready and st[1].active and st[1].paused
    assert st[2].ever_failed and not st[2].active and st[2].status == "JOB_SCHEDULED"
    assert st[3].status is None and not any([st[3].ready, st[3].active, st[3].paused])
    only = jobs.job_states(jobs_df, events, users=["u1"], statuses=["scheduled"]).collect()
    assert [r.job_id for r in only] == [1]

    outcomes = spark.createDataFrame([
        (10, 1, D(2024, 1, 1), "completed", "ok", None, [], 100),
        (11, 1, D(2024, 1, 2), None, "quota", "daily quota", [], 0),
        (12, 2, D(2024, 1, 1), None, "failed", "x", [], 0),
        (13, 3, D(2024, 1, 1), "completed", "ok", None, [], 5),
    ], "log_id bigint, job_id bigint, day date, status string, outcome string, error string, "
       "files array<string>, bytes bigint")
    rs = {r.job_id: r for r in jobs.run_summary(outcomes).collect()}
    assert (rs[1].run_status, rs[1].quota, rs[1].resume_day, rs[1].bytes) == (
        "paused", True, D(2024, 1, 2), 100)
    assert (rs[2].run_status, rs[2].resume_day) == ("error", D(2024, 1, 1))
    assert (rs[3].run_status, rs[3].resume_day) == ("completed", None)


def test_budget_and_schedule(spark):
    day_bytes = spark.createDataFrame(
        [(1, D(2024, 1, d), b) for d, b in [(1, 40), (2, 40), (3, 40), (4, 40)]]
        + [(2, D(2024, 1, 1), 10), (2, D(2024, 1, 2), 10)],
        "job_id bigint, day date, bytes bigint")
    limits = spark.createDataFrame([(1, 100), (2, 0)], "job_id bigint, limit_bytes bigint")
    budget = {(r.job_id, r.day.day): r for r in jobs.apply_budget(day_bytes, limits).collect()}
    assert [budget[(1, d)].runs for d in (1, 2, 3, 4)] == [True, True, True, False]
    assert budget[(1, 3)].spent_before == 80
    assert budget[(2, 2)].runs
    sched = {(r.job_id, r.day.day): (r.run, r.spent_before)
             for r in jobs.backfill_run_schedule(day_bytes, limits).collect()}
    assert [sched[(1, d)] for d in (1, 2, 3, 4)] == [(1, 0), (1, 40), (1, 80), (2, 0)]
    assert sched[(2, 2)] == (1, 10)


def test_global_rank_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = jobs.global_rank(df.repartition(7), [F.col("v").desc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    assert all(r["rank"] == 5000 - r.v for r in ranked)
