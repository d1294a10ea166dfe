"""The shared quota and compact requests against plain loops, on made-up jobs and plans."""

import datetime as dt
import random
from fnmatch import fnmatch

import pytest

from tremora.plans import backfill, quota
from tremora.tables import SCHEMAS

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(12)]
PLAN = "network string, station string, channel string, day date, rate double, local_s double, fetch boolean"


def made_up_plan(dice, share=0.7):
    return [("XX", station, channel, day, rate, float(dice.randrange(0, 86000, 1000)), dice.random() < share)
            for station in ("A1", "A2", "B1", "B2") for channel, rate in (("BDF", 20.0), ("LDA", 1.0)) for day in DAYS]


def one_by_one(jobs, plan, limit):
    """Every job in order, every day in order, every row once."""
    done, out, spent, ended = set(), {}, 0.0, False
    for job in sorted(jobs, key=lambda j: (-(j["priority"] or 1), j["seq"], j["job_id"])):
        own, days, result, resume = 0.0, 0, "waiting" if ended else "completed", None
        for day in [] if ended else DAYS:
            if not (job["resume_ts"] or job["start_ts"]).date() <= day < job["end_ts"].date():
                continue
            rows = [r for r in plan if r[3] == day and r[6] and r[:4] not in done
                    and any(fnmatch(r[1], p) for p in job["station"].split(",")) and any(fnmatch(r[2], p) for p in job["channel"].split(","))]
            if not rows:
                continue
            if spent >= limit:
                result, resume, ended = "quota", day, True
            elif job["limit_bytes"] and own >= job["limit_bytes"]:
                result, resume = "limit", day
            if resume:
                break
            cost = sum(8 * r[4] * (86400 - r[5]) for r in rows)
            done |= {r[:4] for r in rows}
            own, spent, days = own + cost, spent + cost, days + 1
        out[job["job_id"]] = (days, round(own), result, resume)
    return out


@pytest.mark.parametrize("seed, limit", [(1, 10**12), (2, 60_000_000), (3, 250_000_000), (4, 0)])
def test_run_stops_where_one_job_after_another_would(spark, seed, limit):
    dice = random.Random(seed)
    plan = made_up_plan(dice)
    def at(k):
        return dt.datetime(2024, 1, 1 + k, tzinfo=dt.timezone.utc)
    jobs = [{"job_id": i, "user_name": "u", "station": dice.choice(["*", "A*", "A1,B2", "B?", "C*"]), "channel": dice.choice(["*", "BDF", "LDA"]),
             "start_ts": at(dice.randrange(4)), "end_ts": at(dice.randrange(4, 13)), "resume_ts": dice.choice([None, at(3)]),
             "priority": dice.choice([None, 1, 2, 3]), "limit_bytes": dice.choice([0, 1, 20_000_000, 50_000_000]), "created_ts": at(0), "seq": i // 2}
            for i in range(14)]
    table = spark.createDataFrame(jobs, SCHEMAS["fetch_jobs"])
    got = quota.quota_run(table, spark.createDataFrame(plan, PLAN), limit).collect()
    want = one_by_one(jobs, plan, limit)
    assert {r.job_id: (r.days, round(r.bytes), r.result, r.resume_day) for r in got} == want
    assert len(got) == len(jobs) and len({result for _, _, result, _ in want.values()}) >= 2


def test_requests_ask_for_exactly_what_is_missing(spark):
    plan = made_up_plan(random.Random(5), share=0.85) + [("YY", "A1", "BDF", DAYS[0], 20.0, 0.0, True)]
    got = backfill.compact_requests(spark.createDataFrame(plan, PLAN)).collect()
    asked = [(station, channel, r.first_day + dt.timedelta(days=k)) for r in got for station in r.stations.split(",")
             for channel in r.channels.split(",") for k in range((r.last_day - r.first_day).days + 1)]
    assert sorted(asked) == sorted({(r[1], r[2], r[3]) for r in plan if r[6]})
    assert sum(r.n_wanted for r in got) == len(asked)
    # no station goes on with the same channels on the next day in another request
    spans = {(station, r.first_day, r.last_day, r.channels) for r in got for station in r.stations.split(",")}
    assert not any(a[0] == b[0] and a[3] == b[3] and a[2] + dt.timedelta(days=1) == b[1] for a in spans for b in spans)
    assert len({(r.first_day, r.last_day, r.channels) for r in got}) == len(got)
