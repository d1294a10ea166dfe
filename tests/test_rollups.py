"""Brute-force and accuracy checks of status, change labels, sketches and request texts."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tremora.operators import coverage, deliveries, epochs, quality
from tremora.plans import backfill, catalog
from tremora.tables import STREAM_KEY, load

KEY = [*STREAM_KEY, "day"]


def test_status_discrepancies_against_pandas(spark, sf001):
    got = catalog.status_discrepancies(spark, sf001).toPandas()
    computed = catalog.channel_status(spark, sf001).toPandas()
    local = computed.groupby(["station", "channel", "day"])["samples"].sum()
    status = load(spark, sf001, "channel_status").toPandas().drop_duplicates()
    provider = status.groupby(["station", "channel", "day"])["samples"].sum()
    want = {}
    for key, p in provider.items():
        loc = int(local.get(key, 0))
        if p != loc:
            want[key] = (p, loc, p - loc, p - loc < 0)
    have = {(r.station, r.channel, r.day): (r.provider_samples, r.local_samples, r.diff,
                                            r.local_ahead) for r in got.itertuples()}
    assert have == want


def test_approx_distinct_streams_within_five_percent(spark, sf001):
    seg = load(spark, sf001, "waveform_segments")
    got = {r.day: r for r in deliveries.approx_distinct_streams(seg).collect()}
    pdf = seg.select(*STREAM_KEY, F.to_date("start_ts").alias("day")).toPandas()
    assert set(got) == set(pdf["day"])
    for day, g in pdf.groupby("day"):
        r = got[day]
        assert r.n_rows == len(g)
        assert abs(r.n_streams - len(g.drop_duplicates(STREAM_KEY))) <= 0.05 * len(
            g.drop_duplicates(STREAM_KEY))
        assert abs(r.n_stations - g["station"].nunique()) <= 0.05 * g["station"].nunique()


def test_availability_quantiles_rank_error(spark, sf001):
    expected = epochs.expected_channel_days(load(spark, sf001, "channel_epochs"))
    avail = coverage.daily_availability(load(spark, sf001, "waveform_segments"))
    values = (expected.join(avail, ["network", "station", "channel", "day"], "left")
              .select("channel", F.coalesce("fraction", F.lit(0.0)).alias("v")).toPandas())
    got = {r.channel: r for r in catalog.availability_quantiles(spark, sf001).collect()}
    for channel, g in values.groupby("channel"):
        x = np.sort(g["v"].to_numpy())
        n = len(x)
        r = got[channel]
        assert r.n == n
        for q, v in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            ranks = np.flatnonzero(np.isclose(x, v))
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_render_requests_lines_and_ids(spark, sf001):
    plan = catalog.backfill_plan(spark, sf001)
    for product, rows in (("waveform", backfill.fetch_manifest(plan)),
                          ("status", backfill.status_probes(plan))):
        out = backfill.render_requests(rows, product).collect()
        assert len(out) == rows.count()
        ids = set()
        for r in out:
            lines = r.request_text.split("\n")
            assert lines[:2] == ["BEGIN IMS2.0", "MSG_TYPE REQUEST"] and lines[-1] == "STOP"
            msg_id = lines[2].removeprefix("MSG_ID ")
            assert 0 < len(msg_id) <= 22
            ids.add(msg_id)
            nxt = r.day + dt.timedelta(days=1)
            if product == "waveform":
                assert lines[3] == (f"TIME {r.day:%Y-%m-%d} 00:00:00.000000 TO "
                                    f"{nxt:%Y-%m-%d} 00:00:00.000000")
                assert lines[4] == f"STA_LIST {r.target}" and lines[6] == (
                    "WAVEFORM IMS2.0:MS_ST2_512")
            else:
                assert lines[3:6] == [f"STA_LIST {r.target}", "CHAN_LIST *",
                                      f"TIME {r.day:%Y/%m/%d} TO {nxt:%Y/%m/%d}"]
                assert lines[6] == "CHAN_STATUS IMS2.0"
        assert len(ids) == len(out)
