"""Repair of sampling rates in stored days, on made-up segments."""

import datetime as dt

from tremora.sources import segment_days
from tremora.tables import SCHEMAS

MIDNIGHT = dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc)


def segment(i, start_s, npts, rate, station="S1", location="", data_type="D"):
    start = MIDNIGHT + dt.timedelta(seconds=start_s)
    return (i, "XX", station, location, "BDF", data_type, start, start + dt.timedelta(seconds=npts / rate), rate, npts,
            [float(k) for k in range(npts)], "a", MIDNIGHT)


def test_only_slightly_wrong_days_are_rewritten(spark, tmp_path):
    rows = [
        segment(1, -100, 300, 1.004),                   # crosses midnight; the second day has a large error too
        segment(2, -4000, 50, 1.0), segment(3, -5000, 50, 1.0, location="00", data_type="R"),
        segment(4, 5000, 50, 1.5), segment(4, 5000, 50, 1.5),
        segment(5, -90, 90, 0.995, station="S2"),       # at the nominal rate it ends before midnight, at its own beyond
        segment(6, 500, 50, 1.0, station="S3")]
    days = [(MIDNIGHT - dt.timedelta(days=1)).date(), MIDNIGHT.date()]
    expected = spark.createDataFrame([("XX", station, "BDF", day, 1.0) for station in ("S1", "S2", "S3") for day in days],
                                     "network string, station string, channel string, day date, rate double")
    table, path = spark.createDataFrame(rows, SCHEMAS["waveform_segments"]), str(tmp_path / "days")
    segment_days.write_segment_days(table, path)
    before = {(r.segment_id, r.day): r for r in spark.read.parquet(path).collect()}
    got = {(r.segment_id, r.day): r for r in segment_days.repair_sampling_rates(spark, path, table, expected).collect()}
    assert set(got) == {(1, days[0]), (2, days[0]), (3, days[0]), (5, days[0])}
    for key, row in got.items():
        assert row.sampling_rate == 1.0 and (row.end_ts - row.start_ts).total_seconds() == row.npts
        assert (row.start_ts, row.samples) == (before[key].start_ts, before[key].samples)
    after = {(r.segment_id, r.day): r for r in spark.read.parquet(path).collect()}
    assert set(after) == set(before)
    assert {key for key in before if after[key] != before[key]} == {(1, days[0]), (5, days[0])}
    assert after[1, days[1]].sampling_rate == 1.004
