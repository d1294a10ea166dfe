import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tremora.operators import segments
from tremora.plans import catalog
from tremora.tables import SCHEMAS

UTC = dt.timezone.utc


def T(h, m=0, s=0.0, day=10):
    return dt.datetime(2024, 1, day, h, m, tzinfo=UTC) + dt.timedelta(seconds=s)


def seg_rows(spark, rows):
    """Segments built for the test: (id, start, npts, rate, source, first sample value)."""
    out = []
    for sid, start, npts, rate, source, v in rows:
        end = start + dt.timedelta(seconds=npts / rate)
        out.append((sid, "XX", "TST1", "", "BDF", "D", start, end, rate, npts,
                    [float(v + i) for i in range(npts)], source, end))
    return spark.createDataFrame(out, SCHEMAS["waveform_segments"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_whole_stream_window(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(catalog.merge_segments(spark, root), segments.MERGE_SEGMENTS_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slice_days_matches_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(catalog.slice_days(spark, root), segments.SLICE_DAYS_SQL, root)


def test_merge_cases(spark):
    df = seg_rows(spark, [
        (1, T(0), 100, 1.0, "a", 0),          # 0-100 s
        (2, T(0, s=50), 100, 1.0, "a", 1000),  # partial overlap, later end wins 50-150
        (3, T(0, s=10), 20, 1.0, "a", 2000),   # contained in 1
        (4, T(0), 100, 1.0, "b", 3000),        # duplicate bounds, higher source loses
        (5, T(0, s=151), 10, 1.0, "a", 4000),  # one-sample gap after 2
    ])
    got = {r.segment_id: r for r in segments.merge_segments(df).collect()}
    assert sorted(got) == [1, 2, 5]
    assert got[1].npts == 50 and got[1].samples[-1] == 49.0
    assert got[2].npts == 100 and got[2].orig_start_ts == T(0, s=50).replace(tzinfo=None)
    again = segments.merge_segments(segments.merge_segments(df).withColumn(
        "data_type", F.lit("D")).withColumn("source", F.lit("a")))
    assert sorted((r.segment_id, r.npts) for r in again.collect()) == [(1, 50), (2, 100), (5, 10)]


def test_merge_is_independent_of_row_order(spark, sf001):
    seg = catalog._segments(spark, sf001)
    a = segments.merge_segments(seg).select("segment_id", "npts").collect()
    b = segments.merge_segments(seg.orderBy(F.rand(7))).select("segment_id", "npts").collect()
    assert sorted(a) == sorted(b)


def test_runs_and_gaps(spark):
    df = seg_rows(spark, [
        (1, T(23, 59, 0.0, day=9), 120, 1.0, "a", 0),   # crosses midnight
        (2, T(0, 1, 0.4), 10, 1.0, "a", 500),           # abuts within half a period
        (3, T(0, 1, 12.0), 5, 1.0, "a", 900),           # 1.6 s gap: new run
    ])
    merged = segments.merge_segments(df)
    runs = sorted(segments.contiguous_runs(merged).collect(), key=lambda r: r.start_ts)
    assert [(r.npts, r.pieces) for r in runs] == [(130, 2), (5, 1)]
    assert runs[0].samples[:2] == [0.0, 1.0] and runs[0].samples[120] == 500.0
    gaps = segments.list_gaps(segments.contiguous_runs(merged)).collect()
    assert len(gaps) == 1 and abs(gaps[0].gap_s - 1.6) < 1e-6 and gaps[0].missing_samples == 2


def test_slice_conserves_samples_and_extra(spark):
    df = seg_rows(spark, [(1, T(23, 59, 0.0, day=9), 120, 1.0, "a", 0)])
    pieces = segments.slice_days(df).collect()
    assert sum(p.npts for p in pieces) == 120
    assert sorted(p.npts for p in pieces) == [60, 60]
    extra = {p.day: p.npts for p in segments.slice_days(df, extra_samples=10).collect()}
    assert extra[dt.date(2024, 1, 9)] == 71   # midnight + 10 periods, both ends included


def test_short_days(spark):
    df = seg_rows(spark, [
        (1, T(1, day=11), 3600, 1.0, "a", 0),    # span 3,599 s: dropped
        (2, T(1, day=12), 3601, 1.0, "a", 0),    # span 3,600 s: kept
    ])
    pieces = segments.day_pieces(df, None, keep=["segment_id", "network", "station",
                                                 "location", "channel", "sampling_rate"])
    kept = [r.segment_id for r in segments.drop_short_days(pieces).collect()]
    assert kept == [2]


def test_select_waveforms_window(spark):
    df = seg_rows(spark, [(1, T(6, 30, 0.0695), 4000, 20.0, "a", 0)])
    got = segments.select_waveforms(df, "tst1", "BDF", T(6, 30, 10.0), T(6, 31, 10.0)).collect()
    assert got[0].npts == 1200
    buffered = segments.select_waveforms(df, "*", "*", T(6, 30, 10.0), T(6, 31, 10.0),
                                         buffer_s=1.0).collect()
    assert buffered[0].npts == 1240
    assert segments.select_waveforms(df, "OTHER", "*", T(6, 30), T(6, 31)).count() == 0
