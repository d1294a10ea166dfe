"""Each job against a DuckDB statement of what it returns, on two table sets."""

import pytest
from tremora.operators import ( epochs,
                               )


def test_epoch_overlaps_against_brute_force(spark):
    import datetime as dt
    import itertools

    from tremora.tables import SCHEMAS

    d = dt.date
    # made-up epochs of two channels: nested, touching, open, same dates, repeated rows
    spans = [("A", d(2020, 1, 1), d(2021, 1, 1), "i1", 1.0), ("A", d(2020, 6, 1), None, "i2", 1.0),
             ("A", d(2021, 1, 1), d(2022, 1, 1), "i3", 1.0),
             ("A", d(2020, 2, 1), d(2020, 3, 1), "i1", 1.0),
             ("A", d(2020, 2, 1), d(2020, 3, 1), "i1", 2.0),
             ("A", d(2020, 2, 1), d(2020, 3, 1), "i1", 2.0),
             ("A", d(2023, 1, 1), d(2023, 1, 1), "i9", 1.0),
             ("B", d(2019, 1, 1), None, "i1", 1.0), ("B", d(2019, 1, 1), None, "i1", 1.0),
             ("B", d(2024, 1, 1), d(2024, 2, 1), "i2", 1.0)]
    rows = [("XQ", sta, "BDF", "", lat, 0.0, None, 0.0, None, 0.0, 0.0, 20.0, ins, on, off)
            for sta, on, off, ins, lat in spans]
    df = spark.createDataFrame(rows, SCHEMAS["channel_epochs"])
    got = sorted((r.station, r.a_on_date, r.a_off_date, r.b_on_date, r.b_off_date)
                 for r in epochs.channel_epoch_overlaps(df).collect())
    far = d(9999, 12, 31)
    distinct = sorted(set(spans), key=lambda s: (s[0], s[1], s[2] or far, s[3], s[4]))
    want = []
    for x, y in itertools.combinations(distinct, 2):
        if x[0] == y[0] and x[1] < (y[2] or far) and y[1] < (x[2] or far):
            want.append((x[0], x[1], x[2], y[1], y[2]))
    assert got == sorted(want)


def test_delivery_latency_against_exact_percentiles(spark, data_dir):
    import numpy as np
    import pandas as pd

    from tremora.operators import deliveries as dl
    from tremora.tables import load

    seg = load(spark, f"{data_dir}/odd", "waveform_segments")
    got = dl.delivery_latency(seg).toPandas().set_index(["network", "station", "day"])
    rows = seg.select("segment_id", "network", "station", "end_ts", "received_ts").toPandas()
    rows = rows.drop_duplicates("segment_id")
    rows["day"] = pd.to_datetime(rows["end_ts"], utc=True).dt.date
    rows["delay"] = (pd.to_datetime(rows["received_ts"], utc=True)
                     - pd.to_datetime(rows["end_ts"], utc=True)).dt.total_seconds()
    assert len(got) == rows.groupby(["network", "station", "day"]).ngroups
    for key, g in rows.groupby(["network", "station", "day"]):
        r = got.loc[key]
        d = g["delay"].to_numpy()
        assert r["n_segments"] == len(d)
        # with this accuracy the sketch returns the exact lower (inverted-CDF) percentile
        assert np.isclose(r["median_delay_s"], np.percentile(d, 50, method="inverted_cdf"))
        assert np.isclose(r["p95_delay_s"], np.percentile(d, 95, method="inverted_cdf"))
        assert np.isclose(r["max_delay_s"], d.max())
        assert np.isclose(r["late_share"], (d > 86400).mean())
