"""Noise spectra against the Fourier sum written out."""

import cmath
import datetime
import math
import random

import pytest

from tremora.operators.spectra import noise_spectra


def test_spectra_equal_the_written_out_sum(spark):
    draw = random.Random(5)
    day = datetime.date(2024, 1, 2)
    noise = [[float(draw.randint(-90, 90)) for _ in range(n)] for n in (600, 256, 255)]
    rows = [("XQ", "AAAH1", "", "BDF", day, 20.0, x) for x in [*noise, [7.0] * 512]]
    rows.append(("XQ", "AAAH2", "", "BDF", day, 20.0, [7.0] * 512))  # dead sensor
    table = spark.createDataFrame(rows, "network string, station string, location string, channel string, "
                                        "day date, sampling_rate double, samples array<double>")
    got = {row.k: row for row in noise_spectra(table).collect()}
    taper = [0.5 - 0.5 * math.cos(2 * math.pi * j / 256) for j in range(256)]
    windows = [noise[0][:256], noise[0][256:512], noise[1]]
    assert sorted(got) == list(range(1, 128)) and {row.station for row in got.values()} == {"AAAH1"}
    for k in (1, 40, 127):
        power = []
        for x in windows:
            mean = sum(x) / 256
            total = sum((v - mean) * w * cmath.exp(-2j * math.pi * j * k / 256) for j, (v, w) in enumerate(zip(x, taper)))
            power.append(2 * abs(total) ** 2 / (20.0 * sum(w * w for w in taper)))
        a, b, c = sorted(power)
        assert got[k].windows == 3 and got[k].frequency == k * 20.0 / 256
        assert [got[k].p10, got[k].p50, got[k].p90] == pytest.approx([a + 0.2 * (b - a), b, b + 0.8 * (c - b)])


def test_days_reach_their_tasks_as_arrow_tables(spark, capsys):
    """Building a pandas frame for each channel-day took most of the time."""
    table = spark.createDataFrame([], "network string, station string, location string, channel string, "
                                      "day date, sampling_rate double, samples array<double>")
    noise_spectra(table).explain()
    plan = capsys.readouterr().out
    assert "InArrow" in plan and "InPandas" not in plan
