"""Daily noise spectra of archived channels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremora.tables import STREAM_KEY

WINDOW = 256
_DAY = [*STREAM_KEY, "day"]
_SCHEMA = ("network string, station string, location string, channel string, day date, k int, "
           "frequency double, windows bigint, p10 double, p50 double, p90 double")
_TAPER = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(WINDOW) / WINDOW)
_K = np.arange(1, WINDOW // 2, dtype=np.int32)


def _at_share(ascending: np.ndarray, share: float) -> np.ndarray:
    """The value of each column at a share of the way down its sorted values, interpolated linearly."""
    place = share * (len(ascending) - 1)
    low = int(place)
    below, above = ascending[low], ascending[min(low + 1, len(ascending) - 1)]
    # values that are not numbers come last, and leave none of the column's shares known
    return np.where(np.isnan(ascending[-1]), np.nan, below + (above - below) * (place - low))


def _spectra_of_day(key: tuple, rows: pa.Table) -> pa.Table:
    """The spectrum of one channel-day; no rows if it has no window."""
    rates = rows["sampling_rate"].to_numpy()
    runs = [run.values.to_numpy(zero_copy_only=False) for run in rows["samples"]]
    x = np.concatenate([run[:len(run) // WINDOW * WINDOW] for run in runs]).reshape(-1, WINDOW)
    rate = np.repeat(rates, [len(run) // WINDOW for run in runs])
    alive = x.min(axis=1) < x.max(axis=1)
    x, rate = x[alive], rate[alive]
    shown = _K if len(x) else _K[:0]
    y = (x - x.mean(axis=1, keepdims=True)) * _TAPER
    power = 2 * np.abs(np.fft.rfft(y)[:, _K]) ** 2 / (rate[:, None] * (_TAPER ** 2).sum())
    power.sort(axis=0)
    low, median, high = (_at_share(power, share) for share in (0.1, 0.5, 0.9)) if len(x) else [_K[:0].astype(float)] * 3
    named = {name: pa.repeat(part, len(shown)) for name, part in zip(_DAY, key)}
    return pa.table({**named, "k": shown, "frequency": shown * rates[0] / WINDOW, "windows": np.full(len(shown), len(x)),
                     "p10": low, "p50": median, "p90": high})


def noise_spectra(archive: DataFrame) -> DataFrame:
    """Low, median and high power per channel-day and frequency.

    Samples are cut into windows of 256; a shorter rest and windows of equal
    samples (a dead sensor) are left out.  A task holds one channel-day at a time.
    """
    return archive.select(*_DAY, "sampling_rate", "samples").groupBy(*_DAY).applyInArrow(_spectra_of_day, _SCHEMA)
