"""Delivery bookkeeping: archive paths, duplicates, late arrivals, distinct streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions.timeutil import US_PER_S, days_touched, us
from tremora.tables import STREAM_KEY


def archive_path(year: F.Column, net, sta, loc, cha, dtype, doy: F.Column) -> F.Column:
    """``YYYY/NET/STA/CHA.T/NET.STA.LOC.CHA.T.YYYY.DDD`` (the standard SDS layout)."""
    return F.concat_ws("/", year, net, sta, F.concat_ws(".", cha, dtype),
                       F.concat_ws(".", net, sta, loc, cha, dtype, year, doy))


def archive_paths(segments: DataFrame) -> DataFrame:
    """One archive file path per stream, data type and UTC day of start."""
    days = segments.select(*STREAM_KEY, "data_type", F.to_date("start_ts").alias("day")).distinct()
    path = archive_path(F.date_format("day", "yyyy"), F.col("network"), F.col("station"),
                        F.col("location"), F.col("channel"), F.col("data_type"),
                        F.lpad(F.dayofyear("day").cast("string"), 3, "0"))
    return days.withColumn("path", path)


DUPLICATE_KEY = [*STREAM_KEY, "data_type", "start_ts", "end_ts", "sampling_rate"]


def duplicate_deliveries(segments: DataFrame) -> DataFrame:
    """Groups of two or more rows with equal stream, bounds, rate and samples.

    Candidates are found first on a 64-bit hash of the samples, which moves
    only headers through the shuffle; the candidate rows are then grouped on
    the samples themselves, so the result is exact.
    """
    hashed = segments.withColumn("_h", F.xxhash64("samples"))
    candidates = (hashed.groupBy(*DUPLICATE_KEY, "_h").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") >= 2).drop("_n"))
    rows = hashed.join(candidates, DUPLICATE_KEY + ["_h"], "left_semi")
    return (rows.groupBy(*DUPLICATE_KEY, "samples")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("segment_id").alias("n_ids"),
                 F.count_distinct("source").alias("n_sources"),
                 F.min("received_ts").alias("first_received"),
                 F.max("received_ts").alias("last_received"),
                 F.max("npts").alias("_npts"))
            .where(F.col("n_rows") >= 2)
            .select(*STREAM_KEY, "start_ts", "end_ts", "n_rows", "n_ids", "n_sources",
                    "first_received", "last_received",
                    (F.col("_npts") * (F.col("n_rows") - 1)).alias("wasted_samples")))


def late_segments(segments: DataFrame, lag_s: float = 86400.0) -> DataFrame:
    """Segments received more than ``lag_s`` after their data ended."""
    delay = (us("received_ts") - us("end_ts")) / F.lit(float(US_PER_S))
    return (segments.select("segment_id", *STREAM_KEY, "start_ts", "end_ts", "received_ts")
            .dropDuplicates(["segment_id"])
            .withColumn("delay_s", delay)
            .where(F.col("delay_s") > F.lit(float(lag_s)))
            .select("segment_id", *STREAM_KEY, F.to_date("start_ts").alias("day"), "delay_s",
                    F.size(days_touched(us("start_ts"), us("end_ts"))).cast("long")
                    .alias("reopened_days")))


def approx_distinct_streams(segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stream keys and stations per UTC day of start.

    HyperLogLog++ sketches merge map-side, so the estimate needs no shuffle
    of the keys themselves; ``rsd`` 0.01 keeps the error far inside 5%.
    """
    key = F.concat_ws(".", *[F.col(c) for c in STREAM_KEY])
    return (segments.groupBy(F.to_date("start_ts").alias("day"))
            .agg(F.approx_count_distinct(key, rsd).alias("n_streams"),
                 F.approx_count_distinct("station", rsd).alias("n_stations"),
                 F.count(F.lit(1)).alias("n_rows")))


def delivery_latency(segments: DataFrame, late_after_s: float = 86400.0,
                     accuracy: int = 10000) -> DataFrame:
    """Per station and UTC day of data end: how long deliveries took to land.

    The delay of a segment is ``received_ts - end_ts``; copies of a segment
    count once.  Median and 95th percentile come from ``percentile_approx``
    sketches, which merge map-side with bounded memory, so a station-day
    holding most of the rows is still reduced in parallel.  ``late_share``
    is the share of segments that landed more than ``late_after_s`` after
    their data ended, the deliveries that reopen an already reconciled day.
    """
    delay = (us("received_ts") - us("end_ts")) / F.lit(float(US_PER_S))
    rows = (segments.select("segment_id", "network", "station", "end_ts", "received_ts")
            .dropDuplicates(["segment_id"])
            .select("network", "station", F.to_date("end_ts").alias("day"),
                    delay.alias("_delay")))
    q = F.percentile_approx("_delay", [0.5, 0.95], accuracy)
    return (rows.groupBy("network", "station", "day")
            .agg(F.count(F.lit(1)).alias("n_segments"), q.alias("_q"),
                 F.max("_delay").alias("max_delay_s"),
                 F.avg((F.col("_delay") > F.lit(late_after_s)).cast("double"))
                 .alias("late_share"))
            .select("network", "station", "day", "n_segments",
                    F.col("_q")[0].alias("median_delay_s"), F.col("_q")[1].alias("p95_delay_s"),
                    "max_delay_s", "late_share"))


# DuckDB statements of delivery bookkeeping, used as test oracles.
ARCHIVE_PATHS_SQL = """
SELECT DISTINCT network, station, location, channel, data_type, CAST(start_ts AS DATE) AS day,
       strftime(CAST(start_ts AS DATE), '%Y') || '/' || network || '/' || station || '/'
         || channel || '.' || data_type || '/' || network || '.' || station || '.'
         || location || '.' || channel || '.' || data_type || '.'
         || strftime(CAST(start_ts AS DATE), '%Y') || '.'
         || lpad(CAST(dayofyear(CAST(start_ts AS DATE)) AS VARCHAR), 3, '0') AS path
FROM waveform_segments
"""

LATE_SEGMENTS_SQL = """
SELECT DISTINCT segment_id, network, station, location, channel, CAST(start_ts AS DATE) AS day,
       (epoch_us(received_ts) - epoch_us(end_ts)) / 1e6 AS delay_s,
       CAST((epoch_us(end_ts) - 1) // 86400000000 - epoch_us(start_ts) // 86400000000 + 1
            AS BIGINT) AS reopened_days
FROM waveform_segments
WHERE epoch_us(received_ts) - epoch_us(end_ts) > 86400000000
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT network, station, location, channel, start_ts, end_ts, count(*) AS n_rows,
       count(DISTINCT segment_id) AS n_ids, count(DISTINCT source) AS n_sources,
       min(received_ts) AS first_received, max(received_ts) AS last_received,
       max(npts) * (count(*) - 1) AS wasted_samples
FROM waveform_segments
GROUP BY network, station, location, channel, data_type, start_ts, end_ts, sampling_rate,
         samples
HAVING count(*) >= 2
"""
