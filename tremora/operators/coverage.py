"""Coverage of channel-days by stored segments and by provider reports.

All interval work uses segment headers only (stream key, ``start_ts``,
``end_ts``, ``sampling_rate``): the ``samples`` column is never read, so
the Parquet scan prunes it.  Intervals are clipped to UTC days and every
window is partitioned by stream *and day*, which bounds each task by one
physical day of one stream however skewed the streams are.  Repeated
intervals are collapsed with a partially aggregated ``groupBy`` before any
window sees them, so repeated deliveries cost map-side work only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.operators.epochs import EXPECTED_CHANNEL_DAYS_SQL
from tremora.functions.timeutil import (DAY_S, US_PER_DAY, US_PER_S, date_of_day,
                                        days_touched, us)


def day_clipped_intervals(segments: DataFrame, key: list[str],
                          distinct_ids: bool = False) -> DataFrame:
    """Header intervals ``[_s, _e)`` in microseconds, one row per UTC day touched."""
    cols = list(key) + (["segment_id"] if distinct_ids else [])
    base = segments.select(*cols, us("start_ts").alias("_s0"), us("end_ts").alias("_e0"))
    if distinct_ids:
        base = base.dropDuplicates(["segment_id"])
    exploded = (base.where(F.col("_e0") > F.col("_s0"))
                .withColumn("_d", F.explode(days_touched(F.col("_s0"), F.col("_e0")))))
    lo = F.col("_d") * F.lit(US_PER_DAY)
    return exploded.select(*cols, "_d",
                           F.greatest("_s0", lo).alias("_s"),
                           F.least("_e0", lo + F.lit(US_PER_DAY)).alias("_e"))


def union_length(intervals: DataFrame, group: list[str]) -> DataFrame:
    """Length in microseconds of the union of ``[_s, _e)`` per group.

    Intervals with the same start collapse to the longest first (an
    aggregation with map-side combine); then a running maximum of earlier
    ends per group gives each interval's new contribution.
    """
    longest = intervals.groupBy(*group, "_s").agg(F.max("_e").alias("_e"))
    w = (Window.partitionBy(*group).orderBy("_s")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev_end = F.max("_e").over(w)
    contrib = F.greatest(F.lit(0), F.col("_e") - F.greatest(F.col("_s"),
                                                            F.coalesce(prev_end, F.col("_s"))))
    return (longest.withColumn("_c", contrib)
            .groupBy(*group).agg(F.sum("_c").alias("_union_us")))


def daily_availability(segments: DataFrame) -> DataFrame:
    """Covered seconds, fraction and missing seconds per channel-day.

    Locations and rates of one network/station/channel count together;
    overlapping and repeated segments count once.  Only channel-days with
    some coverage give a row.
    """
    key = ["network", "station", "channel"]
    covered = union_length(day_clipped_intervals(segments, key), key + ["_d"])
    covered_s = F.col("_union_us") / F.lit(float(US_PER_S))
    return (covered.where(F.col("_union_us") > 0)
            .select(*key, date_of_day(F.col("_d")).alias("day"),
                    covered_s.alias("covered_s"))
            .withColumn("fraction", F.col("covered_s") / F.lit(DAY_S))
            .withColumn("missing_s", F.lit(DAY_S) - F.col("covered_s")))


def overlap_seconds(segments: DataFrame) -> DataFrame:
    """Seconds of each channel-day covered more than once (distinct segments)."""
    key = ["network", "station", "location", "channel"]
    clipped = day_clipped_intervals(segments, key, distinct_ids=True)
    raw = clipped.groupBy(*key, "_d").agg(F.sum(F.col("_e") - F.col("_s")).alias("_raw_us"))
    union = union_length(clipped, key + ["_d"])
    return (raw.join(union, key + ["_d"])
            .select(*key, date_of_day(F.col("_d")).alias("day"),
                    (F.col("_raw_us") / F.lit(float(US_PER_S))).alias("raw_s"),
                    (F.col("_union_us") / F.lit(float(US_PER_S))).alias("covered_s"))
            .withColumn("overlap_s", F.col("raw_s") - F.col("covered_s"))
            .where(F.col("overlap_s") > 0))


def provider_availability(status: DataFrame, expected: DataFrame) -> DataFrame:
    """Seconds of data the provider reports per station, channel and day.

    The status ``network`` column holds the array's report name, so the
    match to the inventory is on station, channel and day only.  Duplicate
    status rows count once.
    """
    sums = (status.distinct().groupBy("station", "channel", "day")
            .agg(F.sum("samples").alias("_samples")))
    rates = expected.groupBy("station", "channel", "day").agg(F.max("rate").alias("rate"))
    return (sums.join(rates, ["station", "channel", "day"])
            .select("station", "channel", "day",
                    (F.col("_samples") / F.col("rate")).alias("provider_s"))
            .withColumn("share", F.col("provider_s") / F.lit(DAY_S)))


def expected_coverage(expected: DataFrame, availability: DataFrame) -> DataFrame:
    """Expected channel-days with ``covered_s`` (0 where nothing is stored)."""
    return (expected.join(availability.select("network", "station", "channel", "day",
                                              "covered_s"),
                          ["network", "station", "channel", "day"], "left")
            .withColumn("covered_s", F.coalesce("covered_s", F.lit(0.0))))


def monthly_availability(expected: DataFrame, availability: DataFrame) -> DataFrame:
    """Share of expected time covered per channel and month, with day counts."""
    cov = expected_coverage(expected, availability)
    complete = (F.lit(DAY_S) - F.col("covered_s")) < (F.lit(1.0) / F.col("rate"))
    return (cov.withColumn("month", F.trunc("day", "month"))
            .groupBy("network", "station", "channel", "month")
            .agg(F.count(F.lit(1)).alias("expected_days"),
                 F.sum("covered_s").alias("covered_s"),
                 F.sum(complete.cast("long")).alias("complete_days"),
                 F.sum((F.col("covered_s") == 0).cast("long")).alias("empty_days"))
            .withColumn("availability",
                        F.col("covered_s") / (F.lit(DAY_S) * F.col("expected_days")))
            .select("network", "station", "channel", "month", "expected_days", "covered_s",
                    "availability", "complete_days", "empty_days"))


def array_outage_days(expected: DataFrame, availability: DataFrame) -> DataFrame:
    """Array-channel-days where no expected element holds any archived data."""
    cov = expected_coverage(expected, availability)
    return (cov.withColumn("array", F.substring("station", 1, 3))
            .groupBy("array", "channel", "day")
            .agg(F.count_distinct("station").alias("n_expected"),
                 F.count_distinct(F.when(F.col("covered_s") > 0, F.col("station")))
                 .alias("n_with_data"))
            .where(F.col("n_with_data") == 0)
            .select("array", "channel", "day", "n_expected"))


def availability_quantiles(expected: DataFrame, availability: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of daily fraction per channel.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side, so one channel code holding most rows still
    aggregates in parallel.  ``accuracy`` 10,000 bounds the rank error by
    1/10,000 of the count.
    """
    cov = expected_coverage(expected, availability).withColumn(
        "_f", F.col("covered_s") / F.lit(DAY_S))
    q = F.percentile_approx("_f", [0.1, 0.5, 0.9], accuracy)
    return (cov.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("channel", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q90")))


# DuckDB statement of daily_availability, used as a test oracle.
DAILY_AVAILABILITY_SQL = """
WITH seg AS (
  SELECT network, station, channel, epoch_us(start_ts) AS s0, epoch_us(end_ts) AS e0
  FROM waveform_segments WHERE end_ts > start_ts),
clipped AS (
  SELECT network, station, channel, d,
         greatest(s0, d * 86400000000) AS s, least(e0, (d + 1) * 86400000000) AS e
  FROM seg, unnest(generate_series(s0 // 86400000000, (e0 - 1) // 86400000000)) AS t(d)),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY network, station, channel, d ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e
  FROM clipped),
cov AS (
  SELECT network, station, channel, d,
         sum(greatest(0, e - greatest(s, coalesce(prev_e, s)))) / 1e6 AS covered_s
  FROM ordered GROUP BY ALL)
SELECT network, station, channel, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, covered_s,
       covered_s / 86400.0 AS fraction, 86400.0 - covered_s AS missing_s
FROM cov WHERE covered_s > 0
"""

# DuckDB statement of provider_availability, used as a test oracle.
PROVIDER_AVAILABILITY_SQL = """
WITH expected AS (""" + EXPECTED_CHANNEL_DAYS_SQL + """),
rates AS (SELECT station, channel, day, max(rate) AS rate FROM expected GROUP BY ALL),
sums AS (SELECT station, channel, day, sum(samples) AS samples
         FROM (SELECT DISTINCT * FROM channel_status) GROUP BY ALL)
SELECT s.station, s.channel, s.day, s.samples / r.rate AS provider_s,
       s.samples / r.rate / 86400.0 AS share
FROM sums s JOIN rates r USING (station, channel, day)
"""

# DuckDB statements of the availability rollups for January 2024, used as test oracles.
OVERLAP_SECONDS_SQL = """
WITH seg AS (
  SELECT DISTINCT ON (segment_id) network, station, location, channel,
         epoch_us(start_ts) AS s0, epoch_us(end_ts) AS e0
  FROM waveform_segments WHERE end_ts > start_ts),
clipped AS (
  SELECT network, station, location, channel, d,
         greatest(s0, d * 86400000000) AS s, least(e0, (d + 1) * 86400000000) AS e
  FROM seg, unnest(generate_series(s0 // 86400000000, (e0 - 1) // 86400000000)) AS t(d)),
ordered AS (
  SELECT *, max(e) OVER (PARTITION BY network, station, location, channel, d ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e
  FROM clipped),
sums AS (
  SELECT network, station, location, channel, d, sum(e - s) / 1e6 AS raw_s,
         sum(greatest(0, e - greatest(s, coalesce(prev_e, s)))) / 1e6 AS covered_s
  FROM ordered GROUP BY ALL)
SELECT network, station, location, channel, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       raw_s, covered_s, raw_s - covered_s AS overlap_s
FROM sums WHERE raw_s - covered_s > 0
"""

_EXPECTED_COVERAGE_SQL = """
WITH expected AS (""" + EXPECTED_CHANNEL_DAYS_SQL + """),
avail AS (""" + DAILY_AVAILABILITY_SQL + """),
cov AS (
  SELECT e.*, coalesce(a.covered_s, 0.0) AS covered_s
  FROM expected e LEFT JOIN avail a USING (network, station, channel, day))
"""

MONTHLY_AVAILABILITY_SQL = _EXPECTED_COVERAGE_SQL + """
SELECT network, station, channel, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) AS expected_days, sum(covered_s) AS covered_s,
       sum(covered_s) / (86400.0 * count(*)) AS availability,
       count(*) FILTER (WHERE 86400.0 - covered_s < 1.0 / rate) AS complete_days,
       count(*) FILTER (WHERE covered_s = 0) AS empty_days
FROM cov GROUP BY network, station, channel, CAST(date_trunc('month', day) AS DATE)
"""

ARRAY_OUTAGE_DAYS_SQL = _EXPECTED_COVERAGE_SQL + """
SELECT substr(station, 1, 3) AS "array", channel, day, count(DISTINCT station) AS n_expected
FROM cov GROUP BY substr(station, 1, 3), channel, day
HAVING count(DISTINCT station) FILTER (WHERE covered_s > 0) = 0
"""
