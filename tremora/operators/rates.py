"""Sampling-rate quality control.

Stored rates may be wrong: slightly (a clock that drifts by a few mHz) or
badly (half a hertz).  Small errors are repaired by taking the nominal rate
and keeping the samples; large ones make the channel-day a refetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions.timeutil import date_of_day, days_touched, us
from tremora.operators.epochs import EXPECTED_CHANNEL_DAYS_SQL
from tremora.tables import STREAM_KEY


def check_sampling_rates(segments: DataFrame, expected: DataFrame,
                         tolerance: float = 0.01) -> DataFrame:
    """Largest rate error per expected channel-day with stored segments, and an action.

    A segment counts on every UTC day its interval touches.  The per-day
    maximum is a plain aggregation (partial on the map side); the join to
    the expected days is an equi-join on the channel key and day.
    """
    key = ["network", "station", "channel"]
    per_day = (segments.select(*key, "sampling_rate",
                               F.explode(days_touched(us("start_ts"), us("end_ts"))).alias("_d"))
               .groupBy(*key, "_d")
               .agg(F.min("sampling_rate").alias("_lo"), F.max("sampling_rate").alias("_hi"))
               .select(*key, date_of_day(F.col("_d")).alias("day"), "_lo", "_hi"))
    err = F.greatest(F.abs(F.col("_lo") - F.col("rate")), F.abs(F.col("_hi") - F.col("rate")))
    action = (F.when(F.col("max_error") == 0, "ok")
              .when(F.col("max_error") <= F.lit(tolerance), "repair").otherwise("refetch"))
    return (expected.join(per_day, key + ["day"])
            .select(*key, "day", err.alias("max_error"))
            .withColumn("action", action))


def _stream_rates(segments: DataFrame, precision: int) -> DataFrame:
    """Per stream: whether it holds several rates, and several after rounding."""
    rounded = F.bround("sampling_rate", precision)
    return (segments.groupBy(*STREAM_KEY)
            .agg(F.count_distinct("sampling_rate").alias("_n_raw"),
                 F.count_distinct(rounded).alias("_n_rounded")))


def harmonize_rates(segments: DataFrame, precision: int = 2) -> DataFrame:
    """Round rates of streams carrying several rates; flag streams still in conflict.

    The per-stream rate count is a small aggregate joined back on the stream
    key; rows keep every other column and samples are never resampled.
    """
    counts = _stream_rates(segments, precision)
    several = F.col("_n_raw") > 1
    return (segments.join(counts, STREAM_KEY)
            .withColumn("sampling_rate", F.when(several, F.bround("sampling_rate", precision))
                        .otherwise(F.col("sampling_rate")))
            .withColumn("conflict", several & (F.col("_n_rounded") > 1))
            .drop("_n_raw", "_n_rounded"))


def rate_conflicts(segments: DataFrame) -> DataFrame:
    """Stream-days of start whose distinct segments carry two or more rates."""
    base = (segments.select(*STREAM_KEY, "segment_id", "sampling_rate", "npts",
                            F.to_date("start_ts").alias("day"))
            .dropDuplicates(["segment_id"]))
    by_rate = (base.groupBy(*STREAM_KEY, "day", "sampling_rate")
               .agg(F.sum("npts").alias("_npts"), F.count(F.lit(1)).alias("_n")))
    return (by_rate.groupBy(*STREAM_KEY, "day")
            .agg(F.array_sort(F.collect_list("sampling_rate")).alias("rates"),
                 F.sum("_n").alias("n_segments"),
                 F.max_by(F.col("sampling_rate"),
                          F.struct(F.col("_npts"), -F.col("sampling_rate"))).alias("main_rate"),
                 F.max("_npts").alias("_main"), F.sum("_npts").alias("_all"))
            .where(F.size("rates") >= 2)
            .select(*STREAM_KEY, "day", "rates", "n_segments", "main_rate",
                    (F.col("_main") / F.col("_all")).alias("main_share")))


# DuckDB statement of check_sampling_rates (tolerance 0.01 Hz), used as a test oracle.
CHECK_SAMPLING_RATES_SQL = """
WITH expected AS (""" + EXPECTED_CHANNEL_DAYS_SQL + """),
seg AS (
  SELECT network, station, channel, sampling_rate,
         epoch_us(start_ts) AS s0, epoch_us(end_ts) AS e0 FROM waveform_segments),
per_day AS (
  SELECT network, station, channel, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, sampling_rate
  FROM seg, unnest(generate_series(s0 // 86400000000,
                                   greatest(s0 // 86400000000, (e0 - 1) // 86400000000))) AS t(d)),
err AS (
  SELECT e.network, e.station, e.channel, e.day, max(abs(p.sampling_rate - e.rate)) AS max_error
  FROM expected e JOIN per_day p USING (network, station, channel, day) GROUP BY ALL)
SELECT *, CASE WHEN max_error = 0 THEN 'ok' WHEN max_error <= 0.01 THEN 'repair'
               ELSE 'refetch' END AS action
FROM err
"""

# DuckDB statements of the rate harmonisation and conflict report, used as test oracles.
HARMONIZE_RATES_SQL = """
WITH s AS (
  SELECT network, station, location, channel, count(DISTINCT sampling_rate) AS n_raw,
         count(DISTINCT round_even(sampling_rate, 2)) AS n_rounded
  FROM waveform_segments GROUP BY ALL)
SELECT w.segment_id, w.network, w.station, w.location, w.channel,
       CASE WHEN s.n_raw > 1 THEN round_even(w.sampling_rate, 2) ELSE w.sampling_rate END
         AS sampling_rate,
       s.n_raw > 1 AND s.n_rounded > 1 AS conflict
FROM waveform_segments w JOIN s USING (network, station, location, channel)
"""

RATE_CONFLICTS_SQL = """
WITH b AS (
  SELECT DISTINCT ON (segment_id) network, station, location, channel, segment_id,
         sampling_rate, npts, CAST(start_ts AS DATE) AS day
  FROM waveform_segments),
r AS (
  SELECT network, station, location, channel, day, sampling_rate, sum(npts) AS np,
         count(*) AS n
  FROM b GROUP BY ALL)
SELECT network, station, location, channel, day, list_sort(list(sampling_rate)) AS rates,
       sum(n) AS n_segments, first(sampling_rate ORDER BY np DESC, sampling_rate) AS main_rate,
       max(np) / sum(np) AS main_share
FROM r GROUP BY network, station, location, channel, day HAVING count(*) >= 2
"""
