"""Channel epochs: the slowly changing dimension of the inventory.

Three different epoch rules are used on purpose and never share a predicate:

* ``select_channels`` keeps epochs that *cover* a whole requested range,
  with both ends inclusive;
* ``expected_channel_days`` uses half-open epochs ``[on_date, off_date)``
  to decide which channel-days should exist;
* station-XML epochs (see ``sources.inventory``) *overlap* a range.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.functions.codes import code_matches
from tremora.functions.timeutil import to_date

DEFAULT_FIRST_DAY = _dt.date(2024, 1, 1)
DEFAULT_LAST_DAY = _dt.date(2024, 1, 31)


def expected_channel_days(channels: DataFrame, first_day=DEFAULT_FIRST_DAY,
                          last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """Every channel-day that an active epoch says should exist.

    An epoch is active on day ``d`` if ``on_date <= d`` and ``off_date > d``
    (or open).  Each epoch is clipped to the requested days and exploded
    into its days; duplicate or overlapping epochs collapse to one row, with
    the highest nominal rate when they disagree.
    """
    first, last = F.lit(to_date(first_day)), F.lit(to_date(last_day))
    lo = F.greatest(F.col("on_date"), first)
    hi = F.least(F.coalesce(F.date_sub(F.col("off_date"), 1), last), last)
    return (channels.select("network", "station", "channel", "sampling_rate",
                            lo.alias("_lo"), hi.alias("_hi"))
            .where(F.col("_lo") <= F.col("_hi"))
            .select("network", "station", "channel", "sampling_rate",
                    F.explode(F.sequence("_lo", "_hi")).alias("day"))
            .groupBy("network", "station", "channel", "day")
            .agg(F.max("sampling_rate").alias("rate")))


def select_channels(channels: DataFrame, station: str | None = None,
                    channel: str | None = None, start=None, end=None) -> DataFrame:
    """Epochs matching the patterns that cover the whole range ``[start, end]``.

    A single bound is a point in time used for both; no bounds keep every
    matching epoch.  Rows are returned unchanged, duplicates included.
    """
    start, end = to_date(start), to_date(end)
    if start is None:
        start = end
    if end is None:
        end = start
    pred = code_matches("station", station) & code_matches("channel", channel)
    if start is not None:
        pred = pred & (F.col("on_date") <= F.lit(start)) & (
            F.col("off_date").isNull() | (F.col("off_date") >= F.lit(end)))
    return channels.where(pred)


def inventory_summary(channels: DataFrame, by=("network",)) -> DataFrame:
    """Distinct stations, channels and epochs per group, with sorted code lists."""
    by = list(by)
    distinct = channels.distinct()
    return (distinct.groupBy(*by)
            .agg(F.count_distinct("station").alias("n_stations"),
                 F.count_distinct("channel").alias("n_channels"),
                 F.count(F.lit(1)).alias("n_epochs"),
                 F.array_sort(F.collect_set("station")).alias("stations"),
                 F.array_sort(F.collect_set("channel")).alias("channels")))


def _epoch_order():
    return [F.col("on_date").asc(), F.col("off_date").asc_nulls_last(),
            F.col("instrument").asc()]


def instrument_history(channels: DataFrame) -> DataFrame:
    """Ordered instrument changes of each channel, one row per distinct epoch."""
    w = Window.partitionBy("network", "station", "channel").orderBy(*_epoch_order())
    prev = F.lag("instrument").over(w)
    return (channels.distinct()
            .withColumn("epoch_no", F.row_number().over(w).cast("int"))
            .withColumn("previous_instrument", prev)
            .select("network", "station", "channel", "epoch_no", "on_date", "off_date",
                    "instrument", "previous_instrument",
                    F.coalesce(F.col("previous_instrument").isNotNull()
                               & (F.col("instrument") != F.col("previous_instrument")),
                               F.lit(False)).alias("changed")))


def channel_epoch_overlaps(channels: DataFrame) -> DataFrame:
    """Pairs of distinct epochs of one channel whose half-open periods overlap.

    Epochs of a channel are numbered in order of (on date, off date with
    open last, instrument, then every other column, so the numbering is
    deterministic).  An epoch ``a`` overlaps exactly the later-numbered
    epochs that start before ``a`` ends: since starts are sorted, those are
    positions ``p_a + 1 .. j_a``, where ``j_a`` counts the channel's epochs
    starting before ``a``'s end.  ``j_a`` is a running count over the
    channel's starts merged with its ends, so only overlapping pairs are
    ever produced, never all pairs of a channel.
    """
    cols = ["network", "station", "channel"]
    far = F.lit(_dt.date(9999, 12, 31))
    rest = [c for c in channels.columns if c not in (*cols, "on_date", "off_date", "instrument")]
    e = channels.distinct().withColumn("_off", F.coalesce("off_date", far))
    order = [F.col("on_date").asc(), F.col("_off").asc(), F.col("instrument").asc(),
             *[F.col(c).asc_nulls_first() for c in rest]]
    numbered = e.withColumn("_p", F.row_number().over(
        Window.partitionBy(*cols).orderBy(*order))).select(*cols, "on_date", "off_date", "_off",
                                                            "_p")
    # starts count 1; an end at the same date sorts first, so it does not count that start
    marks = (numbered.select(*cols, F.col("on_date").alias("_t"), F.lit(1).alias("_start"),
                             F.lit(None).cast("int").alias("_q"))
             .unionByName(numbered.select(*cols, F.col("_off").alias("_t"),
                                          F.lit(0).alias("_start"), F.col("_p").alias("_q"))))
    w = (Window.partitionBy(*cols).orderBy("_t", "_start")
         .rowsBetween(Window.unboundedPreceding, 0))
    reach = (marks.withColumn("_j", F.sum("_start").over(w))
             .where(F.col("_q").isNotNull() & (F.col("_j") > F.col("_q")))
             .select(*cols, F.col("_q").alias("_p"), "_j"))
    a = numbered.select(*cols, "_p", *[F.col(c).alias("a_" + c) for c in ("on_date", "off_date",
                                                                          "_off")])
    b = numbered.select(*cols, *[F.col(c).alias("b_" + c) for c in ("_p", "on_date",
                                                                    "off_date", "_off")])
    pairs = (reach.join(a, cols + ["_p"])
             .withColumn("b__p", F.explode(F.sequence(F.col("_p") + 1, F.col("_j"))))
             .join(b, cols + ["b__p"]))
    return (pairs.where((F.col("a_on_date") < F.col("b__off"))
                        & (F.col("b_on_date") < F.col("a__off")))
            .select(*cols, "a_on_date", "a_off_date", "b_on_date", "b_off_date"))


# DuckDB statement of expected_channel_days for January 2024, used as a test oracle.
EXPECTED_CHANNEL_DAYS_SQL = """
WITH e AS (
  SELECT network, station, channel, sampling_rate,
         greatest(on_date, DATE '2024-01-01') - DATE '1970-01-01' AS lo,
         least(coalesce(off_date - 1, DATE '2024-01-31'), DATE '2024-01-31')
           - DATE '1970-01-01' AS hi
  FROM channel_epochs)
SELECT network, station, channel, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       max(sampling_rate) AS rate
FROM e, unnest(generate_series(lo, hi)) AS t(d)
WHERE lo <= hi
GROUP BY network, station, channel, d
"""

# DuckDB statements of the inventory summaries, used as test oracles.
INVENTORY_SUMMARY_SQL = """
SELECT network, count(DISTINCT station) AS n_stations, count(DISTINCT channel) AS n_channels,
       count(*) AS n_epochs, list_sort(list(DISTINCT station)) AS stations,
       list_sort(list(DISTINCT channel)) AS channels
FROM (SELECT DISTINCT * FROM channel_epochs)
GROUP BY network
"""

INSTRUMENT_HISTORY_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS epoch_no, lag(instrument) OVER w AS previous_instrument
  FROM (SELECT DISTINCT * FROM channel_epochs)
  WINDOW w AS (PARTITION BY network, station, channel
               ORDER BY on_date, off_date NULLS LAST, instrument))
SELECT network, station, channel, CAST(epoch_no AS INTEGER) AS epoch_no, on_date, off_date,
       instrument, previous_instrument,
       coalesce(previous_instrument IS NOT NULL AND instrument <> previous_instrument, false)
         AS changed
FROM o
"""

CHANNEL_EPOCH_OVERLAPS_SQL = """
WITH e AS (
  SELECT *, coalesce(off_date, DATE '9999-12-31') AS off, row_number() OVER () AS id
  FROM (SELECT DISTINCT * FROM channel_epochs))
SELECT a.network, a.station, a.channel, a.on_date AS a_on_date, a.off_date AS a_off_date,
       b.on_date AS b_on_date, b.off_date AS b_off_date
FROM e a JOIN e b USING (network, station, channel)
WHERE (a.on_date < b.on_date
       OR (a.on_date = b.on_date AND a.off < b.off)
       OR (a.on_date = b.on_date AND a.off = b.off AND a.instrument < b.instrument)
       OR (a.on_date = b.on_date AND a.off = b.off AND a.instrument = b.instrument
           AND a.id < b.id))
  AND a.on_date < b.off AND b.on_date < a.off
"""

# DuckDB statement of select_channels for every channel covering January 2024, a test oracle.
SELECT_CHANNELS_SQL = """
SELECT * FROM channel_epochs
WHERE on_date <= DATE '2024-01-01' AND (off_date IS NULL OR off_date >= DATE '2024-01-31')
"""
