"""Waveform segments: merging overlaps, joining runs, slicing days, cutting windows.

A segment row is one gap-free run of samples: sample ``i`` lies at
``start + i / rate`` and ``end_ts`` is exclusive.  Decisions (which segment
wins an overlap, where a run starts) are made on *headers* only, partitioned
by stream, rate and UTC day, so a task holds one physical day of one stream
no matter how skewed the streams are.  State that crosses midnight (the end
of the previous segment, the start of the current run) is carried by a small
per-stream-day summary, windowed per stream: one row per stream and day.
Samples are joined back once, by ``segment_id``, and cut with ``slice``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.functions.timeutil import (US_PER_DAY, US_PER_S, date_of_day, day_of_us,
                                        days_touched, first_index_after,
                                        first_index_at_or_after, lit_us, sample_us, ts, us)
from tremora.tables import STREAM_KEY

MERGE_GROUP = STREAM_KEY + ["sampling_rate"]


def dedupe_copies(segments: DataFrame) -> DataFrame:
    """Rows equal in ``segment_id`` are copies; keep one.

    ``dropDuplicates`` aggregates partially before its shuffle, so a
    segment replayed many times costs map-side work, not one hot task.
    """
    return segments.dropDuplicates(["segment_id"])


def _headers(segments: DataFrame, group: list[str]) -> DataFrame:
    return segments.select("segment_id", *group, "source",
                           us("start_ts").alias("_s"), us("end_ts").alias("_e"))


def _merge_order() -> list[Column]:
    return [F.col("_s").asc(), F.col("_e").desc(), F.col("source").asc(),
            F.col("segment_id").asc()]


def survivor_trims(headers: DataFrame, group: list[str]) -> DataFrame:
    """Surviving segments and where each must end, from headers ``(_s, _e)``.

    Rows are ordered by start, end descending, source and id.  A row whose
    end does not exceed the largest end of earlier rows is contained and
    dropped; each survivor is cut at the next survivor's start.  Each header
    is placed on every UTC day its interval touches and the windows run per
    (group, day): a containing segment touches every day the contained one
    does, and a next survivor that starts before this one ends touches the
    day it starts on, so the minimum over days is the exact global answer.
    """
    by_day = headers.withColumn("_d", F.explode(days_touched(F.col("_s"), F.col("_e"))))
    w = Window.partitionBy(*group, "_d").orderBy(*_merge_order())
    earlier_end = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    survivors = (by_day.withColumn("_prev_max", earlier_end)
                 .where(F.col("_prev_max").isNull() | (F.col("_e") > F.col("_prev_max")))
                 .withColumn("_next_s", F.lead("_s").over(w)))
    return (survivors.groupBy("segment_id", *group, "_s", "_e")
            .agg(F.min(F.least(F.col("_e"), F.coalesce("_next_s", "_e"))).alias("_trim_e")))


def _cut(start_us: Column, rate: Column, npts: Column, lo_us: Column | None,
         hi_us: Column | None, hi_inclusive: bool = False):
    """Index range ``[i0, i1)`` of samples whose instants lie in the bounds."""
    i0 = F.lit(0).cast("long") if lo_us is None else F.greatest(
        F.lit(0), first_index_at_or_after(lo_us, start_us, rate))
    if hi_us is None:
        i1 = npts
    else:
        upper = (first_index_after(hi_us, start_us, rate) if hi_inclusive
                 else first_index_at_or_after(hi_us, start_us, rate))
        i1 = F.least(npts, upper)
    return i0.cast("long"), i1.cast("long")


def _slice(samples: Column, i0: Column, i1: Column) -> Column:
    """Samples ``[i0, i1)``.  ``slice`` copies one sample at a time, so whole arrays are passed on as they are."""
    cut = F.slice(samples, (i0 + 1).cast("int"), F.greatest(i1 - i0, F.lit(0)).cast("int"))
    return F.when((i0 == 0) & (i1 >= F.size(samples)), samples).otherwise(cut)


def merge_segments(segments: DataFrame) -> DataFrame:
    """Resolve overlaps and duplicates per stream and rate, keeping gaps.

    The later segment wins a partial overlap and a contained segment is
    discarded; per instant the winner has the latest end, then the earliest
    start, then the lowest source, then the lowest id.  Each survivor keeps
    its original bounds in ``orig_start_ts`` / ``orig_end_ts`` and its
    samples before the next survivor's start.  Merging the result again
    changes nothing.
    """
    rows = dedupe_copies(segments)
    trims = survivor_trims(_headers(rows, MERGE_GROUP), MERGE_GROUP).select(
        "segment_id", "_s", "_e", "_trim_e")
    rate = F.col("sampling_rate")
    i0, i1 = _cut(F.col("_s"), rate, F.col("npts"), None, F.col("_trim_e"))
    out = (rows.join(trims, "segment_id")
           .withColumn("_i1", i1)
           .where(F.col("_i1") > 0))
    end = F.when(F.col("_i1") == F.col("npts"), F.col("end_ts")).otherwise(
        ts(sample_us(F.col("_s"), F.col("_i1"), rate)))
    return out.select(
        "segment_id", *STREAM_KEY, "sampling_rate",
        F.col("start_ts").alias("orig_start_ts"), F.col("end_ts").alias("orig_end_ts"),
        "start_ts", end.alias("end_ts"),
        F.col("_i1").alias("npts"), _slice(F.col("samples"), i0, F.col("_i1")).alias("samples"))


def running_max_over_stream(df: DataFrame, group: list[str], order_us: str, value: Column,
                            include_current: bool, out: str) -> DataFrame:
    """Maximum of ``value`` over rows of each group ordered before (or up to) this row.

    The group is split by the UTC day of ``order_us``: inside a day a window
    does the work; the contribution of all earlier days comes from a
    per-group-day summary windowed by day, which holds one row per day.
    """
    hd = "_home_d"
    base = df.withColumn(hd, day_of_us(F.col(order_us))).withColumn("_v", value)
    frame_end = 0 if include_current else -1
    w_in = (Window.partitionBy(*group, hd).orderBy(order_us)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    per_day = base.groupBy(*group, hd).agg(F.max("_v").alias("_dm"))
    w_days = (Window.partitionBy(*group).orderBy(hd)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = per_day.select(*group, hd, F.max("_dm").over(w_days).alias("_before"))
    return (base.withColumn("_in_day", F.max("_v").over(w_in))
            .join(before, group + [hd], "left")
            .withColumn(out, F.greatest("_in_day", "_before"))
            .drop(hd, "_v", "_in_day", "_before"))


def run_starts(merged: DataFrame, group: list[str]) -> DataFrame:
    """Each merged (disjoint) segment with the previous end and the start of its run.

    A segment continues the previous run when its start minus the previous
    end is at most half a sample period.
    """
    h = merged.select("segment_id", *group, us("start_ts").alias("_s"),
                      us("end_ts").alias("_e"))
    h = running_max_over_stream(h, group, "_s", F.col("_e"), False, "_prev_e")
    half_period_us = F.lit(US_PER_S / 2.0) / F.col("sampling_rate")
    new_run = F.col("_prev_e").isNull() | ((F.col("_s") - F.col("_prev_e")) > half_period_us)
    h = h.withColumn("_new_run", new_run)
    return running_max_over_stream(h, group, "_s", F.when(F.col("_new_run"), F.col("_s")),
                                   True, "_run_s")


def _concat_in_order(start: Column, samples: Column) -> Column:
    pieces = F.array_sort(F.collect_list(F.struct(start.alias("s"), samples.alias("x"))))
    return F.flatten(F.transform(pieces, lambda p: p["x"]))


def contiguous_runs(merged: DataFrame) -> DataFrame:
    """Join abutting merged segments into gap-free runs per stream and rate."""
    group = MERGE_GROUP
    starts = run_starts(merged, group).select("segment_id", "_run_s")
    joined = merged.join(starts, "segment_id")
    return (joined.groupBy(*group, "_run_s")
            .agg(F.max(us("end_ts")).alias("_e"), F.sum("npts").alias("npts"),
                 F.count(F.lit(1)).alias("pieces"),
                 _concat_in_order(us("start_ts"), F.col("samples")).alias("samples"))
            .select(*group, ts(F.col("_run_s")).alias("start_ts"), ts(F.col("_e")).alias("end_ts"),
                    "npts", "pieces", "samples"))


def list_gaps(runs: DataFrame) -> DataFrame:
    """Every gap between consecutive runs of a stream and rate, with its length."""
    group = MERGE_GROUP
    h = runs.select(*group, us("start_ts").alias("_s"), us("end_ts").alias("_e"))
    h = running_max_over_stream(h, group, "_s", F.col("_e"), False, "_prev_e")
    gap_s = (F.col("_s") - F.col("_prev_e")) / F.lit(float(US_PER_S))
    return (h.where(F.col("_prev_e").isNotNull())
            .select(*group, ts(F.col("_prev_e")).alias("gap_start_ts"),
                    ts(F.col("_s")).alias("gap_end_ts"), gap_s.alias("gap_s"))
            .withColumn("missing_samples",
                        F.round(F.col("gap_s") * F.col("sampling_rate")).cast("long")))


def day_pieces(segments: DataFrame, extra_samples: int | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """Cut each row at UTC midnight: one piece per day holding at least one sample.

    With ``extra_samples`` ``None`` pieces are disjoint, ``[midnight, next
    midnight)``.  With an integer ``k`` a piece holds samples in ``[midnight,
    next midnight + k / rate]``, both ends included, so pieces may repeat
    samples.  This is a per-row operation; no shuffle.
    """
    keep = keep if keep is not None else [c for c in segments.columns
                                          if c not in ("samples", "start_ts", "end_ts", "npts")]
    rate = F.col("sampling_rate")
    s = us("start_ts")
    last_us = sample_us(s, F.col("npts") - 1, rate)
    days = F.sequence(day_of_us(s), F.greatest(day_of_us(s), day_of_us(last_us)))
    lo = F.col("_d") * F.lit(US_PER_DAY)
    if extra_samples is None:
        hi, incl = lo + F.lit(US_PER_DAY), False
    else:
        hi = lo + F.lit(US_PER_DAY) + F.round(F.lit(float(extra_samples) * US_PER_S) / rate)
        incl = True
    i0, i1 = _cut(F.col("_s0"), rate, F.col("npts"), lo, hi, incl)
    exploded = (segments.withColumn("_s0", s)
                .withColumn("_d", F.explode(days))
                .withColumn("_i0", i0).withColumn("_i1", i1)
                .where(F.col("_i1") > F.col("_i0")))
    piece_s = sample_us(F.col("_s0"), F.col("_i0"), rate)
    piece_e = sample_us(F.col("_s0"), F.col("_i1"), rate)
    return exploded.select(*keep, date_of_day(F.col("_d")).alias("day"),
                           ts(piece_s).alias("start_ts"), ts(piece_e).alias("end_ts"),
                           (F.col("_i1") - F.col("_i0")).alias("npts"),
                           _slice(F.col("samples"), F.col("_i0"), F.col("_i1")).alias("samples"))


def slice_days(segments: DataFrame, extra_samples: int | None = None) -> DataFrame:
    """Day pieces of each distinct segment: ``segment_id, day, start_ts, end_ts, npts, samples``."""
    return day_pieces(dedupe_copies(segments), extra_samples, keep=["segment_id"])


def drop_short_days(pieces: DataFrame, min_seconds: float = 3600.0,
                    group: list[str] | None = None) -> DataFrame:
    """Drop channel-days whose data spans less than ``min_seconds``.

    Span is the last sample's time minus the first sample's time of the
    channel-day, interior gaps included; the last sample is one period
    before the exclusive end.  ``group`` defaults to the stream key and day;
    callers whose rows are already partitioned by stream, rate and day pass
    that grouping so no new shuffle is planned.
    """
    w = Window.partitionBy(*(group or STREAM_KEY + ["day"]))
    last = us("end_ts") - F.lit(float(US_PER_S)) / F.col("sampling_rate")
    span_us = F.max(last).over(w) - F.min(us("start_ts")).over(w)
    return (pieces.withColumn("_span", span_us)
            .where(F.col("_span") >= F.lit(min_seconds * US_PER_S))
            .drop("_span"))


def window_bounds(start, end=None, buffer_s: float = 0.0):
    """Microsecond bounds ``[start - buffer, end + buffer)``; no end means the start's day."""
    from tremora.functions.timeutil import to_timestamp
    import datetime as _dt
    t0 = to_timestamp(start)
    if end is None:
        t0 = t0.replace(hour=0, minute=0, second=0, microsecond=0)
        t1 = t0 + _dt.timedelta(days=1)
    else:
        t1 = to_timestamp(end)
    pad = _dt.timedelta(seconds=float(buffer_s or 0.0))
    return t0 - pad, t1 + pad


def select_waveforms(segments: DataFrame, station: str | None, channel: str | None, start,
                     end=None, buffer_s: float = 0.0) -> DataFrame:
    """Samples of matching streams cut to ``[start - buffer, end + buffer)``.

    The stream and overlap predicates reach the Parquet scan; cutting is a
    per-row ``slice``.  Repeated rows stay repeated.
    """
    from tremora.functions.codes import code_matches
    lo_t, hi_t = window_bounds(start, end, buffer_s)
    pred = (code_matches("station", station) & code_matches("channel", channel)
            & (F.col("start_ts") < F.lit(hi_t)) & (F.col("end_ts") > F.lit(lo_t)))
    return cut_to_window(segments.where(pred), lit_us(lo_t), lit_us(hi_t))


def cut_to_window(rows: DataFrame, lo_us: Column, hi_us: Column,
                  keep: list[str] | None = None) -> DataFrame:
    """Keep the samples of each row whose instants lie in ``[lo_us, hi_us)``."""
    keep = keep or ["segment_id", *STREAM_KEY]
    rate = F.col("sampling_rate")
    s = us("start_ts")
    i0, i1 = _cut(s, rate, F.col("npts"), lo_us, hi_us)
    cut = rows.withColumn("_i0", i0).withColumn("_i1", i1).where(F.col("_i1") > F.col("_i0"))
    new_s = sample_us(us("start_ts"), F.col("_i0"), rate)
    n = F.col("_i1") - F.col("_i0")
    return cut.select(*keep, ts(new_s).alias("start_ts"),
                      ts(new_s + F.round(n.cast("double") * F.lit(float(US_PER_S)) / rate)
                         .cast("long")).alias("end_ts"),
                      "sampling_rate", n.alias("npts"),
                      _slice(F.col("samples"), F.col("_i0"), F.col("_i1")).alias("samples"))


# DuckDB statement of merge_segments as one window over each whole stream and rate,
# used as a brute-force test oracle for the day-partitioned plan above.
MERGE_SEGMENTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (segment_id) * FROM waveform_segments ORDER BY segment_id),
h AS (
  SELECT *, epoch_us(start_ts) AS s, epoch_us(end_ts) AS e FROM r),
o AS (
  SELECT *, max(e) OVER (PARTITION BY network, station, location, channel, sampling_rate
                         ORDER BY s, e DESC, source, segment_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM h),
sv AS (SELECT * FROM o WHERE pm IS NULL OR e > pm),
nx AS (
  SELECT *, lead(s) OVER (PARTITION BY network, station, location, channel, sampling_rate
                          ORDER BY s, e DESC, source, segment_id) AS ns
  FROM sv),
cut AS (
  SELECT *, CASE WHEN ns IS NULL OR ns >= e THEN npts
                 ELSE least(npts, greatest(0, CAST(ceil((ns - s) * sampling_rate / 1e6 - 1e-7)
                                                   AS BIGINT))) END AS n1
  FROM nx)
SELECT segment_id, network, station, location, channel, sampling_rate,
       start_ts AS orig_start_ts, end_ts AS orig_end_ts, start_ts,
       CASE WHEN n1 = npts THEN end_ts
            ELSE make_timestamptz(CAST(s + round(n1 * 1e6 / sampling_rate) AS BIGINT)) END
         AS end_ts,
       n1 AS npts, samples[1:n1] AS samples
FROM cut WHERE n1 > 0
"""

# DuckDB statement of slice_days with disjoint days, used as a brute-force test oracle.
SLICE_DAYS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (segment_id) segment_id, epoch_us(start_ts) AS s, sampling_rate AS rate,
         npts, samples
  FROM waveform_segments ORDER BY segment_id),
d AS (
  SELECT *, unnest(generate_series(s // 86400000000,
     (s + CAST(round((npts - 1) * 1e6 / rate) AS BIGINT)) // 86400000000)) AS day_no
  FROM r),
i AS (
  SELECT *, greatest(0, CAST(ceil((day_no * 86400000000 - s) * rate / 1e6 - 1e-7) AS BIGINT)) AS i0,
         least(npts, CAST(ceil(((day_no + 1) * 86400000000 - s) * rate / 1e6 - 1e-7) AS BIGINT))
           AS i1
  FROM d)
SELECT segment_id, DATE '1970-01-01' + CAST(day_no AS INTEGER) AS day,
       make_timestamptz(CAST(s + round(i0 * 1e6 / rate) AS BIGINT)) AS start_ts,
       make_timestamptz(CAST(s + round(i1 * 1e6 / rate) AS BIGINT)) AS end_ts,
       i1 - i0 AS npts, samples[i0 + 1:i1] AS samples
FROM i WHERE i1 > i0
"""

# DuckDB statement of drop_short_days (3600 s) over disjoint day pieces, used as a test oracle.
DROP_SHORT_DAYS_SQL = """
WITH p AS (""" + SLICE_DAYS_SQL + """),
k AS (SELECT DISTINCT ON (segment_id) segment_id, network, station, location, channel,
             sampling_rate
      FROM waveform_segments),
j AS (SELECT p.*, k.network, k.station, k.location, k.channel, k.sampling_rate
      FROM p JOIN k USING (segment_id)),
s AS (SELECT *, max(epoch_us(end_ts) - 1e6 / sampling_rate) OVER w
                  - min(epoch_us(start_ts)) OVER w AS span
      FROM j WINDOW w AS (PARTITION BY network, station, location, channel, day))
SELECT segment_id, network, station, location, channel, day, start_ts, npts
FROM s WHERE span >= 3600e6
"""

# DuckDB statement of list_gaps over runs of the merged segments, used as a test oracle.
LIST_GAPS_SQL = """
WITH m AS (""" + MERGE_SEGMENTS_SQL + """),
h AS (SELECT network, station, location, channel, sampling_rate, epoch_us(start_ts) AS s,
             epoch_us(end_ts) AS e FROM m),
p AS (SELECT *, max(e) OVER (PARTITION BY network, station, location, channel, sampling_rate
                             ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM h),
r AS (SELECT *, sum(CASE WHEN pe IS NULL OR s - pe > 1e6 / (2 * sampling_rate) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY network, station, location, channel, sampling_rate
                        ORDER BY s ROWS UNBOUNDED PRECEDING) AS run
      FROM p),
runs AS (SELECT network, station, location, channel, sampling_rate, run, min(s) AS s, max(e) AS e
         FROM r GROUP BY ALL),
g AS (SELECT *, max(e) OVER (PARTITION BY network, station, location, channel, sampling_rate
                             ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM runs)
SELECT network, station, location, channel, sampling_rate, make_timestamptz(pe) AS gap_start_ts,
       make_timestamptz(s) AS gap_end_ts, (s - pe) / 1e6 AS gap_s,
       CAST(round((s - pe) / 1e6 * sampling_rate) AS BIGINT) AS missing_samples
FROM g WHERE pe IS NOT NULL
"""

# DuckDB statement of select_waveforms for every stream in January 2024 with a 30 s buffer,
# used as a test oracle.
SELECT_WAVEFORMS_SQL = """
WITH b AS (
  SELECT *, epoch_us(start_ts) AS s,
         epoch_us('2023-12-31 23:59:30+00'::TIMESTAMPTZ) AS lo,
         epoch_us('2024-02-01 00:00:30+00'::TIMESTAMPTZ) AS hi
  FROM waveform_segments
  WHERE start_ts < '2024-02-01 00:00:30+00'::TIMESTAMPTZ
    AND end_ts > '2023-12-31 23:59:30+00'::TIMESTAMPTZ),
i AS (
  SELECT *, greatest(0, CAST(ceil((lo - s) * sampling_rate / 1e6 - 1e-7) AS BIGINT)) AS i0,
         least(npts, CAST(ceil((hi - s) * sampling_rate / 1e6 - 1e-7) AS BIGINT)) AS i1
  FROM b)
SELECT segment_id, network, station, location, channel,
       make_timestamptz(CAST(s + round(i0 * 1e6 / sampling_rate) AS BIGINT)) AS start_ts,
       make_timestamptz(CAST(s + round(i0 * 1e6 / sampling_rate) AS BIGINT)
                        + CAST(round((i1 - i0) * 1e6 / sampling_rate) AS BIGINT)) AS end_ts,
       sampling_rate, i1 - i0 AS npts, samples[i0 + 1:i1] AS samples
FROM i WHERE i1 > i0
"""

# DuckDB statement of contiguous_runs over the merged segments, used as a test oracle.
CONTIGUOUS_RUNS_SQL = """
WITH m AS (""" + MERGE_SEGMENTS_SQL + """),
h AS (SELECT *, epoch_us(start_ts) AS s, epoch_us(end_ts) AS e FROM m),
p AS (SELECT *, max(e) OVER (PARTITION BY network, station, location, channel, sampling_rate
                             ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
      FROM h),
r AS (SELECT *, sum(CASE WHEN pe IS NULL OR s - pe > 1e6 / (2 * sampling_rate) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY network, station, location, channel, sampling_rate
                        ORDER BY s ROWS UNBOUNDED PRECEDING) AS run
      FROM p)
SELECT network, station, location, channel, sampling_rate, make_timestamptz(min(s)) AS start_ts,
       make_timestamptz(max(e)) AS end_ts, sum(npts) AS npts, count(*) AS pieces,
       flatten(list(samples ORDER BY s)) AS samples
FROM r GROUP BY network, station, location, channel, sampling_rate, run
"""
