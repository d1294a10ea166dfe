"""Backfill planning: which channel-days to fetch again, and why.

The whole period is planned in one query instead of looping over days and
channels: expected channel-days are left-joined to archive coverage, to the
provider's reported holdings, to report presence per day and array prefix,
and to the rate check, and an ordered ``when`` chain picks the first rule
that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.functions.timeutil import DAY_S
from tremora.operators.coverage import DAILY_AVAILABILITY_SQL, PROVIDER_AVAILABILITY_SQL
from tremora.operators.epochs import EXPECTED_CHANNEL_DAYS_SQL
from tremora.operators.rates import CHECK_SAMPLING_RATES_SQL

REASONS = ("rate_mismatch", "complete", "missing", "behind_provider", "gap_no_status",
           "within_threshold")


def report_presence(status: DataFrame) -> DataFrame:
    """Days and three-character station prefixes for which a status report exists."""
    return (status.select("day", F.substring("station", 1, 3).alias("_prefix"))
            .distinct().withColumn("_has_report", F.lit(True)))


def plan_backfill(expected: DataFrame, availability: DataFrame, status: DataFrame,
                  provider: DataFrame, rate_check: DataFrame | None = None,
                  threshold_s: float | None = 300.0) -> DataFrame:
    """One row per expected channel-day with ``local_s``, ``provider_s``, ``fetch`` and ``reason``.

    Rules, first match wins:

    1. rate check says ``refetch``: fetch, ``rate_mismatch``;
    2. less than one sample period missing: keep, ``complete``;
    3. nothing stored: fetch, ``missing`` (status is not consulted);
    4. a report exists and the provider holds ``threshold_s`` more: fetch, ``behind_provider``;
    5. no report and at least ``threshold_s`` missing: fetch, ``gap_no_status``;
    6. otherwise keep, ``within_threshold``.

    A channel absent from a report that does exist has ``provider_s = 0``
    and so reaches rule 6, not rule 5: report presence is joined per day and
    station prefix, separately from the report rows.  ``threshold_s`` of
    ``None`` or -1 disables rules 4 and 5.
    """
    key = ["network", "station", "channel", "day"]
    plan = (expected
            .join(availability.select(*key, F.col("covered_s").alias("local_s")), key, "left")
            .join(provider.select("station", "channel", "day", "provider_s"),
                  ["station", "channel", "day"], "left")
            .withColumn("_prefix", F.substring("station", 1, 3))
            .join(report_presence(status), ["day", "_prefix"], "left"))
    if rate_check is not None:
        plan = plan.join(rate_check.select(*key, "action"), key, "left")
    else:
        plan = plan.withColumn("action", F.lit(None).cast("string"))
    local = F.coalesce("local_s", F.lit(0.0))
    provider_s = F.coalesce("provider_s", F.lit(0.0))
    has_report = F.coalesce("_has_report", F.lit(False))
    deficit = F.lit(DAY_S) - local
    enabled = threshold_s is not None and threshold_s != -1
    thr = F.lit(float(threshold_s) if enabled else 0.0)
    rule4 = has_report & (provider_s - local >= thr) if enabled else F.lit(False)
    rule5 = ~has_report & (deficit >= thr) if enabled else F.lit(False)
    reason = (F.when(F.col("action") == "refetch", "rate_mismatch")
              .when(deficit < F.lit(1.0) / F.col("rate"), "complete")
              .when(local == 0, "missing")
              .when(rule4, "behind_provider")
              .when(rule5, "gap_no_status")
              .otherwise("within_threshold"))
    fetch = F.col("reason").isin("rate_mismatch", "missing", "behind_provider",
                                 "gap_no_status")
    return (plan.select("network", "station", "channel", "day", "rate",
                        local.alias("local_s"), provider_s.alias("provider_s"),
                        reason.alias("reason"))
            .withColumn("fetch", fetch)
            .select("network", "station", "channel", "day", "local_s", "provider_s", "fetch",
                    "reason", "rate"))


def backfill_by_reason(plan: DataFrame) -> DataFrame:
    """Channel-days and summed seconds of the plan per day and reason."""
    return (plan.groupBy("day", "reason")
            .agg(F.max("fetch").alias("fetch"), F.count(F.lit(1)).alias("n_channel_days"),
                 F.sum("local_s").alias("local_s"), F.sum("provider_s").alias("provider_s")))


def fetch_manifest(plan: DataFrame) -> DataFrame:
    """One request per day with anything to fetch: stations, channels and over-fetch.

    A request names a station list and a channel list and so means their
    cross product; ``overfetch`` counts the channel-days requested without
    being wanted.
    """
    fetch = plan.where("fetch")
    return (fetch.groupBy("day")
            .agg(F.array_sort(F.collect_set("station")).alias("_st"),
                 F.array_sort(F.collect_set("channel")).alias("_ch"),
                 F.count(F.lit(1)).alias("n_wanted"))
            .select("day", F.array_join("_st", ",").alias("stations"),
                    F.array_join("_ch", ",").alias("channels"), "n_wanted",
                    (F.size("_st") * F.size("_ch")).cast("long").alias("n_requested"))
            .withColumn("overfetch", F.col("n_requested") - F.col("n_wanted"))
            .select("day", "stations", "channels", "n_wanted", "n_requested", "overfetch"))


def compact_requests(plan: DataFrame) -> DataFrame:
    """Requests that together ask for exactly the missing channel-days.

    A request names stations, channels and a range of days, and means all their
    combinations.  Per station, days in a row that want the same channels make one
    stretch.  Stations whose stretches agree share a request.
    """
    days = (plan.where("fetch").groupBy("station", "day").agg(F.array_sort(F.collect_set("channel")).alias("wanted")))
    by_day = Window.partitionBy("station").orderBy("day")
    goes_on = (F.lag("day").over(by_day) == F.date_sub("day", 1)) & (F.lag("wanted").over(by_day) == F.col("wanted"))
    stretches = (days.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                 .withColumn("stretch", F.sum("begins").over(by_day)).groupBy("station", "stretch", "wanted")
                 .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    n_days = F.datediff("last_day", "first_day") + 1
    return (stretches.groupBy("first_day", "last_day", "wanted").agg(F.array_sort(F.collect_list("station")).alias("asked"))
            .select("first_day", "last_day", F.array_join("wanted", ",").alias("channels"), F.array_join("asked", ",").alias("stations"),
                    (F.size("asked") * F.size("wanted") * n_days).cast("long").alias("n_wanted")))


def status_probes(plan: DataFrame) -> DataFrame:
    """Status reports worth requesting: partly covered days per station prefix.

    Rows are taken from a plan built without status, so only the rate,
    completeness and emptiness rules matter: a day that is not a rate
    mismatch, not complete and not empty is partly covered.
    """
    partial = ~F.col("reason").isin("rate_mismatch", "complete", "missing")
    return (plan.where(partial)
            .select("day", F.concat(F.substring("station", 1, 3), F.lit("*"))
                    .alias("station_prefix"))
            .distinct())


# request message lines understood by the data service
MESSAGE_HEAD = ("BEGIN IMS2.0", "MSG_TYPE REQUEST")
MESSAGE_TAIL = "STOP"
WAVEFORM_PRODUCT = "WAVEFORM IMS2.0:MS_ST2_512"
STATUS_PRODUCT = "CHAN_STATUS IMS2.0"


def render_requests(rows: DataFrame, product: str = "waveform") -> DataFrame:
    """The request text an external fetcher sends for each manifest or probe row.

    ``product`` ``waveform`` takes ``fetch_manifest`` rows (one day, its
    station and channel lists); ``status`` takes ``status_probes`` rows (one
    day and station prefix).  The message id is a 20-character hash of the
    row, equal for equal rows.
    """
    day_start = F.to_timestamp(F.col("day"))
    next_day = F.date_add("day", 1)
    if product == "waveform":
        target = F.col("stations")
        fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS"
        params = [F.concat(F.lit("TIME "), F.date_format(day_start, fmt), F.lit(" TO "),
                           F.date_format(F.to_timestamp(next_day), fmt)),
                  F.concat(F.lit("STA_LIST "), F.col("stations")),
                  F.concat(F.lit("CHAN_LIST "), F.col("channels")),
                  F.lit(WAVEFORM_PRODUCT)]
        ident = F.concat_ws("|", F.lit(product), F.col("day").cast("string"), F.col("stations"),
                            F.col("channels"))
    elif product == "status":
        target = F.col("station_prefix")
        fmt = "yyyy/MM/dd"
        params = [F.concat(F.lit("STA_LIST "), F.col("station_prefix")), F.lit("CHAN_LIST *"),
                  F.concat(F.lit("TIME "), F.date_format("day", fmt), F.lit(" TO "),
                           F.date_format(next_day, fmt)),
                  F.lit(STATUS_PRODUCT)]
        ident = F.concat_ws("|", F.lit(product), F.col("day").cast("string"),
                            F.col("station_prefix"))
    else:
        raise ValueError(f"unknown product {product!r}")
    msg_id = F.substring(F.sha2(ident, 256), 1, 20)
    text = F.concat_ws("\n", *[F.lit(x) for x in MESSAGE_HEAD],
                       F.concat(F.lit("MSG_ID "), msg_id), *params, F.lit(MESSAGE_TAIL))
    return rows.select("day", target.alias("target"), text.alias("request_text"))


# DuckDB statement of plan_backfill (threshold 300 s, rate check on), used as a test oracle.
PLAN_BACKFILL_SQL = """
WITH expected AS (""" + EXPECTED_CHANNEL_DAYS_SQL + """),
avail AS (""" + DAILY_AVAILABILITY_SQL + """),
provider AS (""" + PROVIDER_AVAILABILITY_SQL + """),
rate_check AS (""" + CHECK_SAMPLING_RATES_SQL + """),
presence AS (SELECT DISTINCT day, substr(station, 1, 3) AS prefix FROM channel_status),
j AS (
  SELECT e.network, e.station, e.channel, e.day, e.rate,
         coalesce(a.covered_s, 0.0) AS local_s, coalesce(p.provider_s, 0.0) AS provider_s,
         pr.prefix IS NOT NULL AS has_report, r.action
  FROM expected e
  LEFT JOIN avail a USING (network, station, channel, day)
  LEFT JOIN provider p ON p.station = e.station AND p.channel = e.channel AND p.day = e.day
  LEFT JOIN presence pr ON pr.day = e.day AND pr.prefix = substr(e.station, 1, 3)
  LEFT JOIN rate_check r ON r.network = e.network AND r.station = e.station
        AND r.channel = e.channel AND r.day = e.day),
decided AS (
  SELECT *, CASE
    WHEN action = 'refetch' THEN 'rate_mismatch'
    WHEN 86400.0 - local_s < 1.0 / rate THEN 'complete'
    WHEN local_s = 0 THEN 'missing'
    WHEN has_report AND provider_s - local_s >= 300 THEN 'behind_provider'
    WHEN NOT has_report AND 86400.0 - local_s >= 300 THEN 'gap_no_status'
    ELSE 'within_threshold' END AS reason
  FROM j)
SELECT network, station, channel, day, local_s, provider_s,
       reason IN ('rate_mismatch', 'missing', 'behind_provider', 'gap_no_status') AS "fetch",
       reason
FROM decided
"""

# DuckDB statement of backfill_by_reason, used as a test oracle.
BACKFILL_BY_REASON_SQL = """
WITH plan AS (""" + PLAN_BACKFILL_SQL + """)
SELECT day, reason, bool_or("fetch") AS "fetch", count(*) AS n_channel_days,
       sum(local_s) AS local_s, sum(provider_s) AS provider_s
FROM plan GROUP BY day, reason
"""

# DuckDB statements of the backfill outputs, used as test oracles.
FETCH_MANIFEST_SQL = """
WITH plan AS (""" + PLAN_BACKFILL_SQL + """)
SELECT day, array_to_string(list_sort(list(DISTINCT station)), ',') AS stations,
       array_to_string(list_sort(list(DISTINCT channel)), ',') AS channels,
       count(*) AS n_wanted, count(DISTINCT station) * count(DISTINCT channel) AS n_requested,
       count(DISTINCT station) * count(DISTINCT channel) - count(*) AS overfetch
FROM plan WHERE "fetch" GROUP BY day
"""

STATUS_PROBES_SQL = """
WITH plan AS (""" + PLAN_BACKFILL_SQL + """)
SELECT DISTINCT day, substr(station, 1, 3) || '*' AS station_prefix
FROM plan WHERE reason NOT IN ('rate_mismatch', 'complete', 'missing')
"""
