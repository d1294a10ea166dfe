"""Bringing the archive level with a source: plan, fetch, write, report.

One run plans every selected channel-day at once from the inventory, the
provider's status reports and the archive's own coverage (header columns
only), takes the source's segments for the channel-days worth fetching with
a semi-join on stream and day, writes them with the archive's overwrite
rules (only those channel-days are replaced), and reports coverage before
and after.  The source is any table shaped like the delivered segments;
it stands in for the remote service.  Byte limits count an estimate of 8
bytes per missing sample, summed per day in day order, and a day runs when
the bytes spent before it are below the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions.codes import code_matches
from tremora.functions.timeutil import DAY_S, US_PER_DAY, US_PER_S, day_number, us
from tremora.operators import coverage, epochs, rates
from tremora.plans import backfill
from tremora.sources import archive
from tremora.tables import STREAM_KEY, table_exists

CHANNEL_DAY = ["network", "station", "channel", "day"]
SUMMARY_COLUMNS = ["network", "station", "location", "channel", "day", "reason", "fetch",
                   "local_s_before", "local_s_after"]
BYTES_PER_SAMPLE = 8.0


def _within_budget(plan: DataFrame, limit_bytes: int) -> DataFrame:
    """Fetch rows of days that start before the estimated bytes reach the limit."""
    fetch = plan.where("fetch")
    if not limit_bytes:
        return fetch
    est = F.col("rate") * (F.lit(DAY_S) - F.col("local_s")) * F.lit(BYTES_PER_SAMPLE)
    per_day = fetch.groupBy("day").agg(F.sum(est).alias("_bytes"))
    # one row per day: the running total is over the run's days, not its rows
    before = F.sum("_bytes").over(Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1))
    runs = (per_day.withColumn("_spent", F.coalesce(before, F.lit(0.0)))
            .where(F.col("_spent") < F.lit(float(limit_bytes))).select("day"))
    return fetch.join(runs, "day", "left_semi")


def plan_archive(source: DataFrame, root: str, expected: DataFrame, status: DataFrame,
                 threshold_s: float | None = 300.0, qc: bool = True,
                 tolerance: float = 0.01, data_type: str = "D") -> DataFrame:
    """The backfill plan of one data type in the archive at ``root`` (empty if absent), checkpointed."""
    spark = source.sparkSession
    if table_exists(spark, f"{root}/runs"):
        stored = archive.read_runs(spark, root).where(F.col("data_type") == data_type)
    else:
        stored = source.limit(0)
    before = coverage.daily_availability(stored)
    check = rates.check_sampling_rates(stored, expected, tolerance) if qc else None
    return backfill.plan_backfill(expected, before, status,
                                  coverage.provider_availability(status, expected), check,
                                  threshold_s).checkpoint()


def fetch_into_archive(source: DataFrame, root: str, todo: DataFrame, plan: DataFrame,
                       data_type: str = "D", tolerance: float = 0.01) -> None:
    """Put the source's runs of the ``todo`` channel-days in place of the stored ones, then repair small rate errors.

    Later merges keep both: what was fetched, and the nominal rates of all planned channel-days.
    """
    archive.fetch_days(source, root, todo, data_type)
    archive.repair_rates(plan, root, tolerance, data_type)


def _covered(spark: SparkSession, root: str, data_type: str, name: str) -> DataFrame:
    """Seconds of each day that the archive's runs cover, by location; runs never overlap."""
    if not table_exists(spark, f"{root}/runs"):
        return spark.createDataFrame([], f"network string, station string, location string, channel string, day date, {name} double")
    midnight = (day_number("day") + 1) * US_PER_DAY
    seconds = (F.least(us("end_ts"), midnight) - us("start_ts")) / float(US_PER_S)
    runs = archive.read_runs(spark, root).where(F.col("data_type") == data_type)
    return runs.groupBy(*STREAM_KEY, "day").agg(F.sum(seconds).alias(name))


def sync_archive(source: DataFrame, root: str, channels: DataFrame, status: DataFrame,
                 station: str | None, channel: str | None, first_day, last_day,
                 threshold_s: float | None = 300.0, qc: bool = True, limit_bytes: int = 0,
                 data_type: str = "D", tolerance: float = 0.01) -> DataFrame:
    """Plan, fetch and write the selected channel-days; one summary row per channel-day and location."""
    spark = source.sparkSession
    selected = code_matches("station", station) & code_matches("channel", channel)
    expected = epochs.expected_channel_days(channels.where(selected), first_day, last_day)
    expected = expected.checkpoint()
    plan = plan_archive(source, root, expected, status, threshold_s, qc, tolerance, data_type)
    todo = _within_budget(plan, limit_bytes).select(*CHANNEL_DAY).checkpoint()
    before = _covered(spark, root, data_type, "local_s_before").checkpoint()
    fetch_into_archive(source, root, todo, plan, data_type, tolerance)
    locations = source.where(F.col("data_type") == data_type).select(*STREAM_KEY).distinct()
    return (plan.select(*CHANNEL_DAY, "reason", "fetch").join(locations, ["network", "station", "channel"], "left")
            .withColumn("location", F.coalesce("location", F.lit("")))
            .join(before, [*STREAM_KEY, "day"], "left")
            .join(_covered(spark, root, data_type, "local_s_after"), [*STREAM_KEY, "day"], "left")
            .fillna(0.0, ["local_s_before", "local_s_after"]).select(*SUMMARY_COLUMNS))


def maintain_archive(first: DataFrame, source: DataFrame, later: DataFrame, root: str, channels: DataFrame,
                     status: DataFrame, first_day, last_day, data_type: str = "D", tolerance: float = 0.01) -> DataFrame:
    """Keep an archive through a whole cycle: store, fetch what is missing, repair rates, merge what comes later.

    ``first`` is stored, ``source`` is where missing channel-days are fetched from, and
    ``later`` is merged.  Returns all archive rows of the data type with ``fetched``,
    which says whether their channel-day was fetched.
    """
    archive.overwrite_archive(first, root, data_type)
    expected = epochs.expected_channel_days(channels, first_day, last_day).checkpoint()
    plan = plan_archive(source, root, expected, status, tolerance=tolerance, data_type=data_type)
    todo = plan.where("fetch").select(*CHANNEL_DAY).distinct().checkpoint()
    fetch_into_archive(source, root, todo, plan, data_type, tolerance)
    # where a source's stream has several rates, rows that were not fetched had a say in the choice
    several = (source.where(F.col("data_type") == data_type).join(todo, ["network", "station", "channel"], "left_semi")
               .groupBy(*STREAM_KEY, "data_type").agg(F.min("sampling_rate").alias("lo"), F.max("sampling_rate").alias("hi")).where("lo < hi"))
    archive.merge_into_archive(later, root, data_type, also=several)
    return (archive.read_runs(source.sparkSession, root).where(F.col("data_type") == data_type)
            .join(todo.withColumn("fetched", F.lit(True)), CHANNEL_DAY, "left")
            .select(*archive.ARCHIVE_COLUMNS, F.coalesce("fetched", F.lit(False)).alias("fetched")))
