"""Daily status reports computed from archived samples, and their comparison with the provider's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions.timeutil import DAY_S
from tremora.tables import STREAM_KEY


def channel_status(archive: DataFrame, channels: DataFrame) -> DataFrame:
    """Per archived channel-day: sample count, completeness, gaps, mean and RMS.

    ``archive`` holds whole runs or pieces of them, which repeat the run's
    ``start_ts``.  Samples are summed where they lie, and only sums are grouped.
    The nominal rate is taken from the inventory by station and channel.
    """
    per_row = archive.select(
        *STREAM_KEY, "day", "start_ts", F.size("samples").cast("long").alias("_n"),
        F.aggregate("samples", F.lit(0.0), lambda acc, x: acc + x).alias("_sum"),
        F.aggregate("samples", F.lit(0.0), lambda acc, x: acc + x * x).alias("_sq"))
    rates = channels.groupBy("station", "channel").agg(F.max("sampling_rate").alias("_rate"))
    sums = [F.sum(name).alias(name) for name in ("_n", "_sum", "_sq")]
    daily = (per_row.groupBy(*STREAM_KEY, "day", "start_ts").agg(*sums)
             .groupBy(*STREAM_KEY, "day").agg(*sums, F.count(F.lit(1)).alias("_runs")).withColumnRenamed("_n", "samples"))
    return (daily.join(rates, ["station", "channel"], "left")
            .select(*STREAM_KEY, "day", "samples",
                    (F.lit(100.0) * F.col("samples") / (F.col("_rate") * F.lit(DAY_S)))
                    .alias("pct_received"),
                    (F.col("_runs") - 1).alias("gaps"),
                    (F.col("_sum") / F.col("samples")).alias("mean"),
                    F.sqrt(F.col("_sq") / F.col("samples")).alias("rms")))


def status_discrepancies(status: DataFrame, computed: DataFrame) -> DataFrame:
    """Channel-days where the provider's sample count differs from the archive's."""
    provider = (status.distinct().groupBy("station", "channel", "day")
                .agg(F.sum("samples").alias("provider_samples")))
    local = (computed.groupBy("station", "channel", "day")
             .agg(F.sum("samples").alias("local_samples")))
    return (provider.join(local, ["station", "channel", "day"], "left")
            .withColumn("local_samples", F.coalesce("local_samples", F.lit(0)).cast("long"))
            .withColumn("diff", F.col("provider_samples") - F.col("local_samples"))
            .where(F.col("diff") != 0)
            .withColumn("local_ahead", F.col("diff") < 0)
            .select("station", "channel", "day", "provider_samples", "local_samples", "diff",
                    "local_ahead"))
