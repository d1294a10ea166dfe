"""Delivered segments stored by UTC day, and the repair of their sampling rates in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions.timeutil import sample_us, ts, us
from tremora.operators.rates import check_sampling_rates
from tremora.operators.segments import day_pieces, dedupe_copies
from tremora.session import checkpoint_root
from tremora.tables import CHANNEL_KEY, STREAM_KEY, partition_values, prune

PIECE_COLUMNS = ["segment_id", *STREAM_KEY, "data_type", "day", "start_ts", "end_ts", "sampling_rate", "npts", "samples"]
_CHANNEL_DAY = [*CHANNEL_KEY, "day"]


def write_segment_days(segments: DataFrame, path: str) -> None:
    """Store every segment once, cut at UTC midnight, in one folder per day."""
    pieces = day_pieces(dedupe_copies(segments), keep=["segment_id", *STREAM_KEY, "data_type", "sampling_rate"])
    pieces.select(*PIECE_COLUMNS).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def repair_sampling_rates(spark: SparkSession, path: str, segments: DataFrame, expected: DataFrame,
                          tolerance: float = 0.01) -> DataFrame:
    """Give the nominal rate to stored channel-days whose rates are slightly off, and return their pieces.

    A channel-day is repaired at all locations if some rate of ``segments`` there is
    off and none by more than ``tolerance``.  Its pieces keep their start and
    samples, also where the new rate ends them past midnight.  Days without a repair
    are neither read nor written, and other pieces of a repaired day stay as they are.
    A second call changes nothing.
    """
    checkpoint_root(spark)
    repair = check_sampling_rates(segments, expected, tolerance).where("action = 'repair'")
    nominal = expected.join(repair, _CHANNEL_DAY, "left_semi").select(*_CHANNEL_DAY, "rate").checkpoint()
    stored = prune(spark.read.parquet(path), "day", partition_values(nominal, "day")).select(*PIECE_COLUMNS)
    rate = F.coalesce("rate", "sampling_rate")
    end = F.when(F.col("rate").isNull(), F.col("end_ts")).otherwise(ts(sample_us(us("start_ts"), F.col("npts"), F.col("rate"))))
    # checkpointed, as the write must not depend on the files that it replaces
    content = (stored.join(nominal, _CHANNEL_DAY, "left").withColumn("end_ts", end).withColumn("sampling_rate", rate)
               .select(*PIECE_COLUMNS).checkpoint())
    (content.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return content.join(nominal, _CHANNEL_DAY, "left_semi")
