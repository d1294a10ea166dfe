"""Daily availability kept current while segments land.

Each landed segment is cut into per-day header intervals (no samples are
read).  Beside its covered seconds, a channel-day's row holds ``blocks``: the
sorted, disjoint union of every interval seen so far, which is never larger
than the day's gap count.  New intervals are merged into those blocks, so late
rows update their own day whatever their age, and a replayed row changes
nothing.  Every batch rewrites the days that it touches in a day-partitioned
table; after all rows are processed it equals ``daily_availability`` of the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremora.functions.timeutil import DAY_S, US_PER_S, date_of_day
from tremora.operators.coverage import day_clipped_intervals
from tremora.storage import stored
from tremora.streaming.readers import run_available
from tremora.tables import partition_values, prune, table_exists

KEY = ["network", "station", "channel"]
OUTPUT_COLUMNS = [*KEY, "day", "covered_s", "fraction", "missing_s"]


def union_blocks(intervals: DataFrame, group: list[str]) -> DataFrame:
    """Per group the sorted disjoint ``blocks`` that cover the same instants as its intervals ``[_s, _e)``."""
    longest = intervals.groupBy(*group, "_s").agg(F.max("_e").alias("_e"))
    in_order = Window.partitionBy(*group).orderBy("_s")
    reach = F.max("_e").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # an interval opens a new block when it starts after everything before it ends
    opens = F.when(F.col("_s") <= reach, 0).otherwise(1)
    numbered = longest.withColumn("_opens", opens).withColumn("_block", F.sum("_opens").over(in_order))
    blocks = numbered.groupBy(*group, "_block").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"))
    return blocks.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_s", "_e"))).alias("blocks"),
                                      F.sum(F.col("_e") - F.col("_s")).alias("covered_us"))


def _store(segments: DataFrame, batch_id: int, table: str) -> None:
    spark, key = segments.sparkSession, [*KEY, "day"]
    longest = day_clipped_intervals(segments, KEY).groupBy(*KEY, "_d", "_s").agg(F.max("_e").alias("_e"))
    intervals = stored(longest.select(*KEY, date_of_day(F.col("_d")).alias("day"), "_s", "_e"), "intervals")
    if table_exists(spark, table):
        there = prune(spark.read.parquet(table), "day", partition_values(intervals, "day"))
        intervals = intervals.unionByName(there.select(*key, F.inline("blocks")))
    rows = (union_blocks(intervals, key).withColumn("covered_s", F.col("covered_us") / F.lit(float(US_PER_S)))
            .withColumn("fraction", F.col("covered_s") / F.lit(DAY_S))
            .withColumn("missing_s", F.lit(DAY_S) - F.col("covered_s")))
    # stored first, because the write replaces files that the rows are read from
    (stored(rows.select(*OUTPUT_COLUMNS, "blocks"), "availability").hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def stream_availability(segments: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Process every landed segment into the availability table at ``table``."""
    writer = (segments.select(*KEY, "start_ts", "end_ts").writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _store(df, batch_id, table)))
    return run_available(writer)


def read_availability(spark: SparkSession, table: str) -> DataFrame:
    """The current availability table."""
    return spark.read.parquet(table).select(*OUTPUT_COLUMNS)
