"""Job states kept current from a streamed status log.

The roll-up is a plain streaming aggregation per job (``max_by`` status on
``seq`` and ``bool_or`` flags), kept in Spark's state store: one small row
per job.  Both are insensitive to arrival order and to repeated events, so a
late event with a lower ``seq`` never replaces a higher one and a replayed
event changes nothing; no watermark is needed and no event is dropped.
Every batch upserts the changed jobs into a bucket-partitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremora.streaming.readers import run_available
from tremora.streaming.upsert import job_bucket, upsert

OUTPUT_COLUMNS = ["job_id", "status", "ready", "completed", "ever_failed", "active"]


def job_state_updates(events: DataFrame) -> DataFrame:
    """Streaming: the current state of every job that received events."""
    s = F.col("status")
    return (events.groupBy("job_id")
            .agg(F.max_by("status", "seq").alias("status"),
                 F.bool_or(s == "JOB_READY").alias("ready"),
                 F.bool_or(s == "JOB_COMPLETED").alias("completed"),
                 F.bool_or(s == "JOB_ERROR").alias("ever_failed"),
                 (~F.bool_or(s.isin("JOB_ERROR", "JOB_CANCELLED", "JOB_COMPLETED")))
                 .alias("active")))


def _store(updates: DataFrame, batch_id: int, table: str) -> None:
    rows = (updates.withColumn("bucket", job_bucket(F.col("job_id")))
            .withColumn("version", F.lit(batch_id).cast("long")))
    upsert(rows, table, ["bucket", "job_id"], "bucket", [F.col("version").desc()])


def stream_job_states(events: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Process every landed status event into the job state table at ``table``."""
    writer = (job_state_updates(events).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _store(df, batch_id, table)))
    return run_available(writer)


def read_job_states(spark: SparkSession, table: str) -> DataFrame:
    """The current job state table."""
    return spark.read.parquet(table).select(*OUTPUT_COLUMNS)
