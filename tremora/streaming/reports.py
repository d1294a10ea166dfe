"""Status reports ingested as they are delivered.

Report lines land as Parquet files, each delivered report file whole inside
one landing file, so every micro-batch sees complete files.  A batch is
validated against the manifest (a static table joined to the stream's
batch); failing files go to a quarantine folder written once per batch id,
and the rest are parsed exactly as the batch loader does.  The current
status table keeps one row per station, channel and day: the row from the
file requested last (ties: greatest file name, then lowest line number).
That choice depends only on the set of rows seen, so the table does not
depend on batch boundaries, and a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremora.sources import reports
from tremora.streaming.readers import run_available
from tremora.streaming.upsert import upsert

KEY = ["station", "channel", "day"]
OUTPUT_COLUMNS = [*KEY, "network", "samples", "pct_received", "gaps", "file"]


def _store(lines: DataFrame, batch_id: int, manifest: DataFrame, table: str,
           quarantine: str) -> None:
    lines = lines.persist()
    status_manifest = manifest.where(reports.report_type(F.col("product")) == "CHAN_STATUS")
    delivered = status_manifest.join(lines.select("file").distinct(), "file", "left_semi")
    rejected = reports.rejected_reports(lines, delivered)
    rejected.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    rows = (reports.load_status_reports(lines, delivered)
            .join(delivered.select("file", "requested_ts"), "file")
            .select(*OUTPUT_COLUMNS, "requested_ts", "line_no"))
    upsert(rows, table, KEY, "day",
           [F.col("requested_ts").desc(), F.col("file").desc(), F.col("line_no").asc()])
    lines.unpersist()


def stream_status_reports(lines: DataFrame, manifest: DataFrame, table: str, quarantine: str,
                          checkpoint: str) -> StreamingQuery:
    """Process every landed report file into the current status table at ``table``."""
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: _store(df, batch_id, manifest, table,
                                                        quarantine)))
    return run_available(writer)


def read_current_status(spark: SparkSession, table: str) -> DataFrame:
    """The current status table."""
    return spark.read.parquet(table).select(*OUTPUT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Files rejected so far, with the reason and the batch that saw them."""
    return spark.read.parquet(quarantine)
