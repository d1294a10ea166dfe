"""Declared schemas of the archive's input tables and a loader for them.

Schemas are declared, never inferred, so a drifting file fails loudly at the
scan instead of producing silently different types downstream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I, TS, DT, B = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                         T.TimestampType(), T.DateType(), T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "waveform_segments": _schema(
        ("segment_id", L), ("network", S), ("station", S), ("location", S), ("channel", S),
        ("data_type", S), ("start_ts", TS), ("end_ts", TS), ("sampling_rate", D), ("npts", L),
        ("samples", T.ArrayType(D, True)), ("source", S), ("received_ts", TS)),
    "channel_epochs": _schema(
        ("network", S), ("station", S), ("channel", S), ("auxiliary", S), ("latitude", D),
        ("longitude", D), ("coordinate_system", S), ("elevation", D), ("depth", D), ("hang", D),
        ("vang", D), ("sampling_rate", D), ("instrument", S), ("on_date", DT), ("off_date", DT)),
    "channel_status": _schema(
        ("network", S), ("station", S), ("channel", S), ("pct_received", D), ("pct_avail_ua", D),
        ("pct_available", D), ("gaps", L), ("samples", L), ("constant", L), ("mean", D),
        ("rms", D), ("day", DT)),
    "report_files": _schema(("file", S), ("line_no", I), ("line", S)),
    "report_manifest": _schema(("file", S), ("request_id", S), ("product", S),
                               ("requested_ts", TS)),
    "arrival_detections": _schema(
        ("detection_id", L), ("network", S), ("station", S), ("beam_id", S), ("date_time", TS),
        ("phase", S), ("azimuth", D), ("slowness", D), ("snr", D), ("amplitude", D),
        ("period", D), ("sta", D), ("duration", D), ("author", S), ("kind", S)),
    "bulletin_origins": _schema(
        ("event_id", L), ("bulletin", S), ("origin_ts", TS), ("latitude", D), ("longitude", D),
        ("depth_km", D), ("magnitude", D), ("magnitude_type", S)),
    "inventory_docs": _schema(("doc_id", L), ("fetched_ts", TS), ("xml", S)),
    "fetch_requests": _schema(
        ("request_id", L), ("user_name", S), ("station", S), ("channel", S), ("start_ts", TS),
        ("end_ts", TS), ("duration_s", D), ("buffer_s", D)),
    "fetch_jobs": _schema(
        ("job_id", L), ("user_name", S), ("station", S), ("channel", S), ("start_ts", TS),
        ("end_ts", TS), ("resume_ts", TS), ("priority", I), ("limit_bytes", L),
        ("created_ts", TS), ("seq", L)),
    "job_status_log": _schema(("job_id", L), ("seq", I), ("ts", TS), ("status", S)),
    "transcript_lines": _schema(("log_id", L), ("job_id", L), ("day", DT), ("line_no", I),
                                ("line", S)),
}

STREAM_KEY = ["network", "station", "location", "channel"]
CHANNEL_KEY = ["network", "station", "channel"]


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema.

    Every timestamp of the archive is UTC and every day is a UTC day, so the
    session time zone is pinned to UTC here; date conversions then never
    depend on the machine the session started on.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def partition_values(rows: DataFrame, partition_col: str) -> list:
    """Distinct values of a partition column, to prune a table's folders by literal.

    Partition columns here are days or a few hash buckets, so the list is
    bounded by the calendar, not by the data.  A literal ``isin`` prunes the
    folders at planning time, where a join would need a broadcast for
    dynamic pruning.
    """
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def prune(table: DataFrame, partition_col: str, values: list) -> DataFrame:
    """Rows of ``table`` in the listed partitions (null partitions included when listed)."""
    col = F.col(partition_col)
    present = [v for v in values if v is not None]
    cond = col.isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | col.isNull()
    return table.where(cond)
