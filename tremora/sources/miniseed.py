"""Bulk miniSEED import into the segments table and export to SDS day files.

Import reads every file under a folder (an SDS tree or any set of miniSEED
files) with the ``binaryFile`` source, one row per file, and decodes the
files in Arrow batches inside the tasks: records of one stream that follow
each other without a gap are joined into one segment row.  Day files (a 20 Hz
channel has ~1.7 million samples) are read whole; longer files are read in
ranges of records by several tasks, so no task holds more than a range.

Export writes one file per channel-day in the SDS layout
(``YYYY/NET/STA/CHA.T/NET.STA.LOC.CHA.T.YYYY.DDD``).  Rows are grouped per
channel-day, every run piece of the day is packed into fixed-length
records, and the task writes the file through a filesystem resolved from
the root's URI (a local path, HDFS or an object store), so executors write
in parallel and a retried task rewrites the same file.  The result is a
manifest: one row per file with its records, samples and bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tremora.functions import miniseed
from tremora.operators.deliveries import archive_path
from tremora.operators.segments import day_pieces
from tremora.session import checkpoint_root
from tremora.tables import SCHEMAS, STREAM_KEY

_DECODED = T.StructType([
    T.StructField("network", T.StringType()), T.StructField("station", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("_start_us", T.LongType()),
    T.StructField("sampling_rate", T.DoubleType()), T.StructField("npts", T.LongType()),
    T.StructField("samples", T.ArrayType(T.DoubleType())),
    T.StructField("source", T.StringType()), T.StructField("received_ts", T.TimestampType()),
    T.StructField("first_byte", T.LongType()), T.StructField("n_bytes", T.LongType()),
    T.StructField("error", T.StringType())])

# how much of a long file one task reads
RANGE_BYTES = 64 << 20

# the fixed schema of Spark's binaryFile source, needed to read it as a stream
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])

MANIFEST = T.StructType([
    T.StructField("network", T.StringType()), T.StructField("station", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("path", T.StringType()), T.StructField("n_records", T.LongType()),
    T.StructField("npts", T.LongType()), T.StructField("bytes", T.LongType())])


def _decoded(path: str, modified: datetime, records: list[miniseed.Record],
             unreadable: list[tuple[int, int, str]]) -> pa.RecordBatch:
    rows = [{"network": s.network, "station": s.station, "location": s.location, "channel": s.channel,
             "data_type": s.quality, "_start_us": s.start_us, "sampling_rate": s.rate,
             "npts": len(s.samples), "samples": s.samples} for s in miniseed.join_records(records)]
    rows += [{"first_byte": first, "n_bytes": size, "error": error} for first, size, error in unreadable]
    of_file, schema = {"source": path, "received_ts": modified}, to_arrow_schema(_DECODED)
    return pa.RecordBatch.from_pylist([of_file | row for row in rows], schema)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for path, modified, content in zip(*(files[name] for name in ("path", "modificationTime", "content"))):
            # a file's samples are handed over before the next file is decoded
            yield _decoded(path.as_py(), modified.as_py(), *miniseed.scan_file(content.as_py()))


def _range_decoder(range_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranges in batches:
            for path, modified, length, start in zip(*(column.to_pylist() for column in ranges.columns)):
                # Spark writes local paths with one slash, which is no valid URI
                filesystem, name = fs.FileSystem.from_uri(path.removeprefix("file:"))
                with filesystem.open_input_file(name) as file:
                    found = miniseed.scan_range(file, length, start, min(start + range_bytes, length))
                yield _decoded(path, modified, *found)
    return decode


def decode_waveform_files(spark: SparkSession, path: str, glob: str | None = None,
                          range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Decoded segments of every file under ``path``, with an ``error`` per unreadable range.

    Files longer than ``range_bytes``, a multiple of 128, are read by several tasks, a range
    each.  Their segments end where a range ends.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    decoded = decode_files(files.where(F.col("length") <= range_bytes))
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    ranges = (files.where(F.col("length") > range_bytes)
              .select("path", "modificationTime", "length", F.explode(starts).alias("start")))
    n_ranges = ranges.count()  # reads the list of files only
    if not n_ranges:
        return decoded
    return decoded.unionByName(ranges.repartition(n_ranges).mapInArrow(_range_decoder(range_bytes), _DECODED))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode ``binaryFile`` rows (batch or streaming) into segments with an ``error`` column."""
    return files.mapInArrow(_decode_files, _DECODED)


def segments_of(decoded: DataFrame) -> DataFrame:
    """The segments table from decoded rows that carry no error.

    ``segment_id`` is a hash of the file and the segment's stream and start,
    so importing the same files again gives the same ids.
    """
    start = F.timestamp_micros("_start_us")
    end = F.timestamp_micros((F.col("_start_us") + F.round(
        F.col("npts").cast("double") * F.lit(1e6) / F.col("sampling_rate"))).cast("long"))
    segment_id = F.xxhash64("source", *STREAM_KEY, "data_type", "_start_us")
    cols = [f.name for f in SCHEMAS["waveform_segments"].fields]
    return (decoded.where(F.col("error").isNull())
            .withColumn("segment_id", segment_id)
            .withColumn("start_ts", start).withColumn("end_ts", end)
            .select(*cols))


def unreadable_ranges(decoded: DataFrame) -> DataFrame:
    """Where decoded files can't be read: the file, the range of bytes and why."""
    return decoded.where(F.col("error").isNotNull()).select("source", "received_ts", "first_byte", "n_bytes", "error")


def ingest_waveform_files(spark: SparkSession, path: str, glob: str | None = None, unreadable: str | None = None,
                          range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Segments table of everything readable under ``path``.

    A damaged record costs only itself: what is readable before and after it is kept.
    With ``unreadable``, files are decoded once, and the table of ``unreadable_ranges`` is
    written there.  Files longer than ``range_bytes`` are read by several tasks.
    """
    decoded = decode_waveform_files(spark, path, glob, range_bytes)
    if unreadable:
        checkpoint_root(spark)
        decoded = decoded.checkpoint()
        unreadable_ranges(decoded).write.mode("overwrite").parquet(unreadable)
    return segments_of(decoded)


def _writer(root: str, record_length: int):
    def write_day(group: pa.Table) -> pa.Table:
        filesystem, base = fs.FileSystem.from_uri(root)
        group = group.sort_by("_start_us")
        first = {name: group[name][0].as_py() for name in (*STREAM_KEY, "data_type", "day", "path")}
        records = []
        for start_us, rate, samples in zip(group["_start_us"].to_pylist(), group["sampling_rate"].to_pylist(),
                                           group["samples"]):
            records.extend(miniseed.pack_records(
                first["network"], first["station"], first["location"], first["channel"],
                first["data_type"], start_us, rate, samples.values.to_numpy(zero_copy_only=False),
                record_length, first_sequence=len(records) + 1))
        target = f"{base.rstrip('/')}/{first['path']}"
        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
        payload = b"".join(records)
        with filesystem.open_output_stream(target) as out:
            out.write(payload)
        return pa.Table.from_pylist([first | {
            "n_records": len(records), "npts": sum(group["npts"].to_pylist()), "bytes": len(payload)}],
            to_arrow_schema(MANIFEST))
    return write_day


def export_day_files(rows: DataFrame, root: str, extra_samples: int | None = None,
                     record_length: int = 4096) -> DataFrame:
    """Write one miniSEED file per channel-day under ``root``; return the manifest.

    ``rows`` are segments or archive rows (stream key, ``data_type``,
    ``start_ts``, ``sampling_rate``, ``npts``, ``samples``).  Archive rows carry
    their ``day`` and are written as they are; segments are cut at UTC midnight,
    with ``extra_samples`` past the next midnight as the SDS convention allows.
    Each channel-day's pieces are written in time order.
    """
    pieces = rows if "day" in rows.columns and extra_samples is None else day_pieces(rows.select(*STREAM_KEY, "data_type", "start_ts", "end_ts",
                                    "sampling_rate", "npts", "samples"),
                        extra_samples, keep=[*STREAM_KEY, "data_type", "sampling_rate"])
    doy = F.lpad(F.dayofyear("day").cast("string"), 3, "0")
    path = archive_path(F.date_format("day", "yyyy"), F.col("network"), F.col("station"),
                        F.col("location"), F.col("channel"), F.col("data_type"), doy)
    prepared = pieces.select(*STREAM_KEY, "data_type", "day", path.alias("path"),
                             F.unix_micros("start_ts").alias("_start_us"), "sampling_rate",
                             "npts", "samples")
    return (prepared.groupBy(*STREAM_KEY, "data_type", "day")
            .applyInArrow(_writer(root, record_length), MANIFEST))
