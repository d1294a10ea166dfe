"""Keyed upserts into day- or bucket-partitioned Parquet tables.

Structured Streaming sinks here write through ``foreachBatch``.  Each batch
is merged into its table by rewriting only the partitions it touches
(dynamic partition overwrite): stored rows of those partitions are unioned
with the new rows, the best row per key is kept, and the result is
checkpointed before the write so it no longer depends on the files it
replaces.  Choosing the best row is a pure function of the candidate set,
so a batch replayed after a failure writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.tables import partition_values, prune, table_exists


def upsert(new_rows: DataFrame, path: str, key: list[str], partition_col: str,
           order: list[Column]) -> None:
    """Merge ``new_rows`` into the table at ``path``, one row per ``key``.

    ``key`` must contain ``partition_col`` so no key spans partitions.  Among
    stored and new rows of a key the first by ``order`` is kept.  Only the
    partitions present in ``new_rows`` are rewritten.
    """
    spark = new_rows.sparkSession
    candidates = new_rows
    if table_exists(spark, path):
        stored = prune(spark.read.parquet(path), partition_col,
                       partition_values(new_rows, partition_col))
        candidates = stored.select(*new_rows.columns).unionByName(new_rows)
    w = Window.partitionBy(*key).orderBy(*order)
    best = (candidates.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank")
            .checkpoint())
    (best.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def job_bucket(job_id: Column, buckets: int = 16) -> Column:
    """A small partition number for per-job tables, spread by hash."""
    return F.pmod(F.xxhash64(job_id), F.lit(buckets)).cast("int")
