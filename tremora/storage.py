"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.session import fresh_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back.

    Costly steps are stored before they are used more than once, so later
    stages and lost executors read files instead of computing them again.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def few(keys: DataFrame, most: int = 1 << 19) -> bool:
    """Whether ``keys`` are at most ``most`` rows, so that they can be sent to every task."""
    return keys.limit(most + 1).count() <= most


def sent_if_few(keys: DataFrame) -> DataFrame:
    """``keys`` marked to be sent to every task if they are few: wide rows are then filtered where they lie."""
    return F.broadcast(keys) if few(keys) else keys
