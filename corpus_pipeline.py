"""From raw documents to packed training sequences.

Poor documents go first, then passages that other documents repeat, then all but
one document of each near-duplicate group.  The rest is mixed to the sources'
target shares and packed into token sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm import jobs, line_dedup, mixing, packing, quality, simhash
from tremora.storage import stored
from tremora.tables import load

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without a word go."""
    return line_dedup.dedup_lines(docs).where(line_dedup.has_words(F.col("text")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, jobs.SHINGLE, jobs.DISTANCE)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned until each source comes near its target."""
    return mixing.mix_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_REPEATS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences."""
    pieces = packing.token_pieces(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), jobs.END_ID, jobs.SEQUENCE_LENGTH)
    return packing.pack_pieces(stored(pieces, "pieces"), jobs.SEQUENCE_LENGTH)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each returns for the next."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
