"""Token counts of documents, kept in a cache so that no text is encoded twice.

The cache is a Parquet table with one row per text digest and tokenizer
digest.  Texts are looked up by digest, only distinct texts without a stored
count are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.llm.texts import map_texts
from tremora.llm.wordwise import tokenizer
from tremora.tables import table_exists

# words whose ids a worker remembers; more take memory that whole texts need here
_REMEMBERED = 300_000
_CACHE = "tokenizer string, digest binary, n_tokens long"


def count_tokens(documents: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer_path`` is read on the driver for its digest and in the tasks to
    encode.  ``cache`` is a folder in a store that all executors share; it is
    made on first use.  The tokenizer sees texts as they are, so the only
    normalisation before the digest is that null counts as empty.  Repeated rows
    each keep their row.  Other columns are not carried over.

    Copies are dropped within each task before texts are shuffled, so a text
    that many documents share reaches the encoder once.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.file_digest(file, "sha256").hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    # with the text as a key, copies are dropped by hash and whole texts needn't be sorted
    misses = texts.select("digest", "text").distinct()
    if table_exists(spark, cache):
        misses = misses.join(_stored_counts(spark, cache, version), "digest", "left_anti")

    def counter():
        encode = tokenizer(tokenizer_path, remembered=_REMEMBERED).encode
        return lambda text: (len(encode(text)) // 4,)

    counts = map_texts(misses.select(F.col("digest").alias("doc_id"), "text"), counter, "n_tokens long")
    (counts.select(F.lit(version).alias("tokenizer"), F.col("doc_id").alias("digest"), "n_tokens")
     .write.mode("append").parquet(cache))
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(_stored_counts(spark, cache, version), "digest").drop("digest"))


def _stored_counts(spark, cache: str, version: str) -> DataFrame:
    """One count per digest; two jobs that ran at once may have stored the same text twice."""
    rows = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
