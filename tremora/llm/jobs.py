"""Runnable jobs over a folder with the tables ``documents`` and ``embeddings``.

Each function takes a session and the folder, applies one operation of this
package to the whole table with the settings of regular runs, and returns ids,
counts and digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.llm import (filter_audit, language_id, line_dedup, mixing, neighbours, packing, personal_data, quality,
                         secret_scan, simhash, token_alignment, token_counts, token_files)
from tremora.storage import stored
from tremora.session import fresh_dir
from tremora.tables import load

# words in a run and differing bits of near-duplicate fingerprints
SHINGLE, DISTANCE = 3, 3
END_ID, SEQUENCE_LENGTH = 2, 1024
# order of weights by source name, size of the mix and of a source in it, as multiples of the input
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = [5, 2, 1], 1.5, 2.0


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = load(spark, root, "embeddings")
    index = neighbours.build_index(vectors, copies=6)
    return neighbours.search(index, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return secret_scan.find_secrets(load(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    return personal_data.find_personal_data(load(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(load(spark, root, "documents"), SHINGLE, DISTANCE)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The counts behind each document's quality, and whether it is kept."""
    measured = stored(quality.measure(load(spark, root, "documents")).select("doc_id", "verdict"), "measures")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return quality.judge(measured).select("doc_id", *(f"verdict.{name}" for name in names))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one already holds."""
    return line_dedup.dedup_lines(load(spark, root, "documents"))


def write_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token id files, read them back and digest each document's ids."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(load(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's token pieces in sequences of 1024 tokens."""
    pieces = packing.token_pieces(load(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), END_ID,
                                  SEQUENCE_LENGTH)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(stored(digests, "pieces"), SEQUENCE_LENGTH)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    plan = mixing.mix_plan(load(spark, root, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(load(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                       fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each language, at every step of every order."""
    return filter_audit.audit_filters(filter_audit.failed_filters(load(spark, root, "documents")), load(spark, root, "labels"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labels of three quarters of them.

    The rest is held out, so the share of right answers among them is an honest one.
    """
    documents = load(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.fit(documents.where(~held_out))
    found = language_id.identify(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "is_far")


def align_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    return token_alignment.align_tokens(load(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file("piece_bpe_32k.model"))
