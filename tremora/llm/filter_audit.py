"""What filters remove, alone, together and in any order.

Each document is marked once with the filters that it fails.  Documents are then
counted by these marks, and all orders are worked out from the counts: with five
filters that is 32 numbers per part of the corpus, however large it is.

Finding texts that an earlier document already holds needs no shuffle of all
texts.  A counting Bloom sketch of text hashes comes first.  A text of which any
counter stands at one is unique for certain.  Only the others are grouped, by
their full text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import ceil, factorial, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.quality import let
from tremora.storage import stored

# counters per document, and the most that a sketch may have: their bits take 128 MB
COUNTERS_EACH, MOST_COUNTERS = 8, 1 << 30
# counters that are packed into one row on their way to the driver
_BLOCK = 1 << 15

# conditions under which a document fails; "E" is given to repeated texts
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_symbols",
}
REPEATED = "E"


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _counters(hashed: Column, size: int) -> list[Column]:
    """The two counters of a hash, from its lower and its upper half."""
    return [F.pmod(half, F.lit(size)).cast("long") for half in (hashed, F.shiftright(hashed, 32))]


def _packed(rows: pa.Table) -> pa.Table:
    bits = np.zeros(_BLOCK, bool)
    bits[rows["counter"].to_numpy() % _BLOCK] = True
    return pa.table({"block": rows["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def repeat_sketch(hashes: DataFrame, most: int = MOST_COUNTERS) -> Callable[[Column], Column]:
    """A test whether a ``hash`` may occur twice in the table ``hashes``; it never misses one that does.

    Every task counts its own hashes first, and the sums of these counts make the
    sketch.  One bit per counter, at most ``most``, goes through the driver to all
    executors.  Beyond some hundred million documents the sketch clears fewer
    texts, and more of them are compared in full.
    """
    spark = hashes.sparkSession
    size = min(most, 1 << max(16, ceil(log2(COUNTERS_EACH * hashes.count() + 1))))
    counts = hashes.select(F.explode(F.array(*_counters(F.col("hash"), size))).alias("counter")).groupBy("counter").count()
    repeated = counts.where("count > 1").select("counter", F.expr(f"counter div {_BLOCK}").alias("block"))
    bits = np.zeros(size // 8, np.uint8)
    for row in repeated.groupBy("block").applyInArrow(_packed, "block long, bits binary").toLocalIterator():
        at = row.block * _BLOCK // 8
        bits[at:at + _BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def both_set(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and(*(shared.value[at // 8] << (at % 8) & 128 for at in (first.to_numpy(), second.to_numpy()))))

    return lambda hashed: both_set(*_counters(hashed, size))


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``fails``, the letters of all filters that a document fails.

    A repeated text fails where a smaller ``doc_id`` has it.  Documents with a null
    id neither repeat nor are repeated.  A null text counts as empty, a null
    language as an empty string.  Rows that agree in id and text fail alike.
    """
    words = F.filter(F.split(_text(), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    sizes = let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct")))
    measured = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(_text()).alias("hash"), sizes.alias("sizes"),
        F.regexp_count(_text(), F.lit("[A-Z]")).alias("n_capitals"), F.length(_text()).alias("n_chars"),
        _text().rlike("[#$%&*|]").alias("has_symbols"))
    letters = F.concat(*(F.when(F.expr(condition), letter).otherwise("") for letter, condition in FILTERS.items()))
    marked = stored(measured.select("*", "sizes.*").select("doc_id", "part", "hash", letters.alias("fails")), "failed-filters")

    may_repeat = repeat_sketch(marked.select("hash"))
    firsts = (documents.select("doc_id", _text().alias("text")).where("doc_id IS NOT NULL").where(may_repeat(F.xxhash64("text")))
              .groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("hash"), F.lit(True).alias("first")))
    again = F.col("may_repeat") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (marked.withColumn("may_repeat", may_repeat(F.col("hash"))).join(firsts, ["doc_id", "hash"], "left")
            .select("doc_id", "part", F.concat("fails", F.when(again, REPEATED).otherwise("")).alias("fails")))


def audit_filters(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per ``part``.

    ``failed`` comes from ``failed_filters``.  ``labels`` says which documents are
    known to be good (``quality`` 1) or toxic (``toxic`` 1); a document with
    several labels is good or toxic if any says so, and one without is neither.

    Columns: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails its
    filter, but was removed before), ``unique_fails`` (fails no other filter),
    ``good_lost``, ``toxic_lost``, and ``shapley``, what the filter removes in all
    orders together.  An empty table gives no rows.
    """
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(name) == 1).cast("long")), F.lit(0)).alias(name)
                                           for name in ("quality", "toxic")))
    counts = failed.join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("quality", "toxic")))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "quality", "toxic")).alias("groups"))

    every = "".join([*FILTERS, REPEATED])
    orders = F.array(*(F.lit("".join(order)) for order in permutations(every)))
    steps = (parts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(every)))))
             .withColumn("own", F.expr("substr(filter_order, step, 1)"))
             .withColumn("before", F.expr("substr(filter_order, 1, step - 1)")))

    def total(value: Callable[[Column], Column], *conditions: Callable[[Column], Column]) -> Column:
        def add(acc: Column, group: Column) -> Column:
            counts = F.lit(True)
            for condition in conditions:
                counts &= condition(group["fails"])
            return acc + F.when(counts, value(group)).otherwise(0)

        return F.aggregate("groups", F.lit(0).cast("long"), add)

    def number(group: Column) -> Column:
        return group["n"]

    def fails_own(fails: Column) -> Column:
        return fails.contains(F.col("own"))

    def gone(fails: Column) -> Column:
        return F.call_function("translate", fails, F.col("before"), F.lit("")) != fails

    def in_all_orders(group: Column) -> Column:
        # of the filters that a document fails, each comes first in an equal share of all orders
        return F.expr(f"{factorial(len(every))}L") * group["n"] / F.length(group["fails"])

    def stays(fails: Column) -> Column:
        return ~gone(fails)

    return steps.select(
        "part", "filter_order", "step",
        total(number, stays, lambda fails: ~fails_own(fails)).alias("kept"),
        total(number, stays, fails_own).alias("removed"),
        total(number, gone, fails_own).alias("redundant"),
        total(number, lambda fails: fails == F.col("own")).alias("unique_fails"),
        total(lambda group: group["quality"], stays, fails_own).alias("good_lost"),
        total(lambda group: group["toxic"], stays, fails_own).alias("toxic_lost"),
        total(lambda group: in_all_orders(group).cast("long"), fails_own).alias("shapley"))
