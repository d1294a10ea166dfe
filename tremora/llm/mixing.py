"""Mixing sources in given proportions by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.llm.texts import whole_row

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of one row per source and size.

    The mix takes ``share`` times all sizes.  Sources in code point order, null
    last, weigh ``weights`` in turn.  No target exceeds ``most`` times its
    source's size; what a source can't take goes to the others by weight.  In
    order of limit per weight the sources that reach their limit come first, so
    running sums over the sources find the final level in one pass.
    """
    limit = F.col("source_size") * most
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                      (turn % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.expr("limit / weight"), F.col("source").isNull(), "source")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # the first source that stays below its limit sets the level of all that follow
    settled = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (weighed.withColumn("limit", limit).withColumn("level", level)
            .withColumn("level", F.first(settled, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def _planned(documents: DataFrame, weights: list[float], share: float, most: float, seed: int) -> DataFrame:
    """Each row as a struct ``document``, and its ``mix``."""
    sized = documents.select(whole_row(documents), n_words(F.col("text")).alias("size"))
    source = F.col("document.source")
    totals = sized.groupBy(source.alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).select(F.struct("*").alias("of"))
    size, target = F.col("of.source_size"), F.col("of.target")
    rate = F.when(size > 0, target / size).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "document.doc_id"), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor(rate).cast("int") + (draw < rate - F.floor(rate)).cast("int")
    return sized.join(targets, source.eqNullSafe(F.col("of.source"))).select(
        "document", F.struct("size", size.alias("source_size"), target.alias("target"), copies.alias("copies")).alias("mix"))


def mix_plan(documents: DataFrame, weights: list[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """``documents`` with a column ``mix``: ``size`` (words), ``source_size``, ``target`` and ``copies`` of each row.

    A source's documents are repeated at the rate target / size: every document
    as often as the rate's whole part, and once more with a probability equal to
    its fraction.  The draw is a hash of ``seed`` and ``doc_id``, so reruns agree, and
    rows that share a ``doc_id`` are drawn together.  A null text has size 0.  A
    source without words has target 0 and is left out.  A column of the documents
    that is named ``mix`` is replaced.
    """
    return _planned(documents.drop("mix"), weights, share, most, seed).select("document.*", "mix")


def mixed(plan: DataFrame) -> DataFrame:
    """One row for every copy that a ``mix_plan`` takes."""
    rows = plan.withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
    return rows.drop("mix")


def mix_documents(documents: DataFrame, weights: list[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """The copies that a ``mix_plan`` takes, with all columns of the documents whatever their names."""
    return mixed(_planned(documents, weights, share, most, seed)).select("document.*")
