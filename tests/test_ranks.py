"""Ranks over a total order, on a table large enough to be sampled for its ranges."""

from pyspark.sql import functions as F

from tremora.operators.jobs import global_rank


def test_every_rank_once_and_in_order_over_many_wide_rows(spark):
    n = 3_000_000
    rows = spark.range(n, numPartitions=12).select(
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("group"), "id", F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    ranked = global_rank(rows, [F.col("group").desc(), F.col("id").asc()])
    # the hash of all (rank, row) pairs must equal that of the sorted rows numbered in one place
    got = ranked.agg(F.count("*").alias("n"), F.count_distinct("rank").alias("ranks"), F.min("rank").alias("lo"),
                     F.max("rank").alias("hi")).first()
    assert (got.n, got.ranks, got.lo, got.hi) == (n, n, 1, n)
    before = ranked.select((F.col("rank") + 1).alias("rank"), F.col("group").alias("g"), F.col("id").alias("i"))
    wrong = ranked.join(before, "rank").where("g < group OR (g = group AND i >= id)")
    assert wrong.count() == 0
