import contextlib
import datetime as dt
import io

from tremora.tables import partition_values, prune


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_prune_keeps_listed_partitions_and_nulls(spark, tmp_path):
    d = dt.date
    rows = [(1, d(2024, 1, 1)), (2, d(2024, 1, 2)), (3, None), (4, d(2024, 1, 3))]
    df = spark.createDataFrame(rows, "x int, day date")
    path = str(tmp_path / "t")
    df.write.partitionBy("day").parquet(path)
    table = spark.read.parquet(path)
    listed = partition_values(df.where("x in (2, 3)"), "day")
    assert sorted(listed, key=repr) == sorted([d(2024, 1, 2), None], key=repr)
    got = sorted(r.x for r in prune(table, "day", listed).collect())
    assert got == [2, 3]
    assert "PartitionFilters" in _plan(prune(table, "day", [d(2024, 1, 3)]))
    assert prune(table, "day", []).count() == 0
