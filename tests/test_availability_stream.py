"""Availability kept from batches of landed segments."""

import datetime

from pyspark.sql import functions as F

from tremora.session import fresh_dir
from tremora.streaming import availability

SEGMENTS = "network string, station string, channel string, start_ts timestamp, end_ts timestamp"


def segment(start_hour, end_hour):
    midnight = datetime.datetime(2024, 1, 2, tzinfo=datetime.timezone.utc)
    return ("XQ", "AAAH1", "BDF", *(midnight + datetime.timedelta(hours=h) for h in (start_hour, end_hour)))


def test_a_batch_is_read_once(spark):
    read, table = spark.sparkContext.accumulator(0), fresh_dir(spark, "availability")

    @F.udf("string")
    def counted(station):
        read.add(1)
        return station

    rows = spark.createDataFrame([segment(0, 1), segment(2, 3)], SEGMENTS)
    # grouped first, so that the function is called once per row and reading
    once = rows.distinct().withColumn("station", counted("station"))
    for batch in (0, 1):
        availability._store(once, batch, table)
        assert read.value == 2 * (batch + 1)


def test_late_and_repeated_segments_count_once(spark):
    table = fresh_dir(spark, "availability")
    batches = [[segment(4, 6), segment(5, 7), segment(23, 26)], [segment(1, 2), segment(7, 8)], [segment(0, 5), segment(1, 2)]]
    found = []
    for number, rows in enumerate(batches):
        availability._store(spark.createDataFrame(rows, SEGMENTS), number, table)
        got = availability.read_availability(spark, table).orderBy("day").collect()
        found.append([row.covered_s / 3600 for row in got])
    assert found == [[4.0, 2.0], [6.0, 2.0], [9.0, 2.0]]
