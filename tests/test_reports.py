import datetime as dt

from pyspark.sql import functions as F

from tremora.plans import catalog
from tremora.sources import reports
from tremora.tables import SCHEMAS, load

UTC = dt.timezone.utc

CHANNEL_HEADER = ["BEGIN IMS2.0", "MSG_TYPE DATA", "MSG_ID 1 ANY", "REF_ID {rid}",
                  "DATA_TYPE CHANNEL IMS2.0", "Channel information", "Net  Sta  Chan ..."]


def channel_line(net, sta, cha, rate, on, off=""):
    return (f"{net:<10}{sta:<6}{cha:<4}{'':<6}{-45.5:>9.4f}{89.6:>11.4f} {'WGS84':<12}"
            f"{2.0:>6.3f}{0.01:>6.3f}{-1.0:>8.1f}{-1.0:>5.1f}{rate:>12.6f} {'HF-31':<6}"
            f" {on:<10} {off:<11}")


def frame(spark, files):
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["report_files"])


def manifest(spark, items):
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(f, rid, prod, t) for f, rid, prod in items],
                                 SCHEMAS["report_manifest"])


# report files below are made up for the test
def test_channel_reports(spark):
    good = [h.format(rid="r1") + "\r" for h in CHANNEL_HEADER] + [
        channel_line("XZ", "A00H1", "BDF", 20.0, "2020-01-01") + "\r",
        "\r",
        channel_line("", "A00H2", "LDA", 1.0, "2021-01-01", "2024-02-01") + "\r",
        "XZ        A00H3 BDF",
        "STOP\r"]
    wrong_id = [h.format(rid="other") for h in CHANNEL_HEADER] + [
        channel_line("XZ", "A00H1", "BDF", 20.0, "2020-01-01"), "STOP"]
    no_type = [h.format(rid="r3") for h in CHANNEL_HEADER if "DATA_TYPE" not in h] + ["STOP"]
    lines = frame(spark, {"a.txt": good, "b.txt": wrong_id, "c.txt": no_type})
    man = manifest(spark, [("a.txt", "r1", "CHANNEL"), ("b.txt", "r2", "CHANNEL"),
                           ("c.txt", "r3", "CHANNEL"), ("d.txt", "r4", "CHANNEL")])
    valid = {r.file: (r.has_id, r.has_type) for r in reports.validate_reports(lines, man).collect()}
    assert valid == {"a.txt": (True, True), "b.txt": (False, True), "c.txt": (True, False),
                     "d.txt": (False, False)}
    rejected = {r.file for r in reports.rejected_reports(lines, man).collect()}
    assert rejected == {"b.txt", "c.txt", "d.txt"}
    rows = sorted(reports.load_channel_reports(lines, man).collect(), key=lambda r: r.line_no)
    assert [r.station for r in rows] == ["A00H1", "A00H2", "A00H3"]
    assert rows[0].sampling_rate == 20.0 and rows[0].on_date == dt.date(2020, 1, 1)
    assert rows[0].off_date is None and rows[0].instrument == "HF-31"
    assert rows[1].network == "IM" and rows[1].off_date == dt.date(2024, 2, 1)
    assert rows[2].channel == "BDF" and rows[2].latitude is None


def test_status_day_and_blank_rows(spark):
    head = ["BEGIN IMS2.0", "MSG_TYPE DATA", "MSG_ID 1", "REF_ID s1", "DATA_TYPE CHAN_STATUS IMS2.0",
            "Report period from 2024/01/08 00:00:00.000 to 2024/01/09 00:00:00.000",
            "Station list A00*", "", "Net       Sta   Chan  %_Recvd ..."]
    row = "A00LB     A00H1 BDF   88.727  88.827  88.727 4     1533202   0              -9.463       3007.6 "
    lines = frame(spark, {"s.txt": head + [row, "   ", row.replace("A00H1", "A00H2"), "STOP"]})
    man = manifest(spark, [("s.txt", "s1", "CHAN_STATUS")])
    got = sorted(reports.load_status_reports(lines, man).collect(), key=lambda r: r.line_no)
    assert [(r.station, r.samples, r.gaps, r.day) for r in got] == [
        ("A00H1", 1533202, 4, dt.date(2024, 1, 8)), ("A00H2", 1533202, 4, dt.date(2024, 1, 8))]
    assert got[0].network == "A00LB" and got[0].rms == 3007.6


def test_read_report_lines_round_trip(spark, tmp_path):
    (tmp_path / "one.txt").write_text("BEGIN IMS2.0\r\nREF_ID x\r\nSTOP\r\n")
    (tmp_path / "two.txt").write_text("a\nb")
    got = reports.read_report_lines(spark, str(tmp_path)).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r.file.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    assert sorted(by_file["one.txt"]) == [(0, "BEGIN IMS2.0\r"), (1, "REF_ID x\r"), (2, "STOP\r")]
    assert sorted(by_file["two.txt"]) == [(0, "a"), (1, "b")]


# station XML below is made up for the test
XML = """<?xml version="1.0" encoding="UTF-8"?>
<seiscomp xmlns="urn:example:inventory:0.7" version="0.7">
<Inventory>
<sensor publicID="S1" name="a" response="ResponsePAZ#1"><model>M</model></sensor>
<sensor publicID="S2" name="b" response="ResponseFAP#2"><model>M</model></sensor>
<responsePAZ publicID="ResponsePAZ#1" name="a"><gain>2.5</gain></responsePAZ>
<responseFAP publicID="ResponseFAP#2" name="b"><gain>4.0</gain></responseFAP>
<network publicID="N" code="XZ"><start>2000-01-01T00:00:00.0000Z</start>
<station publicID="ST" code="A00H1"><description>d</description><latitude>1.5</latitude><longitude>2.5</longitude><elevation>10</elevation>
<sensorLocation publicID="L" code="00">
<stream code="BDF"><start>2020-01-01T00:00:00.0000Z</start><sampleRateNumerator>20</sampleRateNumerator><sampleRateDenominator>1</sampleRateDenominator><sensor>S1</sensor></stream>
<stream code="LDA"><start>2020-01-01T00:00:00.0000Z</start><end>2023-06-01T00:00:00.0000Z</end><sampleRateNumerator>1</sampleRateNumerator><sampleRateDenominator>1</sampleRateDenominator><sensor>S2</sensor></stream>
<stream code="bdf"><start>2020-01-01T00:00:00.0000Z</start><sampleRateNumerator>20</sampleRateNumerator><sampleRateDenominator>1</sampleRateDenominator><sensor>S1</sensor></stream>
<stream code="BDFX"><start>2020-01-01T00:00:00.0000Z</start><sampleRateNumerator>20</sampleRateNumerator><sampleRateDenominator>1</sampleRateDenominator><sensor>S1</sensor></stream>
</sensorLocation></station></network>
</Inventory>
</seiscomp>
"""


def docs(spark):
    return spark.createDataFrame([(1, dt.datetime(2024, 1, 2, tzinfo=UTC), XML)],
                                 SCHEMAS["inventory_docs"])


def test_relative_name_strips_any_root_spelling(spark):
    cases = [("/data/landing", "file:/data/landing/reports/a.txt", "reports/a.txt"),
             ("/data/landing/", "file:///data/landing/reports/a.txt", "reports/a.txt"),
             ("file:///data/landing", "file:/data/landing/b.txt", "b.txt"),
             ("s3a://bucket/in", "s3a://bucket/in/x/y.txt", "x/y.txt"),
             ("/data/land.ing", "file:/data/land.ing/c-1.txt", "c-1.txt")]
    for root, path, want in cases:
        got = spark.range(1).select(
            reports.relative_name(F.lit(path), root).alias("f")).first().f
        assert got == want, (root, path, got)


def test_request_lines_count_through_all_files_of_a_request(spark):
    # made-up deliveries: one request in two files, and a file that no request names
    lines = [("b", 0, "x\r"), ("b", 1, ""), ("a", 0, " y"), ("a", 3, "z"), ("stray", 5, "s"), ("stray", 6, "t")]
    manifest = [("a", "R1", "LOG"), ("b", "R1", "LOG"), ("empty", "R2", "LOG")]
    got = reports.request_lines(spark.createDataFrame(lines, "file string, line_no int, line string"),
                                spark.createDataFrame(manifest, "file string, request_id string, product string"))
    assert sorted((r.request_id or "", r.position, r.file, r.line) for r in got.collect()) == [
        ("", 0, "stray", "s"), ("", 1, "stray", "t"),
        ("R1", 0, "a", " y"), ("R1", 1, "a", "z"), ("R1", 2, "b", "x\r"), ("R1", 3, "b", "")]


def test_each_load_lists_its_own_rejected_files(spark, sf0001, monkeypatch):
    written = {}
    monkeypatch.setattr(catalog, "_write_table", lambda rows, spark, name: written.setdefault(name, rows))
    catalog.load_channel_reports(spark, sf0001)
    catalog.load_arrival_reports(spark, sf0001)
    product = {r.file: r.product.split(":")[0] for r in load(spark, sf0001, "report_manifest").collect()}
    rejected = {name: {product[r.file] for r in rows.collect()} for name, rows in written.items() if name.endswith("-rejected")}
    assert len(rejected) == 2 and all(len(products) <= 1 for products in rejected.values())
    every = {product[r.file] for r in reports.rejected_reports(load(spark, sf0001, "report_files"), load(spark, sf0001, "report_manifest")).collect()}
    assert set().union(*rejected.values()) == every & {"CHANNEL", "ARRIVAL"}
