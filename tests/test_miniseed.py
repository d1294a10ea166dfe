import io
import struct

import numpy as np
from pyspark.sql import functions as F

from tremora.functions import miniseed
from tremora.sources import miniseed as mseed_source
from tremora.tables import load


def _record(encoding: int, npts: int, frame_words: list[int]) -> bytes:
    """A 512-byte record assembled field by field from the SEED 2.4 layout."""
    header = (b"000001" + b"D" + b" " + b"TST1 " + b"00" + b"BDF" + b"XX"
              + struct.pack(">HHBBBxH", 2024, 5, 1, 2, 3, 4567)
              + struct.pack(">Hhh", npts, 20, 1)
              + struct.pack(">BBBBiHH", 0, 0, 0, 1, 0, 64, 48))
    b1000 = struct.pack(">HHBBBx", 1000, 0, encoding, 1, 9)
    frame = struct.pack(">16I", *[w & 0xFFFFFFFF for w in frame_words])
    return (header + b1000).ljust(64, b"\0") + frame.ljust(448, b"\0")


def _control(codes: dict[int, int]) -> int:
    return sum(code << (30 - 2 * word) for word, code in codes.items())


def test_hand_assembled_steim1_record():
    # differences: four 8-bit (0, 2, -3, 0), two 16-bit (1001, -4100), one 32-bit (70000)
    words = [_control({3: 1, 4: 2, 5: 3}), 100, 67000,
             (0 << 24) | (2 << 16) | ((-3 & 0xFF) << 8) | 0,
             (1001 << 16) | (-4100 & 0xFFFF), 70000] + [0] * 10
    rec, length = miniseed.unpack_record(_record(miniseed.STEIM1, 7, words))
    assert length == 512
    assert rec.samples.tolist() == [100, 102, 99, 99, 1100, -3000, 67000]
    assert (rec.network, rec.station, rec.location, rec.channel) == ("XX", "TST1", "00", "BDF")
    assert rec.rate == 20.0
    # 2024 day 5 01:02:03.4567
    assert rec.start_us == ((19723 + 4) * 86400 + 3723) * 1_000_000 + 456_700


def test_hand_assembled_steim2_record():
    def sixes(vals):
        out = 0
        for v in vals:
            out = (out << 6) | (v & 0x3F)
        return out

    words = [_control({3: 1, 4: 2, 5: 3}), 7, 300000039,
             (0 << 24) | (5 << 16) | ((-5 & 0xFF) << 8) | 1,
             (1 << 30) | 300000000,
             (0 << 30) | sixes([1, -1, 2, -2, 31])] + [0] * 10
    rec, _ = miniseed.unpack_record(_record(miniseed.STEIM2, 10, words))
    assert rec.samples.tolist() == [7, 12, 7, 8, 300000008, 300000009, 300000008, 300000010,
                                    300000008, 300000039]


def test_pack_unpack_keeps_microseconds_rates_and_values():
    for rate, samples in [(20.004, np.arange(5000) - 2500.0), (0.01, np.array([1.5, -2.25])),
                          (20.5, np.array([3.0] * 3))]:
        start = 1_704_067_199_123_457
        recs = miniseed.pack_records("XQ", "ZK7H1", "", "BDF", "D", start, rate, samples, 512)
        got = miniseed.join_records(miniseed.unpack_file(b"".join(recs)))
        assert len(got) == 1
        assert got[0].start_us == start and got[0].rate == rate
        assert np.array_equal(got[0].samples, samples)


def test_steim2_records_round_trip_random_walks():
    rng = np.random.default_rng(11)
    for scale in (3, 40, 900, 30000, 2_000_000, 300_000_000):
        for n in (1, 2, 7, 113, 5000):
            steps = rng.integers(-scale, scale + 1, size=n)
            x = (np.cumsum(steps) % 2_000_000_000 - 1_000_000_000).astype(np.float64)
            for length in (512, 4096):
                recs = miniseed.pack_records("XQ", "ZK7H1", "00", "BDF", "D", 0, 20.0, x, length)
                encodings = {struct.unpack_from(">B", r, 52)[0] for r in recs}
                got = miniseed.join_records(miniseed.unpack_file(b"".join(recs)))
                assert len(got) == 1 and np.array_equal(got[0].samples, x)
                assert encodings == {miniseed.choose_encoding(x)}
    # steps over 30 bits fall back to 32-bit integers, fractions to 64-bit floats
    assert miniseed.choose_encoding(np.array([0.0, 2.0**30])) == miniseed.INT32
    assert miniseed.choose_encoding(np.array([0.5, 1.0])) == miniseed.FLOAT64
    assert miniseed.choose_encoding(np.array([5.0, 9.0])) == miniseed.STEIM2


def test_overlapping_and_repeated_records_are_not_joined_end_to_end():
    def record(start_s, value):
        return miniseed.unpack_file(b"".join(miniseed.pack_records(
            "XQ", "ZK7H1", "", "BDF", "D", start_s * 1_000_000, 1.0, np.full(100, value), 4096)))
    got = miniseed.join_records(record(0, 1.0) + record(50, 2.0) + record(50, 2.0) + record(150, 3.0))
    assert [(r.start_us // 1_000_000, len(r.samples)) for r in got] == [(0, 100), (50, 100), (50, 200)]


def test_damaged_ranges_are_listed_and_the_rest_is_kept(spark, tmp_path):
    x = np.arange(3000.0)
    records = miniseed.pack_records("XX", "S1", "", "BDF", "D", 0, 1.0, x, 512)
    damaged = bytearray(b"".join(records))
    damaged[512:1024] = b"\xff" * 512
    tail = damaged[:-200]
    for name, content in (("whole", b"".join(records)), ("damaged", bytes(damaged)), ("cut", bytes(tail)), ("text", b"not a record"), ("empty", b"")):
        (tmp_path / name).write_bytes(content)
    segments = mseed_source.ingest_waveform_files(spark, str(tmp_path), unreadable=str(tmp_path / "out")).collect()
    listed = {(r.source.rsplit("/", 1)[1], r.first_byte, r.n_bytes) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    last = len(records) - 1
    assert listed == {("damaged", 512, 512), ("cut", 512, 512), ("cut", last * 512, 312), ("text", 0, 12)}
    found = {}
    for r in segments:
        found.setdefault(r.source.rsplit("/", 1)[1], []).extend(r.samples)
    assert found["whole"] == x.tolist() and set(found) == {"whole", "damaged", "cut"}
    second = len(miniseed.unpack_record(records[1])[0].samples)
    assert len(found["damaged"]) == 3000 - second and set(found["cut"]) < set(found["damaged"])


def test_any_damage_is_survived():
    dice = np.random.default_rng(3)
    content = b"".join(miniseed.pack_records("XX", "S1", "", "BDF", "D", 0, 1.0, dice.integers(-99, 99, 900).astype(float), 512))
    for _ in range(300):
        broken = bytearray(content)
        for at in dice.integers(0, len(content), 6):
            broken[at] = dice.integers(0, 256)
        records, unreadable = miniseed.scan_file(bytes(broken))
        assert records or unreadable


def test_ranges_cover_a_damaged_file_once():
    dice = np.random.default_rng(5)
    parts = [miniseed.pack_records("XX", f"S{k}", "", "BDF", "D", 0, 1.0, dice.integers(-99, 99, 2000).astype(float), length)
             for k, length in enumerate((512, 4096, 512, 128))]
    content = b"".join(sum(parts, []))
    for trial in range(60):
        broken = bytearray(content)
        for at in dice.integers(0, len(content), trial % 7):
            broken[at:at + int(dice.integers(1, 3000))] = b""
            broken[at:at] = bytes(len(content) - len(broken))  # zeros in place of what is lost
        want, lost = miniseed.scan_file(bytes(broken))
        for size in (128, 1024, 4096, 1 << 20):
            found = [miniseed.scan_range(io.BytesIO(broken), len(broken), start, min(start + size, len(broken)))
                     for start in range(0, len(broken), size)]
            records = [r for some, _ in found for r in some]
            assert [(r.station, r.start_us, r.samples.tolist()) for r in records] == [(r.station, r.start_us, r.samples.tolist()) for r in want]
            assert [part for _, some in found for part in some] == lost


def test_long_files_are_read_by_several_tasks(spark, tmp_path):
    x = np.arange(20_000.0) % 977
    content = bytearray(b"".join(miniseed.pack_records("XX", "S1", "", "BDF", "D", 0, 1.0, x, 512)))
    content[4096:4608] = bytes(512)
    folder = tmp_path / "day files"
    folder.mkdir()
    (folder / "long").write_bytes(content)
    (folder / "short").write_bytes(content[:1024])
    decoded = mseed_source.decode_waveform_files(spark, str(folder), range_bytes=8192).checkpoint()
    whole = mseed_source.decode_waveform_files(spark, str(folder)).checkpoint()
    assert mseed_source.unreadable_ranges(decoded).exceptAll(mseed_source.unreadable_ranges(whole)).count() == 0
    assert mseed_source.unreadable_ranges(decoded).select("first_byte", "n_bytes").collect() == [(4096, 512)]

    def samples(rows):
        one_each = rows.where("error IS NULL").select("source", "_start_us", F.posexplode("samples"))
        return one_each.select("source", (F.col("_start_us") + F.col("pos").cast("long") * 1_000_000).alias("at"), "col")
    assert samples(decoded).exceptAll(samples(whole)).count() == 0 and samples(decoded).count() == samples(whole).count()
    assert decoded.where("source LIKE '%long'").select(F.spark_partition_id()).distinct().count() > 1


def test_files_and_days_are_worked_through_as_arrow_tables(spark, tmp_path, capsys):
    """Building pandas frames for every file and day took most of the time."""
    (tmp_path / "file").write_bytes(b"".join(miniseed.pack_records("XX", "S1", "", "BDF", "D", 0, 1.0, np.arange(99.0), 512)))
    segments = mseed_source.ingest_waveform_files(spark, str(tmp_path))
    mseed_source.export_day_files(segments, str(tmp_path / "days")).explain()
    plan = capsys.readouterr().out
    assert plan.count("InArrow") >= 2 and "InPandas" not in plan
