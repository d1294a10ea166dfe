"""miniSEED (SEED 2.4 data-only) records: packing and unpacking with NumPy.

A record is a 48-byte fixed header, a chain of blockettes and a data area.
Writing uses blockette 1000 (encoding, byte order, record length) and
blockette 1001 (microseconds beyond the header's 100-microsecond time), so
start times round-trip to the microsecond, and big-endian data: Steim-2
compressed differences when every sample is a whole number whose steps fit
30 bits (the form data centres deliver), 32-bit integers for other whole
numbers, 64-bit floats otherwise.  Reading also accepts 16-bit integers,
32-bit floats and Steim-1.
These helpers work on one record or one file's bytes at a time; Spark tasks
call them, one file or one channel-day per call.
"""

from __future__ import annotations

import datetime as _dt
import re
import struct
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from typing import BinaryIO

import numpy as np

FIXED_HEADER = struct.Struct(">6scc5s2s3s2sHHBBBxHHhhBBBBiHH")
BLOCKETTE_HEAD = struct.Struct(">HH")
B1000 = struct.Struct(">HHBBBx")
B1001 = struct.Struct(">HHBbxB")
DATA_OFFSET = 64

# encoding codes of blockette 1000 (SEED manual, appendix) and their NumPy types
INT16, INT32, FLOAT32, FLOAT64, STEIM1, STEIM2 = 1, 3, 4, 5, 10, 11
PLAIN_TYPES = {INT16: "i2", INT32: "i4", FLOAT32: "f4", FLOAT64: "f8"}

_EPOCH = _dt.datetime(1970, 1, 1)
_US = 1_000_000


@dataclass
class Record:
    network: str
    station: str
    location: str
    channel: str
    quality: str
    start_us: int
    rate: float
    samples: np.ndarray


@cache
def rate_factors(rate: float) -> tuple[int, int]:
    """Sample-rate factor and multiplier (16-bit each) that express ``rate``."""
    if rate <= 0:
        return 0, 0
    frac = Fraction(rate).limit_denominator(32767)
    num, den = frac.numerator, frac.denominator
    while num > 32767:
        frac = Fraction(rate).limit_denominator(max(1, den // 2))
        num, den = frac.numerator, frac.denominator
    if den == 1:
        return num, 1
    if num == 1:
        return -den, 1
    return num, -den


def rate_of(factor: int, multiplier: int) -> float:
    """Sample rate from the header's factor and multiplier."""
    if factor == 0 or multiplier == 0:
        return 0.0
    if factor > 0 and multiplier > 0:
        return float(factor * multiplier)
    if factor > 0:
        return factor / -multiplier
    if multiplier > 0:
        return multiplier / -factor
    return 1.0 / (factor * multiplier)


def _btime(start_us: int) -> tuple[tuple[int, int, int, int, int, int], int]:
    t = _EPOCH + _dt.timedelta(microseconds=int(start_us))
    doy = t.timetuple().tm_yday
    return (t.year, doy, t.hour, t.minute, t.second, t.microsecond // 100), t.microsecond % 100


def _us_of_btime(year: int, doy: int, hour: int, minute: int, second: int,
                 tenth_ms: int) -> int:
    day = _dt.datetime(year, 1, 1) + _dt.timedelta(days=doy - 1)
    seconds = (day - _EPOCH) // _dt.timedelta(seconds=1) + hour * 3600 + minute * 60 + second
    return seconds * _US + tenth_ms * 100


def choose_encoding(samples: np.ndarray) -> int:
    """Steim-2 for whole numbers whose differences fit 30 bits, 32-bit integers for other
    whole numbers in range, 64-bit floats otherwise."""
    x = np.asarray(samples, dtype=np.float64)
    if len(x) and np.all(np.isfinite(x)) and np.all(x == np.round(x)) \
            and x.min() >= -2**31 and x.max() < 2**31:
        d = np.diff(x)
        if not len(d) or (d.min() >= -2**29 and d.max() < 2**29):
            return STEIM2
        return INT32
    return FLOAT64


# Steim-2 word layouts, widest count first: (differences per word, bits each, nibble, dnib)
STEIM2_LAYOUTS = [(7, 4, 3, 2), (6, 5, 3, 1), (5, 6, 3, 0), (4, 8, 1, None), (3, 10, 2, 3),
                  (2, 15, 2, 2), (1, 30, 2, 1)]
_COUNTS = [count for count, _, _, _ in STEIM2_LAYOUTS]
_BITS, _NIBBLES, _DNIBS = np.array([(bits, nibble, (dnib or 0) << 30) for _, bits, nibble, dnib in STEIM2_LAYOUTS]).T


def _word_layouts(diffs: np.ndarray) -> np.ndarray:
    """For each difference the first layout whose word can hold it and those after it."""
    choice = np.full(len(diffs), len(STEIM2_LAYOUTS) - 1, dtype=np.int8)
    size = np.where(diffs < 0, ~diffs, diffs)  # fits ``bits`` if below half their range
    largest = size
    for k in range(len(STEIM2_LAYOUTS) - 2, -1, -1):
        count, bits, _, _ = STEIM2_LAYOUTS[k]
        if len(diffs) < count:
            break
        # the largest of ``count`` differences from each on; layouts differ by one in their count
        largest = np.maximum(largest[:-1], size[count - 1:])
        choice[:len(largest)][largest < 1 << (bits - 1)] = k
    return choice


@cache
def _word_places(frames: int) -> np.ndarray:
    """Where words lie: a frame's first tells the layouts of the others, and two hold the record's first and last sample."""
    return np.array([place for place in range(3, 16 * frames) if place % 16])


def _steim2_records(x: np.ndarray, frames: int) -> list[tuple[bytes, int]]:
    """Data areas of ``frames`` frames that hold ``x``, each with its number of samples."""
    diffs = np.diff(x, prepend=x[:1])
    choice = _word_layouts(diffs)
    steps, first, i = [_COUNTS[k] for k in choice.tolist()], [], 0
    while i < len(steps):
        first.append(i)
        i += steps[i]
    first = np.array(first)
    chosen, counts = choice[first], np.diff(first, append=len(x))
    # every difference is put into its place of its word, and those of a word are added up
    bits, after = np.repeat(_BITS[chosen], counts), np.repeat(first + counts - 1, counts) - np.arange(len(x))
    words = np.add.reduceat((diffs & ((1 << bits) - 1)) << (bits * after), first) | _DNIBS[chosen]
    places = _word_places(frames)
    n_records = -(-len(words) // len(places))
    record, place = np.divmod(np.arange(len(words)), len(places))
    area, nibbles = np.zeros((2, n_records, 16 * frames), dtype=np.int64)
    area[record, places[place]] = words
    nibbles[record, places[place]] = _NIBBLES[chosen]
    area[:, ::16] = nibbles.reshape(n_records, frames, 16) @ (1 << np.arange(30, -2, -2))
    starts = first[::len(places)]
    ends = np.append(starts[1:], len(x))
    area[:, 1], area[:, 2] = x[starts] & 0xFFFFFFFF, x[ends - 1] & 0xFFFFFFFF
    return [(data.tobytes(), count) for data, count in zip(area.astype(">u4"), (ends - starts).tolist())]


def pack_records(network: str, station: str, location: str, channel: str, quality: str,
                 start_us: int, rate: float, samples: np.ndarray, record_length: int = 4096,
                 first_sequence: int = 1) -> list[bytes]:
    """Records holding ``samples``; record ``k`` starts at its first sample's instant."""
    x = np.asarray(samples, dtype=np.float64)
    encoding = choose_encoding(x)
    factor, multiplier = rate_factors(rate)
    exponent = record_length.bit_length() - 1
    if encoding == STEIM2:
        areas = iter(_steim2_records(x.astype(np.int64), (record_length - DATA_OFFSET) // 64))
    else:
        per_record = (record_length - DATA_OFFSET) // np.dtype(PLAIN_TYPES[encoding]).itemsize
    out, i0 = [], 0
    while i0 < len(x):
        if encoding == STEIM2:
            data, count = next(areas)
        else:
            chunk = x[i0:i0 + per_record]
            data, count = chunk.astype(">" + PLAIN_TYPES[encoding]).tobytes(), len(chunk)
        t_us = start_us + int(round(i0 * _US / rate))
        btime, micro = _btime(t_us)
        header = FIXED_HEADER.pack(
            f"{(first_sequence + len(out)) % 1_000_000:06d}".encode(),
            quality.encode()[:1] or b"D", b" ", station.encode().ljust(5)[:5],
            location.encode().ljust(2)[:2], channel.encode().ljust(3)[:3],
            network.encode().ljust(2)[:2], *btime, count, factor, multiplier, 0, 0, 0, 2, 0,
            DATA_OFFSET, 48)
        blockettes = (B1000.pack(1000, 56, encoding, 1, exponent)
                      + B1001.pack(1001, 0, 0, micro, 0))
        out.append((header + blockettes + data).ljust(record_length, b"\0"))
        i0 += count
    return out


def _signed(value: int) -> int:
    return value - (1 << 32) if value >> 31 else value


def _field_table(layouts: dict[tuple[int, int], tuple[int, int]]) -> np.ndarray:
    """Differences per word and bits each, by four times the word's code plus its two highest bits."""
    table = np.zeros((2, 16), dtype=np.int64)
    for (code, high), fields in layouts.items():
        table[:, 4 * code + high] = fields
    return table


_STEIM_FIELDS = {
    1: _field_table({(code, high): fields for code, fields in {1: (4, 8), 2: (2, 16), 3: (1, 32)}.items() for high in range(4)}),
    2: _field_table({(nibble, high): (count, bits) for count, bits, nibble, dnib in STEIM2_LAYOUTS
                     for high in (range(4) if dnib is None else [dnib])})}


def steim_differences(data: bytes, frames: int, level: int, big_endian: bool = True):
    """Differences of a Steim-1 or Steim-2 data area, with the integration constants."""
    words = np.frombuffer(data[:frames * 64], dtype=">u4" if big_endian else "<u4").astype(np.int64).reshape(frames, 16)
    codes = (words[:, :1] >> np.arange(30, -2, -2)) & 3
    x0, xn = _signed(int(words[0, 1])), _signed(int(words[0, 2]))
    codes[:, 0] = codes[0, 1:3] = 0
    used = codes > 0
    words, codes = words[used], codes[used]
    counts, bits = _STEIM_FIELDS[level][:, 4 * codes + (words >> 30)]
    # one row per difference: its word, and how many follow it there
    words, bits, after = np.repeat(words, counts), np.repeat(bits, counts), np.repeat(np.cumsum(counts), counts)
    after -= np.arange(1, len(after) + 1)
    fields = (words >> (bits * after)) & ((1 << bits) - 1)
    return fields - ((fields >> (bits - 1)) << bits), x0, xn


def steim_samples(data: bytes, npts: int, level: int, big_endian: bool = True) -> np.ndarray:
    """Samples of a Steim-compressed data area (the first difference is not used)."""
    frames = len(data) // 64
    diffs, x0, xn = steim_differences(data, frames, level, big_endian)
    if npts == 0:
        return np.zeros(0)
    x = np.empty(npts, dtype=np.int64)
    x[0] = x0
    if npts > 1:
        x[1:] = x0 + np.cumsum(diffs[1:npts])
    if x[-1] != xn:
        raise ValueError("Steim reverse integration constant does not match")
    return x.astype(np.float64)


def unpack_record(buf: bytes) -> tuple[Record, int]:
    """One record from the start of ``buf``; returns it and its length in bytes."""
    head = FIXED_HEADER.unpack_from(buf, 0)
    (_, quality, _, sta, loc, cha, net, year, doy, hour, minute, second, tenth_ms, npts,
     factor, multiplier, _, _, _, _, _, data_offset, blockette_offset) = head
    encoding, big_endian, length, micro = FLOAT64, True, 0, 0
    rate = rate_of(factor, multiplier)
    offset = blockette_offset
    while offset and offset + 4 <= len(buf):
        kind, next_offset = BLOCKETTE_HEAD.unpack_from(buf, offset)
        if next_offset and next_offset <= offset:
            raise ValueError("blockettes are out of order")
        if kind == 1000:
            _, _, encoding, word_order, exponent = B1000.unpack_from(buf, offset)
            big_endian, length = word_order == 1, 1 << exponent
        elif kind == 1001:
            micro = B1001.unpack_from(buf, offset)[3]
        elif kind == 100:
            rate = struct.unpack_from(">f", buf, offset + 4)[0]
        offset = next_offset
    if not length:
        raise ValueError("the record does not say how long it is")
    data = buf[data_offset:length]
    if encoding in PLAIN_TYPES:
        dt = np.dtype(PLAIN_TYPES[encoding]).newbyteorder(">" if big_endian else "<")
        samples = np.frombuffer(data, dtype=dt, count=npts).astype(np.float64)
    elif encoding in (STEIM1, STEIM2):
        samples = steim_samples(data, npts, 1 if encoding == STEIM1 else 2, big_endian)
    else:
        raise ValueError(f"unsupported miniSEED encoding {encoding}")
    start = _us_of_btime(year, doy, hour, minute, second, tenth_ms) + micro
    text = [v.decode("ascii", "replace").strip() for v in (net, sta, loc, cha, quality)]
    return Record(text[0], text[1], text[2], text[3], text[4], start, rate, samples), length


# how a record begins: sequence number, quality and a blank; records start at multiples of their least length
_RECORD_HEAD = re.compile(rb"[0-9 ]{6}[DRQM][ \0]")
_LEAST_RECORD = 128
# longer than records are in practice
_LONGEST_RECORD = 1 << 20


def _next_record(content: bytes, pos: int) -> int:
    """Where the next record seems to begin at or after ``pos``, or the end of the file."""
    while pos < len(content) and not _RECORD_HEAD.match(content, pos):
        pos += _LEAST_RECORD
    return min(pos, len(content))


def scan_file(content: bytes) -> tuple[list[Record], list[tuple[int, int, str]]]:
    """Every readable record of a file, and ``(first byte, bytes, error)`` of each range between them that isn't."""
    records, unreadable, pos, view = [], [], 0, memoryview(content)  # slices of a view copy nothing
    while pos < len(content):
        try:
            if not _RECORD_HEAD.match(content, pos):
                raise ValueError("no record begins here")
            record, length = unpack_record(view[pos:])
            if length < _LEAST_RECORD or pos + length > len(content):
                raise ValueError("the record has no valid length or is cut off")
            records.append(record)
            pos += length
        except (ValueError, KeyError, IndexError, OverflowError, ZeroDivisionError, struct.error) as error:
            end = _next_record(content, pos + _LEAST_RECORD)
            unreadable.append((pos, end - pos, str(error)))
            pos = end
    return records, unreadable


def _seek_record(file: BinaryIO, pos: int, end: int) -> int:
    """Where the first record at or after ``pos`` seems to begin, or ``end`` if that is not before it."""
    while pos < end:
        file.seek(pos)
        content = file.read(min(_LONGEST_RECORD, end - pos))
        at = _next_record(content, 0)
        if at < len(content) or not content:
            return pos + at if content else end
        pos += len(content)
    return end


def scan_range(file: BinaryIO, size: int, start: int, end: int) -> tuple[list[Record], list[tuple[int, int, str]]]:
    """What ``scan_file`` gives, for the part of a file of ``size`` bytes that belongs to ``start`` to ``end``.

    That is everything from the first record that begins there up to the first one that
    begins at ``end`` or later.  The first range also has what comes before the first record.
    So ranges that cover a file read each of its bytes once, whatever is damaged.  Ranges
    begin at multiples of the least record length.
    """
    first = _seek_record(file, start, end) if start else 0
    if first >= end:
        return [], []
    stop = _seek_record(file, end, size)
    file.seek(first)
    content = file.read(min(stop, end + _LONGEST_RECORD) - first)
    records, unreadable = scan_file(content)
    unreadable = [(first + at, n_bytes, error) for at, n_bytes, error in unreadable]
    read = first + len(content)
    if read < stop:
        unreadable.append((read, stop - read, "no record begins here"))
    return records, unreadable


def unpack_file(content: bytes) -> list[Record]:
    """Every record of a file that is readable throughout."""
    records, unreadable = scan_file(content)
    if unreadable:
        raise ValueError(unreadable[0][2])
    return records


def join_records(records: list[Record]) -> list[Record]:
    """Records of one stream and rate joined where each starts where the last ended.

    A record continues the previous one when its start lies at most half a
    sample period from the previous end (start plus samples over rate), the
    rule by which the archive forms runs.  Records that overlap or repeat
    start a segment of their own.
    """
    ordered = sorted(records, key=lambda r: (r.network, r.station, r.location, r.channel,
                                             r.quality, r.rate, r.start_us))
    out: list[Record] = []
    parts: list[list[np.ndarray]] = []
    key, npts = None, 0
    for r in ordered:
        own = (r.network, r.station, r.location, r.channel, r.quality, r.rate)
        if own == key and r.rate > 0 and abs(
                out[-1].start_us + round(npts * _US / r.rate) - r.start_us) <= _US / (2 * r.rate):
            parts[-1].append(r.samples)
            npts += len(r.samples)
            continue
        key, npts = own, len(r.samples)
        out.append(Record(*own[:5], r.start_us, r.rate, r.samples))
        parts.append([r.samples])
    for segment, samples in zip(out, parts):
        segment.samples = np.concatenate(samples)
    return out
