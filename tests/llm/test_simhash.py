"""Near-duplicate groups against fingerprints and links computed one by one."""

import random
import re

import numpy as np
import pytest
import xxhash

from tremora.llm import simhash
from tremora.operators.components import connected_components


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    runs = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, near):
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if near(a, b) and root[a] != root[b]:
                high, low = max(root[a], root[b]), min(root[a], root[b])
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def signed(value):
    return int(np.uint64(value).astype(np.int64))


def test_components_of_chains_stars_and_repeats(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("plan", ["chosen", "two halves", "three parts"])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, plan):
    dice = random.Random(5)
    # invented fingerprints: loose ones, a dense cloud around one value, and chains with steps of 3 bits
    values = {dice.getrandbits(64) for _ in range(150)}
    values |= {12345 ^ sum(1 << b for b in dice.sample(range(20), dice.randrange(5))) for _ in range(150)}
    chain = dice.getrandbits(64)
    for _ in range(40):
        chain ^= sum(1 << b for b in dice.sample(range(64), 3))
        values.add(chain)
    values = sorted(values)
    if plan != "chosen":
        cuts = {"two halves": [(range(32), 1), (range(32, 64), 1)],
                "three parts": [(range(22), 1), (range(22, 43), 0), (range(43, 64), 0)]}[plan]
        monkeypatch.setattr(simhash, "choose_parts", lambda *_: [(list(bits), d) for bits, d in cuts])
    prints = spark.createDataFrame([(i, signed(v)) for i, v in enumerate(values)], "id long, fingerprint long")
    want = plain_components(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    for block in (4096, 16):
        links = simhash.near_links(prints, 3, block)
        found = {r.id: r.component for r in connected_components(links).collect()}
        assert {i: found.get(i, i) for i in want} == want


def test_part_distances_leave_no_close_pair_out():
    dice = np.random.default_rng(1)
    for n in (1, 10**3, 10**6, 10**9, 10**11):
        bits = dice.random((500, 64)) < dice.random(64)
        parts = simhash.choose_parts(bits.T.astype(float) @ bits * n / 500, n, 3)
        skipped = 64 - sum(len(b) for b, _ in parts)
        assert len({b for bits, _ in parts for b in bits}) == 64 - skipped
        # the fewest differing bits that escape every searched part
        assert sum(d + 1 for _, d in parts) > 3


def test_near_duplicates_of_odd_documents(spark):
    dice = random.Random(3)
    base = [dice.choice("ab cd EF gh ij kl mn é".split()) + str(dice.randrange(90)) for _ in range(400)]
    texts = [None, "", " \t", "one", "One", "one two", "x y z w", " ".join(base), " ".join(base).upper(), " ".join(base[:399]),
             "\n".join(base[1:]), "no  break", "word " * 30_000]
    rows = [(i + 5, text, "s") for i, text in enumerate(texts)] + [(5, None, "s"), (4, "x y z w", "s")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), 3, 3)
    prints = [plain_fingerprint(text or "", 3) for _, text, _ in rows]
    of = plain_components(range(len(rows)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    least = {c: min(rows[i][0] for i in of if of[i] == c) for c in set(of.values())}
    want = sorted((row[0], signed(p), least[of[i]]) for i, (row, p) in enumerate(zip(rows, prints)))
    assert sorted(tuple(r) for r in got.collect()) == want
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, 3).count() == 0
