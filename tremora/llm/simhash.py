"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

Pairs within the distance are found by the generalised pigeonhole principle.
The bits are divided into parts, correlated bits together, and each part gets a
distance of its own.  When the parts' distances add up to the whole distance
minus the number of parts plus one, any two close fingerprints are close enough
in at least one part.  The distances and the number of parts are those that
promise the least work: probes to shuffle and candidates to verify, estimated
from how often each bit is set.  Every choice finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.operators.components import connected_components
from tremora.storage import stored
from tremora.llm.texts import map_texts, whole_row

SEED = 42
# fingerprints of one bucket that are compared in one go; larger buckets are split into pairs of blocks
BLOCK = 4_096
# cost of verifying a candidate pair against that of shuffling a probe
PAIR_COST = 0.02

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of all runs of ``shingle`` words.

    Words stand between ASCII white space, and A-Z are lowered.  Fewer words
    count as one run, and no words give 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8")
    blocks = (hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8) for i in range(0, len(hashes), 65_536))
    ones = sum(np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64) for block in blocks)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every whole text."""
    def signed():
        return lambda text: (int(np.uint64(fingerprint(text, shingle)).astype(np.int64)),)

    return map_texts(documents, signed, "fingerprint long")


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each two of the 64 bits are set together; each task sends one row per bit."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(range(64)), pa.array(total.tolist())], ["bit", "counts"])

    rows = prints.select("fingerprint").mapInArrow(count, "bit long, counts array<double>")
    sums = rows.groupBy("bit").agg(*(F.sum(F.col("counts")[i]).alias(str(i)) for i in range(64))).orderBy("bit").collect()
    return np.array([row[1:] for row in sums]) if sums else np.zeros((64, 64))


def group_bits(counts: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of even size, each grown by the bit most correlated with it."""
    share = np.diag(counts) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(counts / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for size in (len(x) for x in np.array_split(range(64), parts)):
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(related[np.ix_(group, left)].sum(0)))))
        groups.append(group)
    return groups


def choose_parts(counts: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with the distance to search in each, at the least estimated cost.

    A group with distance -1 is not searched.  The estimate takes the bits of
    a group as independent.
    """
    n = max(n, 1)
    share = np.diag(counts) / n
    best = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = group_bits(counts, n, parts)
        plans = {0: (0.0, [])}  # by the sum of distance + 1 over the groups so far
        for bits in groups:
            apart = np.zeros(len(bits) + 1)
            apart[0] = 1
            for p in 2 * share[bits] * (1 - share[bits]):
                apart[1:] = apart[1:] * (1 - p) + apart[:-1] * p
                apart[0] *= 1 - p
            costs = [0.0] + [n * sum(comb(len(bits), i) for i in range(d + 1)) + PAIR_COST * n * n / 2 * apart[:d + 1].sum()
                             for d in range(distance + 1)]
            longer = {}
            for used, (cost, chosen) in plans.items():
                for step, more in enumerate(costs[:distance + 2 - used]):
                    if cost + more < longer.get(used + step, (np.inf,))[0]:
                        longer[used + step] = (cost + more, [*chosen, (bits, step - 1)])
            plans = longer
        best = min(best, plans[distance + 1], key=lambda plan: plan[0])
    return [(bits, d) for bits, d in best[1] if d >= 0]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keys(part: int, bits: list[int], distance: int) -> Column:
    """The keys of a fingerprint in one part: its own bits, and ``flipped`` all others within ``distance``."""
    flips = [F.lit(_signed(sum(1 << b for b in some))).cast("long") for d in range(distance + 1) for some in combinations(bits, d)]
    own = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))).cast("long"))
    return F.transform(F.array(*flips), lambda flip: F.struct(
        F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("key"), (flip != 0).alias("flipped")))


def _probes(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint once for every key to look it up by."""
    keys = F.concat(*(_keys(i, bits, distance) for i, (bits, distance) in enumerate(parts)))
    return prints.select("id", "fingerprint", F.explode(keys).alias("probe")).select("id", "fingerprint", "probe.*")


def _split_large(probes: DataFrame, block: int) -> DataFrame:
    """``probes`` with ``blocks``: -1, or for buckets over ``block`` rows each pair of blocks to compare.

    A fingerprint of a bucket of k blocks goes to the k pairs that its own block is in.
    """
    large = probes.groupBy("part", "key").agg(F.count("*").alias("n")).where(F.col("n") > block)
    large = large.select("part", "key", F.ceil(F.col("n") / block).cast("int").alias("k"))
    own = F.pmod(F.xxhash64("fingerprint", "flipped"), F.col("k")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("k") - 1),
                        lambda other: F.least("own", other) * F.col("k") + F.greatest("own", other))
    return (probes.join(large, ["part", "key"], "left").withColumn("own", own)
            .withColumn("blocks", F.explode(F.when(F.col("k").isNull(), F.array(F.lit(-1))).otherwise(pairs)))
            .drop("k", "own"))


def _spanning_links(same: np.ndarray, flipped: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first row it is linked to, directly or through others, within equal values of ``same``.

    Rows of a bucket are neighbours, those that aren't flipped first.  Rows at
    ever larger steps are compared at once over all buckets, and pairs that are
    already connected are not joined again.
    """
    root = np.arange(len(same))
    rows, step = np.flatnonzero(~flipped), 0
    while len(rows := rows[rows + step + 1 < len(same)]):
        step += 1
        rows = rows[same[rows + step] == same[rows]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        while len(near := near[root[near] != root[near + step]]):
            a, b = root[near], root[near + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def near_links(prints: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row per ``id`` and distinct ``fingerprint``.  Ids that are
    close to each other come out connected, through others if need be, so a
    dense group gives about as many links as it has members.
    """
    parts = choose_parts(_bit_counts(prints), prints.count(), distance)
    probes = _split_large(_probes(prints, parts), block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = rest if batch is None else pa.Table.from_batches([*(rest.to_batches() if rest else []), batch])
            if not table:
                continue
            keys = [table.column(name).to_numpy() for name in ("part", "key", "blocks")]
            new = np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])
            bucket = np.cumsum(new)
            end = len(bucket) if batch is None else int(np.flatnonzero(new)[-1])
            rest = table.slice(end)
            ids, prints_, flipped = (table.column(n).to_numpy()[:end] for n in ("id", "fingerprint", "flipped"))
            root = _spanning_links(bucket[:end], flipped, prints_.view(np.uint64), distance)
            linked = ids != ids[root]
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root][linked])], ["a", "b"])

    order = ["part", "key", "blocks", "flipped"]
    return probes.repartition("part", "key", "blocks").sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` reachable over links.  Equal
    fingerprints are compared once.  Null and empty texts have fingerprint 0 and
    are linked like any other.  A row with a null ``doc_id`` gets the component
    of its fingerprint.  Repeated rows each keep their row, and other columns are
    not carried over.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    components = connected_components(near_links(distinct.where("id is not null"), distance))
    classes = distinct.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, null first, with all of its columns.

    Ids may be null or repeated: documents are told apart by id and text together.
    """
    own = F.xxhash64("doc_id", "text")
    groups = near_duplicates(documents.select(own.alias("doc_id"), "text"), shingle, distance)
    groups = groups.select(F.col("doc_id").alias("own"), "component_id").distinct()
    ranked = documents.select(own.alias("own"), "doc_id").join(groups, "own")
    kept = ranked.groupBy("component_id").agg(F.min(F.struct("doc_id", "own")).alias("first")).select("first.own")
    rows = documents.select(whole_row(documents), own.alias("own")).join(kept, "own", "left_semi")
    return rows.dropDuplicates(["own"]).select("document.*")
