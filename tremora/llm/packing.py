"""Token sequences of fixed capacity packed from whole documents.

Only documents longer than a sequence are cut.  All pieces are dealt evenly
to groups of bounded size, and each group is packed best-fit decreasing: the
longest piece first, each into the open sequence with the least room that
still holds it.  A group leaves a few sequences partly filled, however large
the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremora.llm.token_files import token_ids

# pieces packed together: at most 64 MB of ids, while each group leaves only a few sequences partly filled
GROUP_SIZE = 16_384


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree over the capacities.

    A leaf holds the sequences with that much room.  A node tells whether any
    leaf below it holds one, so the tightest fit is found in steps logarithmic
    in the capacity.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the tightest sequence with room for ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.filled[node]
        room = node - self.leaves
        sequence = self.sequences[room].pop()
        if not self.sequences[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, sequence


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_sequences, n = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = open_sequences.take(length)
        if found is None:
            found, n = (capacity, n), n + 1
        room, sequence[i] = found
        offset[i] = capacity - room
        open_sequences.add(room - length, found[1])
    return sequence, offset


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every document's pieces.

    A document of up to ``capacity`` ids, the end id included, is one piece.
    Longer ones are cut into pieces of ``capacity``, of which the first may be
    shorter.  A null text is one piece that holds the end id only.
    """
    rows = token_ids(documents, tokenizer_path, end_id)
    size = (F.octet_length("ids") / 4).cast("int")
    count = F.ceil(size / capacity).cast("int")
    first = size - (count - 1) * capacity

    def cut(piece: Column) -> Column:
        start = F.when(piece == 0, 0).otherwise(first + (piece - 1) * capacity)
        length = F.when(piece == 0, first).otherwise(capacity)
        return F.struct(piece.alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"),
                        F.substring("ids", 4 * start + 1, 4 * length).alias("ids"))

    return rows.select("doc_id", F.inline(F.transform(F.sequence(F.lit(0), count - 1), cut)))


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` lies between 0 and ``capacity``.

    ``pieces`` is read twice, so store it if it is costly to compute.  Its rows
    are placed one by one, repeated rows too.  Pieces of a sequence follow each
    other from offset 0 without a gap.  Columns named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    groups = 1 + pieces.count() // group_size
    schema = T.StructType([*pieces.schema, *T.StructType.fromDDL("sequence_id long, offset long")])

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        sequence, offset = best_fit(rows.column("length").to_numpy(), capacity)
        return (rows.select(columns).append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    group = F.monotonically_increasing_id() % groups
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(pack_group, schema)
