"""Approximate nearest neighbours by cosine, with one small-world graph per shard.

Distinct vectors are dealt to shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, stored as a table with one row per
vector whose neighbours on all levels lie in one flat array.  A search sends
every query to every shard, walks the graphs, and merges what the shards find.
Graph walks run for many vectors at once, when a graph is built and when it is
searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremora.storage import stored

SHARD_SIZE = 8_192
# neighbours per vector (twice as many on the lowest level), and candidates kept during a walk
# when a graph is built and when it is searched
DEGREE, BREADTH, SEARCH_BREADTH = 12, 64, 256
# vectors that walk a graph together
TOGETHER = 256

_NODE = "shard int, node int, dimension int, vector array<double>, ids array<long>, level int, neighbours array<int>"


class Graph:
    """A small-world graph over unit vectors; ``links[level]`` holds each node's neighbours, -1 where there are fewer."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, links: list[np.ndarray]):
        self.vectors, self.levels, self.links = vectors, levels, links
        self.entry = int(np.argmax(levels))

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int) -> Graph:
        """Insert ``vectors`` in growing batches, each linked to what a walk finds and to its own batch."""
        n = len(vectors)
        levels = np.minimum((-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(DEGREE)).astype(int), 8)
        order = np.argsort(-levels, kind="stable")  # upper levels first, so every walk has its way down
        links = [np.full((n, DEGREE * (2 - (level > 0))), -1, np.int32) for level in range(levels.max() + 1)]
        graph, done = cls(vectors, levels, links), 1
        while done < n:
            batch = order[done:done + min(done, TOGETHER)]
            graph._insert(batch)
            done += len(batch)
        return graph

    def _insert(self, batch: np.ndarray) -> None:
        among = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(among, -np.inf)
        entries = np.full((len(batch), 1), self.entry)
        for level in range(int(self.levels[self.entry]), -1, -1):
            nodes, scores = self._walk(self.vectors[batch], entries, level, BREADTH)
            entries = nodes[:, :4]
            here = np.flatnonzero(self.levels[batch] >= level)
            if len(here):
                peers = np.argsort(-among[np.ix_(here, here)], axis=1)[:, :DEGREE]
                own = np.take_along_axis(among[np.ix_(here, here)], peers, 1)
                nodes = np.hstack([nodes[here], np.where(np.isfinite(own), batch[here][peers], -1)])
                self._link(batch[here], nodes, np.hstack([scores[here], own]), level)

    def _link(self, nodes: np.ndarray, found: np.ndarray, scores: np.ndarray, level: int) -> None:
        chosen = self._spread_out(found, scores, DEGREE)
        self.links[level][nodes, :DEGREE] = chosen
        # the way back: each chosen node picks again among its neighbours and the new ones
        to, new = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        to, new = to[to >= 0], new[to >= 0]
        order = np.argsort(to, kind="stable")
        to, new = to[order], new[order]
        targets, first, count = np.unique(to, return_index=True, return_counts=True)
        backward = np.full((len(targets), count.max(initial=0)), -1, np.int32)
        backward[np.repeat(np.arange(len(targets)), count), np.arange(len(to)) - np.repeat(first, count)] = new
        width = self.links[level].shape[1]
        for rows in np.array_split(np.arange(len(targets)), 1 + len(targets) // TOGETHER):
            found = np.hstack([self.links[level][targets[rows]], backward[rows]])
            scores = np.einsum("qd,qkd->qk", self.vectors[targets[rows]], self.vectors[found])
            scores[(found < 0) | _repeated(found)] = -np.inf
            self.links[level][targets[rows]] = self._spread_out(found, scores, width)

    def _spread_out(self, found: np.ndarray, scores: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` of the ``found`` nodes: first those nearer to the node than to any chosen before, then the rest."""
        order = np.argsort(-scores, axis=1, kind="stable")[:, :3 * width]
        found, scores = np.take_along_axis(found, order, 1), np.take_along_axis(scores, order, 1)
        between = np.einsum("qid,qjd->qij", self.vectors[found], self.vectors[found])
        valid, kept = np.isfinite(scores) & (found >= 0), np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            kept[:, i] = valid[:, i] & ~(kept[:, :i] & (between[:, i, :i] > scores[:, i, None])).any(1)
        order = np.argsort(np.where(kept, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :width]
        chosen = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(found, order, 1), -1)
        return np.pad(chosen, ((0, 0), (0, width - chosen.shape[1])), constant_values=-1)

    def _walk(self, queries: np.ndarray, entries: np.ndarray, level: int, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and scores, best first, that walks from ``entries`` meet; -1 and -inf where there are fewer."""
        count, links = len(queries), self.links[level]
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        nodes = np.full((count, breadth), -1)
        scores = np.full((count, breadth), -np.inf, np.float32)
        is_open = np.zeros((count, breadth), bool)
        fresh = entries
        while True:
            fresh = np.where(seen[rows, fresh] | _repeated(fresh), -1, fresh)
            seen[rows, fresh] = True
            near = np.einsum("qd,qkd->qk", queries, self.vectors[fresh])
            near[fresh < 0] = -np.inf
            scores, nodes = np.hstack([scores, near]), np.hstack([nodes, fresh])
            is_open = np.hstack([is_open, fresh >= 0])
            order = np.argsort(-scores, axis=1, kind="stable")[:, :breadth]
            scores, nodes, is_open = (np.take_along_axis(x, order, 1) for x in (scores, nodes, is_open))
            if not is_open.any():
                return nodes, scores
            # the best four open nodes of every walk are followed at once
            follow = np.argsort(~is_open, axis=1, kind="stable")[:, :4]
            fresh = np.where(np.take_along_axis(is_open, follow, 1)[:, :, None],
                             links[np.take_along_axis(nodes, follow, 1)], -1).reshape(count, -1)
            is_open[rows, follow] = False

    def search(self, queries: np.ndarray, breadth: int = SEARCH_BREADTH) -> np.ndarray:
        """Nodes near each query, best first, -1 where there are fewer."""
        nodes = np.full((len(queries), 1), self.entry)
        for level in range(len(self.links) - 1, -1, -1):
            nodes, _ = self._walk(queries, nodes[:, :4], level, breadth if level == 0 else 8)
        return nodes


def _repeated(nodes: np.ndarray) -> np.ndarray:
    """Whether the same node stands earlier in the row."""
    order = np.argsort(nodes, axis=1, kind="stable")
    ranked = np.take_along_axis(nodes, order, 1)
    again = np.zeros(nodes.shape, bool)
    np.put_along_axis(again, order[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
    return again


def _usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the rows that have a direction: no null, non-finite or only zero components."""
    vector = F.transform(F.col("embedding"), lambda x: x.cast("double") + 0.0)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").alias("id"), vector.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0)))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, dimension)


def build_index(vectors: DataFrame, copies: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """The graphs of all ``vectors`` (``vec_id``, ``embedding``), stored in the shared folder.

    Equal vectors are one node that carries the ``copies`` smallest ids, enough
    for searches of fewer than ``copies`` neighbours.  Vectors without a direction
    are left out.  Vectors of different lengths get graphs of their own.
    """
    # the limit on ranks also holds within each task before the shuffle, so copies don't pile up
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = stored(_usable(vectors).withColumn("rank", rank).where(F.col("rank") <= copies)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = 1 + nodes.count() // shard_size
    dealt = nodes.select((F.monotonically_increasing_id() % shards).cast("int").alias("shard"),
                         F.size("vector").alias("dimension"), "vector", "ids")

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        shard, dimension = (part.as_py() for part in key)
        graph = Graph.build(_units(_matrix(rows.column("vector"), dimension)), seed=shard)
        flat = np.hstack(graph.links)
        width = np.cumsum([links.shape[1] for links in graph.links])[graph.levels]
        offsets = np.concatenate([[0], np.cumsum(width)])
        neighbours = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[np.arange(flat.shape[1]) < width[:, None]]))
        return pa.table([rows.column("shard"), pa.array(range(len(flat)), pa.int32()), rows.column("dimension"), rows.column("vector"),
                         rows.column("ids"), pa.array(graph.levels, pa.int32()), neighbours], [f.split()[0] for f in _NODE.split(", ")])

    return stored(dealt.groupBy("shard", "dimension").applyInArrow(build, _NODE), "graphs")


def _load_graph(rows: pa.Table, dimension: int) -> Graph:
    levels = rows.column("level").to_numpy()
    widths = [2 * DEGREE] + [DEGREE] * int(levels.max())
    links = [np.full((len(levels), width), -1, np.int32) for width in widths]
    for node, flat in enumerate(rows.column("neighbours").to_pylist()):
        start = 0
        for level in range(levels[node] + 1):
            links[level][node] = flat[start:start + widths[level]]
            start += widths[level]
    return Graph(_units(_matrix(rows.column("vector"), dimension)), levels, links)


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``k`` nearest found per query.

    ``queries`` has ``vec_id`` and ``embedding``; a vector is never its own
    neighbour.  ``k`` must be below the ``copies`` of the index.  Ties go to smaller
    ids.  Queries without a direction, or without any vector of their length,
    have no rows.  Scores are taken in double precision from the vectors as given.

    A shard is loaded once, then the queries stream past it in batches.
    """
    shards = index.select("shard", "dimension").distinct()
    asked = (_usable(queries).withColumn("dimension", F.size("vector")).join(shards, "dimension")
             .select("shard", F.lit(None).cast("int").alias("node"), "dimension", "vector", F.array("id").alias("ids"),
                     F.lit(None).cast("int").alias("level"), F.lit(None).cast("array<int>").alias("neighbours")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, graph, nodes = None, None, []
        for batch in batches:
            for part in _runs(batch):
                here = (part.column("shard")[0].as_py(), part.column("dimension")[0].as_py())
                if here != key:
                    key, graph, nodes = here, None, []
                if part.column("node")[0].is_valid:
                    nodes.append(part)
                    continue
                if graph is None:
                    table = pa.Table.from_batches(nodes).sort_by("node")
                    graph, members = _load_graph(table, key[1]), table.column("ids").to_pylist()
                    exact = _matrix(table.column("vector"), key[1])
                yield from _answers(graph, exact, members, part, key[1], k)

    found = (index.union(asked).repartition("shard", "dimension").sortWithinPartitions("shard", "dimension", F.col("node").asc_nulls_last())
             .mapInArrow(walk, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` that lie in one shard and hold either nodes or queries."""
    marks = np.stack([batch.column("shard").to_numpy(), batch.column("dimension").to_numpy(),
                      batch.column("node").is_null().to_numpy(zero_copy_only=False)])
    cuts = [0, *(1 + np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0))), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _answers(graph: Graph, exact: np.ndarray, members: list[list[int]], queries: pa.RecordBatch, dimension: int,
             k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest ids of one shard for each query, scored exactly."""
    vectors = _matrix(queries.column("vector"), dimension)
    ids = queries.column("ids").flatten().to_pylist()
    for start in range(0, len(ids), TOGETHER):
        block = vectors[start:start + TOGETHER]
        rows = []
        for query, vector, nodes in zip(ids[start:], block, graph.search(_units(block))):
            nodes = nodes[nodes >= 0][:4 * k]
            near, size = exact[nodes], np.abs(vector).max()
            scores = near @ vector / (np.linalg.norm(near, axis=1) * np.linalg.norm(vector))
            found = sorted((-score, i) for score, node in zip(scores.tolist(), nodes) for i in members[node] if i != query)
            rows += [(query, i, -score) for score, i in found[:k]]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                         ["query_id", "vec_id", "score"])
