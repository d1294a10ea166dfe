"""Documents as files of token ids in a compact byte-aligned code.

Ids are replaced by their frequency rank over the whole corpus, so common
tokens take one byte.  Each document stores its ranks as data bytes of one to
four bytes per value, and apart from them control bytes that hold four 2-bit
lengths each.  A reader looks the lengths of a whole control stream up in a
table and gathers the values without a loop over tokens.

The files are Parquet with one row per document (``doc_id``, ``n_tokens``,
``control``, ``data`` and ``start``, the ids before it in its part) in folders
``part=0, 1, ...``.  Parts hold ascending ranges of ``doc_id``, and rows ascend
within a part.  Spark commits the files, so a retried task leaves no torn or
doubled output, and they can lie in any store that Spark writes.  ``ranks``
beside them lists the token id of each rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.storage import stored
from tremora.llm.texts import map_texts
from tremora.llm.wordwise import tokenizer

_PLACES = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS = 1 + (np.arange(256, dtype=np.uint8)[:, None] >> _PLACES & 3)
_ROW = "doc_id long, n_tokens long, control binary, data binary, part int"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ``values``."""
    values = np.ascontiguousarray(values, "<u4")
    spare = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= spare[:, None]]
    quads = np.pad(spare, (0, -len(spare) % 4)).reshape(-1, 4)
    return (quads << _PLACES).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind ``control`` and ``data``."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    values = np.zeros((n, 4), np.uint8)
    values[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return values.view("<u4").ravel()


def token_ids(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) with ``end_id`` after each text."""
    end = np.array([end_id], "<u4").tobytes()

    def encoder():
        encode = tokenizer(tokenizer_path).encode
        return lambda text: (encode(text) + end,)

    return map_texts(documents, encoder, "ids binary")


def rank_tokens(ids: DataFrame) -> DataFrame:
    """``rank`` and ``token_id`` of every id that occurs, most frequent first, ties to smaller ids.

    Every task counts its ids first, so at most one row per task and id is
    shuffled, and the result never outgrows the vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for document in batch.column(0).to_pylist():
                found = np.bincount(np.frombuffer(document, "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token_id", "n"])

    counts = ids.select("ids").mapInArrow(count, "token_id long, n long")
    order = Window.orderBy(F.desc("n"), "token_id")
    return (counts.groupBy("token_id").agg(F.sum("n").alias("n"))
            .select((F.row_number().over(order) - 1).alias("rank"), "token_id"))


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      parts: int | None = None) -> None:
    """Write the token ids of every text of ``documents`` to the new folder ``path``.

    ``parts`` (default: the session's shuffle partitions) is the number of
    ``doc_id`` ranges.  A null text counts as empty, and a null ``doc_id`` comes
    first.  Rows that share a ``doc_id`` are all kept, side by side.  An empty
    table gives empty files.  Other columns are not written.
    """
    parts = parts or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = stored(token_ids(documents.select(F.col("doc_id").cast("long"), "text"), tokenizer_path, end_id),
                 "token-ids")
    rank_tokens(ids).coalesce(1).write.parquet(f"{path}/ranks")
    token_of = _vocabulary(ids.sparkSession, path)
    rank_of = np.zeros(token_of.max(initial=0) + 1, "<u4")
    rank_of[token_of] = np.arange(len(token_of))
    cuts = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)])).first()[0]
    bounds = np.array((cuts or [])[:-1], np.int64)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [(len(x) // 4, *pack(rank_of[np.frombuffer(x, "<u4")])) for x in batch.column(1).to_pylist()]
            doc_id = batch.column(0)
            part = np.searchsorted(bounds, pc.fill_null(doc_id, np.iinfo(np.int64).min).to_numpy())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*coded), (pa.int64(), pa.binary(), pa.binary()))]
            if coded:
                yield pa.RecordBatch.from_arrays([doc_id, *columns, pa.array(part, pa.int32())],
                                                 ["doc_id", "n_tokens", "control", "data", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            n = batch.column(1).to_numpy()
            yield batch.append_column("start", pa.array(before + np.cumsum(n) - n))
            before += int(n.sum())

    (ids.mapInArrow(code, _ROW).repartitionById(parts, "part").sortWithinPartitions("doc_id")
     .mapInArrow(place, f"{_ROW}, start long")
     .write.partitionBy("part").option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from the files at ``path``.

    ``ids`` are little-endian unsigned 32-bit.
    """
    token_of = _vocabulary(spark, path)
    documents = spark.read.schema(f"{_ROW}, start long").parquet(f"{path}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("control", "data", "n_tokens")))
            ids = [token_of[unpack(*row)].tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "part", "start", "n_tokens")),
                                              pa.array(ids, pa.binary())], ["doc_id", "part", "start", "n_tokens", "ids"])

    sizes = documents.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return (documents.mapInArrow(decode, "doc_id long, part int, start long, n_tokens long, ids binary")
            .join(F.broadcast(before), "part")  # one row per part
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def _vocabulary(spark: SparkSession, path: str) -> np.ndarray:
    """Token id of each rank; at most one row per vocabulary entry is read."""
    rows = spark.read.schema("rank int, token_id long").parquet(f"{path}/ranks").orderBy("rank").collect()
    return np.array([row.token_id for row in rows], "<u4")
