"""Applying a Python function to every whole text of a document table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def whole_row(documents: DataFrame) -> Column:
    """All columns of ``documents`` as one struct ``document``, so that no other column can clash with them."""
    return F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document")


def map_texts(documents: DataFrame, describe: Callable[[], Callable[[str], tuple]], fields: str) -> DataFrame:
    """``doc_id`` and the columns ``fields`` that a function finds in each text.

    ``describe`` is called once per task and returns the function, so it can
    load models there.  Null texts count as empty.  Spark hands texts over in
    batches of bounded bytes, each text whole.  Other columns of ``documents``
    are not carried over, so their names cannot clash.
    """
    rows = documents.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = describe()
        for batch in batches:
            found = [function(text or "") for text in batch.column(1).to_pylist()]
            columns = zip(*found) if found else [[]] * (len(arrow) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.types[0])]
                + [pa.array(values, kind) for values, kind in zip(columns, arrow.types[1:])], schema=arrow)

    return rows.mapInArrow(run, schema)
