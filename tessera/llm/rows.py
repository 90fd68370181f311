"""Applying a Python function to every text of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts turned into Python strings at a time, by number and by bytes; bounds a task's memory.
ROWS_AT_ONCE, BYTES_AT_ONCE = 512, 1 << 20


def row_slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows that stay within both bounds; a larger row comes alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        length = min(end - start, ROWS_AT_ONCE)
        yield start, length
        start += length


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of (id, text) batches, a few hundred at a time; a null text is empty."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        for start, length in row_slices(sizes):
            part = batch.slice(start, length)
            yield part.column(0), [text or "" for text in part.column(1).to_pylist()]


def output_schema(docs: DataFrame, id_col: str, fields: str) -> StructType:
    """The id column as it is in ``docs``, then ``fields`` (a DDL string)."""
    schema = StructType([docs.schema[id_col]])
    for field in StructType.fromDDL(fields):
        schema = schema.add(field)
    return schema


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: str,
              make: Callable[[], Callable[[str], tuple]]) -> DataFrame:
    """One row per document: its id and what a function returns for its whole text.

    ``make`` is called once per task and returns that function. Rows stay in their
    partitions, so nothing is shuffled and one task holds a few hundred texts at a time.
    """
    schema = output_schema(docs, id_col, fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = make()
        for ids, texts in text_chunks(batches):
            columns = zip(*map(describe, texts))
            yield pa.RecordBatch.from_arrays(
                [ids.cast(arrow.types[0]), *map(pa.array, columns, arrow.types[1:])], schema=arrow)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
