"""Helpers for Arrow functions over text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20, max_rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about max_bytes of text, or of a list's numbers, in at most max_rows.

    Working arrays are several times the size of the text, so this bounds a task's
    memory whatever the row count of a batch. A longer single text is a slice alone.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        width = values.type.value_type.bit_width // 8 if pa.types.is_list(values.type) else 1
        ends = width * np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = min(start + max_rows, max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column as Python strings, null as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def bounded(frame: DataFrame, max_bytes: int = 4 << 20) -> DataFrame:
    """The frame, with its session set to hand Arrow functions batches of bounded size.

    Spark's own bound is a number of rows, which says little where texts may be long.
    """
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))
    return frame


def keep_where(documents: DataFrame, keep: Callable[[list[str]], np.ndarray], max_bytes: int = 1 << 20) -> DataFrame:
    """The documents whose text passes `keep`, with all their columns.

    `keep` maps texts (null as empty) to one boolean each. Rows are filtered where they
    are read, so nothing is joined or shuffled.
    """

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", max_bytes):
            yield batch.filter(pa.array(keep(texts_of(batch)), pa.bool_()))

    return bounded(documents).mapInArrow(filtered, documents.schema)
