"""Helpers shared by the text operators: tokenizer files and text batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice stay near ``max_bytes`` (one row at least)."""
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def row_keys() -> Iterator[int]:
    """Numbers for the rows of one task, distinct across the tasks of a stage and the same when a task is repeated."""
    key = TaskContext.get().partitionId() << 40
    while True:
        yield key
        key += 1
