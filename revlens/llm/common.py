"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revlens.sources.tables import materialise, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``pages``, ``labels``) with the schema it is stored with."""
    return spark.read.parquet(table_path(data_dir, name))


def text_bytes(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; NULL becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def blocks(texts: list[bytes], max_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of ``texts`` holding about ``max_bytes`` each, so that work arrays stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_bytes:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that turns nested columns into Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
