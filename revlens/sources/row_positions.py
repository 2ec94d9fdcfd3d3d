"""Read chosen rows of a stored table where they lie.

Pages are large, so jobs first find out from the small columns which rows they
need and note each one's file and row number.  The table's files are then read a
chunk at a time, and the rows of a chunk are picked by a broadcast list of
positions whose length the chunk bounds.  No page is shuffled to be chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stored files taken up together.
CHUNK_BYTES = 256 * 1024 ** 3
# Each chosen row counts as this many bytes at least, so a chunk has two million of them at most.
BYTES_PER_ROW = 128 * 1024


def position() -> Column:
    """Where a row of a Parquet table lies, as a struct of file, size (of the file) and row."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                    F.col("_metadata.row_index").alias("row"))


def file_chunks(files: list[tuple[str, int]], chunk_bytes: int) -> list[list[str]]:
    """Group (path, size) files, in order of path, into chunks of up to ``chunk_bytes``, one file at least."""
    chunks, room = [], 0
    for path, size in sorted(files):
        if not chunks or size > room:
            chunks.append([])
            room = chunk_bytes
        chunks[-1].append(path)
        room -= size
    return chunks


def chosen_rows(spark: SparkSession, schema: StructType, chosen: DataFrame,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[DataFrame]:
    """The stored rows that ``chosen`` lists, with its further columns, a chunk of files at a time.

    ``chosen`` is a materialised table of ``file``, ``size`` and ``row``, as
    given by :func:`position`, and columns that ``schema`` lacks.
    """
    sizes = chosen.groupBy("file").agg(F.greatest(F.max("size"), F.count(F.lit(1)) * BYTES_PER_ROW))
    for files in file_chunks([tuple(r) for r in sizes.collect()], chunk_bytes):
        here = chosen.filter(F.col("file").isin(files)).withColumn("_file", F.xxhash64("file")).drop("file", "size")
        stored = spark.read.schema(schema).parquet(*files).select(
            "*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("row"))
        yield stored.join(F.broadcast(here), ["_file", "row"]).drop("_file", "row")
