"""Stored HTML pages as files: one file per place, in a folder for each batch."""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatch

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Saved review pages are named by the place they show, e.g. '123.html'.
PAGE_FILE_GLOB = "*.html"
PLACE_IN_FILE_NAME = r"(-?[0-9]+)[^/]*$"
BATCH_FOLDER = "batch_id="
NO_BATCH = "none"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or a URI, and the folder's path there."""
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modificationTime, content) of empty page files, which Spark's file readers pass over.

    The workers list one subfolder of ``folder`` at a time.
    """
    system, root = _open(folder)
    inside = [f.path for f in system.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, _ = _open(folder)
        for pdf in batches:
            for parent in pdf["folder"]:
                found = [f for f in target.get_file_info(fs.FileSelector(parent))
                         if f.type == fs.FileType.File and f.size == 0 and fnmatch(f.base_name, PAGE_FILE_GLOB)]
                if found:
                    yield pd.DataFrame({"path": [f.path for f in found], "content": b"",
                                        "modificationTime": [pd.Timestamp(f.mtime_ns, tz="UTC").floor("us") for f in found]})

    return spark.createDataFrame([(f,) for f in [root, *inside]], "folder string").mapInPandas(
        find, "path string, modificationTime timestamp, content binary")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(batch_id, place_id, fetched_at, html): one row per saved page file in ``folder`` or a subfolder of it.

    The place is the first number in the file's name, the batch that of its
    subfolder, NULL without one, and ``fetched_at`` the file's modification time.
    The file's bytes are taken as UTF-8, unchanged; an empty file is a page ''.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", PAGE_FILE_GLOB).load(folder).select("path", "modificationTime", "content")
             .union(_empty_files(spark, folder)))
    return files.select(
        F.regexp_extract("path", f"/{BATCH_FOLDER}(-?[0-9]+)/[^/]*$", 1).try_cast("bigint").alias("batch_id"),
        F.regexp_extract("path", PLACE_IN_FILE_NAME, 1).try_cast("bigint").alias("place_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.col("content").cast("string").alias("html"))


def write_pages(pages: DataFrame, folder: str) -> int:
    """Save each place's page of ``pages`` (batch_id, place_id, html) as a file of exactly its text.

    Files are written by the workers, so ``folder`` must be shared by them, on
    a file system that pyarrow knows.  A place's earlier file is overwritten.
    ``pages`` holds each place once.  Returns the number of files.
    """
    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, root = _open(folder)
        made = set()
        for pdf in batches:
            for batch, place, html in zip(pdf["batch"], pdf["place_id"], pdf["html"]):
                parent = f"{root}/{BATCH_FOLDER}{batch}"
                if parent not in made:
                    target.create_dir(parent, recursive=True)
                    made.add(parent)
                with target.open_output_stream(f"{parent}/{place}.html") as out:
                    out.write((html or "").encode())
            yield pd.DataFrame({"n": [len(pdf)]})

    batch = F.coalesce(F.col("batch_id").cast("string"), F.lit(NO_BATCH))
    return (pages.select(batch.alias("batch"), F.col("place_id").cast("string").alias("place_id"), "html")
            .mapInPandas(save, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
