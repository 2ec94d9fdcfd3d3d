"""Jobs that keep a stored reviews table from review page snapshots: merges and resumable extraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import REVIEW_PAGES
from revlens.session import fresh_dir
from revlens.sources.review_store import SnapshotTable
from revlens.sources.row_positions import CHUNK_BYTES, chosen_rows, position
from revlens.sources.tables import read_table
from revlens.streaming.jobs import merge_page_batch

CLEANED_COLUMNS = ("place_id", "review_seq", "stars", "label", "time_text", "text")


def upsert_place_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the snapshots of ``data_dir`` into the reviews table under ``out_dir`` and return the table.

    Call it for each delivery of pages, in any order: the newest snapshot of a
    place wins, and a delivery merged before changes nothing.
    """
    table = SnapshotTable(spark, f"{out_dir or fresh_dir(spark, 'upsert-place-reviews')}/reviews")
    merge_page_batch(table, read_table(spark, data_dir, "review_pages"))
    return table.read()


def extract_resumable(spark: SparkSession, pages: DataFrame, out_dir: str, chunk_bytes: int = CHUNK_BYTES,
                      stop_after: int | None = None) -> bool:
    """Extract, clean and merge the snapshots that are newer than those done, a chunk of page files at a time.

    The stored reviews table is the record of what is done: it lists a snapshot
    once its rows are written; a stop repeats one chunk's work at most.  Of every place only the newest snapshot is
    parsed, so each page file is read for its pages once over any number of
    stops, and files without news are not read.  ``pages`` is read from
    Parquet files; their paths are what reaches the Spark driver.  With
    ``stop_after`` the run stops after that many chunks, as an interrupted run
    would.  Returns whether every snapshot is done.
    """
    table = SnapshotTable(spark, f"{out_dir}/reviews")
    stored = pages.select("place_id", "fetched_at", position().alias("at"))
    # Copies of a snapshot may lie in several files; one of them is enough.
    pending = (stored.join(table.newer(stored), ["place_id", "fetched_at"], "left_semi")
               .groupBy("place_id", "fetched_at").agg(F.min("at").alias("at")).select("at.*"))
    path = f"{out_dir}/pending/{uuid.uuid4().hex}"
    pending.write.parquet(path)
    pending = spark.read.schema(pending.schema).parquet(path)
    for n, chunk in enumerate(chosen_rows(spark, REVIEW_PAGES, pending, chunk_bytes)):
        if stop_after is not None and n >= stop_after:
            return False
        merge_page_batch(table, chunk)
    return True


def resume_review_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             chunk_bytes: int = CHUNK_BYTES, stop_after: int | None = None) -> DataFrame:
    """Run (or resume) review extraction into ``out_dir`` and return the cleaned reviews."""
    out_dir = out_dir or fresh_dir(spark, "resume-review-extraction")
    extract_resumable(spark, read_table(spark, data_dir, "review_pages"), out_dir, chunk_bytes, stop_after)
    return SnapshotTable(spark, f"{out_dir}/reviews").read().select(*CLEANED_COLUMNS)
