"""Jobs that exchange reviews, the corpus and pages as plain files, and read back what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ranking import hash_boundary
from revlens.plans.exports import cleaned_export_reviews, export_corpus
from revlens.plans.reports import combined_corpus
from revlens.plans.sql_fragments import CLEANED_REVIEWS_CTE, CORPUS_CTE
from revlens.schemas import REVIEW_PAGES
from revlens.session import fresh_dir, work_root
from revlens.sources.csv_io import read_corpus_csv, read_corpus_rows, read_reviews_csv, write_corpus_csv, write_reviews_csv
from revlens.sources.pages_io import read_pages, write_pages
from revlens.sources.row_positions import chosen_rows, position
from revlens.sources.tables import read_table
from revlens.sources.versions import VersionedFolder

EXPORT_PLACE_REVIEWS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT batch_id, place_no, review_seq AS sid_comment, label AS star, nullif(time_text, '') AS time, text AS comment
FROM cleaned"""

CORPUS_CSV_ROUNDTRIP_SQL = f"""WITH {CORPUS_CTE}
SELECT text AS evaluation, label, row_number() OVER (PARTITION BY text, label) AS copy_no FROM corpus"""

SHUFFLE_SEED = 42

ARCHIVE_REVIEW_PAGES_SQL = """
WITH latest AS (SELECT place_id, max_by(html, fetched_at) AS html FROM review_pages GROUP BY place_id)
SELECT p.batch_id, l.place_id, l.html FROM latest l LEFT JOIN place_panels p ON l.place_id = p.place_id"""


def export_place_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each place's cleaned reviews as CSV for single-place analysis, and return the rows read back.

    A further run into ``out_dir`` replaces all files that readers see.
    """
    output = VersionedFolder(spark, out_dir or fresh_dir(spark, "place-reviews-csv"))
    version = output.new()
    write_reviews_csv(cleaned_export_reviews(spark, data_dir), version)
    return read_reviews_csv(spark, output.publish(version))


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the balanced corpus as the keyless CSV that other tools read, and return the rows read back.

    A further run into ``out_dir`` replaces the corpus that readers see.
    """
    output = VersionedFolder(spark, out_dir or fresh_dir(spark, "corpus-csv"))
    version = output.new()
    write_corpus_csv(export_corpus(spark, data_dir), version)
    return read_corpus_csv(spark, output.publish(version))


def training_and_test_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus of all batches as a training and a test file that share no text; return the rows read back.

    Texts go to the test set in the order of a seeded hash until their rows make
    up a tenth of the corpus.  The rows of each file are shuffled.  A further run
    into ``out_dir`` replaces both files for their readers.
    """
    work_root(spark)
    corpus = combined_corpus(spark, data_dir).checkpoint()
    text_hash = F.xxhash64(F.lit(SHUFFLE_SEED), "text")
    last = hash_boundary(corpus, text_hash, -(-corpus.count() // 10))
    in_test = F.lit(False) if last is None else text_hash <= last
    output = VersionedFolder(spark, out_dir or fresh_dir(spark, "training-and-test-csv"))
    version = output.new()
    for split, wanted in (("train", ~in_test), ("test", in_test)):
        shuffled = corpus.filter(wanted).orderBy(F.xxhash64(F.lit(SHUFFLE_SEED), *corpus.columns))
        write_corpus_csv(shuffled, f"{version}/{split}")
    output.publish(version)
    parts = [read_corpus_rows(spark, f"{version}/{split}").select(F.lit(split).alias("split"), "evaluation", "label")
             for split in ("train", "test")]
    return parts[0].unionByName(parts[1])


def archive_review_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the latest review page of each place as a file in its batch's folder; return the archive as a table.

    Places without a panel are archived apart, with no batch.  The latest pages
    are found by key and position and then read where they lie.
    """
    folder = out_dir or fresh_dir(spark, "page-archive")
    latest = read_table(spark, data_dir, "review_pages").select("place_id", "fetched_at", position().alias("at")).groupBy(
        "place_id").agg(F.max_by("at", F.struct("fetched_at", "at")).alias("at"))
    batches = read_table(spark, data_dir, "place_panels").select("place_id", "batch_id")
    path = fresh_dir(spark, "latest-pages")
    latest.join(batches, "place_id", "left").select("batch_id", "at.*").write.parquet(path)
    for pages in chosen_rows(spark, REVIEW_PAGES, spark.read.parquet(path)):
        write_pages(pages, folder)
    return read_pages(spark, folder).select("batch_id", "place_id", "html")
