"""CSV interchange in the crawler's legacy layouts.

Stages exchange Parquet; CSV is only for the files people and older tools
read.  Quotes are doubled inside quoted fields, white space is kept, and
multi-line fields are allowed, so reads use ``multiLine`` (such files cannot be
split, which is why the pipeline itself uses Parquet).  Writers never replace
an existing folder: write to a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.places import with_sentinels

# Column headers of the crawler's place export, in file order: an unused id,
# then place number, name, rating, review count, price level, category,
# feature and address.
PLACE_HEADERS = ("_id", "餐廳編號", "餐廳名稱", "餐廳星級", "餐廳評論數量", "餐廳價格等級",
                 "餐廳類型", "餐廳特色", "餐廳地址")
PLACE_SOURCE_COLUMNS = ("place_no", "name", "rating", "review_count", "price_level", "category",
                        "feature", "address")

# Headers of the per-place review export and of the corpus file.
REVIEW_HEADERS = ("_id", "sid_comment", "star", "time", "comment")
CORPUS_HEADERS = ("evaluation", "label")

ROWS_PER_FILE = 65536

# Every field is quoted, so that white space, '' and text that looks like a missing value survive.
WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true", "lineSep": "\n", "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "encoding": "UTF-8",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_places_csv(places: DataFrame, path: str, folder_col: str = "batch_name") -> None:
    """Place tables in the legacy layout, missing fields as sentinels, one folder per batch.

    The folder has the batch's name and in it one for its id, as two batches may have the same name.
    """
    filled = with_sentinels(places)
    out = filled.select(F.col(folder_col), "batch_id", F.lit("").alias(PLACE_HEADERS[0]),
                        *[F.col(src).cast("string").alias(dst)
                          for src, dst in zip(PLACE_SOURCE_COLUMNS, PLACE_HEADERS[1:])])
    (out.repartition(folder_col, "batch_id").sortWithinPartitions(folder_col, "batch_id", PLACE_HEADERS[1])
     .write.options(**WRITE_OPTIONS).partitionBy(folder_col, "batch_id").csv(path))


def write_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Cleaned reviews in the legacy layout, each place of each batch in files of its own, sorted by position."""
    out = reviews.select("batch_id", "place_no", F.lit("").alias("_id"), F.col("review_seq").alias("sid_comment"),
                         F.coalesce(F.col("label"), F.lit("")).alias("star"),
                         F.coalesce(F.col("time_text"), F.lit("")).alias("time"),
                         F.col("text").alias("comment"))
    # A place with most of the reviews is written by several tasks, split by
    # ranges of position; each file stays sorted.
    (out.repartition("batch_id", "place_no", F.floor(F.col("sid_comment") / ROWS_PER_FILE))
     .sortWithinPartitions("batch_id", "place_no", "sid_comment")
     .write.options(**WRITE_OPTIONS).partitionBy("batch_id", "place_no").csv(path))


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_reviews_csv`: (batch_id, place_no, sid_comment, star, time, comment).

    A missing or empty star or time is NULL, a missing or empty comment ''.
    """
    schema = "_id string, sid_comment int, star string, time string, comment string, batch_id long, place_no long"
    rows = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return rows.select("batch_id", "place_no", "sid_comment", *[F.nullif(c, F.lit("")).alias(c) for c in ("star", "time")],
                       F.coalesce("comment", F.lit("")).alias("comment"))


def write_corpus_csv(corpus: DataFrame, path: str) -> None:
    """The corpus as ``evaluation,label``, the keyless file that profiling, training and scoring share."""
    corpus.select(F.col("text").alias("evaluation"), "label").write.options(**WRITE_OPTIONS).csv(path)


def read_corpus_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a corpus file as they are: (evaluation, label).  Empty text reads back as ''."""
    rows = spark.read.schema("evaluation string, label string").options(**READ_OPTIONS).csv(path)
    return rows.select(F.coalesce("evaluation", F.lit("")).alias("evaluation"), "label")


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus file: (evaluation, label, copy_no), ``copy_no`` numbering equal rows from 1.

    Empty text reads back as ''.  Equal rows are counted and laid out again in
    blocks, so that no task holds all copies of a text.
    """
    counts = read_corpus_rows(spark, path).groupBy("evaluation", "label").agg(F.count(F.lit(1)).alias("n"))
    start = F.explode(F.sequence(F.lit(1), "n", F.lit(ROWS_PER_FILE))).alias("start")
    last = F.least("n", F.col("start") + (ROWS_PER_FILE - 1))
    return counts.select("evaluation", "label", "n", start).select(
        "evaluation", "label", F.explode(F.sequence("start", last)).alias("copy_no"))
