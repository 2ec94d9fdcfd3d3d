"""Jobs over the CSV batches: cleaning, balancing, yields and validation of raw review exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import TRANSLATION_MARKER
from revlens.operators import reviews as R
from revlens.plans.sql_fragments import CLEANED_REVIEWS_CTE, CORPUS_CTE, PLACEHOLDER_SQL
from revlens.session import fresh_dir, work_root
from revlens.sources.tables import read_table
from revlens.sources.versions import VersionedFolder

CLEANED_REVIEWS_SQL = f"WITH {CLEANED_REVIEWS_CTE} SELECT * FROM cleaned"
BALANCED_CORPUS_SQL = f"WITH {CORPUS_CTE} SELECT * FROM corpus"
LABEL_COUNTS_SQL = f"WITH {CORPUS_CTE} SELECT label, count(*) AS n FROM corpus GROUP BY label"

REVIEW_YIELD_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_reviews),
agg AS (
  SELECT batch_id, place_no,
         count(*) FILTER (WHERE comment IS NOT NULL AND comment <> '') AS n_effective,
         count(*) FILTER (WHERE comment IS NULL OR comment = '') AS n_empty,
         count(*) FILTER (WHERE comment IS NOT NULL AND comment <> '' AND star IN ('4', '5')) AS n_pos,
         count(*) FILTER (WHERE comment IS NOT NULL AND comment <> '' AND star IN ('1', '2')) AS n_neg
  FROM r GROUP BY batch_id, place_no
)
SELECT p.batch_id, p.place_no, coalesce(n_effective, 0) AS n_effective, coalesce(n_empty, 0) AS n_empty,
       coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg
FROM (SELECT DISTINCT batch_id, place_no FROM place_info) p
LEFT JOIN agg ON p.batch_id = agg.batch_id AND p.place_no = agg.place_no
"""

TRANSLATED_REVIEW_SHARE_SQL = f"""
WITH kept AS (
  SELECT DISTINCT * FROM raw_reviews
  WHERE comment IS NOT NULL AND comment <> '' AND NOT {PLACEHOLDER_SQL}
)
SELECT batch_id, place_no, count(*) AS n_reviews,
       count(*) FILTER (WHERE strpos(comment, '{TRANSLATION_MARKER}') > 0) AS n_translated,
       (count(*) FILTER (WHERE strpos(comment, '{TRANSLATION_MARKER}') > 0)) / count(*) AS share
FROM kept GROUP BY batch_id, place_no
"""

VALIDATE_RAW_REVIEWS_SQL = f"""
WITH occ AS (
  SELECT batch_id, place_no, review_seq, star, time_text, comment, count(*) AS n
  FROM raw_reviews GROUP BY ALL
),
flag AS (
  SELECT o.*, (p.batch_id IS NULL) AS no_place FROM occ o
  LEFT JOIN (SELECT DISTINCT batch_id, place_no FROM place_info) p
    ON o.batch_id = p.batch_id AND o.place_no = p.place_no
)
SELECT batch_id, place_no, review_seq, 'repeat' AS reason, n - 1 AS n FROM flag WHERE n > 1
UNION ALL
SELECT batch_id, place_no, review_seq, 'bad_star', n FROM flag
  WHERE star IS NULL OR NOT regexp_matches(star, '^[1-5]$')
UNION ALL
SELECT batch_id, place_no, review_seq, 'null_comment', n FROM flag WHERE comment IS NULL
UNION ALL
SELECT batch_id, place_no, review_seq, 'empty_comment', n FROM flag WHERE comment = ''
UNION ALL
SELECT batch_id, place_no, review_seq, 'placeholder', n FROM flag WHERE {PLACEHOLDER_SQL}
UNION ALL
SELECT batch_id, place_no, review_seq, 'no_place', n FROM flag WHERE no_place
"""


def cleaned_export_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable exported review, cleaned and labelled, three-star and star-less included."""
    return R.clean_exported_reviews(read_table(spark, data_dir, "raw_reviews"))


def export_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced labelled corpus of the CSV batches.

    Balancing reads the cleaned rows three times (kept minority rows, majority
    rows, and their per-range counts), so the cleaned rows are checkpointed
    once instead of deduplicating the raw table three times.
    """
    work_root(spark)
    return R.balance_corpus(cleaned_export_reviews(spark, data_dir).checkpoint())


def write_cleaned_reviews(cleaned: DataFrame, path: str) -> None:
    """One file set per place, each file sorted by ``review_seq``."""
    (cleaned.repartition("batch_id", "place_no", F.floor(F.col("review_seq") / 65536))
     .sortWithinPartitions("batch_id", "place_no", "review_seq")
     .write.partitionBy("batch_id", "place_no").parquet(path))


def preprocess_exports(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """The preprocessing job for CSV batches.

    Writes the cleaned reviews of every place (three-star included), the
    balanced corpus built from them, and its rows per label.  A further run into
    ``out_dir`` replaces all that its readers see.  Returns the paths.
    """
    output = VersionedFolder(spark, out_dir)
    version = output.new()
    paths = {k: f"{version}/{k}" for k in ("cleaned_reviews", "corpus", "label_counts")}
    # The cleaned rows feed the per-place files and the balancing; one checkpoint
    # serves both, so the per-place folders are never listed back.
    work_root(spark)
    cleaned = R.clean_exported_reviews(raw).checkpoint()
    write_cleaned_reviews(cleaned, paths["cleaned_reviews"])
    R.balance_corpus(cleaned).write.parquet(paths["corpus"])
    R.label_counts(spark.read.parquet(paths["corpus"])).write.parquet(paths["label_counts"])
    output.publish(version)
    return paths


def clean_label_balance_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the CSV-batch preprocessing job and return the corpus it wrote."""
    paths = preprocess_exports(spark, read_table(spark, data_dir, "raw_reviews"),
                               out_dir or fresh_dir(spark, "preprocess-exports"))
    return spark.read.parquet(paths["corpus"]).select(*R.CORPUS_EXPORT_COLUMNS)


def cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unbalanced cleaned reviews of the CSV batches, one file set per place ordered by
    ``review_seq``, and return them."""
    path = f"{fresh_dir(spark, 'cleaned-reviews')}/cleaned_reviews"
    cleaned = cleaned_export_reviews(spark, data_dir).checkpoint()
    write_cleaned_reviews(cleaned, path)
    return cleaned.select(*R.CLEANED_EXPORT_COLUMNS)


def balanced_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polar reviews with positives thinned to every tenth per place."""
    return export_corpus(spark, data_dir)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label of the balanced corpus."""
    return R.balanced_label_counts(read_table(spark, data_dir, "raw_reviews"))


def review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective, empty, positive and negative reviews per exported place."""
    return R.review_yield(read_table(spark, data_dir, "raw_reviews"), read_table(spark, data_dir, "place_info"))


def translated_review_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of machine-translated reviews per exported place."""
    return R.translated_share(read_table(spark, data_dir, "raw_reviews"), TRANSLATION_MARKER)


def validate_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable raw rows and report every reason with its occurrence count."""
    raw = read_table(spark, data_dir, "raw_reviews")
    places = read_table(spark, data_dir, "place_info")
    out_dir = fresh_dir(spark, "validate-raw-reviews")
    work_root(spark)
    # One aggregation of the raw rows feeds the quarantine and the reasons.
    occurrences = R.row_occurrences(raw, places).checkpoint()
    clean, quarantined = R.split_valid_rows(occurrences, raw.columns)
    clean.write.parquet(f"{out_dir}/clean")
    quarantined.write.parquet(f"{out_dir}/quarantine")
    R.validate_raw_reviews(occurrences).write.parquet(f"{out_dir}/reasons")
    reasons = spark.read.parquet(f"{out_dir}/reasons")
    reasons.groupBy("reason").agg(F.sum("n").alias("n")).write.parquet(f"{out_dir}/reason_counts")
    return reasons
