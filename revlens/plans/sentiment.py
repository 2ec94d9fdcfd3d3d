"""Which words go with praise and which with complaints, and which places are praised for a word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.parse import SENTINELS
from revlens.functions.text import tokenize
from revlens.operators.ranking import rank_within_groups
from revlens.operators.reviews import EXPORT_PLACE, keep_polar
from revlens.plans.corpus import TFIDF_KEYWORDS_SQL, tfidf_keywords
from revlens.plans.exports import cleaned_export_reviews
from revlens.plans.sql_fragments import CLEANED_REVIEWS_CTE, sql_tokens
from revlens.session import work_root
from revlens.sources.tables import read_table

TOKEN_SENTIMENT_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
polar AS (SELECT label, list_distinct({sql_tokens('text')}) AS tokens FROM cleaned WHERE label IN ('pos', 'neg')),
total AS (SELECT count(*) FILTER (label = 'pos') AS pos, count(*) FILTER (label = 'neg') AS neg FROM polar),
counts AS (
  SELECT token, count(*) FILTER (label = 'pos') AS n_pos, count(*) FILTER (label = 'neg') AS n_neg
  FROM (SELECT label, unnest(tokens) AS token FROM polar) GROUP BY token
),
shares AS (
  SELECT token, n_pos, n_neg, CASE WHEN pos > 0 THEN n_pos / pos ELSE 0 END AS p,
         CASE WHEN neg > 0 THEN n_neg / neg ELSE 0 END AS q
  FROM counts, total
)
SELECT token, n_pos, n_neg, p / (p + q) AS lean FROM shares"""

KEYWORD_LEADERBOARD_SQL = f"""WITH {CLEANED_REVIEWS_CTE},
keywords AS (SELECT token AS keyword FROM ({TFIDF_KEYWORDS_SQL})),
mentions AS (
  SELECT batch_id, place_no, label, unnest(list_distinct({sql_tokens('text')})) AS keyword
  FROM cleaned WHERE label IN ('pos', 'neg')
),
counts AS (
  SELECT keyword, batch_id, place_no, count(*) FILTER (label = 'pos') AS n_pos,
         count(*) FILTER (label = 'neg') AS n_neg, (n_pos + 1) / (n_pos + n_neg + 2) AS share
  FROM mentions JOIN keywords USING (keyword) GROUP BY keyword, batch_id, place_no
),
names AS (
  SELECT batch_id, place_no, min(name) AS name FROM place_info WHERE name <> '{SENTINELS['name']}'
  GROUP BY batch_id, place_no
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY share DESC, n_pos + n_neg DESC, batch_id, place_no)
                     AS INTEGER) AS rank,
       batch_id, place_no, name, n_pos, n_neg, share
FROM counts LEFT JOIN names USING (batch_id, place_no)"""


def _label_counts() -> list[F.Column]:
    return [F.count_if(F.col("label") == label).alias(f"n_{label}") for label in ("pos", "neg")]


def token_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of the positive and negative reviews, with the reviews of each that hold it, and its ``lean``.

    ``lean`` is 1 for a token only found in praise, 0 for one only found in
    complaints, and 0.5 for one as common in both, however many reviews each has.
    """
    work_root(spark)
    reviews = keep_polar(cleaned_export_reviews(spark, data_dir))
    # A NULL beside the tokens of each review counts the reviews themselves.
    tokens = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(tokenize("text")))
    counts = reviews.select("label", F.explode(tokens).alias("token")).groupBy("token").agg(*_label_counts()).checkpoint()
    total = counts.filter("token IS NULL").first()
    p, q = [F.col(c) / F.lit(float(total[c] if total and total[c] else 1)) for c in ("n_pos", "n_neg")]
    return counts.filter("token IS NOT NULL").select("token", "n_pos", "n_neg", (p / (p + q)).alias("lean"))


def keyword_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the corpus's 100 keywords, all places ranked by how well reviews that mention it speak of them."""
    reviews = keep_polar(cleaned_export_reviews(spark, data_dir))
    # 100 keywords, whatever the size of the corpus.
    keywords = F.broadcast(tfidf_keywords(spark, data_dir).select(F.col("token").alias("keyword")))
    counts = (reviews.select(*EXPORT_PLACE, "label", F.explode(F.array_distinct(tokenize("text"))).alias("keyword"))
              .join(keywords, "keyword").groupBy("keyword", *EXPORT_PLACE).agg(*_label_counts())
              .withColumn("total", F.col("n_pos") + F.col("n_neg"))
              .withColumn("share", (F.col("n_pos") + 1) / (F.col("total") + 2)))
    ranked = rank_within_groups(counts, ["keyword"], [F.col("share").desc(), F.col("total").desc(), *map(F.col, EXPORT_PLACE)],
                                "rank")
    names = (read_table(spark, data_dir, "place_info").filter(F.col("name") != SENTINELS["name"])
             .groupBy(*EXPORT_PLACE).agg(F.min("name").alias("name")))
    return ranked.join(names, list(EXPORT_PLACE), "left").select(
        "keyword", F.col("rank").cast("int"), *EXPORT_PLACE, "name", "n_pos", "n_neg", "share")
