"""Jobs over place rows: exported place import, batch names, cross-batch linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import places as P
from revlens.plans.sql_fragments import SENTINELS_CTE
from revlens.session import fresh_dir
from revlens.sources.tables import read_table

IMPORT_PLACE_INFO_SQL = f"""
WITH {SENTINELS_CTE},
rows AS (SELECT DISTINCT * FROM place_info),
nulled AS (
  SELECT batch_id, place_no,
    CASE WHEN name NOT IN (FROM sentinels) THEN name END AS name,
    CASE WHEN rating NOT IN (FROM sentinels) THEN rating END AS rating,
    CASE WHEN review_count NOT IN (FROM sentinels) THEN review_count END AS review_count,
    CASE WHEN price_level NOT IN (FROM sentinels) THEN price_level END AS price_level,
    CASE WHEN category NOT IN (FROM sentinels) THEN category END AS category,
    CASE WHEN feature NOT IN (FROM sentinels) THEN feature END AS feature,
    CASE WHEN address NOT IN (FROM sentinels) THEN address END AS address
  FROM rows
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(rating), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
         AND TRY_CAST(trim(rating) AS DOUBLE) BETWEEN 0 AND 5
         THEN TRY_CAST(trim(rating) AS DECIMAL(2,1)) END AS rating_v,
    replace(replace(replace(review_count, ' 則 Google 評論', ''), ' 則評論', ''), ',', '') AS count_t
  FROM nulled
)
SELECT batch_id, place_no, name, rating_v AS rating,
  CASE WHEN regexp_matches(count_t, '^[0-9]+$') THEN TRY_CAST(count_t AS BIGINT) END AS review_count,
  price_level, category, feature, address,
  (rating IS NOT NULL AND rating_v IS NULL)
   OR (review_count IS NOT NULL AND NOT coalesce(regexp_matches(count_t, '^[0-9]+$'), false)) AS bad
FROM parsed
"""

BATCH_NAMES_SQL = """
WITH csv AS (SELECT batch_id, count(DISTINCT place_no) AS n FROM place_info GROUP BY batch_id),
html AS (SELECT batch_id, count(*) AS n FROM place_panels GROUP BY batch_id)
SELECT b.batch_id, coalesce(csv.n, html.n, 0) AS n_places,
  'food_comments_X' || coalesce(csv.n, html.n, 0) || '_' || year(started_at) || '_' || month(started_at)
    || '_' || day(started_at) || '_' || hour(started_at) || '_' || minute(started_at) AS batch_name
FROM crawl_batches b LEFT JOIN csv ON b.batch_id = csv.batch_id LEFT JOIN html ON b.batch_id = html.batch_id
"""

# Folder name of a batch: prefix, place count, then year, month, day, hour and
# minute of the crawl start, numbers without zero padding.
BATCH_NAME_PREFIX = "food_comments_X"


def batch_name(n_places: F.Column, started_at: F.Column) -> F.Column:
    return F.concat(F.lit(BATCH_NAME_PREFIX), n_places.cast("string"), F.lit("_"),
                    F.date_format(started_at, "y_M_d_H_m"))


def batch_name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, n_places, batch_name) of every crawl batch."""
    batches = read_table(spark, data_dir, "crawl_batches")
    csv = read_table(spark, data_dir, "place_info").groupBy("batch_id") \
        .agg(F.count_distinct("place_no").alias("n_csv"))
    html = read_table(spark, data_dir, "place_panels").groupBy("batch_id") \
        .agg(F.count(F.lit(1)).alias("n_html"))
    n = F.coalesce("n_csv", "n_html", F.lit(0)).cast("long")
    return (batches.join(csv, "batch_id", "left").join(html, "batch_id", "left")
            .select("batch_id", n.alias("n_places"), batch_name(n, F.col("started_at")).alias("batch_name")))


def batch_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder name of each crawl batch."""
    return batch_name_table(spark, data_dir)


def import_place_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the exported place rows and quarantine those whose rating or count will not parse."""
    typed = P.import_place_info(read_table(spark, data_dir, "place_info"))
    out_dir = fresh_dir(spark, "import-place-info")
    typed.write.parquet(f"{out_dir}/places")
    result = spark.read.parquet(f"{out_dir}/places")
    result.filter("bad").write.parquet(f"{out_dir}/quarantine")
    return result


def link_places_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of exported place rows sharing a normalised name or address."""
    return P.link_places(read_table(spark, data_dir, "place_info"))
