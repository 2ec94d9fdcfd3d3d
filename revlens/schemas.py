"""Explicit schemas of the crawl tables; every read uses one, never inference."""

from pyspark.sql import types as T

CRAWL_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

PLACE_PANELS = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

REVIEW_PAGES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

# Exported place rows are all text, exactly as the crawler wrote them.
PLACE_INFO = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("place_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("review_count", T.StringType()),
    T.StructField("price_level", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("address", T.StringType()),
])

RAW_REVIEWS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("place_no", T.LongType()),
    T.StructField("review_seq", T.IntegerType()),
    T.StructField("star", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("comment", T.StringType()),
])

EVAL_REVIEWS = T.StructType([
    T.StructField("evaluation", T.StringType()),
    T.StructField("label", T.StringType()),
])

TABLES = {
    "crawl_batches": CRAWL_BATCHES,
    "listing_pages": LISTING_PAGES,
    "place_panels": PLACE_PANELS,
    "review_pages": REVIEW_PAGES,
    "place_info": PLACE_INFO,
    "raw_reviews": RAW_REVIEWS,
    "eval_reviews": EVAL_REVIEWS,
}
