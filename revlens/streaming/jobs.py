"""Streaming jobs over stored review pages and raw review exports.

Each job reads its table as a file stream, in file order, keeps its progress and state in a checkpoint folder so a restart
neither loses nor repeats input, and writes its result to a table updated per
micro-batch.  The functions here run the stream until the input is used up
(``availableNow``) and return the result table.

State is kept in the RocksDB state store when the session names none, so
deduplication state can grow past executor memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import is_placeholder, label_stars, parse_star_text
from revlens.operators import reviews as R
from revlens.schemas import RAW_REVIEWS, REVIEW_PAGES
from revlens.session import fresh_dir
from revlens.sources.review_store import SnapshotTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` in ``data_dir`` as a stream, whether it is one file or a folder of files
    that arrive over time; a micro-batch takes all new files unless ``files_per_trigger`` is set.

    The path is a pattern that only ``<name>.parquet`` matches, because a plain
    path of a single file cannot be streamed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def page_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, "review_pages", REVIEW_PAGES, files_per_trigger)


def merge_page_batch(table: SnapshotTable, pages: DataFrame) -> None:
    """Extract and clean the reviews of a batch of snapshots and merge them into ``table``."""
    snapshots = pages.select("place_id", "fetched_at").distinct()
    rows = R.clean_page_reviews(R.extract_reviews(pages))
    table.merge(rows, snapshots)


def stream_review_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Keep a cleaned reviews table current from review pages read as a stream.

    Every micro-batch merges its snapshots into the stored table; a snapshot
    older than the stored one of its place changes nothing, however late it
    arrives, and replaying a micro-batch after a restart changes nothing.
    """
    out_dir = out_dir or fresh_dir(spark, "stream-review-snapshots")
    table = SnapshotTable(spark, f"{out_dir}/reviews")
    query = (page_stream(spark, data_dir, files_per_trigger).writeStream
             .foreachBatch(lambda batch, _id: merge_page_batch(table, batch))
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()


def _run_complete(spark: SparkSession, result: DataFrame, out_dir: str) -> DataFrame:
    """Run a streaming aggregate in complete mode and return its newest complete result.

    Each micro-batch appends its whole result under ``result/batch=<id>/attempt=<uuid>``;
    nothing is rewritten, and a replayed micro-batch adds an equal attempt.  Readers take
    the newest micro-batch and one of its attempts.
    """
    path = f"{out_dir}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{path}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")

    query = (result.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    layout = T.StructType([*result.schema.fields, T.StructField("batch", T.StringType()),
                           T.StructField("attempt", T.StringType())])
    stored = spark.read.schema(layout).parquet(path)
    newest = stored.select("batch", "attempt").distinct().orderBy(F.col("batch").desc(), "attempt").first()
    if newest is None:
        return spark.createDataFrame([], result.schema)
    return stored.filter((F.col("batch") == newest["batch"]) & (F.col("attempt") == newest["attempt"])) \
        .drop("batch", "attempt")


def stream_snapshot_counts_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Snapshots and review blocks fetched per day, every late row counted, copies once."""
    _use_disk_state(spark)
    out_dir = out_dir or fresh_dir(spark, "stream-snapshot-counts")
    # Copies are removed after the pages are parsed, so that page HTML never crosses a shuffle.
    blocks = R.count_blocks(page_stream(spark, data_dir, files_per_trigger)).dropDuplicates(["place_id", "fetched_at"])
    daily = blocks.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.sum("n_blocks").cast("long").alias("n_blocks"))
    return _run_complete(spark, daily, out_dir).select("day", "n_snapshots", "n_blocks")


def _distinct_usable(raw: DataFrame) -> DataFrame:
    """The first copy of every raw row with a usable comment; the state holds row hashes, not texts."""
    c = F.col("comment")
    usable = raw.filter(c.isNotNull() & (c != "") & ~is_placeholder(c))
    return usable.select("*", *R.row_key(raw.columns)).dropDuplicates(["_k1", "_k2"])


def stream_cleaned_reviews_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   files_per_trigger: int | None = None) -> DataFrame:
    """Keep the cleaned reviews table of the CSV batches current while raw exports arrive as a stream.

    Copies of a row count once, however far apart they arrive.  Each micro-batch
    adds its reviews to the table in one step, recorded beside the files, so a
    restart neither loses nor repeats rows.
    """
    _use_disk_state(spark)
    out_dir = out_dir or fresh_dir(spark, "stream-cleaned-reviews")
    raw = table_stream(spark, data_dir, "raw_reviews", RAW_REVIEWS, files_per_trigger)
    cleaned = R.clean_usable_rows(_distinct_usable(raw))
    query = (cleaned.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/reviews")
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(cleaned.schema).parquet(f"{out_dir}/reviews")


def stream_label_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Running corpus label counts while raw review exports arrive as a stream.

    The state holds, per place, the distinct usable pos and neg rows seen so
    far; the corpus keeps every neg row and ceil(n_pos / 10) pos rows of each
    place, so the final counts do not depend on how a place's rows are spread
    over micro-batches.
    """
    _use_disk_state(spark)
    out_dir = out_dir or fresh_dir(spark, "stream-label-counts")
    raw = table_stream(spark, data_dir, "raw_reviews", RAW_REVIEWS, files_per_trigger)
    labelled = _distinct_usable(raw).select("batch_id", "place_no", label_stars(parse_star_text("star"), False).alias("label")) \
        .filter(F.col("label").isNotNull())
    per_place = labelled.groupBy("batch_id", "place_no", "label").agg(F.count(F.lit(1)).alias("n"))
    counts = _run_complete(spark, per_place, out_dir)
    kept = F.when(F.col("label") == "pos", F.ceil(F.col("n") / 10)).otherwise(F.col("n"))
    return counts.groupBy("label").agg(F.sum(kept).cast("long").alias("n"))
