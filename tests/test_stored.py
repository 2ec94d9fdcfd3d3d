"""Merges, resumable extraction and streams keep the newest snapshot per place, whatever the arrival order."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens.plans import stored as ST
from revlens.plans.exports import CLEANED_REVIEWS_SQL, LABEL_COUNTS_SQL
from revlens.sources.review_store import ROW_SCHEMA, VERSION_SCHEMA, SnapshotTable
from revlens.sources.row_positions import file_chunks
from revlens.streaming import jobs as S
from tests import brute
from tests.compare import duck, rows_of_spark, rows_of_sql


def label_of(stars):
    return {4: "pos", 5: "pos", 1: "neg", 2: "neg", 3: "3"}.get(stars)


def newest_cleaned(data_dir: str, with_time: bool = True) -> Counter:
    out = Counter()
    for pid, (at, blocks) in brute.latest_blocks(data_dir).items():
        for seq, b in enumerate(blocks, start=1):
            raw = b["raw_text"] or ""
            if raw == "":
                continue
            row = (pid, seq, b["stars"], label_of(b["stars"]), b["time_text"], brute.clean(raw))
            out[row + ((at.isoformat(),) if with_time else ())] += 1
    return out


def split_table(data_dir: str, name: str, parts: int, seed: int = 7) -> str:
    """Store a table as a folder of ``parts`` files in a new folder, rows shuffled, file times increasing."""
    folder = tempfile.mkdtemp(prefix="revlens-split-")
    (Path(folder) / f"{name}.parquet").mkdir()
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    size = -(-len(order) // parts)
    for i in range(parts):
        path = Path(folder) / f"{name}.parquet" / f"part-{i:03d}.parquet"
        pq.write_table(table.take(order[i * size:(i + 1) * size]), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_upsert_keeps_newest_snapshot(spark, data_dir):
    assert Counter(rows_of_spark(ST.upsert_place_reviews(spark, data_dir))) == newest_cleaned(data_dir)


def test_merge_is_order_free_and_idempotent(spark, data_dir, tmp_path_factory):
    from revlens.sources.tables import read_table
    from revlens.streaming.jobs import merge_page_batch

    pages = read_table(spark, data_dir, "review_pages")
    table = SnapshotTable(spark, str(tmp_path_factory.mktemp("merge") / "reviews"))
    newest_first = pages.orderBy(F.col("fetched_at").desc()).collect()
    for batch in (newest_first[: len(newest_first) // 2], newest_first[len(newest_first) // 2:]):
        merge_page_batch(table, spark.createDataFrame(batch, pages.schema))
    merge_page_batch(table, spark.createDataFrame(newest_first[:5], pages.schema))
    assert Counter(rows_of_spark(table.read())) == newest_cleaned(data_dir)


def test_resume_after_stops_matches_one_run(spark, data_dir, tmp_path_factory):
    folder = split_table(data_dir, "review_pages", 4)
    out = str(tmp_path_factory.mktemp("resume"))
    first = ST.resume_review_extraction(spark, folder, out, chunk_bytes=1, stop_after=1)
    assert Counter(rows_of_spark(first)) != newest_cleaned(data_dir, False)
    ST.resume_review_extraction(spark, folder, out, chunk_bytes=1, stop_after=1)
    for _ in range(2):
        final = ST.resume_review_extraction(spark, folder, out, chunk_bytes=1)
        assert Counter(rows_of_spark(final)) == newest_cleaned(data_dir, False)
    done = spark.read.parquet(f"{out}/reviews/versions")
    assert done.count() == done.select("place_id").distinct().count()


def test_files_are_grouped_up_to_the_chunk_size():
    files = [("b", 4), ("a", 5), ("c", 2), ("d", 20), ("e", 1)]
    assert file_chunks(files, 10) == [["a", "b"], ["c"], ["d"], ["e"]]


def test_stream_of_snapshots_ignores_late_older_ones(spark, data_dir, tmp_path_factory):
    folder = split_table(data_dir, "review_pages", 4)
    out = str(tmp_path_factory.mktemp("stream-snapshots"))
    got = S.stream_review_snapshots(spark, folder, out, files_per_trigger=1)
    assert Counter(rows_of_spark(got)) == newest_cleaned(data_dir)
    again = S.stream_review_snapshots(spark, folder, out, files_per_trigger=1)
    assert Counter(rows_of_spark(again)) == newest_cleaned(data_dir)


def test_stream_label_counts_match_batch_counts(spark, data_dir, tmp_path_factory):
    folder = split_table(data_dir, "raw_reviews", 3)
    got = S.stream_label_counts(spark, folder, str(tmp_path_factory.mktemp("stream-labels")), files_per_trigger=1)
    assert Counter(rows_of_spark(got)) == Counter(rows_of_sql(duck(data_dir), LABEL_COUNTS_SQL))


def test_stream_of_exports_gives_cleaned_reviews_once(spark, data_dir, tmp_path_factory):
    folder = split_table(data_dir, "raw_reviews", 3)
    out = str(tmp_path_factory.mktemp("stream-exports"))
    for _ in range(2):
        got = S.stream_cleaned_reviews_exports(spark, folder, out, files_per_trigger=1)
        assert Counter(rows_of_spark(got)) == Counter(rows_of_sql(duck(data_dir), CLEANED_REVIEWS_SQL))


def test_stream_daily_counts_count_late_rows_once(spark, data_dir, tmp_path_factory):
    folder = split_table(data_dir, "review_pages", 4)
    got = S.stream_snapshot_counts_daily(spark, folder, str(tmp_path_factory.mktemp("stream-daily")), files_per_trigger=1)
    snapshots = {}
    for row in brute.table(data_dir, "review_pages"):
        snapshots[(row["place_id"], row["fetched_at"])] = len(brute.review_blocks(row["html"]))
    days = {}
    for (_, at), n in snapshots.items():
        d = at.date()
        s, b = days.get(d, (0, 0))
        days[d] = (s + 1, b + n)
    assert {r["day"]: (r["n_snapshots"], r["n_blocks"]) for r in got.collect()} == days


def test_merge_writes_only_newer_snapshots(spark, tmp_path_factory):
    table = SnapshotTable(spark, str(tmp_path_factory.mktemp("append") / "reviews"))
    at = dt.datetime(2020, 1, 1)

    def merge(places, when, text, empty=()):
        # Made-up cleaned reviews, one for each place that is not empty.
        rows = [(p, 1, 5, "pos", "1 天前", text, when) for p in places if p not in empty]
        table.merge(spark.createDataFrame(rows, ROW_SCHEMA),
                    spark.createDataFrame([(p, when) for p in places], VERSION_SCHEMA))

    def written():
        return spark.read.parquet(f"{table.path}/rows").count()

    merge(range(3000), at, "first")
    merge(range(3000), at, "first")
    assert written() == 3000
    merge(range(2, 5), at + dt.timedelta(days=1), "newer", empty=(4,))
    merge(range(2, 5), at - dt.timedelta(days=1), "late")
    assert written() == 3002
    got = {r["place_id"]: r["text"] for r in table.read().collect()}
    assert got == {p: "newer" if p in (2, 3) else "first" for p in range(3000) if p != 4}
