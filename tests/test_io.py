"""Round trips through the interchange formats."""

import os
from collections import Counter

from revlens.plans import files as FI
from revlens.sources.csv_io import read_corpus_csv, read_reviews_csv, write_corpus_csv, write_reviews_csv
from revlens.sources.pages_io import read_pages, write_pages

# Made-up review texts with the characters that CSV defaults damage.
AWKWARD = ["湯頭, 很濃", 'say "好吃"', "第一行\n第二行", "a\r\nb\rc", "尾巴有空白 ", " \\", '\\"', '"', "NA", "", "  ", "#1 😀", "null"]


def test_corpus_csv_keeps_awkward_text(spark, tmp_path):
    rows = [(t, "pos" if i % 2 else "neg") for i, t in enumerate([*AWKWARD, "twice", "x", "twice"])]
    write_corpus_csv(spark.createDataFrame(rows, "text string, label string"), str(tmp_path / "corpus"))
    back = read_corpus_csv(spark, str(tmp_path / "corpus")).collect()
    assert Counter((r["evaluation"], r["label"]) for r in back) == Counter(rows)
    assert sorted(r["copy_no"] for r in back if r["evaluation"] == "twice") == [1, 2]


def test_place_reviews_keep_batches_apart(spark, tmp_path):
    rows = [(batch, 1, i, "pos" if i % 2 else None, "1 天前" if i % 3 else "", t)
            for batch in (1, 2) for i, t in enumerate(AWKWARD)]
    reviews = spark.createDataFrame(rows, "batch_id long, place_no long, review_seq int, label string, time_text string, "
                                          "text string")
    write_reviews_csv(reviews, str(tmp_path / "reviews"))
    back = read_reviews_csv(spark, str(tmp_path / "reviews")).collect()
    assert Counter(tuple(r) for r in back) == Counter((*r[:4], r[4] or None, r[5]) for r in rows)
    header = next((tmp_path / "reviews").glob("batch_id=2/place_no=1/*.csv")).read_text().split("\n")[0]
    assert header.replace('"', "") == "_id,sid_comment,star,time,comment"


def test_a_further_run_replaces_the_corpus_file(spark, sf0001, tmp_path):
    first = FI.corpus_csv_roundtrip(spark, sf0001, str(tmp_path / "corpus")).count()
    assert FI.corpus_csv_roundtrip(spark, sf0001, str(tmp_path / "corpus")).count() == first > 0


def test_saved_pages_read_back_exactly(spark, tmp_path):
    # Made-up pages: many lines, none, outer white space, and no batch.
    pages = [(5, 17, "<div class='x'>一</div>\r\n<p>unclosed\n"), (5, 18, ""), (6, 230, " \n<html>二 &amp; 三</html>\r"),
             (None, 9, "x")]
    frame = spark.createDataFrame(pages, "batch_id long, place_id long, html string")
    folder = str(tmp_path / "archive")
    assert write_pages(frame, folder) == write_pages(frame, folder) == 4
    got = read_pages(spark, folder).select("batch_id", "place_id", "html").collect()
    assert Counter(map(tuple, got)) == Counter(pages)


def test_files_saved_by_hand_are_pages(spark, tmp_path):
    for place in (17, 230):
        path = tmp_path / f"{place}.html"
        path.write_text(f"<p>{place}", encoding="utf-8")
        os.utime(path, (1_600_000_000 + place, 1_600_000_000 + place))
    got = {r["place_id"]: r for r in read_pages(spark, str(tmp_path)).collect()}
    assert got[17]["html"] == "<p>17" and got[17]["batch_id"] is None
    assert got[230]["fetched_at"] > got[17]["fetched_at"]
