import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from revlens.operators import html
from revlens.operators.html import Field, Selector, extract_blocks, scan_blocks
from revlens.operators.reviews import REVIEW_BLOCK, REVIEW_FIELDS
from tests import brute

FIXTURE_PAGE = """<html><head><script>var s="</p>";</script></head><body>
<div class="WMbnJf gws-localreviews__google-review">
  <span aria-label="評等：4.0" class="Fam1ne EBe2gf"></span>
  <span class="dehysf">2 週前</span>
  <span jscontroller="P7L8k">湯頭…<span class="review-full-text">湯頭<b>濃</b> &amp; 香</span></span>
</div>
<div class="WMbnJf gws-localreviews__google-review extra"><span class="dehysf">1 天前</span></div>
<div class="WMbnJf gws-localreviews__google-review"><span jscontroller="P7L8k">只有短文<p>未關閉</span>
<span class="review-full-text"></span></div>
<div class="WMbnJf gws-localreviews__google-review"><span class="dehysf">3 年前</span></div>
"""


def test_scanner_reads_fixture_blocks():
    blocks = scan_blocks(FIXTURE_PAGE, REVIEW_BLOCK, REVIEW_FIELDS)
    assert len(blocks) == 3
    assert blocks[0] == {"star_label": "評等：4.0", "time_text": "2 週前",
                         "full_text": "湯頭濃 & 香", "short_text": "湯頭…湯頭濃 & 香"}
    assert blocks[1]["star_label"] is None and blocks[1]["full_text"] == ""
    assert blocks[1]["short_text"] == "只有短文未關閉"
    assert blocks[2] == {"star_label": None, "time_text": "3 年前", "full_text": None, "short_text": None}


def test_scanner_first_alternative_wins():
    fields = [Field("name", (Selector("data-attrid", "title", "h2"), Selector("class", "place-title")))]
    page = '<div class="place-title">B</div><h2 data-attrid="title">A</h2>'
    assert scan_blocks("<x>" + page + "</x>", Selector("class", "none"), fields) == []
    from revlens.operators.html import scan_page
    assert scan_page(page, fields) == {"name": "A"}
    assert scan_page('<div class="place-title"><span>B</span></div>', fields) == {"name": "B"}


def _snapshots(data_dir):
    snaps = {}
    for row in brute.table(data_dir, "review_pages"):
        snaps[(row["place_id"], row["fetched_at"])] = row["html"]
    return snaps


def test_block_missing_its_end_tag_stops_at_the_next_block_variant():
    # Made-up page: the first review lost its closing tag before a non-review variant block.
    page = ('<div class="WMbnJf gws-localreviews__google-review"><span jscontroller="P7L8k">短</span>'
            '<div class="x"><p>note</div>'
            '<div class="WMbnJf gws-localreviews__google-review extra"><span jscontroller="P7L8k">x'
            '<span class="review-full-text">不是這則</span></span></div>'
            '<div class="WMbnJf gws-localreviews__google-review"><span class="review-full-text">全文</span></div>')
    blocks = scan_blocks(page, REVIEW_BLOCK, REVIEW_FIELDS)
    assert [(b["full_text"], b["short_text"]) for b in blocks] == [(None, "短"), ("全文", None)]


def test_pages_are_decoded_one_at_a_time():
    class Table:
        """Hands back the function that a worker would run."""
        schema = T.StructType([T.StructField("place_id", T.LongType()), T.StructField("html", T.StringType())])

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return run

    page = '<div class="a">good' + " " * 2_000_000 + "</div>"
    batch = pa.RecordBatch.from_pydict({"place_id": list(range(40)), "html": [page] * 40})
    run = extract_blocks(Table(), ["place_id"], Selector("class", "a"), [Field("id", (Selector("id", None),), "exists")], "seq")
    tracemalloc.start()
    try:
        rows = [row for out in run(iter([batch])) for row in out.to_pylist()]
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
    assert rows == [{"place_id": i, "seq": 1, "id": False} for i in range(40)]


def test_pages_are_parsed_in_pieces(monkeypatch):
    block = '<div class="WMbnJf gws-localreviews__google-review"><span jscontroller="P7L8k">好吃😀' + " " * 1000 + "</span></div>"
    page = pa.scalar(block * 20_000)
    tracemalloc.start()
    try:
        found = sum(len(rows) for _, rows in html.scan_pieces(html.page_pieces(page), REVIEW_BLOCK, REVIEW_FIELDS))
        assert tracemalloc.get_traced_memory()[1] < 16_000_000 < len(block) * 20_000
    finally:
        tracemalloc.stop()
    assert found == 20_000
    monkeypatch.setattr(html, "PIECE_BYTES", 7)
    pieces = list(html.page_pieces(pa.scalar(FIXTURE_PAGE)))
    assert len(pieces) > 10 and "".join(pieces) == FIXTURE_PAGE
    assert [row for _, rows in html.scan_pieces(pieces, REVIEW_BLOCK, REVIEW_FIELDS) for row in rows] == scan_blocks(
        FIXTURE_PAGE, REVIEW_BLOCK, REVIEW_FIELDS)
    assert "".join(html.page_pieces(pa.scalar(None, pa.string()))) == ""
