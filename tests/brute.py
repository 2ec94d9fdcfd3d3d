"""Independent, regex-based readings of the stored pages, used to check the Spark jobs.

They rely on the markup being as regular as the stored crawl pages are, which
the real extractor does not; that makes them a second opinion, not a copy.
"""

from __future__ import annotations

import html as htmllib
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

BLOCK_START = '<div class="WMbnJf gws-localreviews__google-review">'
ANY_BLOCK = re.compile(r'<div class="WMbnJf[^"]*">')
TAGS = re.compile(r"<[^>]+>")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def text_of(fragment: str) -> str:
    return htmllib.unescape(TAGS.sub("", fragment))


def element_text(chunk: str, open_re: str, tag: str = "span") -> str | None:
    """Text of the first element opened by ``open_re``, nesting of ``tag`` counted."""
    m = re.search(open_re, chunk)
    if not m:
        return None
    depth, i = 1, m.end()
    token = re.compile(rf"<{tag}\b[^>]*>|</{tag}>")
    while depth:
        t = token.search(chunk, i)
        if not t:
            return text_of(chunk[m.end():])
        depth += -1 if t.group().startswith("</") else 1
        i = t.end()
        if depth == 0:
            return text_of(chunk[m.end():t.start()])
    return None


def review_blocks(html: str) -> list[dict]:
    out = []
    starts = [m for m in ANY_BLOCK.finditer(html)]
    for k, m in enumerate(starts):
        if m.group() != BLOCK_START:
            continue
        end = starts[k + 1].start() if k + 1 < len(starts) else len(html)
        chunk = html[m.end():end]
        star = re.search(r'<span aria-label="[^"]*?([1-5])[^"]*" class="Fam1ne EBe2gf"', chunk)
        time = re.search(r'<span class="dehysf">(.*?)</span>', chunk)
        full = element_text(chunk, r'<span class="review-full-text"[^>]*>')
        short = element_text(chunk, r'<span jscontroller="P7L8k">')
        out.append({"stars": int(star.group(1)) if star else None,
                    "time_text": text_of(time.group(1)) if time else None,
                    "raw_text": full if full is not None else short})
    return out


def extract_reviews(data_dir: str) -> Counter:
    seen = {}
    for row in table(data_dir, "review_pages"):
        seen[(row["place_id"], row["fetched_at"])] = row["html"]
    rows = Counter()
    for (place_id, fetched_at), page in seen.items():
        for seq, b in enumerate(review_blocks(page), start=1):
            rows[(place_id, fetched_at.isoformat(), seq, b["stars"], b["time_text"], b["raw_text"])] += 1
    return rows


def latest_blocks(data_dir: str) -> dict:
    latest = {}
    for row in table(data_dir, "review_pages"):
        cur = latest.get(row["place_id"])
        if cur is None or row["fetched_at"] > cur[0]:
            latest[row["place_id"]] = (row["fetched_at"], row["html"])
    return {pid: (at, review_blocks(h)) for pid, (at, h) in latest.items()}


def clean(text: str) -> str:
    t = "(由 Google 提供翻譯) "
    i = text.find(t)
    if i >= 0:
        text = text[:i] + text[i + len(t):]
    return text.split("(原始評論)", 1)[0]


def page_corpus(data_dir: str) -> Counter:
    out = Counter()
    for pid, (_, blocks) in latest_blocks(data_dir).items():
        n_pos = 0
        for seq, b in enumerate(blocks, start=1):
            raw = b["raw_text"] or ""
            if raw == "":
                continue
            s = b["stars"]
            label = "pos" if s in (4, 5) else "neg" if s in (1, 2) else None
            if label == "neg":
                out[(pid, seq, clean(raw), label)] += 1
            elif label == "pos":
                n_pos += 1
                if (n_pos - 1) % 10 == 0:
                    out[(pid, seq, clean(raw), label)] += 1
    return out


def listings(data_dir: str) -> dict:
    pages = {}
    for row in table(data_dir, "listing_pages"):
        pages[(row["batch_id"], row["page_no"])] = row["html"]
    out = {}
    for (batch, page), h in pages.items():
        entries = re.findall(r'<div class="rl-entry" data-pos="\d+">(.*?)</div>', h)
        for pos, body in enumerate(entries, start=1):
            name = re.search(r'<a class="rl-name"[^>]*>(.*?)</a>', body)
            out[(batch, page, pos)] = text_of(name.group(1)).strip() if name else None
    return out


def listing_places(data_dir: str) -> Counter:
    entries = listings(data_dir)
    last = defaultdict(int)
    final = defaultdict(int)
    for (b, p, pos) in entries:
        last[(b, p)] = max(last[(b, p)], pos)
        final[b] = max(final[b], p)
    kept = sorted(k for k in entries
                  if not ((k[1] == 1 and k[2] == 6) or k[2] == 22 or (k[1] == 1 and k[2] == last[k[:2]])
                          or (k[1] != final[k[0]] and k[2] == last[k[:2]])))
    out = Counter()
    counter = defaultdict(int)
    for b, p, pos in kept:
        counter[b] += 1
        out[(b, p, pos, counter[b], entries[(b, p, pos)])] += 1
    return out


def panel_fields(h: str) -> dict:
    def first(*patterns):
        for pat in patterns:
            m = re.search(pat, h, re.S)
            if m:
                return element_text(h[m.start():], pat, m.group(1)) if m.groups() else None
        return None
    name = first(r'<(h2) data-attrid="title"[^>]*>', r'<(div) class="place-title"[^>]*>')
    rating = first(r'<(span) class="rating-value"[^>]*>')
    count = first(r'<(a) class="review-count"[^>]*>', r'<(span) class="review-count-alt"[^>]*>')
    slots = [text_of(s).strip() for s in re.findall(r'<span class="info-slot"[^>]*>(.*?)</span>', h, re.S)]
    feature = first(r'<(div) class="place-summary"[^>]*>', r'<(div) class="place-desc"[^>]*>')
    address = first(r'<(span) class="addr-1"[^>]*>', r'<(span) class="addr-2"[^>]*>', r'<(span) class="addr-3"[^>]*>')
    price = category = None
    if slots:
        if "$" in slots[0]:
            price, category = slots[0], (slots[1] if len(slots) > 1 else None)
        else:
            category = slots[0]
    rating_v = None
    if rating is not None and re.fullmatch(r"\s*[0-9]+(\.[0-9]+)?\s*", rating):
        v = float(rating)
        rating_v = f"{v:.1f}" if 0 <= v <= 5 else None
    count_v = None
    if count is not None and " 則" in count:
        head = count.strip().split(" 則", 1)[0].replace(",", "").strip()
        count_v = int(head) if head.isdigit() else None
    def strip(s):
        return s.strip() if s is not None else None

    return {"name": strip(name), "rating": rating_v, "review_count": count_v, "price_level": price,
            "category": category, "feature": strip(feature), "address": strip(address),
            "has_reviews": 'class="review-button"' in h}
