"""Importance resampling against a direct computation."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from revlens.llm.importance import Resampling, checksums, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_checksums_of_any_lengths():
    values = [b"", b"a", b"123456789", "漢字 é".encode(), b"x" * 1000, b"a", b"b" * 9]
    assert checksums(values).tolist() == [crc32(value) for value in values]


def test_drawn_documents_equal_a_direct_computation(spark):
    settings = Resampling(buckets=50, min_words=3, percent=40)
    texts = ["Add two numbers, then ADD three.", "cats and dogs", None, "", "...", "numbers add up: two, three!", "É é İ ok 漢字 漢字"]
    docs = [(i, texts[i % len(texts)], 5) for i in range(40)] + [(None, "two numbers add up", 5)]
    target = ["add two numbers", "three numbers", None]
    n = settings.buckets
    found = [(doc, *features(text)) for doc, text, _ in docs]
    source = Counter(crc32(f.encode()) % n for _, _, own in found for f in own)
    wanted = Counter(crc32(f.encode()) % n for text in target for f in features(text)[1])
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + n) / ((source[b] + 1) * (wanted.total() + n))))
            for b in range(n)]
    want = []
    for doc, n_words, own in found:
        weight = sum(gain[crc32(f.encode()) % n] for f in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        want.append([doc, len(own), weight, score, None, n_words])
    fit = sorted((row for row in want if row[5] >= 3), key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(fit[:len(fit) * 40 // 100], 1):
        row[4] = rank
    got = resample(spark.createDataFrame(docs, "doc_id long, text string, rank int"), spark.createDataFrame(
        [(text,) for text in target], "text string"), settings=settings).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(tuple(row[:5])) for row in want)


def test_no_documents(spark):
    assert resample(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("a",)], "text string")).collect() == []
