"""Exact substring deduplication with a Burrows-Wheeler transform.

Every byte covered by a string of ``min_bytes`` bytes that also starts earlier
in the corpus is removed.  Equal strings choose the same seed, the smallest
gram hash within them, so documents are cut into segments around their seeds
and only segments with the same seed are compared:

1. texts that equal an earlier text are repeats as a whole;
2. seeds found once in the corpus are dropped, and so are their segments;
3. of equal segments only the first is looked at further;
4. the segments of many seeds are laid out as one block, whose sorted suffixes
   give the intervals of common prefixes.  The intervals are extended backward,
   a byte at a time and breadth first, by the Burrows-Wheeler transform, until
   their common prefix has ``min_bytes`` bytes; each then holds the places of
   one repeated string.

A seed with very many different segments (texts around a passage that a large
part of the corpus shares) does not fit a block; its segments are split into
single strings, which are grouped by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import in_slices, materialise, read_corpus_table, text_bytes
from revlens.llm.fingerprints import Winnower

MIN_BYTES = 100
GRAM = 30
END = 0xFF  # a byte that UTF-8 never uses
BLOCK_BYTES = 2_000_000
MAX_SEGMENTS = 2_000


def suffix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, classes): places whose next ``length`` bytes also start elsewhere, in suffix order, and their class.

    ``length`` is a power of two, 8 at least.  Strings that hold ``END`` are left out.
    """
    n = len(text)
    padded = np.r_[text, np.full(length * 2, END, np.uint8)]
    ends = np.r_[np.flatnonzero(padded == END)]
    room = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
    places = np.flatnonzero(room >= length)
    rank = np.zeros(n + length, np.int64)
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n]
    key = np.ascontiguousarray(eight).view(">u8")[:, 0].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    key = key[order]
    rank[order] = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], np.arange(n), 0))
    step = 8
    while True:
        pair = rank[places] * np.int64(n + 1) + (rank[places + step] if step < length else 0)
        order = np.argsort(pair, kind="stable")
        places, pair = places[order], pair[order]
        new = np.r_[True, pair[1:] != pair[:-1]]
        if step >= length:
            again = ~(new & np.r_[new[1:], True])
            return places[again], np.cumsum(new)[again]
        wide = rank * np.int64(n + 1) + np.r_[rank[step:], np.zeros(step, np.int64)]
        order = np.argsort(wide, kind="stable")
        wide = wide[order]
        rank[order] = np.maximum.accumulate(np.where(np.r_[True, wide[1:] != wide[:-1]], np.arange(len(wide)), 0))
        step *= 2


def repeated_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, intervals): where strings of ``length`` bytes start that occur more than once, grouped by string."""
    start = 8
    while start * 2 <= length:
        start *= 2
    places, interval = suffix_classes(text, start)
    for _ in range(length - start):
        if not len(places):
            break
        inside = places > 0
        places, interval = places[inside], interval[inside]
        before = text[places - 1]  # the transform: the byte before each sorted suffix
        order = np.argsort(before, kind="stable")
        order = order[:len(order) - np.count_nonzero(before == END)]
        places, interval, before = places[order] - 1, interval[order], before[order]
        new = np.r_[True, (interval[1:] != interval[:-1]) | (before[1:] != before[:-1])][:len(places)]
        again = ~(new & np.r_[new[1:], True])[:len(places)]
        places, interval = places[again], np.cumsum(new)[again]
    return places, interval


def later_copies(segments: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """(doc, start, end) of the parts of (doc, start, bytes) segments whose strings of ``length`` bytes start earlier."""
    text = np.frombuffer(b"\xff".join([*(data for _, _, data in segments), b""]), np.uint8)
    begins = np.r_[0, np.cumsum([len(data) + 1 for _, _, data in segments])[:-1]]
    places, interval = repeated_strings(text, length)
    if not len(places):
        return []
    # Segments come in corpus order, and so do places within them: the smallest place of a string is its first.
    first = np.full(int(interval.max()) + 1, len(text))
    np.minimum.at(first, interval, places)
    later = np.sort(places[places > first[interval]])
    of = np.searchsorted(begins, later, side="right") - 1
    opens = np.flatnonzero(np.r_[True, (np.diff(later) > 1) | (np.diff(of) > 0)][:len(later)])
    spans = []
    for a, b in zip(opens, [*opens[1:], len(later)]):
        doc, start, _ = segments[of[a]]
        shift = start - int(begins[of[a]])
        spans.append((doc, int(later[a]) + shift, int(later[b - 1]) + shift + length))
    return spans


def repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """(doc, start, end) of repeated bytes of (doc, text), texts being distinct; spans may overlap."""
    window = min_bytes - GRAM + 1
    kind = texts.schema["doc"].dataType.simpleString()

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(GRAM, window)
        for batch in batches:
            docs, found = [], []
            for i, text in enumerate(text_bytes(batch.column(1))):
                if len(text) >= min_bytes:
                    hashes, _, first = winnower.choose_from(np.frombuffer(text, np.uint8))
                    docs.append(np.full(len(first), i))
                    found.append((hashes.view(np.int64), first, np.r_[first[1:], len(text) - min_bytes + 1] - 1 + min_bytes))
            if docs:
                seeds, starts, ends = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([
                    pa.array(seeds), batch.column(0).take(pa.array(np.concatenate(docs))), pa.array(starts.astype(np.int32)),
                    pa.array(ends.astype(np.int32))], ["seed", "doc", "start", "end"])

    seeds = texts.mapInArrow(seeded, f"seed long, doc {kind}, start int, end int")
    shared = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed")
    wanted = seeds.join(shared, "seed").groupBy("doc").agg(F.collect_list(F.struct("seed", "start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, cuts) in enumerate(zip(text_bytes(batch.column(1)), batch.column(2).to_pylist())):
                data = [text[c["start"]:c["end"]] for c in cuts]
                yield pa.RecordBatch.from_arrays([
                    pa.array([c["seed"] for c in cuts], pa.int64()), batch.column(0).take(pa.array([i] * len(cuts))),
                    pa.array([c["start"] for c in cuts], pa.int32()), pa.array(data, pa.binary()),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in data], pa.binary())],
                    ["seed", "doc", "start", "data", "key"])

    segments = materialise(texts.join(wanted, "doc").select("doc", "text", "cuts").mapInArrow(
        cut, f"seed long, doc {kind}, start int, data binary, key binary"), "segments")
    firsts = segments.groupBy("seed", "key").agg(F.min(F.struct("doc", "start", "data")).alias("first"),
                                                 F.count(F.lit(1)).alias("n"))
    firsts = materialise(firsts.select("seed", "key", "first.*", "n"), "first-segments")
    copies = segments.select("key", F.col("doc").alias("own_doc"), F.col("start").alias("own_start"),
                             F.octet_length("data").alias("size")).join(
        firsts.filter("n > 1").select("key", "doc", "start"), "key").filter(
        "own_doc <> doc or own_start <> start").select(
        F.col("own_doc").alias("doc"), F.col("own_start").alias("start"), (F.col("own_start") + F.col("size")).alias("end"))

    sizes = firsts.groupBy("seed").agg(F.count(F.lit(1)).alias("n_segments")).filter("n_segments > 1")
    compared = firsts.select("seed", "doc", "start", "data").join(sizes, "seed")

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for seed, *segment in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if size > BLOCK_BYTES and seed != last:
                    yield from as_spans(later_copies(sorted(held), min_bytes))
                    held, size = [], 0
                held.append(tuple(segment))
                size, last = size + len(segment[2]) + 1, seed
        if held:
            yield from as_spans(later_copies(sorted(held), min_bytes))

    def as_spans(spans: list[tuple]) -> Iterator[pa.RecordBatch]:
        if spans:
            docs, starts, ends = zip(*spans)
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                             ["doc", "start", "end"])

    within = compared.filter(F.col("n_segments") <= MAX_SEGMENTS).select("seed", "doc", "start", "data").repartition(
        "seed").sortWithinPartitions("seed").mapInArrow(in_blocks, f"doc {kind}, start int, end int")

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (start, data) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                n = len(data) - min_bytes + 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([i] * n)), pa.array(range(start, start + n), pa.int32()),
                    pa.array([hashlib.blake2b(data[k:k + min_bytes], digest_size=16).digest() for k in range(n)], pa.binary())],
                    ["doc", "start", "string"])

    strings = compared.filter(F.col("n_segments") > MAX_SEGMENTS).select("doc", "start", "data").mapInArrow(
        single_strings, f"doc {kind}, start int, string binary")
    first = strings.groupBy("string").agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    split = strings.join(first.filter("n > 1"), "string").filter(F.struct("doc", "start") != F.col("first")).select(
        "doc", "start", (F.col("start") + min_bytes).alias("end"))
    return copies.union(within).union(split)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                          keep_text: bool = True) -> DataFrame:
    """One row per document: the id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 and, if asked for, kept.

    Texts are taken as UTF-8 bytes, ``kept`` is binary, as a cut may fall inside a
    character.  Documents are ordered by id; NULL texts count as empty; texts
    shorter than ``min_bytes`` stay whole.  Rows without an id stay whole and
    are not compared, and so do rows that share an id but not a text, as nothing
    orders them.  Rows that share an id and a text are all treated alike.
    """
    selected = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = selected.schema["doc"].dataType.simpleString()
    hashes = materialise(selected.filter("doc IS NOT NULL").select(
        "doc", F.xxhash64("text").alias("x"), F.md5("text").alias("y"), F.octet_length("text").alias("size")), "text-hashes")
    unclear = materialise(hashes.groupBy("doc").agg(F.min("x").alias("low"), F.max("x").alias("high")).filter(
        "low <> high").select("doc"), "unclear-ids")
    hashes = hashes.filter(F.col("size") >= min_bytes).join(unclear, "doc", "left_anti")
    repeats = hashes.groupBy("x", "y").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = materialise(hashes.join(repeats, ["x", "y"]).filter("doc <> first").select("doc").distinct(), "text-copies")
    long_enough = F.col("doc").isNotNull() & (F.octet_length("text") >= min_bytes)
    distinct = selected.filter(long_enough).join(copies.union(unclear), "doc", "left_anti")
    spans = repeated_spans(distinct, min_bytes).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.unionByName(copies.select("doc", F.array(F.struct(
        F.lit(0).alias("start"), F.lit(2 ** 31 - 1).alias("end"))).alias("spans")))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                kept, at, n_spans, end = [], 0, 0, -1
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if span["start"] > end:
                        n_spans += 1
                        kept.append(text[at:span["start"]])
                    end = max(end, min(span["end"], len(text)))
                    at = end
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, n_removed, n_spans, digest, kept = zip(*rows) if rows else [()] * 5
            columns = [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                       pa.array(n_spans, pa.int64()), pa.array(digest, pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary())] * keep_text, names)

    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * keep_text]
    return selected.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(removed, (
        f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text))


def document_exact_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"), keep_text=False)
