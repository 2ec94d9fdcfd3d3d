"""Importance resampling: draw documents whose word n-grams resemble a target collection.

Words and pairs of neighbouring words are features, hashed by CRC-32 into a fixed
number of buckets.  A bucket's gain is the log ratio of its share in the target and in
the documents; a document's weight is the mean gain of its features.  Weights
plus Gumbel noise, fixed by the document's id, give a draw without replacement in
which a document's chance follows its weight.

Checksums are computed for many features at once: the distinct features of a
batch are grouped by length into byte matrices, and all checksums of a matrix
advance together, column by column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import blocks, materialise, read_corpus_table, text_bytes
from revlens.operators.ranking import global_row_number

BATCH_BYTES = 4_000_000
CRC_POLYNOMIAL = 0xEDB88320
# Digits, letters in lower case and all bytes of other characters than ASCII stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


@dataclass(frozen=True)
class Resampling:
    """Settings of a draw: ``percent`` of the documents that have ``min_words`` words or more."""

    buckets: int = 10_000
    min_words: int = 20
    percent: int = 25
    seed: int = 7


def crc_table() -> np.ndarray:
    """The checksum's remainder of each byte value."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ CRC_POLYNOMIAL, table >> 1).astype(np.uint32)
    return table


CRC_TABLE = crc_table()


def checksums(features: list[bytes]) -> np.ndarray:
    """CRC-32 of each byte string."""
    out, lengths = np.zeros(len(features), np.uint32), np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(rows):
            matrix = np.frombuffer(b"".join([features[i] for i in rows]), np.uint8).reshape(len(rows), -1)
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(matrix.T):
                crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
            out[rows] = ~crc
    return out


def feature_buckets(texts: list[bytes], n_buckets: int) -> list[tuple[int, np.ndarray]]:
    """(number of words, bucket of every word and pair of neighbours) of each text."""
    index: dict[bytes, int] = {}
    codes, sizes = [], []
    for text in texts:
        words = text.translate(WORD_BYTES).split()
        codes += [index.setdefault(word, len(index)) for word in words]
        sizes.append(len(words))
    codes, ends, names = np.array(codes, np.int64), np.cumsum(sizes), list(index)
    pairs, inverse = np.unique(codes[:-1] << 32 | codes[1:], return_inverse=True)  # some span two texts and go unused
    pair_names = [names[a] + b" " + names[b] for a, b in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())]
    found = checksums(names + pair_names) % n_buckets
    singles, doubles = found[codes], found[len(names) + inverse]
    return [(size, np.concatenate((singles[end - size:end], doubles[end - size:max(end - 1, end - size)])))
            for size, end in zip(sizes, ends.tolist())]


def bucketed(texts: DataFrame, settings: Resampling) -> DataFrame:
    """(id, n_words, buckets) of (id, text) rows; ``buckets`` holds one 16- or 32-bit number per feature."""
    width = np.uint16 if settings.buckets <= 1 << 16 else np.uint32

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_bytes(batch.column(1))
            for start, end in blocks(values, BATCH_BYTES):
                words, buckets = zip(*feature_buckets(values[start:end], settings.buckets))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(words, pa.int64()),
                    pa.array([b.astype(width).tobytes() for b in buckets], pa.binary())], ["id", "n_words", "buckets"])

    return texts.mapInArrow(hashed, f"id {texts.schema[0].dataType.simpleString()}, n_words long, buckets binary")


def bucket_counts(features: DataFrame, settings: Resampling) -> np.ndarray:
    """How many features lie in each bucket, over all rows; one row per task and bucket is shuffled."""
    width = np.uint16 if settings.buckets <= 1 << 16 else np.uint32

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width), minlength=settings.buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])

    totals, rows = np.zeros(settings.buckets, np.int64), features.select("buckets").mapInArrow(counted, "bucket int, n long")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source, rounded down."""
    n, t_all, s_all = len(source), int(target.sum()), int(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate fixed by the seed and the key, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", settings: Resampling = Resampling()) -> DataFrame:
    """(id, n_features, weight, score, rank) of every row of ``docs``; ``rank`` is set for those drawn.

    Drawn are the highest scores, the smaller id first on ties, then any order
    of repeated rows.  NULL and empty texts have no features, a weight of 0, and are never drawn;
    a NULL id counts as an id of its own and comes first.
    """
    features = materialise(bucketed(docs.select(id_col, text_col), settings), "features")
    source = bucket_counts(features, settings)
    gains = bucket_gains(bucket_counts(bucketed(target.select(F.lit(0), target_col), settings), settings), source)
    width = np.uint16 if settings.buckets <= 1 << 16 else np.uint32

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(data, width) for data in batch.column(2).to_pylist()]
            weights = [int(gains[buckets].sum()) // max(len(buckets), 1) for buckets in found]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64())],
                ["id", "n_words", "n_features", "weight"])

    kind = features.schema["id"].dataType.simpleString()
    scored = features.mapInArrow(weighed, f"id {kind}, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("id"), settings.seed))
    fit = F.col("n_words") >= settings.min_words
    n_drawn = settings.percent * features.filter(fit).count() // 100
    ranked = global_row_number(scored, [(~fit).cast("int"), F.col("score").desc(), "id"], "place")
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= n_drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their wording resembles the benchmark's."""
    return resample(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
