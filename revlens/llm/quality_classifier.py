"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Words and runs of punctuation are the tokens; tokens and pairs of neighbouring
tokens are hashed into one weight table.  A token that
repeats the one before it counts in a bucket of its own, and so does the pair,
so texts that stutter are recognised whatever the word.
Training follows the regularised leader: each weight is derived from the sum
of its gradients, with a learning rate of its own and an L1 term that leaves
rare n-grams at zero.  A text's score is the sparse dot product of its n-gram
shares with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read_corpus_table, text_bytes

TOKEN = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+|[\x21-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+")
BITS = 18
STUTTER = 1
THRESHOLD = 0.3


@dataclass(frozen=True)
class Training:
    """Settings of the fit; ``max_rows`` bounds the labelled rows it reads, chosen evenly by a hash of their id."""

    max_rows: int = 8_000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    scale: float = 20.0


def ngram_buckets(text: bytes) -> np.ndarray:
    """The weight bucket of every token and every pair of neighbours; bucket 0 is the bias."""
    tokens = TOKEN.findall(text)
    words = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) * np.uint64(0xD6E8FEB86659FD93)
    pairs = pairs >> np.uint64(64 - BITS)
    stutters = words[1:] == words[:-1]
    words = (words * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(64 - BITS)
    pairs[stutters] = words[1:][stutters] = STUTTER
    return np.maximum(np.concatenate((words, pairs)), 1).astype(np.int32)


def fit_weights(examples: list[tuple[np.ndarray, int]], settings: Training = Training()) -> np.ndarray:
    """The weight table from (buckets, label) examples, read in the given order ``epochs`` times."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    # Two flat arrays hold all features: the memory of many small ones would stay with the process.
    ends, size = [0], sum(len(buckets) for buckets, _ in examples)
    places, repeats = np.empty(size, np.int32), np.empty(size, np.int32)
    for buckets, _ in examples:
        own, counts = np.unique(buckets, return_counts=True)
        ends.append(ends[-1] + len(own))
        places[ends[-2]:ends[-1]], repeats[ends[-2]:ends[-1]] = own, counts

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * settings.l1 - z
        return np.where(np.abs(z) > settings.l1, shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha
                                                           + settings.l2), 0.0)

    for _ in range(settings.epochs):
        for (buckets, label), start, end in zip(examples, ends, ends[1:]):
            own = np.r_[0, places[start:end]]
            values = np.r_[1.0, repeats[start:end] * (settings.scale / max(len(buckets), 1))]
            w = weights(z[own], n[own])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            grown = n[own] + gradient ** 2
            z[own] += gradient - (np.sqrt(grown) - np.sqrt(n[own])) / settings.alpha * w
            n[own] = grown
    return weights(z, n)


def score_text(text: bytes, weights: np.ndarray, scale: float = Training.scale) -> float:
    buckets = ngram_buckets(text)
    total = weights[0] + (weights[buckets].sum() * scale / len(buckets) if len(buckets) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train_quality_weights(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          label_col: str = "quality", settings: Training = Training()) -> np.ndarray:
    """Fit on labelled documents; ``labels`` holds the id and a label of 0 or 1.

    Rows with other labels, without an id or without a document are left out;
    without any labelled row all weights are zero and every score is 0.5.
    Only the n-gram buckets of at most ``settings.max_rows`` rows reach Spark's driver.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col).distinct()
    share = settings.max_rows / max(usable.count(), 1)
    order = F.xxhash64(F.lit(42), F.col(id_col))
    if share < 1:  # a little under the bound, so that chance does not lift it over
        usable = usable.filter(order < int((0.97 * share * 2 - 1) * 2 ** 63))
    usable = usable.limit(settings.max_rows)
    sample = docs.select(id_col, text_col).join(F.broadcast(usable), id_col).select(
        order.alias("order"), text_col, F.col(label_col).cast("int").alias("label"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [ngram_buckets(text).tobytes() for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(buckets, pa.binary()), batch.column(2)],
                                             ["order", "buckets", "label"])

    rows = sample.mapInArrow(hashed, "order long, buckets binary, label int").toArrow().sort_by("order")
    weights = fit_weights([(np.frombuffer(buckets.as_buffer(), np.int32), label) for buckets, label in
                           zip(rows["buckets"], rows["label"].to_pylist())], settings)
    del rows
    pa.default_memory_pool().release_unused()
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """(id, score, predicted) of every document: the probability of label 1, and 1 where it reaches the threshold.

    NULL and empty texts get the score of the bias alone.  Repeated rows give
    repeated results; a NULL id stays NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([score_text(text, shared.value) for text in text_bytes(batch.column(1))], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(
                (scores >= threshold).astype(np.int32))], [id_col, "score", "predicted"])

    selected = docs.select(id_col, text_col)
    return selected.mapInArrow(scored, (f"`{id_col}` {selected.schema[0].dataType.simpleString()}, "
                                        "score double, predicted int"))


def drop_low_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose score reaches the threshold."""
    shared, position = docs.sparkSession.sparkContext.broadcast(weights), docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score_text(text, shared.value) >= threshold
                                         for text in text_bytes(batch.column(position))], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fifth of the ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train_quality_weights(docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, weights).select("doc_id", held_out.alias("held_out"), "score", "predicted")
