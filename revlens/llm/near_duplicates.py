"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Each distinct set of word shingles gets a signature of one byte per hash
function.  Sets that agree in all rows of a band meet in a bucket.  There the
signatures are compared batch by batch, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below the chosen
miss probability.  Survivors are verified on their full sets.

Only the components matter, so the work is done in two rounds.  First each set
is verified with its most similar partner in every bucket; then, between sets
that are still in different components, with all surviving partners.  A large
group of copies is thus mostly joined before its pairs are looked at, and no
link between components is left out.  Large buckets are compared in blocks.

Joins ask for a merge where the smaller side grows with the corpus: Spark's
driver would else collect and broadcast it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import blocks, materialise, read_corpus_table, text_bytes
from revlens.operators.components import connected_components

BLOCK_BYTES = 2_000_000


@dataclass(frozen=True)
class Matching:
    """Similarity is intersection over union of the shingle sets, in percent.

    With 32 bands of 6 rows a pair at 85 percent meets in no bucket once in
    four million times, a pair at 80 percent once in sixteen thousand.
    """

    min_percent: int = 85
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    batch: int = 32
    miss_probability: float = 1e-4
    bucket_block: int = 1000

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingle_sets(texts: list[bytes], words_each: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1 << 62, dtype=np.uint64, size=words_each) * np.uint64(2) + np.uint64(1)
    sets = []
    for text in texts:
        words = text.lower().split()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        n = max(len(words) - words_each + 1, min(len(words), 1))
        shingles = np.zeros(n, np.uint64)
        for i in range(min(words_each, len(words))):
            shingles += hashes[i:i + n] * factors[i]
        shingles ^= shingles >> np.uint64(29)
        shingles *= np.uint64(0xBF58476D1CE4E5B9)
        shingles ^= shingles >> np.uint64(32)
        shingles.sort()
        sets.append(shingles[np.r_[True, shingles[1:] != shingles[:-1]]] if n else shingles)
    return sets


def signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """One byte of the smallest value of each hash function, for non-empty sets."""
    values = np.concatenate(sets).astype(np.uint32)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    rng = np.random.default_rng(11)
    multipliers = rng.integers(1 << 31, dtype=np.uint32, size=n_hashes) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(1 << 32, dtype=np.uint32, size=n_hashes)
    out, work = np.empty((len(sets), n_hashes), np.uint8), np.empty_like(values)
    for k in range(n_hashes):
        np.multiply(values, multipliers[k], out=work)
        np.bitwise_xor(work, offsets[k], out=work)
        out[:, k] = np.minimum.reduceat(work, starts) & np.uint32(0xFF)
    return out


def least_matches(settings: Matching) -> np.ndarray:
    """For each number of batches compared, the fewest matches with which a pair goes on.

    After m matches of n the posterior of the similarity, from a uniform prior,
    reaches t with the probability that n + 1 draws at t give at most m.
    """
    t, least = settings.min_percent / 100, []
    for n in range(settings.batch, settings.hashes + 1, settings.batch):
        total, m = 0.0, -1
        while total < settings.miss_probability:
            m += 1
            total += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        least.append(m)
    return np.array(least)


def surviving_partners(signature: np.ndarray, others: np.ndarray, least: np.ndarray,
                       batch: int) -> tuple[np.ndarray, np.ndarray]:
    """(indices, matches) of the rows of ``others`` that pass every batch."""
    index, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for step, needed in enumerate(least):
        part = slice(step * batch, (step + 1) * batch)
        matches = matches + np.count_nonzero(others[index, part] == signature[part], axis=1)
        alive = matches >= needed
        index, matches = index[alive], matches[alive]
        if not len(index):
            break
    return index, matches


def bucket_pairs(ids: np.ndarray, signature: np.ndarray, group: np.ndarray, side: np.ndarray, band: int,
                 settings: Matching, least: np.ndarray, best_only: bool) -> list[tuple[int, int]]:
    """Surviving pairs of one bucket that share no earlier band and lie in different groups.

    ``side`` parts the members when two blocks of a large bucket are compared
    with each other; inside one block all are on side 0.
    """
    padded = np.zeros((len(ids), settings.bands, 8), np.uint8)
    padded[:, :, :settings.rows] = signature.reshape(len(ids), settings.bands, settings.rows)
    keys = padded.view(np.uint64)[:, :band, 0]
    two_sided, pairs = bool(side.any()), []
    for j in range(1, len(ids)):
        fits = group[:j] != group[j]
        if two_sided:
            fits &= side[:j] != side[j]
        if band:
            fits &= ~(keys[:j] == keys[j]).any(axis=1)
        earlier = np.flatnonzero(fits)
        if not len(earlier):
            continue
        index, matches = surviving_partners(signature[j], signature[earlier], least, settings.batch)
        if best_only and len(index):
            index = index[[np.argmax(matches)]]
        pairs += [(ids[i], ids[j]) for i in earlier[index]]
    return pairs


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, settings: Matching) -> DataFrame:
    """(doc, text_hash, n_shingles, set_key, signature) of every document; the last two are NULL where there is no shingle."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for start, end in blocks(texts, BLOCK_BYTES):
                sets = shingle_sets(texts[start:end], settings.shingle_words)
                full = [s for s in sets if len(s)]
                rows = iter(signatures(full, settings.hashes) if full else [])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), batch.column(2).slice(start, end - start),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc", "text_hash", "n_shingles", "set_key", "signature"])

    selected = docs.select(F.col(id_col).alias("doc"), text_col, F.xxhash64(text_col).alias("text_hash"))
    return selected.mapInArrow(sketched, (f"doc {selected.schema[0].dataType.simpleString()}, text_hash long, "
                                          "n_shingles long, set_key binary, signature binary"))


def candidate_pairs(members: DataFrame, settings: Matching, best_only: bool) -> DataFrame:
    """(a, b) from (bucket, band, block_a, block_b, block, doc, signature, component)."""
    least = least_matches(settings)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            pairs = []
            for row in zip(*columns):
                if held and held[-1][:3] != row[:3]:
                    pairs += compare(held)
                    held = []
                held.append(row)
            yield from as_batch(pairs)
        if held:
            yield from as_batch(compare(held))

    def compare(rows: list[tuple]) -> list[tuple]:
        _, first, second, band, block, ids, signature, component = zip(*rows)
        if len(rows) < 2 or component.count(component[0]) == len(rows):
            return []
        codes = {c: i for i, c in enumerate(dict.fromkeys(component))}
        side = np.array(block) != first[0] if first[0] != second[0] else np.zeros(len(rows), bool)
        return bucket_pairs(np.array(ids), np.frombuffer(b"".join(signature), np.uint8).reshape(len(rows), -1),
                            np.array([codes[c] for c in component]), side, band[0], settings, least, best_only)

    def as_batch(pairs: list[tuple]) -> Iterator[pa.RecordBatch]:
        if pairs:
            a, b = zip(*pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    order = ["bucket", "block_a", "block_b"]
    columns = members.select(*order, "band", "block", "doc", "signature", "component")
    kind = columns.schema["doc"].dataType.simpleString()
    pairs = columns.repartition(*order).sortWithinPartitions(*order, "doc").mapInArrow(compared, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def verified_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                merged = np.sort(np.concatenate((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64))))
                both = np.count_nonzero(merged[1:] == merged[:-1])
                kept.append(100 * both >= min_percent * (len(merged) - both))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    with_sets = pairs.hint("merge").join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b")).hint("merge"), "b").select("a", "b", "set_a", "set_b")
    return with_sets.mapInArrow(verified, pairs.schema)


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              settings: Matching = Matching()) -> DataFrame:
    """One row per document: the id, n_shingles, component_id (smallest id reachable over links) and kept.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text with fewer words than a shingle counts as one shingle; NULL, empty
    and blank texts have none and link with nothing.  ``kept`` marks the
    document whose id is the component's.  Rows that share an id and a text
    are all kept or all not.  Rows without an id are left as they are: kept,
    with a NULL component.
    """
    return _judged_texts(docs, id_col, text_col, settings).drop("text_hash")


def _judged_texts(docs: DataFrame, id_col: str, text_col: str, settings: Matching) -> DataFrame:
    """The columns of :func:`near_duplicate_components` and ``text_hash``, which tells texts of one id apart."""
    sketches = materialise(sketch_documents(docs, id_col, text_col, settings), "sketches")
    classes = materialise(sketches.filter(F.col("doc").isNotNull() & F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc").alias("doc"), F.min("signature").alias("signature")), "shingle-sets")

    bands = F.array(*[F.substring("signature", 1 + i * settings.rows, settings.rows) for i in range(settings.bands)])
    banded = classes.select("doc", F.posexplode(bands).alias("band", "part")).select(
        "doc", "band", F.xxhash64("band", "part").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "bucket", F.ceil(F.col("n") / settings.bucket_block).cast("int").alias("n_blocks"))
    members = materialise(banded.join(shared.hint("merge"), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("doc"), "n_blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "bucket", "band", "doc", "block", F.least("block", "other").alias("block_a"),
        F.greatest("block", "other").alias("block_b")), "bucket-members")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for start, end in blocks(texts, BLOCK_BYTES):
                sets = shingle_sets(texts[start:end], settings.shingle_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(
                    [s.tobytes() for s in sets], pa.binary())], ["doc", "shingles"])

    kind = classes.schema["doc"].dataType.simpleString()
    sets = materialise(docs.select(F.col(id_col).alias("doc"), text_col).join(
        members.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]).mapInArrow(
        shingled, f"doc {kind}, shingles binary"), "shingles")

    alone = members.join(classes.select("doc", "signature").hint("merge"), "doc").withColumn("component", F.col("doc"))
    links = verified_pairs(candidate_pairs(alone, settings, best_only=True), sets, settings.min_percent)
    first = materialise(connected_components(links), "components")
    placed = members.join(first.withColumnRenamed("node", "doc").hint("merge"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))
    order = ["bucket", "block_a", "block_b"]
    open_buckets = placed.groupBy(*order).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low < high").select(*order)
    rest = placed.join(open_buckets.hint("merge"), order, "left_semi").join(classes.select("doc", "signature").hint("merge"), "doc")
    more = verified_pairs(candidate_pairs(rest, settings, best_only=False), sets, settings.min_percent)
    components = connected_components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    of_class = classes.select("set_key", "doc").join(components.withColumnRenamed("node", "doc").hint("merge"), "doc", "left").select(
        "set_key", F.coalesce("component", "doc").alias("component"))
    found = sketches.join(of_class.hint("merge"), "set_key", "left").withColumn(
        "component", F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")))
    return found.select(F.col("doc").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
                        F.coalesce(F.col("doc") == F.col("component"), F.lit(True)).alias("kept"), "text_hash")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         settings: Matching = Matching()) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that :func:`near_duplicate_components` does not keep.

    Of rows that share an id but not a text, each is judged by its own text.
    """
    found = _judged_texts(docs, id_col, text_col, settings)
    dropped = found.filter(~F.col("kept")).select(F.col(id_col).alias("dropped"), "text_hash").distinct()
    same = (docs[id_col] == dropped["dropped"]) & (F.xxhash64(docs[text_col]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the corpus."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents"))
