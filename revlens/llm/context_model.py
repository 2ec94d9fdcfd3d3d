"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts of zero to a few words.  A text is scored word by
word, each from the longest suffix of what precedes it that is a state.

- A context is a candidate when it occurs often enough.  It becomes a state when
  its next-word distribution diverges from that of its suffix by so much that
  it predicts the training text better, each occurrence being left out of the
  counts that predict it.
- A state's distribution is smoothed with that of its suffix, down to single
  words and a share for unseen ones, so every text has a positive probability.

Counts and tree grow with the corpus and are never held in one place.  Texts are
encoded once as blocks of word codes, stored in buckets.  A block asks for the
totals of the words and word groups it holds, each distinct one once; the
questions of all blocks are added up by ranges of the hashed key, and each block
gets its answers back.  A frequent word is thus one row per block, not one per
occurrence, and no range of keys is hot.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read_corpus_table, text_bytes
from revlens.session import fresh_dir

END = b" "  # ends each text; no word holds a space
UNSEEN = 0.1
TOKENS_PER_PART = 1_000_000


@dataclass(frozen=True)
class ContextTree:
    """Settings of the tree; its longest contexts have as many words as ``smoothing`` has entries.

    A state's own counts weigh against ``smoothing`` occurrences of its suffix's distribution.
    """

    smoothing: tuple[float, ...] = (500.0, 20.0)
    min_count: int = 8
    block_tokens: int = 300_000


def pack(values: np.ndarray) -> bytes:
    """Numbers, compressed as planes of equal byte positions, so that Spark moves little data."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind)[:, 0]


def group_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The keys of contexts followed by words.

    They keep 52 bits, which saves a fifth of the data sent: among a trillion
    different groups of words, about one in ten thousand shares its key.
    """
    key = (contexts ^ (contexts >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (key ^ (key >> np.uint64(32))) & np.uint64(0xFFFFFFFFFFFFF000)


def ask(*wanted: tuple[np.ndarray, np.ndarray]) -> Generator:
    """Corpus totals of the values under each key, for several (distinct keys, values)."""
    keys, totals = map(np.concatenate, zip(*wanted))
    order = np.argsort(keys)
    totals[order] = yield keys[order], totals[order]
    return np.split(totals, np.cumsum([len(keys) for keys, _ in wanted])[:-1])


@dataclass
class Groups:
    """The different groups of some length in a block, and which of them ends at which token."""

    at: np.ndarray  # tokens that end a group
    of: np.ndarray  # the group's number, for each of these
    context: np.ndarray  # for each of these, the number of the group one word shorter that precedes the token
    keys: np.ndarray
    local: np.ndarray  # occurrences in the block's training texts
    totals: np.ndarray | None = None  # occurrences in all training texts


def token_probabilities(codes: np.ndarray, hashes: np.ndarray, first: np.ndarray, learn: np.ndarray, tree: ContextTree,
                        n_train: int, n_words: int) -> Generator:
    """(count, base probability, probability) of each token of a block; yields the questions it needs answered.

    ``codes`` number the block's words, whose keys are ``hashes``; ``first`` marks
    the first token of each text and ``learn`` the tokens of training texts.
    """
    everywhere = np.arange(len(codes))
    words = Groups(everywhere, codes, everywhere, hashes, np.bincount(codes, learn, len(hashes)))
    words.totals, = yield from ask((words.keys, words.local))
    counts = words.totals[codes]
    base = (counts + UNSEEN) / (n_train + UNSEEN * (n_words + 1))

    def longer(groups: Groups) -> Groups:
        """Groups of one word more whose context, the group that ends one token earlier, is frequent enough."""
        inside = np.flatnonzero(groups.totals[groups.of] >= tree.min_count)
        inside = inside[groups.at[inside] + 1 < len(codes)]
        inside = inside[~first[groups.at[inside] + 1]]
        at, context = groups.at[inside] + 1, groups.of[inside]
        pairs = pa.array(context.astype(np.int64) << 32 | codes[at]).dictionary_encode()
        distinct, of = pairs.dictionary.to_numpy(), pairs.indices.to_numpy()
        before, word = distinct >> 32, distinct & 0xFFFFFFFF
        return Groups(at, of, context, group_keys(groups.keys[before], hashes[word]), np.bincount(of, learn[at], len(distinct)))

    chance, shorter, groups = base.copy(), words, longer(words)
    groups.totals, = yield from ask((groups.keys, groups.local))
    for depth, smoothing in enumerate(tree.smoothing):
        at, own, prior = groups.at, learn[groups.at], smoothing * chance[groups.at]
        found, seen = groups.totals[groups.of], shorter.totals[groups.context]
        left_out = (np.maximum(found - own, 0) + prior) / (np.maximum(seen - own, 0) + smoothing)
        gains = np.bincount(groups.context, np.where(own, np.log(left_out / chance[at]), 0), len(shorter.keys))
        used = np.flatnonzero(np.bincount(groups.context, minlength=len(shorter.keys)))
        questions = [(group_keys(shorter.keys[used], np.uint64(depth)), np.round(gains[used] * 64))]
        if depth + 1 < len(tree.smoothing):  # the counts of longer groups are asked for along with the gains
            following = longer(groups)
            questions.append((following.keys, following.local))
        gains[used], *more = yield from ask(*questions)
        chance[at] = np.where(gains[groups.context] > 0, (found + prior) / (seen + smoothing), chance[at])
        if more:
            shorter, groups = groups, following
            groups.totals = more[0]
    return counts, base, chance


def in_buckets(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to files bucketed by ``block`` and read back, so that joins by block need no shuffle of it."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", fresh_dir(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog's entry: the files lie outside the warehouse and stay
    return stored


def numbering() -> defaultdict[bytes, int]:
    """Numbers words in order of their first use, after the end mark."""
    index = defaultdict()
    index.default_factory = index.__len__
    index[END]
    return index


def encode_blocks(texts: DataFrame, tree: ContextTree) -> DataFrame:
    """(id, text, learn) rows as blocks of about ``block_tokens`` word codes, most frequent word first."""
    kind = texts.schema[0].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index, ids, sizes, learn, codes = TaskContext.get().partitionId() << 32, numbering(), [], [], [], []

        def block() -> pa.RecordBatch:
            used = np.array(codes, np.int64)
            order = np.argsort(-np.bincount(used, minlength=len(index)), kind="stable")  # frequent words get small codes
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, index), np.uint64, len(index))
            return pa.RecordBatch.from_arrays([
                pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), values) for values in (
                    pa.concat_arrays(ids), pa.array(sizes, pa.int32()), pa.array(learn, pa.bool_()))),
                pa.array([pack(rank[used])]), pa.array([pack(hashes[order])])], names)

        for batch in batches:
            for i, (text, learns) in enumerate(zip(text_bytes(batch.column(1)), batch.column(2).to_pylist())):
                words = text.lower().split()
                codes.extend(map(index.__getitem__, words))
                codes.append(0)
                ids.append(batch.column(0).slice(i, 1))
                sizes.append(len(words) + 1)
                learn.append(bool(learns))
                if len(codes) >= tree.block_tokens:
                    yield block()
                    number, index, ids, sizes, learn, codes = number + 1, numbering(), [], [], [], []
        if ids:
            yield block()

    names = ["block", "ids", "sizes", "learn", "codes", "words"]
    return in_buckets(texts.mapInArrow(encoded, f"block long, ids array<{kind}>, sizes array<int>, learn array<boolean>, "
                                                "codes binary, words binary"), "token_blocks")


def add_up(questions: DataFrame, number: int) -> DataFrame:
    """The total of each key over all blocks, for every block that asked: (block, answer_<number>).

    An answer holds the totals by part, in the order of the keys, and a share
    ``known`` of the number of keys with a positive total.
    """
    def totals(part: pa.Table) -> pa.Table:
        asked = [unpack(data, np.uint64) for data in part["keys"].to_pylist()]
        values = np.concatenate([unpack(data, np.float64) for data in part["values"].to_pylist()])
        distinct, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(inverse, values, len(distinct))
        answers = np.split(total[inverse], np.cumsum([len(keys) for keys in asked])[:-1])
        known = [int(np.count_nonzero(total > 0))] + [0] * (len(asked) - 1)
        return pa.table([part["block"], part["part"], pa.array(known, pa.int64()), pa.array(map(pack, answers), pa.binary())],
                        ["block", "part", "known", "totals"])

    answers = questions.groupBy("part").applyInArrow(totals, "block long, part int, known long, totals binary")
    return in_buckets(answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "known", "totals"))).alias(
        f"answer_{number}")), "totals")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                tree: ContextTree = ContextTree()) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    The tree learns from the rows for which ``learn`` is true.  Tokens are the
    words, A-Z in lower case, and one end per text, so NULL and empty texts have one
    token.  ``score`` is the log10 probability of the text, ``base_score``
    that without any context, ``n_known`` counts the tokens that training texts
    hold, ``train_tokens`` all training tokens.  Repeated rows give repeated
    results; a NULL id stays NULL.
    """
    blocks = encode_blocks(docs.select(F.col(id_col), F.col(text_col), learn.alias("learn")), tree)
    trained = F.aggregate(F.arrays_zip("sizes", "learn"), F.lit(0).cast("long"),
                          lambda total, text: total + F.when(text["learn"], text["sizes"]).otherwise(0))
    sizes = blocks.agg(F.sum(trained), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n_train, n_tokens = (int(n or 0) for n in sizes)
    n_parts, n_words = n_tokens // TOKENS_PER_PART + 1, 0
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def reading(row: dict, n_words: int) -> tuple[tuple | None, tuple | None]:
        """The open question of a block's computation, or its result, given the answers so far."""
        sizes, hashes = np.array(row["sizes"]), unpack(row["words"], np.uint64)
        first = np.zeros(sizes.sum(), bool)
        first[np.r_[0, np.cumsum(sizes)[:-1]]] = True
        work = token_probabilities(unpack(row["codes"], np.int32), hashes, first, np.repeat(row["learn"], sizes), tree,
                                   n_train, n_words)
        question, number = next(work), 0
        try:
            while f"answer_{number}" in row:
                parts = row[f"answer_{number}"] or []
                question = work.send(np.concatenate([np.zeros(0), *(unpack(part["totals"], np.float64) for part in parts)]))
                number += 1
        except StopIteration as done:
            return None, done.value
        return question, None

    def asked(n_words: int):
        def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    (keys, values), _ = reading(row, n_words)
                    part = ((keys >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
                    parts, starts = np.unique(part, return_index=True)
                    ends = [*starts[1:], len(keys)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["block"]] * len(parts), pa.int64()), pa.array(parts.astype(np.int32)),
                        pa.array([pack(keys[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                        pa.array([pack(values[a:b]) for a, b in zip(starts, ends)], pa.binary())],
                        ["block", "part", "keys", "values"])
        return questions

    known = blocks
    for number in range(len(tree.smoothing) + 2):
        answers = add_up(known.mapInArrow(asked(n_words), "block long, part int, keys binary, values binary"), number)
        if not number:
            n_words = int(answers.agg(F.sum(F.aggregate("answer_0", F.lit(0).cast("long"), lambda n, part: n + part["known"])))
                          .first()[0] or 0)
        known = known.join(answers.hint("merge"), "block", "left")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                counts, base, chance = reading(row, n_words)[1]
                starts = np.r_[0, np.cumsum(row["sizes"])[:-1]]
                n_known = np.add.reduceat((counts > 0).astype(np.int64), starts)
                ids = batch.column(batch.schema.get_field_index("ids")).slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(row["sizes"], pa.int64()), pa.array(n_known), pa.array([n_train] * len(ids), pa.int64()),
                    pa.array(np.add.reduceat(np.log10(base), starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                    [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return known.mapInArrow(scored, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, "
                                                "base_score double, score double")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from the documents outside the held-out tenth of the ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                               "base_score", "score")
