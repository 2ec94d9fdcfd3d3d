"""Fuzzy passage deduplication: seeds, collinear chains, alignment.

1. Each document is reduced to chosen word k-mers, its seeds.  Each seed, and
   each pair of neighbouring seeds, is matched with the first place in the corpus
   where it occurs.  The pairs lead to the first copy of a passage when its
   single phrases also stand elsewhere.
2. For each document the matches that lead to one earlier document are chained:
   Fenwick trees, one for each block of positions, find for each match the best
   chain that ends shortly before it in both texts, less a cost for the gap.  A
   match that stays alone is followed up too, unless it lies within a longer chain.
3. Where a chain's excerpt of the later text meets the earlier text, both are
   aligned word by word, between the seeds and outward from the chain's ends.  The
   alignment is split at dissimilar gaps, and each stretch is judged by itself.
   Only the places of similar stretches go back to the later document; they are
   united, and those of ``min_words`` words or more are removed.

The first occurrence of a passage always stays.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import in_slices, materialise, read_corpus_table, text_bytes
from revlens.llm.fingerprints import Winnower

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage; lengths are in words."""

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 4
    seed_window: int = 8
    min_stretch: int = 15
    gap_cost: float = 0.1
    max_gap: int = 60
    reach: int = 60
    near: int = 10
    least_near: int = 4
    rows_per_text: int = 20_000


class PrefixMaximum:
    """A Fenwick tree for the best (score, item) among the first places of a block."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self.best = [self.NOTHING] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = self.NOTHING
        while place > 0:
            if self.best[place] > found:
                found = self.best[place]
            place &= place - 1
        return found


def chain_matches(matches: Collection[tuple[int, int]], settings: Passages,
                  least: int = 2) -> list[list[tuple[int, int]]]:
    """Disjoint chains, best first, of (position, earlier position) matches that ascend in both.

    Chains of fewer than ``least`` matches drop out.  Positions are divided into
    blocks of ``max_gap`` by ``max_gap`` words, and a match follows one in its own
    block or in the three before it, so gaps stay below twice that length.
    """
    if len(matches) < least:
        return []
    matches, size = sorted(matches), settings.max_gap
    trees: dict[tuple[int, int], PrefixMaximum] = {}
    scores, before, added = [], [], 0
    for at, earlier in matches:
        while matches[added][0] < at:  # only matches at smaller positions may precede
            own, other = matches[added]
            tree = trees.setdefault((own // size, other // size), PrefixMaximum(size))
            tree.put(other % size, (scores[added] + settings.gap_cost * (own + other), added))
            added += 1
        row, column, best = at // size, earlier // size, PrefixMaximum.NOTHING
        for block, end in (((row, column), earlier % size), ((row - 1, column), earlier % size),
                           ((row, column - 1), size), ((row - 1, column - 1), size)):
            if block in trees:
                best = max(best, trees[block].before(end))
        score, previous = best[0] + settings.seed_words - settings.gap_cost * (at + earlier), best[1]
        if previous < 0 or score <= settings.seed_words:
            score, previous = settings.seed_words, -1
        scores.append(score)
        before.append(previous)
    chains, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if len(chain) >= least:
            chains.append(chain[::-1])
    return chains


def within_chains(places: np.ndarray, chains: list[list[tuple[int, int]]], near: int) -> np.ndarray:
    """Which places lie between two neighbours of a chain that are at most ``near`` words apart."""
    gaps = [(a, b) for chain in chains for (a, _), (b, _) in zip(chain, chain[1:]) if b - a <= near]
    if not gaps:
        return np.zeros(len(places), bool)
    starts, ends = np.array(gaps).T
    depth = np.zeros(max(int(ends.max()), int(places.max())) + 2, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends + 1, -1)
    return np.cumsum(depth)[places] > 0


def pair_keys(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """A key for each seed with the next one and their distance: two common phrases seldom stand like this by chance."""
    keys = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + np.diff(positions).astype(np.uint64)
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ keys >> np.uint64(32)


def extend(a: list[int], b: list[int]) -> list[bool]:
    """Which words of ``a`` equal those of ``b``, from their common start on; ends where too many differ.

    Words may be replaced, and single words added or left out.
    """
    equal, i, j, score, top = [], 0, 0, 0, 0
    while i < len(a) and j < len(b) and score > top - 10:
        if a[i] == b[j]:
            score += 1
            top = max(top, score)
            equal.append(True)
            i, j = i + 1, j + 1
            continue
        score -= 1
        if a[i:i + 3] == b[j + 1:j + 4]:
            j += 1
            continue
        equal.append(False)
        j += a[i + 1:i + 4] != b[j:j + 3]
        i += 1
    return equal


def dense(equal: np.ndarray, size: int, share: float) -> list[tuple[int, int]]:
    """Runs of the places that lie in ``size`` neighbours of which at least ``share`` are true; false ends are cut off."""
    size = min(size, len(equal))
    sums = np.r_[0, np.cumsum(equal)]
    good = (sums[size:] - sums[:-size] >= share * size - 1e-9).astype(np.int64)
    depth = np.zeros(len(equal) + 1, np.int64)
    depth[:len(good)] += good
    depth[size:] -= good
    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(depth)[:-1] > 0, False]))
    runs = []
    for start, end in edges.reshape(-1, 2).tolist():
        gain = np.where(equal[start:end], 1, -1)
        head, tail = (int(np.argmin(np.r_[0, np.cumsum(side[:size // 2])])) for side in (gain, gain[::-1]))
        if start + head < end - tail:
            runs.append((start + head, end - tail))
    return runs


def align(words: list[int], earlier: list[int], chain: list[tuple[int, int]],
          settings: Passages) -> list[tuple[int, int]]:
    """(start, end) of each stretch of words that a chain aligns with similar words of the earlier text."""
    k, (at, to), (last_at, last_to) = settings.seed_words, chain[0], chain[-1]
    if words[at:last_at + k] == earlier[to:last_to + k]:  # no need to look between the seeds
        chain = [(at, to), (last_at, last_to)]
    equal = extend(words[max(at - settings.reach, 0):at][::-1], earlier[max(to - settings.reach, 0):to][::-1])[::-1]
    first = at - len(equal)
    for next_at, next_to in chain:
        gap, other = words[at:next_at], earlier[to:next_to]
        if gap == other:
            equal += [True] * len(gap)
        elif gap:
            within = np.zeros(len(gap), bool)
            for side, found in ((within, extend(gap, other)), (within[::-1], extend(gap[::-1], other[::-1]))):
                side[:len(found)] |= np.array(found, bool)
            equal += within.tolist()
        equal += [True] * (next_at + k - max(at, next_at))
        at, to = max(at, next_at + k), max(to, next_to + k)
    equal += extend(words[at:at + settings.reach], earlier[to:to + settings.reach])
    if sum(equal) < settings.min_similarity * settings.min_stretch:
        return []
    if all(equal):
        return [(first, first + len(equal))] if len(equal) >= settings.min_stretch else []
    flags = np.array(equal, bool)
    return [(first + start + a, first + start + b) for start, end in dense(flags, 10, 0.6)  # apart at dissimilar gaps
            for a, b in dense(flags[start:end], settings.min_words, settings.min_similarity) if b - a >= settings.min_stretch]


@lru_cache(maxsize=20_000)
def align_codes(own: bytes, earlier: bytes, at: tuple[int, ...], to: tuple[int, ...], settings: Passages) -> list[tuple[int, int]]:
    """:func:`align` on binary word codes; stuttering texts ask for the same alignment again and again."""
    words, other = (np.frombuffer(codes, np.uint16).tolist() for codes in (own, earlier))
    return align(words, other, list(zip(at, to)), settings)


def cut_passages(text: bytes, spans: list[dict], settings: Passages) -> tuple[bytes, int]:
    """The text without its repeated passages, given as overlapping (start, end) stretches, and the number of words removed."""
    runs: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    runs = [run for run in runs if run[1] - run[0] >= settings.min_words]
    if not runs:
        return text, 0
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at:starts[start]])
        at = starts[end]
    return b"".join([*kept, text[at:]]), sum(end - start for start, end in runs)


def word_codes(text: bytes) -> np.ndarray:
    """A 16-bit checksum of each word: enough to judge similarity, where one false match in 65,536 does no harm."""
    words = text.split()
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.uint16)


def windows(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, centres: np.ndarray, before: int, after: int,
            missing: int) -> np.ndarray:
    """The word codes around a place of each text, ``missing`` beyond its ends, as one row per text.

    ``starts`` and ``ends`` are the texts' bounds in ``codes``.
    """
    places = (starts + centres)[:, None] + np.arange(-before, after)
    inside = (places >= starts[:, None]) & (places < ends[:, None])
    return np.where(inside, codes[np.where(inside, places, 0)] if len(codes) else missing, missing)


def continues(ours: np.ndarray, theirs: np.ndarray, settings: Passages) -> np.ndarray:
    """Which matches have ``least_near`` equal words among the ``near`` on either side, a shift of one word allowed.

    In a similar passage most of these words are equal, around a common phrase hardly any.
    """
    equal = sum((ours == theirs[:, shift:shift + ours.shape[1]]).astype(np.int8) for shift in range(3)) > 0
    return equal.sum(1) - settings.seed_words >= settings.least_near


def binary_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, starts, ends): the 16-bit codes of a binary column and each row's bounds in them."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 2
    return np.frombuffer(column.buffers()[2] or b"", np.uint16, offsets[-1]), offsets[:-1], offsets[1:]


def after_their_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows that follow the row of their text, whose last column holds its codes: (rows, codes, starts, ends)."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        is_text = batch.column(batch.num_columns - 1).is_valid().to_numpy(zero_copy_only=False)
        places = np.flatnonzero(is_text)
        codes, starts, ends = binary_bounds(batch.column(batch.num_columns - 1))
        of = places[np.cumsum(is_text) - 1]
        rows = np.flatnonzero(~is_text)
        if len(rows):
            yield batch.filter(pa.array(~is_text)), codes, starts[of[rows]], ends[of[rows]]
        last = batch.take(pa.array(places[-1:]))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             settings: Passages = Passages()) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of the text, and a column ``words_removed``.

    A passage is repeated when an earlier place, in a document with a smaller
    id or before it in its own, holds at least ``min_words`` similar words.  A
    copy of a whole text of that length leaves an empty text.  Texts without a
    repeated passage stay as they are, NULL included, and so do rows without an
    id.  Rows that share an id are cut alike when their texts are equal.  An
    existing column ``words_removed`` is replaced.
    """
    docs = docs.drop("words_removed")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).filter(
        F.col("doc").isNotNull() & F.col("text").isNotNull())
    kind = texts.schema["doc"].dataType.simpleString()
    k = settings.seed_words

    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(k, settings.seed_window)
        for batch in batches:
            of, seeds, at = [], [], []
            for i, text in enumerate(text_bytes(batch.column(1))):
                words = text.split()
                if len(words) >= k:
                    hashes, positions, _ = winnower.choose_from(
                        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
                    seeds += [hashes, pair_keys(hashes, positions)]
                    at += [positions, positions[:-1]]
                    of.append(np.full(2 * len(hashes) - 1, i))
            if of:
                seeds, at, of = np.concatenate(seeds), np.concatenate(at).astype(np.int32), np.concatenate(of)
                bucket = (seeds % np.uint64(n_buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                buckets, starts = np.unique(bucket[order], return_index=True)
                ends = pa.array(np.r_[starts, len(order)].astype(np.int32))
                rest = (seeds[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(buckets), *(pa.ListArray.from_arrays(ends, values) for values in (
                    pa.array(rest), batch.column(0).take(pa.array(of[order])), pa.array(at[order])))], ["bucket", "seed", "doc", "at"])

    def matched(bucket: pa.Table) -> pa.Table:
        """Each place of a seed beside the seed's first place."""
        seed, doc, at = (pa.concat_arrays([chunk.flatten() for chunk in bucket.column(name).chunks])
                         for name in ("seed", "doc", "at"))
        coded = doc.dictionary_encode()
        rank = np.empty(len(coded.dictionary), np.int64)
        rank[pc.array_sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
        seeds, place = seed.to_numpy(), rank[coded.indices.to_numpy()] << 32 | at.to_numpy()
        order = np.lexsort((place, seeds))
        seeds, place = seeds[order], place[order]
        starts = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1]])
        first = np.repeat(starts, np.diff(np.r_[starts, len(seeds)]))
        later = np.flatnonzero(place != place[first])
        here, there = pa.array(order[later]), pa.array(order[first[later]])
        return pa.table([doc.take(here), at.take(here), doc.take(there), at.take(there)], ["doc", "at", "earlier_doc", "to"])

    seeds = texts.mapInArrow(seeded, f"bucket int, seed array<int>, doc array<{kind}>, at array<int>")
    matches = seeds.groupBy("bucket").applyInArrow(matched, f"doc {kind}, at int, earlier_doc {kind}, to int")
    by_doc = matches.groupBy("doc").agg(F.collect_list(F.struct("earlier_doc", "at", "to")).alias("matches"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat, of = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            coded = flat.field(0).dictionary_encode()
            codes, at, to = coded.indices.to_numpy(), flat.field(1).to_numpy(), flat.field(2).to_numpy()
            order = np.lexsort((to, at, codes, of))
            of, codes, at, to = of[order], codes[order], at[order], to[order]
            new = np.r_[True, (of[1:] != of[:-1]) | (codes[1:] != codes[:-1])][:len(of)]
            fresh = new | np.r_[True, (at[1:] != at[:-1]) | (to[1:] != to[:-1])][:len(of)]
            of, codes, at, to, new = of[fresh], codes[fresh], at[fresh], to[fresh], new[fresh]
            starts = np.flatnonzero(new)
            sizes = np.diff(np.r_[starts, len(of)])
            found: dict[int, list] = {}  # by document: (earlier document, chain)
            alone = {}
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                pairs = list(zip(at[start:start + size].tolist(), to[start:start + size].tolist()))
                found.setdefault(int(of[start]), []).extend(
                    (int(codes[start]), chain) for chain in chain_matches(pairs, settings, least=1))
            for i in starts[sizes == 1].tolist():
                alone.setdefault(int(of[i]), []).append((int(codes[i]), [(int(at[i]), int(to[i]))]))
            rows = []
            for doc in found.keys() | alone.keys():
                chains = found.get(doc, [])
                single = [c for c in chains if len(c[1]) == 1] + alone.get(doc, [])
                longer = [c for c in chains if len(c[1]) > 1]
                if single and longer:
                    inside = within_chains(np.array([chain[0][0] for _, chain in single]), [chain for _, chain in longer],
                                           settings.min_stretch)
                    single = [c for c, covered in zip(single, inside.tolist()) if not covered]
                rows += [(doc, earlier, chain) for earlier, chain in longer + single]
            if rows:
                doc, earlier, chain = zip(*rows)
                ints = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(doc)), coded.dictionary.take(pa.array(earlier)),
                    pa.array([[at for at, _ in c] for c in chain], ints), pa.array([[to for _, to in c] for c in chain], ints)],
                    ["doc", "earlier_doc", "at", "to"])

    chains = materialise(by_doc.mapInArrow(
        chained, f"doc {kind}, earlier_doc {kind}, at array<int>, to array<int>"), "chains")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [word_codes(text).tobytes() for text in text_bytes(batch.column(1))], pa.binary())], ["doc", "codes"])

    words = texts.mapInArrow(coded, f"doc {kind}, codes binary").dropDuplicates(["doc"])

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, starts, ends in after_their_text(batches):
            ats = rows.column(2).to_pylist()
            shifts = [max(at[0] - settings.reach, 0) for at in ats]
            own = [codes[start + shift:min(start + at[-1] + k + settings.reach, end)].tobytes()
                   for start, end, shift, at in zip(starts.tolist(), ends.tolist(), shifts, ats)]
            yield pa.RecordBatch.from_arrays([*rows.columns[:4], pa.array(shifts, pa.int32()), pa.array(own, pa.binary())],
                                             ["doc", "earlier_doc", "at", "to", "shift", "own"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, starts, ends in after_their_text(batches):
            ats, tos, shift = rows.column(2), rows.column(3), rows.column(4).to_numpy()
            at, to = (pc.list_element(column, 0).to_numpy() for column in (ats, tos))
            likely = continues(windows(*binary_bounds(rows.column(5)), at - shift, settings.near, k + settings.near, -1),
                               windows(codes, starts, ends, to, settings.near + 1, k + settings.near + 1, -2), settings)
            likely = np.flatnonzero(likely | (pc.list_value_length(ats).to_numpy() > 1))
            of, spans, chosen = [], [], rows.take(pa.array(likely))
            for i, start, end, at, to, shift, own in zip(likely.tolist(), starts[likely].tolist(), ends[likely].tolist(), *(
                    chosen.column(c).to_pylist() for c in range(2, 6))):
                begin = max(to[0] - settings.reach, 0)
                other = codes[start + begin:min(start + to[-1] + k + settings.reach, end)].tobytes()
                for first, last in align_codes(own, other, tuple(a - shift for a in at), tuple(b - begin for b in to), settings):
                    of.append(i)
                    spans.append((first + shift, last + shift))
            firsts, lasts = zip(*spans) if spans else ((), ())
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(of, pa.int32())), pa.array(firsts, pa.int32()),
                                              pa.array(lasts, pa.int32())], ["doc", "start", "end"])

    def beside_text(rows: DataFrame, key: str) -> DataFrame:
        """The rows in groups by ``key``, each after one row with the codes of the key's text.

        A text goes out once for every ``rows_per_text`` rows that need it, so no task gets all rows of a hot one.
        """
        shares = rows.groupBy(F.col(key).alias("text_doc")).agg(
            F.ceil(F.count(F.lit(1)) / settings.rows_per_text).cast("int").alias("shares"))
        own = rows.join(shares, F.col(key) == F.col("text_doc")).withColumn("share", F.pmod(F.xxhash64("doc", "at"), "shares"))
        copies = words.join(shares, F.col("doc") == F.col("text_doc")).select(
            "text_doc", F.explode(F.sequence(F.lit(0), F.col("shares") - 1).cast("array<long>")).alias("share"), "codes")
        both = own.drop("shares").unionByName(copies, allowMissingColumns=True)
        return both.repartition("text_doc", "share").sortWithinPartitions("text_doc", "share", F.col("codes").isNull()).select(
            *rows.columns, "codes")

    own = materialise(beside_text(chains, "doc").mapInArrow(
        excerpts, f"doc {kind}, earlier_doc {kind}, at array<int>, to array<int>, shift int, own binary"), "excerpts")
    spans = beside_text(own, "earlier_doc").mapInArrow(compared, f"doc {kind}, start int, end int")
    found = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    position, names = docs.columns.index(text_col), [*docs.columns, "words_removed"]

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, counts = [], []
            for text, matches in zip(batch.column(position).cast(pa.binary()).to_pylist(), batch.column(
                    batch.num_columns - 1).to_pylist()):
                text, n = cut_passages(text, matches, settings) if text and matches else (text, 0)
                texts.append(text)
                counts.append(n)
            columns = list(batch.columns[:-1])
            columns[position] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names)

    joined = docs.join(found, docs[id_col] == found["doc"], "left").select(*[docs[c] for c in docs.columns], found["found"])
    return joined.mapInArrow(removed, docs.withColumn("words_removed", F.lit(0).cast("long")).schema)


def document_fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many words that took out."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
