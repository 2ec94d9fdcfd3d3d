"""Repetition rules: how much of a text repeats itself, from its suffix array.

The suffixes of a document's word sequence are sorted by prefix doubling.
Neighbours in that order share the longest common prefixes, and runs of
neighbours with a common prefix of at least ``min_repeat_words`` words are the
intervals of the maximal repeated substrings.  The union of their spans gives
the covered share of the text, the longest common prefix the longest repeat.
A document is kept when both stay within their limits and the plain rules
(enough words, few repeated words) hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revlens.llm.common import blocks, read_corpus_table, text_bytes

SPACE = b"\t\n\x0b\x0c\r "
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
BLOCK_BYTES = 2_000_000


@dataclass(frozen=True)
class RepetitionLimits:
    """Limits of the repetition rules; words are runs of characters other than ASCII white space."""

    min_words: int = 20
    min_repeat_words: int = 8
    max_repeat_percent: int = 30
    max_covered_share: float = 0.3
    max_longest_repeat: int = 200


def longest_repeats(words: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, lengths): where a substring of at least ``min_length`` words starts that also starts elsewhere.

    ``words`` holds integers, equal for equal words.  The length is that of the
    longest such substring at the position.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank[n] = -1  # the end of the block, smaller than any word
    levels = [rank.astype(np.int32)]
    active = order[~(first & np.r_[first[1:], True])]
    step = 1
    repeated = active if min_length <= 1 else None
    while len(active):
        key = (rank[active] << 32) + rank[np.minimum(active + step, n)] + 1
        by_key = np.argsort(key, kind="stable")
        active, key = active[by_key], key[by_key]
        old = key >> 32
        index = np.arange(len(active))
        class_start = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], index, 0))
        first = np.r_[True, key[1:] != key[:-1]]
        group_start = np.maximum.accumulate(np.where(first, index, 0))
        rank[active] = old + group_start - class_start
        step *= 2
        if repeated is None and step * 2 > min_length:
            repeated = active[~(first & np.r_[first[1:], True])]
        active = active[~(first & np.r_[first[1:], True])]
        levels.append(rank.astype(np.int32))
    if repeated is None or not len(repeated):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    suffixes = repeated[np.argsort(rank[repeated], kind="stable")]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(left), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        same = ranks[left] == ranks[right]
        same &= (left < n) & (right < n)
        common[same] += 1 << level
        left[same] = np.minimum(left[same] + (1 << level), n)
        right[same] = np.minimum(right[same] + (1 << level), n)
    longest = np.maximum(np.r_[0, common], np.r_[common, 0])
    enough = longest >= min_length
    return suffixes[enough], longest[enough]


def text_measures(texts: list[bytes], limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """The measures of :func:`measure_repetition` for some texts, one array per column."""
    n_words, ids, total = np.zeros(len(texts), np.int64), [], 0
    word_chars, n_symbols, n_dup_lines = [], [], []
    for i, text in enumerate(texts):
        words = text.split()
        n_words[i] = len(words)
        # Numbering restarts its dictionary for each text but goes on counting, so no word equals one of another text.
        ids.append(np.fromiter(map({}.setdefault, words, count(total)), np.int64, len(words)))
        total += len(words)
        word_chars.append(len(text.translate(None, SPACE + CONTINUATION)))
        n_symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        n_dup_lines.append(len(lines) - len(set(lines)))
    ends = np.cumsum(n_words)
    covered, longest = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if total:
        starts, lengths = longest_repeats(np.concatenate(ids), limits.min_repeat_words)
        change = np.zeros(total + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + lengths, -1)
        inside = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
        covered = inside[ends] - inside[ends - n_words]
        np.maximum.at(longest, np.searchsorted(ends, starts, side="right"), lengths)
    return {"n_words": n_words, "word_chars": np.array(word_chars, np.int64),
            "n_symbols": np.array(n_symbols, np.int64), "n_dup_lines": np.array(n_dup_lines, np.int64),
            "n_repeat_words": covered, "longest_repeat": longest}


def verdicts(measures: dict[str, np.ndarray], limits: RepetitionLimits) -> tuple[np.ndarray, np.ndarray]:
    """(base_failed, kept) of measured texts."""
    n, repeated = measures["n_words"], measures["n_repeat_words"]
    base_failed = (n < limits.min_words) | (100 * repeated > limits.max_repeat_percent * n)
    kept = (~base_failed & (repeated <= limits.max_covered_share * n)
            & (measures["longest_repeat"] <= limits.max_longest_repeat))
    return base_failed, kept


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document with its measures and verdict.

    Columns: the id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word equal to an earlier line), n_repeat_words
    (words covered by repeated substrings), longest_repeat (words), base_failed
    (too few words or too many repeated), kept.  A NULL or blank text has no
    words and is not kept.  Repeated rows give repeated results; a NULL id
    stays NULL; an empty table gives an empty result.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for start, end in blocks(texts, BLOCK_BYTES):
                found = text_measures(texts[start:end], limits)
                base_failed, kept = verdicts(found, limits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *map(pa.array, found.values()),
                     pa.array(base_failed), pa.array(kept)], [id_col, *found, "base_failed", "kept"])

    selected = docs.select(id_col, text_col)
    id_type = selected.schema[0].dataType.simpleString()
    return selected.mapInArrow(measured, (
        f"`{id_col}` {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"))


def drop_repetitive(docs: DataFrame, text_col: str = "text",
                    limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules of :func:`measure_repetition`."""
    position = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(position))
            for start, end in blocks(texts, BLOCK_BYTES):
                kept = verdicts(text_measures(texts[start:end], limits), limits)[1]
                yield batch.slice(start, end - start).filter(pa.array(kept))

    return docs.mapInArrow(passing, docs.schema)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document of the corpus."""
    return measure_repetition(read_corpus_table(spark, data_dir, "documents"))
