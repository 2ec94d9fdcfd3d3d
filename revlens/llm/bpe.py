"""Byte-level BPE encoding and decoding with a pair occurrence index.

A text falls apart into units that merges never cross.  The units that a
partition meets for the first time are laid out side by side, every pair of
neighbouring symbols is mapped to all its positions, and the merge ranks that
occur are applied in ascending order; each merge updates the lists of the
pairs to its left and right.  Units already encoded are looked up.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from revlens.llm.common import blocks, read_corpus_table, text_bytes

SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
UNIT = re.compile(f" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# The split pattern that belongs to the vocabulary.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MAX_CACHED_UNITS = 400_000
BLOCK_BYTES = 8_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte, mapped to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> dict:
    """What the encoder needs of a tokenizer file: merges by symbol pair, bytes by id, special tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    to_byte, vocab = byte_characters(), stored["model"]["vocab"]
    token_bytes = {i: bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
                   for token, i in vocab.items()}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    token_bytes |= {i: content.encode() for content, i in special.items()}
    pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in stored["model"]["merges"]]
    return {"merges": Merges([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]),
            "token_bytes": [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)],
            "bytes": np.array([vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]),
            "special": special}


class Merges:
    """The merge rules as arrays: sorted symbol pairs, and the rank of each; by rank, the pair and its merged symbol."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.by_rank = merges
        pairs = np.array([a << 32 | b for a, b, _ in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 where there is none; negative symbols have none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], -1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values of an array of non-negative integers."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def apply_merges(pieces: list[bytes], byte_ids: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """(ids, n_ids): the token ids of all pieces in order, and their number for each piece."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths + 1) - 1
    symbols = np.full(int(ends[-1]) + 2 if len(pieces) else 1, -1, np.int64)  # -1 ends a piece: no pair reaches over it
    inside = np.ones(len(symbols), bool)
    inside[ends] = inside[-1] = False
    symbols[inside] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.arange(1, len(symbols) + 1)
    before = np.arange(-1, len(symbols) - 1)
    positions: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def index(left: np.ndarray) -> None:
        """Add the pairs that start at ``left`` to the lists of their ranks."""
        ranks = merges.lookup(symbols[left], symbols[after[left]])
        left, ranks = left[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        left, ranks = left[order], ranks[order]
        starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(ranks) else []
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank not in positions:
                positions[rank] = []
                heapq.heappush(active, rank)
            positions[rank].append(left[start:end])

    index(np.arange(len(symbols) - 1))
    while active:
        rank = heapq.heappop(active)
        a, b, merged = merges.by_rank[rank]
        found = positions.pop(rank)
        at = found[0] if len(found) == 1 else distinct(np.concatenate(found))
        at = at[(symbols[at] == a) & (symbols[after[at]] == b)]  # others were used by earlier merges
        if a == b and len(at) > 1:  # in a run of equal symbols every second pair merges, from the left
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.r_[True, after[at[:-1]] != at[1:]], order, 0))
            at = at[(order - run) % 2 == 0]
        used = after[at]
        follows = after[used]
        symbols[at], symbols[used] = merged, -2
        after[at], before[follows] = follows, at
        left = before[at]
        index(distinct(np.concatenate((left[left >= 0], at))))
    left_over = symbols[symbols != -2]
    return (left_over[left_over >= 0],
            np.diff(np.flatnonzero(left_over == -1)[:len(pieces)], prepend=-1) - 1)


class Encoder:
    """Encodes the texts of one partition; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary
        self.units: dict[str, bytes] = {}
        special = sorted(vocabulary["special"], key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _learn(self, units: list[str]) -> None:
        """Encode units not met before; each distinct piece of them once."""
        if not units:
            return
        # A word of letters alone, with or without the space before it, is one piece.
        split = [None if unit[unit[0] == " ":].isalpha() else PIECE.findall(unit) for unit in units]
        pieces = dict.fromkeys(unit for unit, own in zip(units, split) if own is None)
        pieces = list(pieces | dict.fromkeys(chain.from_iterable(filter(None, split))))
        ids, n_ids = apply_merges([piece.encode() for piece in pieces], self.vocabulary["bytes"],
                                  self.vocabulary["merges"])
        encoded, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(n_ids)).tolist()
        of_piece = {piece: encoded[start:end] for piece, start, end in zip(pieces, [0, *ends], ends)}
        for unit, own in zip(units, split):
            self.units[unit] = of_piece[unit] if own is None else b"".join([of_piece[piece] for piece in own])

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.units) > MAX_CACHED_UNITS:
            self.units = {}
        split = []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            split.append([part if i % 2 else UNIT.findall(part) for i, part in enumerate(parts)])
        new: set[str] = set()
        for parts in split:
            for part in parts[::2]:
                new.update(part)
        self._learn(list(new - self.units.keys()))
        return [b"".join(self.vocabulary["special"][part].to_bytes(4, "little") if i % 2
                         else b"".join(map(self.units.__getitem__, part)) for i, part in enumerate(parts))
                for parts in split]


def decode(ids: bytes, token_bytes: list[bytes]) -> str:
    """The text of encoded ids, special tokens included."""
    return b"".join(map(token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns the id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text in UTF-8) and, with
    ``keep_ids``, token_ids.  NULL counts as empty and has no tokens.  Special
    tokens written in a text become their own ids.  Repeated rows give repeated
    results; a NULL id stays NULL.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_bytes = Encoder(vocabulary.value), vocabulary.value["token_bytes"]
        for whole in batches:
            for start, end in blocks(text_bytes(whole.column(1)), BLOCK_BYTES):
                batch = whole.slice(start, end - start)
                ids = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
                columns = [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                           pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                           pa.array([hashlib.sha256(decode(x, token_bytes).encode()).hexdigest() for x in ids])]
                if keep_ids:
                    columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids],
                                            pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * keep_ids]
    selected = docs.select(id_col, text_col)
    return selected.mapInArrow(encoded, (
        f"`{id_col}` {selected.schema[0].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
        "decoded_sha256 string" + ", token_ids array<int>" * keep_ids))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return encode_texts(read_corpus_table(spark, data_dir, "documents"), default_vocabulary(), keep_ids=False)
