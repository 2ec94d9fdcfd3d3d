"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed with a rolling polynomial; of each
window of ``window`` consecutive hashes the smallest is chosen, the rightmost
on ties, and each chosen hash is kept once with its position.  Two texts that
share ``gram + window - 1`` consecutive characters therefore share a
fingerprint entry.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GRAM = 10
WINDOW = 24
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Winnower:
    """Chooses the fingerprint entries of texts; keeps the power tables between calls."""

    def __init__(self, gram: int = GRAM, window: int = WINDOW):
        self.gram, self.window = gram, window
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            size = 1 << n.bit_length()
            for name, base in (("powers", BASE), ("inverses", BASE_INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))

    def choose(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, positions) of the chosen grams, both uint32, in text order.

        A text shorter than one gram counts as a single gram; an empty text has none.
        """
        hashes, positions, _ = self.choose_from(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        return (hashes >> np.uint64(32)).astype(np.uint32), positions.astype(np.uint32)

    def choose_from(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(64-bit hashes, positions, first windows) of the chosen grams of any unsigned integers.

        The i-th gram is the choice of the windows from its first window up to the next gram's.
        """
        n = len(symbols)
        if not n:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._grow(n + 1)
        gram = min(self.gram, n)
        terms = symbols.astype(np.uint64)
        terms += np.uint64(1)
        terms *= self.powers[:n]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        hashes = sums[gram:] - sums[:-gram]
        hashes *= self.inverses[:len(hashes)]  # the same gram hashes alike wherever it stands
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        least = hashes & np.uint64(0xFFFFFFFF00000000)
        least |= np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)  # ties go to the rightmost
        window, span = min(self.window, len(hashes)), 1
        while span * 2 <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < window:
            least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        positions = (np.uint64(0xFFFFFFFF) - (least[first] & np.uint64(0xFFFFFFFF))).astype(np.int64)
        return hashes[positions], positions, first


def encode_fingerprint(hashes: np.ndarray) -> str:
    """Chosen hashes as text: base64 of 32-bit little-endian integers, in text order."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode("ascii")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two fingerprints' distinct hashes, 0 to 1; two empty fingerprints are alike."""
    one, other = set(a.tolist()), set(b.tolist())
    return len(one & other) / len(one | other) if one or other else 1.0


def fingerprint_versions(texts: DataFrame, id_col: str, text_col: str, other_cols: list[str],
                         gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    Returns the id, ``fingerprint``, ``positions`` (0-based character positions
    of its entries), and for each other column ``c``: ``fingerprint_c`` and
    ``like_c``, its likeness to the text.  NULL counts as empty; empty texts
    have empty fingerprints.  Equal texts have equal fingerprints.  Repeated
    rows give repeated results, a NULL id stays NULL.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(gram, window)
        for batch in batches:
            rows = []
            for versions in zip(*(column.to_pylist() for column in batch.columns[1:])):
                (hashes, positions), *others = [winnower.choose(text or "") for text in versions]
                row = [encode_fingerprint(hashes), positions.astype(np.int32)]
                for other, _ in others:
                    row += [encode_fingerprint(other), likeness(hashes, other)]
                rows.append(row)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [
                pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    selected = texts.select(id_col, text_col, *other_cols)
    names = [id_col, "fingerprint", "positions"]
    kinds = [pa.string(), pa.list_(pa.int32())]
    schema = f"`{id_col}` {selected.schema[0].dataType.simpleString()}, fingerprint string, positions array<int>"
    for column in other_cols:
        names += [f"fingerprint_{column}", f"like_{column}"]
        kinds += [pa.string(), pa.float64()]
        schema += f", `fingerprint_{column}` string, `like_{column}` double"
    return selected.mapInArrow(compared, schema)
