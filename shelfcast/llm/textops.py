"""Words, hashes and sizes of whole texts, shared by the corpus operators.

A *word* is a run of characters other than space and the controls tab to
carriage return.  ``Words`` cuts a whole Arrow batch of texts at once, so the
cost per text stays small however short the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Rows that one side of a join may have to be sent to every executor.
BROADCAST_ROWS = 500_000

_U = np.uint64
_RNG = np.random.default_rng(20240229)
#: One random odd number per byte value, and the powers that mark a byte's place in its word.
BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BASE = _U(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the n + 1 offsets of its texts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: int, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one text that is longer."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a batch of texts: byte range, text number and 64-bit hash of each."""

    def __init__(self, texts: pa.Array):
        self.raw, self.offsets = text_bytes(texts)
        raw = self.raw
        ink = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
        first = ink.copy()
        first[1:] &= ~ink[:-1]
        starts = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[starts] = ink[starts]
        last = ink.copy()
        last[:-1] &= ~ink[1:] | first[1:]
        self.ink = ink
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.text = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.count = np.bincount(self.text, minlength=len(self.offsets) - 1)
        self.first = np.concatenate([[0], np.cumsum(self.count)])

    def hashes(self) -> np.ndarray:
        if not len(self.start):
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        bounds = np.concatenate([[0], self.start, [len(self.raw)]])
        place = np.arange(len(self.raw)) - np.repeat(bounds[:-1], np.diff(bounds))
        code = BYTE_CODE[self.raw]
        code *= powers(int(length.max()) + 1)[np.minimum(place, length.max())]
        code *= self.ink
        return mix(np.add.reduceat(code, self.start) + length.astype(np.uint64))


def windows(h: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` consecutive words of one text, and where each run starts."""
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    p = powers(n)
    total = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        total += h[k : len(h) - n + 1 + k] * p[k]
    at = np.flatnonzero(owner[: len(total)] == owner[n - 1 :])
    return mix(total[at]), at


def covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``n`` that starts in ``at``."""
    edge = np.bincount(at, minlength=size + n + 1) - np.concatenate(
        [np.zeros(n, np.int64), np.bincount(at, minlength=size + n + 1)[:-n]])
    return np.cumsum(edge)[:size] > 0


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL, as a long."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sized(df: DataFrame) -> DataFrame:
    """Let Spark broadcast a stored table of few rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, so that no other column of the table can clash with an operator's own."""
    return df.select(*[F.col(f"`{n}`") for n in names])
