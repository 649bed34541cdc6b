"""Quality rules on repetition: how much of a text lies in passages that it repeats.

Rolling hashes over the words of each text, at several n-gram lengths, find the
n-grams that occur twice or more; the characters that they cover, and those of
repeated lines, are measured as shares of the text.  A text that repeats too
much at any length is refused.  All texts of an Arrow batch are judged together
in numpy; no text is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.textops import BYTE_CODE, Words, covered, mix, pick, powers, small_batches, windows
from shelfcast.session import join_path, ship_by_value

#: Greatest share of a text's word characters that may lie in repeated n-grams of each length.
NGRAM_LIMITS = {5: 0.30, 10: 0.20}
#: Greatest share of a text's word characters that may lie in lines seen earlier in the text.
LINE_LIMIT = 0.30
MIN_WORDS = 50
SYMBOLS = b"[#*$%&|<>]"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, dup_line_share double, repeat_share_5 double, repeat_share_10 double")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _repeats(h: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-gram that its own text holds twice or more."""
    grams, at = windows(h, text, n)
    twice = _repeated(mix(grams + text[at].astype(np.uint64)))
    return covered(at[twice], n, len(h))


def _earlier_lines(w: Words, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per line with a word: its text's number; and per word: is its line equal to an earlier one?

    Equal means equal in every byte, so blanks at the ends count too.
    """
    size = len(w.raw)
    if not len(w.start):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    begins = np.zeros(size + 1, bool)
    begins[w.offsets[:-1]] = True
    begins[1:] |= np.append(w.raw == 10, False)[:-1]
    start = np.flatnonzero(begins[:size])
    length = np.diff(np.append(start, size))
    newline = w.raw[start + length - 1] == 10
    code = BYTE_CODE[w.raw] * powers(int(length.max()) + 1)[np.arange(size) - np.repeat(start, length)]
    code *= w.raw != 10
    key = mix(np.add.reduceat(code, start) + (length - newline).astype(np.uint64))
    line_of_word = np.searchsorted(start, w.start, side="right") - 1
    used = np.unique(line_of_word)
    text = np.searchsorted(w.offsets, start[used], side="right") - 1
    key = mix(key[used] + text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(used), bool)
    again[order[1:][key[order][1:] == key[order][:-1]]] = True
    return text[again], again[np.searchsorted(used, line_of_word)]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        w = Words(batch.column(1))
        h, n = w.hashes(), batch.num_rows
        total = lambda owner, weight=None: np.bincount(owner, weight, minlength=n)
        start_of_char = np.concatenate([[0], np.cumsum(((w.raw & 0xC0) != 0x80) & w.ink)])
        chars = start_of_char[w.end] - start_of_char[w.start]
        symbol = np.flatnonzero(np.isin(w.raw, np.frombuffer(SYMBOLS[1:-1], np.uint8)))
        word_chars = total(w.text, chars)
        share = lambda mask: total(w.text[mask], chars[mask]) / np.maximum(word_chars, 1)
        dup_lines, in_dup_line = _earlier_lines(w, h)
        repeat_words = total(w.text[_repeats(h, w.text, 3)])
        line_share = share(in_dup_line)
        shares = {k: share(_repeats(h, w.text, k)) for k in NGRAM_LIMITS}
        failed = (w.count < MIN_WORDS) | (100 * repeat_words > 50 * w.count)
        kept = ~failed & (line_share <= LINE_LIMIT)
        for k, limit in NGRAM_LIMITS.items():
            kept &= shares[k] <= limit
        longs = [w.count, word_chars, total(np.searchsorted(w.offsets, symbol, side="right") - 1),
                 total(dup_lines), repeat_words]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), *[pa.array(x.astype(np.int64)) for x in longs],
             pa.array(failed), pa.array(kept), pa.array(line_share), *[pa.array(x) for x in shares.values()]],
            names=[x.split()[0] for x in SCHEMA.split(", ")])


def repetition_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its counts, shares and verdict.

    ``base_failed``: fewer than 50 words, or over half of the words in 3-word
    windows that the text holds twice.  ``kept`` also asks that repeated lines and
    longer repeated n-grams stay under their limits.  A NULL or empty text has no
    words and fails; repeated rows are judged one by one; an empty table gives no
    rows; other columns are ignored.
    """
    ship_by_value("shelfcast.llm")
    return pick(docs, "doc_id", "text").mapInArrow(_judge, SCHEMA)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repetition verdict of every document."""
    return repetition_quality(spark.read.parquet(join_path(tables_dir, "documents.parquet")))
