"""Removing repeated passages by relative Lempel-Ziv parsing.

The corpus is dealt by content into reference blocks, each with an index of the word windows
in it.  Documents are parsed greedily against the blocks: where a window stands in an earlier
document, a factor starts there and runs on as long as both texts agree; the
window that crosses the factor's end is looked up afresh, so no repeat is lost
between two factors.  Factors of a whole window or more are duplicate spans.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.repeats import Chunk, Segments, Windows, earlier_passages, pack_segments, unpack_segments
from shelfcast.llm.textops import mix, powers
from shelfcast.session import join_path

#: A span of this many words that an earlier document holds too is removed.
SPAN_WORDS = 13
SCHEME = Windows(width=SPAN_WORDS, gram=5, words=True)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for ``length[0]`` places, then the same for the next."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def _send(chunk: Chunk, s: Segments) -> bytes:
    words = chunk.codes[_ranges(chunk.first[s.number] + s.start, s.count + SPAN_WORDS - 1)]
    return pack_segments(s, s.count.astype(np.uint8), words)


def parse_block(doc: np.ndarray, count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Factor the segments of one reference block against each other.

    Segment i belongs to document ``doc[i]`` and has ``count[i]`` windows; their words follow one another in
    ``words``.  Bit j of the result is set if window j lies in a factor copied from a smaller document.
    """
    size = count + SPAN_WORDS - 1
    begin = np.cumsum(size) - size
    at = _ranges(begin, count)
    owner = np.repeat(np.arange(len(count)), count)
    key, power = np.zeros(len(at), np.uint64), powers(SPAN_WORDS)
    for k in range(SPAN_WORDS):
        key += mix(words[at + k]) * power[k]
    # the index: for each window, its first occurrence in the earliest document
    order = np.lexsort((doc[owner], key))
    new = np.append(True, key[order][1:] != key[order][:-1])
    source = np.empty(len(at), np.int64)
    source[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    first_window = np.cumsum(count) - count

    mask, place, live = np.zeros(len(count), np.uint64), np.zeros(len(count), np.int64), np.arange(len(count))
    while len(live):
        window = first_window[live] + place[live]
        copied = doc[owner[source[window]]] < doc[live]
        place[live[~copied]] += 1
        mine, from_ = live[copied], source[window[copied]]
        growing = np.arange(len(mine))
        while len(growing):
            s = mine[growing]
            mask[s] |= np.uint64(1) << place[s].astype(np.uint64)
            place[s] += 1
            from_[growing] += 1
            ref = from_[growing]
            on = (place[s] < count[s]) & (ref < len(at))
            on[on] = owner[ref[on]] == owner[ref[on] - 1]
            on[on] = words[at[ref[on]] + SPAN_WORDS - 1] == words[begin[s[on]] + place[s[on]] + SPAN_WORDS - 1]
            growing = growing[on]
        live = live[place[live] < count[live]]
    return mask


def _compare(packs: list[bytes]) -> list[np.ndarray]:
    runs = [unpack_segments(p, np.uint8, np.uint64) for p in packs]
    doc, count, words = (np.concatenate([r[k] for r in runs]) for k in range(3))
    mask = parse_block(doc, count.astype(np.int64), words)
    return np.split(mask, np.cumsum([len(r[0]) for r in runs])[:-1])


def _finish(chunk: Chunk, removed: np.ndarray) -> dict:
    kept = np.flatnonzero(~removed)
    length = chunk.end[kept] - chunk.start[kept] + 1
    text = np.append(chunk.raw, np.uint8(32))[_ranges(chunk.start[kept], length)]
    ends = np.cumsum(length)
    text[ends - 1] = 32
    bounds = np.concatenate([[0], ends])[np.searchsorted(kept, chunk.first)]
    gone = np.concatenate([[0], np.cumsum(removed)])[chunk.first]
    digests = [hashlib.sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return {"doc_id": pa.array(chunk.doc_id), "n_words": pa.array(np.diff(chunk.first)), "n_removed": pa.array(np.diff(gone)),
            "kept_sha256": pa.array(digests, pa.string()),
            "kept_text": pa.array([text[a : max(a, b - 1)].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())}


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the passages that a document with a smaller id holds.

    Every word that lies in 13 consecutive words which also stand in a smaller ``doc_id`` goes; what is
    judged is the input, not what is left.  Returns ``doc_id``, ``n_words``, ``n_removed``, and the
    kept words, joined by single spaces, as ``kept_text`` with their ``kept_sha256``.  A NULL text is
    empty; rows without an id are left out; rows that share an id do not remove
    each other; an empty table gives no rows; other columns are ignored.
    """
    return earlier_passages(docs, SCHEME, _send, _compare, _finish,
                            "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passage removal leaves of every document."""
    return remove_repeated_passages(spark.read.parquet(join_path(tables_dir, "documents.parquet"))).drop("kept_text")
