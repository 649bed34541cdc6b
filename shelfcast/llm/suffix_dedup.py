"""Removing repeated byte strings by a distributed merge sort of suffixes.

Each chunk sorts its suffixes and sends them out as front-coded runs: of each suffix only what
differs from the one before.  Where runs meet, a loser tree merges them.  It
carries the length of the prefix that a suffix shares with the last one put out, so most
matches are decided by two numbers, and none looks at a known prefix again.  The merged order
comes with the shared prefixes of neighbours, and equal strings are
neighbours in it.

Suffixes start only at the bytes that name a window (see ``repeats``), one for about 14 bytes of text; what a
window holds before that byte travels with the suffix and is compared apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.repeats import Chunk, Segments, Windows, earlier_passages, pack_segments, unpack_segments
from shelfcast.llm.textops import BYTE_CODE, mix
from shelfcast.session import join_path

#: A string of this many bytes that an earlier document holds too is removed.
SPAN_BYTES = 50
SCHEME = Windows(width=SPAN_BYTES, gram=24, words=False)


def front_code(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted rows of bytes as shared prefix lengths and the bytes after them."""
    shared = np.zeros(len(rows), np.uint8)
    if len(rows) > 1:
        differs = rows[1:] != rows[:-1]
        shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]]


def front_decode(shared: np.ndarray, tails: np.ndarray, width: int) -> np.ndarray:
    rows = np.zeros((len(shared), width), np.uint8)
    own = np.arange(width) >= shared[:, None]
    rows[own] = tails
    number = np.arange(len(shared))
    for c in range(width):
        rows[:, c] = rows[np.maximum.accumulate(np.where(own[:, c], number, 0)), c]
    return rows


def merge_runs(keys: Sequence[Sequence[int]], shared: Sequence[Sequence[int]], width: int) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs with a loser tree that knows common prefixes.

    Keys are strings of ``width`` bytes read as big-endian numbers; ``shared`` holds the prefix length that
    each has in common with the one before in its run.  Returns, in merged order, each key's
    run, its place there and the prefix it shares with the key before it.
    """
    leaves = 1 << max(0, (len(keys) - 1).bit_length())
    keys, shared = [*keys, *[()] * (leaves - len(keys))], [*shared, *[()] * (leaves - len(shared))]
    place, head = [0] * leaves, [k[0] if len(k) else 0 for k in keys]
    loser, known = [0] * leaves, [-1] * leaves
    runs, places, prefixes = [], [], []

    # A contender is (run, prefix it shares with the last winner); -1 is an exhausted run, which loses to all.
    def duel(a: tuple[int, int], b: tuple[int, int], node: int) -> tuple[int, int]:
        if a[1] == b[1] >= 0:
            x, y = head[a[0]], head[b[0]]
            common = width - ((x ^ y).bit_length() + 7) // 8
            a, b = (a, (b[0], common)) if x <= y else (b, (a[0], common))
        elif a[1] < b[1]:
            a, b = b, a
        loser[node], known[node] = b
        return a

    level = [(r, 0 if len(keys[r]) else -1) for r in range(leaves)]
    while len(level) > 1:
        half = len(level) // 2
        level = [duel(level[2 * i], level[2 * i + 1], half + i) for i in range(half)]
    run, prefix = level[0]
    while prefix >= 0:
        runs.append(run)
        places.append(at := place[run])
        prefixes.append(prefix)
        place[run] = at = at + 1
        if at < len(keys[run]):
            head[run], prefix = keys[run][at], shared[run][at]
        else:
            prefix = -1
        node = (run + leaves) >> 1
        while node:
            other = known[node]
            if prefix < other:
                loser[node], known[node], run, prefix = run, prefix, loser[node], other
            elif prefix == other and prefix >= 0:
                x, y = head[run], head[loser[node]]
                common = width - ((x ^ y).bit_length() + 7) // 8
                if x <= y:
                    known[node] = common
                else:
                    loser[node], known[node], run = run, common, loser[node]
            node >>= 1
    return runs, places, prefixes


def _send(chunk: Chunk, s: Segments) -> bytes:
    width = SPAN_BYTES
    back, at = s.anchor - s.start, chunk.first[s.number] + s.anchor
    length = s.count - 1 + width - back
    column = np.arange(width)
    rows = chunk.raw[np.minimum(at[:, None] + column, len(chunk.raw) - 1)] * (column < length[:, None])
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{width}").ravel(), kind="stable")
    shared, tails = front_code(rows[order])
    back, at = back[order], at[order]
    column = np.arange(1, SCHEME.span)
    before = chunk.raw[np.maximum(at[:, None] - column, 0)][column <= back[:, None]]
    return pack_segments(s.take(order), s.count[order].astype(np.uint8), back.astype(np.uint8), shared, tails, before)


def _compare(packs: list[bytes]) -> list[np.ndarray]:
    width = SPAN_BYTES
    fields = [unpack_segments(p, *[np.uint8] * 5) for p in packs]
    keys = []
    for _, _, _, shared, tails, _ in fields:
        raw = front_decode(shared, tails, width).tobytes()
        keys.append([int.from_bytes(raw[i : i + width]) for i in range(0, len(raw), width)])
    runs, places, prefixes = merge_runs(keys, [f[3].tolist() for f in fields], width)
    del keys
    offset = np.concatenate([[0], np.cumsum([len(f[0]) for f in fields])])
    order = offset[np.array(runs, np.int64)] + np.array(places, np.int64)
    prefix = np.array(prefixes, np.int64)
    doc, count, back, before = (np.concatenate([f[k] for f in fields]) for k in (0, 1, 2, 5))
    back, count = back.astype(np.int64), count.astype(np.int64)
    left_at = (np.cumsum(back) - back)[order]
    doc, count, back = doc[order], count[order], back[order]
    left, mask = np.zeros(len(doc), np.uint64), np.zeros(len(doc), np.uint64)
    for d in range(SCHEME.span):
        # windows that start d bytes before their suffix: equal if width - d bytes after and d bytes before are
        if d:
            has = np.flatnonzero(back >= d)
            left[has] = mix(left[has] + BYTE_CODE[before[left_at[has] + d - 1]])
        live = np.flatnonzero((back >= d) & (back - d < count))
        if not len(live):
            continue
        group = np.cumsum(prefix < width - d)[live]
        key = mix(left[live] + group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        by_key = np.argsort(key)
        start = np.flatnonzero(np.append(True, key[by_key][1:] != key[by_key][:-1]))
        least = np.repeat(np.minimum.reduceat(doc[live][by_key], start), np.diff(np.append(start, len(live))))
        later = live[by_key[doc[live][by_key] > least]]
        mask[later] |= np.uint64(1) << (back[later] - d).astype(np.uint64)
    out = np.zeros(len(mask), np.uint64)
    out[order] = mask
    return np.split(out, offset[1:-1])


def _finish(chunk: Chunk, removed: np.ndarray) -> dict:
    kept = chunk.raw[~removed]
    gone = np.concatenate([[0], np.cumsum(removed)])
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    starts = chunk.first[:-1][np.diff(chunk.first) > 0]
    begins[starts] = removed[starts]
    spans = np.concatenate([[0], np.cumsum(begins)])[chunk.first]
    bounds = chunk.first - gone[chunk.first]
    pieces = [kept[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return {"doc_id": pa.array(chunk.doc_id), "n_bytes": pa.array(np.diff(chunk.first)), "n_removed": pa.array(np.diff(gone[chunk.first])),
            "n_spans": pa.array(np.diff(spans)), "kept_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in pieces], pa.string()),
            "kept": pa.array(pieces, pa.binary())}


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the byte strings that a document with a smaller id holds.

    Every byte that lies in 50 bytes which also stand in a smaller ``doc_id`` goes; what is judged is the input,
    not what is left.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), and the remaining bytes as ``kept`` with their ``kept_sha256``; they may end within a character.
    A NULL text is empty; rows without an id are left out; rows that share an id do not
    remove each other; an empty table gives no rows; other columns are ignored.
    """
    return earlier_passages(docs, SCHEME, _send, _compare, _finish,
                            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated strings leaves of every document."""
    return remove_repeated_strings(spark.read.parquet(join_path(tables_dir, "documents.parquet"))).drop("kept")
