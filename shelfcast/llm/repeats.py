"""Finding every passage that an earlier document holds too, at any scale.

A *window* is a run of ``width`` symbols (bytes or words) of one document.  Each window is named
by the smallest hash among the shorter grams in it, so equal windows have equal names,
and neighbours mostly share theirs: a run of windows of one name is a *segment*.

1. Documents are dealt into chunks; each chunk reports the names in it.
2. Names found in two documents or more go back to the chunks that hold them.
3. Chunks send out the segments of these names alone, dealt by name.  Where a chunk holds
   a segment several times, only the earliest document's goes out; the others are settled.
4. Equal windows now meet in one place, where the caller's method compares them.
5. What it finds returns to the chunks, which hold the texts.

Texts move compressed, everything else as packed arrays, and no group grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.textops import BYTE_CODE, Words, mix, pick, powers, text_bytes
from shelfcast.session import ship_by_value

CHUNK_BYTES, PART_BYTES = 8 << 20, 24 << 20
SLICE = 1 << 20
_U = np.uint64


@dataclass(frozen=True)
class Windows:
    """Windows of ``width`` symbols, named by the grams of ``gram`` symbols in them."""

    width: int
    gram: int
    words: bool

    @property
    def span(self) -> int:
        """Grams in a window, and so the most windows in a segment."""
        return self.width - self.gram + 1


@dataclass
class Segments:
    """Runs of windows: the document's id and number in its chunk, first window, windows, and where the naming gram is."""

    doc_id: np.ndarray
    number: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    name: np.ndarray

    def take(self, at: np.ndarray) -> Segments:
        return Segments(*[getattr(self, f)[at] for f in self.__dataclass_fields__])


class Chunk:
    """The texts of one chunk in the order of their ids, and their symbols."""

    def __init__(self, table: pa.Table, scheme: Windows):
        ids, texts = [np.zeros(0, np.int64)], []
        for pack in table.select(["ids", "sizes", "bytes"]).to_pylist():
            ids.append(np.frombuffer(pack["ids"], np.int64))
            sizes = np.frombuffer(pack["sizes"], np.int64)
            raw = pa.decompress(pack["bytes"], int(sizes.sum()), codec="zstd") if sizes.sum() else pa.py_buffer(b"")
            offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64).tobytes())
            texts.append(pa.LargeStringArray.from_buffers(len(sizes), offsets, raw))
        rows = pa.table({"id": pa.array(np.concatenate(ids)), "text": pa.chunked_array(texts, pa.large_string())})
        rows = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("text", "ascending")]))
        self.doc_id, self.texts = rows["id"].to_numpy(), rows["text"].combine_chunks()
        self.raw, self.offsets = text_bytes(self.texts)
        self.scheme = scheme
        if scheme.words:
            self._cut_words()
            self.first = np.concatenate([[0], np.cumsum(self.count)])
        else:
            self.first = self.offsets

    def _cut_words(self) -> None:
        codes, start, end, count, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while at < len(self.texts):
            to = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + SLICE)) - 1)
            w = Words(self.texts.slice(at, to - at))
            codes.append(w.hashes())
            start.append(w.start + self.offsets[at])
            end.append(w.end + self.offsets[at])
            count.append(w.count)
            at = to
        self.codes, self.start, self.end, self.count = map(np.concatenate, (codes, start, end, count))

    def symbols(self, lo: int, hi: int) -> np.ndarray:
        return self.codes[lo:hi] if self.scheme.words else BYTE_CODE[self.raw[lo:hi]]

    def segments(self) -> Iterator[Segments]:
        """All segments, a slice of the chunk at a time."""
        width, gram, span = self.scheme.width, self.scheme.gram, self.scheme.span
        size = int(self.first[-1])
        for lo in range(0, max(size - width + 1, 0), SLICE):
            grams = _rolling(self.symbols(lo, min(size, lo + SLICE + width - 1)), gram)
            least = _smallest(grams, span)
            owner = np.repeat(np.arange(len(self.doc_id)), np.diff(np.clip(self.first, lo, lo + len(least))))
            inside = np.arange(lo, lo + len(least)) + width <= self.first[owner + 1]
            cut = np.ones(len(least), bool)
            cut[1:] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1]) | (owner[1:] != owner[:-1])
            begin = np.flatnonzero(cut & inside)
            # a segment ends where the next begins or its document has no more windows
            edge = np.flatnonzero(cut | ~inside)
            end = np.append(edge, len(least))[np.searchsorted(edge, begin, side="right")]
            name, anchor = least[begin], end - 1
            lost = np.flatnonzero(grams[anchor] != name)
            while len(lost):
                anchor[lost] += 1
                lost = lost[grams[anchor[lost]] != name[lost]]
            number = owner[begin]
            shift = lo - self.first[number]
            yield Segments(self.doc_id[number], number, begin + shift, end - begin, anchor + shift, mix(name) & ~_U(1))


def _rolling(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` codes, from those of half the length."""
    power = powers(n)

    def of(k: int) -> np.ndarray:
        if k == 1:
            return codes
        half = of(k // 2)
        size = len(codes) - k + 1
        out = half[:size] + half[k // 2 : k // 2 + size] * power[k // 2]
        return out if k % 2 == 0 else out + codes[k - 1 : k - 1 + size] * power[k - 1]

    out = of(n)
    out = (out ^ (out >> _U(31))) * _U(0xD6E8FEB86659FD93)
    return out ^ (out >> _U(32))


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` neighbours."""
    reach = 1
    while reach * 2 <= n:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (n - reach)], values[n - reach :]) if n > reach else values


def _part(name: np.ndarray, parts: int) -> np.ndarray:
    return ((name >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)


def _short(name: np.ndarray) -> np.ndarray:
    """31 bits of a name.  Parts hold a bounded number of names, so few others share them, and those only cost a comparison."""
    return (name & _U(0xFFFFFFFE)).astype(np.uint32)


def names_in_two(lists: list[np.ndarray]) -> list[np.ndarray]:
    """Of each chunk's short names those that two documents hold, in order; the lowest bit marks names that the chunk itself has in two.

    Each name is looked up once, so the work does not grow with chunks x names.
    """
    name = np.sort(np.concatenate(lists))
    twice, name = name[(name & 1) == 1] & ~np.uint32(1), name & ~np.uint32(1)
    found = np.unique(np.concatenate([twice, name[1:][name[1:] == name[:-1]]]))
    out = []
    for mine in lists:
        mine = np.unique(mine & ~np.uint32(1))
        at = np.searchsorted(found, mine)
        mine, at = mine[at < len(found)], at[at < len(found)]
        out.append(mine[found[at] == mine])
    return out


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays in one compressed blob; ``unpacked`` needs their types."""
    raw = b"".join(np.int64(len(a)).tobytes() + np.ascontiguousarray(a).tobytes() for a in arrays)
    return np.int64(len(raw)).tobytes() + pa.compress(raw, codec="zstd", asbytes=True)


def pack_segments(s: Segments, *more: np.ndarray) -> bytes:
    """The segments' numbers, starts and document ids, then ``more``; read with ``unpack_segments``."""
    numbers, row = np.unique(s.number, return_index=True)
    return packed(s.number.astype(np.int32), s.start, numbers.astype(np.int32), s.doc_id[row], *more)


def unpack_segments(blob: bytes, *types) -> list[np.ndarray]:
    """Document id of each segment, then the further arrays."""
    number, _, numbers, ids, *more = unpacked(blob, np.int32, np.int64, np.int32, np.int64, *types)
    return [ids[np.searchsorted(numbers, number)], *more]


def unpacked(blob: bytes, *types) -> list[np.ndarray]:
    raw = pa.decompress(blob[8:], int(np.frombuffer(blob[:8], np.int64)[0]), codec="zstd", asbytes=True)
    out, at = [], 0
    for t in types:
        n = int(np.frombuffer(raw, np.int64, 1, at)[0])
        out.append(np.frombuffer(raw, t, n, at + 8))
        at += 8 + n * np.dtype(t).itemsize
    return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a batch, compressed together per chunk."""
    codec = pa.Codec("zstd", compression_level=3)
    for batch in batches:
        chunk = batch.column(2).to_numpy()
        order = np.argsort(chunk, kind="stable")
        raw, offsets = text_bytes(batch.column(1).take(pa.array(order)))
        ids, sizes, chunk = batch.column(0).to_numpy()[order], np.diff(offsets), chunk[order]
        cuts = np.concatenate([np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])), [len(chunk)]]) if len(chunk) else np.zeros(1, int)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk[a]], pa.int32()), "ids": [ids[a:b].tobytes()], "sizes": [sizes[a:b].tobytes()],
                "bytes": [codec.compress(raw[offsets[a] : offsets[b]].tobytes(), asbytes=True)]})



def earlier_passages(
    docs: DataFrame, scheme: Windows, send: Callable[[Chunk, Segments], bytes],
    compare: Callable[[list[bytes]], list[np.ndarray]], finish: Callable[[Chunk, np.ndarray], dict], schema: str,
) -> DataFrame:
    """Judge every window of ``docs`` (``doc_id``, ``text``) against all documents with smaller ids.

    ``send`` packs segments of one chunk for the place where equal windows meet; ``compare`` takes all
    packs there and returns for each an array with one 64-bit mask per segment: bit j is set if the
    segment's window j also starts in a document with a smaller id.  ``finish`` gets a chunk and the
    mask of its symbols that lie in such windows, and returns the columns of ``schema``.
    """
    ship_by_value("shelfcast.llm")
    rows = pick(docs, "doc_id", "text").filter("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = max(1, math.ceil(total / CHUNK_BYTES)), max(1, math.ceil(total / PART_BYTES))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    texts = dealt.mapInArrow(_pack, "chunk int, ids binary, sizes binary, bytes binary")
    by_chunk = texts.groupBy("chunk")

    def report(key: tuple, table: pa.Table) -> pa.Table:
        names, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for s in Chunk(table, scheme).segments():
            names.append(s.name)
            owners.append(s.number)
        name, owner = np.concatenate(names), np.concatenate(owners)
        order = np.argsort(name, kind="stable")  # numbers stay in order within a name
        name, owner = name[order], owner[order]
        first = np.flatnonzero(np.append(True, name[1:] != name[:-1])) if len(name) else np.zeros(0, int)
        last = np.append(first, len(name))[1:] - 1
        name, twice = name[first], owner[first] != owner[last]
        short = _short(name) | twice.astype(np.uint32)
        cuts = np.searchsorted(_part(name, parts), np.arange(parts + 1))
        kept = [p for p in range(parts) if cuts[p + 1] > cuts[p]]
        return pa.table({"part": pa.array(kept, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(kept), pa.int32()),
                         "names": pa.array([short[cuts[p] : cuts[p + 1]].tobytes() for p in kept], pa.binary())})

    def common(key: tuple, table: pa.Table) -> pa.Table:
        out = [mine.tobytes() for mine in names_in_two([np.frombuffer(b, np.uint32) for b in table["names"].to_pylist()])]
        return pa.table({"part": table["part"], "chunk": table["chunk"], "names": pa.array(out, pa.binary())})

    def send_out(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        out: dict[str, list] = {"part": [], "chunk": [], "settled": [], "pack": []}
        shared = np.sort(np.concatenate([np.zeros(0, np.int64), *[
            np.frombuffer(r["names"], np.uint32) + (np.int64(r["part"]) << 32) for r in replies.select(["part", "names"]).to_pylist()]]))
        if table.num_rows and len(shared):
            chunk, number = Chunk(table, scheme), key[0].as_py()
            found = []
            for s in chunk.segments():
                key = _short(s.name) + (_part(s.name, parts) << 32)
                at = np.minimum(np.searchsorted(shared, key), len(shared) - 1)
                found.append(s.take(np.flatnonzero(shared[at] == key)))
            s = Segments(*[np.concatenate([getattr(x, f) for x in found]) for f in Segments.__dataclass_fields__]) if found else None
            if s is not None and len(s.start):
                settled = _held_earlier(chunk, s)
                own = s.take(np.flatnonzero(settled))
                out["part"].append(number % parts), out["settled"].append(True)
                out["pack"].append(packed(own.number.astype(np.int32), own.start, (_U(1) << own.count.astype(np.uint64)) - _U(1)))
                s = s.take(np.flatnonzero(~settled))
                part = _part(s.name, parts)
                order = np.argsort(part, kind="stable")
                used, cuts = np.unique(part[order], return_index=True)
                for p, mine in zip(used.tolist(), np.split(order, cuts[1:])):
                    out["part"].append(p), out["settled"].append(False)
                    out["pack"].append(send(chunk, s.take(mine)))
            out["chunk"] = [number] * len(out["part"])
        return pa.table({"part": pa.array(out["part"], pa.int32()), "chunk": pa.array(out["chunk"], pa.int32()),
                         "settled": pa.array(out["settled"], pa.bool_()), "pack": pa.array(out["pack"], pa.binary())})

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        settled = table["settled"].to_numpy()
        out = table["pack"].to_pylist()
        unsettled = np.flatnonzero(~settled)
        packs = [out[i] for i in unsettled]
        for i, mask in zip(unsettled, compare(packs) if packs else [], strict=True):
            number, start = unpacked(out[i], np.int32, np.int64)
            hit = np.flatnonzero(mask)
            out[i] = packed(number[hit], start[hit], mask[hit])
        return pa.table({"chunk": table["chunk"], "pack": pa.array(out, pa.binary())})

    def gather(key: tuple, table: pa.Table, results: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]]) for f in schema.split(", ")]).empty_table()
        chunk = Chunk(table, scheme)
        edge = np.zeros(int(chunk.first[-1]) + scheme.width + 1, np.int32)
        for blob in results["pack"].to_pylist():
            number, start, mask = unpacked(blob, np.int32, np.int64, np.uint64)
            at = chunk.first[number] + start
            for j in range(scheme.span):
                starts = at[(mask >> _U(j)) & _U(1) == 1] + j
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + scheme.width, -1)
        return pa.table(finish(chunk, np.cumsum(edge)[: int(chunk.first[-1])] > 0))

    named = by_chunk.applyInArrow(report, "part int, chunk int, names binary")
    replies = named.groupBy("part").applyInArrow(common, "part int, chunk int, names binary")
    sent = by_chunk.cogroup(replies.groupBy("chunk")).applyInArrow(send_out, "part int, chunk int, settled boolean, pack binary")
    results = sent.groupBy("part").applyInArrow(meet, "chunk int, pack binary")
    # one plan with a single shuffle of the texts, which all three passes over them read
    return by_chunk.cogroup(results.groupBy("chunk")).applyInArrow(gather, schema)


def _held_earlier(chunk: Chunk, s: Segments) -> np.ndarray:
    """Which segments equal, symbol for symbol, one of a document with a smaller id in the same chunk."""
    first = chunk.first[s.number] + s.start
    length = s.count + chunk.scheme.width - 1
    key = s.name + length.astype(np.uint64) + (s.anchor - s.start).astype(np.uint64) * _U(1 << 20)
    power = powers(int(length.max()) + 1)
    for j in range(int(length.max())):
        live = np.flatnonzero(length > j)
        at = first[live] + j
        key[live] += (chunk.codes[at] if chunk.scheme.words else BYTE_CODE[chunk.raw[at]]) * power[j]
    key = mix(key)
    order = np.lexsort((s.doc_id, key))
    group = np.append(True, key[order][1:] != key[order][:-1])
    least = s.doc_id[order][np.flatnonzero(group)][np.cumsum(group) - 1]
    out = np.zeros(len(key), bool)
    out[order] = s.doc_id[order] > least
    return out
