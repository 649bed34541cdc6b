"""Repeated passages and strings against brute force over every window."""

import hashlib
import re
import time

import numpy as np
import pytest

from shelfcast.llm import repeats
from shelfcast.llm.passage_dedup import remove_repeated_passages
from shelfcast.llm.suffix_dedup import merge_runs, remove_repeated_strings


def brute(corpus, width, cut, join):
    tokens = sorted((i, cut(t or "")) for i, t, _ in corpus)
    first = {}
    for i, w in tokens:
        for p in range(len(w) - width + 1):
            first.setdefault(tuple(w[p : p + width]), i)
    out = {}
    for i, w in tokens:
        gone = [False] * len(w)
        for p in range(len(w) - width + 1):
            if first[tuple(w[p : p + width])] < i:
                gone[p : p + width] = [True] * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(w), sum(gone), spans, hashlib.sha256(join([x for x, g in zip(w, gone) if not g])).hexdigest())
    return out


@pytest.mark.parametrize("chunk", [2_000, 8 << 20])
def test_every_repeated_window_goes_and_nothing_else(docs, corpus, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeats, "PART_BYTES", 3 * chunk)
    monkeypatch.setattr(repeats, "SLICE", 1_000)
    want = brute(corpus, 13, lambda t: [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t)], b" ".join)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert got == {i: (n, gone, sha) for i, (n, gone, _, sha) in want.items()}
    want = brute(corpus, 50, lambda t: t.encode(), bytes)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_strings(docs).collect()}
    assert got == want


def test_no_documents(no_docs):
    assert remove_repeated_passages(no_docs).count() == remove_repeated_strings(no_docs).count() == 0


def test_loser_tree_merges_and_tells_common_prefixes():
    runs = [sorted([b"abca", b"abcb", b"zzzz"]), [], sorted([b"abcb", b"abd\0"]), [b"aaaa"]]
    common = lambda a, b: next((i for i in range(4) if a[i] != b[i]), 4)
    shared = [[0, *[common(a, b) for a, b in zip(r, r[1:])]] if r else [] for r in runs]
    order, places, prefixes = merge_runs([[int.from_bytes(x) for x in r] for r in runs], shared, 4)
    merged = [runs[r][p] for r, p in zip(order, places)]
    assert merged == sorted(x for r in runs for x in r)
    assert prefixes[1:] == [common(a, b) for a, b in zip(merged, merged[1:])]


def test_names_of_many_chunks_are_looked_up_as_fast_as_those_of_few():
    name = np.random.default_rng(1).integers(0, 1 << 31, 200_000, dtype=np.uint32) << np.uint32(1)

    def seconds(chunks):
        lists = np.array_split(np.concatenate([name, np.roll(name, 70_000)]), chunks)
        start = time.process_time()
        found = repeats.names_in_two(lists)
        assert sum(map(len, found)) >= 0.99 * 2 * len(name)
        return time.process_time() - start

    assert seconds(400) < 10 * seconds(4) + 0.2
