import hashlib

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves):
    """Root, and per leaf the nodes beside its path, all in one list."""
    beside, at, row = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(row) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            if other < len(row):
                beside[i].append((other < place, row[other]))
            else:
                beside[i].append(None)
        row = [h(*row[k:k + 2]) for k in range(0, len(row), 2)]
        at = [place // 2 for place in at]
    return row[0], beside


def expected(rows, changed):
    langs, out = {}, {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        langs.setdefault(r[2], []).append(r)
    names = sorted(langs, key=lambda v: (v is not None, (v or "").encode()))
    subs = {n: tree([leaf(r) for r in langs[n]]) for n in names}
    root, top = tree([subs[n][0] for n in names])
    for k, n in enumerate(names):
        for r, path in zip(langs[n], subs[n][1]):
            now = leaf(changed.get(r[0], r))
            for step in path + top[k]:
                now = h(now) if step is None else h(step[1], now) if step[0] else h(now, step[1])
            out[r[0]] = (leaf(r), subs[n][0], root, h(*[s[1] for s in path + top[k] if s]), now, now == root)
    return out


@pytest.mark.parametrize("height", [1, 2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rows = [(i * 2, [None, "s", ""][i % 3], ["en", None, "de", "é"][0 if i % 2 else i % 4], None if i % 5 == 0 else i, None if i % 7 == 0 else "tß" * i)
            for i in range(45)] + [(None, None, "alone", None, None)]
    changed = {r[0]: r[:4] + ("other",) for r in rows[::4]}
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame([r + (7, "x") for r in rows], schema + ", pos int, tree string").repartition(3)
    leaves = docs.select("doc_id", "lang", manifest.leaf().alias("digest"),
                         F.when(F.col("doc_id").isin([i for i in changed if i is not None]), manifest.leaf({"text": F.lit("other")})).alias("changed"))
    got = {r.doc_id: tuple(r)[1:7] for r in manifest.manifest(leaves).collect()}
    assert got == expected(rows, {i: r for i, r in changed.items() if i is not None})


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, "en", "d1", None)] * 5 + [(2, "en", "d2", "d3")], "doc_id long, lang string, digest string, changed string")
    rows = manifest.manifest(docs).collect()
    assert len(rows) == 6 and len({r.root for r in rows}) == 1 and [r.doc_id for r in rows if not r.verified] == [2]
    assert manifest.manifest(docs.limit(0)).collect() == []


def test_a_version_shares_all_but_the_ancestors():
    levels = manifest.grow([f"d{i}" for i in range(11)], 4)
    old = levels[-1][0]
    new = manifest.with_leaf(old, 4, 9, "x")

    def nodes(n):
        return {id(n)}.union(*map(nodes, n.children))

    assert len(nodes(new) - nodes(old)) == 5
    assert new.digest == manifest.grow([f"d{i}" if i != 9 else "x" for i in range(11)], 4)[-1][0].digest
