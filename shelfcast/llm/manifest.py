"""Merkle manifest of a dataset: one root digest for all rows, a proof for each row, and the root that any change gives.

Rows of one ``lang`` are the leaves of a tree, in ascending order of ``doc_id``.  While several nodes remain, every two
neighbours become the digest of both; a last one without a neighbour is digested alone.  The roots of the languages,
null first, are the leaves of a last tree of the same kind.

A tree is cut into aligned blocks of ``2 ** HEIGHT`` nodes, so a task holds one block however large a language is.
The digests of the blocks are the nodes of the next round, until a block holds all.  On the way back every block gets
the nodes beside its own path to the root.

A changed row makes a new version of the tree.  Versions are persistent: the new one copies only the ancestors of the
changed leaf and shares every other node, first in the leaf's block and then along the block's path through the upper
rounds.  Versions need nothing from each other, so each is finished where its leaf lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import cut_lineage, ship_by_value

#: Columns that a leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that a block spans.
HEIGHT = 10

ship_by_value(__name__)


def leaf(changed: Mapping[str, Column] | None = None) -> Column:
    """Digest of a row's ``FIELDS``, with the values in ``changed`` in place of some.

    Each value stands with its length in bytes, and null as ``-``, so that no two rows read alike.
    """
    values = [(changed or {}).get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Node(NamedTuple):
    """A node of a persistent tree; a version of the tree is its root."""

    digest: str
    children: tuple = ()


def grow(leaves: Sequence[str], height: int) -> list[list[Node]]:
    """All levels of the tree over ``leaves``, up to ``height`` above them."""
    levels = [[Node(d) for d in leaves]]
    for _ in range(height):
        row = levels[-1]
        pairs = [tuple(row[i:i + 2]) for i in range(0, len(row), 2)]
        levels.append([Node(digest([n.digest for n in pair]), pair) for pair in pairs])
    return levels


def with_leaf(node: Node, height: int, at: int, changed: str) -> Node:
    """The version of the tree in which leaf ``at`` is ``changed``; all but the leaf's ancestors are shared."""
    if not height:
        return Node(changed)
    side = at >> (height - 1) & 1
    children = tuple(with_leaf(n, height - 1, at, changed) if i == side else n for i, n in enumerate(node.children))
    return Node(digest([n.digest for n in children]), children)


def siblings(levels: Sequence[Sequence[Node]], at: int) -> list[str]:
    """The node beside the path from leaf ``at`` on every level, empty where there is none."""
    return [row[at >> i ^ 1].digest if (at >> i ^ 1) < len(row) else "" for i, row in enumerate(levels[:-1])]


def fold(start: str, at: int, beside: Sequence[str]) -> str:
    """The root that a leaf at place ``at`` and the nodes beside its path give."""
    for i, other in enumerate(beside):
        start = digest((other, start) if at >> i & 1 else (start, other))
    return start


def levels_of(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    return (size - 1).bit_length()


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.shiftright("pos", HEIGHT)).groupBy("tree", "block")


def _grown(block: pa.Table) -> tuple[pa.Table, list[list[Node]]]:
    """A block in order, and its tree."""
    block = block.sort_by("pos")
    height = min(HEIGHT, levels_of(block.column("size")[0].as_py()))
    return block, grow(block.column("digest").to_pylist(), height)


def _block_root(block: pa.Table) -> pa.Table:
    block, levels = _grown(block)
    first = block.slice(0, 1).to_pylist()[0]
    node = {"tree": first["tree"], "pos": first["block"], "size": (first["size"] - 1 >> HEIGHT) + 1, "digest": levels[-1][0].digest}
    return pa.Table.from_pylist([node], NODES)


def _path_rows(block: pa.Table, above: pa.Table) -> pa.Table:
    block, levels = _grown(block)
    up = above.to_pylist()[0]
    return pa.Table.from_pylist([{"tree": up["tree"], "pos": pos, "beside": siblings(levels, i) + up["beside"], "top": up["top"]}
                                 for i, pos in enumerate(block.column("pos").to_pylist())], PATHS)


NODES = pa.schema([("tree", pa.int32()), ("pos", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
PATHS = pa.schema([("tree", pa.int32()), ("pos", pa.int64()), ("beside", pa.list_(pa.string())), ("top", pa.string())])


def above_blocks(nodes: DataFrame) -> DataFrame:
    """Per block of ``nodes`` (tree, pos, size of the tree, digest) the nodes ``beside`` its path, and the ``top`` of the tree."""
    roots = cut_lineage(_blocks(nodes).applyInArrow(_block_root, "tree int, pos long, size long, digest string"))
    if (roots.agg(F.max("size")).first()[0] or 0) > 1:
        return node_paths(roots).withColumnRenamed("pos", "block")
    return roots.select("tree", F.col("pos").alias("block"), F.array().cast("array<string>").alias("beside"), F.col("digest").alias("top"))


def node_paths(nodes: DataFrame) -> DataFrame:
    """(tree, pos, beside, top) of every node: all that a proof needs."""
    up = above_blocks(nodes).groupBy("tree", "block")
    return cut_lineage(_blocks(nodes).cogroup(up).applyInArrow(_path_rows, "tree int, pos long, beside array<string>, top string"))


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (doc_id, lang, digest, ...) with the number of their ``tree``, their place ``pos`` there and its ``size``.

    Rows are numbered by ranges of (lang, doc_id), so a language with most of the rows is spread over many tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "digest")]
    rows = cut_lineage(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33).alias("_part")
    counts = rows.groupBy("lang", part).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("lang").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    trees = counts.groupBy("lang").agg(F.sum("_n").alias("size"))
    trees = trees.withColumn("tree", F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())) - 1)
    offsets = counts.alias("c").join(trees.alias("t"), F.col("c.lang").eqNullSafe(F.col("t.lang"))).select(
        F.col("c.lang").alias("_lang"), "_part", (F.col("_before") - F.col("_first")).alias("_shift"), "size", "tree")
    joined = rows.withColumn("_at", part).join(offsets, (F.col("_at") == F.col("_part")) & F.col("lang").eqNullSafe(F.col("_lang")))
    return joined.select(*leaves.columns, "tree", (F.col("_id") + F.col("_shift")).alias("pos"), "size")


RESULT = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
                    ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("verified", pa.bool_()), ("lang_tree", pa.int32()), ("pos", pa.int64())])


def _versions(block: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block's leaves, and the root of the version that each changed leaf makes."""
    block, levels = _grown(block)
    up, tree, height, out = above.to_pylist()[0], levels[-1][0], len(levels) - 1, []
    for i, row in enumerate(block.select(["doc_id", "digest", "changed", "pos"]).to_pylist()):
        beside = siblings(levels, i)
        proof = digest([*beside, *up["beside"], *up["lang_beside"]])
        if row["changed"] in (None, row["digest"]):
            version = fold(row["digest"], i, beside)
        else:
            version = with_leaf(tree, height, i, row["changed"]).digest
        version = fold(fold(version, up["block"], up["beside"]), up["tree"], up["lang_beside"])
        out.append((row["doc_id"], row["digest"], up["top"], up["root"], proof, version, version == up["root"], up["tree"], row["pos"]))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), RESULT)], schema=RESULT)


def manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves``: (doc_id, lang, digest, changed), the last one null or the digest that the row has now.

    Per row: its ``leaf``, the ``subroot`` of its language and the ``root`` of all; ``proof_sha256``, the digest of the nodes
    beside its path; ``folded_root``, the root of the version with the row as it is now, and whether it is ``verified``, that is
    unchanged; the number of its language's tree and its place there.  Rows may repeat, and any value may be null; an
    empty table gives no rows.  Other columns are ignored.
    """
    nodes = cut_lineage(placed(leaves.select("doc_id", "lang", "digest", "changed")).drop("lang"))
    up = cut_lineage(above_blocks(nodes.select("tree", "pos", "size", "digest")))
    subroots = up.groupBy("tree").agg(F.first("top").alias("digest"))
    langs = node_paths(subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("pos"),
                                       F.lit(subroots.count()).cast("long").alias("size"), "digest"))
    up = up.join(langs.select(F.col("pos").cast("int").alias("tree"), F.col("beside").alias("lang_beside"), F.col("top").alias("root")), "tree")
    return _blocks(nodes).cogroup(up.groupBy("tree", "block")).applyInArrow(
        _versions, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
                   "verified boolean, lang_tree int, pos long")
