"""Near duplicates by DartMinHash signatures and banded joins.

A text is a weighted set of shingles, runs of five lower-cased words.  Each shingle owns a region as wide as its
weight, into which hashed darts fall in the order of their rank.  Every dart belongs to one
coordinate of the signature, which keeps the earliest.  Two texts agree in a coordinate with
the chance of their (weighted) Jaccard similarity.  Only some k ln k darts are thrown for
a text, however many shingles it has.

Texts that agree in a whole band of coordinates meet in a bucket.  There a sketch of each, one byte a
coordinate, is held against those of the most central texts of the bucket, its leaders.  Pairs whose
sketches agree well enough are compared shingle by shingle, and links are joined into classes.  This
settles large groups of near copies with a few times n comparisons.  Then all texts of a bucket that are
still in different classes are held against each other, in blocks that are spread over tasks.  Shingles follow
only for texts with a pair, each pair is compared in the first bucket it shares, and a task returns links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.textops import Words, mix, pick, sized, small_batches, windows
from shelfcast.session import cut_lineage, join_path, ship_by_value

SHINGLE = 5
SIMILARITY = 0.8
#: 25 bands of 4 coordinates: texts of similarity 0.8 miss each other in all bands twice in a million.
BANDS, ROWS = 25, 4
#: Texts of a bucket that the others are compared with first.
LEADERS = 16
#: Texts of a bucket, about, that meet those of another block in one step of one task.
BLOCK = 512
#: What a text brings to a meeting of two blocks.
MEMBER = ("block", "node", "class_id", "sketch", "bands")
#: Standard deviations that an agreement of sketches may lie from the similarity before it settles a pair.
DOUBT = 4.0
#: Ranks below this, where a dart is rare, form one interval; the next ones double in length.
FIRST_RANK = 2.0**-10
_U = np.uint64
_POISSON: dict[float, np.ndarray] = {}


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) for every distinct shingle; a text of one to four words is one shingle."""
    w = Words(pc.utf8_lower(texts.fill_null("")))
    h = w.hashes()
    gram, at = windows(h, w.text, SHINGLE)
    text = w.text[at]
    short = np.flatnonzero((w.count > 0) & (w.count < SHINGLE))
    if len(short):
        whole = np.array([mix(np.add.reduce(h[a:b] * np.arange(3, 3 + 2 * (b - a), 2, dtype=np.uint64), keepdims=True))[0]
                          for a, b in zip(w.first[short], w.first[short + 1], strict=True)], np.uint64)
        gram, text = np.concatenate([gram, whole]), np.concatenate([text, short])
    order = np.lexsort((gram, text))
    gram, text = gram[order], text[order]
    new = np.append(True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1]))[: len(gram)]
    return text[new], gram[new]


def _darts_in(u: np.ndarray, mean: float) -> np.ndarray:
    """Number of darts in an area of this mean, drawn by the uniform ``u``."""
    if mean not in _POISSON:
        n = np.arange(1, 24)
        _POISSON[mean] = np.cumsum(np.exp(-mean) * np.cumprod(np.append(1.0, mean / n)))
    return np.searchsorted(_POISSON[mean], u, side="right")


def _unit(h: np.ndarray) -> np.ndarray:
    return (h >> _U(11)).astype(np.float64) / 2.0**53


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, k: int) -> np.ndarray:
    """Signatures (n x k) of n weighted sets; a set without weight keeps zeros.

    Row i says that set ``owner[i]`` holds ``element[i]`` with ``weight[i]``.  Regions are thrown at in cells of
    width one; a dart beyond a region's edge does not count.
    """
    keep = weight > 0
    owner, element, weight = owner[keep], element[keep], weight[keep]
    cells = np.ceil(weight).astype(np.int64)
    row = np.repeat(np.arange(len(owner)), cells)
    number = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    cell, edge, owner = mix(element[row] + number.astype(np.uint64) * _U(0xA24BAED4963EE407)), weight[row] - number, owner[row]
    signature, filled = np.zeros((n, k), np.uint64), np.zeros((n, k), bool)
    low, high, level = 0.0, FIRST_RANK, 0
    while len(cell):
        # beyond rank 1 an interval consists of pieces of length one
        pieces = max(1, round(high - low))
        width = (high - low) / pieces
        for piece in range(pieces):
            seed = mix(cell + _U(((level << 20) + piece + 1) * 0x9FB21C651E98DF25 % 2**64))
            count = _darts_in(_unit(seed), width)
            hit = np.flatnonzero(count)
            thrown = np.repeat(hit, count[hit])
            nth = np.arange(len(thrown)) - np.repeat(np.cumsum(count[hit]) - count[hit], count[hit])
            dart = mix(seed[thrown] + (nth.astype(np.uint64) + _U(1)) * _U(0xC2B2AE3D27D4EB4F))
            inside = _unit(mix(dart + _U(7))) < edge[thrown]
            dart, thrown = dart[inside], thrown[inside]
            slot = owner[thrown] * k + (dart % _U(k)).astype(np.int64)
            free = ~filled.ravel()[slot]
            dart, slot = dart[free], slot[free]
            order = np.lexsort((mix(dart + _U(13)), slot))  # the second hash is the rank within the interval
            first = order[np.append(True, slot[order][1:] != slot[order][:-1])[: len(order)]]
            signature.ravel()[slot[first]] = dart[first]
            filled.ravel()[slot[first]] = True
        low, high, level = high, high * 2, level + 1
        open_ = ~filled.all(axis=1)[owner]
        cell, edge, owner = cell[open_], edge[open_], owner[open_]
    return signature


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        n = batch.num_rows
        text, gram = text_shingles(batch.column(1))
        size = np.bincount(text, minlength=n)
        signature = dart_signatures(text, gram, np.ones(len(text)), n, BANDS * ROWS)
        bands = np.zeros((n, BANDS), np.uint64)
        for r in range(ROWS):
            bands = mix(bands + signature[:, r::ROWS] + _U(r + 1))
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        sketch = (signature >> _U(56)).astype(np.uint8)
        total, mixed = np.zeros((2, n), np.uint64)
        np.add.at(total, text, gram)
        np.add.at(mixed, text, mix(gram))
        values = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(size.astype(np.int64)), pa.array(total.view(np.int64)), pa.array(mixed.view(np.int64)),
             values, pa.array([row.tobytes() for row in sketch], pa.binary())],
            names=["doc_id", "n", "key1", "key2", "bands", "sketch"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        text, gram = text_shingles(batch.column(1))
        gram = (gram >> _U(32)).astype(np.uint32)
        cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array([gram[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
            names=["node", "shingles"])


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for a, b in zip(batch.column(2), batch.column(3), strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both / max(len(a) + len(b) - both, 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.float64())], names=["node", "other", "similarity"])


def connected_classes(links: DataFrame) -> DataFrame:
    """(``node``, ``class_id``) for the ends of ``links`` (``a``, ``b``): the smallest node that links lead to."""
    both = cut_lineage(links.select("a", "b").unionAll(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("class_id")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("class_id").alias("near"))
        closer = labels.join(near, F.col("a") == F.col("node")).select("node", "class_id", F.least("class_id", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("class_id").alias("far"))
        moved = cut_lineage(closer.join(jump, "next", "left").select("node", "class_id", F.least("next", "far").alias("next")))
        labels = moved.select("node", F.col("next").alias("class_id"))
        if moved.filter(F.col("next") != F.col("class_id")).isEmpty():
            return labels


def _sketches(values: pa.Array) -> np.ndarray:
    """Sketches as the rows of a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _doubt(similarity: float) -> float:
    """How far the agreement of two sketches may lie from the similarity of their texts."""
    return DOUBT * (similarity * (1 - similarity) / (BANDS * ROWS)) ** 0.5


def _pair_up(similarity: float):
    """Compare each member of a bucket with the leaders that stand before it.

    A pair is put out in the first bucket that the two share and that the leader leads, as far as sketches tell.
    It is left out where both agree so well with an earlier leader that this one should link them.
    """
    least, sure = similarity - _doubt(similarity), similarity + _doubt(similarity) * 0.9

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, node, sketch, leaders = batch.columns
            n, each, node = batch.num_rows, leaders.flatten(), node.to_numpy()
            length = pc.list_value_length(leaders).to_numpy()
            row = np.repeat(np.arange(n), length)
            place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            leader, theirs = each.field("node").to_numpy(), _sketches(each.field("sketch"))
            me = leader == node[row]
            own = np.full(n, LEADERS)
            own[row[me]] = place[me]
            same = _sketches(sketch)[row] == theirs
            agree = same.mean(axis=1)
            agree[place >= own[row]] = 0
            led = each.field("led").to_numpy()[:, None] >> np.arange(BANDS) & 1 > 0
            here = (same.reshape(-1, BANDS, ROWS).all(axis=2) & led).argmax(axis=1) == at.to_numpy()[row]
            best = np.full(n, len(row))
            close = np.flatnonzero(agree >= sure)
            np.minimum.at(best, row[close], close)
            pair = np.flatnonzero((agree >= least) & here)
            before = np.minimum(best[row[pair]], pair)
            pair = pair[(before == pair) | ((theirs[before] == theirs[pair]).mean(axis=1) < sure)]
            yield _pairs(node[row[pair]], leader[pair])

    return pair_up


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["node", "other"])


def _leader_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (``node``, ``other``) of a leader and a member of its bucket that may be similar.

    ``members`` has ``band`` and its number ``at``, ``node``, ``central`` and ``sketch``.
    """
    first = Window.partitionBy("band").orderBy(F.desc("central"), "node")
    leading = cut_lineage(members.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= LEADERS))
    led = leading.groupBy("node").agg(F.sum(F.expr("shiftleft(1, at)")).alias("led"))
    leaders = cut_lineage(leading.join(led, "node").groupBy("band").agg(
        F.sort_array(F.collect_list(F.struct("place", "node", "sketch", "led"))).alias("leaders")))
    return cut_lineage(members.join(leaders, "band").select("at", "node", "sketch", "leaders").mapInArrow(
        _pair_up(similarity), "node long, other long").distinct())


def _mates(block: np.ndarray, label: np.ndarray, sketch: np.ndarray, bands: np.ndarray, band: int, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of a meeting, those of the other block, or the later ones of a single block, that may be similar.

    Texts that share a class, or an earlier bucket, are left out.  ``label`` may change in between.
    """
    low = block == block.min()
    mine, theirs = np.flatnonzero(low), np.flatnonzero(~low)
    for k, i in enumerate(mine):
        mates = theirs if len(theirs) else mine[k + 1 :]
        mates = mates[label[mates] != label[i]]
        mates = mates[np.count_nonzero(sketch[mates] == sketch[i], axis=1) >= least * BANDS * ROWS]
        if len(mates):
            mates = mates[bands[i][np.argmax(bands[mates] == bands[i], axis=1)] == band]
        yield i, mates


def _with_mates(similarity: float):
    """Keep the texts of each meeting that have a pair there."""
    least = similarity - _doubt(similarity)

    def with_mates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band, low, high, texts = batch.columns
            each, length = texts.flatten(), pc.list_value_length(texts).to_numpy()
            block, label = (each.field(c).to_numpy() for c in ("block", "class_id"))
            sketch, bands = _sketches(each.field("sketch")), each.field("bands").flatten().to_numpy().reshape(-1, BANDS)
            cuts, paired = np.append(0, np.cumsum(length)), np.zeros(len(each), bool)
            for a, b, own in zip(cuts[:-1], cuts[1:], band.to_numpy(), strict=True):
                for i, mates in _mates(block[a:b], label[a:b], sketch[a:b], bands[a:b], own, least):
                    paired[a + i] |= len(mates) > 0
                    paired[a + mates] = True
            row = pa.array(np.repeat(np.arange(batch.num_rows), length)[paired])
            kept = each.filter(pa.array(paired))
            yield pa.RecordBatch.from_arrays([band.take(row), low.take(row), high.take(row), *(kept.field(c) for c in MEMBER)],
                                             names=["band", "low", "high", *MEMBER])

    return with_mates


def _link_up(similarity: float):
    """Compare the shingles of the pairs of each meeting, whose rows follow each other; texts linked on the way count as one class."""
    least = similarity - _doubt(similarity)

    def links(rows: list[dict]) -> Iterator[tuple[int, int]]:
        block, label = (np.array([r[c] for r in rows]) for c in ("block", "class_id"))
        sketch = np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint8).reshape(-1, BANDS * ROWS)
        sets = [np.frombuffer(r["shingles"], np.uint32) for r in rows]
        for i, mates in _mates(block, label, sketch, np.array([r["bands"] for r in rows]), rows[0]["band"], least):
            for j in mates:
                if label[i] != label[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if both >= similarity * (len(sets[i]) + len(sets[j]) - both):
                        label[label == label[j]] = label[i]
                        yield rows[i]["node"], rows[j]["node"]

    def link_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in small_batches([batch], batch.schema.get_field_index("shingles")) for row in part.to_pylist())
        for _, meeting in groupby(rows, key=lambda r: (r["band"], r["low"], r["high"])):
            found = list(links(list(meeting)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], names=["a", "b"])

    return link_up


def _other_links(texts: DataFrame, members: DataFrame, nodes: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between texts that share a bucket but no class, enough to connect all that are similar.

    ``members`` has ``band`` and ``node``.  The largest class of a bucket has blocks of its own, which only meet those of the other texts.
    """
    named = cut_lineage(members.join(classes, "node", "left").select("band", "node", F.coalesce("class_id", "node").alias("class_id")))
    counts = named.groupBy("band", "class_id").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "class_id")).alias("main"), F.sum("n").alias("n"))
    mixed = counts.filter(F.col("n") > F.col("main.n")).select(
        "band", F.col("main.class_id").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("of_main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("of_rest"))
    is_main, turn = F.col("class_id") == F.col("main"), F.xxhash64("node")
    placed = named.join(mixed, "band").join(nodes.select("node", "sketch", "bands"), "node").withColumn(
        "block", F.when(is_main, F.pmod(turn, "of_main")).otherwise(F.col("of_main") + F.pmod(turn, "of_rest")))
    partners = F.sequence(F.when(is_main, F.col("of_main")).otherwise(F.lit(0)), F.col("of_main") + F.col("of_rest") - 1)
    meeting = ["band", "low", "high"]
    meetings = placed.withColumn("partner", F.explode(partners)).groupBy(
        "band", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")).agg(
        F.collect_list(F.struct(*MEMBER)).alias("texts"))
    paired = cut_lineage(meetings.mapInArrow(
        _with_mates(similarity), "band long, low long, high long, block long, node long, class_id long, sketch binary, bands array<long>"))
    sets = _stored_sets(texts, paired.select(F.col("node").alias("doc_id")).distinct())
    return cut_lineage(paired.join(sets, "node").repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(_link_up(similarity), "a long, b long"))


def _stored_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node`` and its ``shingles``; texts are read again only for the ``wanted`` (``doc_id``)."""
    return cut_lineage(texts.join(sized(cut_lineage(wanted)), "doc_id", "left_semi").mapInArrow(_shingle_sets, "node long, shingles binary")
                       .groupBy("node").agg(F.first("shingles").alias("shingles")))


def _links(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``node``, ``other``) that are similar, as ``a`` and ``b``."""
    sets = _stored_sets(texts, pairs.select(F.explode(F.array("node", "other")).alias("doc_id")).distinct())
    others = sets.select(F.col("node").alias("other"), F.col("shingles").alias("others"))
    judged = (sets.join(sized(pairs), "node").join(others, "other").select("node", "other", "shingles", "others")
              .mapInArrow(_similarity, "node long, other long, similarity double"))
    return cut_lineage(judged.filter(F.col("similarity") >= similarity).select(F.col("node").alias("a"), F.col("other").alias("b")))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts whose sets of shingles have a Jaccard similarity of ``similarity`` or more share a class, and so do
    texts that such links connect; ``class_id`` is the smallest id in it.  Texts with equal
    shingle sets, copies above all, count as one throughout.  A text without words, NULL included,
    is alone in its class; rows without an id are left out; an empty table gives no rows; other columns are ignored.
    """
    ship_by_value("shelfcast.llm")
    texts = pick(docs, "doc_id", "text").filter("doc_id is not null")
    signed = cut_lineage(texts.mapInArrow(_sign, "doc_id long, n long, key1 long, key2 long, bands array<long>, sketch binary"))
    same = ["n", "key1", "key2"]
    nodes = cut_lineage(signed.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    spread = nodes.select("node", F.posexplode("bands").alias("at", "band"))
    shared = spread.groupBy("band").agg(F.count("*").alias("company")).filter("company > 1")
    members = cut_lineage(spread.join(shared, "band").select("band", "at", "node", "company"))
    # the most central texts are those with the most company in all their buckets
    central = members.groupBy("node").agg(F.sum("company").alias("central")).join(nodes.select("node", "sketch"), "node")
    pairs = _leader_pairs(members.select("band", "at", "node").join(central, "node"), similarity)
    classes = connected_classes(_links(texts, pairs, similarity))
    more = _other_links(texts, members.select("band", "node"), nodes, classes, similarity)
    if not more.isEmpty():
        classes = connected_classes(more.unionAll(classes.select(F.col("node").alias("a"), F.col("class_id").alias("b"))))
    named = nodes.join(classes, "node", "left").select(*same, F.coalesce("class_id", "node").alias("class_id"))
    return signed.join(named, same, "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the documents whose class has a smaller id; rows that share an id stay together."""
    others = cut_lineage(near_duplicate_classes(docs).filter("class_id != doc_id").select("doc_id").distinct())
    return docs.join(sized(others), "doc_id", "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(join_path(tables_dir, "documents.parquet")))
