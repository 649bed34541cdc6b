"""Benchmark decontamination: find test items inside documents of any length.

A short item inside a long document has a tiny Jaccard similarity, so the search asks
for *containment*.  Each coordinate of an item's MinHash signature is one of its
shingles, drawn evenly; a document that contains a share c of the item holds each
drawn shingle with chance c.  Items are partitioned by size; larger ones carry
more coordinates and need more of them to be found.  A pair that is found
is then verified by counting all of the item's shingles in the document.

Shingles are runs of five lower-cased words.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.textops import let, pick, sized, word_count
from shelfcast.session import cut_lineage, join_path

SHINGLE = 5
CONTAINMENT = 0.8
#: (items below this number of shingles, coordinates, coordinates to find).  At a containment
#: of 0.8 each partition misses under one pair in a hundred million.
PARTITIONS = ((16, 12, 1), (128, 18, 2), (None, 24, 3))
_BLANK = " \t\n\x0b\x0c\r"


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; none for NULL and for texts of fewer words."""
    words = F.split(F.btrim(F.lower(text), F.lit(_BLANK)), r"[\x20\x09-\x0D]+")

    def runs(w: Column) -> Column:
        last = F.size(w) - (SHINGLE - 1)
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))

    return let(words, runs)


def _runs(text: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, as structs with that length."""
    words = F.split(F.btrim(F.lower(text), F.lit(_BLANK)), r"[\x20\x09-\x0D]+")
    return let(words, lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(1), F.size(w) - (length - 1)), lambda i: F.struct(F.lit(length).alias("length"), F.xxhash64(F.slice(w, i, length)).alias("run")))))


def _short_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Pairs (``doc_id``, ``item_id``) for items of one to four words, which a document holds as one run; None without such items."""
    count = word_count(F.col("text"))
    short = items.withColumn("length", count).filter((count > 0) & (count < SHINGLE))
    whole = F.coalesce(*[F.when(F.col("length") == n, F.element_at(_runs(F.col("text"), n), 1)) for n in range(1, SHINGLE)])
    short = cut_lineage(short.select("item_id", whole.alias("whole")).select("item_id", "whole.*").distinct())
    lengths = [r.length for r in short.select("length").distinct().collect()]
    if not lengths:
        return None
    runs = F.array_distinct(F.concat(*[F.coalesce(_runs(F.col("text"), n), F.array()) for n in lengths]))
    return texts.select("doc_id", F.explode(runs).alias("held")).select("doc_id", "held.*").join(
        sized(short), ["length", "run"]).select("doc_id", "item_id").distinct()


def item_signatures(item_shingles: DataFrame) -> DataFrame:
    """(``shingle``, ``item_id``, ``coordinate``, ``n_item``, ``needed``): the MinHash signature of each item."""
    most = max(p[1] for p in PARTITIONS)
    drawn = item_shingles.groupBy("item_id").agg(
        F.count("*").alias("n_item"),
        *[F.min_by("shingle", F.xxhash64("shingle", F.lit(k))).alias(f"c{k}") for k in range(most)])
    coordinates = needed = None
    for below, k, found in reversed(PARTITIONS):
        own = F.lit(True) if below is None else F.col("n_item") < below
        coordinates = F.when(own, k).otherwise(coordinates) if coordinates is not None else F.lit(k)
        needed = F.when(own, found).otherwise(needed) if needed is not None else F.lit(found)
    signature = F.slice(F.array(*[f"c{k}" for k in range(most)]), F.lit(1), coordinates)
    return drawn.select("item_id", "n_item", needed.alias("needed"), F.posexplode(signature).alias("coordinate", "shingle"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``, ``containment``) where the document holds enough of the item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    An item of one to four words is held by documents that contain it as one run.  Empty texts and NULL never match.
    Rows that repeat an id count as one text with all their shingles.
    """
    own = cut_lineage(pick(items, "item_id", "text").select("item_id", F.explode(shingles(F.col("text"))).alias("shingle")).distinct())
    signatures = cut_lineage(item_signatures(own))
    texts = pick(docs, "doc_id", "text")
    hashed = texts.select("doc_id", F.explode(shingles(F.col("text"))).alias("shingle"))
    found = hashed.join(sized(signatures), "shingle").groupBy("doc_id", "item_id").agg(
        F.count_distinct("coordinate").alias("found"), F.first("needed").alias("needed"), F.first("n_item").alias("n_item"))
    pairs = cut_lineage(found.filter(F.col("found") >= F.col("needed")).select("doc_id", "item_id", "n_item"))
    again = texts.join(sized(cut_lineage(pairs.select("doc_id").distinct())), "doc_id", "left_semi")
    held = again.select("doc_id", F.explode(shingles(F.col("text"))).alias("shingle")).join(sized(own), "shingle").distinct()
    share = F.count("*") / F.first("n_item")
    long_ = held.join(pairs, ["doc_id", "item_id"]).groupBy("doc_id", "item_id").agg(share.alias("containment")).filter(
        F.col("containment") >= containment)
    short = _short_items(texts, pick(items, "item_id", "text").join(own.select("item_id").distinct(), "item_id", "left_anti"))
    return long_ if short is None else long_.unionAll(short.select("doc_id", "item_id", F.lit(1.0).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the documents that contain an item."""
    leaks = cut_lineage(contained_items(docs, items).select("doc_id").distinct())
    return docs.join(sized(leaks), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(spark.read.parquet(join_path(tables_dir, "documents.parquet")),
                           spark.read.parquet(join_path(tables_dir, "benchmark.parquet")))
