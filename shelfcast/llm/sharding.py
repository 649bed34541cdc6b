"""Sharding through fixed virtual slots.

Records are hashed into a few thousand slots, a number that never changes.  The bytes
of each slot are added up, and a small versioned table maps slots to shards.
To rebalance, only that table is edited: single slots move, everything else
stays where it is.

Equal texts share a slot.  Only a group that outweighs a mean shard is dealt out by document, as no
placement of it could leave the shards level.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.textops import pick
from shelfcast.session import cut_lineage, join_path, nothing_stored, scratch_path

SLOTS = 4096
SHARDS = 24
#: Parts of a slot that are numbered on their own, so that no task sorts all rows of a large group.
SLOT_PARTS = 16
MAP_SCHEMA = "version int, slot int, shard int, bytes long, n_rows long"


def assign_slots(weights: Mapping[int, int], shards: int) -> dict[int, int]:
    """Heaviest slot first, each to the shard that is lightest so far."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for slot in sorted(weights, key=lambda s: (-weights[s], s)):
        load, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (load + weights[slot], shard))
    return out


def rebalance(current: Mapping[int, int], weights: Mapping[int, int], shards: int, slack: float = 0.01) -> dict[int, int]:
    """Edit a slot map for new weights or another number of shards, moving few slots.

    Slots of shards that no longer exist move, and so do slots of shards above
    the mean by more than ``slack``, down to the mean and the lightest first; each goes to the lightest shard.
    """
    mean = sum(weights.values()) / shards
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    free = []
    for slot in weights:
        (held[current[slot]] if current.get(slot, shards) < shards else free).append(slot)
    out, heap = {}, []
    for shard, slots in held.items():
        load = sum(weights[s] for s in slots)
        heavy = load > mean * (1 + slack)
        for slot in sorted(slots, key=lambda s: (weights[s], s)):
            if heavy and load - weights[slot] / 2 > mean:
                free.append(slot)
                load -= weights[slot]
            else:
                out[slot] = shard
        heap.append((load, shard))
    heapq.heapify(heap)
    for slot in sorted(free, key=lambda s: (-weights[s], s)):
        load, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (load + weights[slot], shard))
    return out


def _slotted(docs: DataFrame, shards: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = pick(docs, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    rows = cut_lineage(rows)
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = rows.groupBy("text_hash").agg(F.sum("size").alias("group_size"), F.count("*").alias("copies")).filter(
        (F.col("copies") > 1) & (F.col("group_size") * shards > total)).select("text_hash", F.lit(True).alias("heavy"))
    key = F.when(F.col("heavy"), F.xxhash64("text_hash", "doc_id")).otherwise(F.xxhash64("text_hash"))
    # fewer groups than shards can outweigh a mean shard
    return rows.join(F.broadcast(heavy), "text_hash", "left").select(
        "doc_id", "size", "text_crc32", F.pmod(key, F.lit(SLOTS)).cast("int").alias("virtual_slot"))


def slot_map(slotted: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: one row per slot in use, at most ``SLOTS`` rows."""
    found = {r.virtual_slot: r for r in slotted.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n_rows")).collect()}
    weights, version = {s: r["bytes"] for s, r in found.items()}, 1
    if previous is None:
        to = assign_slots(weights, shards)
    else:
        last = previous.filter(F.col("version") == (previous.agg(F.max("version")).first()[0] or 0)).collect()
        version = max((r.version for r in last), default=0) + 1
        to = rebalance({r.slot: r.shard for r in last}, weights, shards)
    return slotted.sparkSession.createDataFrame(
        [(version, s, to[s], r["bytes"], r["n_rows"]) for s, r in sorted(found.items())], MAP_SCHEMA)


def stored_map(spark: SparkSession, path: str) -> DataFrame | None:
    """All versions of the slot map at ``path``, if there are any."""
    try:
        return cut_lineage(spark.read.parquet(path))
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return None


def shard_documents(docs: DataFrame, map_path: str, shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its shard and its place there.

    The law is ``bytes``: shards hold nearly equal sizes, a size being the text's UTF-8 bytes
    plus 8.  ``slot`` numbers the rows of a shard from 0 without gaps.  The slot map is
    appended to ``map_path`` under the next version; it continues from ``previous`` or, unless given, from
    the version stored there.  A NULL text counts as empty, repeated rows are placed one by one,
    an empty table gives no rows, and other columns are ignored.
    """
    slotted = cut_lineage(_slotted(docs, shards))
    if previous is None:
        previous = stored_map(docs.sparkSession, map_path)
    slot_map(slotted, shards, previous).coalesce(1).write.mode("append").parquet(map_path)
    mapping = docs.sparkSession.read.schema(MAP_SCHEMA).parquet(map_path)
    newest = mapping.agg(F.max("version").alias("version"))
    mapping = mapping.join(F.broadcast(newest), "version")
    # at most SLOTS rows from here on
    before = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("slot")) - F.col("n_rows")
    mapping = mapping.select(F.col("slot").alias("virtual_slot"), "shard", before.alias("before"), "version")
    parted = slotted.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).cast("int"))
    parts = parted.groupBy("virtual_slot", "part").agg(F.count("*").alias("n"))
    parts = parts.withColumn("first", F.sum("n").over(Window.partitionBy("virtual_slot").orderBy("part")) - F.col("n")).drop("n")
    offsets = parts.join(F.broadcast(mapping), "virtual_slot")  # at most SLOTS x SLOT_PARTS rows
    place = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return parted.withColumn("place", place.cast("long")).join(F.broadcast(offsets), ["virtual_slot", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("first") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", F.col("version").alias("map_version"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return shard_documents(docs, scratch_path(spark, "slot-map"))
