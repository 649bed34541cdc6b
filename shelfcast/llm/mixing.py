"""Mixing sources to target weights, with whole documents taken in whole copies.

Every document of a source should be taken at the same rate, a fraction such as 1.37
copies.  The whole part is given to all; the fractional part is settled by pivotal
rounding.  Two documents with open fractions meet, words move at random from one to
the other until one of them is all in or all out, and the other goes on to
meet the next.  No words are lost on the way, so a source misses its target by
less than its last open document, while each document keeps its expected share.
Documents longer than the source's mean are settled first.  What their last one gains or loses in the end
is taken from or given to the shorter ones, so a source misses its target by a short document at most.

The meetings form a tree: blocks of a few dozen documents are settled in parallel,
and the one open document of each goes to the next level.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.textops import let, pick, sized, word_count
from shelfcast.session import cut_lineage, join_path, scratch_path

WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix per word in the corpus, and the most that a source may be repeated.
MIX_SHARE, MOST_COPIES = 1.5, 2.0
#: Documents settled one after the other in one block of the tree.
FAN_IN = 48


def source_targets(documents: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Per ``source``: ``source_size``, ``source_docs`` and ``target``.

    Sources in code point order, NULL last, get the ``weights`` in turn.  Targets share
    ``share`` of all words by weight, but stop at ``most`` times the source's size; what is
    over goes to the others by weight.  The windows run over one row per source.
    """
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    capped = F.sum("cap").over(by_need) - F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_need) + F.col("weight")
    # The level at which the sources from this one on would share the rest; the first that stays under its cap sets it.
    level = (total - capped) / open_weight
    levels = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    rate = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))
    return levels.select("source", "source_size", "source_docs", F.least(F.col("cap"), rate * F.col("weight")).alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """Move words between the open document of ``state`` and ``other`` until one is settled."""
    mine = state["open"]
    room = lambda d: (1 - d["part"]) * d["size"]
    held = lambda d: d["part"] * d["size"]

    def settle(m: Column) -> Column:
        gains = other["chance"] * (m["gain"] + m["loss"]) < m["loss"]
        moved = F.when(gains, m["gain"]).otherwise(-m["loss"])
        mine_ends = F.when(gains, room(mine) <= held(other)).otherwise(held(mine) <= room(other))
        end = F.when(gains == mine_ends, 1.0).otherwise(0.0)
        clamp = lambda x: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
        mine_open = mine.withField("part", clamp(mine["part"] + moved / mine["size"]))
        other_open = other.withField("part", clamp(other["part"] - moved / other["size"]))
        settled = F.when(mine_ends, mine).otherwise(other).withField("part", end)
        return F.struct(F.when(mine_ends, other_open).otherwise(mine_open).alias("open"),
                        F.concat(state["done"], F.array(settled)).alias("done"))

    meeting = F.struct(F.least(room(mine), held(other)).alias("gain"), F.least(held(mine), room(other)).alias("loss"))
    return let(meeting, settle)


def round_parts(parts: DataFrame, by: str, seed: int = 0) -> DataFrame:
    """Settle the fractions ``part`` of ``parts`` to 0 or 1, keeping ``sum(part * size)`` of each ``by``.

    ``parts`` has ``doc_id``, ``size`` (above 0), ``part`` and further columns, which stay.  Each
    level of the tree leaves one open document per block, then per block of blocks;
    the last one of each ``by`` is drawn by its own fraction.
    """
    names = [c for c in parts.columns if c not in (by, "block")]
    counts = cut_lineage(parts.groupBy(by).agg(F.ceil(F.count("*") / (FAN_IN // 2)).alias("blocks")))
    most = counts.agg(F.max("blocks")).first()[0] or 0
    rows = parts.join(sized(counts), by).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks"))).drop("blocks")
    settled, level = [], 0
    while True:
        chance = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.lit(1 << 52)) / float(1 << 52)
        item = F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("turn"), *names, chance.alias("chance"))
        blocks = rows.groupBy(by, "block").agg(F.sort_array(F.collect_list(item)).alias("items"))
        start = F.struct(F.element_at("items", 1).alias("open"), F.slice("items", 1, 0).alias("done"))
        folded = cut_lineage(blocks.select(by, "block", F.aggregate(
            F.slice("items", 2, F.size("items")), start, _meet).alias("end")))
        settled.append(folded.select(by, F.explode("end.done").alias("item")).select(by, *[F.col(f"item.{c}") for c in names]))
        rest = folded.select(by, "block", "end.open.*")
        if most <= 1:
            last = F.when(F.col("chance") < F.col("part"), 1.0).otherwise(0.0)
            settled.append(rest.withColumn("part", last).select(by, *names))
            return reduce(DataFrame.unionAll, settled)
        rows = rest.select(by, F.floor(F.col("block") / FAN_IN).alias("block"), *names)
        most, level = -(-most // FAN_IN), level + 1


def _settle(parts: DataFrame, by: str, seed: int) -> DataFrame:
    """``round_parts`` for long documents, then for short ones, which make up for what the long ones miss.

    ``long`` tells which are which; all documents of one ``by`` come with the same ``part``.
    """
    long_ = cut_lineage(round_parts(parts.filter("long"), by, seed))
    taken = F.sum(F.when(F.col("part") == 1.0, F.col("size")).otherwise(0))
    missed = long_.groupBy(by).agg(taken.alias("_taken"), F.sum("size").alias("_long"))
    short = parts.filter("not long")
    missed = cut_lineage(short.groupBy(by).agg(F.sum("size").alias("_short")).join(missed, by))
    rows = short.join(sized(missed), by, "left")
    even = F.col("part") + (F.col("part") * F.col("_long") - F.col("_taken")) / F.col("_short")
    part = F.when(even.isNull(), F.col("part")).otherwise(F.least(F.greatest(even, F.lit(0.0)), F.lit(1.0)))
    return long_.unionByName(round_parts(rows.withColumn("part", part).select(parts.columns), by, seed))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, seed: int = 0) -> DataFrame:
    """How many copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id``, ``size`` in words, the ``source_size`` and ``target`` of its source, the
    words ``taken`` and the ``copies``.  Documents without words, NULL texts included, are never taken;
    NULL is a source of its own; repeated rows are drawn one by one; an empty table
    gives no rows.  The same input and seed give the same mix.
    """
    return _drawn(pick(docs, "doc_id", "text", "source"), weights, share, seed)


def _drawn(docs: DataFrame, weights, share: float, seed: int) -> DataFrame:
    """The mix of ``docs``, whose columns besides ``doc_id``, ``text`` and ``source`` follow at the end."""
    more = [c for c in docs.columns if c not in ("doc_id", "text", "source")]
    counted = cut_lineage(docs.select("doc_id", word_count(F.col("text")).alias("size"), "source", *more))
    targets = source_targets(counted, weights, share).withColumnRenamed("source", "_source")
    rate = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(MOST_COPIES))).otherwise(0.0)
    rated = counted.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "long", F.col("size") * F.col("source_docs") > F.col("source_size")).drop("_source", "source_docs")
    rated = cut_lineage(rated.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)))
    open_ = F.col("part") > 0
    named = rated.withColumn("mixed", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    drawn = _settle(named.filter(open_), "mixed", seed)
    columns = ["doc_id", "size", "source_size", "target", "whole", "part", *more]
    copies = (F.col("whole") + F.col("part")).cast("long")
    return drawn.select(columns).unionAll(named.filter(~open_).select(columns)).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"), *more)


def take_mix(docs: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, seed: int = 0) -> DataFrame:
    """``docs`` with all columns, each row as often as the mix takes it.

    Rows are stored with a number first, so that those without an id or with the same id keep their own copies.
    """
    path = scratch_path(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    drawn = _drawn(pick(rows, "doc_id", "text", "source", "_row"), weights, share, seed)
    taken = cut_lineage(drawn.filter("copies > 0").select("_row", F.col("copies").alias("_copies")))
    joined = rows.join(sized(taken), "_row")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(spark.read.parquet(join_path(tables_dir, "documents.parquet")))
