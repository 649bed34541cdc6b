"""Exact order statistics and dense numbering without a single-task sort.

Two building blocks that other operators need to be exact at any scale:

``order_statistics``
    The value at given 0-based ranks of each group's sorted values.  Spark's
    ``percentile`` family either approximates or sorts a whole group in one
    task.  Instead, each pass counts the candidate interval's values in a few
    thousand equal-width buckets (a small, map-side combined aggregation),
    keeps the bucket that holds the wanted rank and narrows the interval to
    that bucket's exact min and max.  Once the interval is a single value or
    holds few rows, those rows are ranked exactly.  The driver only ever sees
    one state row per (group, rank).

``dense_index``
    0-based positions of the distinct keys in ascending order, per group.
    Keys are range partitioned and sorted within partitions; a row's position
    is its offset inside its partition plus the sizes of the partitions
    before it.  The numbered keys are checkpointed, because the range bounds
    come from a sample and every later use must see the same numbering.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.session import cut_lineage

BUCKETS = 4096
EXACT_LIMIT = 100_000
STATE_BROADCAST_LIMIT = 200_000


def _bucket(v: Column, lo: Column, hi: Column, buckets: int) -> Column:
    """Monotone bucket of ``v`` in [lo, hi]; halves avoid overflow of hi - lo."""
    vd, lod, hid = v.cast("double"), lo.cast("double"), hi.cast("double")
    width = hid / 2 - lod / 2
    inf = F.lit(float("inf"))
    scaled = (vd / 2 - lod / 2) / width * F.lit(float(buckets))
    inner = F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(scaled).cast("int")))
    return (
        F.when(v <= lo, F.lit(0))
        .when(v >= hi, F.lit(buckets - 1))
        .when((width == inf) | (width <= 0), F.lit(1))
        .otherwise(inner)
    )


def order_statistics(
    df: DataFrame,
    value: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    by: Sequence[str] = (),
    buckets: int = BUCKETS,
    exact_limit: int = EXACT_LIMIT,
) -> DataFrame:
    """Per group, the values at chosen 0-based ranks of the sorted non-NULL ``value``.

    ``ranks`` maps a label to a function of the group's population size ``n``
    giving the wanted rank, e.g. ``{"lo": lambda n: F.floor(n * 0.1)}``.
    Returns one row per group with ``n`` and one column per label (NULL for
    a rank outside 0..n-1 or an empty group).
    """
    by = list(by)
    spark = df.sparkSession
    pop = df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    if pop.schema["_v"].dataType in (T.DoubleType(), T.FloatType()):
        pop = pop.where(~F.isnan("_v"))
    pop = pop.persist()
    try:
        stats = pop.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
        )
        labels = list(ranks)
        targets = stats.select(
            *by,
            "n",
            "_lo",
            "_hi",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(lab).alias("target"), ranks[lab](F.col("n")).cast("long").alias("k"))
                        for lab in labels
                    ]
                )
            ).alias("_t"),
        ).select(*by, "n", F.col("_t.target").alias("target"), F.col("_t.k").alias("k"), "_lo", "_hi")
        state_rows = [r.asDict() for r in targets.collect()]
        vtype = pop.schema["_v"].dataType
        answers: dict[tuple, object] = {}
        active = []
        for r in state_rows:
            key = tuple(r[c] for c in by) + (r["target"],)
            if r["k"] is None or r["k"] < 0 or r["k"] >= r["n"]:
                answers[key] = None
            elif r["_lo"] == r["_hi"]:
                answers[key] = r["_lo"]
            else:
                active.append({**{c: r[c] for c in by}, "target": r["target"], "k": r["k"],
                               "lo": r["_lo"], "hi": r["_hi"], "below": 0, "cnt": r["n"], "stuck": False})
        state_schema = T.StructType(
            [pop.schema[c] for c in by]
            + [T.StructField("target", T.StringType()), T.StructField("k", T.LongType()),
               T.StructField("lo", vtype), T.StructField("hi", vtype), T.StructField("below", T.LongType())]
        )
        while active:
            finish = [a for a in active if a["cnt"] <= exact_limit or a["stuck"]]
            refine = [a for a in active if not (a["cnt"] <= exact_limit or a["stuck"])]
            if finish:
                cand = _candidates(spark, pop, finish, by, state_schema)
                w = Window.partitionBy(*by, "target").orderBy("_v")
                picked = (
                    cand.withColumn("_pos", F.col("below") + F.row_number().over(w) - 1)
                    .where(F.col("_pos") == F.col("k"))
                    .select(*by, "target", "_v")
                    .collect()
                )
                for r in picked:
                    answers[tuple(r[c] for c in by) + (r["target"],)] = r["_v"]
            active = []
            if refine:
                cand = _candidates(spark, pop, refine, by, state_schema)
                hist = cand.groupBy(*by, "target", "k", "below", "lo", "hi",
                                    _bucket(F.col("_v"), F.col("lo"), F.col("hi"), buckets).alias("_b")).agg(
                    F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
                w = Window.partitionBy(*by, "target").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
                chosen = (
                    hist.withColumn("_before", F.col("below") + F.coalesce(F.sum("_c").over(w), F.lit(0)))
                    .where((F.col("_before") <= F.col("k")) & (F.col("k") < F.col("_before") + F.col("_c")))
                    .collect()
                )
                for r in chosen:
                    key = tuple(r[c] for c in by) + (r["target"],)
                    if r["_bmin"] == r["_bmax"]:
                        answers[key] = r["_bmin"]
                        continue
                    stuck = r["_bmin"] == r["lo"] and r["_bmax"] == r["hi"]
                    active.append({**{c: r[c] for c in by}, "target": r["target"], "k": r["k"],
                                   "lo": r["_bmin"], "hi": r["_bmax"], "below": r["_before"],
                                   "cnt": r["_c"], "stuck": stuck})
        # The result is one row per group: build it from the collected state
        # so later uses never recompute the population.
        per_group: dict[tuple, dict] = {}
        for r in state_rows:
            g = tuple(r[c] for c in by)
            per_group.setdefault(g, {"n": r["n"]})[r["target"]] = answers.get(g + (r["target"],))
        if not by and not per_group:
            per_group[()] = {"n": 0}
        out_schema = T.StructType(
            [pop.schema[c] for c in by] + [T.StructField("n", T.LongType())]
            + [T.StructField(lab, vtype) for lab in labels]
        )
        rows = [g + (v["n"],) + tuple(v.get(lab) for lab in labels) for g, v in per_group.items()]
        return spark.createDataFrame(rows, out_schema)
    finally:
        pop.unpersist()


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df)


def _candidates(spark, pop: DataFrame, rows: list[dict], by: list[str], schema: T.StructType) -> DataFrame:
    """Population rows inside each target's current interval, tagged with the target's state.

    With groups, the state (one row per group and target) is broadcast and
    joined on the group columns; without, each target is a literal filter.
    """
    if by:
        cand = pop.join(_small(_state_frame(spark, rows, by, schema)), by)
        return cand.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    parts = None
    vtype = schema["lo"].dataType
    for r in rows:
        lo, hi = F.lit(r["lo"]).cast(vtype), F.lit(r["hi"]).cast(vtype)
        part = pop.where((F.col("_v") >= lo) & (F.col("_v") <= hi)).select(
            "_v", F.lit(r["target"]).alias("target"), F.lit(r["k"]).cast("long").alias("k"),
            lo.alias("lo"), hi.alias("hi"), F.lit(r["below"]).cast("long").alias("below"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def _state_frame(spark, rows, by, schema) -> DataFrame:
    if len(rows) > STATE_BROADCAST_LIMIT:
        raise ValueError("too many (group, rank) targets for one selection")
    data = [tuple(r[c] for c in by) + (r["target"], r["k"], r["lo"], r["hi"], r["below"]) for r in rows]
    return spark.createDataFrame(data, schema)


def dense_index(df: DataFrame, key: str, by: Sequence[str] = (), name: str = "idx",
                num_partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Distinct ``(by..., key)`` numbered 0.. in ascending ``key`` order within ``by``.

    Numbers are consecutive without gaps.  NULL keys are excluded.  Ask for the
    ``dtype`` "long" where there may be more than 2^31 keys.
    """
    by = list(by)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(*by, key).where(F.col(key).isNotNull()).distinct()
    ranged = (
        keys.repartitionByRange(n, *[F.col(c).asc() for c in by + [key]])
        .sortWithinPartitions(*by, key)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged.select(
        *by, key,
        F.shiftright("_rid", 33).alias("_pid"),
        F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
    ))
    counts = ranged.groupBy("_pid", *by).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *by, "_first", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off")
    )
    return ranged.join(F.broadcast(offsets), ["_pid", *by]).select(
        *by, key, (F.col("_off") + F.col("_pos") - F.col("_first")).cast(dtype).alias(name)
    )
