"""Scoring stores against products with factor models.

A factor model is two DataFrames:

* store factors   ``(by..., store, store_idx, features array<float>)``
* product factors ``(by..., product, product_idx, features array<float>)``

where the indexes come from the key dictionaries (ascending code order).
A store's score for a product is the dot product of their features.

Products are a fixed-size dimension (the SKU set does not grow with the
data), so the product factors are broadcast as a dense matrix, after a size
check, and every store partition multiplies its block of store vectors with
it in ``mapInArrow``: BLAS on Arrow batches, no shuffle of store x product
pairs and no cross join.  Where all pairs are wanted, Python returns a store's scores
as one array, and Spark makes a row of each.  Beyond the broadcast limit the products are split
into chunks that are scored one after another and merged.

Per-store side information travels with the store rows as arrays bounded by
the product count: the products a store buys (excluded from top-N lists) or
its actual ratings (reported next to the scores).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.session import ship_by_value

BROADCAST_BYTES_LIMIT = 256 * 1024 * 1024
SUB_BLOCK = 64
#: Most store rows that a task should score.
TASK_STORES = 4096
WIDE_ROWS = 512

ship_by_value(__name__)


def _spread(stores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Store rows dealt over all shuffle partitions, or more of them, so that tasks do not grow with the stores.

    Store rows are small, so Spark would put them into few partitions; each becomes as many pairs as there are products.
    """
    fewest = int(stores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stores.repartition(max(fewest, -(-stores.count() // TASK_STORES)), *keys)


def _group_key(row, by):
    return tuple(row[c] for c in by)


def _product_blocks(product_factors: DataFrame, by: Sequence[str], limit: int) -> list[dict]:
    """Collect product factors as dense matrices, split into broadcastable chunks."""
    by = list(by)
    sizes = product_factors.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("rank"),
        F.min("product_idx").alias("lo"), F.max("product_idx").alias("hi"),
    ).where("n > 0").collect()
    total = sum(r["n"] * max(r["rank"] or 1, 1) * 8 for r in sizes)
    chunks = max(1, -(-total // limit))
    plans = []
    for c in range(chunks):
        plans.append({})
    for r in sizes:
        span = r["hi"] - r["lo"] + 1
        step = -(-span // chunks)
        for c in range(chunks):
            lo = r["lo"] + c * step
            hi = min(r["hi"], lo + step - 1)
            if lo <= hi:
                plans[c][_group_key(r, by)] = (lo, hi)
    return [p for p in plans if p] or [{}]


def _load_chunk(product_factors: DataFrame, by: Sequence[str], ranges: dict) -> dict:
    by = list(by)
    if not ranges:
        return {}
    cond = None
    for key, (lo, hi) in ranges.items():
        c = F.col("product_idx").between(lo, hi)
        for col, v in zip(by, key):
            c = c & (F.col(col) == F.lit(v))
        cond = c if cond is None else cond | c
    found = product_factors.where(cond).select(*by, "product", "product_idx", "features").toArrow().combine_chunks()
    blocks = {}
    for rows in found.to_batches():
        idxs = rows.column("product_idx").to_numpy(zero_copy_only=False)
        for key, mine in _groups(rows, by):
            mine = mine[np.argsort(idxs[mine], kind="stable")]
            first = int(idxs[mine[0]])
            if idxs[mine[-1]] - first + 1 != len(mine):
                raise ValueError("product factors must cover every product index of the dictionary")
            some = rows.take(pa.array(mine))
            # (product codes in index order, index of the first, dense factor matrix)
            blocks[key] = (some.column("product").to_pylist(), first, _features(some))
    return blocks


def _features(batch: pa.RecordBatch, name: str = "features") -> np.ndarray:
    col = batch.column(name)
    n = len(col)
    flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    if n == 0 or flat.size == 0:
        return np.zeros((n, 0))
    return flat.reshape(n, -1)


def _flat_list(batch: pa.RecordBatch, name: str, field: str | None = None):
    """(parent row index, values) of a list column, vectorised via its offsets."""
    if name not in batch.schema.names:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    col = batch.column(name)
    parents = np.asarray(col.value_parent_indices().to_numpy(zero_copy_only=False), dtype=np.int64)
    values = col.flatten()
    if field is not None:
        values = values.field(field)
    return parents, values


def _marks(batch: pa.RecordBatch, rows: np.ndarray, name: str, first: int, p: int):
    """Boolean (rows x products) matrix of the product indexes listed in ``name``."""
    out = np.zeros((len(rows), p), dtype=bool)
    parents, values = _flat_list(batch, name)
    if not len(parents):
        return out
    pos = np.full(batch.num_rows, -1, dtype=np.int64)
    pos[rows] = np.arange(len(rows))
    vals = values.to_numpy(zero_copy_only=False)
    ok = ~np.isnan(vals.astype(np.float64)) if vals.dtype.kind == "f" else np.ones(len(vals), dtype=bool)
    vals = np.where(ok, vals, 0).astype(np.int64) - first
    r = pos[parents]
    sel = ok & (r >= 0) & (vals >= 0) & (vals < p)
    out[r[sel], vals[sel]] = True
    return out


def _actuals(batch: pa.RecordBatch, rows: np.ndarray, first: int, p: int) -> np.ndarray:
    """Dense (rows x products) actual ratings from the ``cells`` list; 0 where absent."""
    out = np.zeros((len(rows), p))
    parents, idxs = _flat_list(batch, "cells", "product_idx")
    if not len(parents):
        return out
    _, ratings = _flat_list(batch, "cells", "rating")
    pos = np.full(batch.num_rows, -1, dtype=np.int64)
    pos[rows] = np.arange(len(rows))
    k = np.asarray(idxs.to_numpy(zero_copy_only=False), dtype=np.int64) - first
    v = np.asarray(ratings.to_numpy(zero_copy_only=False), dtype=np.float64)
    r = pos[parents]
    sel = (r >= 0) & (k >= 0) & (k < p) & ~np.isnan(v)
    out[r[sel], k[sel]] = v[sel]
    return out


def _groups(batch: pa.RecordBatch, by: Sequence[str]):
    if not by:
        yield (), np.arange(batch.num_rows)
        return
    keys = list(zip(*[batch.column(c).to_pylist() for c in by]))
    seen: dict[tuple, list] = {}
    for i, k in enumerate(keys):
        seen.setdefault(k, []).append(i)
    for k, idx in seen.items():
        yield k, np.array(idx)


def score_all(
    stores: DataFrame,
    product_factors: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = ("store",),
    with_actual: bool = False,
    exclude_bought: bool = False,
    limit: int = BROADCAST_BYTES_LIMIT,
) -> DataFrame:
    """Every (store row, product) pair with its score.

    ``stores`` carries ``by`` columns, the ``keep`` columns, ``features`` and,
    when asked for, ``cells`` (array of struct<product_idx int, rating
    double>) with the store's actual ratings.  Output: by..., keep...,
    product, score [, actual (0.0 where the store has no rating)].  With
    ``exclude_bought``, products listed in ``bought`` (array<int> of
    product_idx) are left out.
    """
    by, keep = list(by), list(keep)
    lists = ["score", "actual"] if with_actual else ["score"]
    schema = T.StructType([stores.schema[c] for c in by + keep] + [T.StructField("_block", T.IntegerType())] + [
        T.StructField(f"_{name}", T.ArrayType(T.DoubleType())) for name in lists])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    stores = _spread(stores, by + keep)
    parts = []
    for ranges in _product_blocks(product_factors, by, limit):
        found = _load_chunk(product_factors, by, ranges)
        blocks = stores.sparkSession.sparkContext.broadcast(
            {key: (number, first, matrix) for number, (key, (_, first, matrix)) in enumerate(found.items())})

        def run(batches, blocks=blocks):
            mats = blocks.value
            for batch in batches:
                for key, idx in _groups(batch, by):
                    blk = mats.get(key)
                    if blk is None:
                        continue
                    number, first, matrix = blk
                    # groups may have models of different rank
                    feats = _features(batch.select(["features"]).take(pa.array(idx)))
                    for s in range(0, len(idx), SUB_BLOCK):
                        rows, x = idx[s:s + SUB_BLOCK], feats[s:s + SUB_BLOCK]
                        scores = x @ matrix.T
                        p = scores.shape[1]
                        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * p)
                        without = _marks(batch, rows, "bought", first, p).ravel() if exclude_bought else None
                        cols = {c: batch.column(c).take(pa.array(rows)) for c in by + keep}
                        cols["_block"] = pa.array(np.full(len(rows), number, np.int32))
                        cols["_score"] = pa.ListArray.from_arrays(ends, pa.array(scores.ravel(), mask=without))
                        if with_actual:
                            cols["_actual"] = pa.ListArray.from_arrays(ends, pa.array(_actuals(batch, rows, first, p).ravel()))
                        yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

        # one literal for all codes, in the order of the scores
        codes = F.from_json(F.lit(json.dumps([codes for codes, _, _ in found.values()])), "array<array<string>>")
        pairs = stores.mapInArrow(run, schema).select("*", F.posexplode("_score").alias("_at", "score"))
        if exclude_bought:
            pairs = pairs.where(F.col("score").isNotNull())
        parts.append(pairs.select(
            *by, *keep, F.get(F.get(codes, F.col("_block")), F.col("_at")).alias("product"), "score",
            *[F.get(f"_{name}", F.col("_at")).alias(name) for name in lists[1:]]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_wide(stores: DataFrame, product_factors: DataFrame) -> DataFrame:
    """One row per store: its code, and one column per product, named by its code, with the score."""
    (ranges,) = _product_blocks(product_factors, (), limit=1 << 62)
    codes, _, matrix = _load_chunk(product_factors, (), ranges).get((), ([], 0, np.zeros((0, 0))))
    shared = stores.sparkSession.sparkContext.broadcast(matrix)
    schema = T.StructType([T.StructField("store", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in codes]])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, WIDE_ROWS):
                some = batch.slice(at, WIDE_ROWS)
                scores = shared.value @ _features(some).T
                yield pa.RecordBatch.from_arrays([some.column("store"), *map(pa.array, scores)], ["store", *codes])

    return _spread(stores.select("store", "features"), ["store"]).mapInArrow(run, schema)


def top_n(
    stores: DataFrame,
    product_factors: DataFrame,
    n: int | str,
    by: Sequence[str] = (),
    keep: Sequence[str] = ("store",),
    limit: int = BROADCAST_BYTES_LIMIT,
    single_precision: bool = False,
) -> DataFrame:
    """The ``n`` best-scored products per store row that it does not buy.

    ``stores`` carries by/keep columns, ``features`` and ``bought``
    (array<int> of product_idx, may be NULL).  ``n`` is a number or the name
    of an int column (rows with NULL or n < 1 give nothing).  Order: score
    descending, then product code ascending; ``rank`` is 1-based.  Output:
    by..., keep..., rank, product, score.

    ``single_precision`` ranks with a float32 product, about twice as fast;
    near-ties may then swap or trade places at the cut, while the reported
    scores stay exact float64 dot products.
    """
    by, keep = list(by), list(keep)
    schema = T.StructType([stores.schema[c] for c in by + keep] + [
        T.StructField("rank", T.IntegerType()), T.StructField("product", T.StringType()),
        T.StructField("score", T.DoubleType())])
    wanted = T.StructType([*schema.fields, T.StructField("_wanted", T.LongType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in wanted.fields])
    plans = _product_blocks(product_factors, by, limit)
    stores = _spread(stores, by + keep)
    parts = []
    for ranges in plans:
        blocks = stores.sparkSession.sparkContext.broadcast(_load_chunk(product_factors, by, ranges))

        def run(batches, blocks=blocks):
            mats = blocks.value
            for batch in batches:
                if isinstance(n, int):
                    ns = np.full(batch.num_rows, n, dtype=np.int64)
                else:
                    ns = np.asarray(batch.column(n).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
                for key, idx in _groups(batch, by):
                    blk = mats.get(key)
                    if blk is None:
                        continue
                    codes, first, matrix = blk
                    codes = pa.array(codes, pa.string())
                    # groups may have models of different rank
                    feats = _features(batch.select(["features"]).take(pa.array(idx)))
                    for s in range(0, len(idx), SUB_BLOCK):
                        rows, x = idx[s:s + SUB_BLOCK], feats[s:s + SUB_BLOCK]
                        if single_precision:
                            scores = x.astype(np.float32) @ matrix.T.astype(np.float32)
                        else:
                            scores = x @ matrix.T
                        p = scores.shape[1]
                        masked = np.where(_marks(batch, rows, "bought", first, p), np.nan, -scores)
                        order = np.argsort(masked, axis=1, kind="stable")
                        valid = (~np.isnan(masked)).sum(axis=1)
                        want = np.minimum(np.clip(ns[rows], 0, None), valid)
                        depth = int(want.max()) if len(want) else 0
                        if depth == 0:
                            continue
                        head = order[:, :depth]
                        ranks = np.arange(1, depth + 1)
                        sel = ranks[None, :] <= want[:, None]
                        rr, kk = np.nonzero(sel)
                        cc = head[rr, kk]
                        take = pa.array(rows[rr], pa.int64())
                        cols = {c: batch.column(c).take(take) for c in by + keep}
                        cols["rank"] = pa.array((kk + 1).astype(np.int32), pa.int32())
                        cols["product"] = codes.take(pa.array(cc, pa.int64()))
                        exact = np.einsum("ij,ij->i", x[rr], matrix[cc])
                        cols["score"] = pa.array(exact, pa.float64())
                        cols["_wanted"] = pa.array(ns[rows][rr], pa.int64())
                        yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

        parts.append(stores.mapInArrow(run, wanted))
    if len(parts) == 1:
        return parts[0].select(*schema.names)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    w = Window.partitionBy(*by, *keep).orderBy(F.col("score").desc(), F.col("product").asc())
    ranked = merged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("_wanted"))
    return ranked.select(*schema.names)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType(): pa.string(), T.DoubleType(): pa.float64(), T.IntegerType(): pa.int32(),
        T.LongType(): pa.int64(), T.FloatType(): pa.float32(), T.BooleanType(): pa.bool_(),
        T.DateType(): pa.date32(),
    }
    for k, v in mapping.items():
        if dt == k:
            return v
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(f"unsupported key column type {dt}")


def with_zero_vectors(dictionary: DataFrame, factors: DataFrame, idx: str, rank: int,
                      by: Sequence[str] = ()) -> DataFrame:
    """Dictionary rows with their factors; ids without factors get all zeros."""
    by = list(by)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), rank)
    return dictionary.join(factors.select(*by, idx, "features"), by + [idx], "left").withColumn(
        "features", F.coalesce(F.col("features"), zeros)
    )


def unbought_pairs(stores: DataFrame, products: DataFrame, by: Sequence[str] = (),
                   keep: Sequence[str] = ("store",)) -> DataFrame:
    """Every (store row, product) whose product is not in the store's ``bought`` list.

    ``products`` is a product dictionary (by..., product, product_idx).
    """
    empty = F.array().cast("array<float>")
    return score_all(
        stores.withColumn("features", empty), products.withColumn("features", empty),
        by=by, keep=keep, exclude_bought=True,
    ).drop("score")


def stack_factors(parts: Sequence[tuple[float, DataFrame, DataFrame]], by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """One factor model whose scores are the weighted sum of several models' scores.

    sum_t w_t U_t V_t' = [w_0 U_0, w_1 U_1, ...] [V_0, V_1, ...]', so the
    store vectors are the weighted vectors side by side and the product
    vectors the plain ones.  Each id's pieces are gathered by one grouped
    aggregation whose groups hold one row per part.
    """
    by = list(by)

    def gather(frames, key, idx, weighted):
        rows = None
        for t, (w, frame) in enumerate(frames):
            feats = F.transform("features", lambda x: (x * F.lit(float(w))).cast("float")) if weighted else F.col("features")
            part = frame.select(*by, key, idx, F.lit(t).alias("_t"), feats.alias("features"))
            rows = part if rows is None else rows.unionByName(part)
        return rows.groupBy(*by, key, idx).agg(
            F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_t", "features"))), lambda s: s["features"])).alias("features")
        )

    stores = gather([(w, sf) for w, sf, _ in parts], "store", "store_idx", True)
    products = gather([(1.0, pf) for _, _, pf in parts], "product", "product_idx", False)
    return stores, products
