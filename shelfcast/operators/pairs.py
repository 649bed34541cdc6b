"""Products that stores carry together.

The pairs of all stores would be far more rows than the pairs of products that they fall on.  Stores are therefore dealt
into groups, and each group counts its pairs at once as the product of its store x product matrix with itself, a panel of
products at a time.  Only these counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import ship_by_value

#: Stores counted together, and products in a panel; a panel takes at most their product in 4-byte numbers.
GROUP_STORES, PANEL = 4096, 1024

ship_by_value(__name__)


def pair_counts(store: np.ndarray, product: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(a, b, stores that buy both) of every pair a < b, from the distinct purchases of numbered stores and products."""
    order = np.argsort(product, kind="stable")
    store, product = store[order], product[order]
    n_stores, n_products = (int(x.max()) + 1 if len(x) else 0 for x in (store, product))

    def panel(first: int) -> np.ndarray:
        mine = slice(*np.searchsorted(product, [first, first + PANEL]))
        out = np.zeros((n_stores, min(PANEL, n_products - first)), np.float32)
        out[store[mine], product[mine] - first] = 1
        return out

    for i in range(0, n_products, PANEL):
        left = panel(i)
        for j in range(i, n_products, PANEL):
            both = left.T @ (left if i == j else panel(j))
            a, b = np.nonzero(np.triu(both, 1) if i == j else both)
            yield a + i, b + j, both[a, b].astype(np.int64)


def _count_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    market = table["market"][0].as_py()
    store = table["store"].combine_chunks().dictionary_encode().indices.to_numpy()
    codes, product = np.unique(table["product"].to_numpy(), return_inverse=True)  # in code point order
    names = pa.array(codes, pa.string())
    for a, b, n in pair_counts(store, product):
        yield pa.RecordBatch.from_pydict({"market": pa.array([market] * len(n), pa.string()), "product_a": names.take(pa.array(a)),
                                          "product_b": names.take(pa.array(b)), "stores_both": pa.array(n)})


def bought_together(bought: DataFrame) -> DataFrame:
    """Per market, every pair of products that a store buys both of, and how much more often than chance that happens.

    ``bought`` holds each (market, store, product) once.  ``lift`` is stores_both x N / (stores_a x stores_b), where N
    counts the market's stores that buy anything.
    """
    sizes = bought.groupBy("market").agg(F.count_distinct("store").alias("stores"))
    groups = bought.join(F.broadcast(sizes), "market").withColumn(
        "part", F.pmod(F.xxhash64("store"), F.ceil(F.col("stores") / GROUP_STORES)))
    counted = groups.select("market", "part", "store", "product").groupBy("market", "part").applyInArrow(
        _count_group, "market string, product_a string, product_b string, stores_both long")
    pairs = counted.groupBy("market", "product_a", "product_b").agg(F.sum("stores_both").alias("stores_both"))
    reach = bought.groupBy("market", "product").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        pairs = pairs.join(reach.select("market", F.col("product").alias(f"product_{side}"), F.col("n").alias(f"stores_{side}")),
                           ["market", f"product_{side}"])
    lift = F.col("stores_both") * F.col("stores") / (F.col("stores_a") * F.col("stores_b"))
    return pairs.join(F.broadcast(sizes), "market").select(
        "market", "product_a", "product_b", "stores_a", "stores_b", "stores_both", lift.alias("lift"))
