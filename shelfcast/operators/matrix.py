"""The store x product rating matrix in long form.

Matrix coordinates come from key dictionaries: the distinct stores and the
distinct products, each numbered from 0 in ascending code order.  The matrix
itself is the long list of non-zero cells; its shape is the dictionary sizes,
so stores and products whose ratings are all zero keep their places.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.ranks import dense_index
from shelfcast.session import ship_by_value

#: Rows of a wide matrix that are laid out at a time.
WIDE_ROWS = 512

ship_by_value(__name__)


class DuplicatePairError(ValueError):
    """The same (store, product) occurs twice where the matrix needs one cell."""


def store_dictionary(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., store, store_idx) numbered in ascending store code order."""
    return dense_index(ratings, "store", by=by, name="store_idx")


def product_dictionary(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., product, product_idx) numbered in ascending product code order."""
    return dense_index(ratings, "product", by=by, name="product_idx")


def key_dictionaries(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both dictionaries in one table: (by..., kind, code, idx)."""
    by = list(by)
    stores = store_dictionary(ratings, by).select(*by, F.lit("store").alias("kind"),
                                                  F.col("store").alias("code"), F.col("store_idx").alias("idx"))
    products = product_dictionary(ratings, by).select(*by, F.lit("product").alias("kind"),
                                                      F.col("product").alias("code"), F.col("product_idx").alias("idx"))
    return stores.unionByName(products)


def check_unique_pairs(ratings: DataFrame, by: Sequence[str] = ()) -> None:
    """Fail when a (store, product) pair occurs more than once."""
    dup = ratings.groupBy(*by, "store", "product").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        r = dup[0]
        raise DuplicatePairError(f"(store {r['store']}, product {r['product']}) occurs {r['count']} times")


def rating_cells(ratings: DataFrame, stores: DataFrame, products: DataFrame,
                 by: Sequence[str] = (), check: bool = True) -> DataFrame:
    """Non-NULL, non-zero cells with coordinates: (by..., store_idx, product_idx, rating, store, product)."""
    by = list(by)
    if check:
        check_unique_pairs(ratings, by)
    cells = ratings.where(F.col("rating").isNotNull() & (F.col("rating") != 0))
    return (
        cells.join(stores, by + ["store"])
        .join(F.broadcast(products), by + ["product"])
        .select(*by, "store_idx", "product_idx", "rating", "store", "product")
    )


def rating_matrix(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The long-form sparse matrix (by..., store_idx, product_idx, rating)."""
    by = list(by)
    cells = rating_cells(ratings, store_dictionary(ratings, by), product_dictionary(ratings, by), by)
    return cells.select(*by, "store_idx", "product_idx", "rating")


def pivot_ratings(ratings: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    """One row per store, one column per product (named by its code), gaps 0.

    The product list is the fixed-size set of product codes; it is read once
    to name the columns.  Stores are grouped and sorted with the ratings they have; gaps are filled last,
    a few rows at a time, so no task holds many wide rows.
    """
    if products is None:
        found = ratings.select("product").distinct().orderBy("product").collect()
        products = [r["product"] for r in found]
    products = list(products)
    rated = ratings.select("store", F.struct("product", F.col("rating").cast("double").alias("rating")).alias("cell"))
    rows = rated.groupBy("store").agg(F.collect_list("cell").alias("cells"))
    # sorted in as many ranges as there are shuffle partitions: Spark would merge the small rows that become wide
    ranges = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(ranges, "store").sortWithinPartitions("store")
    schema = T.StructType([ratings.schema["store"], *[T.StructField(p, T.DoubleType()) for p in products]])

    def widen(batches):
        names = pa.array(products, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, WIDE_ROWS):
                some = batch.slice(at, WIDE_ROWS)
                cells = some.column("cells")
                row, cell = cells.value_parent_indices().to_numpy(), cells.flatten()
                column = pc.index_in(cell.field("product"), names).fill_null(-1).to_numpy()
                rating = np.nan_to_num(cell.field("rating").fill_null(0.0).to_numpy(), nan=0.0, posinf=np.inf, neginf=-np.inf)
                wide = np.zeros((len(products), some.num_rows))
                known = np.flatnonzero(column >= 0)[::-1]  # the first rating of a pair is written last
                wide[column[known], row[known]] = rating[known]
                yield pa.RecordBatch.from_arrays([some.column("store"), *map(pa.array, wide)], ["store", *products])

    return rows.mapInArrow(widen, schema)


def unpivot_scores(wide: DataFrame, id_col: str = "store", var: str = "product", value: str = "score") -> DataFrame:
    """Melt a wide matrix (one column per product) into (store, product, score) rows."""
    cols = [c for c in wide.columns if c != id_col]
    # one array a row: a projection for each column, as in Spark's unpivot, costs many times more
    scores = F.array(*[F.col("`" + c.replace("`", "``") + "`") for c in cols])
    melted = wide.select(id_col, F.posexplode(scores).alias("_at", value))
    return melted.select(id_col, F.get(F.array(*map(F.lit, cols)), F.col("_at")).alias(var), value)


def matrix_shape(ratings: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Per group: distinct stores, products, positive cells, cells and density."""
    by = list(by)
    return (
        ratings.groupBy(*by)
        .agg(
            F.count_distinct("store").alias("stores"),
            F.count_distinct("product").alias("products"),
            F.count(F.when(F.col("rating") > 0, F.lit(1))).alias("positives"),
        )
        .withColumn("cells", F.col("stores") * F.col("products"))
        .withColumn("density", F.try_divide(F.col("positives").cast("double"), F.col("cells").cast("double")))
    )
