"""Shaping scores for people and tables: descriptions, rounding, bought flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import round_half_even_2

PREDICTION_COLUMNS = {
    "store": "TDLINX_STORE_CD",
    "product": "MASTER_PKG_SKU_CD",
    "prediction": "PREDICTION",
    "description": "MASTER_SKU_DSC",
}


def attach_descriptions(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Left join on product to distinct (product, description) pairs.

    No pair keeps one row with NULL description; two pairs give two rows.
    The catalog is a fixed-size dimension, so its pairs are broadcast.
    """
    return df.join(F.broadcast(descriptions.select("product", "description")), "product", "left")


def prediction_output(scored: DataFrame, descriptions: DataFrame, score: str = "score") -> DataFrame:
    """The predictions table layout: store, product, prediction, description in upper-case names."""
    labelled = attach_descriptions(scored.select("store", "product", F.col(score).alias("prediction")), descriptions)
    return labelled.select(*[F.col(k).alias(v) for k, v in PREDICTION_COLUMNS.items()])


def bought_flag(rating: str = "rating"):
    """A store buys a product when its rating, rounded half to even to 2 decimals, is not 0."""
    return F.coalesce(round_half_even_2(F.col(rating)), F.lit(0.0)) != F.lit(0.0)


def store_lists(ratings_cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per store: ``bought`` product indexes and ``cells`` (product_idx, rating) arrays.

    A store's lists are bounded by the product count.
    """
    by = list(by)
    return ratings_cells.groupBy(*by, "store_idx").agg(
        F.collect_list(F.when(bought_flag(), F.col("product_idx"))).alias("bought"),
        F.collect_list(F.struct(F.col("product_idx").cast("int").alias("product_idx"),
                                F.col("rating").cast("double").alias("rating"))).alias("cells"),
    )


def round_scores(df: DataFrame, cols: Sequence[str] = ("actual", "prediction")) -> DataFrame:
    """Round the given columns to 2 decimals, half to even on the exact value."""
    return df.withColumns({c: round_half_even_2(c) for c in cols})
