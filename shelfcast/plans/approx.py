"""Approximate sizing jobs: cheaper answers within stated error bounds.

``approx_winsorize_bounds`` uses Spark's mergeable quantile sketch
(``percentile_approx``, Greenwald-Khanna) instead of the exact selection:
one aggregation, rank error at most n / accuracy, and the returned bounds
are always values of the population.  ``approx_matrix_size`` counts distinct
stores and products with HyperLogLog++ sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.transforms import floor_quantity
from shelfcast.plans.prepare import load_current, prepare_ratings_by_market

SKETCH_ACCURACY = 20_000
DISTINCT_RSD = 0.005


def approx_bounds(df: DataFrame, by: list[str], col: str = "quantity", lower: float = 0.1,
                  upper: float = 0.1, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group: exact n and sketch-based lo/hi near ranks floor(lower n) and n - floor(upper n) - 1."""
    pop = df.where(F.col(col).isNotNull() & (F.col(col) != 0))
    q = F.percentile_approx(col, [float(lower), float(1.0 - upper)], accuracy)
    return pop.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *by, "n", F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))


def approx_winsorize_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's winsorize bounds after flooring, from quantile sketches."""
    rows = load_current(spark, tables_dir).withColumn("quantity", F.col("raw_quantity"))
    return approx_bounds(floor_quantity(rows), ["market"])


def approx_matrix_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's distinct stores and products (HyperLogLog++) and positive cells."""
    ratings = prepare_ratings_by_market(spark, tables_dir)
    return ratings.groupBy("market").agg(
        F.approx_count_distinct("store", DISTINCT_RSD).alias("stores"),
        F.approx_count_distinct("product", DISTINCT_RSD).alias("products"),
        F.count(F.when(F.col("rating") > 0, F.lit(1))).alias("positives"),
    )
