"""Model jobs on IL's ratings: holdouts, a single fit, the grid search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import holdout as ho
from shelfcast.operators.model import fit_implicit_als
from shelfcast.operators.scoring import with_zero_vectors
from shelfcast.operators.search import grid_search as search
from shelfcast.plans.matrix import build_matrix
from shelfcast.plans.prepare import PREPARE_RATINGS_SQL, prepare_ratings

HOLDOUT_SEED = 1
HOLDOUT_SHARE = 0.3

# Reference SQL (DuckDB): the k smallest 60-bit md5 keys per repeat.
_KEYED_SQL = f"""
SELECT r.repeat, p.store, p.product,
       ('0x' || substr(md5(concat_ws('|', '1', CAST(r.repeat AS VARCHAR), p.store, p.product)), 1, 15))::BIGINT AS h
FROM ({PREPARE_RATINGS_SQL}) p, (SELECT unnest([0, 1, 2]) AS repeat) r
WHERE p.rating > 0
"""

HOLDOUT_SAMPLE_SQL = f"""
WITH k AS ({_KEYED_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY repeat ORDER BY h, store, product) AS i,
             count(*) OVER (PARTITION BY repeat) AS n FROM k)
SELECT CAST(repeat AS INTEGER) AS repeat, store, product FROM o WHERE i <= ceil(0.3::DOUBLE * n)
"""

MASK_HOLDOUT_SQL = f"""
WITH s AS (SELECT store, product FROM ({HOLDOUT_SAMPLE_SQL}) h WHERE repeat = 0)
SELECT p.store, p.product, p.rating, s.store IS NOT NULL AS held_out
FROM ({PREPARE_RATINGS_SQL}) p LEFT JOIN s USING (store, product)
"""

APPROX_HOLDOUT_SAMPLE_SQL = f"""
SELECT store, product FROM ({_KEYED_SQL}) k WHERE repeat = 0 AND CAST(h AS DOUBLE) < 0.3 * 1152921504606846976.0
"""


def holdout_sample(spark: SparkSession, tables_dir: str, repeats: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Exactly ceil(0.3 N) of IL's N positive cells per repeat, seed 1."""
    ratings = prepare_ratings(spark, tables_dir)
    return ho.holdout_sample(ratings, HOLDOUT_SEED, repeats, HOLDOUT_SHARE).withColumn(
        "repeat", F.col("repeat").cast("int"))


def mask_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IL ratings with the repeat-0 sample flagged as held out."""
    ratings = prepare_ratings(spark, tables_dir).select("store", "product", "rating")
    sample = ho.holdout_sample(ratings, HOLDOUT_SEED, [0], HOLDOUT_SHARE)
    return ho.mask_holdout(ratings, sample)


def approx_holdout_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each IL positive cell kept with probability 0.3, seed 1, repeat 0."""
    return ho.bernoulli_sample(prepare_ratings(spark, tables_dir), HOLDOUT_SEED, 0, HOLDOUT_SHARE)


def als_fit(spark: SparkSession, tables_dir: str, rank: int = 10, regularization: float = 0.01,
            alpha: float = 1.0, max_iter: int = 15, seed: int = 7) -> DataFrame:
    """Store and product factors of one implicit ALS fit on all IL ratings."""
    m = build_matrix(prepare_ratings(spark, tables_dir))
    sf, pf = fit_implicit_als(m.cells, rank=rank, regularization=regularization, alpha=alpha, max_iter=max_iter, seed=seed)
    stores = with_zero_vectors(m.stores, sf, "store_idx", rank).select(
        F.lit("store").alias("kind"), F.col("store").alias("code"), "features")
    products = with_zero_vectors(m.products, pf, "product_idx", rank).select(
        F.lit("product").alias("kind"), F.col("product").alias("code"), "features")
    return stores.unionByName(products)


def grid_search(spark: SparkSession, tables_dir: str, repeats: int = 2, metric: str = "RMSE") -> DataFrame:
    """IL grid alpha {1, 100} x factors {10, 80} x regularization {0.001}, two repeats."""
    m = build_matrix(prepare_ratings(spark, tables_dir))
    grid = {"alpha": [1.0, 100.0], "factors": [10, 80], "regularization": [0.001]}
    result = search(m, grid, repeats=repeats, seed=HOLDOUT_SEED, share=HOLDOUT_SHARE, metric=metric,
                    keep_predictions=False)
    return result.table(spark)
