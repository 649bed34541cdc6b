"""Recommendation jobs: search, score, describe, write; serve top-N requests.

``recommend_single_market``
    One market: prepare ratings, grid-search implicit ALS with one holdout,
    score every store against every product with the winner, label products
    with stocked-line descriptions and write a new predictions table.

``recommend_by_market``
    Several markets, each alone (own bounds, dictionaries, search, model),
    30 repeated holdouts over a 24-set grid.  Markets are appended to one
    table partitioned by market with dynamic partition overwrite, and each
    finished market is recorded, so a restart skips finished markets and
    replaces, never appends to, a partly written one.  The winners' factor
    models are kept next to the table for serving.

``serve_store_requests``
    Answers top-N requests from those models.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import trimmed
from shelfcast.operators import reports as rp
from shelfcast.operators import scoring as sc
from shelfcast.operators.model import FittedProducts, fit_products
from shelfcast.operators.search import grid_search
from shelfcast.plans.catalog import stocked_descriptions
from shelfcast.plans.matrix import RatingMatrix, build_matrix, classify_requests, lookup_stores
from shelfcast.plans.prepare import load_current, prepare_ratings, ratings_by_market
from shelfcast.session import checkpoint_dir, cut_lineage, join_path, scratch_path
from shelfcast.sources import sinks
from shelfcast.sources.tables import read_catalog, read_depletions, read_requests

T = TypeVar("T")

SINGLE_MARKET_GRID = {"alpha": [1.0, 100.0], "factors": [10, 80], "regularization": [0.001]}
BY_MARKET_GRID = {"alpha": [1.0, 10.0, 100.0], "factors": [10, 20, 40, 80], "regularization": [0.001, 0.1]}
BY_MARKET_MARKETS = ("AL", "AK", "IL")
HOLDOUT_SEED = 1
HOLDOUT_SHARE = 0.3
OUTPUT_COLUMNS = ["store", "product", "prediction", "description"]


def scored_pairs(store_factors: DataFrame, product_factors: DataFrame, descriptions: DataFrame) -> DataFrame:
    """All store x product scores with descriptions: store, product, prediction, description."""
    scored = sc.score_all(store_factors, product_factors).withColumnRenamed("score", "prediction")
    return rp.attach_descriptions(scored, descriptions).select(*OUTPUT_COLUMNS)


def search_market(matrix: RatingMatrix, grid: Mapping[str, Sequence], repeats: int):
    return grid_search(matrix, grid, repeats=repeats, seed=HOLDOUT_SEED, share=HOLDOUT_SHARE)


def market_matrix(ratings: DataFrame, market: str) -> RatingMatrix:
    """The matrix of one market in the ratings of several."""
    return build_matrix(ratings.where(F.col("market") == F.lit(market)).drop("market"))


def each_market(job: Callable[[str], T], markets: Sequence[str]) -> list[T]:
    """Results of ``job`` for every market; markets share nothing, so their Spark jobs run side by side."""
    with ThreadPoolExecutor(max(len(markets), 1)) as pool:
        return list(pool.map(job, markets))


def recommend_single_market(spark: SparkSession, tables_dir: str, market: str = "IL",
                            target: str | None = None, grid: Mapping[str, Sequence] = SINGLE_MARKET_GRID,
                            repeats: int = 1) -> DataFrame:
    """Predictions for every store x product of one market, written to a new table."""
    matrix = build_matrix(prepare_ratings(spark, tables_dir, market))
    result = search_market(matrix, grid, repeats)
    out = scored_pairs(result.store_factors, result.product_factors,
                       stocked_descriptions(read_catalog(spark, tables_dir)))
    return sinks.write_new_table(out, target or scratch_path(spark, "predictions"))


def default_by_market_target(spark: SparkSession, tables_dir: str, markets: Sequence[str],
                             grid: Mapping[str, Sequence], repeats: int) -> str:
    """A location named after the tables folder and the parameters, so finished work is found again."""
    key = json.dumps([tables_dir, list(markets), grid, repeats], default=str)
    return join_path(checkpoint_dir(spark), f"shelfcast-by-market-{hashlib.sha1(key.encode()).hexdigest()[:16]}")


def run_marks(ratings: DataFrame, descriptions: DataFrame, markets: Sequence[str], grid: Mapping[str, Sequence],
              repeats: int) -> dict[str, str]:
    """Per market a text that changes with its ratings, the descriptions or the parameters of the search."""

    def checksum(*columns: str):
        return F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")

    labels = descriptions.agg(checksum("product", "description")).first()[0]
    found = dict(ratings.groupBy("market").agg(checksum("store", "product", "rating")).collect())
    return {m: json.dumps([found.get(m), labels, grid, repeats], default=str) for m in markets}


def run_markets(spark: SparkSession, tables_dir: str, target: str, markets: Sequence[str] = BY_MARKET_MARKETS,
                grid: Mapping[str, Sequence] = BY_MARKET_GRID, repeats: int = 30) -> None:
    """Fit, score and write every market not yet recorded as complete in ``target``.

    A record holds for the ratings, descriptions and parameters that it was made with; a market
    for which any of these changed is done again.  Markets search concurrently (each market is its own
    model); their table writes are serialised, and each is recorded once committed.
    """
    ratings = cut_lineage(ratings_by_market(load_current(spark, tables_dir)).where(F.col("market").isin(*markets)))
    descriptions = stocked_descriptions(read_catalog(spark, tables_dir))
    marks, done = run_marks(ratings, descriptions, markets, grid, repeats), sinks.completed(spark, target)
    todo = [m for m in markets if done.get(m) != marks[m]]
    write_lock = threading.Lock()

    def one(m):
        result = search_market(market_matrix(ratings, m), grid, repeats)
        models = join_path(target, "_models", f"market={m}")
        result.store_factors.select("store", "store_idx", "features").write.mode("overwrite").parquet(
            join_path(models, "stores"))
        result.product_factors.select("product", "product_idx", "features").write.mode("overwrite").parquet(
            join_path(models, "products"))
        sf = spark.read.parquet(join_path(models, "stores"))
        pf = spark.read.parquet(join_path(models, "products"))
        out = scored_pairs(sf, pf, descriptions).withColumn("market", F.lit(m))
        with write_lock:
            sinks.write_partitions(out, target, by=["market"])
            sinks.mark_complete(spark, target, m, marks[m])

    each_market(one, todo)


def read_predictions(spark: SparkSession, target: str, markets: Sequence[str]) -> DataFrame:
    return spark.read.parquet(target).where(F.col("market").isin(*markets)).select("market", *OUTPUT_COLUMNS)


def recommend_by_market(spark: SparkSession, tables_dir: str, markets: Sequence[str] = BY_MARKET_MARKETS,
                        target: str | None = None, grid: Mapping[str, Sequence] = BY_MARKET_GRID,
                        repeats: int = 30) -> DataFrame:
    """Per-market predictions appended to one market-partitioned table; returns it."""
    target = target or default_by_market_target(spark, tables_dir, markets, grid, repeats)
    run_markets(spark, tables_dir, target, markets, grid, repeats)
    return read_predictions(spark, target, markets)


def resume_market_run(spark: SparkSession, tables_dir: str, target: str,
                      markets: Sequence[str] = BY_MARKET_MARKETS) -> DataFrame:
    """Finish an interrupted per-market run at ``target``: skip complete markets, redo the rest."""
    return recommend_by_market(spark, tables_dir, markets, target)


def read_models(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """The per-market winner models kept by ``recommend_by_market``."""
    base = join_path(target, "_models")
    stores = spark.read.option("basePath", base).parquet(join_path(base, "market=*", "stores"))
    products = spark.read.option("basePath", base).parquet(join_path(base, "market=*", "products"))
    return stores, products


def _bought_lists(ratings: DataFrame, products: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    cells = ratings.join(products.select(*by, "product", "product_idx"), by + ["product"])
    return cells.groupBy(*by, "store").agg(
        F.collect_list(F.when(rp.bought_flag(), F.col("product_idx"))).alias("bought"))


def serve_store_requests(spark: SparkSession, tables_dir: str, target: str | None = None,
                         markets: Sequence[str] = BY_MARKET_MARKETS, grid: Mapping[str, Sequence] = BY_MARKET_GRID,
                         repeats: int = 30) -> DataFrame:
    """Every answerable request's top-n unbought products from its market's best model.

    Models that ``recommend_by_market`` has left at ``target`` are used again as long as they are up to date.
    """
    target = target or default_by_market_target(spark, tables_dir, markets, grid, repeats)
    run_markets(spark, tables_dir, target, markets, grid, repeats)
    stores, products = read_models(spark, target)
    ratings = ratings_by_market(load_current(spark, tables_dir)).where(F.col("market").isin(*markets))
    requests = read_requests(spark, tables_dir).select(
        "request_id", trimmed("tdlinx_store_cd").alias("store"), F.col("mkt_cd").alias("market"), "top_n"
    ).where(F.col("market").isin(*markets) & F.col("store").isNotNull()
            & F.col("top_n").isNotNull() & (F.col("top_n") >= 1))
    rows = (
        requests.join(stores, ["market", "store"])
        .join(_bought_lists(ratings, products, ["market"]), ["market", "store"], "left")
    )
    top = sc.top_n(rows, products, "top_n", by=["market"], keep=["request_id"])
    return top.select("request_id", "rank", "product", F.col("score").alias("prediction"))


def fit_market(matrix: RatingMatrix, rank: int = 10, regularization: float = 0.01, alpha: float = 1.0) -> FittedProducts:
    """One fit on all of a market's ratings."""
    return fit_products(matrix.cells, matrix.products.count(), rank, regularization, alpha)


def fit_market_model(matrix: RatingMatrix, **parameters) -> tuple[DataFrame, DataFrame]:
    """Store and product factors of ``fit_market``, covering every dictionary id."""
    fitted = fit_market(matrix, **parameters)
    return (sc.with_zero_vectors(matrix.stores, fitted.store_factors(matrix.cells), "store_idx", fitted.model.rank),
            sc.with_zero_vectors(matrix.products, fitted.product_factors(matrix.cells.sparkSession), "product_idx", fitted.model.rank))


def top5_new_products_per_store(spark: SparkSession, tables_dir: str, market: str = "IL", n: int = 5) -> DataFrame:
    """Per store of the market, the n best products it does not buy yet, with descriptions."""
    matrix = build_matrix(prepare_ratings(spark, tables_dir, market))
    sf, pf = fit_market_model(matrix)
    rows = sf.join(matrix.lists(), "store_idx", "left")
    top = sc.top_n(rows, pf, n).withColumnRenamed("score", "prediction")
    labelled = rp.attach_descriptions(top, stocked_descriptions(read_catalog(spark, tables_dir)))
    return labelled.select("store", "rank", "product", "prediction", "description")


def store_top_n_report(spark: SparkSession, tables_dir: str, market: str = "IL", store: str | None = None,
                       n: int | None = None) -> DataFrame:
    """One requested store's products: rounded actual and predicted values, best first.

    The store and n default to the earliest answerable request of the
    market (else its smallest store code and n = 5).  ``recommended_rank``
    marks the store's top-n unbought products.
    """
    matrix = build_matrix(prepare_ratings(spark, tables_dir, market))
    if store is None:
        requests = read_requests(spark, tables_dir).where(F.col("mkt_cd") == F.lit(market))
        dic = matrix.stores.withColumn("market", F.lit(market))
        lookup = lookup_stores(requests, dic)
        ok = classify_requests(requests, lookup).where(F.col("status") == "ok")
        first = requests.join(ok, "request_id").join(lookup, "request_id").orderBy("request_id").select(
            "code", "top_n").limit(1).collect()
        if first:
            store, n = first[0]["code"], n or first[0]["top_n"]
        else:
            store = matrix.stores.agg(F.min("store")).first()[0]
    n = n or 5
    one = matrix.store_rows().where(F.col("store") == F.lit(store))
    if not one.limit(1).collect():
        raise ValueError(f"unknown store code {store!r}")
    sf, pf = fit_market_model(matrix)
    rows = sf.join(one.select("store_idx", "bought", "cells"), "store_idx")
    dense = sc.score_all(rows, pf, with_actual=True).withColumnRenamed("score", "prediction")
    top = sc.top_n(rows, pf, n).select("product", F.col("rank").alias("recommended_rank"))
    report = rp.round_scores(dense).join(top, "product", "left")
    labelled = rp.attach_descriptions(report, stocked_descriptions(read_catalog(spark, tables_dir)))
    return labelled.select("store", "product", "description", "actual", "prediction", "recommended_rank").orderBy(
        F.col("prediction").desc(), F.col("product"))
