"""Matrix jobs: cells, dictionaries, the sparse matrix, its shape, request lookup."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import trimmed
from shelfcast.operators import matrix as mx
from shelfcast.operators.reports import store_lists
from shelfcast.plans.prepare import (
    PREPARE_RATINGS_BY_MARKET_SQL,
    PREPARE_RATINGS_SQL,
    prepare_ratings,
    prepare_ratings_by_market,
)
from shelfcast.session import cut_lineage
from shelfcast.sources.tables import read_requests

# Reference SQL (DuckDB).
POSITIVE_CELLS_SQL = f"SELECT store, product, rating FROM ({PREPARE_RATINGS_SQL}) p WHERE rating > 0"

KEY_DICTIONARIES_SQL = f"""
WITH pr AS ({PREPARE_RATINGS_SQL})
SELECT 'store' AS kind, store AS code, CAST(row_number() OVER (ORDER BY store) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT store FROM pr)
UNION ALL
SELECT 'product', product, CAST(row_number() OVER (ORDER BY product) - 1 AS INTEGER)
FROM (SELECT DISTINCT product FROM pr)
"""

RATING_MATRIX_SQL = f"""
WITH pr AS ({PREPARE_RATINGS_SQL}),
s AS (SELECT store, CAST(row_number() OVER (ORDER BY store) - 1 AS INTEGER) AS store_idx FROM (SELECT DISTINCT store FROM pr)),
p AS (SELECT product, CAST(row_number() OVER (ORDER BY product) - 1 AS INTEGER) AS product_idx FROM (SELECT DISTINCT product FROM pr))
SELECT s.store_idx, p.product_idx, pr.rating
FROM pr JOIN s USING (store) JOIN p USING (product)
WHERE pr.rating IS NOT NULL AND pr.rating <> 0
"""

MATRIX_SHAPE_BY_MARKET_SQL = f"""
SELECT market, count(DISTINCT store) AS stores, count(DISTINCT product) AS products,
       count(*) FILTER (WHERE rating > 0) AS positives,
       count(DISTINCT store) * count(DISTINCT product) AS cells,
       count(*) FILTER (WHERE rating > 0) / (count(DISTINCT store) * count(DISTINCT product))::DOUBLE AS density
FROM ({PREPARE_RATINGS_BY_MARKET_SQL}) p GROUP BY market
"""

_MARKET_STORES_SQL = f"""
SELECT market, store, row_number() OVER (PARTITION BY market ORDER BY store) - 1 AS store_idx
FROM (SELECT DISTINCT market, store FROM ({PREPARE_RATINGS_BY_MARKET_SQL}) p)
"""

STORE_LOOKUP_SQL = f"""
WITH d AS ({_MARKET_STORES_SQL}),
q AS (SELECT request_id, regexp_replace(tdlinx_store_cd, '^\\s+|\\s+$', '', 'g') AS code, mkt_cd FROM store_requests)
SELECT q.request_id, q.code, CAST(d.store_idx AS INTEGER) AS store_idx, d.store_idx IS NOT NULL AS found
FROM q LEFT JOIN d ON d.market = q.mkt_cd AND d.store = q.code
"""

VALIDATE_STORE_REQUESTS_SQL = f"""
WITH l AS ({STORE_LOOKUP_SQL})
SELECT r.request_id,
       CASE WHEN r.tdlinx_store_cd IS NULL OR l.code = '' THEN 'no_store'
            WHEN r.mkt_cd IS NULL THEN 'no_market'
            WHEN NOT l.found THEN 'unknown_store'
            WHEN r.top_n IS NULL OR r.top_n < 1 THEN 'bad_top_n'
            ELSE 'ok' END AS status
FROM store_requests r JOIN l USING (request_id)
"""


@dataclass
class RatingMatrix:
    """A rating matrix in long form with its dictionaries and per-store lists.

    ``stores``/``products``: (by..., code, idx); ``cells``: non-zero cells
    with coordinates; ``lists``: per store the bought products and all
    cells.  Dictionaries and cells are checkpointed, so every fit and score
    of a search sees the same numbering.
    """

    by: list[str]
    ratings: DataFrame
    stores: DataFrame
    products: DataFrame
    cells: DataFrame
    sizes: dict

    def lists(self) -> DataFrame:
        return store_lists(self.cells, self.by)

    def store_rows(self) -> DataFrame:
        """Every store of the dictionary with its lists (NULL lists where it has no cell)."""
        return self.stores.join(self.lists(), self.by + ["store_idx"], "left")

    def over(self, products: DataFrame) -> RatingMatrix:
        """The same stores over another product dictionary; cells of products outside it are left out."""
        cells = self.cells.drop("product_idx").join(F.broadcast(products), self.by + ["product"])
        return replace(self, products=products, cells=cut_lineage(cells.select(*self.cells.columns)), sizes={})


def build_matrix(ratings: DataFrame, by: Sequence[str] = (), check: bool = True) -> RatingMatrix:
    by = list(by)
    # Both dictionaries, the duplicate check and the cells read the ratings; the feed is resolved once.
    ratings = cut_lineage(ratings.select(*by, "store", "product", "rating"))
    stores = mx.store_dictionary(ratings, by)
    products = cut_lineage(mx.product_dictionary(ratings, by))
    cells = cut_lineage(mx.rating_cells(ratings, stores, products, by, check=check))
    s_counts = stores.groupBy(*by).count().collect()
    p_counts = products.groupBy(*by).count().collect()
    sizes: dict = {}
    for r in s_counts:
        sizes.setdefault(tuple(r[c] for c in by), [0, 0])[0] = r["count"]
    for r in p_counts:
        sizes.setdefault(tuple(r[c] for c in by), [0, 0])[1] = r["count"]
    return RatingMatrix(by, ratings, stores, products, cells, sizes)


def positive_cells(spark: SparkSession, tables_dir: str, thresh: float = 0.0) -> DataFrame:
    """IL cells with rating strictly above the threshold (the cells a holdout may draw)."""
    if thresh < 0:
        raise ValueError("a negative threshold would admit empty cells")
    return prepare_ratings(spark, tables_dir).where(F.col("rating") > F.lit(float(thresh))).select(
        "store", "product", "rating"
    )


def key_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IL stores and products numbered from 0 in code order."""
    return mx.key_dictionaries(prepare_ratings(spark, tables_dir))


def rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IL's sparse rating matrix with matrix coordinates."""
    return mx.rating_matrix(prepare_ratings(spark, tables_dir))


def pivot_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IL ratings laid out one row per store, one column per product, gaps 0."""
    return mx.pivot_ratings(prepare_ratings(spark, tables_dir).select("store", "product", "rating"))


def matrix_shape_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's stores, products, positive cells and density."""
    return mx.matrix_shape(prepare_ratings_by_market(spark, tables_dir), by=["market"])


def lookup_stores(requests: DataFrame, stores: DataFrame) -> DataFrame:
    """Requests resolved to (market, store_idx): code trimmed, exact market match."""
    req = requests.select("request_id", trimmed("tdlinx_store_cd").alias("code"), "mkt_cd")
    dic = stores.select(F.col("market").alias("_m"), F.col("store").alias("_s"), "store_idx")
    out = req.join(dic, (req["mkt_cd"] == dic["_m"]) & (req["code"] == dic["_s"]), "left")
    return out.select("request_id", "code", "store_idx", F.col("store_idx").isNotNull().alias("found"))


def classify_requests(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """First failing reason per request, or 'ok'."""
    r = requests.join(lookup.select("request_id", "code", "found"), "request_id")
    status = (
        F.when(F.col("tdlinx_store_cd").isNull() | (F.col("code") == ""), "no_store")
        .when(F.col("mkt_cd").isNull(), "no_market")
        .when(~F.col("found"), "unknown_store")
        .when(F.col("top_n").isNull() | (F.col("top_n") < 1), "bad_top_n")
        .otherwise("ok")
    )
    return r.select("request_id", status.alias("status"))


def market_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.store_dictionary(prepare_ratings_by_market(spark, tables_dir), by=["market"])


def store_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's store resolved within its market's store list."""
    return lookup_stores(read_requests(spark, tables_dir), market_stores(spark, tables_dir))


def validate_store_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request classified as answerable ('ok') or by its first problem."""
    requests = read_requests(spark, tables_dir)
    return classify_requests(requests, lookup_stores(requests, market_stores(spark, tables_dir)))
