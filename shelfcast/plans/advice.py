"""What sales staff and category managers do with the recommendations.

``explain_recommendations``
    The reasons behind each recommendation: what every purchase of the store adds to its score.
``campaign_value_by_product``
    Which products to push in a market: how many stores have each in their list, and what that would bring in.
``replacement_products_by_market``
    For products that stores still buy although they are no longer stocked, the stocked ones that the model finds closest.
``bought_together_by_market``
    Products that stores carry together more often than chance; needs no model, so a model can be held against it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import interactions as ia
from shelfcast.operators import scoring as sc
from shelfcast.operators.catalog import STOCKED
from shelfcast.operators.matrix import product_dictionary
from shelfcast.operators.model import FittedProducts
from shelfcast.operators.pairs import bought_together
from shelfcast.operators.ranks import order_statistics
from shelfcast.operators.reports import bought_flag
from shelfcast.plans.matrix import RatingMatrix
from shelfcast.plans.prepare import PREPARE_RATINGS_BY_MARKET_SQL, prepare_ratings_by_market, ratings_by_market
from shelfcast.plans.recommend import BY_MARKET_MARKETS, each_market, fit_market, market_matrix
from shelfcast.session import cut_lineage
from shelfcast.sources.tables import read_catalog, read_depletions

# Reference SQL (DuckDB).
BOUGHT_TOGETHER_BY_MARKET_SQL = f"""
WITH b AS (SELECT market, store, product FROM ({PREPARE_RATINGS_BY_MARKET_SQL}) r
           WHERE coalesce(round_even(rating * 100, 0) / 100, 0) <> 0),
n AS (SELECT market, count(DISTINCT store) AS n FROM b GROUP BY market),
p AS (SELECT market, product, count(*) AS stores FROM b GROUP BY ALL),
ab AS (SELECT market, a.product AS product_a, b.product AS product_b, count(*) AS stores_both
       FROM b a JOIN b USING (market, store) WHERE a.product < b.product GROUP BY ALL)
SELECT market, product_a, product_b, x.stores AS stores_a, y.stores AS stores_b, stores_both,
       stores_both * n / (x.stores * y.stores)::DOUBLE AS lift
FROM ab JOIN n USING (market) JOIN p x ON x.market = ab.market AND x.product = product_a
JOIN p y ON y.market = ab.market AND y.product = product_b
"""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _recommended(matrix: RatingMatrix, fitted: FittedProducts, n: int) -> DataFrame:
    """(store, rank, product, score): each store's ``n`` best products among those that it does not buy."""
    stores = sc.with_zero_vectors(matrix.stores, fitted.store_factors(matrix.cells), "store_idx", fitted.model.rank)
    products = sc.with_zero_vectors(matrix.products, fitted.product_factors(matrix.cells.sparkSession), "product_idx", fitted.model.rank)
    return sc.top_n(stores.join(matrix.lists(), "store_idx", "left"), products, n)


def explain_recommendations(spark: SparkSession, tables_dir: str, markets: Sequence[str] = BY_MARKET_MARKETS,
                            n: int = 5) -> DataFrame:
    """Per recommendation and product that the store buys, what the purchase adds to the recommendation's score.

    Contributions add up to ``prediction``; a negative one speaks against the recommendation.  A store without a positive
    rating has no reasons and so no rows.
    """
    ratings = cut_lineage(prepare_ratings_by_market(spark, tables_dir).where(F.col("market").isin(*markets)))

    def one(market: str) -> DataFrame:
        matrix = market_matrix(ratings, market)
        fitted = fit_market(matrix)
        listed = cut_lineage(_recommended(matrix, fitted, n).join(F.broadcast(matrix.products), "product").join(matrix.stores, "store"))
        reasons = matrix.products.select(F.col("product_idx").alias("reason_idx"), F.col("product").alias("reason"))
        return (fitted.contributions(matrix.cells, listed).join(listed, ["store_idx", "product_idx"]).join(F.broadcast(reasons), "reason_idx")
                .select(F.lit(market).alias("market"), "store", "rank", "product", F.col("score").alias("prediction"), "reason", "contribution"))

    return _union(each_market(one, markets))


def campaign_value_by_product(spark: SparkSession, tables_dir: str, markets: Sequence[str] = BY_MARKET_MARKETS,
                              n: int = 5) -> DataFrame:
    """Per market and product: stores that have it among their ``n`` recommendations, and what these placements would bring.

    ``typical_amt`` is the median of what the product's buyers spend on it, NULL if no buyer's amount is known.
    """
    current = cut_lineage(ia.current_interactions(read_depletions(spark, tables_dir), measures={"amount": "l90_ty_amt"}).where(
        F.col("market").isin(*markets)))
    ratings = cut_lineage(ratings_by_market(current))
    bought = ratings.where(bought_flag())
    buyers = bought.groupBy("market", "product").agg(F.count(F.lit(1)).alias("buyers"))
    # The middle amount, or the middle two.
    middle = order_statistics(bought.join(current.select(*ia.KEY, "amount"), ia.KEY), "amount", {
        "low": lambda k: F.floor((k - 1) / 2), "high": lambda k: F.floor(k / 2)}, by=["market", "product"])
    typical = middle.select("market", "product", ((F.col("low") + F.col("high")) / 2).alias("typical_amt"))

    def one(market: str) -> DataFrame:
        matrix = market_matrix(ratings, market)
        targets = _recommended(matrix, fit_market(matrix), n).groupBy("product").agg(F.count(F.lit(1)).alias("targets"))
        return matrix.products.join(targets, "product", "left").select(F.lit(market).alias("market"), "product", "targets")

    return (_union(each_market(one, markets)).join(buyers, ["market", "product"], "left").na.fill(0, ["targets", "buyers"])
            .join(typical, ["market", "product"], "left")
            .select("market", "product", "targets", "buyers", "typical_amt", (F.col("targets") * F.col("typical_amt")).alias("potential_amt")))


def replacement_products_by_market(spark: SparkSession, tables_dir: str, markets: Sequence[str] = BY_MARKET_MARKETS,
                                   n: int = 5) -> DataFrame:
    """For each product that a market still buys although the catalog lists it as unstocked, the ``n`` closest stocked ones.

    ``similarity`` is the cosine of the two products' vectors in the market's model.  Products that the catalog does not
    list are neither replaced nor offered.
    """
    ratings = cut_lineage(prepare_ratings_by_market(spark, tables_dir).where(F.col("market").isin(*markets)))
    lines = read_catalog(spark, tables_dir).groupBy(F.col("master_sku_cd").alias("product")).agg(
        F.max(F.coalesce(F.col("stock_type_cd").isin(*STOCKED), F.lit(False))).alias("stocked"))
    vector = F.col("features").cast("array<double>")
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))

    def one(market: str) -> DataFrame:
        matrix = market_matrix(ratings, market)
        sold = matrix.cells.where("rating > 0").groupBy("product_idx").agg(F.count(F.lit(1)).alias("stores"))
        vectors = matrix.products.join(fit_market(matrix).product_factors(spark), "product_idx").join(sold, "product_idx").join(lines, "product")
        vectors = cut_lineage(vectors.withColumn("_length", length).withColumn(
            "features", F.transform(vector, lambda x: x / F.col("_length"))).drop("product_idx", "_length"))
        stocked = vectors.where("stocked").select("product", "features")
        unstocked = vectors.where("not stocked").select(F.col("product").alias("unstocked"), "stores", "features").withColumn(
            "bought", F.lit(None).cast("array<int>"))
        close = sc.top_n(unstocked, product_dictionary(stocked).join(stocked, "product"), n, keep=["unstocked", "stores"])
        return close.select(F.lit(market).alias("market"), F.col("unstocked").alias("product"), "stores", "rank",
                            F.col("product").alias("replacement"), F.greatest(F.least("score", F.lit(1.0)), F.lit(-1.0)).alias("similarity"))

    return _union(each_market(one, markets))


def bought_together_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, the pairs of products that stores carry together, with their lift over chance."""
    bought = prepare_ratings_by_market(spark, tables_dir).where(bought_flag())
    return bought_together(cut_lineage(bought.select("market", "store", "product")))
