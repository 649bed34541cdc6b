"""Report jobs that need ratings and descriptions but no model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.reports import attach_descriptions as attach
from shelfcast.operators.scoring import unbought_pairs
from shelfcast.plans.catalog import stocked_descriptions
from shelfcast.plans.matrix import build_matrix
from shelfcast.plans.prepare import PREPARE_RATINGS_SQL, prepare_ratings
from shelfcast.sources.tables import read_catalog

# Reference SQL (DuckDB).
ATTACH_DESCRIPTIONS_SQL = f"""
SELECT p.store, p.product, p.rating, d.description
FROM ({PREPARE_RATINGS_SQL}) p
LEFT JOIN (SELECT DISTINCT master_sku_cd AS product, master_sku_dsc AS description
           FROM product_catalog WHERE stock_type_cd IN ('S', 'D')) d USING (product)
"""

UNPURCHASED_PRODUCTS_SQL = f"""
WITH pr AS ({PREPARE_RATINGS_SQL}),
s AS (SELECT DISTINCT store FROM pr), p AS (SELECT DISTINCT product FROM pr)
SELECT s.store, p.product FROM s, p
WHERE NOT EXISTS (SELECT 1 FROM pr WHERE pr.store = s.store AND pr.product = p.product
                  AND coalesce(round_even(pr.rating * 100, 0) / 100, 0) <> 0)
"""


def attach_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IL ratings labelled with stocked-line descriptions (left join)."""
    ratings = prepare_ratings(spark, tables_dir).select("store", "product", "rating")
    return attach(ratings, stocked_descriptions(read_catalog(spark, tables_dir))).select(
        "store", "product", "rating", "description")


def unpurchased_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per IL store, the products of IL's product list it does not buy."""
    m = build_matrix(prepare_ratings(spark, tables_dir))
    return unbought_pairs(m.store_rows(), m.products).select("store", "product")
