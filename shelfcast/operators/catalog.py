"""Product catalog operators: stocked lines, codes, descriptions, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOCKED = ("S", "D")


def filter_stock_type(catalog: DataFrame, kinds: tuple[str, ...] = STOCKED) -> DataFrame:
    """Rows whose stock type is exactly one of ``kinds`` (case and spaces matter)."""
    return catalog.where(F.col("stock_type_cd").isin(*kinds))


def distinct_catalog_codes(catalog: DataFrame) -> DataFrame:
    """Distinct SKU codes (kind 'sku') and package codes (kind 'package') as text."""
    skus = catalog.select(F.lit("sku").alias("kind"), F.col("master_sku_cd").cast("string").alias("code"))
    pkgs = catalog.select(F.lit("package").alias("kind"), F.col("master_pkg_cd").cast("string").alias("code"))
    return skus.unionByName(pkgs).distinct()


def distinct_descriptions(catalog: DataFrame) -> DataFrame:
    """Distinct (product, description) pairs; NULL description is a value of its own."""
    return catalog.select(
        F.col("master_sku_cd").alias("product"), F.col("master_sku_dsc").alias("description")
    ).distinct()


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """SKUs with two or more distinct non-NULL descriptions, with their row counts."""
    return (
        catalog.groupBy(F.col("master_sku_cd").alias("product"))
        .agg(F.count_distinct("master_sku_dsc").alias("descriptions"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("descriptions") >= 2)
    )
