"""CSV sources: the Latin-1 product information file and CSV objects on any URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.operators.catalog import filter_stock_type
from shelfcast.sources.tables import CATALOG_SCHEMA

CATALOG_CSV_OPTIONS = {
    "header": "true",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def read_csv_uri(spark: SparkSession, uri: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """A CSV object at any Hadoop URI; reader options pass through unchanged.

    The scan is distributed by Spark's CSV source; a missing URI fails.
    """
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(uri)


def read_catalog_csv(spark: SparkSession, uri: str, stocked_only: bool = True) -> DataFrame:
    """The product information file: Latin-1, header, every code kept as text.

    Quoted fields may hold commas and doubled quotes; an empty unquoted field
    is NULL.  With ``stocked_only`` the rows keep stock types S and D.
    """
    df = read_csv_uri(spark, uri, CATALOG_SCHEMA, **CATALOG_CSV_OPTIONS)
    return filter_stock_type(df) if stocked_only else df
