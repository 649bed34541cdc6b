"""Interactions: binding the raw depletion feed and resolving it to one period.

The feed delivers a store x SKU 90-day total per weekly period end, in loads.
Loads repeat rows and restate earlier keys, so the jobs first resolve the feed
to the *current* value of every (market, store, product) for one period: the
rows of the latest load that reported the key, the greatest quantity among
them.  That resolution is an upsert expressed as a grouped aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import FOLLOWS_QUANTITY, nan_to_null
from shelfcast.operators.reports import bought_flag

#: Feed rows that a task groups.  Spark goes by compressed bytes, and codes shrink so well that it would merge millions of rows.
TASK_ROWS = 500_000
KEY = ["market", "store", "product"]


def unbound_interactions(raw: DataFrame, store: str = "tdlinx_store_cd", product: str = "master_pkg_sku_cd") -> DataFrame:
    """The rows that ``bind_interactions`` sets aside, unchanged: those without a store or product."""
    return raw.where(F.col(store).isNull() | F.col(product).isNull())


def bind_interactions(
    raw: DataFrame,
    quantity: str = "l90_ty_qty",
    store: str = "tdlinx_store_cd",
    product: str = "master_pkg_sku_cd",
    market: str | None = "mkt_cd",
) -> DataFrame:
    """Bind store, product (and market) columns; rating starts equal to quantity.

    ``rating`` carries the ``FOLLOWS_QUANTITY`` column metadata, so the
    quantity cleaning steps keep it equal to the cleaned quantity until a
    rating transform replaces it.

    Every input column is carried.  ``raw_quantity`` is the quantity as a
    double with NaN read as NULL.  Rows with a NULL store or product cannot be
    placed in the matrix and are left out; ``unbound_interactions`` gives them.
    """
    raw = raw.where(F.col(store).isNotNull() & F.col(product).isNotNull())
    q = nan_to_null(quantity)
    cols = {"store": F.col(store), "product": F.col(product)}
    if market is not None:
        cols = {"market": F.col(market), **cols}
    return raw.withColumns(cols).withColumns(
        {"raw_quantity": q, "quantity": q, "rating": q.alias("rating", metadata=FOLLOWS_QUANTITY)}
    )


def latest_period(depletions: DataFrame) -> dt.date | None:
    """The greatest period_end in the feed (one cheap column scan)."""
    return depletions.agg(F.max("period_end")).first()[0]


def coded_rows(depletions: DataFrame) -> DataFrame:
    """Rows whose market, store and SKU codes are all present."""
    return depletions.dropna(subset=["mkt_cd", "tdlinx_store_cd", "master_pkg_sku_cd"])


def period_rows(depletions: DataFrame, period: dt.date | None = None) -> DataFrame:
    """Rows of one period whose market, store and SKU codes are all present."""
    if period is None:
        period = latest_period(depletions)
    return coded_rows(depletions.where(F.col("period_end") == F.lit(period)))


def task_parts(rows: DataFrame) -> int | None:
    """Partitions that keep tasks at ``TASK_ROWS`` rows; None where one task could hold them all."""
    needed = -(-rows.count() // TASK_ROWS)
    return max(needed, rows.sparkSession.sparkContext.defaultParallelism) if needed > 1 else None


def _dealt(rows: DataFrame, key: Sequence[str], parts: int | None) -> DataFrame:
    return rows.repartition(parts, *key) if parts else rows.repartition(*key)


def resolve_latest(rows: DataFrame, key: list[str], load: str = "load_id", value: str = "raw_quantity",
                   also: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Upsert rule: per key, rows of the greatest load count; the greatest value wins.

    NULL values lose to any number and win only when all are NULL.  Measures in ``also`` are resolved by
    the same rule, each on its own.  The rows are hash partitioned on the key once; both aggregation
    levels then run inside that partitioning, so the plan has a single shuffle, into ``parts`` if given.
    """
    measures = [value, *also]
    per_load = _dealt(rows, key, parts).groupBy(*key, load).agg(*[F.max(m).alias(f"_{m}") for m in measures])
    return per_load.groupBy(*key).agg(*[F.max_by(f"_{m}", load).alias(m) for m in measures], F.max(load).alias(load))


def _measured(rows: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Feed rows under the names used here, with NaN read as NULL."""
    return rows.select(
        F.col("mkt_cd").alias("market"),
        F.col("tdlinx_store_cd").alias("store"),
        F.col("master_pkg_sku_cd").alias("product"),
        "period_end",
        "load_id",
        nan_to_null("l90_ty_qty").alias("raw_quantity"),
        *[nan_to_null(column).alias(name) for name, column in measures.items()],
    )


def current_interactions(depletions: DataFrame, period: dt.date | None = None,
                         measures: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """Current 90-day quantity per (market, store, product) for one period.

    Codes are compared exactly as stored.  Columns: market, store, product,
    raw_quantity, load_id, and one for each further measure (name: feed column).
    """
    rows = _measured(period_rows(depletions, period), measures)
    return resolve_latest(rows, KEY, also=list(measures)).select(*KEY, "raw_quantity", *measures, "load_id")


def interactions_by_period(depletions: DataFrame) -> DataFrame:
    """``current_interactions`` of every period at once, with its ``period_end``."""
    return resolve_latest(_measured(coded_rows(depletions), {}), [*KEY, "period_end"], parts=task_parts(depletions))


def quantity_versions(depletions: DataFrame) -> DataFrame:
    """Every figure that a (market, store, product, period_end) ever had, and the loads between which it held.

    A load's figure is the greatest quantity that it reports for the key.  A version starts with the first load of
    the key and wherever the figure differs from that of the load before; ``to_load`` is the load that replaces it, NULL for
    the one that still holds.  The versions with from_load <= L and a missing or later to_load are what the feed
    said after load L.
    """
    key = [*KEY, "period_end"]
    # One shuffle: both windows keep to the key that the rows are dealt by.
    loads = _dealt(_measured(coded_rows(depletions), {}), key, task_parts(depletions)).groupBy(*key, "load_id").agg(
        F.max("raw_quantity").alias("raw_quantity"))
    by_load = Window.partitionBy(*key).orderBy("load_id")
    starts = loads.withColumns({
        "_nth": F.row_number().over(by_load), "_before": F.lag("raw_quantity").over(by_load),
    }).where((F.col("_nth") == 1) | ~F.col("raw_quantity").eqNullSafe(F.col("_before")))
    return starts.select(*key, F.row_number().over(by_load).alias("version"), "raw_quantity",
                         F.col("load_id").alias("from_load"), F.lead("load_id").over(by_load).alias("to_load"))


def lost_products(ratings: DataFrame, current: dt.date | None) -> DataFrame:
    """Products that a store bought in an earlier period and does not buy in the ``current`` one.

    ``ratings``: market, store, product, period_end, raw_quantity, rating.  A store without ratings in the current period
    did not report and has lost nothing.  ``stores_buying`` counts the market's stores that still buy the product.
    """
    now = F.col("period_end") == F.lit(current)
    bought = ratings.where(bought_flag())
    lost = _dealt(bought, KEY, task_parts(bought)).groupBy(*KEY).agg(
        F.max("period_end").alias("last_bought"), F.max_by("raw_quantity", "period_end").alias("last_quantity"),
        F.count(F.lit(1)).alias("periods")).where(F.col("last_bought") < F.lit(current))
    reported = ratings.where(now).select("market", "store").distinct()
    # One row a market and product: broadcast, or a product that most stores lost would gather in one task.
    buying = bought.where(now).groupBy("market", "product").agg(F.count(F.lit(1)).alias("stores_buying"))
    return lost.join(reported, ["market", "store"], "left_semi").join(F.broadcast(buying), ["market", "product"], "left").select(
        *KEY, "last_bought", "last_quantity", "periods", F.coalesce("stores_buying", F.lit(0)).alias("stores_buying"))


def year_over_year(current: DataFrame) -> DataFrame:
    """Per market and product, this year's quantity against last year's over the stores that report both.

    ``current`` comes from ``current_interactions`` with the measure ``last_year_quantity``.  A missing figure counts neither as growth
    nor as decline.  Columns: market, product, stores, ty_qty, ly_qty, change (NULL unless ly_qty > 0), shrinking.
    """
    both = F.col("raw_quantity").isNotNull() & F.col("last_year_quantity").isNotNull()
    sums = current.groupBy("market", "product").agg(
        F.count(F.when(both, 1)).alias("stores"),
        F.sum(F.when(both, F.col("raw_quantity"))).alias("ty_qty"),
        F.sum(F.when(both, F.col("last_year_quantity"))).alias("ly_qty"))
    return sums.withColumns({
        "change": F.when(F.col("ly_qty") > 0, (F.col("ty_qty") - F.col("ly_qty")) / F.col("ly_qty")),
        "shrinking": F.col("ty_qty") < F.col("ly_qty")})


def filter_market(current: DataFrame, market: str) -> DataFrame:
    """One market's rows, exact match ('ak' and NULL differ from 'AK'), without the market column."""
    return current.where(F.col("market") == F.lit(market)).drop("market")


def sort_interactions(current: DataFrame) -> DataFrame:
    """Rows ordered by store, product, market with their 1-based position ``pos``.

    The position comes from a distributed numbering over the full sort key,
    not from a single-partition window.
    """
    from shelfcast.operators.ranks import dense_index

    keyed = current.withColumn("_sort", F.struct("store", "product", "market"))
    numbered = dense_index(keyed, "_sort", name="_i", dtype="long")
    return keyed.join(numbered, "_sort").select(
        (F.col("_i") + 1).cast("long").alias("pos"), "market", "store", "product", "raw_quantity"
    )


def duplicate_pairs(depletions: DataFrame, period: dt.date | None = None) -> DataFrame:
    """Keys that one period's raw rows report more than once, and how they differ.

    rows: row count; loads: distinct loads; quantities: distinct non-NULL
    quantities, NaN counting as one value.
    """
    rows = period_rows(depletions, period)
    return (
        rows.groupBy(
            F.col("mkt_cd").alias("market"),
            F.col("tdlinx_store_cd").alias("store"),
            F.col("master_pkg_sku_cd").alias("product"),
        )
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("load_id").alias("loads"),
            F.count_distinct("l90_ty_qty").alias("quantities"),
        )
        .where(F.col("rows") > 1)
    )


def unknown_products(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products sold in the period that no catalog row lists (exact code match).

    stores: distinct (market, store) reach; quantity: sum of raw quantities.
    The catalog is a fixed-size dimension, so the anti join broadcasts it.
    """
    codes = catalog.select(F.col("master_sku_cd").alias("product")).distinct()
    return (
        current.join(F.broadcast(codes), "product", "left_anti")
        .groupBy("product")
        .agg(
            F.count_distinct("market", "store").alias("stores"),
            F.sum("raw_quantity").alias("quantity"),
        )
    )
