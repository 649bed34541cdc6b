"""Preparation jobs: from the raw depletion feed to one period's ratings.

The default period is the latest ``period_end`` in the feed; the default
market for single-market jobs is IL, the largest.  Ratings follow the
recommender's recipe: floor quantities at 0, winsorize the non-zero values
with 10 % tails, rate by ln(quantity + 1).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import interactions as ia
from shelfcast.operators import transforms as tr
from shelfcast.session import cut_lineage, scratch_path
from shelfcast.sources.tables import read_catalog, read_depletions

log = logging.getLogger(__name__)

DEFAULT_MARKET = "IL"

# Reference SQL (DuckDB) over views store_depletions, product_catalog, store_requests.
CURRENT_INTERACTIONS_SQL = """
WITH per AS (SELECT max(period_end) AS p FROM store_depletions),
rows_ AS (
  SELECT mkt_cd AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product,
         CASE WHEN isnan(l90_ty_qty) THEN NULL ELSE l90_ty_qty END AS q, load_id
  FROM store_depletions, per
  WHERE period_end = per.p AND mkt_cd IS NOT NULL AND tdlinx_store_cd IS NOT NULL
    AND master_pkg_sku_cd IS NOT NULL),
last_ AS (SELECT market, store, product, max(load_id) AS load_id FROM rows_ GROUP BY ALL)
SELECT r.market, r.store, r.product, max(r.q) AS raw_quantity, l.load_id
FROM rows_ r JOIN last_ l USING (market, store, product)
WHERE r.load_id = l.load_id
GROUP BY r.market, r.store, r.product, l.load_id
"""

READ_DEPLETIONS_TABLE_SQL = "SELECT * FROM store_depletions"

BIND_INTERACTIONS_SQL = """
SELECT *, mkt_cd AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product,
       CASE WHEN isnan(l90_ty_qty) THEN NULL ELSE l90_ty_qty END AS raw_quantity,
       CASE WHEN isnan(l90_ty_qty) THEN NULL ELSE l90_ty_qty END AS quantity,
       CASE WHEN isnan(l90_ty_qty) THEN NULL ELSE l90_ty_qty END AS rating
FROM store_depletions
"""

FILTER_MARKET_SQL = f"""
SELECT store, product, raw_quantity, load_id FROM ({CURRENT_INTERACTIONS_SQL}) c WHERE market = 'AK'
"""

SORT_INTERACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY store, product, market) AS pos, market, store, product, raw_quantity
FROM ({CURRENT_INTERACTIONS_SQL}) c
"""

FLOOR_QUANTITY_SQL = f"""
SELECT market, store, product, raw_quantity,
       CASE WHEN raw_quantity <= 0 THEN 0.0 ELSE raw_quantity END AS quantity
FROM ({CURRENT_INTERACTIONS_SQL}) c
"""


def _winsorized_sql(source: str, value: str, partition: str, nonzero: bool) -> str:
    """SQL clipping ``value`` of ``source`` to rank bounds within ``partition``."""
    part = f"PARTITION BY {partition}" if partition else ""
    cond = f"{value} IS NOT NULL" + (f" AND {value} <> 0" if nonzero else "")
    join_on = f"USING ({partition})" if partition else "ON TRUE"
    grp = f"GROUP BY {partition}" if partition else ""
    sel = f"{partition}, " if partition else ""
    keep = f"s.{value} = 0 OR " if nonzero else ""
    return f"""
WITH src AS ({source}),
pop AS (SELECT {sel}{value} AS v, row_number() OVER ({part} ORDER BY {value}) - 1 AS i,
               count(*) OVER ({part}) AS n FROM src WHERE {cond}),
b AS (SELECT {sel}max(n) AS n,
             max(CASE WHEN i = floor(0.1::DOUBLE * n) THEN v END) AS lo,
             max(CASE WHEN i = n - floor(0.1::DOUBLE * n) - 1 THEN v END) AS hi
      FROM pop {grp})
SELECT s.* EXCLUDE ({value}),
       CASE WHEN s.{value} IS NULL OR {keep}b.lo IS NULL THEN s.{value}
            ELSE greatest(b.lo, least(s.{value}, b.hi)) END AS {value}
FROM src s LEFT JOIN b {join_on}
"""


_FLOORED_SQL = f"""
SELECT market, store, product, raw_quantity,
       CASE WHEN raw_quantity <= 0 THEN 0.0 ELSE raw_quantity END AS quantity
FROM ({CURRENT_INTERACTIONS_SQL}) c
"""

_RAW_AS_QUANTITY_SQL = f"""
SELECT market, store, product, raw_quantity, raw_quantity AS quantity FROM ({CURRENT_INTERACTIONS_SQL}) c
"""

WINSORIZE_NONZERO_SQL = _winsorized_sql(_RAW_AS_QUANTITY_SQL, "quantity", "", True)
WINSORIZE_ALL_SQL = _winsorized_sql(_RAW_AS_QUANTITY_SQL, "quantity", "", False)
WINSORIZE_BY_MARKET_SQL = _winsorized_sql(_FLOORED_SQL, "quantity", "market", True)

WINSORIZE_BOUNDS_BY_MARKET_SQL = f"""
WITH pop AS (
  SELECT market, quantity AS v, row_number() OVER (PARTITION BY market ORDER BY quantity) - 1 AS i,
         count(*) OVER (PARTITION BY market) AS n
  FROM ({_FLOORED_SQL}) f WHERE quantity IS NOT NULL AND quantity <> 0)
SELECT market, max(n) AS n,
       max(CASE WHEN i = floor(0.1::DOUBLE * n) THEN v END) AS lo,
       max(CASE WHEN i = n - floor(0.1::DOUBLE * n) - 1 THEN v END) AS hi
FROM pop GROUP BY market
"""

PREPARE_RATINGS_BY_MARKET_SQL = f"""
SELECT market, store, product, raw_quantity, quantity,
       CASE WHEN quantity > -1 THEN ln(quantity + 1) END AS rating
FROM ({WINSORIZE_BY_MARKET_SQL}) w
"""

PREPARE_RATINGS_SQL = f"""
SELECT store, product, raw_quantity, quantity, rating FROM ({PREPARE_RATINGS_BY_MARKET_SQL}) p WHERE market = 'IL'
"""

BINARY_RATING_SQL = f"""
SELECT market, store, product, raw_quantity, CASE WHEN raw_quantity > 0 THEN 1.0 ELSE 0.0 END AS rating
FROM ({CURRENT_INTERACTIONS_SQL}) c
"""

LOG_RATING_SQL = f"""
SELECT market, store, product, raw_quantity,
       CASE WHEN raw_quantity > -1 THEN ln(raw_quantity + 1) END AS rating
FROM ({CURRENT_INTERACTIONS_SQL}) c
"""

STORE_SHARE_RATING_SQL = f"""
SELECT market, store, product, raw_quantity, quantity,
       CASE WHEN total = 0 THEN NULL ELSE quantity / total END AS rating
FROM (SELECT *, CASE WHEN raw_quantity <= 0 THEN 0.0 ELSE raw_quantity END AS quantity,
             sum(raw_quantity) OVER (PARTITION BY market, store) AS total
      FROM ({CURRENT_INTERACTIONS_SQL}) c) t
"""

CONFIDENCE_SCALE_SQL = f"""
SELECT store, product, rating, 100.0 * rating AS confidence FROM ({PREPARE_RATINGS_SQL}) p
"""

DUPLICATE_PAIR_CHECK_SQL = """
WITH per AS (SELECT max(period_end) AS p FROM store_depletions)
SELECT mkt_cd AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product,
       count(*) AS rows, count(DISTINCT load_id) AS loads, count(DISTINCT l90_ty_qty) AS quantities
FROM store_depletions, per
WHERE period_end = per.p AND mkt_cd IS NOT NULL AND tdlinx_store_cd IS NOT NULL AND master_pkg_sku_cd IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

UNKNOWN_PRODUCTS_SQL = f"""
SELECT product, count(DISTINCT (market, store)) AS stores, sum(raw_quantity) AS quantity
FROM ({CURRENT_INTERACTIONS_SQL}) c
WHERE product NOT IN (SELECT master_sku_cd FROM product_catalog)
GROUP BY product
"""

YEAR_OVER_YEAR_BY_MARKET_SQL = f"""
WITH ly AS (
  SELECT d.mkt_cd AS market, d.tdlinx_store_cd AS store, d.master_pkg_sku_cd AS product, d.load_id,
         max(CASE WHEN isnan(d.l90_ly_qty) THEN NULL ELSE d.l90_ly_qty END) AS ly
  FROM store_depletions d WHERE d.period_end = (SELECT max(period_end) FROM store_depletions) GROUP BY ALL),
c AS (
  SELECT c.market, c.product, CASE WHEN ly.ly IS NOT NULL THEN c.raw_quantity END AS ty,
         CASE WHEN c.raw_quantity IS NOT NULL THEN ly.ly END AS ly
  FROM ({CURRENT_INTERACTIONS_SQL}) c JOIN ly USING (market, store, product, load_id)),
s AS (SELECT market, product, count(ty) AS stores, sum(ty) AS ty_qty, sum(ly) AS ly_qty FROM c GROUP BY ALL)
SELECT *, CASE WHEN ly_qty > 0 THEN (ty_qty - ly_qty) / ly_qty END AS change, ty_qty < ly_qty AS shrinking FROM s
"""

DEPLETION_HISTORY_SQL = """
WITH loads AS (
  SELECT mkt_cd AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product, period_end, load_id,
         max(CASE WHEN isnan(l90_ty_qty) THEN NULL ELSE l90_ty_qty END) AS q
  FROM store_depletions
  WHERE mkt_cd IS NOT NULL AND tdlinx_store_cd IS NOT NULL AND master_pkg_sku_cd IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT * FROM loads WINDOW w AS (PARTITION BY market, store, product, period_end ORDER BY load_id)
  QUALIFY row_number() OVER w = 1 OR q IS DISTINCT FROM lag(q) OVER w)
SELECT market, store, product, period_end, row_number() OVER w AS version, q AS raw_quantity, load_id AS from_load,
       lead(load_id) OVER w AS to_load
FROM starts WINDOW w AS (PARTITION BY market, store, product, period_end ORDER BY load_id)
"""

_QUANTITY_BY_PERIOD_SQL = """
SELECT market, store, product, period_end, max_by(q, load_id) AS raw_quantity FROM (
  SELECT mkt_cd AS market, tdlinx_store_cd AS store, master_pkg_sku_cd AS product, period_end, load_id,
         {'q': max(CASE WHEN isnan(l90_ty_qty) THEN NULL ELSE l90_ty_qty END)} AS q
  FROM store_depletions
  WHERE mkt_cd IS NOT NULL AND tdlinx_store_cd IS NOT NULL AND master_pkg_sku_cd IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

_FLOORED_BY_PERIOD_SQL = f"""
SELECT market, store, product, period_end, raw_quantity.q AS raw_quantity,
       CASE WHEN raw_quantity.q <= 0 THEN 0.0 ELSE raw_quantity.q END AS quantity
FROM ({_QUANTITY_BY_PERIOD_SQL}) c
"""

LOST_PRODUCTS_PER_STORE_SQL = f"""
WITH r AS (
  SELECT *, coalesce(round_even(ln(quantity + 1) * 100, 0) / 100, 0) <> 0 AS bought,
         period_end = (SELECT max(period_end) FROM store_depletions) AS now
  FROM ({_winsorized_sql(_FLOORED_BY_PERIOD_SQL, "quantity", "market, period_end", True)}) w)
SELECT market, store, product, max(period_end) AS last_bought, arg_max(raw_quantity, period_end) AS last_quantity,
       count(*) AS periods,
       (SELECT count(*) FROM r n WHERE n.now AND n.bought AND n.market = r.market AND n.product = r.product) AS stores_buying
FROM r WHERE bought AND (market, store) IN (SELECT (market, store) FROM r WHERE now)
GROUP BY market, store, product HAVING NOT bool_or(now)
"""


# ---------------------------------------------------------------- operators on DataFrames


def market_ratings(current: DataFrame, market: str | None = DEFAULT_MARKET) -> DataFrame:
    """One market's log ratings: floor at 0, winsorize non-zero 0.1/0.1, ln(q + 1).

    Columns: store, product, raw_quantity, quantity, rating.
    """
    rows = ia.filter_market(current, market).withColumn("quantity", F.col("raw_quantity"))
    rows = tr.floor_quantity(rows)
    rows = tr.winsorize(rows, 0.1, 0.1, ignore_zero=True)
    rows = tr.log_rating(rows)
    return rows.select("store", "product", "raw_quantity", "quantity", "rating")


def ratings_by_market(current: DataFrame, by: Sequence[str] = ("market",)) -> DataFrame:
    """Log ratings of every market (or other group) at once, each with its own bounds."""
    rows = current.withColumn("quantity", F.col("raw_quantity"))
    rows = tr.floor_quantity(rows)
    rows = tr.winsorize(rows, 0.1, 0.1, ignore_zero=True, by=by)
    rows = tr.log_rating(rows)
    return rows.select(*by, "store", "product", "raw_quantity", "quantity", "rating")


# ---------------------------------------------------------------- jobs on a tables folder


def load_current(spark: SparkSession, tables_dir: str, period: dt.date | None = None) -> DataFrame:
    return ia.current_interactions(read_depletions(spark, tables_dir), period)


def read_depletions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed with its declared schema."""
    return read_depletions(spark, tables_dir)


def bind_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with bound store, product, market and quantity columns.

    Rows without a store or product are set aside as Parquet in the scratch folder, and their number is logged.
    """
    raw = read_depletions(spark, tables_dir)
    aside = scratch_path(spark, "unbound-interactions")
    ia.unbound_interactions(raw).write.parquet(aside)
    log.warning("%d rows without a store or product set aside in %s", spark.read.parquet(aside).count(), aside)
    return ia.bind_interactions(raw)


def current_interactions(spark: SparkSession, tables_dir: str, period: dt.date | None = None) -> DataFrame:
    """The current 90-day quantity of every (market, store, product) in one period."""
    return load_current(spark, tables_dir, period)


def filter_market(spark: SparkSession, tables_dir: str, market: str = "AK") -> DataFrame:
    """One market's current interactions without the market column."""
    return ia.filter_market(load_current(spark, tables_dir), market)


def sort_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current interactions in (store, product, market) order with their position."""
    return ia.sort_interactions(load_current(spark, tables_dir))


def _with_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current(spark, tables_dir)
    return cur.select("market", "store", "product", "raw_quantity").withColumn("quantity", F.col("raw_quantity"))


def floor_quantity(spark: SparkSession, tables_dir: str, thresh: float = 0.0, value: float = 0.0) -> DataFrame:
    """Quantities at or below the threshold replaced by the value."""
    return tr.floor_quantity(_with_quantity(spark, tables_dir), thresh, value)


def winsorize_nonzero(spark: SparkSession, tables_dir: str, lower: float = 0.1, upper: float = 0.1) -> DataFrame:
    """Raw quantities of all markets clipped by rank among the non-zero values."""
    return tr.winsorize(_with_quantity(spark, tables_dir), lower, upper, ignore_zero=True)


def winsorize_all(spark: SparkSession, tables_dir: str, lower: float = 0.1, upper: float = 0.1) -> DataFrame:
    """Raw quantities of all markets clipped by rank among all values."""
    return tr.winsorize(_with_quantity(spark, tables_dir), lower, upper, ignore_zero=False)


def winsorize_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored quantities clipped with bounds computed per market."""
    rows = tr.floor_quantity(_with_quantity(spark, tables_dir))
    return tr.winsorize(rows, 0.1, 0.1, ignore_zero=True, by=["market"])


def winsorize_bounds_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's population size and rank bounds after flooring."""
    rows = tr.floor_quantity(_with_quantity(spark, tables_dir))
    return tr.winsorize_bounds(rows, 0.1, 0.1, ignore_zero=True, by=["market"]).select("market", "n", "lo", "hi")


def prepare_ratings(spark: SparkSession, tables_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """One market's log ratings."""
    return market_ratings(load_current(spark, tables_dir), market)


def prepare_ratings_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log ratings for every market, each with its own bounds."""
    return ratings_by_market(load_current(spark, tables_dir))


def binary_rating(spark: SparkSession, tables_dir: str, p: float = 1.0, n: float = 0.0, thresh: float = 0.0) -> DataFrame:
    """Two-valued ratings of the raw quantities."""
    return tr.binary_rating(_with_quantity(spark, tables_dir), p, n, thresh).drop("quantity")


def log_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(q + 1) of the raw quantities."""
    return tr.log_rating(_with_quantity(spark, tables_dir)).drop("quantity")


def store_share_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored quantity as a share of the store's raw total."""
    rows = tr.floor_quantity(_with_quantity(spark, tables_dir))
    return tr.store_share_rating(rows, store=("market", "store"))


def confidence_scale(spark: SparkSession, tables_dir: str, alpha: float = 100.0) -> DataFrame:
    """IL ratings with their confidence weight alpha x rating."""
    return tr.confidence_scale(prepare_ratings(spark, tables_dir).select("store", "product", "rating"), alpha)


def duplicate_pair_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that the latest period reports more than once."""
    return ia.duplicate_pairs(read_depletions(spark, tables_dir))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold in the latest period that the catalog does not list."""
    return ia.unknown_products(load_current(spark, tables_dir), read_catalog(spark, tables_dir))


def year_over_year_by_market(spark: SparkSession, tables_dir: str, period: dt.date | None = None) -> DataFrame:
    """Each product's depletions in a market against the same window a year earlier, to flag shrinking products."""
    return ia.year_over_year(ia.current_interactions(read_depletions(spark, tables_dir), period, {"last_year_quantity": "l90_ly_qty"}))


def depletion_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each reported quantity across loads, to audit restatements and rebuild the input of earlier runs."""
    return ia.quantity_versions(read_depletions(spark, tables_dir))


def lost_products_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products that each store used to buy and no longer does, to win back rather than to offer as new."""
    feed = read_depletions(spark, tables_dir)
    ratings = cut_lineage(ratings_by_market(ia.interactions_by_period(feed), ["market", "period_end"]))
    return ia.lost_products(ratings, ia.latest_period(feed))
