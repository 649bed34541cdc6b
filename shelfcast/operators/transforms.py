"""Quantity cleaning and rating transforms.

Two layers, as the recommender defines them:

* quantity transforms (floor, winsorize) rewrite ``quantity`` and compose in
  call order;
* rating transforms (binary, log, store share) compute ``rating`` afresh from
  ``quantity``, so the last one applied wins.

Until a rating transform runs, ``rating`` follows ``quantity``: a ``rating``
column tagged with ``FOLLOWS_QUANTITY`` metadata (as the bind step makes it)
is re-copied from the cleaned quantity after each quantity transform.  A
rating transform replaces the column, which drops the tag.

Winsorizing clips both tails *by rank*: with the population sorted as
x[0..n-1], lo = x[floor(lower*n)] and hi = x[n - floor(upper*n) - 1].  The
bounds come from ``order_statistics``, an exact distributed selection, and
reach the rows through a broadcast of one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import FOLLOWS_QUANTITY, binary, clip, floor_at, log_plus_one
from shelfcast.operators.ranks import order_statistics


def _carry_rating(df: DataFrame, col: str) -> DataFrame:
    """Re-copy a ``rating`` that still follows ``col`` from its new values."""
    if col == "quantity" and "rating" in df.columns and df.schema["rating"].metadata == FOLLOWS_QUANTITY:
        return df.withColumn("rating", F.col(col).alias("rating", metadata=FOLLOWS_QUANTITY))
    return df


def floor_quantity(df: DataFrame, thresh: float = 0.0, value: float = 0.0, col: str = "quantity") -> DataFrame:
    """Quantities at or below ``thresh`` become ``value``; no row is dropped."""
    return _carry_rating(df.withColumn(col, floor_at(col, thresh, value)), col)


def winsorize_bounds(
    df: DataFrame,
    lower: float = 0.1,
    upper: float = 0.1,
    ignore_zero: bool = True,
    by: Sequence[str] = (),
    col: str = "quantity",
) -> DataFrame:
    """Per group: population size ``n`` and the rank bounds ``lo`` and ``hi``.

    The population is every non-NULL value (non-zero only when
    ``ignore_zero``), one entry per row.  Groups without a population are
    absent.
    """
    if not (0 <= lower < 1 and 0 <= upper < 1):
        raise ValueError("winsorize limits must lie in [0, 1)")
    pop = df.where(F.col(col).isNotNull())
    if ignore_zero:
        pop = pop.where(F.col(col) != 0)

    def lo_k(n):
        return F.floor(n.cast("double") * F.lit(float(lower)))

    def hi_k(n):
        return n - F.floor(n.cast("double") * F.lit(float(upper))) - 1

    return order_statistics(pop, col, {"lo": lo_k, "hi": hi_k}, by=by)


def winsorize(
    df: DataFrame,
    lower: float = 0.1,
    upper: float = 0.1,
    ignore_zero: bool = True,
    by: Sequence[str] = (),
    col: str = "quantity",
) -> DataFrame:
    """Clip ``col`` to each group's rank bounds; zeros stay when ``ignore_zero``."""
    by = list(by)
    bounds = winsorize_bounds(df, lower, upper, ignore_zero, by, col)
    if by:
        joined = df.join(F.broadcast(bounds.select(*by, F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))), by, "left")
    else:
        row = bounds.first()
        joined = df.withColumns({"_lo": F.lit(row["lo"]).cast("double"), "_hi": F.lit(row["hi"]).cast("double")})
    clipped = clip(col, "_lo", "_hi")
    if ignore_zero:
        clipped = F.when(F.col(col) == 0, F.col(col)).otherwise(clipped)
    out = joined.withColumn(col, F.when(F.col("_lo").isNull(), F.col(col)).otherwise(clipped)).drop("_lo", "_hi")
    return _carry_rating(out, col)


def binary_rating(df: DataFrame, p: float = 1.0, n: float = 0.0, thresh: float = 0.0, col: str = "quantity") -> DataFrame:
    """rating = p where quantity > thresh (strict), else n."""
    return df.withColumn("rating", binary(col, p, n, thresh))


def log_rating(df: DataFrame, col: str = "quantity") -> DataFrame:
    """rating = ln(quantity + 1); NULL where that is undefined."""
    return df.withColumn("rating", log_plus_one(col))


def store_share_rating(
    df: DataFrame, store: Sequence[str] = ("market", "store"), col: str = "quantity", raw: str = "raw_quantity"
) -> DataFrame:
    """rating = cleaned quantity / the store's total of raw quantities.

    NULL where the total is NULL or 0.  The total is a windowed sum over the
    store; a store's rows are bounded by the product count.
    """
    total = F.sum(raw).over(Window.partitionBy(*store))
    return df.withColumn("rating", F.try_divide(F.col(col), F.nullif(total, F.lit(0.0))))


def confidence_scale(df: DataFrame, alpha: float, col: str = "rating") -> DataFrame:
    """confidence = alpha x rating, applied once."""
    return df.withColumn("confidence", F.col(col) * F.lit(float(alpha)))
