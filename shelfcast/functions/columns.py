"""Column expressions for quantities, ratings and codes.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column metadata on a ``rating`` that still mirrors ``quantity``: no rating
# transform has been applied yet, so cleaning the quantity cleans it too.
FOLLOWS_QUANTITY = {"shelfcast.follows": "quantity"}


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    c = as_col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def floor_at(q: Column | str, thresh: float = 0.0, value: float = 0.0) -> Column:
    """``value`` where ``q <= thresh`` (inclusive), else ``q``; NULL stays NULL."""
    q = as_col(q)
    return F.when(q <= F.lit(float(thresh)), F.lit(float(value))).otherwise(q)


def binary(q: Column | str, p: float = 1.0, n: float = 0.0, thresh: float = 0.0) -> Column:
    """``p`` where ``q > thresh`` (strict), else ``n``; NULL counts as not above."""
    q = as_col(q)
    return F.when(q > F.lit(float(thresh)), F.lit(float(p))).otherwise(F.lit(float(n)))


def log_plus_one(q: Column | str) -> Column:
    """ln(q + 1); NULL where q is NULL or q <= -1, so never NaN or infinite."""
    q = as_col(q)
    return F.when(q > F.lit(-1.0), F.log(q + F.lit(1.0)))


def clip(q: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """max(lo, min(q, hi)), so ``lo`` wins when the bounds cross; NULL stays NULL.

    ``greatest``/``least`` skip NULLs, hence the explicit guard.
    """
    q, lo, hi = as_col(q), as_col(lo), as_col(hi)
    return F.when(q.isNotNull(), F.greatest(lo, F.least(q, hi)))


def round_half_even_2(x: Column | str) -> Column:
    """Round to 2 decimals, ties to even, judged on the exact binary value.

    ``y = x * 100`` is rounded with ``rint``.  Only when ``y`` lands exactly
    on a half can the rounding of the product have created or hidden a tie;
    the exact residual of the product (Veltkamp split, 100 needs 7 bits)
    then says on which side of the half the true value lies.
    """
    x = as_col(x)
    y = x * F.lit(100.0)
    r = F.rint(y)
    d = y - r
    c = x * F.lit(134217729.0)
    xh = c - (c - x)
    xl = x - xh
    e = (xh * F.lit(100.0) - y) + xl * F.lit(100.0)
    fixed = (
        F.when((d == F.lit(0.5)) & (e > 0), r + F.lit(1.0))
        .when((d == F.lit(-0.5)) & (e < 0), r - F.lit(1.0))
        .otherwise(r)
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(fixed / F.lit(100.0))


def dot(u: Column | str, v: Column | str, rank: int) -> Column:
    """Dot product of two float arrays of known length, unrolled for codegen."""
    u, v = as_col(u), as_col(v)
    terms = [u.getItem(i).cast("double") * v.getItem(i).cast("double") for i in range(rank)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def trimmed(c: Column | str) -> Column:
    """Surrounding white space removed (space, tab, newline); NULL stays NULL."""
    return F.btrim(as_col(c), F.lit(" \t\n\x0b\f\r"))


def left_pad_digits(c: Column | str, width: int) -> Column:
    """Left-pad an all-digit code shorter than ``width`` with zeros."""
    c = as_col(c)
    return F.when(
        (F.length(c) < width) & c.rlike(r"^[0-9]+$"), F.lpad(c, width, "0")
    ).otherwise(c)
