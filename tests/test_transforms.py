import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import transforms as tr
from shelfcast.functions.columns import round_half_even_2


def frame(spark, values, store="A1234"):
    # Five rows sharing one store and product, as the recommender's own cases do.
    rows = [(i, store, "1234", None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "row_id int, store string, product string, raw_quantity double")
    return df.withColumn("quantity", F.col("raw_quantity"))


def column(df, name="quantity"):
    return [r[name] for r in df.orderBy("row_id").collect()]


def test_floor_defaults(spark):
    assert column(tr.floor_quantity(frame(spark, [0, -1, 1, -0.1, -10]))) == [0, 0, 1, 0, 0]


def test_floor_custom(spark):
    out = tr.floor_quantity(frame(spark, [1, -1, 10, -0.1, -10]), thresh=1, value=-1)
    assert column(out) == [-1, -1, 10, -1, -1]


def test_winsorize_nonzero(spark):
    assert column(tr.winsorize(frame(spark, [1, 2, 3, 4, 5]), 0.2, 0.2)) == [2, 2, 3, 4, 4]
    assert column(tr.winsorize(frame(spark, [0, 0, 3, 4, 5]), 0.5, 0.5)) == [0, 0, 4, 4, 4]


def test_winsorize_all(spark):
    out = tr.winsorize(frame(spark, [0, 2, 3, 4, 5]), 0.2, 0.2, ignore_zero=False)
    assert column(out) == [2, 2, 3, 4, 4]


def test_winsorize_crossing_bounds_keep_lower(spark):
    assert column(tr.winsorize(frame(spark, [1, 2, 3, 4]), 0.5, 0.5)) == [3, 3, 3, 3]


def test_winsorize_zeros_and_nulls(spark):
    assert column(tr.winsorize(frame(spark, [0, 0, 0]), 0.1, 0.1)) == [0, 0, 0]
    assert column(tr.winsorize(frame(spark, [None, 5, 1, 9, 3]), 0.25, 0.25)) == [None, 5, 3, 5, 3]


def test_winsorize_by_group_is_independent(spark):
    a = frame(spark, [1, 2, 3, 4, 5], "A").withColumn("market", F.lit("X"))
    b = frame(spark, [100, 200, 300, 400, 500], "B").withColumn("market", F.lit("Y"))
    out = tr.winsorize(a.unionByName(b), 0.2, 0.2, by=["market"])
    got = {(r.market, r.row_id): r.quantity for r in out.collect()}
    assert [got[("X", i)] for i in range(5)] == [2, 2, 3, 4, 4]
    assert [got[("Y", i)] for i in range(5)] == [200, 200, 300, 400, 400]


def test_binary(spark):
    assert column(tr.binary_rating(frame(spark, [-1, -2, 0, 4, 5])), "rating") == [0, 0, 0, 1, 1]
    out = tr.binary_rating(frame(spark, [-1, -2, 0, 4, 5]), p=2, n=-2, thresh=2)
    assert column(out, "rating") == [-2, -2, -2, 2, 2]


def test_log(spark):
    got = column(tr.log_rating(frame(spark, [0, 0, 1, 2, 3])), "rating")
    assert round(sum(got), 3) == 3.178
    assert column(tr.log_rating(frame(spark, [-1, -2, None, -0.5, 0])), "rating")[:3] == [None, None, None]


def test_rating_transform_reads_quantity_not_previous_rating(spark):
    df = tr.binary_rating(frame(spark, [3]))
    assert column(tr.log_rating(df), "rating") == [pytest.approx(math.log(4))]


def test_store_share(spark):
    got = column(tr.store_share_rating(frame(spark, [20, 50, 15, 10, 5]), store=["store"]), "rating")
    assert got == pytest.approx([0.2, 0.5, 0.15, 0.1, 0.05])


def test_store_share_uses_raw_total_and_floored_quantity(spark):
    df = tr.floor_quantity(frame(spark, [10, -5, 5]))
    assert column(tr.store_share_rating(df, store=["store"]), "rating") == pytest.approx([1.0, 0.0, 0.5])
    zero = tr.floor_quantity(frame(spark, [5, -5]))
    assert column(tr.store_share_rating(zero, store=["store"]), "rating") == [None, None]


def test_round_half_even_on_exact_value(spark):
    vals = [0.125, 0.375, 0.545, 0.004, 0.006, -0.125, 2.675, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.y for r in df.select(round_half_even_2("x").alias("y")).collect()]
    assert got == [0.12, 0.38, 0.55, 0.0, 0.01, -0.12, 2.67, None]


def bound(spark, values):
    # Feed-shaped rows for one market, store and product; NaN stands for a missing quantity.
    rows = [(i, "AK", "A1", "P1", v) for i, v in enumerate(values)]
    raw = spark.createDataFrame(rows, "row_id int, mkt_cd string, tdlinx_store_cd string, master_pkg_sku_cd string, l90_ty_qty double")
    from shelfcast.operators.interactions import bind_interactions
    return bind_interactions(raw)


def test_rating_follows_quantity_through_cleaning(spark):
    df = tr.winsorize(tr.floor_quantity(bound(spark, [-3.0, 1.0, 2.0, 3.0, 4.0, 5.0, float("nan")])), 0.2, 0.2)
    assert column(df, "rating") == column(df, "quantity")
    assert column(df, "raw_quantity") == [-3.0, 1.0, 2.0, 3.0, 4.0, 5.0, None]
    assert column(df, "quantity") == [0.0, 2.0, 2.0, 3.0, 4.0, 4.0, None]


def test_rating_transform_stops_following(spark):
    rated = tr.log_rating(tr.floor_quantity(bound(spark, [-3.0, 1.0, 3.0])))
    again = tr.floor_quantity(rated, thresh=1.0, value=0.0)
    assert column(again, "quantity") == [0.0, 0.0, 3.0]
    assert column(again, "rating") == pytest.approx([0.0, math.log(2.0), math.log(4.0)])


def test_untagged_rating_is_left_alone(spark):
    df = frame(spark, [-1, 2]).withColumn("rating", F.col("quantity"))
    assert column(tr.floor_quantity(df), "rating") == [-1.0, 2.0]
