import pytest

from shelfcast.operators import matrix as mx
from shelfcast.plans.matrix import build_matrix


def ratings(spark, rows):
    return spark.createDataFrame(rows, "store string, product string, rating double")


def dense(m, spark):
    n_s, n_p = m.sizes[()]
    grid = [[0.0] * n_p for _ in range(n_s)]
    for r in m.cells.collect():
        grid[r.store_idx][r.product_idx] = r.rating
    return grid


def test_matrix_shape_and_fill(spark):
    rows = [("A1234", "1234", 10.0), ("A1234", "5678", 20.0), ("B1234", "1234", 30.0),
            ("B1234", "5678", 40.0), ("B1234", "9012", 50.0)]
    m = build_matrix(ratings(spark, rows))
    assert m.sizes[()] == [2, 3]
    assert dense(m, spark) == [[10, 20, 0], [30, 40, 50]]


def test_matrix_orders_keys_not_rows(spark):
    rows = [("B1234", "5678", 30.0), ("A1234", "5678", 20.0), ("B1234", "9012", 50.0),
            ("A1234", "1234", 10.0), ("B1234", "1234", 40.0)]
    assert dense(build_matrix(ratings(spark, rows)), spark) == [[10, 20, 0], [40, 30, 50]]


def test_duplicate_pair_fails(spark):
    rows = [("A", "1", 1.0), ("A", "1", 2.0), ("B", "2", 1.0)]
    with pytest.raises(mx.DuplicatePairError):
        build_matrix(ratings(spark, rows))


def test_all_zero_store_keeps_its_place(spark):
    rows = [("A", "1", 0.0), ("B", "1", 2.0), ("B", "2", None), ("C", "2", 1.0)]
    m = build_matrix(ratings(spark, rows))
    assert m.sizes[()] == [3, 2]
    assert dense(m, spark) == [[0, 0], [2, 0], [0, 1]]
    stores = {r.store: r.store_idx for r in m.stores.collect()}
    assert stores == {"A": 0, "B": 1, "C": 2}


def test_pivot_and_unpivot_round_trip(spark):
    rows = [("A", "1", 1.0), ("B", "2", 2.0), ("B", "1", None)]
    wide = mx.pivot_ratings(ratings(spark, rows))
    got = {(r.store, r.product): r.score for r in mx.unpivot_scores(wide).collect()}
    assert got == {("A", "1"): 1.0, ("A", "2"): 0.0, ("B", "1"): 0.0, ("B", "2"): 2.0}


def test_matrix_shape(spark):
    df = spark.createDataFrame([("M", "A", "1", 1.0), ("M", "A", "2", 0.0), ("M", "B", "1", 2.0)],
                               "market string, store string, product string, rating double")
    r = mx.matrix_shape(df).first()
    assert (r.stores, r.products, r.positives, r.cells) == (2, 2, 2, 4)
    assert r.density == pytest.approx(0.5)


def test_pivot_holds_no_wide_rows_while_it_sorts(spark):
    rows = [(f"{i:04d}", str(i % 3), float(i)) for i in range(1200)] + [("0001", "7", float("nan"))]
    wide = mx.pivot_ratings(ratings(spark, rows))
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Sort")
    got = [tuple(r) for r in wide.collect()]
    assert got == [(f"{i:04d}", *[float(i) if i % 3 == j else 0.0 for j in range(3)], 0.0) for i in range(1200)]
