import math

from shelfcast.plans import approx, matrix, prepare


def test_sketch_bounds_within_rank_error(spark, tables):
    exact = {r.market: r for r in prepare.winsorize_bounds_by_market(spark, tables).collect()}
    floored = prepare.floor_quantity(spark, tables).where("quantity IS NOT NULL AND quantity <> 0")
    values = {}
    for r in floored.select("market", "quantity").collect():
        values.setdefault(r.market, []).append(r.quantity)
    got = approx.approx_winsorize_bounds(spark, tables).collect()
    assert {r.market for r in got} == set(exact)
    for r in got:
        xs = sorted(values[r.market])
        n = len(xs)
        assert r.n == exact[r.market].n == n
        tol = math.ceil(0.001 * n)
        lo_i, hi_i = math.floor(0.1 * n), n - math.floor(0.1 * n) - 1
        assert any(xs[i] == r.lo for i in range(max(0, lo_i - tol), min(n, lo_i + tol + 1)))
        assert any(xs[i] == r.hi for i in range(max(0, hi_i - tol), min(n, hi_i + tol + 1)))


def test_sketch_sizes_within_two_percent(spark, tables):
    exact = {r.market: r for r in matrix.matrix_shape_by_market(spark, tables).collect()}
    got = approx.approx_matrix_size(spark, tables).collect()
    assert {r.market for r in got} == set(exact)
    for r in got:
        e = exact[r.market]
        for field in ("stores", "products", "positives"):
            assert abs(r[field] - e[field]) <= 0.02 * e[field]
