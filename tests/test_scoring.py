import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import scoring as sc
from shelfcast.operators.matrix import unpivot_scores
from shelfcast.operators.reports import store_lists


def model(spark, seed=0, n_s=9, n_p=7, rank=3):
    rng = np.random.default_rng(seed)
    u = rng.integers(-4, 5, size=(n_s, rank)) / 4.0
    v = rng.integers(-4, 5, size=(n_p, rank)) / 4.0
    stores = spark.createDataFrame([(f"s{i}", i, [float(x) for x in u[i]]) for i in range(n_s)],
                                   "store string, store_idx int, features array<float>")
    products = spark.createDataFrame([(f"p{j}", j, [float(x) for x in v[j]]) for j in range(n_p)],
                                     "product string, product_idx int, features array<float>")
    return u, v, stores, products


def test_score_all_matches_numpy(spark):
    u, v, stores, products = model(spark)
    got = {(r.store, r.product): r.score for r in sc.score_all(stores.repartition(3), products).collect()}
    s = u @ v.T
    assert len(got) == s.size
    for (a, b), val in got.items():
        assert val == s[int(a[1:]), int(b[1:])]


def test_chunked_products_give_the_same_scores(spark):
    u, v, stores, products = model(spark)
    full = sorted(sc.score_all(stores, products).collect())
    chunked = sorted(sc.score_all(stores, products, limit=40).collect())
    assert full == chunked
    top_full = sorted(sc.top_n(stores, products, 3).collect())
    top_chunked = sorted(sc.top_n(stores, products, 3, limit=40).collect())
    assert top_full == top_chunked
    wanting = stores.withColumn("n", (F.col("store_idx") % 3).cast("int"))
    assert sorted(sc.top_n(wanting, products, "n").collect()) == sorted(sc.top_n(wanting, products, "n", limit=40).collect())


def test_top_n_excludes_bought_breaks_ties_by_product(spark):
    stores = spark.createDataFrame([("s0", 0, [1.0]), ("s1", 1, [1.0])], "store string, store_idx int, features array<float>")
    products = spark.createDataFrame([(f"p{j}", j, [s]) for j, s in enumerate([0.5, 0.9, 0.5, 0.1])],
                                     "product string, product_idx int, features array<float>")
    cells = spark.createDataFrame([(0, 1, 0.7), (0, 3, 0.004), (1, 1, 0.006), (1, 0, 0.5), (1, 2, 0.5)],
                                  "store_idx int, product_idx int, rating double")
    rows = stores.join(store_lists(cells), "store_idx", "left")
    got = [(r.store, r.rank, r.product) for r in sc.top_n(rows, products, 5).orderBy("store", "rank").collect()]
    # s0 bought p1 only (0.004 rounds to 0); ties p0/p2 go to the lower code.
    assert got == [("s0", 1, "p0"), ("s0", 2, "p2"), ("s0", 3, "p3"), ("s1", 1, "p3")]


def test_top_n_per_row_n(spark):
    u, v, stores, products = model(spark)
    rows = stores.withColumn("n", F.when(F.col("store_idx") == 0, None).otherwise(F.col("store_idx") % 4))
    got = sc.top_n(rows, products, "n").groupBy("store").count().collect()
    assert {r.store: r["count"] for r in got} == {f"s{i}": i % 4 for i in range(1, 9) if i % 4}


def test_single_precision_keeps_exact_scores(spark):
    u, v, stores, products = model(spark)
    got = sc.top_n(stores, products, 2, single_precision=True).collect()
    s = u @ v.T
    for r in got:
        assert r.score == s[int(r.store[1:]), int(r.product[1:])]


def test_stack_factors_is_weighted_sum(spark):
    u1, v1, s1, p1 = model(spark, 1)
    u2, v2, s2, p2 = model(spark, 2)
    stores, products = sc.stack_factors([(0.25, s1, p1), (0.75, s2, p2)])
    got = {(r.store, r.product): r.score for r in sc.score_all(stores, products).collect()}
    want = 0.25 * (u1 @ v1.T) + 0.75 * (u2 @ v2.T)
    for (a, b), val in got.items():
        assert val == pytest.approx(want[int(a[1:]), int(b[1:])], abs=1e-12)


def test_unbought_pairs(spark):
    stores = spark.createDataFrame([("s0", 0, [1]), ("s1", 1, None)], "store string, store_idx int, bought array<int>")
    products = spark.createDataFrame([("p0", 0), ("p1", 1)], "product string, product_idx int")
    got = sorted((r.store, r.product) for r in sc.unbought_pairs(stores, products).collect())
    assert got == [("s0", "p0"), ("s1", "p0"), ("s1", "p1")]


def test_groups_may_have_models_of_different_rank(spark):
    stores = spark.createDataFrame([("a", "s1", [1.0, 2.0]), ("b", "s2", [1.0, 1.0, 1.0, 1.0])], "g string, store string, features array<float>").coalesce(1)
    products = spark.createDataFrame([("a", "p", 0, [3.0, 1.0]), ("b", "p", 0, [1.0, 2.0, 3.0, 4.0])],
                                     "g string, product string, product_idx int, features array<float>")
    assert {r.store: r.score for r in sc.score_all(stores, products, by=["g"]).collect()} == {"s1": 5.0, "s2": 10.0}
    assert {r.store: r.score for r in sc.top_n(stores, products, 1, by=["g"]).collect()} == {"s1": 5.0, "s2": 10.0}


def test_wide_scores_melt_to_all_pairs_without_a_shuffle_of_pairs(spark):
    stores = spark.createDataFrame([(f"S{i}", i, [float(i), 1.0]) for i in range(5)], "store string, store_idx int, features array<float>")
    products = spark.createDataFrame([(f"P.{i}", i, [1.0, float(i)]) for i in range(4)], "product string, product_idx int, features array<float>")
    wide = sc.score_wide(stores, products)
    assert wide.columns == ["store", "P.0", "P.1", "P.2", "P.3"]
    assert "Aggregate" not in wide._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(unpivot_scores(wide).collect()) == sorted(sc.score_all(stores, products).collect())


def test_few_store_rows_are_scored_by_all_tasks(spark):
    stores = spark.createDataFrame([(f"S{i}", i, [1.0]) for i in range(64)], "store string, store_idx int, features array<float>").coalesce(1)
    products = spark.createDataFrame([("P", 0, [1.0])], "product string, product_idx int, features array<float>")
    scored = sc.score_all(stores, products)
    assert scored.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert scored.count() == 64


def test_more_stores_make_more_tasks_not_larger_ones(spark, monkeypatch):
    fewest = int(spark.conf.get("spark.sql.shuffle.partitions"))
    u, v, stores, products = model(spark, n_s=2 * fewest + 6)
    monkeypatch.setattr(sc, "TASK_STORES", 2)
    scored = sc.score_all(stores, products)
    assert scored.rdd.getNumPartitions() == fewest + 3
    assert sum(r.score for r in scored.collect()) == (u @ v.T).sum()


def test_codes_and_ratings_stay_with_their_scores(spark):
    codes = ['say "a"', "back\\slash", "two\nlines", "é, ü"]  # made up for this test
    stores = spark.createDataFrame([("s0", [2.0], [(1, 0.5), (3, 1.5)]), ("s1", [1.0], None)],
                                   "store string, features array<float>, cells array<struct<product_idx int, rating double>>")
    products = spark.createDataFrame([(c, i, [float(i)]) for i, c in enumerate(codes)], "product string, product_idx int, features array<float>")
    got = {(r.store, r.product): (r.score, r.actual) for r in sc.score_all(stores, products, with_actual=True).collect()}
    rated = {("s0", 1): 0.5, ("s0", 3): 1.5}
    assert got == {(s, c): (w * i, rated.get((s, i), 0.0)) for s, w in (("s0", 2.0), ("s1", 1.0)) for i, c in enumerate(codes)}
