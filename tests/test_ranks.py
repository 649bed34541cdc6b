import random

from pyspark.sql import functions as F

from shelfcast.operators.ranks import dense_index, order_statistics


def brute(values, k):
    xs = sorted(v for v in values if v is not None)
    return xs[k] if 0 <= k < len(xs) else None


def test_order_statistics_matches_sorting(spark):
    rnd = random.Random(3)
    groups = {
        "g1": [rnd.choice([1.5, 2.0, 2.0, -3.0, 1e9, 0.25]) for _ in range(400)],
        "g2": [rnd.uniform(-1e6, 1e6) for _ in range(700)] + [None, None],
        "g3": [7.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    ranks = {"first": lambda n: F.lit(0), "tenth": lambda n: F.floor(n * 0.1), "last": lambda n: n - 1}
    # Tiny buckets and limits force several refinement passes.
    out = order_statistics(df, "v", ranks, by=["g"], buckets=4, exact_limit=10).collect()
    for r in out:
        vals = groups[r.g]
        n = sum(v is not None for v in vals)
        assert r.n == n
        assert r.first == brute(vals, 0)
        assert r.tenth == brute(vals, int(n * 0.1))
        assert r.last == brute(vals, n - 1)


def test_order_statistics_on_longs(spark):
    rnd = random.Random(5)
    vals = [rnd.getrandbits(60) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    out = order_statistics(df, "v", {"k": lambda n: F.lit(123)}, buckets=8, exact_limit=5).first()
    assert out.k == sorted(vals)[123]


def test_dense_index_numbers_sorted_codes(spark):
    codes = [" 1", "0", "10", "0012", "9", "9", "a", "B"]
    df = spark.createDataFrame([(c, m) for c in codes for m in ("X", "Y")], "code string, m string")
    out = dense_index(df.repartition(5), "code", by=["m"], num_partitions=3).collect()
    want = {c: i for i, c in enumerate(sorted(set(codes)))}
    assert len(out) == 2 * len(want)
    for r in out:
        assert r.idx == want[r.code]
