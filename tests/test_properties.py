"""Property checks with Hypothesis: exact rounding and exact ranks."""

import math
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.columns import round_half_even_2
from shelfcast.operators.ranks import order_statistics

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(finite, st.sampled_from([0.125, 0.375, 2.675, 0.005, 1.005, -0.125])), min_size=1, max_size=40))
def test_rounding_matches_exact_decimal(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    got = [r.y for r in df.select("i", round_half_even_2("x").alias("y")).orderBy("i").collect()]
    want = [float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) for x in xs]
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(finite, st.sampled_from([0.0, 1.0, 1.0, -2.5])), min_size=1, max_size=120),
       st.floats(min_value=0, max_value=0.49))
def test_order_statistics_match_sorting(spark, xs, share):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    out = order_statistics(df, "v", {"lo": lambda n: F.floor(n * share), "hi": lambda n: n - F.floor(n * share) - 1},
                           buckets=3, exact_limit=4).first()
    s = sorted(xs)
    n = len(s)
    assert out.n == n
    assert out.lo == s[math.floor(n * share)]
    assert out.hi == s[n - math.floor(n * share) - 1]
