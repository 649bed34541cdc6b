import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from shelfcast.operators import pairs
from shelfcast.plans import advice, prepare
from shelfcast.plans.recommend import fit_market, market_matrix
from shelfcast.sources.tables import CATALOG_SCHEMA, DEPLETIONS_SCHEMA
from tests.oracle import assert_matches, connect

DAY = dt.date(2026, 1, 11)
SQL_JOBS = [(prepare, "depletion_history"), (prepare, "lost_products_per_store"), (advice, "bought_together_by_market")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", SQL_JOBS, ids=[n for _, n in SQL_JOBS])
def test_job_matches_sql(spark, data_root, folder, module, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    assert_matches(getattr(module, name)(spark, path), connect(path), getattr(module, name.upper() + "_SQL"))


def stored(spark, folder, rows, catalog=()):
    """A made-up feed of (load, store, product, quantity, amount, period) in market AL, and its catalog."""
    at = dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(load, at, "AL", s, p, q, day, None, amt) for load, s, p, q, amt, day in rows], DEPLETIONS_SCHEMA).write.parquet(
        os.path.join(folder, "store_depletions.parquet"))
    spark.createDataFrame([(p, p, p, kind) for p, kind in catalog], CATALOG_SCHEMA).write.parquet(os.path.join(folder, "product_catalog.parquet"))
    return folder


def test_history_rebuilds_the_input_of_every_earlier_run(spark, scratch):
    rows = [(1, "a", "x", 5.0, None, DAY), (1, "a", "x", 4.0, None, DAY), (2, "a", "x", 5.0, None, DAY), (3, "a", "x", None, None, DAY),
            (4, "a", "x", float("nan"), None, DAY), (6, "a", "x", 5.0, None, DAY), (2, "b", "x", None, None, DAY), (3, "b", "x", 2.0, None, DAY)]
    tables = stored(spark, scratch, rows + rows[:3])
    found = prepare.depletion_history(spark, tables).collect()
    assert {(r.store, r.version): (r.raw_quantity, r.from_load, r.to_load) for r in found} == {
        ("a", 1): (5.0, 1, 3), ("a", 2): (None, 3, 6), ("a", 3): (5.0, 6, None), ("b", 1): (None, 2, 3), ("b", 2): (2.0, 3, None)}
    for load in range(1, 7):
        os.mkdir(os.path.join(scratch, str(load)))
        then = stored(spark, os.path.join(scratch, str(load)), [r for r in rows if r[0] <= load])
        held = {(r.store, r.raw_quantity) for r in found if r.from_load <= load and (r.to_load is None or r.to_load > load)}
        assert held == {(r.store, r.raw_quantity) for r in prepare.current_interactions(spark, then).collect()}


def test_a_silent_store_has_lost_nothing(spark, scratch):
    before, first = DAY - dt.timedelta(7), DAY - dt.timedelta(14)
    rows = [(1, "a", "x", 3.0, None, first), (2, "a", "x", 4.0, None, before), (3, "a", "x", 0.0, None, DAY), (3, "a", "y", 2.0, None, DAY),
            (2, "b", "x", 9.0, None, before), (3, "c", "x", 1.0, None, DAY)]
    found = prepare.lost_products_per_store(spark, stored(spark, scratch, rows)).collect()
    assert [tuple(r) for r in found] == [("AL", "a", "x", before, 4.0, 2, 1)]


def test_pairs_over_several_panels_and_groups(spark, monkeypatch):
    rng = np.random.default_rng(5)
    bought = rng.random((40, 23)) > 0.7
    monkeypatch.setattr(pairs, "PANEL", 7)
    store, product = np.nonzero(bought)
    want = {(a, b): int((bought[:, a] & bought[:, b]).sum()) for a in range(23) for b in range(a + 1, 23)}
    found = [(a, b, n) for part in pairs.pair_counts(store, product) for a, b, n in zip(*part)]
    assert {(a, b): n for a, b, n in found} == {k: n for k, n in want.items() if n} and len(found) == len({f[:2] for f in found})

    monkeypatch.setattr(pairs, "GROUP_STORES", 9)
    rows = spark.createDataFrame([("AL", f"s{s}", f"p{p:02d}") for s, p in zip(store.tolist(), product.tolist())], "market string, store string, product string")
    got = {(int(r.product_a[1:]), int(r.product_b[1:])): (r.stores_both, r.lift) for r in pairs.bought_together(rows).collect()}
    reach, buying = bought.sum(0), int(bought.any(1).sum())
    assert got == {(a, b): (n, pytest.approx(n * buying / (reach[a] * reach[b]))) for (a, b), n in want.items() if n}
    assert pairs.bought_together(rows.limit(0)).isEmpty()


def two_groups():
    """Stores 0-7 buy products 0-7, stores 8-15 products 8-15, but for one product each."""
    return [(1, f"s{s:02d}", f"p{p:02d}", 2.0 + (s + min(p, 6)) % 3, 10.0 * s, DAY) for s in range(16) for p in range(16)
            if s // 8 == p // 8 and (s, p) not in {(0, 3), (9, 12)}]


def test_reasons_add_up_to_each_prediction(spark, scratch):
    tables = stored(spark, scratch, [*two_groups(), (1, "idle", "p00", 0.0, None, DAY)])
    found = advice.explain_recommendations(spark, tables, ["AL", "AK"]).collect()
    total, prediction = defaultdict(float), {}
    for r in found:
        total[r.store, r.rank, r["product"]] += r.contribution
        prediction[r.store, r.rank, r["product"]] = r.prediction
    assert total == {k: pytest.approx(v, abs=1e-5) for k, v in prediction.items()} and len(total) == 16 * 5
    assert ("s00", 1, "p03") in total and ("s09", 1, "p12") in total and "idle" not in {r.store for r in found}


def test_campaign_counts_targets_and_the_median_of_amounts(spark, scratch):
    rows = [*two_groups(), (1, "s01", "p03", 3.0, 5.0, DAY), (1, "s02", "p04", 3.0, float("nan"), DAY), (1, "s01", "gone", 0.0, 7.0, DAY)]
    found = {r["product"]: r for r in advice.campaign_value_by_product(spark, stored(spark, scratch, rows), ["AL"]).collect()}
    assert sum(r.targets for r in found.values()) == 16 * 5 and set(found) == {f"p{i:02d}" for i in range(16)} | {"gone"}
    # Seven stores buy p03, s01 to s07, which pay 10 to 70; eight buy p05, which pay 0 to 70.
    assert (found["p03"].buyers, found["p03"].typical_amt, found["p05"].buyers, found["p05"].typical_amt) == (7, 40.0, 8, 35.0)
    assert found["p03"].potential_amt == 40.0 * found["p03"].targets
    assert (found["gone"].buyers, found["gone"].typical_amt, found["gone"].potential_amt) == (0, None, None)


def test_replacements_are_stocked_and_closest(spark, scratch):
    lines = [("p06", "X"), ("p06", None), ("p08", "s"), ("p07", "X"), ("p07", "S"), *[(f"p{i:02d}", "D") for i in (0, 1, 2, 9, 10)], ("unsold", "S")]
    tables = stored(spark, scratch, two_groups(), lines)
    found = defaultdict(list)
    for r in sorted(advice.replacement_products_by_market(spark, tables, ["AL"]).collect(), key=lambda r: (r["product"], r["rank"])):
        found[r["product"]].append((r.replacement, r.similarity, r.stores))
    assert set(found) == {"p06", "p08"} and all(len(v) == 5 and v[0][2] == 8 for v in found.values())
    # These sell alike at every store.
    for product, alike in (("p06", {"p00", "p07"}), ("p08", {"p09", "p10"})):
        assert {p for p, _, _ in found[product][:2]} == alike and [s for _, s, _ in found[product][:2]] == pytest.approx([1, 1], abs=1e-3)
    matrix = market_matrix(prepare.prepare_ratings_by_market(spark, tables), "AL")
    q = fit_market(matrix).products
    for product, replacement, similarity in [("p06", p, s) for p, s, _ in found["p06"]]:
        x, y = q[int(product[1:])], q[int(replacement[1:])]
        assert similarity == pytest.approx(x @ y / np.sqrt((x @ x) * (y @ y)), abs=1e-5)
