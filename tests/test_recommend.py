import os

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import recommend
from shelfcast.plans.prepare import prepare_ratings
from shelfcast.sources.tables import read_catalog, read_depletions

GRID = {"factors": [2], "regularization": [0.1]}


def rows(spark, target, market):
    return sorted(spark.read.parquet(target).where(F.col("market") == market).drop("market").collect())


def test_finished_markets_are_redone_when_input_or_parameters_change(spark, tables, scratch):
    target, changed = os.path.join(scratch, "predictions"), os.path.join(scratch, "tables")
    recommend.run_markets(spark, tables, target, markets=["AL"], grid=GRID, repeats=1)
    before = rows(spark, target, "AL")
    recommend.run_markets(spark, tables, target, markets=["AL"], grid={**GRID, "alpha": [20.0]}, repeats=1)
    other_grid = rows(spark, target, "AL")
    assert len(other_grid) == len(before) and other_grid != before

    feed = read_depletions(spark, tables)
    last = feed.agg(F.max("period_end")).first()[0]
    one = feed.where((F.col("mkt_cd") == "AL") & (F.col("period_end") == last) & (F.col("l90_ty_qty") > 0)).orderBy("l90_ty_qty").first()
    same = (F.col("tdlinx_store_cd") == one.tdlinx_store_cd) & (F.col("master_pkg_sku_cd") == one.master_pkg_sku_cd)
    feed.withColumn("l90_ty_qty", F.when(same & (F.col("period_end") == last), 0.0).otherwise(F.col("l90_ty_qty"))).write.parquet(
        os.path.join(changed, "store_depletions.parquet"))
    read_catalog(spark, tables).write.parquet(os.path.join(changed, "product_catalog.parquet"))
    recommend.run_markets(spark, changed, target, markets=["AL"], grid=GRID, repeats=1)
    corrected = rows(spark, target, "AL")
    assert len(corrected) == len(before) and corrected != before


def test_store_report(spark, tables):
    report = recommend.store_top_n_report(spark, tables, n=4).collect()
    assert len({r.store for r in report}) == 1
    assert {r.product for r in report} == {r.product for r in prepare_ratings(spark, tables).select("product").distinct().collect()}
    assert [r.prediction for r in report] == sorted((r.prediction for r in report), reverse=True)
    listed = {r.recommended_rank: r for r in report if r.recommended_rank}
    assert set(listed) == {1, 2, 3, 4} and all(r.actual == 0 for r in listed.values())
    assert all(r.prediction <= listed[4].prediction for r in report if r.actual == 0 and not r.recommended_rank)


def test_serving_uses_saved_models(spark, tables, scratch):
    target = os.path.join(scratch, "predictions")
    recommend.run_markets(spark, tables, target, markets=["AL", "AK", "IL"], grid=GRID, repeats=1)
    served = recommend.serve_store_requests(spark, tables, target=target, grid=GRID, repeats=1).collect()
    assert all(1 <= r["rank"] for r in served)
    by_req = {}
    for r in served:
        by_req.setdefault(r.request_id, []).append(r)
    for rs in by_req.values():
        preds = [r.prediction for r in sorted(rs, key=lambda r: r["rank"])]
        assert preds == sorted(preds, reverse=True)
