import datetime as dt
import os
import threading

import pytest

from shelfcast.sources.tables import DEPLETIONS_SCHEMA, SchemaMismatch, read_depletions
from shelfcast.streaming import feed


def load_rows():
    # Made-up feed rows: three loads with padding loss, bad codes, a NaN and a late row.
    t = dt.datetime(2026, 3, 1, 2, 0, tzinfo=dt.timezone.utc)
    d = dt.date
    return [
        (1, t, "il", " 123456", "4211", 3.0, d(2026, 3, 1), None, None),
        (1, t, "IL", "1234567", "004211", 1.0, d(2026, 3, 1), None, None),
        (1, t, "IL", "1234567", "004211", 1.0, d(2026, 3, 1), None, None),
        (2, t, "IL", "12a4567", "004211", 2.0, d(2026, 3, 8), None, None),
        (2, t, "IL", "1234567", "04211X", 2.0, d(2026, 3, 8), None, None),
        (2, t, None, "1234567", "004211", 2.0, d(2026, 3, 8), None, None),
        (2, t, "IL", "1234567", "004211", float("nan"), d(2026, 3, 8), None, None),
        (3, t, "IL", "1234567", "004211", None, d(2026, 3, 1), None, None),
        (3, t, "IL", "7654321", "000001", 5.0, d(2026, 2, 1), None, None),
    ]


def test_stream_matches_batch_and_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "out")
    rows = load_rows()
    first = spark.createDataFrame([r for r in rows if r[0] < 3], DEPLETIONS_SCHEMA)
    first.coalesce(1).write.parquet(landing)
    feed.run_ingest(spark, landing, target, files_per_batch=1)
    spark.createDataFrame([r for r in rows if r[0] == 3], DEPLETIONS_SCHEMA).coalesce(1).write.mode(
        "append").parquet(landing)
    feed.run_ingest(spark, landing, target, files_per_batch=1)

    cur = {(r.market, r.store, r.product, r.period_end): (r.raw_quantity, r.load_id)
           for r in feed.read_current(spark, target).collect()}
    assert cur[("IL", "0123456", "004211", dt.date(2026, 3, 1))] == (3.0, 1)
    assert cur[("IL", "1234567", "004211", dt.date(2026, 3, 1))] == (None, 3)
    assert cur[("IL", "7654321", "000001", dt.date(2026, 2, 1))] == (5.0, 3)
    batch = feed.current_from(feed.accepted(spark.createDataFrame(rows, DEPLETIONS_SCHEMA)))
    assert sorted(feed.read_current(spark, target).collect()) == sorted(batch.collect())

    reasons = sorted(r.reason for r in feed.read_output(spark, target, "quarantine").collect())
    assert reasons == ["market", "quantity_nan", "sku_code", "store_code"]

    everything = spark.createDataFrame(rows, DEPLETIONS_SCHEMA)
    # repr keeps NaN comparable
    assert sorted(map(repr, feed.read_output(spark, target, "quarantine").collect())) == sorted(
        map(repr, feed.quarantined(everything).collect()))
    assert sorted(feed.read_output(spark, target, "late").collect()) == sorted(feed.late_rows(everything).collect())
    late = feed.read_output(spark, target, "late").collect()
    assert [(r.load_id, r.tdlinx_store_cd, r.watermark) for r in late] == [(3, "7654321", dt.date(2026, 2, 22))]

    summary = {r.load_id: (r.rows, r.bad, r.late, r.repeats) for r in feed.read_output(spark, target, "loads").collect()}
    assert summary == {1: (3, 0, 0, 1), 2: (4, 4, 0, 0), 3: (2, 0, 1, 0)}


def test_a_load_over_two_batches_keeps_one_row_per_bad_row(spark, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rows = [r for r in load_rows() if r[0] == 2]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, DEPLETIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed.run_ingest(spark, landing, target, files_per_batch=1)
    assert feed.read_output(spark, target, "quarantine").count() == len(rows)
    assert spark.read.parquet(os.path.join(target, "rows")).where("watermark is not null").isEmpty()


def test_a_load_over_two_batches_has_one_summary_row(spark, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rows = load_rows()
    for part in (rows[:2], rows[2:4], rows[4:]):  # the third row repeats the second, in another file
        spark.createDataFrame(part, DEPLETIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed.run_ingest(spark, landing, target, files_per_batch=1)
    found = {r.load_id: (r.rows, r.bad, r.late, r.repeats) for r in feed.read_output(spark, target, "loads").collect()}
    assert found == {1: (3, 0, 0, 1), 2: (4, 4, 0, 0), 3: (2, 0, 1, 0)}
    assert feed.read_output(spark, target, "loads").count() == 3


def test_a_restart_in_mid_update_neither_loses_nor_repeats(spark, scratch, monkeypatch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rows = load_rows()
    spark.createDataFrame(rows[:3], DEPLETIONS_SCHEMA).coalesce(1).write.parquet(landing)
    feed.run_ingest(spark, landing, target)
    before = sorted(feed.read_current(spark, target).collect())
    spark.createDataFrame(rows[3:], DEPLETIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    real = feed.load_stats

    def stopped(df):
        raise RuntimeError("stopped after the current table was written")

    monkeypatch.setattr(feed, "load_stats", stopped)
    with pytest.raises(Exception, match="stopped"):
        feed.run_ingest(spark, landing, target)
    monkeypatch.setattr(feed, "load_stats", real)
    versions = feed.current_versions(spark, target, before=1)
    assert sorted(feed._read_versions(spark, target, versions).collect()) == before
    feed.run_ingest(spark, landing, target)
    batch = feed.current_from(feed.accepted(spark.createDataFrame(rows, DEPLETIONS_SCHEMA)))
    assert sorted(feed.read_current(spark, target).collect(), key=repr) == sorted(batch.collect(), key=repr)


def test_one_file_without_a_column_fails_table_and_stream(spark, scratch):
    tables = os.path.join(scratch, "tables")
    path = os.path.join(tables, "store_depletions.parquet")
    good = spark.createDataFrame(load_rows(), DEPLETIONS_SCHEMA).coalesce(1)
    good.write.parquet(path)
    good.write.mode("append").parquet(path)
    assert read_depletions(spark, tables).count() == 18
    feed.run_ingest(spark, path, os.path.join(scratch, "out"))
    good.drop("l90_ly_qty").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="l90_ly_qty"):
        read_depletions(spark, tables)
    with pytest.raises(SchemaMismatch):
        feed.run_ingest(spark, path, os.path.join(scratch, "out"))
    other = os.path.join(scratch, "other", "store_depletions.parquet")
    good.write.parquet(other)
    good.withColumn("load_id", good.load_id.cast("int")).write.mode("append").parquet(other)
    with pytest.raises(SchemaMismatch, match="load_id"):
        read_depletions(spark, os.path.join(scratch, "other"))


def test_a_late_row_does_not_rewrite_its_period(spark, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    t, day = dt.datetime(2026, 3, 1, 2, 0, tzinfo=dt.timezone.utc), dt.date(2026, 3, 1)
    # Made-up feed rows: one large load, then single corrections of its first store.
    rows = [(1, t, "IL", f"{i:07d}", "004211", 1.0, day, None, None) for i in range(50)]
    rows += [(load, t, "IL", "0000000", "004211", float(load), day, None, None) for load in (2, 3)]
    for part in (rows[:50], rows[50:51], rows[51:]):
        spark.createDataFrame(part, DEPLETIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        feed.run_ingest(spark, landing, target)
    assert spark.read.parquet(os.path.join(target, "current", "batch=1")).count() == 1
    assert feed.current_versions(spark, target) == {"2026-03-01": {0: 50, 2: 2}}
    batch = feed.current_from(feed.accepted(spark.createDataFrame(rows, DEPLETIONS_SCHEMA)))
    assert sorted(feed.read_current(spark, target).collect()) == sorted(batch.collect())


def test_loads_are_summed_up_while_the_current_table_is_merged(spark, scratch, monkeypatch):
    begun, stats, merge = threading.Event(), feed.load_stats, feed.FeedSink._merge
    monkeypatch.setattr(feed, "load_stats", lambda rows: begun.set() or stats(rows))

    def wait(self, good, batch_id):
        assert begun.wait(60)
        merge(self, good, batch_id)

    monkeypatch.setattr(feed.FeedSink, "_merge", wait)
    feed.FeedSink(scratch)(spark.createDataFrame(load_rows(), DEPLETIONS_SCHEMA), 0)
    assert feed.read_output(spark, scratch, "loads").count() == 3
    assert feed.read_current(spark, scratch).count() == 3


def test_changes_of_several_periods_are_written_unsorted(spark, scratch):
    own = spark.newSession()
    rows = own.range(40).selectExpr("'AL' as market", "'0000001' as store", "'000001' as product",
                                    "date_add(date'2026-01-04', cast(id as int) % 20) as period_end", "double(id) as raw_quantity", "id as load_id")
    feed.FeedSink(scratch)._merge(rows, 0)
    assert int(own.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 20
    assert {r.period_end.day: r.raw_quantity for r in feed.read_current(own, scratch).collect()} == {4 + i: 20.0 + i for i in range(20)}
