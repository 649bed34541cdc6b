import csv
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfcast.session import nothing_stored
from shelfcast.sources.csv import read_catalog_csv, read_csv_uri
from shelfcast.sources.tables import SchemaMismatch, read_depletions


def test_latin1_catalog_keeps_codes_and_quotes(spark, scratch):
    path = os.path.join(scratch, "product_info.csv")
    with open(path, "w", encoding="latin-1", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_NOTNULL)
        w.writerow(["master_sku_cd", "master_sku_dsc", "master_pkg_cd", "stock_type_cd"])
        w.writerow(["0012", 'Añejo "X", 1L', "00001", "S"])
        w.writerow(["0013", None, "00002", "D"])
        w.writerow(["0014", "lower stock", "00003", "s"])
        w.writerow(["0012", 'Añejo "X", 1L', "00001", "S"])
    rows = read_catalog_csv(spark, path).collect()
    assert [r.master_sku_cd for r in rows] == ["0012", "0013", "0012"]
    assert rows[0].master_sku_dsc == 'Añejo "X", 1L'
    assert rows[1].master_sku_dsc is None


def test_csv_uri_passes_options_and_fails_when_missing(spark, scratch):
    path = os.path.join(scratch, "r.csv")
    with open(path, "w") as f:
        f.write("a;b\n 1;x\n")
    df = read_csv_uri(spark, "file://" + path, "a string, b string", header="true", sep=";")
    assert df.collect()[0].a == " 1"
    with pytest.raises(AnalysisException):
        read_csv_uri(spark, "file://" + os.path.join(scratch, "absent.csv"), header="true").collect()


def test_declared_schema_rejects_changed_table(spark, tables, scratch):
    assert read_depletions(spark, tables).count() > 0
    broken = os.path.join(scratch, "store_depletions.parquet")
    spark.read.parquet(os.path.join(tables, "store_depletions.parquet")).withColumn(
        "load_id", F.col("load_id").cast("string")).write.parquet(broken)
    with pytest.raises(SchemaMismatch):
        read_depletions(spark, scratch)


def test_only_missing_data_counts_as_nothing_stored(spark, scratch):
    with pytest.raises(AnalysisException) as failed:
        spark.read.parquet(f"{scratch}/never-written")
    assert nothing_stored(failed.value)
    with pytest.raises(AnalysisException) as failed:
        spark.range(1).select("no_such_column")
    assert not nothing_stored(failed.value)
