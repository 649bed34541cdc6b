from shelfcast.operators import catalog as cat
from shelfcast.operators import reports as rp


def test_descriptions_repeat_split_and_missing(spark):
    catalog = spark.createDataFrame(
        [("1", "ONE", "10", "S"), ("1", "ONE", "10", "S"), ("2", "TWO A", "20", "D"), ("2", "TWO B", "20", "D"),
         ("3", "THREE", "30", "X"), ("4", None, "40", "S")],
        "master_sku_cd string, master_sku_dsc string, master_pkg_cd string, stock_type_cd string")
    pairs = cat.distinct_descriptions(cat.filter_stock_type(catalog))
    scored = spark.createDataFrame([("s", "1", 0.5), ("s", "2", 0.4), ("s", "3", 0.3), ("s", "4", 0.2), ("s", "9", 0.1)],
                                   "store string, product string, prediction double")
    got = sorted((r.product, r.description) for r in rp.attach_descriptions(scored, pairs).collect())
    assert got == [("1", "ONE"), ("2", "TWO A"), ("2", "TWO B"), ("3", None), ("4", None), ("9", None)]
    conflicts = {r.product: (r.descriptions, r.rows) for r in cat.catalog_conflicts(catalog).collect()}
    assert conflicts == {"2": (2, 2)}


def test_prediction_output_layout(spark):
    pairs = spark.createDataFrame([("1", "ONE")], "product string, description string")
    scored = spark.createDataFrame([("s", "1", 0.5)], "store string, product string, score double")
    out = rp.prediction_output(scored, pairs)
    assert out.columns == ["TDLINX_STORE_CD", "MASTER_PKG_SKU_CD", "PREDICTION", "MASTER_SKU_DSC"]
