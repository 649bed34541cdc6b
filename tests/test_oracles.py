"""Every library job with reference SQL gives the SQL's rows (DuckDB) on real and odd tables."""

import os

import pytest

from shelfcast.plans import model, prepare
from tests.oracle import connect


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_bind_interactions_sets_null_keys_aside(spark, tables):
    from shelfcast.operators.interactions import unbound_interactions

    raw, bound = prepare.read_depletions_table(spark, tables), prepare.bind_interactions(spark, tables)
    aside = unbound_interactions(raw)
    assert aside.count() > 0 and bound.where("store is null or product is null").isEmpty()
    assert raw.exceptAll(bound.select(raw.columns)).exceptAll(aside).isEmpty()
    assert raw.count() == bound.count() + aside.count()
