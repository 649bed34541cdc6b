"""Compare a Spark result with DuckDB SQL over the same tables."""

import datetime as dt
import math

import duckdb

TABLES = ("store_depletions", "product_catalog", "store_requests")


def connect(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_matches(df, con, sql):
    got = rows(df.collect())
    want = rows(con.sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
