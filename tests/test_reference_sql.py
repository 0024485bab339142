"""Each report query against its DuckDB reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import duckdb
import pytest
from tierflow.plans import reports
from tierflow.plans.reference_sql import reference_sql

SCALES = ("sf0.01", "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("app_listings", "app_reviews", "quality_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_both(spark, data_dir, name, fn, sql_name=None):
    got = fn(spark, data_dir)
    con = duck(data_dir)
    cur = con.execute(reference_sql(sql_name or name))
    want = cur.fetchall()
    return got, [d[0] for d in cur.description], want


@pytest.mark.parametrize("scale", SCALES)
def test_float_mean_within_a_cent_of_exact(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r[0]: r for r in reports.run_gold_app_sentiment_float_mean(spark, data_dir).collect()}
    exact = {r[0]: r for r in reports.run_gold_app_sentiment(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for app, row in exact.items():
        for a, b in zip(row[1:], got[app][1:]):
            if a is None or b is None:
                assert a is None and b is None
            elif a != a or b != b:
                assert a != a and b != b
            else:
                assert abs(a - b) <= 0.0100001
