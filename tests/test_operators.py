"""Skew-aware joins, sketches and profiling operators against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierflow.operators import profiling, sketches
from tierflow.operators.joins import data_bytes, skew_aware_join


@pytest.fixture(scope="module")
def skewed(spark):
    # One made-up key holds a third of the big side; NULL keys on both sides.
    big = [("hot", i) for i in range(600)] + [(f"k{i % 90}", i) for i in range(1200)] + [(None, -1)]
    small = [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k1", "c"), ("k5", "d"), ("zzz", "e"), (None, "f")]
    return (spark.createDataFrame(big, "k string, n int"), spark.createDataFrame(small, "k string, s string"))


def brute(big, small):
    out = Counter()
    for k, n in big:
        for k2, s in small:
            if k is not None and k == k2:
                out[(k, n, s)] += 1
    return out


@pytest.mark.parametrize("broadcast", [True, False])
def test_skew_aware_join_equals_plain_join(spark, skewed, broadcast):
    big, small = skewed
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB" if broadcast else "-1")
    try:
        limit = 1 << 20 if broadcast else 0
        got = skew_aware_join(big, small, "k", share=0.1, salts=4, broadcast_bytes=limit).cache()
        got.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = brute([tuple(r) for r in big.collect()], [tuple(r) for r in small.collect()])
    assert Counter(tuple(r) for r in got.select("k", "n", "s").collect()) == want


def test_heavy_hitters_are_exact_and_complete(spark):
    data = [("a",)] * 50 + [("b",)] * 11 + [("c",)] * 9 + [(None,)] * 30 + [(f"x{i}",) for i in range(900)]
    df = spark.createDataFrame(data, "app string")
    got = {r.app: r.n for r in sketches.heavy_hitters(df, "app", 0.01, "n").collect()}
    assert got == {"a": 50, "b": 11}


def test_approx_distinct_close_to_exact(spark):
    rows = [("g1", f"app{i % 700}") for i in range(3000)] + [("g2", None), ("g3", "x"), ("g3", "x")]
    df = spark.createDataFrame(rows, "category string, app string")
    got = {r.category: r.distinct_app for r in sketches.approx_distinct_per_group(df, "category", "app").collect()}
    assert abs(got["g1"] - 700) <= max(2, 0.05 * 700)
    assert got["g2"] == 0 and got["g3"] == 1


def test_approx_quantiles_rank_bound(spark):
    vals = [i / 10 for i in range(1, 1001)] + [float("nan"), None]
    df = spark.createDataFrame([("g", v) for v in vals], "category string, rating double")
    r = sketches.approx_quantiles_per_group(df, "category", "rating").first()
    ordered = sorted(v for v in vals if v is not None and not math.isnan(v))
    n = len(ordered)
    for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        pos = ordered.index(value) + 1
        assert abs(pos - math.ceil(q * n)) <= math.ceil(0.01 * n)


def test_distinct_preview_orders_nan_above_numbers_and_null_last(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, None, float("nan"), -1.0, 0.5, 2.0]], "x double")
    got = [(r.x, r.ordinal) for r in profiling.distinct_preview(df, "x", 50).orderBy("ordinal").collect()]
    assert [g[1] for g in got] == [1, 2, 3, 4, 5]
    assert got[0][0] == -1.0 and got[2][0] == 2.0 and math.isnan(got[3][0]) and got[4][0] is None
    assert profiling.distinct_preview(df, "x", 2).count() == 2


def test_value_domains_and_sentinel_rows(spark):
    df = spark.createDataFrame([("A", "nan"), ("a", None), ("A", "NaN"), (None, " nan")], "c string, t string")
    dom = {(r.column_name, r.value_text) for r in profiling.value_domains(df, {"raw": F.col("c"), "low": F.lower("c")}).collect()}
    assert dom == {("raw", "A"), ("raw", "a"), ("raw", None), ("low", "a"), ("low", None)}
    assert profiling.sentinel_rows(df, ["t"]).count() == 1
    assert profiling.any_null_rows(df, ["c", "t"]).count() == 2


def test_data_bytes_counts_text_and_fixed_width(spark):
    df = spark.createDataFrame([("ab", 1), (None, 2), ("\u00e9", None)], "s string, n int")
    assert data_bytes(df) == 2 + 0 + 2 + 3 * 8


def test_salting_spreads_a_key_holding_a_third_of_the_rows(spark):
    # Made-up skew: one key holds a third of 6,000 rows; the small side repeats it twice.
    big = spark.createDataFrame([("hot" if i % 3 == 0 else f"k{i % 500}", i) for i in range(6000)], "k string, n int")
    small = spark.createDataFrame([("hot", 1), ("hot", 2)] + [(f"k{i}", i) for i in range(500)], "k string, s int")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        joined = skew_aware_join(big, small, "k", share=0.05, salts=16, broadcast_bytes=0)
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        plain = [r[1] for r in big.join(small, "k").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(sizes) == sum(plain) == 4000 + 4000
    assert max(plain) >= 4000            # without salting one task gets every hot pair
    assert max(sizes) < 0.25 * sum(sizes)


def test_heavy_hitters_below_the_sketch_minimum(spark):
    df = spark.createDataFrame([("a",)] * 3 + [(f"x{i}",) for i in range(997)], "app string")
    got = {r.app: r.n for r in sketches.heavy_hitters(df, "app", 0.00015, "n").collect()}
    assert got["a"] == 3 and len(got) == 998
