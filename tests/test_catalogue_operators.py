"""Fingerprints, drift, typing slips and near keys, against brute-force versions on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tierflow.operators.drift import drift, profile
from tierflow.operators.fingerprint import exact_sum, fingerprint
from tierflow.operators.slips import one_slip_pairs


def test_fingerprint_depends_on_the_rows_alone(spark):
    data = [(1, "a", 0.5), (1, "a", 0.5), (None, "a", float("nan")), (2, None, None), (3, "b", -0.0)]
    df = spark.createDataFrame(data, "n int, s string, x double")
    same = fingerprint(df).first()
    assert fingerprint(df.orderBy(F.desc("n")).repartition(3)).first() == same
    changed = [data[1:], data + data[:1], [(1, "a", 0.5), *data[1:4], (3, "c", -0.0)], [*data[:3], (None, "2", None), data[4]]]
    assert len({fingerprint(spark.createDataFrame(d, df.schema)).first() for d in changed} | {same}) == 5
    assert fingerprint(df.withColumn("n", F.col("n").cast("long"))).first() != same
    assert fingerprint(df.select(F.col("s").alias("a"), F.lit(None).cast("string").alias("b"))).first()["sum_a"] != \
        fingerprint(df.select(F.lit(None).cast("string").alias("a"), F.col("s").alias("b"))).first()["sum_a"]
    assert fingerprint(df.limit(0)).first()["rows"] == 0


def test_drift_names_changed_columns(spark):
    before = spark.range(4000).select(
        F.col("id").cast("string").alias("name"), F.lit("x").alias("kind"), (F.col("id") % 100).cast("string").alias("score"))
    after = before.withColumn("kind", F.when(F.col("name") % 10 != 0, "x")).withColumn("score", F.concat("score", F.lit("0")))
    number = {"score": F.col("score").cast("double")}
    found = {r["column_name"]: r for r in drift(profile(before, before.columns, number), profile(after, before.columns, number)).collect()}
    assert [found[c]["drifted"] for c in before.columns] == [False, True, True]
    assert abs(found["name"]["distinct_before"] - 4000) <= 200 and found["kind"]["nulls_after"] == 0.1
    assert all(abs(a - b) <= 1 for a, b in zip(found["score"]["quartiles_before"], (24.5, 49.5, 74.5), strict=True))
    none = profile(before.limit(0), before.columns, number)
    empty = {r["column_name"]: r for r in drift(none, none).collect()}
    assert (empty["score"]["nulls_before"], empty["score"]["distinct_before"], empty["score"]["quartiles_before"]) == (0, 0, None)


def one_slip(a, b):
    forms = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    added = any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return a != b and (b in forms or added or replaced)


def test_slips_equal_comparison_of_all_pairs(spark):
    draw = random.Random(6)
    words = {"".join(draw.choices("aab é🎉", k=draw.randint(0, 6))) for _ in range(300)} | {"long" * 300, "long" * 299 + "lnog"}
    left, right = [(w,) for w in words if draw.random() < 0.6], [(w,) for w in words if draw.random() < 0.6]
    found = one_slip_pairs(spark.createDataFrame([*left, (None,)], "a string"), spark.createDataFrame([*right * 2, (None,)], "b string"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(a, b) for a, in left for b, in right if one_slip(a, b)}


def test_forms_of_texts_are_not_sent_to_every_executor(spark):
    names = spark.createDataFrame([("Maps",), ("Notes",)], "a string")
    plan = one_slip_pairs(names, names.withColumnRenamed("a", "b"), "a", "b")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_fingerprint_sums_are_exact_for_any_integer(spark):
    numbers = [2**63 - 1] * 3 + [-(2**63), -1, 0, 1, 2**40, -(2**40) - 1, 123456789012345678]
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    assert df.agg(exact_sum("n")).first()[0] == sum(numbers)
    assert df.limit(0).agg(exact_sum("n")).first()[0] == 0
