"""Stored tables: schema-merging and strict overwrites, refusals, views and catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierflow.session import fresh_dir
from tierflow.sources.tables import (
    SchemaMismatchError,
    layer_views,
    overwrite_evolving,
    overwrite_strict,
    publish_table,
    table_scan,
)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_evolving_overwrite_replaces_rows_and_merges_columns(spark):
    path = fresh_dir(spark, "t-evolve")
    overwrite_evolving(spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "id int, s string, x double"), path)
    overwrite_evolving(spark.createDataFrame([(3, 7), (3, 7)], "id int, n int"), path)
    back = table_scan(spark, path)
    assert back.columns == ["id", "s", "x", "n"]
    assert rows(back) == [(3, None, None, 7), (3, None, None, 7)]


def test_evolving_overwrite_refuses_type_change_and_keeps_table(spark):
    path = fresh_dir(spark, "t-clash")
    overwrite_evolving(spark.createDataFrame([(1, "a")], "id int, s string"), path)
    with pytest.raises(SchemaMismatchError, match="'id'"):
        overwrite_evolving(spark.createDataFrame([("x", "b")], "id string, s string"), path)
    assert rows(table_scan(spark, path)) == [(1, "a")]


@pytest.mark.parametrize("schema,data", [
    ("id int, s string, extra string", (1, "a", "e")),   # added
    ("id int", (1,)),                                     # missing
    ("s string, id int", ("a", 1)),                       # reordered
    ("id bigint, s string", (1, "a")),                    # retyped
])
def test_strict_overwrite_refuses_any_drift(spark, schema, data):
    path = fresh_dir(spark, "t-strict")
    overwrite_strict(spark.createDataFrame([(1, "a"), (2, "b")], "id int, s string"), path)
    with pytest.raises(SchemaMismatchError):
        overwrite_strict(spark.createDataFrame([data], schema), path)
    assert rows(table_scan(spark, path)) == [(1, "a"), (2, "b")]
    overwrite_strict(spark.createDataFrame([(5, "z")], "id int, s string"), path)
    assert rows(table_scan(spark, path)) == [(5, "z")]


def test_table_can_be_rewritten_from_itself(spark):
    path = fresh_dir(spark, "t-self")
    overwrite_evolving(spark.createDataFrame([(1,)], "id int"), path)
    overwrite_evolving(table_scan(spark, path).withColumn("id", F.col("id") + 1), path)
    assert rows(table_scan(spark, path)) == [(2,)]


@pytest.mark.parametrize("overwrite", [overwrite_evolving, overwrite_strict])
def test_failing_job_leaves_the_stored_rows(spark, overwrite):
    path = fresh_dir(spark, "t-fail")
    overwrite(spark.createDataFrame([(1,)], "id int"), path)
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop")).cast("int"))
                                      .otherwise(F.col("id").cast("int")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        overwrite(failing, path)
    assert rows(table_scan(spark, path)) == [(1,)]


def test_layer_views_bind_names(spark):
    a, b = fresh_dir(spark, "t-va"), fresh_dir(spark, "t-vb")
    overwrite_evolving(spark.createDataFrame([(1, "x")], "k int, v string"), a)
    overwrite_evolving(spark.createDataFrame([(1, 2.5)], "k int, w double"), b)
    layer_views(spark, {"tmp_left": a, "tmp_right": b})
    assert spark.sql("SELECT v, w FROM tmp_left JOIN tmp_right USING (k)").collect()[0] == ("x", 2.5)


def test_publish_table_replaces_on_republish(spark):
    loc = fresh_dir(spark, "t-db")
    publish_table(spark.createDataFrame([(1,), (2,)], "id int"), "t_pub", "tierflow_test_db", loc)
    name = publish_table(spark.createDataFrame([(3,)], "id int"), "t_pub", "tierflow_test_db", loc)
    assert rows(spark.table(name)) == [(3,)]
