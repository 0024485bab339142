"""Renaming, sentinel handling and the conform-to-contract step, including their failures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tierflow.operators.cleaning import (
    NameCollisionError,
    drop_columns,
    drop_missing,
    keep_unless_missing_or_sentinel,
    lowercase_names,
    sentinel_to_null,
    underscore_names,
)
from tierflow.operators.conform import MissingColumnError, conform_schema

CONTRACT = StructType([StructField("App", StringType()), StructField("Score", DoubleType()),
                       StructField("Other", DoubleType())])


def test_renames_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Last Updated` int, `Extra Note` int")
    assert lowercase_names(underscore_names(df)).columns == ["last_updated", "extra_note"]
    with pytest.raises(NameCollisionError):
        lowercase_names(spark.createDataFrame([(1, 2)], "App int, app int"))
    assert drop_columns(df, ["Last Updated", "absent"]).columns == ["Extra Note"]


def test_sentinels_only_touch_whole_string_cells(spark):
    df = spark.createDataFrame([("nan", "NaN", float("nan")), (" nan", "nan", 1.0)], "a string, b string, x double")
    out = sentinel_to_null(df, ["a", "b", "x"]).collect()
    assert out[0]["a"] is None and out[0]["b"] == "NaN" and math.isnan(out[0]["x"])
    assert out[1]["a"] == " nan" and out[1]["b"] is None
    kept = keep_unless_missing_or_sentinel(df, ["a", "x"]).collect()
    assert [r["a"] for r in kept] == [" nan"]
    assert drop_missing(sentinel_to_null(df, ["b"]), ["b"]).count() == 1


def test_conform_types_and_names_violations(spark):
    # Made-up rows: junk, empty text, nan, NULL and an extra column.
    df = spark.createDataFrame([("A", "0.5", " 1e2 ", "x"), ("B", "oops", "", "y"), ("C", "nan", None, None)],
                               "App string, Score string, Other string, Extra string")
    rows = conform_schema(df, CONTRACT).collect()
    assert [r.asDict().keys() for r in rows][0] == {"App", "Score", "Other", "Extra", "violations"}
    assert (rows[0].Score, rows[0].Other, rows[0].violations) == (0.5, 100.0, "")
    assert (rows[1].Score, rows[1].Other, rows[1].violations) == (None, None, "Score,Other")
    assert math.isnan(rows[2].Score) and rows[2].Other is None and rows[2].violations == ""


def test_conform_fails_naming_missing_columns(spark):
    df = spark.createDataFrame([("A",)], "App string")
    with pytest.raises(MissingColumnError, match="Score, Other"):
        conform_schema(df, CONTRACT)
