"""Quality checks and the rule-driven gate."""

from __future__ import annotations

import pytest

from tierflow.operators import quality
from tierflow.operators.quality import QualityGateError, Rule, quality_gate


@pytest.fixture(scope="module")
def reviews(spark):
    # Made-up review rows: repeats, NULLs, sentinels, junk and non-finite scores.
    return spark.createDataFrame([
        ("A", "good", "Positive", "0.5", "0.5"),
        ("A", "good", "Positive", "0.5", "0.5"),
        ("A", "good", "Positive", "0.5", "0.5"),
        ("B", None, "Neutral", "0.0", "0.0"),
        (None, "nan", "nan", "nan", "nan"),
        ("C", "bad", "Negative", "oops", " 1.2 "),
        ("D", "meh", "Neutral", "NaN", "inf"),
        ("E", "x", "Positive", "", None),
    ], "App string, Translated_Review string, Sentiment string, Sentiment_Polarity string, Sentiment_Subjectivity string")


def test_duplicate_rows(reviews):
    assert quality.check_duplicate_rows(reviews).first()["observed"] == 2


def test_duplicate_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,), (None,), ("b",)], "k string")
    assert quality.check_duplicate_keys(df, ["k"]).first()["observed"] == 1


def test_required(reviews):
    got = {r.column_name: r.missing for r in quality.check_required(reviews, ["App", "Translated_Review", "Absent"]).collect()}
    assert got == {"App": 1, "Translated_Review": 1, "Absent": 8, None: 8}


def test_types(reviews):
    got = {r.column_name: r.observed for r in quality.check_types(
        reviews, {"Sentiment_Polarity": "double", "Sentiment_Subjectivity": "double"}).collect()}
    assert got == {"Sentiment_Polarity": 4, "Sentiment_Subjectivity": 2}


def test_nulls_and_normalized(spark):
    df = spark.createDataFrame([("ART", 1.0), ("art", None), (None, float("nan"))], "category string, rating double")
    nulls = {r.column_name: (r.nulls, r.null_fraction) for r in quality.check_nulls(df).collect()}
    assert nulls == {"category": (1, 1 / 3), "rating": (1, 1 / 3)}
    norm = {r.check_name: r.observed for r in quality.check_normalized(df, ["category"]).collect()}
    assert norm == {"values": 1, "column_names": 0}


def rule(rid, check, col=None, threshold=None, severity="report", table="t", expected=None):
    return Rule(rid, "bronze", table, check, col, expected, threshold, severity)


def test_gate_report_and_stop(spark, reviews):
    rules = [
        rule(1, "row_count_min", threshold=1.0, severity="stop"),
        rule(2, "column_present", "App", severity="stop"),
        rule(3, "column_present", "app"),
        rule(4, "duplicate_rows", threshold=0.0),
        rule(5, "castable", "Sentiment_Polarity", 0.0, expected="double"),
        rule(6, "null_fraction", "App", 0.2),
        rule(7, "required", "Missing", 0.0),
        rule(8, "normalized", "Sentiment", 0.0),
        rule(9, "duplicate_keys", "App", 0.0),
    ]
    report = {r.rule_id: (r.observed, r.passed) for r in
              quality_gate(spark, rules, {"t": reviews}, on_fail="raise").collect()}
    assert report == {1: (8, True), 2: (1, True), 3: (0, False), 4: (2, False), 5: (4, False),
                      6: (1, True), 7: (None, False), 8: (7, False), 9: (1, False)}
    with pytest.raises(QualityGateError) as err:
        quality_gate(spark, [rule(10, "column_present", "nope", severity="stop")], {"t": reviews})
    assert err.value.report == [(10, 0, False)]


def test_same_row_count(spark, reviews):
    r = Rule(1, "silver", "t", "same_row_count", None, None, None, "stop")
    ok = quality_gate(spark, [r], {"t": reviews}, previous={"t": reviews}).first()
    assert (ok.observed, ok.passed) == (8, True)
    with pytest.raises(QualityGateError):
        quality_gate(spark, [r], {"t": reviews.limit(3)}, previous={"t": reviews})


def test_duplicate_rows_are_found_without_moving_their_texts(spark):
    from tierflow.operators.quality import check_duplicate_rows

    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("a", None)], "long_text string, other string")
    found = check_duplicate_rows(df)
    assert found.first()["observed"] == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(long_text" not in plan
