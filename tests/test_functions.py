"""Column functions: number grammar, exact rounding, dates, labels, exact means."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tierflow.functions.dates import long_date_to_date
from tierflow.functions.labels import polarity_type, subjectivity_level
from tierflow.functions.means import exact_rounded_mean
from tierflow.functions.numbers import (
    is_finite_number_text,
    round_text_half_away,
    text_to_double,
    text_to_int,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_number_grammar(spark):
    texts = ["4.1", " 5.0 ", ".5", "5.", "-1e-2", "+3E2", "nan", "NaN", "-Inf", "infinity",
             "1d", "0x1p3", "19M", "", "N/A", "#VALUE!", "1,2", None, "4.1\n"]
    got = one_column(spark, texts, text_to_double)
    want = [4.1, 5.0, 0.5, 5.0, -0.01, 300.0, "nan", "nan", -math.inf, math.inf,
            None, None, None, None, None, None, None, None, None]
    for g, w in zip(got, want):
        if w == "nan":
            assert math.isnan(g)
        else:
            assert g == w


def test_finite_text(spark):
    texts = ["0.5", "nan", "NaN", "inf", "1e999", "oops", "", None, "1.2"]
    assert one_column(spark, texts, is_finite_number_text) == [True, False, False, False, False, False, False,
                                                                 False, True]


def test_whole_numbers_within_32_bits(spark):
    texts = ["159", " 12 ", "+5", "-3", "3.0", "3.0M", "2147483647", "2147483648", None]
    assert one_column(spark, texts, text_to_int) == [159, 12, 5, -3, None, None, 2147483647, None, None]


def test_rounding_is_on_the_written_decimal(spark):
    texts = ["0.55", "-0.25", "0.04", "-0.04", "0.44999999999999996", "0.15000000000000002", "0.05",
             "1.04", "1e-1", "NaN", "oops"]
    got = one_column(spark, texts, lambda c: round_text_half_away(c, 1))
    want = [0.6, -0.3, 0.0, 0.0, 0.4, 0.2, 0.1, 1.0, 0.1, "nan", None]
    for g, w in zip(got, want):
        if w == "nan":
            assert math.isnan(g)
        else:
            assert g == w
            if g == 0.0:
                assert math.copysign(1.0, g) == 1.0


def test_long_dates(spark):
    texts = ["January 7, 2018", "March 03, 2015", "February 29, 2016", "February 30, 2018", "Jan 7, 2018",
             " May 2, 2018", "1.0.19", "January 7, 18", None]
    got = [None if d is None else d.isoformat() for d in one_column(spark, texts, long_date_to_date)]
    assert got == ["2018-01-07", "2015-03-03", "2016-02-29", None, None, None, None, None, None]


def test_labels(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 0.0, 0.1, 0.5, 0.6, 1.0, 1.2, float("nan"), None]], "x double")
    got = [(r[0], r[1]) for r in df.select(polarity_type("x"), subjectivity_level("x")).collect()]
    assert [g[0] for g in got] == ["bad", "bad", "neutral", "neutral", "good", "good", "unknown", "unknown", "unknown"]
    assert [g[1] for g in got] == ["low", "low", "low", "medium", "medium", "high", "unknown", "unknown", "unknown"]


def half_away(x: Fraction) -> float:
    d = Decimal(x.numerator) / Decimal(x.denominator)
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_exact_mean_matches_rational_arithmetic(spark):
    rng = random.Random(7)
    rows = []
    for g in range(300):
        for _ in range(rng.randint(1, 9)):
            rows.append((g, rng.randint(-10, 10) / 10))
    # ties such as 0.125 and -0.125 must round away from zero
    rows += [(1000, 0.1), (1000, 0.1), (1000, 0.1), (1000, 0.2), (1001, -0.1), (1001, -0.1), (1001, -0.1), (1001, -0.2)]
    rows += [(1002, None), (1003, float("nan")), (1003, 0.5)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.m for r in exact_rounded_mean(df, ["g"], {"m": "x"}).collect()}
    by = {}
    for g, x in rows:
        by.setdefault(g, []).append(x)
    for g, xs in by.items():
        vals = [x for x in xs if x is not None]
        if not vals:
            assert got[g] is None
        elif any(math.isnan(v) for v in vals):
            assert math.isnan(got[g])
        else:
            exact = sum(Fraction(str(v)) for v in vals) / len(vals)
            assert got[g] == half_away(exact), (g, vals)
    assert got[1000] == 0.13 and got[1001] == -0.13


def test_means_are_exact_for_any_number_of_digits(spark):
    """Against rational arithmetic on the decimals that the doubles are written as."""
    draw = random.Random(3)
    rows = [(0, 4.1249999999), (1, 9e8), (1, 9e8 + 0.5), (2, 0.125), (3, -0.125)]
    for group in range(5, 300):
        for _ in range(draw.randint(1, 5)):
            digits = draw.randint(1, 17)
            value = float(f"{draw.choice(['', '-'])}{draw.randint(1, 10**digits)}e{-draw.randint(0, digits + 2)}")
            rows.append((group, value * draw.choice([1, 1, 1e9])))
    groups = {}
    for group, value in rows:
        groups.setdefault(group, []).append(Fraction(Decimal(repr(value))))
    found = dict(exact_rounded_mean(spark.createDataFrame(rows, "g int, x double"), ["g"], {"m": "x"}).collect())
    for group, values in groups.items():
        mean = sum(values) / len(values)
        cents = math.floor(abs(mean) * 100 + Fraction(1, 2))
        assert math.isclose(found[group], (-1 if mean < 0 else 1) * cents / 100, rel_tol=1e-15)


@pytest.mark.parametrize(("text", "value"), [
    ("0.04" + "9" * 22, 0.0), ("0.55", 0.6), ("-0.25", -0.3), ("5e-2", 0.1), ("-4.9999e-2", 0.0),
    ("1.25E1", 12.5), ("6.9e-18", 0.0), (".5", 0.5), ("5.", 5.0), ("99.95", 100.0), ("1e-99999999999", 0.0),
])
def test_only_the_first_dropped_digit_rounds(spark, text, value):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(round_text_half_away("t", 1)).first()[0] == value


def test_rounding_keeps_long_whole_numbers(spark):
    frame = spark.createDataFrame([("37E35",)], "t string")
    assert frame.select(round_text_half_away("t", 1)).first()[0] == 3.7e36
