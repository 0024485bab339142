"""Queries without one fixed answer, checked against brute force on the real tables:
estimates within their stated bounds, previews drawn from the input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_reference_sql import duck
from tierflow.plans import reports
from tierflow.plans.reference_sql import reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_apps_within_bound(spark, data_dir):
    got = {r.category: r.distinct_apps for r in reports.run_approx_distinct_apps_per_category(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(reference_sql("distinct_apps_per_category")).fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(2, 0.05 * n), (k, got[k], n)


def test_rating_quartiles_within_rank_bound(spark, data_dir):
    silver = reports._silver_apps(spark, data_dir)
    ratings = defaultdict(list)
    for r in silver.where(F.col("rating").isNotNull() & ~F.isnan("rating")).select("category", "rating").collect():
        ratings[r.category].append(r.rating)
    got = {r.category: r for r in reports.run_approx_rating_quantiles_per_category(spark, data_dir).collect()}
    assert got.keys() == ratings.keys()
    for k, vals in ratings.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.25, got[k].p25), (0.5, got[k].p50), (0.75, got[k].p75)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (k, v)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= math.ceil(0.01 * n), (k, q, v)


def test_review_preview_is_drawn_from_the_input(spark, data_dir):
    got = Counter(tuple(r) for r in reports.run_review_preview(spark, data_dir).collect())
    assert sum(got.values()) == 50
    full = Counter(tuple(r) for r in reports.exports.reviews(spark, data_dir).collect())
    assert all(full[row] >= n for row, n in got.items())


def test_review_length_profile_within_rank_bound(spark, data_dir):
    silver = reports._silver_reviews(spark, data_dir)
    lengths = defaultdict(list)
    for r in silver.select("sentiment", F.char_length("translated_review").alias("n")).collect():
        lengths[r.sentiment].append(r.n)
    got = {r.sentiment: r for r in reports.run_review_length_profile(spark, data_dir).collect()}
    assert got.keys() == lengths.keys()
    for label, vals in lengths.items():
        vals.sort()
        n = len(vals)
        assert got[label].reviews == n and got[label].longest == vals[-1]
        for q, v in ((0.5, got[label].p50), (0.9, got[label].p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= math.ceil(0.01 * n)
