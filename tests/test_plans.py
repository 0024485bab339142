"""Physical plans: built-in expressions only, no shuffle in silver, pruned and pushed scans."""

from __future__ import annotations

import pytest

from tierflow.plans import gold
from tierflow.plans.silver import silver_apps, silver_reviews
from tierflow.session import fresh_dir
from tierflow.sources import exports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_silver_jobs_are_single_map_stages(spark, data_dir):
    for df in (silver_apps(exports.listings(spark, data_dir)), silver_reviews(exports.reviews(spark, data_dir))):
        p = plan(df)
        assert "Exchange" not in p
        assert not any(n in p for n in PYTHON_NODES)
        assert "WholeStageCodegen" in p or "*(" in p


def test_silver_review_filter_reaches_the_scan(spark, data_dir):
    p = plan(silver_reviews(exports.reviews(spark, data_dir)))
    assert "PushedFilters: [IsNotNull(Translated_Review), Not(EqualTo(Translated_Review,nan))" in p


def test_gold_reads_only_needed_columns_of_stored_silver(spark, data_dir):
    path = fresh_dir(spark, "t-plan-silver")
    silver_reviews(exports.reviews(spark, data_dir)).write.parquet(path)
    stored = spark.read.parquet(path)
    apps = silver_apps(exports.listings(spark, data_dir))
    p = plan(gold.app_sentiment(apps, stored))
    scan = [line for line in p.splitlines() if path.split("/")[-1] in line][0]
    assert "translated_review" not in scan
    assert not any(n in p for n in PYTHON_NODES)


def test_category_rating_aggregates_before_the_shuffle(spark, data_dir):
    p = plan(gold.category_rating(silver_apps(exports.listings(spark, data_dir))))
    assert "partial_" in p
