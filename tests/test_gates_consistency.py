"""Gate reports on the real rule set agree with the standalone checks they share a meaning with."""

from __future__ import annotations

import pytest

from tierflow.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def by_rule(df):
    return {r.rule_id: (r.observed, r.passed) for r in df.collect()}


def test_bronze_gate(spark, data_dir):
    gate = by_rule(reports.run_bronze_quality_gate(spark, data_dir))
    assert set(gate) == set(range(101, 118))
    assert gate[113][0] == reports.run_duplicate_app_keys(spark, data_dir).count()
    assert gate[114][0] == reports.run_duplicate_review_rows(spark, data_dir).first().observed
    castable = {r.column_name: r.observed for r in reports.run_review_castable_types(spark, data_dir).collect()}
    assert gate[115][0] == castable["Sentiment_Polarity"]
    listing = {r.column_name: r.observed for r in reports.run_listing_castable_types(spark, data_dir).collect()}
    assert gate[116][0] == listing["rating"] and gate[117][0] == listing["size"]
    named = {r.rule_id: r.column_name for r in
             reports.exports.rules(spark, data_dir).where("check_name = 'column_present'").collect()}
    for rule_id, column in named.items():
        # A rule naming no column can match no column.
        assert gate[rule_id] == ((1, True) if column is not None else (0, False))


def test_silver_gate(spark, data_dir):
    gate = by_rule(reports.run_silver_quality_gate(spark, data_dir))
    assert set(gate) == set(range(118, 128))
    counts = {(r.layer, r.table_name): r.row_count for r in reports.run_row_count_check(spark, data_dir).collect()}
    assert gate[118] == (counts[("silver", "apps")], True)
    assert gate[119] == (counts[("silver", "user_reviews")], True)
    assert gate[120] == (0, True)
    nulls = {r.column_name: r.nulls for r in reports.run_silver_apps_null_profile(spark, data_dir).collect()}
    assert gate[122][0] == nulls["rating"] and gate[123][0] == nulls["last_updated"]
    assert gate[125] == (0, True)
    dup_silver_apps = reports._silver_apps(spark, data_dir).groupBy("app").count().where("app IS NOT NULL AND count > 1").count()
    assert gate[126][0] == dup_silver_apps


def test_gold_gate(spark, data_dir):
    gate = by_rule(reports.run_gold_quality_gate(spark, data_dir))
    assert gate[128] == (reports.run_gold_category_rating(spark, data_dir).count(), True)
    assert gate[129] == (reports.run_gold_app_sentiment(spark, data_dir).count(), True)
    assert gate[130] == (0, True)
