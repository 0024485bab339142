"""The end-to-end refresh with its gates, and the streaming jobs across restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tierflow.operators.quality import QualityGateError
from tierflow.plans import gold
from tierflow.plans.bronze import ingest_apps, ingest_reviews
from tierflow.plans.refresh import LayerPaths, refresh_layers, stored_row_counts
from tierflow.plans.silver import silver_apps, silver_reviews
from tierflow.session import fresh_dir
from tierflow.sources import versions
from tierflow.sources.csv import read_csv_records
from tierflow.sources.tables import stored_schema, table_scan
from tierflow.streaming import jobs as streams

# Made-up exports, with quoting, sentinels and a repeated row.
APPS = '''row_index,app,category,rating,reviews,size,installs,type,price,content_rating,genres,last_updated,current_ver,android_ver
0,Alpha,ART,4.1,10,1.0M,"1,000+",Free,0,Everyone,Art,"January 7, 2018",1.0,4.1 and up
1,"Beta, ""B""",Tools,3.9,5,Varies with device,10+,Paid,$1.99,Teen,Tools,"Jan 7, 2018",2.0,5.0 and up
2,Alpha,ART, 4.5 ,11,1.0M,"1,000+",Free,0,Everyone,Art,"March 3, 2019",1.1,4.1 and up
'''
REVIEWS_1 = '''App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity
Alpha,"Great, really",Positive,0.55,0.6
Alpha,"Great, really",Positive,0.55,0.6
Alpha,nan,nan,nan,nan
'''
REVIEWS_2 = '''App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity
"Beta, ""B""","line one
line two",Negative,-0.25,0.35
Ghost,Hi,Neutral,0.0,0.0
Alpha,Meh,Neutral,oops,0.1
'''
RULES = [
    (1, "bronze", "apps", "row_count_min", None, None, 1.0, "stop"),
    (2, "bronze", "user_reviews", "column_present", "Translated_Review", None, None, "stop"),
    (3, "silver", "apps", "same_row_count", None, None, None, "stop"),
    (4, "silver", "user_reviews", "required", "translated_review", None, 0.0, "stop"),
    (5, "silver", "apps", "duplicate_keys", "app", None, 0.0, "report"),
    (6, "gold", "app_polarity_subjectivity", "duplicate_keys", "app", None, 0.0, "stop"),
]
RULE_SCHEMA = ("rule_id bigint, layer string, table_name string, check_name string, column_name string, "
               "expected_type string, threshold double, severity string")


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> Path:
    d = tmp_path_factory.mktemp("refresh-landing")
    (d / "apps").mkdir()
    (d / "reviews").mkdir()
    (d / "apps" / "part-1.csv").write_text(APPS, encoding="utf-8")
    (d / "reviews" / "part-1.csv").write_text(REVIEWS_1, encoding="utf-8")
    (d / "reviews" / "part-2.csv").write_text(REVIEWS_2, encoding="utf-8")
    return d


def snapshot(spark, root):
    at = LayerPaths(root)
    out = {}
    for layer, table in (("bronze", "apps"), ("bronze", "user_reviews"), ("silver", "apps"),
                         ("silver", "user_reviews"), ("gold", "category_rating"), ("gold", "app_polarity_subjectivity")):
        out[(layer, table)] = sorted(map(str, table_scan(spark, at.path(layer, table)).collect()))
    return out


def test_refresh_runs_all_layers_and_reruns_identically(spark, landing):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    root = fresh_dir(spark, "t-refresh")
    reports = refresh_layers(spark, str(landing / "apps"), str(landing / "reviews"), rules, root)
    assert {r.rule_id: r.passed for r in reports["silver"].collect()} == {3: True, 4: True, 5: False}
    first = snapshot(spark, root)
    counts = {(r.layer, r.table_name): r.row_count for r in stored_row_counts(spark, root).collect()}
    assert counts == {("bronze", "apps"): 3, ("bronze", "user_reviews"): 6, ("silver", "apps"): 3,
                      ("silver", "user_reviews"): 5, ("gold", "category_rating"): 2,
                      ("gold", "app_polarity_subjectivity"): 2}
    refresh_layers(spark, str(landing / "apps"), str(landing / "reviews"), rules, root)
    assert snapshot(spark, root) == first


def test_failed_stop_rule_halts_before_next_layer(spark, landing):
    bad = RULES + [(7, "silver", "user_reviews", "row_count_min", None, None, 1000.0, "stop")]
    rules = spark.createDataFrame(bad, RULE_SCHEMA)
    root = fresh_dir(spark, "t-refresh-stop")
    with pytest.raises(QualityGateError):
        refresh_layers(spark, str(landing / "apps"), str(landing / "reviews"), rules, root)
    at = LayerPaths(root)
    assert stored_schema(spark, at.path("silver", "user_reviews")) is not None
    assert stored_schema(spark, at.path("gold", "category_rating")) is None
    assert {r.layer for r in stored_row_counts(spark, root).collect()} == {"bronze", "silver"}
    report = table_scan(spark, at.path("reports", "gates")).collect()
    assert {r.rule_id for r in report} == {1, 2, 3, 4, 5, 7}
    assert [r.rule_id for r in report if r.stopped_run] == [7]


def test_landing_files_are_read_by_their_own_header(spark, tmp_path):
    # Made-up exports: an old one, and a later one with columns turned round and one added.
    (tmp_path / "old one.csv").write_text('row_index,app,last_updated\n1,"A, b",\n', encoding="utf-8")
    (tmp_path / "new.csv").write_text('note,last updated,app,row_index\n"two\nlines",May,C,2\n', encoding="utf-8")
    got = ingest_apps(spark, str(tmp_path), fresh_dir(spark, "t-layouts"))
    rows = {r.row_index: (r.app, r.last_updated, r.note) for r in got.collect()}
    assert rows == {1: ("A, b", None, None), 2: ("C", "May", "two\nlines")}


def _copy(src: Path, dst: Path):
    dst.parent.mkdir(parents=True, exist_ok=True)
    dst.write_text(src.read_text(encoding="utf-8"), encoding="utf-8")


def test_bronze_stream_appends_each_file_once_across_restarts(spark, landing, tmp_path):
    inbox = tmp_path / "inbox"
    _copy(landing / "reviews" / "part-1.csv", inbox / "a.csv")
    table, ckpt = fresh_dir(spark, "t-sb"), fresh_dir(spark, "t-sb-ckpt")
    streams.stream_bronze_reviews(spark, str(inbox), table, ckpt)
    streams.stream_bronze_reviews(spark, str(inbox), table, ckpt)  # restart with nothing new
    _copy(landing / "reviews" / "part-2.csv", inbox / "b.csv")
    streams.stream_bronze_reviews(spark, str(inbox), table, ckpt, max_files_per_trigger=1)
    want = read_csv_records(spark, str(landing / "reviews"))
    assert sorted(map(str, table_scan(spark, table).collect())) == sorted(map(str, want.collect()))


def test_bronze_stream_starts_on_an_empty_folder_and_refuses_broken_records(spark, landing, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table, ckpt = fresh_dir(spark, "t-se"), fresh_dir(spark, "t-se-ckpt")
    streams.stream_bronze_reviews(spark, str(inbox), table, ckpt)
    _copy(landing / "reviews" / "part-1.csv", inbox / "a.csv")
    streams.stream_bronze_reviews(spark, str(inbox), table, ckpt)
    assert table_scan(spark, table).count() == 3
    (inbox / "b.csv").write_text(REVIEWS_1 + "Alpha,cut short\n", encoding="utf-8")  # made-up broken record
    with pytest.raises(StreamingQueryException):
        streams.stream_bronze_reviews(spark, str(inbox), table, ckpt)
    assert table_scan(spark, table).count() == 3


def test_stream_refuses_a_table_that_batch_jobs_wrote(spark, landing):
    table = fresh_dir(spark, "t-mixed")
    ingest_reviews(spark, str(landing / "reviews"), table)
    with pytest.raises(ValueError, match="batch job"):
        streams.stream_bronze_reviews(spark, str(landing / "reviews"), table, fresh_dir(spark, "t-mixed-ckpt"))
    assert table_scan(spark, table).count() == 6


def test_aggregate_streams_equal_batch_reports(spark, landing, tmp_path):
    bronze_reviews = read_csv_records(spark, str(landing / "reviews"))
    bronze_apps = read_csv_records(spark, str(landing / "apps"), bigint_columns=("row_index",))
    rev_dir, app_dir = fresh_dir(spark, "t-rev"), fresh_dir(spark, "t-app")
    first_reviews = F.coalesce(F.col("App") == "Alpha", F.lit(False))
    first_apps = F.col("row_index") < 1
    bronze_reviews.where(first_reviews).write.parquet(rev_dir)
    bronze_apps.where(first_apps).write.parquet(app_dir)
    apps = silver_apps(bronze_apps)
    out_s, ck_s = fresh_dir(spark, "t-s"), fresh_dir(spark, "t-s-ck")
    out_c, ck_c = fresh_dir(spark, "t-c"), fresh_dir(spark, "t-c-ck")
    out_v, ck_v = fresh_dir(spark, "t-v"), fresh_dir(spark, "t-v-ck")
    streams.stream_app_sentiment(spark, rev_dir, apps, out_s, ck_s)
    streams.stream_category_rating(spark, app_dir, out_c, ck_c)
    streams.stream_silver_reviews(spark, rev_dir, out_v, ck_v)
    bronze_reviews.where(~first_reviews).write.mode("append").parquet(rev_dir)
    bronze_apps.where(~first_apps).write.mode("append").parquet(app_dir)
    streams.stream_app_sentiment(spark, rev_dir, apps, out_s, ck_s)
    streams.stream_category_rating(spark, app_dir, out_c, ck_c)
    streams.stream_silver_reviews(spark, rev_dir, out_v, ck_v)
    reviews = silver_reviews(bronze_reviews)
    assert sorted(map(str, table_scan(spark, out_s).collect())) == sorted(map(str, gold.app_sentiment(apps, reviews).collect()))
    assert sorted(map(str, table_scan(spark, out_c).collect())) == sorted(map(str, gold.category_rating(apps).collect()))
    assert sorted(map(str, table_scan(spark, out_v).collect())) == sorted(map(str, reviews.collect()))


def test_replacing_one_key_rewrites_one_part(spark):
    path = fresh_dir(spark, "replace-rows")
    rows = spark.range(500).select(F.concat(F.lit("app "), "id").alias("app"), F.lit(1.5).alias("mean"))
    streams.replace_rows(rows, path, "app", afresh=True)
    before = versions.version(spark, path)
    changed = spark.createDataFrame([("app 7", 2.5)], "app string, mean double")
    for _ in range(2):  # a batch may come again after a restart
        streams.replace_rows(changed, path, "app")
    after = versions.version(spark, path)
    assert len(before.parts) == len(after.parts) == 16
    assert len(set(before.parts.values()) - set(after.parts.values())) == 1
    found = {r["app"]: r["mean"] for r in table_scan(spark, path).collect()}
    assert table_scan(spark, path).count() == 500 and found == {f"app {i}": 2.5 if i == 7 else 1.5 for i in range(500)}
    streams.replace_rows(spark.createDataFrame([("new", None)], "app string, mean double"), path, "app")
    assert table_scan(spark, path).count() == 501
    streams.replace_rows(changed.where("false"), path, "app", afresh=True)
    assert table_scan(spark, path).count() == 0


def test_rows_are_not_replaced_in_tables_without_parts(spark):
    path = f"{fresh_dir(spark, 'replace-plain')}/table"
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError, match="new checkpoint"):
        streams.replace_rows(spark.range(1), path, "id")
