"""Hand-written listings and reviews exports, from raw CSV to the gold reports.

The rows below are made up for the test; they cover quoting, duplicate keys, sentinels,
shifted fields, out-of-range and NaN scores, and apps without listings or reviews.
"""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest

from tierflow.plans import gold
from tierflow.plans.silver import UnconvertibleCellError, silver_apps, silver_reviews, strict_silver_apps
from tierflow.sources.csv import read_csv_lines, read_csv_records

APPS_CSV = ''',App,Category,Rating,Reviews,Size,Installs,Price,Last Updated,Extra Note
0,Sketchy,ART,4.1,159,19.0,"10,000+",0,"January 7, 2018",plain
1,Sketchy,ART,4.1,160,19.0,"10,000+",0,"January 7, 2018",duplicate key
2,"Ink, ""Pro""",ART,4.7,870,,"5,000,000+",$4.99,"August 1, 2018","two
lines"
3,Ledger,FINANCE,3.5,12,2.8,0,"$1,299.00","December 31, 2017",
4,Coins,Finance,,0,1.5,Free,0,"February 29, 2016",
5,Quiet,TOOLS,,0,0.4,"1,000,000,000+",0,"March 03, 2015",no reviews
'''

REVIEWS_CSV = '''App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity
Sketchy,Love it,Positive,0.55,0.75
Sketchy,Barely fine,Positive,0.04,0.34
Sketchy,Poor,Negative,-0.25,0.35
Sketchy,nan,nan,nan,nan
Sketchy,,Neutral,0.0,0.0
Ledger,"Solid, quick",Positive,0.54,0.74
Ledger,"Says ""hi"", then quits",Negative,-0.5,0.9
Ledger,Off scale,Positive,1.2,1.04
Coins,Odd score,Neutral,NaN,0.5
Ghost,No listing,Positive,1.0,1.0
'''


@pytest.fixture(scope="module")
def exports_dir(tmp_path_factory) -> Path:
    d = tmp_path_factory.mktemp("landing")
    (d / "apps").mkdir()
    (d / "reviews").mkdir()
    (d / "apps" / "apps.csv").write_text(APPS_CSV, encoding="utf-8")
    (d / "reviews" / "user_reviews.csv").write_text(REVIEWS_CSV, encoding="utf-8")
    return d


@pytest.fixture(scope="module")
def apps(spark, exports_dir):
    from tierflow.plans.bronze import bronze_apps

    return silver_apps(bronze_apps(read_csv_records(spark, str(exports_dir / "apps"), bigint_columns=("_c0",))))


@pytest.fixture(scope="module")
def reviews(spark, exports_dir):
    # The one-record-per-line reader, as the reviews export is read by default.
    return silver_reviews(read_csv_lines(spark, str(exports_dir / "reviews")))


def test_silver_apps_keeps_every_row_and_types_values(apps):
    assert apps.columns == ["app", "category", "rating", "reviews", "size", "installs", "price",
                            "extra_note", "aproximate_installs", "last_updated"]
    rows = [(r.app, r.category, r.price, r.aproximate_installs, r.last_updated) for r in apps.collect()]
    assert sorted(rows, key=str) == sorted([
        ("Sketchy", "art", 0.0, 10000, date(2018, 1, 7)),
        ("Sketchy", "art", 0.0, 10000, date(2018, 1, 7)),
        ('Ink, "Pro"', "art", 4.99, 5000000, date(2018, 8, 1)),
        ("Ledger", "finance", 1299.0, 0, date(2017, 12, 31)),
        ("Coins", "finance", 0.0, None, date(2016, 2, 29)),
        ("Quiet", "tools", 0.0, 1000000000, date(2015, 3, 3)),
    ], key=str)
    note = {r.app: r.extra_note for r in apps.collect()}
    assert note['Ink, "Pro"'] == "two\nlines"


def test_silver_reviews_cleans_rounds_and_labels(reviews):
    got = sorted(((r.app, r.sentiment_polarity, r.sentiment_subjectivity, r.sentiment_type, r.subjectivity_level)
                  for r in reviews.collect()), key=str)
    want = sorted([
        ("Sketchy", 0.6, 0.8, "good", "high"),
        ("Sketchy", 0.0, 0.3, "bad", "low"),
        ("Sketchy", -0.3, 0.4, "bad", "medium"),
        ("Ledger", 0.5, 0.7, "neutral", "medium"),
        ("Ledger", None, -0.5, "unknown", "low"),
        ("Ledger", 1.2, 1.0, "unknown", "high"),
        ("Coins", float("nan"), 0.5, "unknown", "medium"),
        ("Ghost", 1.0, 1.0, "good", "high"),
    ], key=str)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[2:] == w[2:]
        assert (g[1] is None and w[1] is None) or (math.isnan(g[1]) and math.isnan(w[1])) or g[1] == w[1]
    assert all(str(r.sentiment_polarity) != "-0.0" for r in reviews.collect())


def test_gold_category_rating_in_rank_order(apps):
    rows = [tuple(r) for r in gold.category_rating(apps).collect()]
    assert rows == [("art", 4.3), ("finance", 3.5), ("tools", None)]


def test_gold_app_sentiment(apps, reviews):
    got = {r.app: (r.avg_sentiment_polarity, r.avg_sentiment_subjectivity) for r in gold.app_sentiment(apps, reviews).collect()}
    assert set(got) == {"Sketchy", "Ledger", "Coins"}
    assert got["Sketchy"] == (0.1, 0.5)
    assert got["Ledger"] == (0.85, 0.4)
    assert math.isnan(got["Coins"][0]) and got["Coins"][1] == 0.5


def test_repeated_listing_leaves_sentiment_unchanged(apps, reviews):
    doubled = apps.unionByName(apps)
    a = sorted(map(str, gold.app_sentiment(apps, reviews).collect()))
    b = sorted(map(str, gold.app_sentiment(doubled, reviews).collect()))
    assert a == b


@pytest.mark.parametrize("column,text", [
    ("Size", "19M"), ("Reviews", "3.0"), ("Last Updated", "Jan 7, 2018"),
    ("Last Updated", "February 30, 2018"), ("Last Updated", "1.0.19"),
])
def test_strict_typing_rejects_what_lenient_typing_nulls(spark, column, text):
    base = {"": "0", "App": "A", "Category": "ART", "Rating": "4.1", "Reviews": "1", "Size": "1.0",
            "Installs": "10+", "Price": "0", "Last Updated": "January 7, 2018"}
    base[column] = text
    df = spark.createDataFrame([tuple(base.values())], [c.replace(" ", "_") or "_c0" for c in base])
    lenient = silver_apps(df).first()
    assert lenient[column.lower().replace(" ", "_")] is None
    with pytest.raises(UnconvertibleCellError, match=column.lower().replace(" ", "_")):
        strict_silver_apps(df)


def test_installs_beyond_32_bits_are_null(spark):
    df = spark.createDataFrame([("A", "5,000,000,000+"), ("B", "+"), ("C", " 10+")], ["app", "installs"])
    assert [r.aproximate_installs for r in silver_apps(df).orderBy("app").collect()] == [None, None, None]
