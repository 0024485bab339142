"""Properties: typing keeps every row, rounding follows decimal arithmetic, and reports do not
depend on how the input is partitioned."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierflow.functions.numbers import round_text_half_away
from tierflow.plans import gold
from tierflow.plans.silver import silver_apps, silver_reviews
from tierflow.sources import exports

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cells = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["4.1", " 5.0 ", "19M", "$1,299.00", "nan", "NaN",
                                                                     "10,000+", "January 7, 2018", "Jan 7, 2018"]))


@SETTINGS
@given(st.lists(st.tuples(cells, cells, cells, cells, cells), min_size=0, max_size=30))
def test_silver_apps_keeps_every_row(spark, rows):
    df = spark.createDataFrame(rows, "app string, rating string, price string, installs string, last_updated string")
    out = silver_apps(df)
    assert out.count() == len(rows)
    assert [r.app for r in out.collect()] == [r[0] for r in rows]


decimals = st.decimals(min_value=Decimal("-5"), max_value=Decimal("5"), places=6, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(decimals, min_size=1, max_size=40))
def test_text_rounding_matches_decimal_half_up(spark, values):
    texts = [format(v, "f") for v in values]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(round_text_half_away(F.col("t"), 1)).collect()]
    want = [float(Decimal(t).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) + 0.0 for t in texts]
    assert got == want


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/odd"
    apps_raw, reviews_raw = exports.listings(spark, data_dir), exports.reviews(spark, data_dir)
    results = []
    for n in (1, 7):
        apps = silver_apps(apps_raw.repartition(n))
        reviews = silver_reviews(reviews_raw.repartition(n))
        results.append((sorted(map(str, gold.category_rating(apps).collect())),
                        sorted(map(str, gold.app_sentiment(apps, reviews).collect()))))
    assert results[0] == results[1]


keys = st.one_of(st.none(), st.sampled_from(["hot", "a", "b", "c", "A", "hot "]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(keys, min_size=0, max_size=60), st.lists(keys, min_size=0, max_size=8), st.booleans())
def test_skew_aware_join_pairs_every_match(spark, big_keys, small_keys, salted):
    from collections import Counter

    from tierflow.operators.joins import skew_aware_join

    big = spark.createDataFrame([(k, i) for i, k in enumerate(big_keys + ["hot"] * 30)], "k string, n int")
    small = spark.createDataFrame([(k, j) for j, k in enumerate(small_keys)], "k string, s int")
    got = skew_aware_join(big, small, "k", share=0.2, salts=3, broadcast_bytes=0 if salted else 1 << 20)
    want = Counter((k, i, j) for i, k in enumerate(big_keys + ["hot"] * 30)
                   for j, k2 in enumerate(small_keys) if k is not None and k == k2)
    assert Counter(tuple(r) for r in got.select("k", "n", "s").collect()) == want


number_texts = st.one_of(
    st.text(alphabet="0123456789.+-eE nNaIiFfTtYy", max_size=10),
    st.sampled_from(["nan", "NaN", "-inf", "Infinity", " 0.55 ", "-0.25", "1e-40", "1e40", "0.44999999999999996"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_texts, min_size=1, max_size=60))
def test_number_grammar_agrees_with_duckdb(spark, texts):
    import duckdb

    from tierflow.functions.numbers import text_to_double

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(text_to_double("t"), round_text_half_away(F.col("t"), 1)).collect()]
    dec = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    special = "[+-]?inf(inity)?|nan"
    con = duckdb.connect()
    con.execute("CREATE TABLE x (i INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?, ?)", list(enumerate(texts)))
    want = con.execute(f"""
      SELECT
        CASE WHEN regexp_full_match(trim(t), '{dec}') THEN TRY_CAST(trim(t) AS DOUBLE)
             WHEN regexp_full_match(lower(trim(t)), '{special}') THEN TRY_CAST(lower(trim(t)) AS DOUBLE) END,
        CASE WHEN regexp_full_match(trim(t), '{dec}')
               THEN coalesce(CAST(round(TRY_CAST(trim(t) AS DECIMAL(38, 18)), 1) AS DOUBLE),
                             round(TRY_CAST(trim(t) AS DOUBLE), 1)) + 0.0
             WHEN regexp_full_match(lower(trim(t)), '{special}') THEN TRY_CAST(lower(trim(t)) AS DOUBLE) END
      FROM x ORDER BY i""").fetchall()
    norm = [tuple("NaN" if isinstance(v, float) and v != v else v for v in row) for row in got]
    norm_want = [tuple("NaN" if isinstance(v, float) and v != v else v for v in row) for row in want]
    assert norm == norm_want, [(t, a, b) for t, a, b in zip(texts, norm, norm_want) if a != b]


def test_long_dates_agree_with_duckdb(spark):
    import random

    import duckdb

    from tierflow.functions.dates import MONTH_NAMES, long_date_to_date

    rng = random.Random(3)
    texts = []
    for _ in range(800):
        month = rng.choice(MONTH_NAMES + ("Jan", "Sept", "january"))
        day = rng.choice([str(rng.randint(0, 39)), f"{rng.randint(0, 39):02d}"])
        year = rng.choice([str(rng.randint(2010, 2020)), f"{rng.randint(0, 9999):04d}", str(rng.randint(0, 999))])
        texts.append(f"{month} {day}, {year}")
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(long_date_to_date("t")).collect()]
    con = duckdb.connect()
    con.execute("CREATE TABLE x (i INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?, ?)", list(enumerate(texts)))
    pattern = "(" + "|".join(MONTH_NAMES) + ") [0-9]{1,2}, [0-9]{4}"
    want = [r[0] for r in con.execute(
        f"SELECT CASE WHEN regexp_full_match(t, '{pattern}') THEN CAST(TRY_STRPTIME(t, '%B %d, %Y') AS DATE) END "
        "FROM x ORDER BY i").fetchall()]
    assert got == want
