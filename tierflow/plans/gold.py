"""Gold layer: the category rating ranking and the per-app sentiment means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.means import combined_mean_parts, exact_mean_parts, exact_mean_result, exact_rounded_mean
from tierflow.operators.joins import skew_aware_join

def category_rating_order() -> list:
    """Rank order of the category table: mean descending (NaN first, NULL last), then category."""
    return [F.desc_nulls_last("avg_rating"), F.asc("category")]


def category_rating(apps: DataFrame) -> DataFrame:
    """Mean rating per category, best first.

    Every listing row counts, so an app listed m times counts m times. The mean is exact and
    rounded to two decimals half away from zero; NULL when a category has no rating, NaN when
    a rating is NaN. A NULL category is its own row. Sorted by mean descending (NaN first,
    NULL last), ties by category.
    """
    means = exact_rounded_mean(apps.select("category", "rating"), ["category"], {"avg_rating": "rating"})
    return means.orderBy(*category_rating_order())


def app_sentiment(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rounded polarity and subjectivity per listed app that has silver reviews.

    Reviews are aggregated per app first (map-side partial aggregation absorbs a very popular
    app), then kept only for apps present in the listings (a semi join, so repeated listings
    neither multiply rows nor change the means). Means are exact, rounded to two decimals.
    """
    per_app = exact_rounded_mean(
        reviews.select("app", "sentiment_polarity", "sentiment_subjectivity").where(F.col("app").isNotNull()),
        ["app"],
        {"avg_sentiment_polarity": "sentiment_polarity",
         "avg_sentiment_subjectivity": "sentiment_subjectivity"},
    )
    listed = apps.select("app").where(F.col("app").isNotNull())
    return per_app.join(listed, "app", "left_semi")


def app_sentiment_float_mean(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per-app means as a plain inner join and floating-point mean, then rounding.

    Each review row repeats once per listing of its app. The join splits very popular apps
    off to a broadcast join so that no task receives a third of all reviews.
    """
    joined = skew_aware_join(
        reviews,  # whole rows, as their content spreads a popular app evenly
        apps.select("app"),
        "app",
    )
    return joined.groupBy("app").agg(
        (F.round(F.avg("sentiment_polarity"), 2) + F.lit(0.0)).alias("avg_sentiment_polarity"),
        (F.round(F.avg("sentiment_subjectivity"), 2) + F.lit(0.0)).alias("avg_sentiment_subjectivity"),
    )


SENTIMENT_MEASURES = {
    "avg_sentiment_polarity": "sentiment_polarity",
    "avg_sentiment_subjectivity": "sentiment_subjectivity",
}


def category_sentiment(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rounded review polarity and subjectivity per listing category.

    A category's reviews are the silver reviews of the apps listed in it: an app listed under
    two categories counts in both, an app listed twice under one category counts once there.
    Reviews are first reduced to integer sums per app (partial aggregation absorbs a very
    popular app), joined to the distinct (app, category) pairs, and summed per category, so
    no row-level join happens. ``reviews`` counts the category's review rows. Means are exact,
    rounded to two decimals half away from zero.
    """
    parts = [p for out, col in SENTIMENT_MEASURES.items() for p in exact_mean_parts(col, out)]
    per_app = (reviews.where(F.col("app").isNotNull()).groupBy("app")
               .agg(F.count(F.lit(1)).alias("reviews"), *parts))
    # Each app's distinct categories, grouped by app so both join sides share one partitioning;
    # a set holds at most one entry per category value.
    categories = (apps.where(F.col("app").isNotNull()).groupBy("app")
                  .agg(F.collect_set(F.struct("category")).alias("__categories")))
    merged = [p for out in SENTIMENT_MEASURES for p in combined_mean_parts(out)]
    per_category = (per_app.join(categories, "app")
                    .select("*", F.inline("__categories"))
                    .groupBy("category")
                    .agg(F.sum("reviews").cast("bigint").alias("reviews"), *merged))
    return per_category.select("category", "reviews",
                               *[exact_mean_result(o).alias(o) for o in SENTIMENT_MEASURES])


def current_listings(apps_with_row: DataFrame, row_col: str = "listing_row") -> DataFrame:
    """The current listing row of every listed app, with the number of rows listing it.

    Exports repeat apps with stale copies (fewer reviews, an older update date) anywhere in
    file order. The current row has the most reviews, then the latest ``last_updated``, then
    the highest export row number; NULL ranks below any value. It is chosen with ``max`` over
    a struct led by those keys -- an ordinary aggregate, so a much-repeated app costs one
    partial row per task rather than a whole group in one task.
    """
    rest = [c for c in apps_with_row.columns if c not in ("app", "reviews", "last_updated", row_col)]
    ranked = F.struct(F.col("reviews"), F.col("last_updated"), F.col(row_col), *[F.col(c) for c in rest])
    best = (apps_with_row.where(F.col("app").isNotNull()).groupBy("app")
            .agg(F.max(ranked).alias("__best"), F.count(F.lit(1)).alias("listings")))
    cols = [c for c in apps_with_row.columns if c != row_col]
    return best.select(*[F.col("app") if c == "app" else F.col("__best")[c].alias(c) for c in cols],
                       F.col("listings").cast("bigint"))


def rating_by_install_bracket(apps: DataFrame) -> DataFrame:
    """Listing rows and exact mean rating per install bracket (``aproximate_installs``)."""
    parts = exact_mean_parts("rating", "avg_rating")
    agg = apps.groupBy("aproximate_installs").agg(F.count(F.lit(1)).cast("bigint").alias("listings"), *parts)
    return agg.select("aproximate_installs", "listings", exact_mean_result("avg_rating").alias("avg_rating"))


def paid_price_by_category(apps: DataFrame) -> DataFrame:
    """Per category: listing rows, rows of paid apps (``type`` exactly ``Paid``), and the exact
    mean price of the paid rows that have a price, rounded to two decimals half away from zero."""
    paid = F.col("type") == F.lit("Paid")
    parts = exact_mean_parts(F.when(paid, F.col("price")), "avg_paid_price")
    agg = apps.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_if(F.coalesce(paid, F.lit(False))).cast("bigint").alias("paid_listings"),
        *parts)
    return agg.select("category", "listings", "paid_listings",
                      exact_mean_result("avg_paid_price").alias("avg_paid_price"))
