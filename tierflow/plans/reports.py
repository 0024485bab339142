"""Report and audit queries over the export tables of a data folder.

Each ``run_*`` function takes a session and the folder holding ``app_listings``,
``app_reviews`` and ``quality_rules`` and returns a DataFrame. Silver and gold inputs are
derived on the fly with the layer functions, so a report reads only the exports it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tierflow.functions.dates import long_date_to_date
from tierflow.functions.numbers import digits_to_int, strip_chars
from tierflow.operators import profiling, quality, sketches
from tierflow.operators.classifier import labelled_reviews, train_sentiment_model
from tierflow.operators.cleaning import lowercase_names, sentinel_to_null
from tierflow.operators.conform import conform_schema
from tierflow.operators.joins import skew_aware_join
from tierflow.operators.partitioning import spread
from tierflow.plans import gold, jobs
from tierflow.plans.silver import (
    LISTING_INDEX_COLUMNS,
    REVIEW_REQUIRED,
    REVIEW_SENTINEL,
    SILVER_REVIEWS_COLUMNS,
    listing_conversions,
    silver_apps,
    silver_reviews,
)
from tierflow.session import fresh_dir
from tierflow.sources import exports
from tierflow.sources.tables import publish_table

RAW_REVIEW_COLUMNS = ("App", "Translated_Review", "Sentiment", "Sentiment_Polarity", "Sentiment_Subjectivity")
REVIEW_CONTRACT = StructType([
    StructField("App", StringType()),
    StructField("Translated_Review", StringType()),
    StructField("Sentiment", StringType()),
    StructField("Sentiment_Polarity", DoubleType()),
    StructField("Sentiment_Subjectivity", DoubleType()),
])
# Listing columns whose raw text silver types, in the order reports list them.
TYPED_LISTING_COLUMNS = ("rating", "size", "reviews", "price", "last_updated")


def _silver_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_apps(exports.listings(spark, data_dir))


def _silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_reviews(exports.reviews(spark, data_dir))


# --- layer tables ---------------------------------------------------------------------------


def run_silver_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver apps from the listings export, stored (strict schema) and read back."""
    return jobs.store_silver_apps(spark, exports.listings(spark, data_dir), fresh_dir(spark, "silver-apps"))


def run_silver_apps_strict_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver apps where any unconvertible typed cell fails the job before writing."""
    return jobs.store_silver_apps(spark, exports.listings(spark, data_dir),
                                  fresh_dir(spark, "silver-apps-strict"), strict_typing=True)


def run_silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver user_reviews from the reviews export, stored and read back."""
    return jobs.store_silver_reviews(spark, exports.reviews(spark, data_dir), fresh_dir(spark, "silver-reviews"))


def run_gold_category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold category_rating, stored in rank order and read back in that order."""
    return jobs.store_category_rating(spark, _silver_apps(spark, data_dir), fresh_dir(spark, "gold-category"))


def run_gold_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold app_polarity_subjectivity, stored and read back."""
    return jobs.store_app_sentiment(spark, _silver_apps(spark, data_dir), _silver_reviews(spark, data_dir),
                                    fresh_dir(spark, "gold-sentiment"))


def run_gold_app_sentiment_float_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-app means as an inner join over repeated listings and a floating-point mean."""
    return gold.app_sentiment_float_mean(_silver_apps(spark, data_dir), _silver_reviews(spark, data_dir))


def run_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review polarity and subjectivity per listing category."""
    return gold.category_sentiment(_silver_apps(spark, data_dir), _silver_reviews(spark, data_dir))


def run_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current listing row of every listed app, stale copies resolved."""
    raw = exports.listings(spark, data_dir)
    return gold.current_listings(silver_apps(raw.withColumn("listing_row", F.col("row_index"))))


def run_rating_by_install_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows and mean rating per install bracket."""
    return gold.rating_by_install_bracket(_silver_apps(spark, data_dir))


def run_paid_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows, paid rows and mean paid price per category."""
    return gold.paid_price_by_category(_silver_apps(spark, data_dir))


def run_review_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver review text lengths per supplied label: rows, approximate median and 90th
    percentile, and the exact longest text, in Unicode code points."""
    lengths = _silver_reviews(spark, data_dir).select(
        "sentiment", F.char_length("translated_review").cast("double").alias("review_chars"))
    quantiles = sketches.approx_quantiles_per_group(lengths, "sentiment", "review_chars", (0.5, 0.9), ("p50", "p90"))
    totals = lengths.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"),
                                              F.max("review_chars").cast("bigint").alias("longest"))
    return totals.join(quantiles, "sentiment").select(
        "sentiment", "reviews", F.col("p50").cast("bigint"), F.col("p90").cast("bigint"), "longest")


def run_publish_catalog_tables(spark: SparkSession, data_dir: str, database: str = "app_store") -> DataFrame:
    """Publish silver tables, then gold tables built from them, and count each one read back by name."""
    location = fresh_dir(spark, f"catalog-{database}")

    def publish(name: str, df: DataFrame) -> DataFrame:
        return spark.table(publish_table(df, name, database, location))

    apps = publish("silver_apps", _silver_apps(spark, data_dir))
    reviews = publish("silver_user_reviews", _silver_reviews(spark, data_dir))
    tables = {
        "silver_apps": apps,
        "silver_user_reviews": reviews,
        "gold_category_rating": publish("gold_category_rating", gold.category_rating(apps)),
        "gold_app_polarity_subjectivity": publish(
            "gold_app_polarity_subjectivity", gold.app_sentiment(apps, reviews)),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# --- quality checks -------------------------------------------------------------------------


def run_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of bronze and silver apps and user_reviews, checked against the layer before."""
    bronze_apps = exports.listings(spark, data_dir)
    bronze_reviews = exports.reviews(spark, data_dir)
    tables = [("bronze", "apps", bronze_apps), ("bronze", "user_reviews", bronze_reviews),
              ("silver", "apps", silver_apps(bronze_apps)), ("silver", "user_reviews", silver_reviews(bronze_reviews))]
    counts = None
    for layer, name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    # Four rows: compare each silver count with its bronze count by a grouped max.
    bronze_rows = F.max(F.when(F.col("layer") == "bronze", F.col("row_count"))).over(
        Window.partitionBy("table_name"))
    passed = (F.col("row_count") >= 1) & (
        F.when(F.col("layer") == "bronze", F.lit(True))
        .when(F.col("table_name") == "apps", F.col("row_count") == bronze_rows)
        .otherwise(F.col("row_count") <= bronze_rows))
    return counts.select("layer", "table_name", F.col("row_count").cast("bigint"), passed.alias("passed"))


def run_conform_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews typed by the review contract, with the names of cells that did not fit."""
    return conform_schema(exports.reviews(spark, data_dir), REVIEW_CONTRACT)


def run_duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of identical raw review rows."""
    return quality.check_duplicate_rows(exports.reviews(spark, data_dir))


def run_duplicate_app_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """App names listed more than once, with their number of listing rows."""
    dup = quality.duplicate_key_counts(exports.listings(spark, data_dir), ["app"])
    return dup.select("app", F.col("rows").cast("bigint").alias("listings"))


def run_required_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per required review column, and rows lacking any of them."""
    return quality.check_required(exports.reviews(spark, data_dir), RAW_REVIEW_COLUMNS)


def run_silver_apps_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and fraction of every silver apps column."""
    return quality.check_nulls(_silver_apps(spark, data_dir))


def run_category_normalized_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values and column names that normalising would change, bronze and silver."""
    bronze = exports.listings(spark, data_dir)
    out = None
    for layer, df in (("bronze", bronze), ("silver", silver_apps(bronze))):
        rep = quality.check_normalized(df, ["category"]).select(
            F.lit(layer).alias("layer"),
            F.when(F.col("check_name") == "values", F.lit("category_values"))
             .otherwise(F.lit("column_names")).alias("subject"),
            "observed", "passed")
        out = rep if out is None else out.unionByName(rep)
    return out


def run_review_castable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw score cells that do not convert to a finite number, per score column."""
    return quality.check_types(exports.reviews(spark, data_dir),
                               {"Sentiment_Polarity": "double", "Sentiment_Subjectivity": "double"})


def run_listing_castable_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing cells that do not convert to their silver type, per typed column."""
    raw = exports.listings(spark, data_dir)
    prepared = raw.withColumn("price", strip_chars("price", "$,"))
    return quality.check_types(prepared, {"rating": "double", "size": "double", "price": "double",
                                          "reviews": "int", "last_updated": "date"})


def run_unconvertible_listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing cell that silver typing turns into NULL, with its text."""
    raw = exports.listings(spark, data_dir)
    conv = listing_conversions(raw)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("cell_text"),
                 (F.col(c).isNotNull() & conv[c].isNull()).alias("__lost"))
        for c in TYPED_LISTING_COLUMNS
    ])
    return (raw.select("row_index", F.inline(cells)).where("__lost")
            .select("row_index", "column_name", "cell_text"))


def _gate(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    rules = quality.load_rules(exports.rules(spark, data_dir), layer)
    bronze = {"apps": exports.listings(spark, data_dir), "user_reviews": exports.reviews(spark, data_dir)}
    if layer == "bronze":
        return quality.quality_gate(spark, rules, bronze, on_fail="report")
    silver = {"apps": silver_apps(bronze["apps"]), "user_reviews": silver_reviews(bronze["user_reviews"])}
    if layer == "silver":
        return quality.quality_gate(spark, rules, silver, previous=bronze, on_fail="report")
    gold_tables = {"category_rating": gold.category_rating(silver["apps"]),
                   "app_polarity_subjectivity": gold.app_sentiment(silver["apps"], silver["user_reviews"])}
    return quality.quality_gate(spark, rules, gold_tables, previous=silver, on_fail="report")


def run_bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the bronze rules against the bronze tables."""
    return _gate(spark, data_dir, "bronze")


def run_silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the silver rules against the silver tables."""
    return _gate(spark, data_dir, "silver")


def run_gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the gold rules against the two gold tables."""
    return _gate(spark, data_dir, "gold")


# --- joins between the layers ------------------------------------------------------------


def run_orphan_review_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps named by silver reviews that have no listing, with their review counts."""
    per_app = (_silver_reviews(spark, data_dir).where(F.col("app").isNotNull())
               .groupBy("app").agg(F.count(F.lit(1)).alias("reviews")))
    return per_app.join(_silver_apps(spark, data_dir).select("app"), "app", "left_anti")


def run_listed_apps_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed apps with no silver review, with their number of listing rows."""
    per_app = (_silver_apps(spark, data_dir).where(F.col("app").isNotNull())
               .groupBy("app").agg(F.count(F.lit(1)).alias("listings")))
    return per_app.join(_silver_reviews(spark, data_dir).select("app").distinct(), "app", "left_anti")


def run_version_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows per category, and the share whose app or platform version varies with device."""
    varies = F.lit("Varies with device")
    varying = F.coalesce(F.col("current_ver") == varies, F.lit(False)) | F.coalesce(
        F.col("android_ver") == varies, F.lit(False))
    counts = _silver_apps(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(varying).alias("varying"))
    return counts.withColumn("varying_share", F.col("varying") / F.col("listings"))


def run_reviews_join_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a silver listing row and a silver review row of the same app."""
    reviews = _silver_reviews(spark, data_dir).select(
        "app", "translated_review", "sentiment_polarity", "sentiment_subjectivity", "sentiment_type")
    apps = _silver_apps(spark, data_dir).select("app", "category", "rating")
    joined = skew_aware_join(reviews, apps, "app")
    return joined.select("app", "category", "rating", "translated_review", "sentiment_polarity",
                         "sentiment_subjectivity", "sentiment_type")


# --- review summaries -----------------------------------------------------------------------


def run_review_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver reviews per (sentiment_type, subjectivity_level) pair."""
    return (_silver_reviews(spark, data_dir).groupBy("sentiment_type", "subjectivity_level")
            .agg(F.count(F.lit(1)).alias("reviews")))


def run_sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver reviews per (supplied sentiment label, derived polarity bucket) pair."""
    return (_silver_reviews(spark, data_dir).groupBy("sentiment", "sentiment_type")
            .agg(F.count(F.lit(1)).alias("reviews")))


def run_review_volume_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver reviews per app (NULL app its own row), and those with a polarity."""
    return _silver_reviews(spark, data_dir).groupBy("app").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("sentiment_polarity").alias("with_polarity"))


def run_conflicting_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps listed more than once whose listing rows differ, with rows and distinct versions."""
    raw = exports.listings(spark, data_dir)
    cols = [c for c in raw.columns if c not in LISTING_INDEX_COLUMNS]
    versions = raw.where(F.col("app").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_app = versions.groupBy("app").agg(F.sum("__n").cast("bigint").alias("listings"),
                                          F.count(F.lit(1)).cast("bigint").alias("versions"))
    return per_app.where(F.col("versions") >= 2)


def run_score_distinct_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 smallest distinct rounded polarity and subjectivity values of silver reviews."""
    silver = _silver_reviews(spark, data_dir)
    out = None
    for c in ("sentiment_polarity", "sentiment_subjectivity"):
        top = profiling.distinct_preview(silver, c, 50).select(
            F.lit(c).alias("column_name"), F.col(c).alias("score"), F.col("ordinal").cast("int"))
        out = top if out is None else out.unionByName(top)
    return out


def run_unparsable_polarity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver review rows whose polarity text did not convert, with that text."""
    raw = exports.reviews(spark, data_dir).withColumn("polarity_text", F.col("Sentiment_Polarity"))
    silver = silver_reviews(raw)
    return silver.where(F.col("sentiment_polarity").isNull()).select(*SILVER_REVIEWS_COLUMNS, "polarity_text")


# --- raw audits and previews -------------------------------------------------------------


def _raw_reviews_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowercase_names(exports.reviews(spark, data_dir))


def run_review_text_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review rows whose review text is NULL."""
    return profiling.null_rows(_raw_reviews_lower(spark, data_dir), "translated_review")


def run_review_any_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review rows missing one of the four review fields once ``nan`` counts as missing."""
    df = sentinel_to_null(_raw_reviews_lower(spark, data_dir), REVIEW_REQUIRED, (REVIEW_SENTINEL,))
    return profiling.any_null_rows(df, REVIEW_REQUIRED)


def run_review_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review rows where one of the four review fields is exactly ``nan``."""
    return profiling.sentinel_rows(_raw_reviews_lower(spark, data_dir), REVIEW_REQUIRED, REVIEW_SENTINEL)


def run_listing_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the listing columns that cleaning rewrites, before and after."""
    raw = exports.listings(spark, data_dir)
    return profiling.value_domains(raw, {
        "category_raw": F.col("category"),
        "category": F.lower("category"),
        "price_raw": F.col("price"),
        "installs": F.col("installs"),
        "aproximate_installs": digits_to_int(strip_chars("installs", "+,")),
    })


def run_review_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw Sentiment and Sentiment_Polarity texts."""
    return profiling.value_domains(exports.reviews(spark, data_dir), {
        "sentiment": F.col("Sentiment"), "sentiment_polarity": F.col("Sentiment_Polarity")})


def run_listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 listing rows with the smallest row index, in export order."""
    return profiling.preview_rows(exports.listings(spark, data_dir), 15, [F.col("row_index")])


def run_review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 50 raw review rows."""
    return profiling.preview_rows(_raw_reviews_lower(spark, data_dir), 50)


def run_unparsable_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose update date text is present but not a long English date."""
    raw = exports.listings(spark, data_dir)
    return raw.where(F.col("last_updated").isNotNull() & long_date_to_date("last_updated").isNull()).select(
        "row_index", F.col("last_updated").alias("last_updated_text"))


# --- sketches and the classifier ---------------------------------------------------------


def run_approx_distinct_apps_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct apps per silver category."""
    return sketches.approx_distinct_per_group(_silver_apps(spark, data_dir), "category", "app").withColumnRenamed(
        "distinct_app", "distinct_apps")


def run_approx_rating_quantiles_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles per silver category."""
    return sketches.approx_quantiles_per_group(_silver_apps(spark, data_dir), "category", "rating")


def run_frequent_review_apps(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Apps holding at least ``share`` of the silver reviews, with their review counts."""
    return sketches.heavy_hitters(_silver_reviews(spark, data_dir), "app", share, "reviews")


def run_review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text-only sentiment model on labelled silver reviews, store it, and label them."""
    silver = spread(_silver_reviews(spark, data_dir).select("translated_review", "sentiment"))
    model = train_sentiment_model(silver, fresh_dir(spark, "sentiment-model"))
    return model.transform(labelled_reviews(silver)).select("translated_review", "sentiment",
                                                            "predicted_sentiment")
