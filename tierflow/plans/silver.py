"""Silver layer: typed, standardised listings and cleaned, labelled reviews.

Both jobs are a single projection (plus one filter for reviews) over the bronze table, so
they run as one map-only stage with whole-stage code generation and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.dates import long_date_to_date
from tierflow.functions.labels import polarity_type, subjectivity_level
from tierflow.functions.numbers import (
    digits_to_int,
    round_text_half_away,
    strip_chars,
    text_to_double,
    text_to_int,
)
from tierflow.operators.cleaning import drop_columns, keep_unless_missing_or_sentinel, lowercase_names

# Index columns of the listings export, dropped in silver.
LISTING_INDEX_COLUMNS = ("row_index", "_c0")
# Listing columns silver types, with their target type.
LISTING_TYPES = {
    "rating": "double",
    "reviews": "int",
    "size": "double",
    "price": "double",
    "last_updated": "date",
}
SILVER_APPS_COLUMNS = (
    "app", "category", "rating", "reviews", "size", "installs", "type", "price",
    "content_rating", "genres", "current_ver", "android_ver", "aproximate_installs",
    "last_updated",
)
# Review fields that must be present (and not the text nan) for a review to reach silver.
REVIEW_REQUIRED = ("translated_review", "sentiment", "sentiment_polarity", "sentiment_subjectivity")
REVIEW_SENTINEL = "nan"
SILVER_REVIEWS_COLUMNS = (
    "app", "translated_review", "sentiment", "sentiment_polarity", "sentiment_subjectivity",
    "sentiment_type", "subjectivity_level",
)


class UnconvertibleCellError(ValueError):
    """A typed listing cell did not convert under strict typing."""


def _text(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType.typeName()
    return F.col(c) if dt == "string" else F.col(c).cast("string")


def listing_conversions(df: DataFrame) -> dict[str, Column]:
    """The silver value of each typed listing column, from lower-cased bronze columns.

    Unconvertible text gives NULL.
    """
    out = {}
    if "rating" in df.columns:
        out["rating"] = text_to_double(_text(df, "rating"))
    if "reviews" in df.columns:
        out["reviews"] = text_to_int(_text(df, "reviews"))
    if "size" in df.columns:
        out["size"] = text_to_double(_text(df, "size"))
    if "price" in df.columns:
        out["price"] = text_to_double(strip_chars(_text(df, "price"), "$,"))
    if "last_updated" in df.columns:
        out["last_updated"] = long_date_to_date(_text(df, "last_updated"))
    return out


def silver_apps(bronze: DataFrame) -> DataFrame:
    """Type and standardise bronze listings; no row is removed or merged.

    The index column is dropped and names are lower-cased. ``category`` is lower-cased (not
    trimmed); ``rating``, ``size`` and ``price`` (after removing ``$`` and ``,``) become
    doubles, ``reviews`` an int, ``last_updated`` a date, each NULL when its text does not
    convert. ``aproximate_installs`` is the int in ``installs`` once ``+`` and ``,`` are
    removed, when only digits remain. Other columns pass through unchanged; the two date and
    install columns come last.
    """
    df = lowercase_names(drop_columns(bronze, LISTING_INDEX_COLUMNS))
    exprs = listing_conversions(df)
    if "category" in df.columns:
        exprs["category"] = F.lower(_text(df, "category"))
    installs = digits_to_int(strip_chars(_text(df, "installs"), "+,")) if "installs" in df.columns \
        else F.lit(None).cast("int")
    head = [exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns if c != "last_updated"]
    tail = [installs.alias("aproximate_installs")]
    tail.append(exprs["last_updated"].alias("last_updated") if "last_updated" in exprs
                else F.lit(None).cast("date").alias("last_updated"))
    return df.select(*head, *tail)


def unconvertible_counts(bronze: DataFrame) -> DataFrame:
    """One row: per typed column, the non-NULL cells that silver typing turns into NULL."""
    df = lowercase_names(drop_columns(bronze, LISTING_INDEX_COLUMNS))
    conv = listing_conversions(df)
    return df.agg(*[
        F.count_if(F.col(c).isNotNull() & conv[c].isNull()).alias(c) for c in conv
    ])


def strict_silver_apps(bronze: DataFrame) -> DataFrame:
    """:func:`silver_apps`, but any typed cell that does not convert is an error.

    The check is one aggregate scan run before anything is written, so a failure leaves any
    stored silver table untouched. NaN is a converted value, not an error; install counts
    stay lenient.
    """
    bad = unconvertible_counts(bronze).first().asDict()
    failed = {c: n for c, n in bad.items() if n}
    if failed:
        detail = ", ".join(f"{c} ({n} cells)" for c, n in failed.items())
        raise UnconvertibleCellError(f"cells that do not convert in column(s): {detail}")
    return silver_apps(bronze)


def silver_reviews(bronze: DataFrame) -> DataFrame:
    """Clean and label bronze reviews.

    Names are lower-cased. A row is dropped when any of the four review fields is NULL or
    exactly ``nan``; the rest stay, repeats and NULL apps included. Scores are converted and
    rounded to one decimal half away from zero (unconvertible text gives NULL, NaN stays
    NaN); ``sentiment_type`` and ``subjectivity_level`` bucket the rounded scores.
    """
    df = lowercase_names(bronze)
    df = keep_unless_missing_or_sentinel(df, REVIEW_REQUIRED, REVIEW_SENTINEL)
    pol = round_text_half_away(_text(df, "sentiment_polarity"), 1)
    subj = round_text_half_away(_text(df, "sentiment_subjectivity"), 1)
    df = df.withColumns({"sentiment_polarity": pol, "sentiment_subjectivity": subj})
    return df.withColumns({
        "sentiment_type": polarity_type("sentiment_polarity"),
        "subjectivity_level": subjectivity_level("sentiment_subjectivity"),
    })
