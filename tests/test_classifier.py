"""The text-only sentiment model: quality bound on real exports, stored model, determinism."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierflow.operators.classifier import labelled_reviews, load_model, train_sentiment_model
from tierflow.plans.silver import silver_reviews
from tierflow.session import fresh_dir
from tierflow.sources import exports


def test_quality_bound_and_stored_model(spark, data_root):
    silver = silver_reviews(exports.reviews(spark, f"{data_root}/sf0.01"))
    path = fresh_dir(spark, "t-model")
    train_sentiment_model(silver, path)
    scored = load_model(path).transform(labelled_reviews(silver)).cache()
    hit = (F.col("sentiment") == F.col("predicted_sentiment")).cast("double")
    assert scored.agg(F.avg(hit)).first()[0] >= 0.8
    for row in scored.groupBy("sentiment").agg(F.avg(hit).alias("acc")).collect():
        assert row.acc >= 0.6, row
    per_text = scored.groupBy("translated_review").agg(F.countDistinct("predicted_sentiment").alias("k"))
    assert per_text.where("k > 1").count() == 0
    assert set(r[0] for r in scored.select("predicted_sentiment").distinct().collect()) <= {"Positive", "Neutral", "Negative"}


def test_held_out_accuracy(spark, data_root):
    silver = labelled_reviews(silver_reviews(exports.reviews(spark, f"{data_root}/sf0.01")))
    fold = F.pmod(F.xxhash64("translated_review"), F.lit(5))
    model = train_sentiment_model(silver.where(fold != 0))
    held = model.transform(silver.where(fold == 0))
    hit = (F.col("sentiment") == F.col("predicted_sentiment")).cast("double")
    assert held.agg(F.avg(hit)).first()[0] >= 0.8
    for row in held.groupBy("sentiment").agg(F.avg(hit).alias("acc")).collect():
        assert row.acc >= 0.6, row


def test_word_pairs_option(spark):
    # Made-up reviews.
    rows = [("great app love it", "Positive"), ("awful crash again", "Negative"), ("it is ok", "Neutral")] * 5
    df = spark.createDataFrame(rows, "translated_review string, sentiment string")
    model = train_sentiment_model(df, word_pairs=True)
    got = {r.translated_review: r.predicted_sentiment for r in model.transform(df).collect()}
    assert got == {t: s for t, s in rows}
