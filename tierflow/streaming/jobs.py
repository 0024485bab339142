"""Streaming ingest, cleaning and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.functions.means import exact_mean_parts, exact_mean_result
from tierflow.plans.gold import SENTIMENT_MEASURES, category_rating_order
from tierflow.plans.silver import silver_apps, silver_reviews
from tierflow.sources import versions
from tierflow.sources.csv import RECORD_OPTIONS
from tierflow.sources.tables import stored_schema

REVIEW_EXPORT = ("App string, Translated_Review string, Sentiment string, Sentiment_Polarity string, "
                 "Sentiment_Subjectivity string")


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def csv_stream(spark: SparkSession, landing: str, schema: StructType | str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files of a landing folder as a stream, cells kept as exact text.

    Files are read as the batch reader reads them, so a malformed record fails the stream. The
    folder may still be empty when the stream starts.
    """
    reader = spark.readStream.schema(schema).options(**RECORD_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


def require_streamed(spark: SparkSession, path: str) -> None:
    """Refuse a table that batch jobs wrote.

    A file stream keeps a log of its files, and from its first batch on readers see logged files
    only: rows stored before would vanish from the table.
    """
    fs, make = versions.file_system(spark, path)
    if not fs.exists(make(f"{path}/_spark_metadata")) and stored_schema(spark, path) is not None:
        raise ValueError(f"{path} holds rows of a batch job, which a stream would hide; stream into a new table")


def parquet_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a table folder as a stream, with the schema of the stored files."""
    reader = spark.readStream.schema(spark.read.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_bronze_reviews(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every new landing file's review records to bronze user_reviews, once each."""
    require_streamed(spark, table_path)
    src = csv_stream(spark, landing, REVIEW_EXPORT, max_files_per_trigger)
    w = src.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    return _finish(_run(w.outputMode("append"), available_now, processing_time), available_now)


def stream_silver_reviews(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean and label bronze review rows as they arrive; append them to silver user_reviews."""
    require_streamed(spark, silver_path)
    src = silver_reviews(parquet_stream(spark, bronze_path, max_files_per_trigger))
    w = src.writeStream.format("parquet").option("path", silver_path).option("checkpointLocation", checkpoint)
    return _finish(_run(w.outputMode("append"), available_now, processing_time), available_now)


def replace_rows(changed: DataFrame, path: str, key: str, afresh: bool = False, parts: int = 16) -> None:
    """Put rows into the table at ``path`` in place of those with the same key, and add new keys.

    The table is split into ``parts`` by a hash of the key. Only parts that hold a changed key are read
    and written; the others stay as they are. Keys must be unique in ``changed`` and not null.
    ``afresh`` starts from an empty table. The same rows may be put in again without harm.
    """
    spark = changed.sparkSession
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("string").alias("_part")
    before = None if afresh else versions.version(spark, path)
    if before is None and not afresh and stored_schema(spark, path) is not None:
        raise ValueError(f"{path} was not written by parts; start with a new checkpoint")
    held = before.parts if before else {}
    changed = changed.select("*", part).persist()
    try:
        touched = {r["_part"] for r in changed.select("_part").distinct().collect()}
        rows = changed
        if old := sorted(touched & held.keys()):
            kept = versions.read(spark, path, before, names=old).join(changed.select(key), key, "left_anti")
            rows = changed.unionByName(kept.select("*", part))
        made = versions.save(rows.repartition("_part"), path, by="_part") if touched else {}
        versions.commit(spark, path, changed.drop("_part").schema, {**held, **made})
    finally:
        changed.unpersist()


def stream_app_sentiment(spark: SparkSession, bronze_reviews_path: str, apps: DataFrame, out_path: str,
                         checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-app exact mean polarity and subjectivity current as reviews stream in.

    The stream keeps per-app integer sums and counts as state. Each micro-batch replaces the rows of the
    apps that it has reviews of, as far as they are among the static listings (see :func:`replace_rows`).
    """
    reviews = silver_reviews(parquet_stream(spark, bronze_reviews_path, max_files_per_trigger))
    parts = [p for out, col in SENTIMENT_MEASURES.items() for p in exact_mean_parts(col, out)]
    state = reviews.where(F.col("app").isNotNull()).groupBy("app").agg(*parts)
    listed = apps.select("app").where(F.col("app").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        means = batch.select("app", *[exact_mean_result(o).alias(o) for o in SENTIMENT_MEASURES])
        replace_rows(means.join(listed, "app", "left_semi"), out_path, "app", afresh=batch_id == 0)

    w = state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _finish(_run(w, available_now, processing_time), available_now)


def stream_category_rating(spark: SparkSession, bronze_apps_path: str, out_path: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the category rating ranking current as listing rows stream in."""
    apps = silver_apps(parquet_stream(spark, bronze_apps_path, max_files_per_trigger))
    state = apps.groupBy("category").agg(*exact_mean_parts("rating", "avg_rating"))

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = batch.select("category", exact_mean_result("avg_rating").alias("avg_rating"))
        ranked.repartition(1).sortWithinPartitions(*category_rating_order()).write.mode("overwrite").parquet(out_path)

    w = state.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _finish(_run(w, available_now, processing_time), available_now)
