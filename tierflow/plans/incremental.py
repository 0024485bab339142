"""Keeping the layers current without reading again what was read before.

Bronze tables have one part per landing file or micro-batch. Silver tables are derived part by part,
and so are small tables of sums, from which the gold means are put together exactly. A change of the
input therefore costs what has changed. Every step looks at what is stored, so a run that was
stopped at any point is completed by the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.means import combined_mean_parts, exact_mean_parts, exact_mean_result
from tierflow.plans.bronze import LISTING_INDEX, bronze_apps
from tierflow.plans.gold import SENTIMENT_MEASURES, category_rating_order
from tierflow.plans.refresh import LayerPaths
from tierflow.plans.silver import silver_apps, silver_reviews
from tierflow.sources import versions
from tierflow.sources.csv import read_csv_layouts
from tierflow.sources.tables import table_scan

RATING_MEASURES = {"avg_rating": "rating"}


def _file_name_of_part():
    """Name of the part that holds a landing file; another one if the file is replaced."""
    m = F.col("_metadata")
    return F.lower(F.lpad(F.hex(F.xxhash64(m["file_name"], m["file_size"], m["file_modification_time"])), 16, "0"))


def load_changed_files(spark: SparkSession, landing: str, table_path: str, shape=lambda df: df) -> bool:
    """Bring a bronze table up to date with the CSV files of a landing folder; False if it was.

    Only new and replaced files are read. Rows of files that were replaced or withdrawn leave the
    table. ``shape`` turns the files' columns into those of the table; a file that lacks a column has
    NULLs there.
    """
    before = versions.version(spark, table_path)
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(landing)
    files = {r["part"]: r["path"] for r in listed.select("path", _file_name_of_part().alias("part")).collect()}
    done = {part: folder for part, folder in (before.parts if before else {}).items() if part in files}
    new = [part for part in files if part not in done]
    if before and not new and len(done) == len(before.parts):
        return False
    schema, saved = before.schema if before else None, {}
    if new:
        layouts = [shape(df.withColumn("_part", _file_name_of_part())) for df in read_csv_layouts(spark, [files[p] for p in new])]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layouts)
        known = {f.name for f in schema} if schema else set()
        added = [f for f in rows.drop("_part").schema if f.name not in known]
        schema = type(rows.schema)([*(schema or []), *added])
        saved = versions.save(rows, table_path, by="_part")
    versions.commit(spark, table_path, schema, {**done, **{part: saved.get(part, "") for part in new}},
                    before.batches if before else None)
    return True


def _apps_shape(df: DataFrame) -> DataFrame:
    df = bronze_apps(df)
    return df.withColumns({c: F.col(c).cast("bigint") for c in (LISTING_INDEX, "_c0") if c in df.columns})


def _sums(keys: list[str], measures: dict[str, str]):
    """Sums per part and key from which :func:`_means` makes exact means."""
    parts = [p for out, column in measures.items() for p in exact_mean_parts(column, out)]
    return lambda rows: rows.groupBy("_part", *keys).agg(*parts)


def _means(sums: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    merged = sums.groupBy(*keys).agg(*[p for out in measures for p in combined_mean_parts(out)])
    return merged.select(*keys, *[exact_mean_result(out).alias(out) for out in measures])


def _store_gold(spark: SparkSession, path: str, sources: list[str], make_rows) -> None:
    """Replace a gold table unless it was made from the present versions of its sources."""
    made_from = {source: versions.version(spark, source).number for source in sources}
    before = versions.version(spark, path)
    if before is None or before.batches != made_from:
        rows = make_rows()
        versions.commit(spark, path, rows.schema, versions.save(rows, path), made_from)


def update_ratings(spark: SparkSession, root: str) -> None:
    """Bring silver apps and gold category_rating up to date with bronze apps."""
    at = LayerPaths(root)
    silver, sums = at.path("silver", "apps"), at.path("sums", "category_rating")
    versions.derive(spark, at.path("bronze", "apps"), silver, silver_apps)
    versions.derive(spark, silver, sums, _sums(["category"], RATING_MEASURES))
    _store_gold(spark, at.path("gold", "category_rating"), [sums], lambda: (
        _means(table_scan(spark, sums), ["category"], RATING_MEASURES).orderBy(*category_rating_order()).coalesce(1)
    ))


def update_sentiment(spark: SparkSession, root: str, apps: DataFrame | None = None) -> None:
    """Bring silver user_reviews and gold app_polarity_subjectivity up to date with bronze user_reviews.

    ``apps`` are the listings; by default the stored silver apps.
    """
    at = LayerPaths(root)
    silver, sums = at.path("silver", "user_reviews"), at.path("sums", "app_polarity_subjectivity")
    versions.derive(spark, at.path("bronze", "user_reviews"), silver, silver_reviews)
    versions.derive(spark, silver, sums, _sums(["app"], SENTIMENT_MEASURES))
    listed = table_scan(spark, at.path("silver", "apps")) if apps is None else apps
    sources = [sums] if apps is not None else [sums, at.path("silver", "apps")]
    _store_gold(spark, at.path("gold", "app_polarity_subjectivity"), sources, lambda: (
        _means(table_scan(spark, sums).where("app is not null"), ["app"], SENTIMENT_MEASURES)
        .join(listed.select("app"), "app", "left_semi")
    ))


def refresh_changes(spark: SparkSession, landing_apps: str, landing_reviews: str, root: str) -> dict[str, bool]:
    """Refresh all layers after a delivery; says for each landing folder whether anything had changed.

    The tables equal those of a full refresh of the files that are there now. No gates run.
    """
    at = LayerPaths(root)
    changed = {
        "apps": load_changed_files(spark, landing_apps, at.path("bronze", "apps"), _apps_shape),
        "user_reviews": load_changed_files(spark, landing_reviews, at.path("bronze", "user_reviews")),
    }
    update_ratings(spark, root)
    update_sentiment(spark, root)
    return changed


def stream_review_layers(source: DataFrame, root: str, checkpoint: str, apps: DataFrame | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Let raw reviews stream into the bronze, silver and gold tables that a batch job filled.

    Each micro-batch extends bronze once, under its number, and the other tables follow from bronze. If
    the job stops in between, the repeated batch is left out of the tables that have it. The stream goes by
    the name of its checkpoint folder, so a restart has to name the same one.
    """
    spark = source.sparkSession
    bronze = LayerPaths(root).path("bronze", "user_reviews")

    def add(batch: DataFrame, batch_id: int) -> None:
        versions.extend(batch, bronze, checkpoint, batch_id)
        update_sentiment(spark, root, apps)

    writer = source.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
