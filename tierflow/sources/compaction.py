"""Putting many small files of a table together into few even ones, ordered by a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.session import shared_root
from tierflow.sources import versions


ROWS_PER_TASK = 1_000_000


def even_files(df: DataFrame, order: str, rows_per_file: int) -> tuple[DataFrame, int, int]:
    """``df`` with ``file``, the number of files, and the rows of the largest: rows in order, equally many per file.

    Rows are sorted by ranges and numbered from there, so a value that fills a large part of the table
    is spread over as many files as it needs.
    """
    columns = df.columns
    shared_root(df.sparkSession)  # checkpoints need a folder
    spread = F.xxhash64(*columns)  # tells apart the rows of one value
    ranges = df.withColumn("_spread", spread).repartitionByRange(order, "_spread").sortWithinPartitions(order, "_spread")
    placed = ranges.drop("_spread").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    counts = placed.groupBy(F.shiftright("_at", 33).alias("_range")).count()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = counts.select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"), "count")
    total = counts.agg(F.sum("count")).first()[0] or 0
    files = max(1, -(-total // rows_per_file))
    number = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.withColumn("_range", F.shiftright("_at", 33)).join(F.broadcast(starts.drop("count")), "_range")
    return numbered.select(*columns, F.least(F.floor(number * files / total), F.lit(files - 1)).cast("int").alias("file")), files, max(1, -(-total // files))


def compact(spark: SparkSession, path: str, order: str, rows_per_file: int = 1_000_000) -> int:
    """Replace a table's files by even ones of about ``rows_per_file`` rows; returns how many there are.

    The rows stay the same. A file's values of ``order`` never lie among those of another file. Readers
    keep the old files until the new ones are complete.
    """
    state = versions.version(spark, path)
    rows = versions.read(spark, path, state)
    numbered, files, largest = even_files(rows, order, rows_per_file)
    # A task writes several files in a row. They are cut at the largest size, so the last one is a bit smaller.
    per_core = files // (4 * spark.sparkContext.defaultParallelism)
    together = max(1, min(per_core, ROWS_PER_TASK // largest, largest - 1))
    task = F.floor(F.col("file") / together).cast("int")
    evened = numbered.repartitionById(-(-files // together), task).drop("file").sortWithinPartitions(order)
    versions.commit(spark, path, state.schema, versions.save(evened, path, rows_per_file=largest), state.batches)
    return files


def file_ranges(spark: SparkSession, path: str, order: str) -> DataFrame:
    """Per file of a table: ``file_name``, ``rows``, and the smallest and largest value of ``order``."""
    rows = versions.read(spark, path, versions.version(spark, path))
    return rows.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"))
