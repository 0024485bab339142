"""Bronze layer: landing CSV exports stored as tables, every cell's text kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.cleaning import underscore_names
from tierflow.sources.csv import read_csv_layouts, read_csv_lines
from tierflow.sources.tables import overwrite_evolving, table_scan

# Column the listings exporter writes as a row number; stored as bigint.
LISTING_INDEX = "row_index"


def bronze_apps(listings_csv: DataFrame) -> DataFrame:
    """The bronze apps table from the parsed listings export: spaces in names become ``_``."""
    return underscore_names(listings_csv)


def _by_name(layouts: list[DataFrame]) -> DataFrame:
    """The rows of all layouts, columns matched by name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layouts)


def ingest_apps(spark: SparkSession, landing: str, table_path: str) -> DataFrame:
    """Read every CSV file of the landing folder and overwrite the bronze apps table.

    Cells go by the header of their own file, so exports may differ in column order, in spaces
    for underscores and in added columns, which are NULL for files without them. Columns the
    stored table lacks are accepted. Returns the stored table.
    """
    raw = _by_name([bronze_apps(df) for df in read_csv_layouts(spark, landing)])
    index = {c: F.col(c).cast("bigint") for c in (LISTING_INDEX, "_c0") if c in raw.columns}
    overwrite_evolving(raw.withColumns(index), table_path)
    return table_scan(spark, table_path)


def ingest_reviews(spark: SparkSession, landing: str, table_path: str, multiline: bool = True) -> DataFrame:
    """Read every CSV file of the landing folder and overwrite the bronze user_reviews table.

    Names and cells are kept unchanged. ``multiline=False`` uses the one-record-per-line
    reader instead, which splits records holding line breaks or doubled quotes.
    """
    raw = _by_name(read_csv_layouts(spark, landing)) if multiline else read_csv_lines(spark, landing)
    overwrite_evolving(raw, table_path)
    return table_scan(spark, table_path)
