"""The raw export tables as delivered: listings, reviews and the quality rule set.

A data folder holds one Parquet table per export, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "app_listings"
REVIEWS = "app_reviews"
RULES = "quality_rules"


def export_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One export table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(export_path(data_dir, table))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, LISTINGS)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, REVIEWS)


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, RULES)
