"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes the documents that the one before it kept, and returns documents of the same
columns; the last returns the places of their tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import line_dedup, near_dedup, packing, quality_rules, secret_scan
from tierflow.llm.reports import tokenizer_path
from tierflow.llm.storage import stored


def _retyped(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew where the table has it."""
    if "n_chars" in docs.columns:
        df = df.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return df.select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.judge(docs).where("kept").select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes lines that an earlier document holds, and documents of which nothing is left."""
    cleared = line_dedup.delete_shared_lines(docs)
    return _retyped(cleared.where(~((F.col("n_deleted") > 0) & ~F.col("text").rlike(r"\S"))), docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that is alike to 80 percent, the one with the smallest doc_id."""
    copies = near_dedup.find_near_copies(docs, percent=80).where("not kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_id"), "left_anti")


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    ratios = secret_scan.train(secret_scan.corpus_samples(docs))
    return _retyped(secret_scan.mask(secret_scan.scan(docs, ratios)), docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1024."""
    pieces = packing.token_pieces(docs, tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_copies),
    ("secret scan", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
