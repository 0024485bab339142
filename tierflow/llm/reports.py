"""The operators applied to the tables of a folder: ``run_<name>(spark, data_dir)``.

Each returns one row per document, vector or page with compact digests of the operator's real
output (texts, tokens, spans), so that results of large corpora can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import (
    bpe,
    embedding_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    page_text,
    quality_rules,
    repeat_removal,
    secret_scan,
    sharding,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and places of fixed patterns, and all spans found."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.train(secret_scan.corpus_samples(docs))
    found = secret_scan.scan(docs, ratios)

    def of(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"),
    )


def run_embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the vectors of each label."""
    return embedding_dedup.link_vectors(_table(spark, data_dir, "embeddings"))


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.find_near_copies(_table(spark, data_dir, "documents"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier document holds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_shared_lines(docs).select("doc_id", "n_lines", "n_deleted", "text")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules per document."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return judged.drop("text", "lang")


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one holds, and a digest of the rest."""
    cut = repeat_removal.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in sixteen shards of near equal bytes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, tokenizer_path(), decoded=True)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    network = language_id.fit(docs.where("not held_out"))
    return language_id.identify(docs.drop("lang"), network).drop("text")
