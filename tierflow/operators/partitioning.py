"""Keeping CPU-heavy stages busy on every core."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the session's parallelism).

    A small input stored as one file with one row group is read by a single task; before
    expensive per-row work (tokenising, model scoring) it pays to spread the rows round-robin
    over all cores. Inputs that already have enough partitions -- any large table -- are
    returned unchanged, so no shuffle is added at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API (such as Spark Connect) keep the input layout
        return df
    return df.repartition(target) if current < target else df
