"""Approximate summaries with stated error bounds, computed with Spark's sketches.

All of them aggregate map-side, so a very large group costs one small sketch per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Smallest support Spark's frequent-items sketch accepts.
MIN_SUPPORT = 1e-4


def approx_distinct_per_group(df: DataFrame, key: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL ``col`` values per ``key`` (HyperLogLog++).

    ``rsd`` is the relative standard deviation; 0.01 keeps the estimate within 5 percent with
    overwhelming probability, and small groups are counted almost exactly. A group whose
    values are all NULL gives 0.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("distinct_" + col))


def approx_quantiles_per_group(
    df: DataFrame,
    key: str,
    col: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("p25", "p50", "p75"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of ``col`` per ``key`` over its non-NULL, non-NaN values.

    Each result is one of the group's values whose rank is within ``n / accuracy`` of the
    exact rank. Groups with no such value give no row.
    """
    vals = df.select(key, col).where(F.col(col).isNotNull() & ~F.isnan(col))
    agg = vals.groupBy(key).agg(F.percentile_approx(col, list(probs), accuracy).alias("__q"))
    return agg.select(key, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, share: float, count_name: str = "count") -> DataFrame:
    """Values of ``col`` holding at least ``share`` of the rows, with their row counts.

    Candidates come from the frequent-items sketch run at half the share (a superset of every
    value at or above the share, at most ``2 / share`` values); their counts are then exact,
    from one grouped scan in which all other rows fall into a single bucket. Every value with
    at least ``share`` of the rows is returned and none with less. NULL is never returned.
    """
    if share / 2 < MIN_SUPPORT:
        # The sketch cannot go below its minimum support; count every value instead.
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
        cutoff = df.agg(F.count(F.lit(1))).first()[0] * share
        return (counts.where(F.col(col).isNotNull() & (F.col(count_name) >= F.lit(cutoff)))
                .select(col, F.col(count_name).cast("bigint").alias(count_name)))
    row = df.select(col).stat.freqItems([col], share / 2).first()
    cands = [v for v in (row[0] or []) if v is not None]
    if not cands:
        return df.sparkSession.createDataFrame([], df.select(col).schema.add(count_name, "bigint"))
    bucket = F.when(F.col(col).isin(cands), F.col(col))
    counts = df.select(bucket.alias(col)).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    # At most 2 / share + 1 rows reach this window (the candidates and one bucket for the rest).
    total = F.sum(count_name).over(Window.partitionBy())
    return (
        counts.withColumn("__total", total)
        .where(F.col(col).isNotNull() & (F.col(count_name) >= F.col("__total") * F.lit(share)))
        .select(col, F.col(count_name).cast("bigint").alias(count_name))
    )

